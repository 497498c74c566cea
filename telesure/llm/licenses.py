"""Licence notices in texts, found by an exact set-similarity join.

A block of text meets a template when it holds at least a given share of the
template's distinct words.  It is a few words longer than the template, so
that a notice may hold words of its own.  Words are ordered from rare to
frequent over all documents.  A block
that lacks all of a template's first few words in this order cannot reach
the share any more (prefix filter), nor can one whose rarest common word
stands too late in it (positional filter), nor one with too few words (length
filter), so only blocks around such words are compared.  All of it is built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesure.llm.common import text_or_empty

#: Phrases whose words mark a licence by themselves, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Opening words of common licence notices, with their labels.  Many share most of their
#: words, so those in capitals, which set a licence apart, must all stand in a notice.
TEMPLATES = {
    "licensed under the APACHE license version": "apache",
    "released under the MIT license": "mit",
    "permission is hereby GRANTED FREE OF CHARGE to any person OBTAINING a COPY": "mit",
    "released under the BSD license": "bsd",
    "REDISTRIBUTION and use in SOURCE and BINARY FORMS with or without MODIFICATION are permitted": "bsd",
    "licensed under the GNU general PUBLIC license version": "gpl",
    "this program is FREE SOFTWARE you can REDISTRIBUTE it and or MODIFY it": "gpl",
    "licensed under the MOZILLA PUBLIC license version": "mpl",
    "subject to the terms of the MOZILLA PUBLIC license": "mpl",
    "this work is licensed under a CREATIVE COMMONS ATTRIBUTION license": "cc-by",
    "licensed under CC BY": "cc-by",
}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words: ASCII other than digits and letters.
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = _GAPS.replace("[", "[^", 1)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _GAPS), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _may_hold(text: Column, phrases: list[str]) -> Column:
    """Whether a text holds one of the phrases, in any case; words may continue in other alphabets."""
    if not phrases:
        return F.lit(False)
    return text.rlike("(?i)(?<![0-9A-Za-z])(?:" + "|".join(_GAPS.join(p.split()) for p in phrases) + ")(?![0-9A-Za-z])")


def _row_key(id_col: str, text: Column) -> Column:
    """Tells apart rows that share an id but not a text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text"))


def license_blocks(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    slack: int = 6,
) -> DataFrame:
    """One row per block of text that meets a template: row, template, label, start, n_words, containment.

    ``row`` holds the id and a hash of the text, ``start`` counts the text's
    words from 0.  A block has ``slack`` words more than the template, fewer
    at the end of a text.  Overlapping blocks are all reported, repeated rows
    once.  Template words in capitals must all stand in the block.
    """
    distinct = {t: list(dict.fromkeys(t.lower().split())) for t in templates}
    vocabulary = sorted({w for words in distinct.values() for w in words})
    text = text_or_empty(text_col)
    seen = docs.select(F.explode(F.array_intersect(F.split(F.lower(text), _GAPS), _strings(vocabulary))).alias("word"))
    frequency = {r[0]: r[1] for r in seen.groupBy("word").count().collect()}  # a row per template word at most
    table = []
    for t, words in distinct.items():
        ordered = sorted(words, key=lambda w: (frequency.get(w, 0), w))
        needed = math.ceil(containment * len(words) - 1e-9)
        for i, w in enumerate(ordered[: len(words) - needed + 1]):
            if w in frequency:
                marks = [m.lower() for m in t.split() if m.isupper()]
                table.append((w, t, templates[t], words, marks, len(t.split()) + slack, needed, ordered[:i]))
    rare = sorted({r[0] for r in table})
    reach = max((r[5] for r in table), default=1) - 1
    # Only the words around a rare template word are kept, so a long text stays small.
    near = F.transform(
        F.filter(F.sequence(F.lit(0), F.size("words")), lambda i: F.array_contains(_strings(rare), F.get("words", i))),
        lambda i: F.struct(
            F.get("words", i).alias("word"),
            i.alias("at"),
            F.greatest(i - reach, F.lit(0)).alias("first"),
            F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1).alias("around"),
        ),
    )
    holders = docs.where(_may_hold(text, rare)).select(_row_key(id_col, text).alias("row"), _words(text).alias("words"))
    hits = holders.select("row", F.inline(near))
    # A row per template and rare word, whatever the documents hold.
    wanted = docs.sparkSession.createDataFrame(
        table, "word string, template string, label string, wanted array<string>, marks array<string>, n_words int, needed int, rarer array<string>"
    )
    starts = F.sequence(F.greatest(F.lit(0), F.col("at") - F.col("n_words") + 1), F.col("at"))
    blocks = hits.join(F.broadcast(wanted), "word").select("*", F.explode(starts).alias("start"))
    blocks = blocks.withColumn("block", F.slice("around", F.col("start") - F.col("first") + 1, F.col("n_words")))
    # The block is found by the rarest template word that it holds, and by no other.
    # At the end of a text, it may be too short to hold enough of them.
    blocks = blocks.where((F.size("block") >= F.col("needed")) & ~F.arrays_overlap("block", "rarer"))
    common = F.size(F.array_intersect("block", "wanted"))
    met = blocks.where((common >= F.col("needed")) & (F.size(F.array_except("marks", "block")) == 0))
    return met.select("row", "template", "label", "start", "n_words", (common / F.size("wanted")).alias("containment")).distinct()


def _places(phrase: str) -> Column:
    """Word positions at which the phrase stands in ``words``."""
    first, *rest = phrase.split()

    def stands(i: Column) -> Column:
        same = F.get("words", i) == first
        for k, w in enumerate(rest, 1):
            same &= F.get("words", i + k) == w
        return F.coalesce(same, F.lit(False))

    return F.filter(F.sequence(F.lit(0), F.size("words")), stands)


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    slack: int = 6,
) -> DataFrame:
    """One row per input row with its licence phrases and the labels of the templates it meets.

    Columns: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (their smallest and largest start, else null), base_labels,
    labels (with those of templates), score (largest containment; 1 with a
    phrase, 0 with nothing).  A notice may hold up to ``slack`` words between
    those of its template.  Labels are sorted and joined by commas, empty
    without any.  Null texts count as empty; null ids and repeated rows stay.
    Columns other than the two named ones are ignored.
    """
    text = text_or_empty(text_col)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        _row_key(id_col, text).alias("row"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"),
        F.when(_may_hold(text, list(phrases)), _words(text)).alias("words"),
    )
    found = F.when(F.col("words").isNotNull(), F.array(*[F.struct(F.lit(label).alias("label"), _places(p).alias("at")) for p, label in phrases.items()]))
    rows = rows.select("doc_id", "row", "n_words", F.filter(found, lambda x: F.size(x["at"]) > 0).alias("found"))
    places = F.flatten(F.transform("found", lambda x: x["at"]))
    rows = rows.select(
        "doc_id",
        "row",
        "n_words",
        F.greatest(F.size(places), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.coalesce(F.transform("found", lambda x: x["label"]), _strings([])))).alias("base"),
    )
    met = license_blocks(docs, templates, containment, id_col, text_col, slack)
    met = met.groupBy("row").agg(F.collect_set("label").alias("more"), F.max("containment").alias("best"))
    both = rows.alias("r").join(met.alias("m"), F.expr("r.row <=> m.row"), "left")
    return both.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("more", _strings([])))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
