"""Word differences between sources against plain counting, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from telesure.llm import jobs
from telesure.llm.divergence import merged, source_divergence, term_frequencies, terms

SCHEMA = "lang string, source string, text string, term string, rank int, counts string"


def _rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["Straße", "ÉCOLE", "École", "a", "A", "b2b", "don't", "ab-cd", "x", "yy", "zzz", "über", "naïve", "猫"]
    rows = []
    for i in range(160):
        lang, source = rng.choice(["de", "fr"]), rng.choice(["s1", "s2", "s3", "s10"])
        rows.append((lang, source, " ".join(rng.choices(words, range(1, 15), k=rng.randint(0, 30)))))
    rows += [("de", "silent", None), ("fr", "silent", ""), ("xx", "alone", "rare words"), (None, None, None), ("xx", "other", "12 34")]
    return rows + [("de", "s1", "same words")] * 40 + [("de", "s2", "long " * 30_000)]


def _expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ([v or "" for v in r] for r in rows):
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]
        groups[lang].add(source)
        counts[lang, source].update(found)
        documents[lang].update(set(found))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(c: Counter) -> dict[str, int]:
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        share = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s, p in share.items():
            pairs = [(sum(abs(p[t] - share[o][t]) for t in kept), o) for o in sources - {s}]
            higher = [(p[t] - whole[t], t) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", higher)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, o, v, i + 1) for i, (v, o) in enumerate(items) if part == "pair" or i < top}
    return out


@pytest.mark.parametrize("least, top", [(30, 50), (2, 3), (10_000, 50)])
def test_equals_plain_counting(spark, least, top):
    rows = _rows()
    docs = spark.createDataFrame([(*r, "x", 1, None) for r in rows], SCHEMA).repartition(5)
    found = [tuple(r) for r in source_divergence(docs, least, top).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected(rows, least, top)


def test_small_blocks_give_the_same_frequencies(spark):
    docs = spark.createDataFrame([(*r, "x", 1, None) for r in _rows()], SCHEMA).repartition(3)
    whole, cut = ({(r["lang"], r["term"]): r["counts"] for r in term_frequencies(docs, 2, **o).collect()} for o in ({}, {"max_postings": 7, "chunk": 2}))
    assert whole == cut and ("de", "straße") in whole


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_terms_are_not_cut_between_pieces():
    text = "Äpfel und Birnen, 3 Quitten".encode()
    assert [w.decode() for part in terms(text, 3) for w in part] == ["Äpfel", "und", "birnen", "quitten"]


def test_merge_keeps_the_order_over_runs():
    def chunk(*words: bytes) -> dict:
        ones = [1] * len(words)
        return {"lang": b"", "first": words[0], "terms": words, "documents": ones, "n_sources": ones, "names": [b"s"], "sources": [0] * len(words), "occurrences": ones}

    order = [e[0][1] for e in merged([chunk(b"a", b"d"), chunk(b"a", b"b"), chunk(b"c", b"e"), chunk(b"e")])]
    assert order == [b"a", b"a", b"b", b"c", b"d", b"e", b"e"]


def test_job_columns(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("lang", "source", "text").collect()]
    found = jobs.source_audit(spark, odd_dir)
    assert found.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    assert {tuple(r) for r in found.collect()} == _expected(rows, 30, 50)
