"""How the sources of a corpus differ in their words.

Words are counted by single-pass in-memory indexing: a task keeps postings in
memory until they fill their share, then sends them off as runs sorted by
term, and goes on with an empty index.  Runs meet again by the hash of the
term, where a heap merges them into frequencies.  Only terms cross the
network, never texts, and a term arrives once from each run and source
however often it occurs.

Sources are compared by their smoothed term shares.  Two sources that both
lack a term differ there by a constant, so only the terms that one of them
has are streamed, as corrections of that constant.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telesure.llm.common import write_stage

#: ASCII letters in lower case and all bytes of other characters stay, the rest separates terms.
_LETTERS = bytes(b | 0x20 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

#: Shares are whole numbers of this unit, and every count is raised by this number.
_UNIT = 1_000_000_000
_EXTRA = 5

#: Language and term, documents, and occurrences by source.
Entry = tuple[tuple[bytes, bytes], int, list[tuple[bytes, int]]]


def terms(text: bytes, piece_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a text, some pieces of a long one at a time; no term is cut."""
    start = 0
    while start < len(text):
        end = start + piece_bytes
        while end < len(text) and _LETTERS[text[end]] != 32:
            end += 1
        yield text[start:end].translate(_LETTERS).split()
        start = end


class _Index:
    """Postings in memory: documents with each term by language, occurrences by language and source."""

    def __init__(self) -> None:
        self.documents: dict[bytes, Counter] = defaultdict(Counter)
        self.occurrences: dict[bytes, dict[bytes, Counter]] = defaultdict(lambda: defaultdict(Counter))

    def add(self, lang: bytes, source: bytes, text: bytes) -> int:
        """Add a document; returns how many postings it created."""
        occurrences = self.occurrences[lang][source]
        before, seen = len(occurrences), set()
        for words in terms(text):
            occurrences.update(words)
            seen.update(words)
        occurrences[b""] = 0  # no term is empty: this posting shows that the source exists
        self.documents[lang].update(seen)
        return len(occurrences) - before

    def runs(self, shards: int, chunk: int) -> Iterator[pa.RecordBatch]:
        """The postings as one run per shard and language, each in term order, in chunks of ``chunk`` postings or few more."""
        for lang, sources in self.occurrences.items():
            postings: dict[bytes, list[int]] = defaultdict(list)
            for i, counts in enumerate(sources.values()):
                for posting in counts.items():
                    postings[posting[0]] += i, posting[1]
            by_shard: list[list[bytes]] = [[] for _ in range(shards)]
            for term in sorted(postings):
                by_shard[crc32(term) % shards].append(term)
            for shard, words in enumerate(by_shard):
                ends = np.cumsum([len(postings[t]) // 2 for t in words])
                for part in np.split(np.array(words, object), np.flatnonzero(np.diff(ends // chunk)) + 1) if words else ():
                    lists = [postings[t] for t in part]
                    flat = np.fromiter(chain.from_iterable(lists), np.int64)
                    row = [shard, lang, part[0], list(part), [self.documents[lang][t] for t in part], [len(p) // 2 for p in lists], list(sources), flat[::2], flat[1::2]]
                    yield pa.record_batch([pa.array([v], t) for v, t in zip(row, _RUN.types)], schema=_RUN)


_RUN = pa.schema(
    {
        "shard": pa.int32(),
        "lang": pa.binary(),
        "first": pa.binary(),
        "terms": pa.list_(pa.binary()),
        "documents": pa.list_(pa.int64()),
        "n_sources": pa.list_(pa.int64()),
        "names": pa.list_(pa.binary()),
        "sources": pa.list_(pa.int64()),
        "occurrences": pa.list_(pa.int64()),
    }
)


def _entries(run: dict) -> Iterator[Entry]:
    postings = zip(map(run["names"].__getitem__, run["sources"]), run["occurrences"])
    for term, documents, n in zip(run["terms"], run["documents"], run["n_sources"]):
        yield (run["lang"], term), documents, list(islice(postings, n))


def merged(chunks: Iterable[dict]) -> Iterator[Entry]:
    """All entries in key order; ``chunks`` are sorted inside and arrive in the order of their first terms.

    The heap holds only chunks that overlap: whatever lies before the next
    chunk's first term is final.
    """
    heap: list[tuple[tuple[bytes, bytes], int, Entry, Iterator[Entry]]] = []

    def before(limit: tuple | None) -> Iterator[Entry]:
        while heap and (limit is None or heap[0][0] < limit):
            _, nth, entry, rest = heap[0]
            yield entry
            following = next(rest, None)
            if following is None:
                heapq.heappop(heap)
            else:
                heapq.heapreplace(heap, (following[0], nth, following, rest))

    for nth, chunk in enumerate(chunks):
        yield from before((chunk["lang"], chunk["first"]))
        entries = _entries(chunk)
        entry = next(entries)
        heapq.heappush(heap, (entry[0], nth, entry, entries))
    yield from before(None)


def term_frequencies(
    docs: DataFrame,
    least_documents: int = 30,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    max_postings: int = 1_000_000,
    chunk: int = 8192,
) -> DataFrame:
    """One row per language and frequent term: lang, term, counts (source to occurrences).

    Terms are runs of letters, where every character beyond ASCII is a
    letter and only A-Z are lower-cased.  A term is frequent with
    ``least_documents`` documents of its language.  The empty term lists all
    sources of a language with a count of 0, those without terms included.  A
    task keeps about ``max_postings`` postings in memory.  Null columns count as
    empty.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(n) for n, c in (("lang", lang_col), ("source", source_col), ("text", text_col))])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = _Index(), 0
        for b in batches:
            for lang, source, text in zip(b["lang"], b["source"], b["text"]):
                size += block.add(lang.as_py(), source.as_py(), text.as_py())
                if size >= max_postings:
                    yield from block.runs(shards, chunk)
                    block, size = _Index(), 0
        yield from block.runs(shards, chunk)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for (lang, term), entries in groupby(merged(r for b in batches for r in b.to_pylist()), itemgetter(0)):
            documents, counts = 0, {}
            for _, n, postings in entries:
                documents += n
                for source, occurrences in postings:
                    counts[source] = counts.get(source, 0) + occurrences
            if not term or documents >= least_documents:
                rows.append((lang, term, list(counts.items())))
            if len(rows) == 1000:
                yield _frequency_batch(rows)
                rows = []
        if rows:
            yield _frequency_batch(rows)

    lists = "terms array<binary>, documents array<long>, n_sources array<long>, names array<binary>, sources array<long>, occurrences array<long>"
    runs = plain.mapInArrow(index, f"shard int, lang binary, first binary, {lists}")
    runs = runs.repartition(shards, "shard").sortWithinPartitions("lang", "first")
    found = runs.mapInArrow(merge, "lang binary, term binary, counts map<binary,long>")
    return found.select(F.col("lang").cast("string").alias("lang"), F.col("term").cast("string").alias("term"), F.col("counts").cast("map<string,long>").alias("counts"))


def _frequency_batch(rows: list[tuple]) -> pa.RecordBatch:
    lang, term, counts = zip(*rows)
    return pa.record_batch({"lang": pa.array(lang, pa.binary()), "term": pa.array(term, pa.binary()), "counts": pa.array(counts, pa.map_(pa.binary(), pa.int64()))})


def smoothed_share(count: Column, total: Column, n_terms: Column) -> Column:
    """Share of a term in a group, in whole parts of 10**9 and never 0; exact at any size."""
    raised = (count + _EXTRA).cast("decimal(20,0)") * F.lit(_UNIT).cast("decimal(10,0)")
    return F.call_function("div", raised, (total + _EXTRA * n_terms).cast("decimal(20,0)")) + 1


def _pair_corrections(batches: Iterator[pa.RecordBatch], held_cells: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Add up, per pair of sources, how far the terms that either has differ from the constant.

    A row holds a term's share in every source of its language, the share
    that a source without the term has, and which sources have it.  A term
    that both sources have would be counted from either side, so there each
    side counts half; sums are kept doubled to stay whole.
    """
    sums: dict[str, dict[int, np.ndarray]] = defaultdict(dict)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, rows in sums.items():
            for a, row in rows.items():
                b = np.flatnonzero(row)
                yield pa.record_batch({"lang": pa.array([lang] * len(b), pa.string()), "a": np.full(len(b), a, np.int32), "b": b.astype(np.int32), "doubled": row[b]})
        sums.clear()

    cells = 0
    for batch in batches:
        for lang, column in groupby(range(batch.num_rows), lambda i, langs=batch["lang"].to_pylist(): langs[i]):
            column = list(column)
            part = batch.slice(column[0], len(column))
            share, absent, has = (part[c].flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) for c in ("share", "absent", "has"))
            for a in np.flatnonzero(has.any(0)):
                rows = has[:, a]
                mine, zero = share[rows, a][:, None], absent[rows, a][:, None]
                changed = np.abs(mine - share[rows]) - np.abs(zero - absent[rows])
                row = (changed * np.where(has[rows], 1, 2)).sum(0)
                if a not in sums[lang]:
                    sums[lang][a] = np.zeros(len(row), np.int64)
                    cells += len(row)
                sums[lang][a] += row
                if cells >= held_cells:
                    yield from flush()
                    cells = 0
    yield from flush()


def source_divergence(
    docs: DataFrame, least_documents: int = 30, top_terms: int = 50, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """One row per compared item: lang, source, part, item, value, rank.

    Part "pair" lists, for each source of a language, all other sources of it
    by the sum of differences of their term shares, largest first.  Part
    "term" lists the ``top_terms`` terms whose share in the source exceeds
    that in its language most.  Shares are smoothed whole parts of 10**9 over
    the frequent terms of the language, as in ``smoothed_share``; ties are
    ranked in byte order.

    Null and empty columns are one value: ''.  A language without frequent
    terms has pairs of value 0; a language with one source has no pairs.
    Repeated rows count as often as they occur, other columns are ignored,
    and an empty table gives no rows.
    """
    found = write_stage(term_frequencies(docs, least_documents, lang_col, source_col, text_col), "term-frequencies")
    frequent = found.where("term <> ''")
    sources = found.where("term = ''").select("lang", F.explode(F.map_keys("counts")).alias("source"))
    totals = frequent.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = frequent.groupBy("lang").agg(F.count("*").alias("n_terms"))
    # One row per language, as long as its list of sources.
    known = sources.join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0, ["total", "n_terms"])
    langs = known.groupBy("lang", "n_terms").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("lang_total"))
    langs = write_stage(langs, "source-totals")

    size = F.col("n_terms")
    absent = F.transform("sources", lambda s: smoothed_share(F.lit(0), s["total"], size))
    count = lambda s: F.coalesce(F.try_element_at("counts", s["source"]), F.lit(0))
    shares = frequent.join(langs, "lang").select(
        "lang",
        "term",
        "sources",
        F.transform("sources", lambda s: smoothed_share(count(s), s["total"], size)).alias("share"),
        absent.alias("absent"),
        F.transform("sources", lambda s: count(s) > 0).alias("has"),
        smoothed_share(F.aggregate(F.map_values("counts"), F.lit(0).cast("long"), lambda a, b: a + b), F.col("lang_total"), size).alias("lang_share"),
    )

    listed = shares.select("lang", F.col("term").alias("item"), "lang_share", F.explode(F.arrays_zip("sources", "share", "has")).alias("s"))
    higher = listed.where("s.has and s.share > lang_share").select(
        "lang", F.col("s.sources.source").alias("source"), F.lit("term").alias("part"), "item", (F.col("s.share") - F.col("lang_share")).alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = higher.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    corrections = shares.select("lang", "share", "absent", "has").mapInArrow(_pair_corrections, "lang string, a int, b int, doubled long")
    both_ways = corrections.select("lang", "doubled", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    corrected = both_ways.groupBy("lang", "p.a", "p.b").agg(F.sum("doubled").alias("doubled"))
    each = langs.select("lang", "n_terms", "sources", F.posexplode(F.when(size > 0, absent).otherwise(F.transform("sources", lambda s: F.lit(0).cast("long")))).alias("a", "absent_a"))
    constant = each.select("*", F.posexplode("sources").alias("b", "other")).where("a <> b")
    constant = constant.select("lang", "a", "b", F.col("sources")[F.col("a")]["source"].alias("source"), F.col("other.source").alias("item"), "n_terms", "absent_a")
    other = each.select("lang", F.col("a").alias("b"), F.col("absent_a").alias("absent_b"))
    pairs = constant.join(other, ["lang", "b"]).join(corrected, ["lang", "a", "b"], "left")
    value = F.col("n_terms") * F.abs(F.col("absent_a") - F.col("absent_b")) + F.call_function("div", F.coalesce("doubled", F.lit(0)), F.lit(2))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(top)
