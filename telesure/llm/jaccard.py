"""Texts that share most of their word shingles, by a MinHash LSH forest.

Each tree of the forest sorts the texts by a sequence of MinHash values, so
that it is a prefix tree whose branches are runs of neighbours.  Texts on one
branch meet.  Long prefixes are selective but miss pairs, so prefixes are
shortened, always in the tree where that brings the fewest new meetings, until
a pair at the threshold meets in some tree with the target recall.  Whoever
meets is compared by full sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesure.llm.common import RollingHash, mix64, text_or_empty, text_slices, words_of, write_stage
from telesure.llm.linking import grouped, links_in_buckets, meetings


def shorten_prefixes(meetings: np.ndarray, threshold: float, recall: float) -> np.ndarray:
    """Prefix length of each tree at which a pair at the threshold is found with the recall.

    ``meetings[t, d]`` counts the pairs that share d + 1 values in tree t.
    The next value dropped is the one that costs the fewest new meetings for
    the chance it adds.  One value is left in each tree, whatever the recall.
    """
    trees, depth = meetings.shape
    lengths = np.full(trees, depth)
    while np.prod(1 - threshold**lengths) > 1 - recall and lengths.max() > 1:
        shorter = np.maximum(lengths - 1, 1)
        new = meetings[np.arange(trees), shorter - 1] - meetings[np.arange(trees), lengths - 1] + 1.0
        gain = np.log1p(-(threshold**lengths)) - np.log1p(-(threshold**shorter))
        cost = np.where(lengths > 1, new / np.maximum(gain, 1e-300), np.inf)
        lengths[np.argmin(cost)] -= 1
    return lengths


def _runs(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[pa.RecordBatch]:
    """Pairs on each branch (tree, length, pairs), from signatures in sorted order."""
    pairs: dict[int, np.ndarray] = {}
    last, open_runs = None, np.zeros(depth, np.int64)
    for b in batches:
        if not len(b["tree"]):
            continue
        rows = np.column_stack([b["tree"].to_numpy(), *(b[f"p{d}"].to_numpy() for d in range(depth))])
        if last is None:
            last = rows[0] - 1
        new = np.concatenate([last[None], rows])
        # A prefix hash covers all values before it, so equal hashes mean equal prefixes.
        fresh = (new[1:, 1:] != new[:-1, 1:]) | (new[1:, :1] != new[:-1, :1])
        nth, last = np.arange(len(rows)), rows[-1]
        for d in range(depth):
            began = np.maximum.accumulate(np.where(fresh[:, d], nth, -1))
            before = np.where(began < 0, nth + open_runs[d], nth - began)  # neighbours already on the branch
            open_runs[d] = before[-1] + 1
            for tree in np.unique(rows[:, 0]):
                pairs.setdefault(int(tree), np.zeros(depth, np.int64))[d] += before[rows[:, 0] == tree].sum()
    for tree, counts in pairs.items():
        yield pa.record_batch({"tree": pa.array([tree] * depth, pa.int64()), "length": pa.array(range(depth), pa.int64()), "pairs": counts})


def count_meetings(nodes: DataFrame, trees: int, depth: int) -> np.ndarray:
    """Pairs that share each prefix length of each tree, from rows with all prefix hashes in ``keys``.

    The sorted signatures are cut into ranges, so a crowded branch is spread
    over many tasks; pairs over a cut are not counted.  The counts only
    decide which tree is cheaper.
    """
    prefixes = [F.get("keys", F.col("tree") * depth + d).alias(f"p{d}") for d in range(depth)]
    rows = nodes.select("keys", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")).select("tree", *prefixes)
    names = ["tree", *(f"p{d}" for d in range(depth))]
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    forest = rows.repartitionByRange(tasks, *names).sortWithinPartitions(*names)
    counts = forest.mapInArrow(lambda batches: _runs(batches, depth), "tree long, length long, pairs long")
    out = np.zeros((trees, depth))
    for r in counts.groupBy("tree", "length").agg(F.sum("pairs").alias("pairs")).collect():
        out[r["tree"], r["length"]] = r["pairs"]
    return out


def _shingles(data: np.ndarray, offsets: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each text's words, hashes of all shingles, and their offsets by text."""
    _, _, words, at = words_of(data, offsets)
    rolling = RollingHash(words)
    whole = rolling.ranges(at[:-1], at[1:])
    each = rolling.windows(n_words)
    start = np.flatnonzero(np.searchsorted(at, np.arange(len(each)), "right") == np.searchsorted(at, np.arange(len(each)) + n_words - 1, "right"))
    return np.where(at[1:] > at[:-1], whole, 0), each[start], np.searchsorted(start, at)


def _signatures(shingles: np.ndarray, at: np.ndarray, trees: int, depth: int) -> np.ndarray:
    """Hashes of all prefixes of each tree's MinHash values, for texts that all have shingles."""
    rng = np.random.default_rng(7)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(at), trees, depth), np.uint64)
    for t in range(trees):
        key = np.full(len(at), t + 1, np.uint64)
        for d in range(depth):
            a, b = rng.integers(1 << 31, dtype=np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(1 << 32, dtype=np.uint32)
            values = short * a
            values += b
            values ^= values >> np.uint32(15)
            key = mix64(key * np.uint64(31) + np.minimum.reduceat(values, at))
            out[:, t, d] = key
    return out.reshape(len(at), -1)


def similar_sets(values: np.ndarray, offsets: np.ndarray, threshold: float) -> np.ndarray:
    """Matrix of the sets whose Jaccard similarity reaches the threshold."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column) > 1
    kept = shared[column]
    owner, column = owner[kept], (np.cumsum(shared) - 1)[column[kept]]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for lo in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [lo, lo + 4096])
        held = np.zeros((len(sizes), 4096), np.float32)
        held[owner[a:b], column[a:b] - lo] = 1
        common += held @ held.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3


def similar_texts(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    trees: int = 16,
    depth: int = 8,
    recall: float = 0.995,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: doc_id, class_id, n_links, kept.

    Texts are linked when their sets of ``shingle_words`` consecutive words
    (between white space, as written) reach the Jaccard ``threshold``.
    ``n_links`` counts the other rows linked directly, ``class_id`` is the
    smallest id that links lead to, and ``kept`` marks the one row to keep of
    each class.  Shorter texts are linked only to equal ones.  Null texts and
    texts without words are linked to nothing.  Of rows repeated with an id,
    all are marked as the id is.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, data, offsets in text_slices(b["text"]):
                node, shingles, at = _shingles(data, offsets, shingle_words)
                some = at[1:] > at[:-1]
                keys = _signatures(shingles, at[:-1][some], trees, depth)
                length = np.where(some, trees * depth, 0)
                yield pa.record_batch(
                    {
                        "id": b["id"].slice(first, len(node)),
                        "node": pa.array(node.view(np.int64), mask=node == 0),
                        "keys": pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32()), pa.array(keys.reshape(-1).view(np.int64))
                        ),
                    }
                )

    signed = write_stage(texts.mapInArrow(sign, "id long, node long, keys array<long>"), "signatures")
    nodes = signed.where("size(keys) > 0").groupBy("node").agg(F.first("keys").alias("keys"), F.count("*").alias("copies"), F.min("id").alias("id"))
    nodes = write_stage(nodes, "forest")
    lengths = shorten_prefixes(count_meetings(nodes, trees, depth), threshold, recall)
    branch = F.array(*[F.get("keys", F.lit(t * depth + int(n) - 1)) for t, n in enumerate(lengths)])
    nodes = nodes.withColumn("keys", branch)
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    wanted = write_stage(nodes.join(meetings(keyed), "node"), "meetings")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, data, offsets in text_slices(b["text"]):
                node, shingles, at = _shingles(data, offsets, shingle_words)
                sets = [np.unique(shingles[lo:hi]) for lo, hi in zip(at[:-1], at[1:])]
                part = b.slice(first, len(node))
                same = part["node"].to_numpy() == node.view(np.int64)
                ends = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in sets])]), pa.int32())
                payload = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))
                out = {c: part[c] for c in ("node", "copies", "keys", "meets")} | {"payload": payload}
                yield pa.record_batch(out).filter(pa.array(same))

    kinds = dict(wanted.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in ("node", "copies", "keys", "meets")) + ", payload array<long>"
    rows = texts.alias("t").join(wanted.alias("w"), F.expr("t.id <=> w.id")).select("text", "w.node", "copies", "keys", "meets")
    links = links_in_buckets(rows.mapInArrow(spread, schema), lambda values, offsets: similar_sets(values, offsets, threshold))
    out = grouped(signed.select("id", "node"), links)
    return out.select(F.col("id").alias("doc_id"), F.col("group_id").alias("class_id"), "n_links", F.expr("id <=> group_id").alias("kept"))


def drop_similar(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each class of similar texts, all columns kept.

    Texts without words all stay, but for rows repeated with id and text.
    """
    text = text_or_empty(text_col)
    # Input columns travel in a struct, so that none clashes with the key.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(F.xxhash64(F.col(id_col), text).alias("key"), text.alias("text"), row.alias("row"))
    kept = similar_texts(keyed, threshold, id_col="key", text_col="text").where("kept").select(F.col("doc_id").alias("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
