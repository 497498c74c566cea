"""Windows of symbols that occur more than once in a corpus.

Every window of a fixed length belongs to the smallest hash of the short
anchors in it.  Consecutive windows with the same anchor form a path, and
equal windows always lie in paths of the same anchor.  So only one row per
path moves, not one per window: paths that are equal as a whole are settled
at once, and only where different paths share an anchor are single windows
looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesure.llm.common import RollingHash, text_or_empty, text_slices, write_stage

#: From the bytes and row offsets of some texts to the values of their symbols and the symbols' row offsets.
Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_INDEX_BITS = 24
_SEGMENT = 1 << 22


class Paths(NamedTuple):
    row: np.ndarray
    start: np.ndarray  # first symbol of the first window, within the row
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray  # hash of all symbols of the path


def find_paths(rolling: RollingHash, at: np.ndarray, window: int, anchor: int) -> Paths:
    """Paths of the rows whose symbols lie between the offsets ``at``."""
    hashes = rolling.windows(anchor)
    width = window - anchor + 1
    n = len(hashes) - width + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Paths(none, none, none, none, none)
    index = np.uint64((1 << _INDEX_BITS) - 1)
    owner = np.empty(n, np.int64)
    for lo in range(0, n, _SEGMENT):  # an index within a segment fits the low bits
        part = hashes[lo : lo + _SEGMENT + width - 1]
        least, reach = (part & ~index) | np.arange(len(part), dtype=np.uint64), 1
        while 2 * reach <= width:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        if reach < width:
            least = np.minimum(least[: len(part) - width + 1], least[width - reach :])
        owner[lo : lo + len(least)] = (least & index).astype(np.int64) + lo
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[:n]
    inside = np.arange(n) + window <= at[row + 1]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (row[1:] != row[:-1])]) & inside
    start = np.flatnonzero(new)
    ends = np.concatenate([start[1:], [n]])
    ends = np.minimum(ends, at[row[start] + 1] - window + 1)
    content = rolling.ranges(start, ends - 1 + window)
    return Paths(row[start], start - at[row[start]], ends - start, hashes[owner[start]].view(np.int64), content.view(np.int64))


def _lists(row: np.ndarray, rows: int, **columns: np.ndarray) -> pa.ListArray:
    ends = pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], list(columns)))


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, text and text_hash; the two names tell a text's rows from those of others."""
    text = text_or_empty(text_col)
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))


class Shared(NamedTuple):
    """What is known of the paths that share an anchor with another."""

    texts: DataFrame  # doc, id, text_hash
    settled: DataFrame  # doc, start, windows: every window is repeated
    open: DataFrame  # doc, start, windows, anchor, rivals: one of each different path


def shared_paths(texts: DataFrame, symbols: Symbols, window: int, anchor: int, later_only: bool = False) -> Shared:
    """Sort the paths of ``texts`` (as of ``keyed_texts``) into settled and open ones.

    With ``later_only``, of equal paths the first in the order of the input
    is not settled, and rows repeated with id and text count once.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, data, offsets in text_slices(b["text"], 1 << 18):
                values, at = symbols(data, offsets)
                p = find_paths(RollingHash(values), at, window, anchor)
                rows = len(offsets) - 1
                paths = _lists(p.row, rows, start=p.start, windows=p.windows, anchor=p.anchor, content=p.content)
                out = pa.record_batch({"id": b["id"].slice(first, rows), "text_hash": b["text_hash"].slice(first, rows), "paths": paths})
                yield out.filter(pa.array(np.diff(np.searchsorted(p.row, np.arange(rows + 1))) > 0))

    kind = "array<struct<start:long,windows:long,anchor:long,content:long>>"
    found = texts.mapInArrow(cut, f"id long, text_hash long, paths {kind}")
    if later_only:
        found = found.dropDuplicates(["id", "text_hash"])
    found = write_stage(found.withColumn("doc", F.monotonically_increasing_id()), "paths")
    paths = found.select("doc", F.inline("paths"))
    first = F.min(F.struct("doc", "start"))
    counts = paths.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
    counts = counts.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed"))
    # Written first: Spark can then split a frequent anchor over several tasks of the join.
    counts = write_stage(counts, "shared-anchors")
    shared = write_stage(paths.join(counts, "anchor"), "shared-paths")
    copies = shared.groupBy("anchor", "content").agg(F.count("*").alias("copies"), first.alias("first"), F.first("windows").alias("windows"), F.first("mixed").alias("mixed"))
    copies = write_stage(copies, "path-copies")
    settled = shared.join(copies.where("copies > 1").select("anchor", "content", "first"), ["anchor", "content"])
    if later_only:
        settled = settled.where(F.struct("doc", "start") != F.col("first"))
    rivals = write_stage(copies.where("mixed").groupBy("anchor").agg(F.count("*").alias("rivals")), "anchor-rivals")
    different = copies.where("mixed").join(rivals, "anchor").select("first.doc", "first.start", "windows", "anchor", "rivals")
    return Shared(found.select("doc", "id", "text_hash"), settled.select("doc", "start", "windows"), different)


def with_paths(texts: DataFrame, shared: Shared, paths: DataFrame) -> DataFrame:
    """Texts that hold some of ``paths`` (doc, ...), with those in a list."""
    columns = F.struct(*paths.columns)
    lists = paths.join(shared.texts, "doc").groupBy("id", "text_hash").agg(F.collect_list(columns).alias("paths"))
    return texts.alias("t").join(lists.alias("l"), F.expr("t.id <=> l.id AND t.text_hash = l.text_hash")).select("text", "paths")


def repeated_edges(texts: DataFrame, symbols: Symbols, window: int, later_only: bool = False) -> DataFrame:
    """Single windows (doc, start, windows = 1) of listed paths that occur in several places."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, data, offsets in text_slices(b["text"], 1 << 18):
                values, at = symbols(data, offsets)
                hashes = RollingHash(values).windows(window)
                lists = b["paths"].slice(first, len(offsets) - 1)
                p = lists.flatten()
                doc, start, n = (p.field(c).to_numpy() for c in ("doc", "start", "windows"))
                row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                which = np.repeat(np.arange(len(n)), n)
                place = start[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
                yield pa.record_batch({"doc": doc[which], "start": place, "edge": hashes[at[row[which]] + place].view(np.int64)})

    found = write_stage(texts.mapInArrow(edges, "doc long, start long, edge long"), "edges")
    place = F.struct("doc", "start")
    seen = found.groupBy("edge").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high")
    seen = write_stage(seen, "repeated-edges")
    repeated = found.join(seen, "edge")
    if later_only:
        repeated = repeated.where(place != F.col("low"))
    return repeated.select("doc", "start", F.lit(1).cast("long").alias("windows"))


def covered_runs(paths: list[dict] | None, window: int) -> list[tuple[int, int]]:
    """Maximal runs [start, end) of symbols that the windows of some paths cover."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((p["start"], p["start"] + p["windows"] - 1 + window) for p in paths or ()):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def with_runs(texts: DataFrame, shared: Shared, repeated: DataFrame) -> DataFrame:
    """Every text (id, text) with the list of its repeated windows, null without any."""
    lists = repeated.join(shared.texts, "doc").groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "windows")).alias("paths"))
    same = F.expr("t.id <=> l.id AND t.text_hash = l.text_hash")
    return texts.alias("t").join(lists.alias("l"), same, "left").select("t.id", "text", "paths")
