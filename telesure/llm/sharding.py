"""Shards of near-equal bytes by histogram sort.

Texts are ordered by a hash, so that equal texts are neighbours, then by a
hash of their id.  Rounds of exact byte counts below candidate boundaries,
taken over all partitions, narrow each boundary until it meets the
tolerance.  Only then do the texts move, once, each to its final place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesure.llm.common import text_or_empty, write_stage

_TOP = 1 << 128
_TEXT = 1 << 64  # as many keys share a text hash
_SIGN = np.uint64(1 << 63)


def _keys(text_hash: np.ndarray, id_hash: np.ndarray) -> np.ndarray:
    """Pairs of signed hashes as 16-byte strings in the order of the pairs."""
    both = np.empty((len(text_hash), 2), ">u8")
    both[:, 0] = text_hash.astype(np.int64).view(np.uint64) ^ _SIGN
    both[:, 1] = id_hash.astype(np.int64).view(np.uint64) ^ _SIGN
    return both.reshape(-1).view("S16")


def _as_keys(bounds: list[int]) -> np.ndarray:
    return np.frombuffer(b"".join(b.to_bytes(16, "big") for b in bounds), "S16")


class _Histogram(NamedTuple):
    """Exact counts between sorted probes; interval i ends below probe i."""

    size_below: np.ndarray
    rows_below: np.ndarray
    one_key: np.ndarray  # whether the rows of an interval share one key


def _histogram(sized: DataFrame, probes: list[int]) -> _Histogram:
    keys = _as_keys(probes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            own = np.sort(_keys(b["text_hash"].to_numpy(), b["id_hash"].to_numpy()))
            order = np.argsort(_keys(b["text_hash"].to_numpy(), b["id_hash"].to_numpy()), kind="stable")
            edges = np.searchsorted(own, keys, "left")
            first = np.concatenate([[0], edges])
            last = np.concatenate([edges, [len(own)]])
            at = np.flatnonzero(last > first)
            size = np.concatenate([[0], np.cumsum(b["size"].to_numpy()[order])])
            yield pa.record_batch(
                {
                    "at": pa.array(at, pa.int64()),
                    "size": pa.array(size[last[at]] - size[first[at]], pa.int64()),
                    "rows": pa.array((last - first)[at], pa.int64()),
                    "low": pa.array([k.ljust(16, b"\0") for k in own[first[at]].tolist()], pa.binary()),
                    "high": pa.array([k.ljust(16, b"\0") for k in own[last[at] - 1].tolist()], pa.binary()),
                }
            )

    parts = sized.mapInArrow(count, "at long, size long, rows long, low binary, high binary")
    found = parts.groupBy("at").agg(F.sum("size"), F.sum("rows"), F.min("low") == F.max("high")).collect()
    size, rows, one_key = (np.zeros(len(keys) + 1, t) for t in (np.int64, np.int64, bool))
    for at, *x in found:
        size[at], rows[at], one_key[at] = x
    return _Histogram(np.cumsum(size), np.cumsum(rows), one_key)


def _splitters(
    sized: DataFrame, total: int, n_shards: int, per_shard: int, tolerance: int, probes: int
) -> tuple[list[int], list[int]]:
    """Boundaries between ranges of near-equal bytes, ``per_shard`` to a shard, and the rows below each.

    Copies of a text stay in one shard, unless they outweigh it.
    """
    parts = n_shards * per_shard
    goals = {i: total * i // parts for i in range(1, parts)}
    bracket = {i: ((0, 0), (_TOP - 1, total)) for i in goals}
    chosen: dict[int, tuple[int, int]] = {}
    while open_goals := [i for i in goals if i not in chosen]:
        asked: set[int] = set()
        for i in open_goals:
            (a, below_a), (b, below_b) = bracket[i]
            # Hashes spread evenly: probe around the place where the goal should lie.
            guess = a + (b - a) * (goals[i] - below_a) // max(1, below_b - below_a)
            step = max(1, (b - a) // (probes * probes))
            near = [guess + step * (k - probes // 2) for k in range(probes)]
            near += [a + (b - a) * k // (probes + 1) for k in range(1, probes + 1)]
            if b - a > (_TEXT if i % per_shard == 0 else 4 * _TEXT):
                near = [p // _TEXT * _TEXT for p in near]  # between texts, not within the copies of one
            asked.update([a, b], (p for p in near if a < p < b))
        order = sorted(asked)
        counts = _histogram(sized, order)
        for i in open_goals:
            at = min(max(1, int(np.searchsorted(counts.size_below[:-1], goals[i]))), len(order) - 1)
            ends = [(order[k], int(counts.size_below[k]), int(counts.rows_below[k])) for k in (at - 1, at)]
            best = min(ends, key=lambda p: abs(p[1] - goals[i]))
            one_text = ends[0][0] % _TEXT == 0 and _TEXT - 1 <= ends[1][0] - ends[0][0] <= _TEXT
            together = i % per_shard == 0 and one_text and ends[1][1] - ends[0][1] <= total // n_shards
            if together or abs(best[1] - goals[i]) <= tolerance or counts.one_key[at] or ends[0][1] == ends[1][1]:
                chosen[i] = best[0], best[2]
            bracket[i] = ends[0][:2], ends[1][:2]
    # A shard's own boundaries may have moved past some of those inside it.
    places = []
    for first in range(0, parts, per_shard):
        low, high = (chosen.get(i) for i in (first, first + per_shard))
        inside = sorted(chosen[i] for i in range(first + 1, first + per_shard))
        places += [low] if low else []
        places += [min(max(p, low or p), high or p) for p in inside]
    return [p[0] for p in places], [p[1] for p in places]


def balanced_shards(
    docs: DataFrame,
    n_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_overhead: int = 16,
    tolerance: float = 0.002,
    part_bytes: int = 64 << 20,
    probes: int = 8,
) -> DataFrame:
    """One row per document: doc_id, text, size, shard, slot.

    ``size`` is the text's UTF-8 bytes plus ``row_overhead``.  Equal texts
    share a shard, unless they outweigh one.  The sizes of shards differ by
    about ``tolerance`` of a shard and one group of equal texts.  Slots
    count the rows of a shard from 0 without gaps.  Each shard is laid out by
    several tasks of about ``part_bytes``.  Null texts count as empty and
    stay null.  Rows repeated with id and text are inseparable.  With fewer
    rows than shards some shards are empty; an empty table gives an empty
    result.  Columns other than the two named ones are ignored.
    """
    text = text_or_empty(text_col)
    keyed = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        (F.octet_length(text) + row_overhead).cast("long").alias("size"),
        F.xxhash64(text).alias("text_hash"),
        F.xxhash64(F.col(id_col)).alias("id_hash"),
    )
    sized = write_stage(keyed.select("size", "text_hash", "id_hash"), "shard-sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_shard = max(1, -(-total // (n_shards * part_bytes)), -(-4 * tasks // n_shards))
    parts = n_shards * per_shard
    bounds, below = _splitters(sized, total, n_shards, per_shard, int(total / n_shards * tolerance), probes)
    splits, below = _as_keys(bounds), np.array([0, *below], np.int64)
    shard_start = below[::per_shard]

    @F.pandas_udf("int")
    def part_of(text_hash: pd.Series, id_hash: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splits, _keys(text_hash.to_numpy(), id_hash.to_numpy()), "right").astype(np.int32))

    @F.pandas_udf("long")
    def slot_before(part: pd.Series) -> pd.Series:
        p = part.to_numpy()
        return pd.Series(below[p] - shard_start[p // per_shard])

    in_part = Window.partitionBy("part").orderBy("text_hash", "id_hash", "doc_id")
    placed = keyed.withColumn("part", part_of("text_hash", "id_hash")).repartition(max(tasks, parts // 4), "part")
    return placed.withColumn("nth", F.row_number().over(in_part)).select(
        "doc_id",
        "text",
        "size",
        F.floor(F.col("part") / per_shard).cast("int").alias("shard"),
        (slot_before("part") + F.col("nth") - 1).alias("slot"),
    )
