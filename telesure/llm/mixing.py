"""Sources interleaved to target weights by Pfair scheduling.

Documents of a source form blocks.  With weight w, block k of a source is
released at slot floor(k / w) and due by slot ceil((k + 1) / w).  Each slot
goes to the released block with the earliest deadline, which keeps every
source within one block of its share at any time.  After a fixed period the
schedule repeats, so one period is planned, however many documents there are.
Weights that are whole parts of the period hold to within a block for good;
others drift by less than a block in each period.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_Source = str | None

#: Slots after which the schedule repeats.
PERIOD = 1 << 20


class Mix(NamedTuple):
    """The slots of one period, which hold for all."""

    period: int
    blocks: dict[_Source, int]
    slots: dict[_Source, np.ndarray]  # of a source's blocks within the period
    parts: dict[_Source, int]  # blocks of a source in a full period

    def planned(self, source: _Source, block: np.ndarray) -> np.ndarray:
        """Slot of each block if no source ever ended."""
        rounds, nth = np.divmod(block, self.parts[source])
        return rounds * self.period + self.slots[source][nth]

    def slot(self, source: _Source, block: np.ndarray) -> np.ndarray:
        """Slot of each block; slots that ended sources leave empty are closed up."""
        planned = self.planned(source, np.asarray(block, np.int64))
        rounds, rest = np.divmod(planned, self.period)
        empty = np.zeros_like(planned)
        for s, n in self.blocks.items():
            if len(planned) and self.planned(s, np.array([n - 1]))[0] < planned.max():
                empty += np.maximum(rounds * self.parts[s] + np.searchsorted(self.slots[s], rest) - n, 0)
        return planned - empty


def plan_mix(blocks: Mapping[_Source, int], weights: Mapping[_Source, float], period: int = PERIOD) -> Mix:
    """Schedule one period, or less where all blocks are placed before its end.

    A weight of less than two slots in a period counts as two.
    """
    left = {s: blocks[s] for s in sorted(blocks, key=lambda s: (s is not None, s or "")) if blocks[s]}
    if 2 * len(left) > period:
        raise ValueError("too many sources for the period")
    names = list(left)
    exact = [Fraction(weights[s]) for s in names]
    exact = [max(w, 2 * sum(exact) / period) for w in exact]
    scale = math.lcm(*(w.denominator for w in exact))
    whole = [int(w * scale) for w in exact]
    total, slots, todo = sum(whole), [array("q") for _ in names], set(range(len(names)))
    # Each source has its next block in one of the two heaps.
    released, later = [(-(-total // w), i) for i, w in enumerate(whole)], []
    heapq.heapify(released)
    for slot in range(period if names else 0):
        while later and later[0][0] <= slot:
            i = heapq.heappop(later)[1]
            heapq.heappush(released, (-(-(len(slots[i]) + 1) * total // whole[i]), i))
        i = heapq.heappop(released)[1]
        slots[i].append(slot)
        heapq.heappush(later, (len(slots[i]) * total // whole[i], i))
        if len(slots[i]) == left[names[i]]:
            todo.discard(i)
            if not todo:
                break
    placed = {s: np.array(x, np.int64) for s, x in zip(names, slots)}
    # A plan that ended early has room for every block in its first period.
    return Mix(period, left, placed, {s: len(x) if todo else period for s, x in placed.items()})


def mix_sources(
    docs: DataFrame,
    weights: Mapping[_Source, float] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_docs: int = 16,
    smoothing: float = 0.7,
) -> DataFrame:
    """``docs`` with mix_block, mix_slot and mix_offset: read by (slot, offset), the sources are mixed.

    Each row gets one place and none is lost.  ``weights`` gives a positive
    weight for each source (the null source has the key None); without it,
    and for sources it leaves out, a source weighs its number of documents to
    the power ``smoothing``, so that large sources weigh less than their
    size.  Until the first source ends, every source is within one block of
    its share (see above for over ``PERIOD`` blocks); from then on the others
    keep their order and close up.  Documents of a source come in
    a hashed order of their ids; rows with equal ids are neighbours.  Input columns of the three names are replaced.  An empty
    table gives an empty result.
    """
    columns = [c for c in docs.columns if c not in ("mix_block", "mix_slot", "mix_offset")]
    source = F.col(source_col).cast("string")
    sizes = {r[0]: r[1] for r in docs.groupBy(source.alias("s")).count().collect()}
    given = dict(weights or {})
    if any(w <= 0 for w in given.values()):
        raise ValueError("weights must be positive")
    weight = {s: given.get(s, n**smoothing) for s, n in sizes.items()}
    plan = plan_mix({s: -(-n // block_docs) for s, n in sizes.items()}, weight)
    # Buckets of a source are ranked apart, so a large source is spread over many tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_docs = max(1, sum(sizes.values()) // (4 * tasks))
    buckets = {s: -(-n // bucket_docs) for s, n in sizes.items()}

    @F.pandas_udf("long")
    def bucket_of(s: pd.Series, h: pd.Series) -> pd.Series:
        n = s.map(lambda x: buckets[None if pd.isna(x) else x]).to_numpy(np.int64) if len(s) else np.zeros(0, np.int64)
        return pd.Series((h.to_numpy(np.int64) & 0x7FFFFFFF) % np.maximum(n, 1))

    @F.pandas_udf("long")
    def slot_of(s: pd.Series, block: pd.Series) -> pd.Series:
        out = np.zeros(len(s), np.int64)
        for name, at in s.groupby(s, dropna=False).indices.items():
            out[at] = plan.slot(None if pd.isna(name) else name, block.to_numpy()[at])
        return pd.Series(out)

    hashable = [c for c, kind in docs.dtypes if c in columns and "map<" not in kind]
    keyed = docs.select(
        F.struct(*columns).alias("row"),
        source.alias("s"),
        F.xxhash64(F.col(id_col)).alias("h"),
        F.xxhash64(*hashable).alias("tie"),
    ).withColumn("bucket", bucket_of("s", "h"))
    before = Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = keyed.groupBy("s", "bucket").count()
    starts = counts.select("s", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    in_bucket = Window.partitionBy("s", "bucket").orderBy("h", "tie")
    ranked = keyed.withColumn("nth", F.row_number().over(in_bucket) - 1).alias("k").join(
        starts.alias("b"), F.expr("k.s <=> b.s AND k.bucket = b.bucket")
    )
    rank = F.col("start") + F.col("nth")
    placed = ranked.select("row", F.col("k.s").alias("s"), F.floor(rank / block_docs).alias("mix_block"), (rank % block_docs).cast("int").alias("mix_offset"))
    return placed.select("row.*", "mix_block", slot_of("s", "mix_block").alias("mix_slot"), "mix_offset")


def in_mixed_order(docs: DataFrame, weights: Mapping[_Source, float] | None = None, source_col: str = "source") -> DataFrame:
    """``docs`` sorted so that whoever reads them in order gets the mix, all columns kept."""
    mixed = mix_sources(docs, weights, source_col=source_col)
    return mixed.orderBy("mix_slot", "mix_offset").select(*docs.columns)
