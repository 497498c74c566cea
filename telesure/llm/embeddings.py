"""Near-duplicate vectors, found through an inverted multi-index.

Each half of the vectors has a codebook of its own, and the pairs of a
centroid of either half are the cells of a grid.  A vector visits cells in
the order of their distance, the sum of the distances of its halves, as far
as is needed to meet near-duplicates with the target recall.  Vectors that
meet in a cell are compared exactly.  Vectors of each length have a grid of
their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesure.llm.common import write_stage
from telesure.llm.linking import grouped, links_in_buckets, meetings


class Grid(NamedTuple):
    left: np.ndarray
    right: np.ndarray
    visits: int


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(1), 0)


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids by Lloyd's rounds from random rows."""
    centroids = x[rng.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(10):
        near = _distances(x, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, x)
        n = np.bincount(near, minlength=len(centroids))
        centroids = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centroids)
    return centroids


def nearest_cells(x: np.ndarray, grid: Grid, visits: int) -> np.ndarray:
    """The first ``visits`` cells of each vector, nearest first.

    The v nearest cells lie among the v nearest centroids of either half.
    """
    half = x.shape[1] // 2
    near = []
    for part, book in ((x[:, :half], grid.left), (x[:, half:], grid.right)):
        d = _distances(part, book)
        order = np.argsort(d, 1, kind="stable")[:, :visits]
        near.append((order, np.take_along_axis(d, order, 1)))
    (a, da), (b, db) = near
    both = (da[:, :, None] + db[:, None, :]).reshape(len(x), -1)
    first = np.argsort(both, 1, kind="stable")[:, :visits]
    return np.take_along_axis((a[:, :, None] * len(grid.right) + b[:, None, :]).reshape(len(x), -1), first, 1)


def fit_grid(sample: np.ndarray, cells: int, threshold: float, recall: float, max_visits: int = 16) -> Grid:
    """Codebooks for about ``cells`` cells, and the visits that reach the recall.

    The visits are measured on partners made for the sample at exactly the
    threshold, moved towards other sampled vectors: where the data vary in few
    directions, such pairs are harder to find than those with noise in all.
    """
    rng = np.random.default_rng(11)
    size, half = max(1, round(cells**0.5)), sample.shape[1] // 2
    # The tiny part matters only where the other vector is the same.
    noise = sample[rng.permutation(len(sample))] - sample + 1e-6 * rng.normal(size=sample.shape)
    noise -= (noise * sample).sum(1)[:, None] * sample
    noise /= np.maximum(np.linalg.norm(noise, axis=1), 1e-12)[:, None]
    partner = threshold * sample + (1 - threshold**2) ** 0.5 * noise
    while True:
        grid = Grid(_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng), 1)
        most = min(max_visits, len(grid.left) * len(grid.right))
        mine, other = nearest_cells(sample, grid, most), nearest_cells(partner, grid, most)
        for v in range(1, most + 1):
            met = (mine[:, :v, None] == other[:, None, :v]).any((1, 2))
            if met.mean() >= recall:
                return grid._replace(visits=v)
        size = max(1, size // 2)  # coarser cells need fewer visits


def similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    cell_rows: int = 64,
    max_sample: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are linked when their cosine, in double precision, reaches the
    ``threshold``.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id that links lead to.  Vectors that are
    null or zero, or hold a null or non-finite component, are linked to
    nothing, the others only to vectors of their length.  The codebooks are
    fitted on at most ``max_sample`` vectors of a length, all vectors are
    indexed.  Repeated rows are linked to each other.  Other columns are
    ignored.
    """
    v = F.col(vector_col).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    finite = v.isNotNull() & (F.size(v) > 0) & ~bad & F.exists(v, lambda x: x != 0)
    members = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(F.coalesce(finite, F.lit(False)), v).alias("vector"))
    members = members.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = members.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    distinct = write_stage(distinct.withColumn("length", F.size("vector")), "vectors")
    sizes = sorted((r[0], r[1]) for r in distinct.groupBy("length").count().collect())
    ids = members.select("id", "node")
    if not sizes:
        return ids.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    grids, first_cell, cells_before = {}, {}, 0
    for length, n in sizes:
        if n < 2 * cell_rows:  # a single cell
            grids[length] = Grid(np.zeros((1, length // 2)), np.zeros((1, length - length // 2)), 1)
        else:
            # A hash picks the sample, so it is the same in every run.
            same = distinct.where(F.col("length") == length)
            sample = same.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) <= (max_sample << 20) // n).select("vector").limit(max_sample).toPandas()
            sample = _unit(np.array((sample["vector"].tolist() or same.select("vector").head()), float).reshape(-1, length))
            grids[length] = fit_grid(sample, n // cell_rows, threshold, recall)
        first_cell[length] = cells_before
        cells_before += len(grids[length].left) * len(grids[length].right)
    visits = max(g.visits for g in grids.values())

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths = b["length"].to_numpy()
            for length in np.unique(lengths).tolist():
                same, grid = b.filter(pa.array(lengths == length)), grids[length]
                for lo in range(0, len(same["node"]), 4096):
                    part = same.slice(lo, 4096)
                    x = _unit(part["vector"].flatten().to_numpy().reshape(-1, length))
                    cells = first_cell[length] + nearest_cells(x, grid, grid.visits)
                    cells = np.pad(cells, ((0, 0), (0, visits - grid.visits)), "edge")  # every row needs as many keys
                    lists = pa.FixedSizeListArray.from_arrays(pa.array(cells.reshape(-1)), visits).cast(pa.list_(pa.int64()))
                    payload = pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), length).cast(pa.list_(pa.float64()))
                    yield pa.record_batch({"node": part["node"], "copies": part["copies"], "keys": lists, "payload": payload})

    indexed = write_stage(distinct.mapInArrow(index, "node long, copies long, keys array<long>, payload array<double>"), "cells")
    rows = indexed.join(meetings(indexed.select("node", F.explode(F.array_distinct("keys")).alias("key"))), "node")

    def near(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        x = values.reshape(len(offsets) - 1, -1)
        return x @ x.T >= threshold

    out = grouped(ids, links_in_buckets(rows, near))
    return out.select(F.col("id").alias("vec_id"), "n_links", F.col("group_id").alias("component_id"), F.expr("id <=> group_id").alias("kept"))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1)[:, None]  # keeps squares within range
    return x / np.linalg.norm(x, axis=1)[:, None]
