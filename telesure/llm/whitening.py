"""Whitened leading components of a table of vectors.

Two passes over the vectors give their sums and then the covariance of the
centred vectors, so large means cost no precision.  Only these sums, whose
size depends on the number of dimensions alone, reach the driver.  The leading
eigenvectors go out to all tasks, which project their rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesure.llm.common import write_stage
from telesure.llm.eigen import leading_eigenvectors


class Fit(NamedTuple):
    """What is known of the vectors of one length."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # each unit vector divided by the root of its eigenvalue
    explained: np.ndarray


def _by_length(column: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, row numbers and matrix of the vectors of each length in a batch; empty ones are left out."""
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    for d in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == d)
        yield int(d), rows, values[starts[rows][:, None] + np.arange(d)]


def _array_sums(parts: DataFrame, kind: str) -> dict[int, np.ndarray]:
    """Add up the arrays of equal (dims, part) and return them stacked by dims.

    ``parts`` holds at most one array a task and part, and the result one a
    part, so its size depends on the dimensions only.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for b in batches:
            for dims, part, values in zip(b["dims"].to_pylist(), b["part"].to_pylist(), b["sums"]):
                values = values.values.to_numpy()
                total[dims, part] = total[dims, part] + values if (dims, part) in total else values
        if total:
            dims, part = zip(*total)
            yield pa.record_batch({"dims": pa.array(dims), "part": pa.array(part), "sums": pa.array(list(total.values()))})

    rows = parts.repartition("dims", "part").mapInArrow(add, f"dims long, part long, sums array<{kind}>").collect()
    out: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["dims"], r["part"])):
        out.setdefault(r["dims"], []).append(r["sums"])
    return {d: np.array(v) for d, v in out.items()}


def vector_sums(vectors: DataFrame, column: str) -> dict[int, tuple[int, np.ndarray]]:
    """Number and sums of the vectors of each length; whole numbers are added exactly."""
    kind = vectors.schema[column].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for d, _, x in _by_length(b[column]):
                total[d] = total.get(d, 0) + np.append(x.sum(0), np.array(len(x), x.dtype))
        for d, sums in total.items():
            yield pa.record_batch({"dims": [d], "part": [0], "sums": pa.array([sums])})

    sums = _array_sums(_few_tasks(vectors.select(column)).mapInArrow(add, f"dims long, part long, sums array<{kind}>"), kind)
    return {d: (int(s[0, -1]), s[0, :-1]) for d, s in sums.items()}


def covariance(vectors: DataFrame, column: str, sums: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Covariance of the vectors of each length, centred before they are multiplied."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for d, _, x in _by_length(b[column]):
                centred = _deviations(x, *sums[d]) / sums[d][0]
                total[d] = total.get(d, 0) + centred.T @ centred
        for d, products in total.items():
            yield pa.record_batch({"dims": np.full(d, d), "part": np.arange(d), "sums": pa.array(list(products))})

    parts = _few_tasks(vectors.select(column)).mapInArrow(multiply, "dims long, part long, sums array<double>")
    return {d: products / sums[d][0] for d, products in _array_sums(parts, "double").items()}


def _few_tasks(df: DataFrame) -> DataFrame:
    """At most as many tasks as a shuffle has, since each sends a whole matrix."""
    return df.coalesce(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n times each vector's distance from the mean, exact for whole numbers."""
    return x * n - sums


def _square_sums(x: np.ndarray) -> list[int]:
    """Exact sum of squares of each row of whole numbers, however large.

    Three limbs of 21 bits hold any absolute value; products of limbs can be
    added over two million dimensions before they leave 64 bits.
    """
    x, bits = np.abs(x), 21
    limbs = [(x >> (bits * i)) & ((1 << bits) - 1) for i in range(3)]
    total = [0] * len(x)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            if b.any():
                total = [t + (int(p) << (bits * (i + j))) for t, p in zip(total, np.einsum("ij,ij->i", a, b))]
    return total


def _fit(n: int, sums: np.ndarray, cov: np.ndarray, k: int) -> Fit:
    values, vectors = leading_eigenvectors(cov, k)
    trace = float(np.trace(cov))
    real = values > len(cov) * np.finfo(float).eps * trace
    return Fit(n, sums, vectors[real] / np.sqrt(values[real])[:, None], values[real] / trace if trace else values[real])


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and leading component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``vector_col`` holds arrays of whole numbers.  ``whitened`` is the centred
    vector's share of the component, scaled to a variance of one;
    ``explained`` is the component's share of the whole variance;
    ``deviation`` the exact sum of squares of n times the distance from the
    mean (a decimal of 38 digits).  ``identity_error`` is measured on the
    result: the largest entry of its covariance minus the identity.

    Rows with a null or empty vector, or a null in it, are left out.  Vectors
    of different lengths are whitened among themselves.  Components without
    variance are left out, so equal vectors alone give no rows.  Repeated
    rows count as often as they occur, null ids stay, other columns are
    ignored.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<long>").alias("x"))
    rows = rows.where(F.forall("x", lambda c: c.isNotNull()))
    sums = vector_sums(rows, "x")
    covariances = covariance(rows, "x", sums)
    fits = {d: _fit(*sums[d], cov, components) for d, cov in covariances.items()}
    shared = vectors.sparkSession.sparkContext.broadcast(fits)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for d, at, x in _by_length(b["x"]):
                fit = shared.value[d]
                away = _deviations(x, fit.n, fit.sums)
                yield pa.record_batch(
                    {
                        "vec_id": b["vec_id"].take(pa.array(at)),
                        "n": np.full(len(at), fit.n),
                        "deviation": pa.array([str(v) for v in _square_sums(away)]),
                        "whitened": pa.array(list(away / fit.n @ fit.components.T), pa.list_(pa.float64())),
                        "explained": pa.array([fit.explained] * len(at), pa.list_(pa.float64())),
                    }
                )

    kind = rows.schema["vec_id"].dataType.simpleString()
    projected = rows.mapInArrow(project, f"vec_id {kind}, n long, deviation string, whitened array<double>, explained array<double>")
    projected = write_stage(projected, "whitened")
    found = covariance(projected, "whitened", vector_sums(projected, "whitened"))
    error = max((float(np.abs(c - np.eye(len(c))).max()) for c in found.values()), default=0.0)
    listed = projected.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("i", "c"))
    return listed.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        "n",
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        F.col("c.whitened").alias("whitened"),
        F.col("c.explained").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
