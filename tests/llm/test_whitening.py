"""Whitened components against plain linear algebra, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from telesure.llm import jobs
from telesure.llm.eigen import count_below, leading_eigenvectors, tridiagonal
from telesure.llm.whitening import _square_sums, whiten

SCHEMA = "vec_id long, embedding array<long>, x string, n int, dims int"


def _check(a: np.ndarray, k: int) -> None:
    values, vectors = leading_eigenvectors(a, k)
    scale, expected = np.abs(a).max() or 1.0, np.sort(np.linalg.eigvalsh(a))[::-1][:k]
    assert np.abs(values - expected).max() <= 1e-13 * scale
    assert np.abs(vectors @ vectors.T - np.eye(len(vectors))).max() < 1e-13
    assert np.abs(a @ vectors.T - vectors.T * values).max() <= 1e-13 * scale


@pytest.mark.parametrize("n", [1, 2, 3, 20, 90])
def test_eigenvectors_of_random_matrices(n):
    x = np.random.default_rng(n).standard_normal((n + 4, n))
    _check(x.T @ x, 8)


def test_eigenvectors_of_repeated_and_close_values():
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((30, 30)))[0]
    _check(q @ np.diag([5, 5, 5 - 1e-12, 5 - 1e-7, 3, 3] + [1e-9] * 24) @ q.T, 8)
    _check(np.eye(12), 8)
    _check(np.zeros((4, 4)), 3)
    _check(np.ones((9, 9)), 4)


def test_sturm_counts():
    diagonal, off, _ = tridiagonal(np.diag([1.0, 2.0, 2.0, 7.0]))
    assert count_below(diagonal, off, np.array([0.5, 1.5, 2.5, 8.0])).tolist() == [0, 1, 3, 4]


def test_square_sums_are_exact():
    x = np.array([[2**62, -(2**62) + 1, 3], [0, 0, 0], [-1, 5, 2**40 + 1]])
    assert _square_sums(x) == [sum(int(v) ** 2 for v in row) for row in x]


def _by_hand(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Absolute values of the whitened components, and their shares of the variance."""
    away = x - x.mean(0)
    values, vectors = np.linalg.eigh(away.T @ away / len(x))
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    return np.abs(away @ vectors / np.sqrt(values)), values / np.trace(away.T @ away / len(x))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    x = (rng.standard_normal((400, 12)) * np.arange(12, 0, -1) * 50).astype(int) + 100_000
    short = rng.integers(0, 9, (20, 2))
    rows = [(i, v.tolist(), "x", 1, 2) for i, v in enumerate([*x, *short])]
    rows += [(900, None, "x", 1, 2), (901, [1, None], "x", 1, 2), (902, [], "x", 1, 2)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), 4).toPandas().sort_values(["vec_id", "component"])
    assert found["vec_id"].nunique() == 420 and found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9
    for first, part in ((0, x), (400, short)):
        mine, k = found[found["vec_id"].between(first, first + len(part) - 1)], min(4, part.shape[1])
        whitened, explained = _by_hand(part, k)
        assert (mine["n"] == len(part)).all()
        assert np.allclose(np.abs(mine["whitened"].to_numpy().reshape(-1, k)), whitened, atol=1e-9)
        assert np.allclose(mine["explained"].to_numpy().reshape(-1, k), explained)
        deviation = [sum(int(v) ** 2 for v in len(part) * row - part.sum(0)) for row in part]
        assert [int(d) for d in mine["deviation"][::k]] == deviation


def test_without_variance_or_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    equal = spark.createDataFrame([(1, [3, 4], "x", 1, 2)] * 3, SCHEMA)
    assert whiten(equal).collect() == []
    line = spark.createDataFrame([(i, [i, 2 * i, 7], "x", 1, 2) for i in range(9)] + [(None, [4, 8, 7], "x", 1, 2)], SCHEMA)
    found = whiten(line).collect()
    assert len(found) == 10 and {r["component"] for r in found} == {1} and found[0]["explained"] == pytest.approx(1)


def test_job_columns(spark, odd_dir):
    found = jobs.embedding_components(spark, odd_dir)
    kinds = dict(found.dtypes)
    assert [kinds[c] for c in ("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")] == ["bigint", "int", "bigint", "bigint", "double", "double", "double"]
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
    whole = [r["embedding"] for r in rows if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all()]
    x = np.floor(np.array(whole, float) * 1024).astype(int) + 100_000
    found = found.collect()
    assert len(found) == 8 * len(x)
    assert sorted(r["deviation"] for r in found)[::8] == sorted(sum(int(v) ** 2 for v in row) for row in len(x) * x - x.sum(0))
