"""Leading eigenvectors of a symmetric matrix.

The matrix is reduced to tridiagonal form by Householder reflections.  There,
the number of sign changes in a Sturm sequence says how many eigenvalues lie
below a value, so bisection finds any of them on its own; inverse iteration
gives their vectors, orthogonalised anew where eigenvalues lie close together.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the reflection vectors that reduce ``a`` to them."""
    a, reflections = a.astype(float), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        norm = np.linalg.norm(v)
        v[0] += norm if v[0] >= 0 else -norm
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflections.append(v)
        # (I - 2vv') A (I - 2vv') on the rest of the matrix, as one update of rank two.
        rest = a[k + 1 :, k + 1 :]
        w = 2 * (rest @ v)
        w -= (w @ v) * v
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues are smaller than each of ``x``."""
    tiny = np.finfo(float).tiny / _EPS
    squares = np.concatenate([[0.0], off**2])
    ratio, below = np.ones_like(x), np.zeros(len(x), int)
    for d, square in zip(diagonal, squares):
        ratio = d - x - square / ratio
        ratio = np.where(np.abs(ratio) < tiny, -tiny, ratio)
        below += ratio < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues in falling order, each bisected down to neighbouring doubles."""
    reach = np.abs(np.concatenate([off, [0]])) + np.abs(np.concatenate([[0], off]))
    low, high = (np.full(k, v) for v in ((diagonal - reach).min(), (diagonal + reach).max()))
    margin = 2 * _EPS * np.maximum(np.abs(low), np.abs(high)) + np.finfo(float).tiny
    low, high = low - margin, high + margin
    at_least = len(diagonal) - np.arange(k)  # so many eigenvalues are no larger than the wanted one
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        above = count_below(diagonal, off, middle) >= at_least
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, b: np.ndarray, least: float) -> np.ndarray:
    """Solve (T - shift) x = b by elimination with row exchanges; pivots are at least ``least``."""
    n = len(diagonal)
    pivot, upper, second, x = diagonal - shift, np.append(off, 0.0), np.zeros(n), b.copy()
    for i in range(n - 1):
        below, right = off[i], upper[i + 1]
        if abs(below) > abs(pivot[i]):
            pivot[i], below = below, pivot[i]
            upper[i], pivot[i + 1] = pivot[i + 1], upper[i]
            second[i], right = right, 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(pivot[i]) < least:
            pivot[i] = least
        factor = below / pivot[i]
        pivot[i + 1] -= factor * upper[i]
        upper[i + 1] = right - factor * second[i]
        x[i + 1] -= factor * x[i]
    if abs(pivot[-1]) < least:
        pivot[-1] = least
    for i in range(n - 1, -1, -1):
        x[i] -= (upper[i] * x[i + 1] if i + 1 < n else 0.0) + (second[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] /= pivot[i]
    return x


def leading_eigenvectors(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows."""
    n = len(a)
    k = min(k, n)
    scale = float(np.abs(a).max()) if n else 0.0
    if not scale:
        return np.zeros(k), np.eye(n)[:k]
    diagonal, off, reflections = tridiagonal(a / scale)
    values = largest_eigenvalues(diagonal, off, k)
    size = np.abs(diagonal).max() + (2 * np.abs(off).max() if len(off) else 0.0)
    rng, vectors, first = np.random.default_rng(0), np.zeros((k, n)), 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * size:
            first = i  # a new cluster begins: far eigenvalues have orthogonal vectors by themselves
        x = rng.standard_normal(n)
        for _ in range(5):
            x = _solve_shifted(diagonal, off, value, x / np.linalg.norm(x), _EPS * size)
            for _ in range(2):
                x /= np.linalg.norm(x)
                x -= vectors[first:i].T @ (vectors[first:i] @ x)
        vectors[i] = x / np.linalg.norm(x)
    for j in range(len(reflections) - 1, -1, -1):
        v, part = reflections[j], vectors[:, j + 1 :]
        part -= 2 * np.outer(part @ v, v)
    return values * scale, vectors
