"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesure.session import new_work_path


def write_stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def text_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into runs of rows of about ``max_bytes``.

    Yields (first row, bytes of the run, row offsets into them); nulls are
    empty.  A single longer text is a run of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        lo, hi = int(offsets[first]), int(offsets[last])
        yield first, data[lo:hi], offsets[first : last + 1] - lo
        first = last
    pa.default_memory_pool().release_unused()


def group_ends(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """0, and the row after each run of rows with equal whole-number keys."""
    names = np.stack([batch[k].to_numpy().astype(np.int64) for k in keys], 1)
    return np.concatenate([[0], np.flatnonzero((names[1:] != names[:-1]).any(1)) + 1, [len(names)]])


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew, so that no group of equal keys is spread over two."""
    held: list[pa.RecordBatch] = []

    def joined() -> pa.RecordBatch:
        return held[0] if len(held) == 1 else pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    for b in batches:
        if not len(b[keys[0]]):
            continue
        pa.default_memory_pool().release_unused()
        if held and any(held[-1][k][-1] != b[k][0] for k in keys):
            yield joined()
            held = []
        last = int(group_ends(b, keys)[-2])
        if last:
            held.append(b.slice(0, last))
            yield joined()
            held = []
        held.append(b.slice(last))
    if held:
        yield joined()


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of an odd base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS["up"]) <= n:
        size = max(n + 1, (1 << 20) + 4096)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _POWERS[name] = np.multiply.accumulate(p)
    return _POWERS["up"], _POWERS["down"]


class RollingHash:
    """Hashes of any run of symbols from one pass over their 64-bit values."""

    def __init__(self, symbols: np.ndarray):
        up, self._down = _powers(len(symbols))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[: len(symbols)], out=self._sums[1:])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every window of ``length`` symbols, by its start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix64((self._sums[length:] - self._sums[:n]) * self._down[:n])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each range [start, end)."""
        return mix64((self._sums[end] - self._sums[start]) * self._down[start])


_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


#: Space, tab, line feed, vertical tab, form feed and carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: byte start, byte end, hash, and word offsets by row."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[rows] = inside[rows]  # a row's first byte never continues the row before
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[rows[1:] - 1] = inside[rows[1:] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    values = RollingHash(byte_values(data)).ranges(start, end)
    return start, end, values, np.searchsorted(start, offsets)
