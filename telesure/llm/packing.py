"""Documents packed into training sequences of balanced attention cost.

A piece of n tokens costs ``linear * n + quadratic * n * n``.  Within each
window of documents, pieces go by descending cost to the cheapest sequence
that still has room; what fits nowhere whole is cut over the remaining room.
Every window fills its sequences to the last token.  The tail of a task is
cut into sequences of a power of two, which need no padding.
"""

from __future__ import annotations

import functools
import heapq
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: UTF-8 bytes of printable ASCII, white space and accented Latin letters,
#: which any version of Unicode splits and lower-cases alike.
_PLAIN = bytes([0x09, 0x0A, 0x0D, *range(0x20, 0x7F), *range(0x80, 0xC0), 0xC3, 0xC4, 0xC5])

#: The words of such text in lower case: letters, single digits, other signs and
#: English endings.  Cutting here is much faster than asking a tokenizer that cuts alike.
_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


class _Piece(NamedTuple):
    doc: int | None
    start: int
    doc_tokens: int
    ids: bytes


class _Memory(dict):
    """Computes what it does not know yet, and forgets what has long not been used."""

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute, self._older = compute, {}

    def __missing__(self, key: str) -> bytes:
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        self[key] = value
        return value

    def age(self) -> None:
        """Forget what was not used since the last call."""
        self._older = dict(self)
        self.clear()


class _Encoder:
    """Token ids of a text as little-endian 32-bit bytes, with a memory of chunks and words.

    For a tokenizer that never joins tokens over white space and ignores
    case, a text's ids are those of its white-space-free chunks in a row, and
    a chunk's are those of its words.  Other texts are encoded as a whole.
    """

    def __init__(self, path: str, remember: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer, self._remember = Tokenizer.from_file(path), remember
        self._spelling = {c: "".join(w for w, _ in self._pre_tokenize(chr(c))) for c in range(0xC0, 0x180)}
        probe = "The cat's 12 \u00c9\u00e0-b,\n\tnew  Ab <x y ''s?! we'll_'re (a1b2) d'\u00e9t\u00e9 \u00d7\u00f7 x\u00d7y_z __ 'tis..."
        for self._split in (_WORDS.findall, self._cut):
            self._known = _Memory(self._chunk)
            self._by_chunk = b"".join(map(self._known.__getitem__, probe.lower().split())) == self._whole(probe)
            if self._by_chunk:
                break

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _pre_tokenize(self, chunk: str) -> list[tuple[str, tuple[int, int]]]:
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(chunk)

    def _cut(self, chunk: str) -> list[str]:
        return [chunk[start:end] for _, (start, end) in self._pre_tokenize(chunk)]

    def _word(self, word: str) -> bytes:
        ids = [t.id for t in self._tokenizer.model.tokenize(word if word.isascii() else word.translate(self._spelling))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _chunk(self, chunk: str) -> bytes:
        words = self._split(chunk)
        return self._word(chunk) if words == [chunk] else b"".join(map(self._known.__getitem__, words))

    def __call__(self, text: str) -> bytes:
        if not self._by_chunk or "<|" in text or "\u0130" in text or text.encode().translate(None, _PLAIN):
            return self._whole(text)
        if len(self._known) > self._remember:
            self._known.age()
        return b"".join(map(self._known.__getitem__, text.lower().split()))


@functools.cache
def _encoder(path: str, remember: int) -> _Encoder:
    return _Encoder(path, remember)


def assign(lengths: list[int], capacity: int, linear: float = 1.0, quadratic: float = 1.0) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill whole sequences.

    ``lengths`` must add up to a multiple of ``capacity``.  Each token of
    each document lies in exactly one piece.
    """
    out, rest, sequence = [], [], 0
    for d, n in enumerate(lengths):
        start = 0
        while n - start >= capacity:
            out.append((d, start, capacity, sequence, 0))
            start, sequence = start + capacity, sequence + 1
        if n > start:
            rest.append((n - start, d, start))
    rest.sort(key=lambda x: (-x[0], x[1]))
    cost = lambda n: linear * n + quadratic * n * n / capacity
    used = dict.fromkeys(range(sequence, sequence + sum(x[0] for x in rest) // capacity), 0)
    cheapest = [(0.0, s) for s in used]
    waiting: list[tuple[int, float, int]] = []  # by use, until a piece fits; pieces only get smaller
    left = []
    for n, d, start in rest:
        while waiting and waiting[0][0] + n <= capacity:
            _, c, s = heapq.heappop(waiting)
            heapq.heappush(cheapest, (c, s))
        if cheapest:
            c, s = heapq.heappop(cheapest)
            out.append((d, start, n, s, used[s]))
            used[s] += n
            heapq.heappush(waiting, (used[s], c + cost(n), s))
        else:
            left.append((n, d, start))
    gaps = sorted((s for s in used if used[s] < capacity), key=lambda s: used[s])
    for n, d, start in left:
        while n:
            s = gaps[-1]
            m = min(n, capacity - used[s])
            out.append((d, start, m, s, used[s]))
            used[s], start, n = used[s] + m, start + m, n - m
            if used[s] == capacity:
                gaps.pop()
    return out


def _lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _take_tail(held: list[_Piece], tokens: int) -> tuple[list[_Piece], list[_Piece]]:
    """Cut the last ``tokens`` ids off a list of pieces."""
    head, tail = list(held), []
    while tokens:
        p = head.pop()
        n = len(p.ids) // 4
        if n > tokens:
            head.append(p._replace(ids=p.ids[: 4 * (n - tokens)]))
            p = p._replace(start=p.start + n - tokens, ids=p.ids[4 * (n - tokens) :])
        tail.append(p)
        tokens -= len(p.ids) // 4
    return head, tail[::-1]


def _in_powers_of_two(lengths: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Pieces as of ``assign``, in sequences whose sizes are descending powers of two."""
    total, out, sequence, offset, d, start = sum(lengths), [], 0, 0, 0, 0
    for size in (1 << b for b in reversed(range(total.bit_length())) if total >> b & 1):
        while offset < size:
            n = min(size - offset, lengths[d] - start)
            out.append((d, start, n, sequence, offset))
            offset, start = offset + n, start + n
            if start == lengths[d]:
                d, start = d + 1, 0
        sequence, offset = sequence + 1, 0
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_tokens: int = 1 << 21,
    linear: float = 1.0,
    quadratic: float = 1.0,
    keep_ids: bool = True,
    remember: int = 450_000,
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, ids.

    ``ids`` holds the piece's token ids (null unless ``keep_ids``) and
    ``ids_crc32`` the checksum of them as little-endian 32-bit values.
    Documents end with ``end_id``, so a null or empty text is that one id.
    Each task packs the documents it reads, ``window_tokens`` at a time, so
    nothing is shuffled and a mixed input stays mixed.  A null id is kept;
    repeated rows are packed like any other.  An empty table gives an empty
    result.  Columns other than the two named ones are ignored.

    Each Python worker remembers the ids of the ``remember`` chunks and words
    of text that it used last, and of up to as many older ones, from task to
    task: fewer take less memory and more time, and give the same result.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    end = end_id.to_bytes(4, "little")

    def rows_of(held: list[_Piece], pieces: list[tuple], first: int) -> Iterator[pa.RecordBatch]:
        for lo in range(0, len(pieces), 4096):
            part = [(held[d], start, n, s, offset) for d, start, n, s, offset in pieces[lo : lo + 4096]]
            ids = [p.ids[4 * start : 4 * (start + n)] for p, start, n, _, _ in part]
            yield pa.record_batch(
                {
                    "doc_id": pa.array([p.doc for p, *_ in part], pa.int64()),
                    "start": pa.array([p.start + start for p, start, *_ in part], pa.int64()),
                    "length": pa.array([n for _, _, n, _, _ in part], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    "doc_tokens": pa.array([p.doc_tokens for p, *_ in part], pa.int64()),
                    "sequence_id": pa.array([first + s for *_, s, _ in part], pa.int64()),
                    "offset": pa.array([offset for *_, offset in part], pa.int64()),
                    "ids": _lists(ids) if keep_ids else pa.nulls(len(ids), pa.list_(pa.int32())),
                }
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, held, size, encode = TaskContext.get().partitionId() << 33, [], 0, _encoder(tokenizer_path, remember)
        for b in batches:
            for doc, text in zip(b["id"].to_pylist(), b["text"]):
                ids = encode(text.as_py() or "") + end
                held.append(_Piece(doc, 0, len(ids) // 4, ids))
                size += len(ids) // 4
                if size >= window_tokens:
                    held, tail = _take_tail(held, size % capacity)
                    yield from rows_of(held, assign([len(p.ids) // 4 for p in held], capacity, linear, quadratic), sequence)
                    sequence, held, size = sequence + size // capacity, tail, size % capacity
        held, tail = _take_tail(held, size % capacity)
        yield from rows_of(held, assign([len(p.ids) // 4 for p in held], capacity, linear, quadratic), sequence)
        yield from rows_of(tail, _in_powers_of_two([len(p.ids) // 4 for p in tail]), sequence + size // capacity)

    rows = docs.selectExpr(f"cast(`{id_col}` as long) as id", f"cast(`{text_col}` as string) as text")
    return rows.mapInArrow(
        pack,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>",
    )
