"""Byte strings that repeat, by longest-previous-factor arrays.

In the order of a suffix array, equal strings are neighbours, and the
previous and next smaller positions of a suffix are where its longest earlier
match starts.  Suffixes are sorted by the first ``length`` bytes, as a match
need not be longer.  Texts are sorted piece by piece: pieces that can hold
equal strings share an anchor and go to the same task.  Equal strings hold it
at the same offset, so one suffix per piece is sorted in each direction from
the anchor, and what neighbours have in common tells all their equal strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesure.llm.common import RollingHash, byte_values, group_ends, whole_groups
from telesure.llm.windows import covered_runs, keyed_texts, repeated_edges, shared_paths, with_paths, with_runs


def _byte_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_values(data), offsets


def suffix_ranks(data: np.ndarray, length: int | np.ndarray, place: np.ndarray | None = None) -> np.ndarray:
    """Rank of each suffix by its first ``length`` bytes; equal beginnings share a rank.

    ``place`` picks the suffixes to sort, and several lengths give a column of
    ranks each.  Zero bytes follow the end of the data.
    """
    width = int(np.max(length))
    place = np.arange(len(data)) if place is None else place
    heads = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(width, np.uint8)]), width)[place]
    order = np.argsort(np.ascontiguousarray(heads).view(f"S{width}")[:, 0])
    same = heads[order[1:]] == heads[order[:-1]]
    common = np.concatenate([[-1], np.where(same.all(1), width, same.argmin(1))])
    sorted_ranks = np.cumsum(np.less.outer(common, length), axis=0)
    rank = np.empty_like(sorted_ranks)
    rank[order] = sorted_ranks
    return rank


def matches(rank: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes of these ranks: has it an earlier match, has it any match.

    ``order`` gives each suffix's position in the corpus.  Among suffixes of
    one rank, sorted by position, the neighbour before is the next smaller
    position, and so an earlier match.
    """
    by = np.lexsort((order, rank))
    same = (rank[by][1:] == rank[by][:-1]) & (order[by][1:] != order[by][:-1])
    earlier, any_match = np.zeros(len(rank), bool), np.zeros(len(rank), bool)
    earlier[by[1:]] = same
    any_match[by[1:]] = same
    any_match[by[:-1]] |= same
    return earlier, any_match


def _match_pieces(b: pa.RecordBatch, length: int, anchor: int, later_only: bool) -> pa.RecordBatch:
    doc, start, n, name = (b[c].to_numpy() for c in ("doc", "start", "windows", "anchor"))
    sizes = n + length - 1
    first = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(b["piece"].to_pylist()), np.uint8)
    hashes = RollingHash(byte_values(data)).windows(anchor).view(np.int64)
    anchors = np.flatnonzero(hashes == np.repeat(name, sizes)[: len(hashes)])
    middle = anchors[np.searchsorted(anchors, first)]  # a piece's anchor is the first of that hash in it
    lengths = np.arange(length + 1)
    after = suffix_ranks(data, lengths, middle)
    before = suffix_ranks(data[::-1], lengths, len(data) - middle)
    which = np.repeat(np.arange(len(n)), n)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
    lead = (middle - first)[which] - nth  # bytes of the string before the anchor
    rank = (lead * (len(n) + 1) + before[which, lead]) * (len(n) + 1) + after[which, length - lead]
    docs, dense = np.unique(doc, return_inverse=True)
    at = start[which] + nth
    earlier, any_match = matches(rank, dense[which] * (int(at.max()) + 1) + at)
    hit = np.flatnonzero(earlier if later_only else any_match)
    new = np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(which[hit]) != 0)])[: len(hit)]
    first_hit = np.flatnonzero(new)
    runs = np.diff(np.concatenate([first_hit, [len(hit)]]))
    return pa.record_batch({"doc": docs[dense[which[hit[first_hit]]]], "start": at[hit[first_hit]], "windows": runs})


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    keep: str = "first",
    id_col: str = "doc_id",
    text_col: str = "text",
    anchor: int = 32,
    max_rivals: int = 10_000,
    keep_bytes: bool = True,
) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept.

    Texts are UTF-8 bytes, and matches lie within one text.  With ``keep``
    "first", every byte goes that is covered by a string of ``length`` bytes
    with an earlier match in the order of the input; with "none", by one that
    also starts anywhere else.  ``n_spans`` counts the maximal removed runs,
    ``kept`` holds the other bytes (null unless ``keep_bytes``).  Where more
    than ``max_rivals`` different pieces share an anchor, their strings are
    matched by hash over all tasks instead.  Null texts count as empty; null
    ids stay.  Repeated rows repeat each other, but with "first" rows that
    repeat id and text count as one and stay alike.  Other columns are
    ignored.
    """
    if keep not in ("first", "none"):
        raise ValueError("keep must be 'first' or 'none'")
    later = keep == "first"
    texts = keyed_texts(docs, id_col, text_col)
    shared = shared_paths(texts, _byte_symbols, length, anchor, later)
    holders = with_paths(texts, shared, shared.open)
    pick = lambda test: holders.withColumn("paths", F.filter("paths", test)).where("size(paths) > 0")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for text, paths in zip(b["text"], b["paths"].to_pylist()):
                data = text.as_py().encode()
                pieces = [data[p["start"] : p["start"] + p["windows"] - 1 + length] for p in paths]
                columns = {c: pa.array([p[c] for p in paths], pa.int64()) for c in ("doc", "start", "windows", "anchor")}
                yield pa.record_batch(columns | {"piece": pa.array(pieces, pa.binary())})

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in whole_groups(batches, ["anchor"]):
            ends, lo = group_ends(b, ["anchor"]), 0
            for end, after in zip(ends[1:], [*ends[2:], None]):
                if after is None or after - lo > 2000:
                    yield _match_pieces(b.slice(lo, end - lo), length, anchor, later)
                    lo = end

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = pick(lambda p: p["rivals"] <= max_rivals).mapInArrow(cut, "doc long, start long, windows long, anchor long, piece binary")
    sorted_pieces = few.repartition(tasks, "anchor").sortWithinPartitions("anchor")
    repeated = shared.settled.unionByName(sorted_pieces.mapInArrow(sort, "doc long, start long, windows long"))
    repeated = repeated.unionByName(repeated_edges(pick(lambda p: p["rivals"] > max_rivals), _byte_symbols, length, later))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, paths in zip(b["text"], b["paths"].to_pylist()):
                data, kept, last = text.as_py().encode(), [], 0
                runs = covered_runs(paths, length)
                for lo, hi in runs:
                    kept.append(data[last:lo])
                    last = hi
                rest = b"".join([*kept, data[last:]])
                out.append((len(data), len(data) - len(rest), len(runs), hashlib.sha256(rest).hexdigest(), rest if keep_bytes else None))
            if out:
                n, removed, spans, digest, rest = zip(*out)
                columns = {"doc_id": b["id"], "n_bytes": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
                yield pa.record_batch(columns | {"n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array(digest), "kept": pa.array(rest, pa.binary())})

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    return with_runs(texts, shared, repeated).mapInArrow(remove, schema)
