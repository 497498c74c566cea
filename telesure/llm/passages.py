"""Long word passages that repeat, by a compacted de Bruijn graph.

Every run of ``window`` words is an edge of the graph.  Edges that follow
each other without a branch are compacted into paths, which joins match as a
whole; only where paths branch are single edges joined.  The places of the
repeated edges in their texts give the passages to remove.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from telesure.llm.common import text_slices, words_of
from telesure.llm.windows import covered_runs, keyed_texts, repeated_edges, shared_paths, with_paths, with_runs


def _word_values(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, _, values, at = words_of(data, offsets)
    return values, at


def remove_passages(
    docs: DataFrame, window: int = 35, anchor: int = 5, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = True
) -> DataFrame:
    """One row per input row: doc_id, n_words, n_removed, kept_sha256, kept.

    Words stand between ASCII white space.  Every word goes that is covered
    by ``window`` consecutive words which also start anywhere else, in the
    same text or another.  ``kept`` holds the other words joined by single
    spaces (null unless ``keep_text``) and ``kept_sha256`` its digest.  Null
    texts have no words; null ids and repeated rows stay, and repeated rows
    repeat each other's words.  Other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    shared = shared_paths(texts, _word_values, window, anchor)
    branching = with_paths(texts, shared, shared.open.select("doc", "start", "windows"))
    repeated = shared.settled.unionByName(repeated_edges(branching, _word_values, window))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, data, offsets in text_slices(b["text"]):
                raw, out = data.tobytes(), []
                for i, paths in enumerate(b["paths"].slice(first, len(offsets) - 1).to_pylist()):
                    kept, last, removed = [], 0, 0
                    words = raw[offsets[i] : offsets[i + 1]].split()
                    for lo, hi in covered_runs(paths, window):
                        kept += words[last:lo]
                        last, removed = hi, removed + hi - lo
                    text = b" ".join(kept + words[last:])
                    out.append((len(words), removed, hashlib.sha256(text).hexdigest(), text.decode() if keep_text else None))
                n, removed, digest, kept = zip(*out)
                columns = {"doc_id": b["id"].slice(first, len(out)), "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
                yield pa.record_batch(columns | {"kept_sha256": pa.array(digest), "kept": pa.array(kept, pa.string())})

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
    return with_runs(texts, shared, repeated).mapInArrow(remove, schema)
