"""Text quality from compression against good and bad examples.

Two zstandard dictionaries hold blocks of good and of bad labelled texts.  A
text resembles the examples that help more to compress it, so the difference
of its two compressed sizes, as a share of their sum, tells its quality.  A
logistic curve fitted on labelled texts that are in neither dictionary turns
the difference into a probability; it also weighs how far a text can be
compressed at all, because endless repetition resembles neither kind.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesure.llm.common import text_or_empty

_LEVEL = 3


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]  # of the difference, of the compressed share, and a constant
    block_bytes: int


class _Sizes:
    """Compressed sizes of a whole text, block by block, with either dictionary."""

    def __init__(self, good: bytes, bad: bytes, block_bytes: int):
        self._block_bytes = block_bytes
        self._with = []
        for examples in (good, bad):
            d = zstandard.ZstdCompressionDict(examples, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=_LEVEL)
            self._with.append(
                zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_checksum=False, write_dict_id=False)
            )

    def features(self, text: str) -> tuple[float, float, float] | None:
        """Normalised difference, compressed share of the text, 1; None for an empty text."""
        data = text.encode("utf-8", "replace")
        if not data:
            return None
        good, bad = (
            sum(len(c.compress(data[i : i + self._block_bytes])) for i in range(0, len(data), self._block_bytes))
            for c in self._with
        )
        return (bad - good) / (bad + good), good / len(data), 1.0


def _spread_blocks(text: str, block_bytes: int, n: int) -> bytes:
    """Up to ``n`` blocks at even distances over the whole text."""
    data = text.encode("utf-8", "replace")
    blocks = [data[i : i + block_bytes] for i in range(0, len(data), block_bytes)]
    return b"".join(blocks[i * len(blocks) // n] for i in range(n)) if len(blocks) > n else data


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of the columns by Newton steps; a weak prior keeps separable data finite."""
    scale = np.abs(x).mean(0) + 1e-12
    a, w, prior = x / scale, np.zeros(x.shape[1]), 0.001 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + prior, a.T @ (y - p) - prior @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(v) for v in w / scale)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_per_class: int = 2000,
    dictionary_bytes: int = 1 << 20,
    block_bytes: int = 1024,
) -> QualityModel | None:
    """Fit on at most ``max_per_class`` labelled texts of each class, chosen by a hash of the id.

    ``label_col`` is 1 for good and 0 for bad; other values and null ids are
    ignored, and an id with contradicting labels counts by the smaller one.
    Returns None where a class has no text.
    """
    labelled = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("y"))
    chosen = [labelled.where(f"y = {y} and id is not null").orderBy(F.xxhash64("id"), "id").limit(max_per_class) for y in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")).where("text <> ''")
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "y": b["y"], "blocks": [_spread_blocks(t, 4096, 4) for t in b["text"]]})

    rows = sample.mapInPandas(blocks, "id long, y int, blocks binary").orderBy(F.xxhash64("id", F.lit(1)), "blocks").collect()
    examples = {y: [bytes(r["blocks"]) for r in rows if r["y"] == y] for y in (0, 1)}
    if not examples[0] or not examples[1]:
        return None
    # Every other text teaches the dictionary, the rest the curve.
    content = {y: b"".join(x[::2])[-dictionary_bytes:] for y, x in examples.items()}
    short = min(map(len, content.values()))
    good, bad = (content[y][-max(short, 64) :].ljust(64) for y in (1, 0))
    sizes = _Sizes(good, bad, block_bytes)
    held = [(sizes.features(x.decode("utf-8", "replace")), y) for y in (0, 1) for x in examples[y][1::2] or examples[y]]
    x, y = (np.array(v, float) for v in zip(*held))
    return QualityModel(good, bad, _fit_logistic(x, y), block_bytes)


def quality_score(text_col: str, model: QualityModel | None) -> Column:
    """Score of a text column from 0 to 1, higher for better; 0.5 for empty texts and without a model."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = _Sizes(model.good, model.bad, model.block_bytes) if model else None
        for texts in parts:
            x = [sizes and sizes.features(t) or (0.0, 0.0, 0.0) for t in texts]
            z = np.array(x, float).reshape(-1, 3) @ np.array(model.weights if model else (0.0, 0.0, 0.0))
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score(text_or_empty(text_col))


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, score, predicted (1 from a score of 0.5).

    Whole texts are scored; null texts count as empty.  Repeated rows get
    equal scores, null ids stay, other columns are ignored.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), quality_score(text_col, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_bad(docs: DataFrame, model: QualityModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score below 0.5, all columns kept."""
    return docs.where(quality_score(text_col, model) >= 0.5)
