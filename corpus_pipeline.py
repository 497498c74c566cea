"""From raw documents to packed training sequences.

Bad texts go, then exact copies, then near copies; what is left is put in an
order that mixes the sources and is packed into sequences.  Each stage reads
what the one before has written, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telesure.llm.common import write_stage
from telesure.llm.copies import drop_copies
from telesure.llm.jaccard import drop_similar
from telesure.llm.jobs import tokenizer_path, training_labels
from telesure.llm.mixing import mix_sources
from telesure.llm.packing import pack_documents
from telesure.llm.quality import drop_bad, fit_quality
from telesure.session import load


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier does not reject."""
    return drop_bad(docs, fit_quality(docs, training_labels(load(spark, sf_dir, "labels"))))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return drop_similar(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their places (mix_slot, mix_offset) in an order that mixes the sources."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096, in the order of the mix.

    Files are not read in the order of their rows, so the places are sorted.
    The workers of the other stages live on, so the encoder gets less memory
    than it would have alone.
    """
    return pack_documents(docs.orderBy("mix_slot", "mix_offset"), tokenizer_path(), end_id=2, remember=150_000)


STAGES = [
    ("quality", good_texts),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_stage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
