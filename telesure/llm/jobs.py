"""The corpus operators applied to a folder of tables.

Each job takes a session and the folder that holds ``documents``,
``embeddings`` and ``labels`` as Parquet, and works on whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telesure.llm.copies import exact_copies
from telesure.llm.divergence import source_divergence
from telesure.llm.embeddings import similar_vectors
from telesure.llm.jaccard import similar_texts
from telesure.llm.licenses import scan_licenses
from telesure.llm.mixing import mix_sources
from telesure.llm.packing import pack_documents
from telesure.llm.passages import remove_passages
from telesure.llm.quality import fit_quality, score_quality
from telesure.llm.sharding import balanced_shards
from telesure.llm.suffixes import remove_repeats
from telesure.llm.warc import read_archives, write_archives
from telesure.llm.whitening import whiten
from telesure.session import load, new_work_path

#: A tokenizer whose words never join over white space; its folder comes from TOKENIZER_DIR.
TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays: the one with the largest id."""
    return exact_copies(load(spark, folder, "documents"), keep="largest")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    placed = balanced_shards(load(spark, folder, "documents"), 40)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens."""
    return pack_documents(load(spark, folder, "documents"), tokenizer_path(), end_id=2, keep_ids=False).drop("ids")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a reading order that mixes the sources."""
    return mix_sources(load(spark, folder, "documents").select("doc_id", "source"))


def training_labels(labels: DataFrame) -> DataFrame:
    """The two thirds of labelled documents that models may learn from."""
    return labels.where(~_held_out())


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the labels that are not held out."""
    docs = load(spark, folder, "documents")
    model = fit_quality(docs, training_labels(load(spark, folder, "labels")))
    return score_quality(docs, model).withColumn("held_out", F.coalesce(_held_out(), F.lit(False)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence phrases and notices."""
    return scan_licenses(load(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near copies."""
    return similar_texts(load(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its component of near-duplicates."""
    return similar_vectors(load(spark, folder, "embeddings"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 400 bytes that occur more than once."""
    return remove_repeats(load(spark, folder, "documents"), keep="none", keep_bytes=False).drop("kept")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words that occur more than once."""
    return remove_passages(load(spark, folder, "documents"), keep_text=False).drop("kept")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's shares of the eight leading components, whitened.

    Entries are taken in whole steps of 1/1024, so that sums are exact.
    Vectors with null or non-finite entries are left out.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    vectors = load(spark, folder, "embeddings").where(finite).select("vec_id", steps.alias("embedding"))
    exact = F.col("deviation")
    # From about three million rows on, the sum of squares may need more than 64 bits.
    return whiten(vectors).withColumn("exact_deviation", exact).withColumn("deviation", exact.try_cast("long"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, as read back from the WARC archives that the pages are written to."""
    records = read_archives(write_archives(load(spark, folder, "pages"), new_work_path(spark, "warc")))
    page = lambda uri: F.regexp_extract(uri, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return records.select(
        page("record_uri").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to_uri").alias("refers_to"),
        "intact",
    )


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and in which."""
    return source_divergence(load(spark, folder, "documents"))
