"""Exact copies of texts, found by a tree-merge of sorted digest runs.

Every input partition holds a run: its digests in order, each with the row
to keep and the number of copies.  In each round a group of neighbouring runs
exchanges its rows and is merged into one, so that after log(partitions)
rounds one entry is left per text.  Wherever runs meet, a digest arrives at
most once from each of them, however many copies the text has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesure.llm.common import text_or_empty, write_stage

#: What makes two texts the same: a cryptographic digest, verified by the
#: length and an independent hash at every level.
_IDENTITY = ["digest", "n_bytes", "verify"]


def _identity(text_col: str) -> dict:
    text = text_or_empty(text_col)
    return {
        "digest": F.unhex(F.sha2(text.cast("binary"), 256)),
        "n_bytes": F.octet_length(text).cast("long"),
        "verify": F.xxhash64(text),
    }


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", fan_in: int = 16
) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    ``keep`` ("smallest" or "largest") says which id of equal texts stays.
    Null texts count as empty, and empty texts are copies of each other.  A
    null id stays only where a text has no other; of rows repeated with id
    and text, one stays.  An empty table gives an empty result.  Columns
    other than the two named ones are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    sign = 1 if keep == "largest" else -1
    rows = write_stage(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            *[c.alias(name) for name, c in _identity(text_col).items()],
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    # The larger pair wins; a null id is smaller than any other.
    best = F.struct((F.col("doc_id") * sign).alias("rank"), (-F.col("row")).alias("first"))
    runs = rows.select(*_IDENTITY, "run", best.alias("best"), F.lit(1).cast("long").alias("copies"))
    left = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while True:
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy(*_IDENTITY, "run")
            .agg(F.max("best").alias("best"), F.sum("copies").alias("copies"))
        )
        left = -(-left // fan_in)
        if left == 1:
            break
    return rows.join(runs.drop("run"), _IDENTITY).select(
        "doc_id",
        (F.col("best.rank") * sign).alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == -F.col("best.first")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns kept."""
    kept = exact_copies(docs, id_col, text_col, keep).where("kept").select(F.struct("doc_id", "text_sha256").alias("key"))
    digest = F.sha2(text_or_empty(text_col).cast("binary"), 256)
    key = F.struct(F.col(id_col).cast("long").alias("doc_id"), digest.alias("text_sha256"))
    # Input columns travel in a struct, so that none clashes with the key.
    keyed = docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    # Rows repeated with id and text meet in one group; a semi join keeps them all.
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
