"""Merging the small files of a table that grows batch by batch.

Such a table is Parquet partitioned by one column (a day, an id block) and by
``ingest_batch``, so every batch adds files to the partitions it touches.
Compaction writes the rows of a crowded partition once more, into few files of
a batch of its own, and then adds one file to the table's log that names the
partitions these files replace.  That file appears whole or not at all, so
readers see either the old files or the new ones, and a run that stops
halfway changes nothing: its files are never named in the log.

Replaced files inside a work folder of the same run are deleted.  Others stay
until their owner deletes them; readers pass them over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesure.session import path_exists, remove_own
from telesure.sources import crypto

PREFIX = "compacted-"

_LOG_SCHEMA = "part string, ingest_batch string, compaction string"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _log(path: str) -> str:
    return f"{path.rstrip('/')}/_compactions"


def replaced_partitions(spark: SparkSession, path: str) -> list:
    """Log entries: each replaced partition (part, ingest_batch) and the compaction that holds its rows."""
    return spark.read.schema(_LOG_SCHEMA).parquet(_log(path)).collect() if path_exists(spark, _log(path)) else []


def is_live(spark: SparkSession, path: str, column: str) -> Column:
    """Condition on the partition columns alone, so that Spark does not even list other files' rows."""
    log = replaced_partitions(spark, path)
    batch = F.col("ingest_batch")
    finished = sorted({r["compaction"] for r in log})
    replaced = [f"{r['part']}/{r['ingest_batch']}" for r in log]
    name = F.concat_ws("/", F.col(column).cast("string"), batch)
    return (~batch.startswith(PREFIX) | batch.isin(finished)) & ~name.isin(replaced)


def live_files(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Every data file that readers use: part, ingest_batch, length."""
    files = spark.read.format("binaryFile").schema(f"{_FILE_SCHEMA}, {column} string, ingest_batch string").load(path)
    return files.where(is_live(spark, path, column)).select(F.col(column).alias("part"), "ingest_batch", "length")


def file_counts(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Per partition value: part, n_files, n_bytes, and whether one compaction holds all of it."""
    batch = F.col("ingest_batch")
    whole = (F.min("ingest_batch") == F.max("ingest_batch")) & F.min("ingest_batch").startswith(PREFIX)
    return live_files(spark, path, column).where(batch.isNotNull()).groupBy("part").agg(
        F.count("*").alias("n_files"), F.sum("length").alias("n_bytes"), whole.alias("compacted")
    )


def compact(
    spark: SparkSession,
    path: str,
    column: str,
    order: list[str],
    *,
    target_bytes: int = 128 << 20,
    service: crypto.KeyService | None = None,
    key_id: int | None = None,
) -> str | None:
    """Give each value of ``column`` as few files of about ``target_bytes`` as its rows need.

    Only values with more files than that are rewritten, sorted by ``order``
    within a file; an encrypted table stays encrypted.  The batch that
    brought a row stays known in ``from_batch``.  Returns the name of the
    compaction, or None where there is nothing to do, as on a second run.
    """
    needed = F.greatest(F.ceil(F.col("n_bytes") / F.lit(target_bytes)), F.lit(1))
    crowded = file_counts(spark, path, column).where((F.col("n_files") > needed) & ~F.col("compacted") & F.col("part").isNotNull())
    plan = {r["part"]: r["needed"] for r in crowded.select("part", needed.alias("needed")).collect()}
    if not plan:
        return None
    files = live_files(spark, path, column).where(F.col("part").isin(list(plan)))
    replaced = files.select("part", "ingest_batch").distinct().collect()

    name = f"{PREFIX}{uuid.uuid4().hex}"
    reader = spark.read.option("mergeSchema", "true")
    if service is not None:
        crypto.ensure_key_client(spark)
        reader = reader.options(**service.read_options())
    # Partition values stay text, whatever they look like.
    fields = [T.StructField(f.name, T.StringType()) if f.name in (column, "ingest_batch") else f for f in reader.parquet(path).schema]
    rows = reader.schema(T.StructType(fields)).parquet(path).where(is_live(spark, path, column) & F.col(column).isin(list(plan)))
    came_from = F.coalesce("from_batch", "ingest_batch") if "from_batch" in rows.columns else F.col("ingest_batch")
    rows = rows.withColumn("from_batch", came_from).withColumn("ingest_batch", F.lit(name))
    # A task writes one file per value, so the share decides how many files a value gets.
    wanted = F.create_map(*[F.lit(v) for item in plan.items() for v in item])[F.col(column)]
    share = F.pmod(F.xxhash64(*order), wanted)
    dealt = rows.repartition(sum(plan.values()), F.col(column), share).sortWithinPartitions(column, *order)
    writer = dealt.write.mode("append").partitionBy(column, "ingest_batch")
    if service is not None:
        writer = writer.options(**crypto.encryption_options(service, key_id))
    writer.parquet(path)

    put_in_force(spark, path, [(r["part"], r["ingest_batch"], name) for r in replaced])
    for r in replaced:
        remove_own(spark, f"{path.rstrip('/')}/{column}={r['part']}/ingest_batch={r['ingest_batch']}")
    return name


def put_in_force(spark: SparkSession, path: str, entries: list[tuple[str, str, str]]) -> None:
    """Add one file to the log: from now on, readers take a compaction's files for those it replaces."""
    spark.createDataFrame(entries, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log(path))
