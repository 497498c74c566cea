"""An append-friendly telemetry store with insert-only merges and incremental statistics.

Layout: Parquet partitioned by event ``day`` and by ``ingest_batch`` (the
batch that inserted the rows), plus a hidden index of stored ``EventID``s
partitioned by EventID block and batch (``_event_index`` inside the store
folder, skipped by readers of the store).  Both matter at scale:

* A merge must not insert an ``EventID`` that is already stored.  The
  anti-join reads only the index blocks the batch's ids fall in (recent
  uploads carry recent ids), not the store.  A batch's rows and index
  entries are written by overwriting that batch's own partitions, and the
  anti-join ignores the batch's own index entries, so re-running a batch --
  also after a failure between the two writes -- gives the same table.
* Per-vehicle statistics are kept as additive increments (counts and sums)
  per ingest batch.  An upsert adds one partition of increments for the
  vehicles in the batch; untouched vehicles are never rewritten.  The
  increments of a batch are recomputed from the store rows tagged with that
  batch and the partition overwritten, so re-running a batch -- also after
  a failure between the two writes -- changes nothing.

Every batch adds small files; :func:`compact_store` merges those of the store
and of its index without a moment in which a row is missing or doubled.
Readers sum increments per vehicle; :func:`compact_stats` folds all batches
into one partition when their number grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesure.functions import rules as R
from telesure.operators.dedup import distinct_events
from telesure.plans import compaction
from telesure.schemas import TELEMETRY, TELEMETRY_COLUMNS
from telesure.session import path_exists
from telesure.sources import crypto

INITIAL_BATCH = "initial"


def _write(df: DataFrame, path: str, service: crypto.KeyService | None, key_id: int | None) -> None:
    writer = df.write.mode("append").partitionBy("day", "ingest_batch")
    if service is not None:
        crypto.ensure_key_client(df.sparkSession)
        writer = writer.options(**crypto.encryption_options(service, key_id))
    writer.parquet(path)


_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("EventID", T.LongType()),
        T.StructField("blk", T.LongType()),
        T.StructField("ingest_batch", T.StringType()),
    ]
)


def store_schema(extra: list[T.StructField] | None = None) -> T.StructType:
    """Schema of the store: telemetry columns, any extra columns, then the partitions.

    ``from_batch`` names the batch that brought a row whose file was compacted.
    """
    return T.StructType(
        list(TELEMETRY.fields)
        + list(extra or [])
        + [T.StructField("from_batch", T.StringType())]
        + [T.StructField("day", T.DateType()), T.StructField("ingest_batch", T.StringType())]
    )


def read_rows(
    spark: SparkSession, path: str, service: crypto.KeyService | None = None, extra: list[T.StructField] | None = None
) -> DataFrame:
    """The stored rows with their partition columns; an empty store reads as empty."""
    rows = crypto.read_table(spark, path, service, schema=store_schema(extra))
    return rows.where(compaction.is_live(spark, path, "day"))


def init_store(
    telemetry: DataFrame,
    path: str,
    *,
    service: crypto.KeyService | None = None,
    key_id: int | None = None,
) -> None:
    """Create the store from a telemetry table (each EventID once)."""
    rows = telemetry.select(*TELEMETRY_COLUMNS, F.to_date("timastamp").alias("day"))
    # Copies fall into the same range, so they are dropped there without a second shuffle.
    ranged = distinct_events(rows.repartitionByRange("day", "AutoID", "EventID"))
    stored = ranged.withColumn("ingest_batch", F.lit(INITIAL_BATCH))
    _write(stored.sortWithinPartitions("day", "AutoID", "EventID"), path, service, key_id)
    _write_index(telemetry.sparkSession, path, INITIAL_BATCH, service, key_id)


# Width of the EventID blocks of the store's index.
INDEX_BLOCK = 1 << 20


def _index(path: str) -> str:
    return f"{path.rstrip('/')}/_event_index"


def _overwrite(df: DataFrame, path: str, parts: list[str], service, key_id) -> None:
    writer = (
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
    )
    if service is not None:
        crypto.ensure_key_client(df.sparkSession)
        writer = writer.options(**crypto.encryption_options(service, key_id))
    writer.parquet(path)


def _write_index(spark, path: str, batch_id: str, service, key_id) -> None:
    """Index entries of one batch, taken from the store rows it wrote."""
    rows = read_rows(spark, path, service).where(F.col("ingest_batch") == F.lit(batch_id))
    ids = rows.select(
        "EventID",
        F.floor(F.col("EventID") / F.lit(INDEX_BLOCK)).cast("long").alias("blk"),
        F.lit(batch_id).alias("ingest_batch"),
    )
    # Grouped first, so that a block gets a file or few, not one from every task.
    ids = ids.repartitionByRange("blk", "EventID")
    _overwrite(ids, _index(path), ["blk", "ingest_batch"], service, key_id)


def new_events(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    batch_id: str,
    *,
    service: crypto.KeyService | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Rows of ``batch`` (one per EventID) not stored by another batch."""
    rows = batch.select(*(columns or TELEMETRY_COLUMNS), F.to_date("timastamp").alias("day"))
    if not path_exists(spark, _index(path)):
        return rows
    blk = F.floor(F.col("EventID") / F.lit(INDEX_BLOCK)).cast("long")
    first, last = rows.agg(F.min(blk), F.max(blk)).first()
    if first is None:
        return rows.limit(0)
    known = (
        crypto.read_table(spark, _index(path), service, schema=_INDEX_SCHEMA)
        .where(compaction.is_live(spark, _index(path), "blk"))
        .where(F.col("blk").between(first, last) & (F.col("ingest_batch") != F.lit(batch_id)))
        .select("EventID")
    )
    return rows.join(known, "EventID", "left_anti")


def merge_events(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    batch_id: str,
    *,
    service: crypto.KeyService | None = None,
    key_id: int | None = None,
    columns: list[str] | None = None,
) -> None:
    """Insert the batch's events that are not stored yet (idempotent per batch).

    ``batch`` holds one row per EventID with the telemetry columns (and any
    extra ``columns`` to keep, such as ``received_at``).  A batch that was
    compacted is complete, so running it again changes nothing.
    """
    if any(r["ingest_batch"] == batch_id for r in compaction.replaced_partitions(spark, path)):
        return
    fresh = new_events(spark, path, batch, batch_id, service=service, columns=columns).withColumn(
        "ingest_batch", F.lit(batch_id)
    )
    _overwrite(
        fresh.repartitionByRange("day", "AutoID", "EventID").sortWithinPartitions("day", "AutoID", "EventID"), path, ["day", "ingest_batch"], service, key_id
    )
    _write_index(spark, path, batch_id, service, key_id)


def read_store(spark: SparkSession, path: str, service: crypto.KeyService | None = None) -> DataFrame:
    """The stored telemetry, 11 columns."""
    return read_rows(spark, path, service).select(*TELEMETRY_COLUMNS)


def compact_store(
    spark: SparkSession,
    path: str,
    *,
    target_bytes: int = 128 << 20,
    service: crypto.KeyService | None = None,
    key_id: int | None = None,
) -> None:
    """Merge the small files of the store and of its index; the rows stay the same.

    A merge that stopped before it wrote its index entries gets them first,
    so that its events are never inserted twice.  Run it between batches.
    """
    stored, indexed = (
        {r[0] for r in compaction.live_files(spark, p, c).select("ingest_batch").distinct().collect()}
        for p, c in ((path, "day"), (_index(path), "blk"))
    )
    for batch_id in stored - indexed:
        if batch_id is not None and not batch_id.startswith(compaction.PREFIX):
            _write_index(spark, path, batch_id, service, key_id)
    options = {"target_bytes": target_bytes, "service": service, "key_id": key_id}
    compaction.compact(spark, path, "day", ["AutoID", "EventID"], **options)
    compaction.compact(spark, _index(path), "blk", ["EventID"], **options)


def files_per_day(spark: SparkSession, path: str) -> DataFrame:
    """Per day with stored events: the number of data files that hold them."""
    files = compaction.file_counts(spark, path, "day")
    return files.select(F.col("part").cast("date").alias("day"), F.col("n_files").cast("long").alias("n_files"))


COMPONENTS = ["n_events", "n_speeding", "sum_excess", "n_wrong_gear", "n_late_night"]


def stat_components(events: DataFrame, keys: Sequence[str] = ("AutoID",)) -> DataFrame:
    """Additive per-vehicle components of the statistics (events already distinct)."""
    return events.groupBy(*keys).agg(
        F.count("*").alias("n_events"),
        F.sum(R.priced_speeding().cast("long")).alias("n_speeding"),
        F.sum(F.when(R.priced_speeding(), R.relative_excess()).otherwise(F.lit(0.0))).alias(
            "sum_excess"
        ),
        F.sum(R.wrong_gear().cast("long")).alias("n_wrong_gear"),
        F.sum(R.late_night().cast("long")).alias("n_late_night"),
    )


def finish_stats(components: DataFrame, keys: Sequence[str] = ("AutoID",)) -> DataFrame:
    """Percentages from summed components."""
    c = components
    return c.select(
        *keys,
        F.col("n_events").cast("long").alias("n_events"),
        F.when(F.col("n_speeding") > 0, (F.col("sum_excess") / F.col("n_speeding")) * F.lit(100.0))
        .otherwise(F.lit(0.0))
        .alias("speeding_pct"),
        ((F.col("n_wrong_gear") / F.col("n_events")) * F.lit(100.0)).alias("wrong_gear_pct"),
        ((F.col("n_late_night") / F.col("n_events")) * F.lit(100.0)).alias("late_night_pct"),
    )


def _write_increments(spark: SparkSession, store: str, stats: str, batch_id: str) -> None:
    rows = read_store_batch(spark, store, batch_id)
    inc = stat_components(rows).withColumn("ingest_batch", F.lit(batch_id))
    (
        inc.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_batch")
        .parquet(stats)
    )


def read_store_batch(spark: SparkSession, store: str, batch_id: str) -> DataFrame:
    """The store rows inserted by one batch."""
    batch = F.col("ingest_batch")
    return (
        read_rows(spark, store)
        .where((batch == F.lit(batch_id)) | batch.startswith(compaction.PREFIX))
        .where(F.coalesce("from_batch", batch) == F.lit(batch_id))
        .select(*TELEMETRY_COLUMNS)
    )


def init_stats(spark: SparkSession, store: str, stats: str) -> None:
    """Statistics increments of the store's initial load."""
    _write_increments(spark, store, stats, INITIAL_BATCH)


def upsert_stats(spark: SparkSession, store: str, stats: str, batch: DataFrame, batch_id: str) -> None:
    """Insert the batch's new events, then (re)write that batch's increments."""
    merge_events(spark, store, batch, batch_id)
    _write_increments(spark, store, stats, batch_id)


def read_stats(spark: SparkSession, stats: str) -> DataFrame:
    """Current statistics per vehicle: increments summed over batches."""
    inc = spark.read.parquet(stats)
    return finish_stats(inc.groupBy("AutoID").agg(*[F.sum(c).alias(c) for c in COMPONENTS]))


def compact_stats(spark: SparkSession, stats: str, target: str) -> None:
    """Fold all increment partitions into one ``compacted`` partition at ``target``."""
    inc = spark.read.parquet(stats)
    folded = inc.groupBy("AutoID").agg(*[F.sum(c).alias(c) for c in COMPONENTS])
    folded.withColumn("ingest_batch", F.lit("compacted")).write.mode("overwrite").partitionBy(
        "ingest_batch"
    ).parquet(target)


def premium_change(spark: SparkSession, stats: str, batch_id: str, tariff="standard") -> DataFrame:
    """Per vehicle touched by a batch: premium before it and after it.

    Before = increments of every other batch; after = all increments.  Only
    vehicles with increments in ``batch_id`` are listed; ``premium_before``
    is null for a vehicle first seen in that batch.
    """
    inc = spark.read.parquet(stats)
    touched = inc.where(F.col("ingest_batch") == F.lit(batch_id)).select("AutoID").distinct()
    mine = inc.join(touched, "AutoID", "left_semi")
    before = finish_stats(
        mine.where(F.col("ingest_batch") != F.lit(batch_id))
        .groupBy("AutoID")
        .agg(*[F.sum(c).alias(c) for c in COMPONENTS])
    )
    after = finish_stats(mine.groupBy("AutoID").agg(*[F.sum(c).alias(c) for c in COMPONENTS]))
    t = R.tariff(tariff)
    out = after.select("AutoID", t.premium().alias("premium_after"), "n_events").join(
        before.select("AutoID", t.premium().alias("premium_before"), F.col("n_events").alias("n_before")),
        "AutoID",
        "left",
    )
    return out.select(
        "AutoID",
        F.coalesce("n_before", F.lit(0)).cast("long").alias("n_events_before"),
        F.col("n_events").alias("n_events_after"),
        "premium_before",
        "premium_after",
        (F.col("premium_after") - F.col("premium_before")).alias("change"),
    )


def premium_history(
    telemetry: DataFrame, uploads: DataFrame, batches: DataFrame, tariff: str | R.Tariff = "standard"
) -> DataFrame:
    """Premium of each vehicle after each daily batch, over all its events by then.

    ``telemetry`` is the state before the first batch, ``uploads`` one row per
    uploaded EventID with its ``received_at``, ``batches`` the ``batch_date`` of
    every batch.  Events are summed once per vehicle and day; only those sums
    are ordered, and each holds for the batches until the vehicle's next one.
    """
    before = stat_components(distinct_events(telemetry)).withColumn("since", F.lit(None).cast("date"))
    fresh = uploads.join(telemetry.select("EventID"), "EventID", "left_anti").withColumn("since", F.to_date("received_at"))
    steps = before.unionByName(stat_components(fresh, ["AutoID", "since"]))
    w = Window.partitionBy("AutoID").orderBy(F.asc_nulls_first("since"))
    so_far = steps.select(
        "AutoID", "since", F.lead("since").over(w).alias("until"), *[F.sum(c).over(w).alias(c) for c in COMPONENTS]
    )
    since, until = F.col("since"), F.col("until")
    dates = batches.agg(F.collect_set("batch_date")).scalar()
    holds = F.filter("dates", lambda d: (since.isNull() | (d >= since)) & (until.isNull() | (d < until)))
    dated = finish_stats(so_far.withColumn("dates", dates).withColumn("batch_date", F.explode(holds)), ["batch_date", "AutoID"])
    return dated.select("batch_date", "AutoID", "n_events", R.tariff(tariff).premium().alias("premium"))
