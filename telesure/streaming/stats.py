"""Streaming aggregates over telemetry and upload lines.

* :func:`start_vehicle_stats` keeps per-vehicle statistics current.  Copies
  of an event are dropped by streaming de-duplication on ``EventID`` (state
  kept in the checkpoint), then additive components are aggregated per
  vehicle.  Each micro-batch writes the updated vehicles to its own
  partition of the results table; readers take each vehicle's latest row.
* :func:`start_speeding_windows` counts events and speeding events in
  10-minute event-time windows per vehicle.  No watermark: late lines,
  however late, update their window.
* :func:`start_watermarked_windows` does the same with a one-hour
  watermark; windows are emitted once closed and later data is dropped, so
  state stays bounded.
* :func:`start_headlight_runs` maintains headlight-violation runs ordered by
  ``EventID`` while events arrive in any order, rewriting only the EventID
  blocks a micro-batch touches (see its docstring).

Without a watermark the de-duplication state holds every ``EventID`` seen;
for long-running streams use the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telesure.functions import rules as R
from telesure.operators import sequences as S
from telesure.plans import store
from telesure.session import path_exists
from telesure.sources import uploads

WINDOW = "10 minutes"
WATERMARK = "1 hour"


def _latest_writer(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def _start(df: DataFrame, path: str, checkpoint: str, mode: str = "update") -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(_latest_writer(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Each key's row from the latest micro-batch that updated it."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c not in keys and c != "epoch"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "epoch").alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])


def vehicle_components(events: DataFrame) -> DataFrame:
    """Streaming per-vehicle additive components, each EventID once."""
    distinct = events.dropDuplicates(["EventID"])
    return store.stat_components(distinct)


def start_vehicle_stats(telemetry: DataFrame, results: str, checkpoint: str) -> StreamingQuery:
    return _start(vehicle_components(telemetry), results, checkpoint)


def read_vehicle_stats(spark: SparkSession, results: str) -> DataFrame:
    return store.finish_stats(read_latest(spark, results, ["AutoID"]))


def _windowed(events: DataFrame) -> DataFrame:
    return events.groupBy("AutoID", F.window("timastamp", WINDOW).alias("w")).agg(
        F.count("*").alias("n_events"),
        F.count_if(F.coalesce(R.over_limit(), F.lit(False))).alias("n_speeding"),
    ).select(
        "AutoID",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n_events",
        "n_speeding",
    )


def valid_upload_events(lines: DataFrame) -> DataFrame:
    return uploads.valid_lines(uploads.classify(lines))


def start_upload_quarantine(lines: DataFrame, quarantine: str, checkpoint: str) -> StreamingQuery:
    """Invalid upload lines to a Parquet folder (file sink, exactly once)."""
    return (
        uploads.quarantine(uploads.classify(lines))
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_speeding_windows(lines: DataFrame, results: str, checkpoint: str) -> StreamingQuery:
    events = valid_upload_events(lines).dropDuplicates(["EventID"])
    return _start(_windowed(events), results, checkpoint)


def read_speeding_windows(spark: SparkSession, results: str) -> DataFrame:
    latest = read_latest(spark, results, ["AutoID", "window_start"])
    return latest.select("AutoID", "window_start", "n_events", "n_speeding")


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_clock_instant(c: str = "timastamp"):
    """A wall-clock time as the instant it would be in UTC (watermarks need an
    instant; reading the wall clock as UTC keeps windows aligned to its hours
    whatever the session time zone)."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, {c})"))


def instant_wall_clock(c: str):
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({c}), {_EPOCH_NTZ})")


def start_watermarked_windows(lines: DataFrame, results: str, checkpoint: str) -> StreamingQuery:
    """Closed 10-minute windows after a one-hour watermark, appended to Parquet."""
    events = (
        valid_upload_events(lines)
        .withColumn("event_time", wall_clock_instant())
        .withWatermark("event_time", WATERMARK)
        .dropDuplicatesWithinWatermark(["EventID"])
    )
    windowed = events.groupBy("AutoID", F.window("event_time", WINDOW).alias("w")).agg(
        F.count("*").alias("n_events"),
        F.count_if(F.coalesce(R.over_limit(), F.lit(False))).alias("n_speeding"),
    ).select(
        "AutoID",
        instant_wall_clock("w.start").alias("window_start"),
        instant_wall_clock("w.end").alias("window_end"),
        "n_events",
        "n_speeding",
    )
    return (
        windowed
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", results)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_headlight_runs(
    telemetry: DataFrame,
    flags: str,
    segments: str,
    checkpoint: str,
    *,
    mode: str = "intended",
    block_width: int = S.DEFAULT_BLOCK_WIDTH,
    keys: Sequence[str] = ("AutoID",),
) -> StreamingQuery:
    """Headlight-violation runs per vehicle (or other ``keys``, such as vehicle and
    journey), events ordered by EventID, while events arrive in any order.

    State lives in two tables partitioned by EventID block: the violation
    flag of every event received, and the run segments of each (vehicle,
    block).  A micro-batch inserts its new flags (copies dropped against the
    stored flags of the same blocks), recomputes the segments of just the
    blocks it touched and overwrites those block partitions.  Readers stitch
    the segments into runs (:func:`read_headlight_runs`), so a late event
    that splits or joins runs is reflected without rescanning other blocks.
    Recent uploads carry recent EventIDs, so a batch touches few blocks.
    """
    blk = F.floor(F.col("EventID") / F.lit(block_width)).cast("long")

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.select(
            *keys, "EventID", R.headlight_violation(mode).alias("violation"), blk.alias("blk")
        ).dropDuplicates(["EventID"])
        first, last = fresh.agg(F.min("blk"), F.max("blk")).first()
        if first is None:
            return
        blocks = fresh.select("blk").distinct()

        def touched() -> DataFrame:
            near = spark.read.parquet(flags).where(F.col("blk").between(first, last))
            return near.join(blocks, "blk", "left_semi")

        if path_exists(spark, flags):
            fresh = fresh.join(touched().select("EventID"), "EventID", "left_anti")
        fresh.repartitionByRange("blk", "EventID").write.mode("append").partitionBy("blk").parquet(flags)
        annotated = S.annotate(
            touched(),
            list(keys),
            "EventID",
            F.col("violation"),
            S.KEEP_TRUE,
            block_width,
            extras={"n_elements": F.lit(1).cast("long")},
            distinct_input=True,
        )
        segs = S.local_segments(annotated, list(keys), "EventID", sums=["n_elements"])
        (
            segs.withColumn("blk", F.col("_blk"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("blk")
            .parquet(segments)
        )

    return (
        telemetry.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_headlight_runs(spark: SparkSession, segments: str, keys: Sequence[str] = ("AutoID",)) -> DataFrame:
    """Current runs, stitched from the stored per-block segments."""
    seg = spark.read.parquet(segments).drop("blk")
    runs = S.stitch_segments(seg, list(keys), S.KEEP_TRUE, sums=["n_elements"])
    return runs.select(
        *keys,
        "run_no",
        F.col("first_key").alias("first_event_id"),
        F.col("last_key").alias("last_event_id"),
        F.col("n_elements").alias("n_events"),
    )
