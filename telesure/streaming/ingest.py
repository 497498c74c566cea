"""Continuous ingest of raw telemetry uploads into a deduplicated table.

Upload lines arrive as files in a landing folder and are read as a stream
in arrival order.  Each micro-batch is parsed and validated
(:mod:`telesure.sources.uploads`); invalid lines go to a quarantine folder
(encrypted too when the table is) and valid events are inserted into the telemetry store
(:mod:`telesure.plans.store`) when their ``EventID`` is not stored yet, the
earliest received line of the batch winning.

Progress is checkpointed by Structured Streaming.  A micro-batch that is
run again after a failure rewrites its own quarantine partition and its
inserts are filtered against the store, so stops and restarts never lose or
double rows.  Because files are taken in arrival order, a later batch never
holds an earlier copy of an event already stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from telesure.plans import store
from telesure.schemas import TELEMETRY_COLUMNS, TELEMETRY_LINES
from telesure.sources import crypto, uploads

TABLE_COLUMNS = TELEMETRY_COLUMNS + ["received_at"]


def read_landing(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of upload lines from Parquet files dropped into ``landing``."""
    return (
        spark.readStream.schema(TELEMETRY_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _batch_writer(table: str, quarantine: str, service, key_id, stream_tag: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        classified = uploads.classify(batch).persist()
        try:
            bad = uploads.quarantine(classified).write.mode("overwrite")
            if service is not None:
                bad = bad.options(**crypto.encryption_options(service, key_id))
            bad.parquet(f"{quarantine}/epoch={epoch_id}")
            best = uploads.earliest_per_event(uploads.valid_lines(classified))
            store.merge_events(
                spark,
                table,
                best,
                f"{stream_tag}-{epoch_id}",
                service=service,
                key_id=key_id,
                columns=TABLE_COLUMNS,
            )
        finally:
            classified.unpersist()

    return write


def start_ingest(
    lines: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    *,
    service: crypto.KeyService | None = None,
    key_id: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest; with ``service`` and ``key_id`` the table is written encrypted."""
    if service is not None:
        crypto.encryption_options(service, key_id)
        crypto.ensure_key_client(lines.sparkSession)
    # Batch ids must not collide between streams writing the same table; a
    # restarted stream keeps its checkpoint and so its ids.
    tag = "s" + hashlib.sha1(checkpoint.encode()).hexdigest()[:10]
    writer = lines.writeStream.foreachBatch(
        _batch_writer(table, quarantine, service, key_id, tag)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table: str, service: crypto.KeyService | None = None) -> DataFrame:
    """The ingested telemetry table with each event's ``received_at``."""
    received_at = T.StructField("received_at", T.TimestampNTZType())
    return store.read_rows(spark, table, service, [received_at]).select(*TABLE_COLUMNS)
