"""Plain Parquet sources and sinks with explicit file layout.

Layout options map to the Parquet writer: codec (``none``, ``snappy``,
``gzip``), row-group size, page size and dictionary encoding.  Telemetry
is written range-partitioned and sorted on (AutoID, EventID): a per-vehicle
read then touches only the row groups whose AutoID range can hold the
vehicle, and because the range bounds include EventID a vehicle holding a
third of all rows is still spread over many writer tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesure.operators.dedup import distinct_events

CODECS = ("none", "uncompressed", "snappy", "gzip", "zstd")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan with the schema taken from the file footers."""
    return spark.read.parquet(path)


WRITER_VERSIONS = {"v1": "PARQUET_1_0", "v2": "PARQUET_2_0"}
SUMMARY_LEVELS = ("ALL", "COMMON_ONLY", "NONE")


def layout_options(
    codec: str = "snappy",
    row_group_bytes: int | None = None,
    page_bytes: int | None = None,
    dictionary: bool | None = None,
    writer_version: str | None = None,
    max_padding_bytes: int | None = None,
    summary_files: str | None = None,
) -> dict[str, str]:
    """Writer options for a Parquet layout: codec, row-group and page sizes,
    dictionary encoding, format version (``v1``/``v2``), row-group padding
    and summary files (``ALL``, ``COMMON_ONLY``, ``NONE``)."""
    if codec not in CODECS:
        raise ValueError(f"codec must be one of {CODECS}, got {codec!r}")
    opts = {"compression": "none" if codec == "uncompressed" else codec}
    if row_group_bytes is not None:
        opts["parquet.block.size"] = str(int(row_group_bytes))
    if page_bytes is not None:
        opts["parquet.page.size"] = str(int(page_bytes))
    if dictionary is not None:
        opts["parquet.enable.dictionary"] = "true" if dictionary else "false"
    if writer_version is not None:
        opts["parquet.writer.version"] = WRITER_VERSIONS[writer_version]
    if max_padding_bytes is not None:
        opts["parquet.writer.max-padding"] = str(int(max_padding_bytes))
    if summary_files is not None:
        if summary_files not in SUMMARY_LEVELS:
            raise ValueError(f"summary_files must be one of {SUMMARY_LEVELS}")
        opts["parquet.summary.metadata.level"] = summary_files
    return opts


def clustered(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``keys`` so files and row groups cover key ranges."""
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    codec: str = "snappy",
    row_group_bytes: int | None = None,
    page_bytes: int | None = None,
    dictionary: bool | None = None,
    writer_version: str | None = None,
    max_padding_bytes: int | None = None,
    summary_files: str | None = None,
    sort_by: list[str] | None = None,
    mode: str = "overwrite",
    extra_options: dict[str, str] | None = None,
) -> None:
    """Write Parquet with a chosen layout, optionally clustered by ``sort_by``."""
    out = clustered(df, sort_by) if sort_by else df
    opts = layout_options(
        codec, row_group_bytes, page_bytes, dictionary, writer_version, max_padding_bytes, summary_files
    )
    opts.update(extra_options or {})
    out.write.mode(mode).options(**opts).parquet(path)


def write_telemetry_store(telemetry: DataFrame, path: str, *, codec: str = "snappy") -> None:
    """Deduplicated telemetry partitioned by event day, sorted by AutoID then
    EventID within files.  A re-run overwrites only the days it writes."""
    events = distinct_events(telemetry).withColumn("day", F.to_date("timastamp"))
    out = clustered(events, ["day", "AutoID", "EventID"])
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", codec)
        .partitionBy("day")
        .parquet(path)
    )


def write_journey_index(telemetry: DataFrame, path: str, *, row_group_bytes: int | None = None) -> None:
    """Telemetry clustered by vehicle, with Bloom filters that tell which row groups hold a journey.

    Journey ids are random, so the smallest and largest id of a row group say
    nothing; its filter does.  Re-sent events are stored once.
    """
    column = "JourneyID"
    filters = {
        f"parquet.bloom.filter.enabled#{column}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        # Ids are rarely repeated enough for a dictionary, and without one the filter is always written.
        f"parquet.enable.dictionary#{column}": "false",
    }
    write_parquet(
        distinct_events(telemetry), path, sort_by=["AutoID", "EventID"], row_group_bytes=row_group_bytes, extra_options=filters
    )


def journey_events(spark: SparkSession, path: str, journey_ids: list[str | None]) -> DataFrame:
    """All events of the journeys, read from the row groups that may hold them.

    Ids are compared as exact text; unknown, null and repeated ones add nothing.
    """
    # One comparison per id: a longer IN list reaches the files only as a range of ids.
    tests = [F.col("JourneyID") == F.lit(i) for i in sorted({i for i in journey_ids if i is not None})]
    while len(tests) > 1:
        tests = [a | b for a, b in zip(tests[::2], tests[1::2])] + tests[len(tests) - len(tests) % 2 :]
    return spark.read.parquet(path).where(tests[0] if tests else F.lit(False))
