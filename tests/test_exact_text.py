"""Text and time rules on inputs at their edges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telesure.operators import keys
from telesure.operators.personas import persona_clustering
from telesure.plans import queries
from telesure.schemas import TELEMETRY_COLUMNS
from telesure.session import load
from telesure.sources import uploads


@pytest.fixture
def berlin(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def _line(speed="3000", end=""):
    values = ["1", "J", "2", speed, "50", "50", "3", "0", "1.0", "2.0", "2026-03-29 02:30:00.5"]
    return "\t".join(values) + end


def test_only_one_trailing_carriage_return_is_dropped(spark):
    # Made-up upload lines.
    lines = [_line(), _line(end="\r"), _line(end="\r\r"), _line(speed="3000\r"), _line(speed="3000\n")]
    rows = [("f", i, dt.datetime(2026, 4, 1), x) for i, x in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp_ntz, line string")
    kinds = [r["kind"] for r in uploads.classify(df).orderBy("line_no").collect()]
    assert kinds == ["valid", "valid", "invalid", "invalid", "invalid"]


def test_grants_are_judged_at_the_time_as_written(spark, berlin):
    grants = spark.range(1).select(
        F.lit("2026-06-01 00:30:00").cast("timestamp_ntz").alias("granted_at"), F.lit(None).cast("timestamp_ntz").alias("revoked_at")
    )
    assert grants.where(keys.active_at(dt.datetime(2026, 6, 1))).count() == 0
    assert grants.where(keys.active_at(dt.datetime(2026, 6, 1, 0, 30))).count() == 1


def test_repeat_is_charged_to_the_file_received_last(spark):
    # Made-up uploads: the first line of "a" came early, its last one after "b".
    header = "\t".join(TELEMETRY_COLUMNS)
    day = lambda d: dt.datetime(2026, 4, d)
    rows = [("a", 1, day(9), header), ("a", 2, day(1), _line()), ("b", 1, day(5), header), ("b", 2, day(5), _line())]
    df = spark.createDataFrame(rows, "file_name string, line_no int, received_at timestamp_ntz, line string")
    got = {r["file_name"]: r["n_repeat"] for r in uploads.upload_file_report(df).collect()}
    assert got == {"a": 1, "b": 0}


def test_clustering_needs_no_checkpoint_setting(spark, small_dir):
    assert persona_clustering(load(spark, small_dir, "telemetry")).count() == queries.persona_clustering(spark, small_dir).count()
