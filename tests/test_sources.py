"""Text and Parquet sources and sinks keep values exactly."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from telesure.plans import queries
from telesure.session import load
from telesure.sources import parquet_io


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parquet_layout_records_codec(spark, small_dir):
    path = tempfile.mkdtemp(prefix="pq-") + "/t"
    parquet_io.write_parquet(
        load(spark, small_dir, "telemetry"), path, codec="gzip", row_group_bytes=1 << 16,
        page_bytes=1 << 12, dictionary=False, sort_by=["AutoID", "EventID"],
    )
    files = glob.glob(os.path.join(path, "part-*"))
    for f in files:
        meta = pq.ParquetFile(f).metadata
        assert meta.row_group(0).column(0).compression == "GZIP"
        ids = pq.read_table(f, columns=["AutoID"]).column(0).to_pylist()
        assert ids == sorted(ids)
    assert _same(spark.read.parquet(path), load(spark, small_dir, "telemetry"))


def test_telemetry_store_layout_and_rerun(spark, small_dir):
    out = queries.telemetry_store_write(spark, small_dir)
    t = load(spark, small_dir, "telemetry")
    assert out.count() == t.select("EventID").distinct().count()
    assert out.where(F.col("day") != F.to_date("timastamp")).count() == 0
    path = tempfile.mkdtemp(prefix="store-") + "/s"
    parquet_io.write_telemetry_store(t, path)
    days = sorted(d for d in os.listdir(path) if d.startswith("day="))
    first_day = days[0]
    before = {d: sorted(os.listdir(os.path.join(path, d))) for d in days}
    one_day = t.where(F.to_date("timastamp") == F.lit(first_day.split("=")[1]).cast("date"))
    parquet_io.write_telemetry_store(one_day, path)
    after = {d: sorted(os.listdir(os.path.join(path, d))) for d in days}
    assert all(after[d] == before[d] for d in days if d != first_day)
    assert spark.read.parquet(path).count() == t.select("EventID").distinct().count()
