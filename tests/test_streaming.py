"""Streams with stops and restarts end at the batch answer."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from telesure import schemas
from telesure.operators import scoring
from telesure.plans import store
from telesure.sources import uploads
from telesure.streaming import ingest, stats


def _telemetry_rows(seed=3, n=600):
    rnd = random.Random(seed)
    start = dt.datetime(2026, 3, 1, 16, 0, 0)
    rows = []
    for eid in range(1, n + 1):
        auto = 1 if rnd.random() < 0.4 else rnd.randint(2, 9)
        ts = start + dt.timedelta(seconds=10 * eid + rnd.randint(0, 3))
        rows.append(
            (eid, f"J{auto}-{eid // 200}", auto, 3000, rnd.choice([20, 45, 60, 80, None]), rnd.choice([30, 50, 0]),
             rnd.choice([1, 3, 5, None]), rnd.choice([0, 0, 1, None]), 1.5, 2.5, ts)
        )
    rows += rnd.sample(rows, 40)  # re-sent copies
    rnd.shuffle(rows)
    return rows


def _land_in_waves(spark, df, landing, waves=4, seed=11):
    staged = df.withColumn("_w", F.floor(F.rand(seed) * waves).cast("int"))
    for w in range(waves):
        staged.where(F.col("_w") == w).drop("_w").coalesce(1).write.mode("append").parquet(landing)
        yield w


def _sorted(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_vehicle_stats_stream_equals_batch(spark):
    telemetry = spark.createDataFrame(_telemetry_rows(), schemas.TELEMETRY)
    work = tempfile.mkdtemp(prefix="stream-")
    for _ in _land_in_waves(spark, telemetry, f"{work}/landing"):
        src = spark.readStream.schema(schemas.TELEMETRY).option("maxFilesPerTrigger", 1).parquet(f"{work}/landing")
        stats.start_vehicle_stats(src, f"{work}/out", f"{work}/cp").awaitTermination()
    got = {r["AutoID"]: r for r in stats.read_vehicle_stats(spark, f"{work}/out").collect()}
    want = {r["AutoID"]: r for r in scoring.driving_stats(telemetry).collect()}
    assert set(got) == set(want)
    for a, w in want.items():
        for c in ("n_events", "speeding_pct", "wrong_gear_pct", "late_night_pct"):
            assert got[a][c] == pytest.approx(w[c]), (a, c)


def test_headlight_runs_stream_equals_batch(spark):
    telemetry = spark.createDataFrame(_telemetry_rows(seed=8), schemas.TELEMETRY)
    work = tempfile.mkdtemp(prefix="stream-")
    for _ in _land_in_waves(spark, telemetry, f"{work}/landing", seed=5):
        src = spark.readStream.schema(schemas.TELEMETRY).option("maxFilesPerTrigger", 1).parquet(f"{work}/landing")
        stats.start_headlight_runs(
            src, f"{work}/flags", f"{work}/segments", f"{work}/cp", block_width=37
        ).awaitTermination()
    cols = ["AutoID", "run_no", "first_event_id", "last_event_id", "n_events"]
    assert _sorted(stats.read_headlight_runs(spark, f"{work}/segments"), cols) == _sorted(
        scoring.headlight_runs(telemetry), cols
    )


def _lines(spark):
    """Made-up upload files: telemetry rows as text lines, with a retry file,
    a late file, a header per file and some broken lines."""
    rows = _telemetry_rows(seed=4, n=300)
    out = []
    base = dt.datetime(2026, 3, 5)
    for f in range(6):
        name = f"up-{f}.tsv"
        received = base + dt.timedelta(hours=f)
        out.append((name, 1, received, "\t".join(schemas.TELEMETRY_COLUMNS)))
        chunk = [r for r in rows if r[0] % 6 == f]
        for i, r in enumerate(chunk, start=2):
            vals = ["" if v is None else (v.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3] if isinstance(v, dt.datetime) else str(v)) for v in r]
            out.append((name, i, received, "\t".join(vals) + ("\r" if i % 7 == 0 else "")))
        out.append((name, len(chunk) + 2, received, "broken\tline"))
        if f == 2:
            retry = [(f"up-{f}-retry.tsv", n, received + dt.timedelta(days=1), line) for _, n, _, line in out[-len(chunk) - 2:]]
            out += retry
    return spark.createDataFrame(out, schemas.TELEMETRY_LINES)


def test_ingest_with_restarts_equals_batch(spark):
    lines = _lines(spark)
    work = tempfile.mkdtemp(prefix="ingest-")
    order = lines.groupBy("file_name").agg(F.min("received_at").alias("t")).orderBy("t", "file_name").collect()
    for i, row in enumerate(order):
        lines.where(F.col("file_name") == row["file_name"]).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        if i % 2 == 1 or i == len(order) - 1:
            q = ingest.start_ingest(ingest.read_landing(spark, f"{work}/landing"), f"{work}/t", f"{work}/q", f"{work}/cp")
            q.awaitTermination()
    got = ingest.read_ingested(spark, f"{work}/t")
    want = uploads.earliest_per_event(uploads.valid_lines(uploads.classify(lines)))
    cols = ingest.TABLE_COLUMNS
    assert _sorted(got, cols) == _sorted(want, cols)
    assert spark.read.parquet(f"{work}/q").count() == 7
    # a rerun of the whole landing folder from a fresh checkpoint adds nothing
    ingest.start_ingest(ingest.read_landing(spark, f"{work}/landing"), f"{work}/t", f"{work}/q2", f"{work}/cp2").awaitTermination()
    again = ingest.read_ingested(spark, f"{work}/t")
    assert _sorted(again, cols) == _sorted(want, cols)


def test_merge_and_upsert_are_idempotent(spark):
    telemetry = spark.createDataFrame(_telemetry_rows(seed=9, n=200), schemas.TELEMETRY)
    lines = _lines(spark)
    batch = uploads.earliest_per_event(uploads.valid_lines(uploads.classify(lines)))
    work = tempfile.mkdtemp(prefix="store-")
    store.init_store(telemetry, f"{work}/events")
    store.init_stats(spark, f"{work}/events", f"{work}/stats")
    store.upsert_stats(spark, f"{work}/events", f"{work}/stats", batch, "b1")
    first = _sorted(store.read_stats(spark, f"{work}/stats"), ["AutoID", "n_events"])
    store.upsert_stats(spark, f"{work}/events", f"{work}/stats", batch, "b1")
    store.upsert_stats(spark, f"{work}/events", f"{work}/stats", batch, "b2")
    assert _sorted(store.read_stats(spark, f"{work}/stats"), ["AutoID", "n_events"]) == first
    merged = store.read_store(spark, f"{work}/events")
    union = telemetry.dropDuplicates(["EventID"]).select(*schemas.TELEMETRY_COLUMNS).unionByName(
        batch.select(*schemas.TELEMETRY_COLUMNS)
    ).dropDuplicates(["EventID"])
    assert merged.count() == union.count() == merged.select("EventID").distinct().count()
    want = {r["AutoID"]: r["n_events"] for r in scoring.driving_stats(union).collect()}
    assert dict(first) == want


def test_encrypted_ingest_writes_only_encrypted_files(spark):
    import base64
    import glob
    import os

    from telesure.sources import crypto

    work = tempfile.mkdtemp(prefix="enc-ingest-")
    # Made up for the test: a one-grant key store with random key material.
    spark.createDataFrame(
        [(1, 5, "tok", base64.b64encode(bytes(range(32))).decode(), dt.datetime(2025, 1, 1), None)],
        "grant_id long, key_id long, token string, key_b64 string, granted_at timestamp_ntz, revoked_at timestamp_ntz",
    ).write.parquet(f"{work}/keys")
    service = crypto.KeyService(f"{work}/keys", "tok")
    lines = _lines(spark)
    lines.coalesce(1).write.parquet(f"{work}/landing")
    ingest.start_ingest(
        ingest.read_landing(spark, f"{work}/landing"), f"{work}/t", f"{work}/q", f"{work}/cp",
        service=service, key_id=5,
    ).awaitTermination()
    written = [
        f for f in glob.glob(f"{work}/t/**/*.parquet", recursive=True) + glob.glob(f"{work}/q/**/*.parquet", recursive=True)
        if not os.path.basename(f).startswith(".")
    ]
    assert written
    for f in written:
        with open(f, "rb") as fh:
            assert fh.read()[-4:] == b"PARE", f
    want = uploads.earliest_per_event(uploads.valid_lines(uploads.classify(lines)))
    got = ingest.read_ingested(spark, f"{work}/t", service)
    assert _sorted(got, ingest.TABLE_COLUMNS) == _sorted(want, ingest.TABLE_COLUMNS)
