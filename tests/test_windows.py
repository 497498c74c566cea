"""Watermarked windows close and drop late data; inferred upload loading."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from telesure import schemas
from telesure.streaming import ingest, stats


def _line(eid, ts, speed=60, limit=50, auto=7):
    return "\t".join(str(v) for v in (eid, "J", auto, 3000, speed, limit, 4, 0, 1.0, 2.0, ts))


def test_watermark_closes_windows_and_drops_late_lines(spark):
    work = tempfile.mkdtemp(prefix="wm-")
    header = "\t".join(schemas.TELEMETRY_COLUMNS)
    # Made-up uploads arriving in three waves.
    waves = [
        [_line(1, "2026-03-01 10:00:05"), _line(2, "2026-03-01 10:01:00", speed=40), _line(2, "2026-03-01 10:01:00", speed=40)],
        [_line(3, "2026-03-01 12:00:00")],
        [_line(4, "2026-03-01 10:02:00"), _line(5, "2026-03-01 12:30:00")],
    ]
    received = dt.datetime(2026, 3, 2)
    for i, lines in enumerate(waves):
        rows = [(f"w{i}.tsv", 1, received, header)] + [
            (f"w{i}.tsv", n, received, line) for n, line in enumerate(lines, start=2)
        ]
        spark.createDataFrame(rows, schemas.TELEMETRY_LINES).coalesce(1).write.mode("append").parquet(
            f"{work}/landing"
        )
        stats.start_watermarked_windows(
            ingest.read_landing(spark, f"{work}/landing"), f"{work}/out", f"{work}/cp"
        ).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(f"{work}/out").select(
        "AutoID", "window_start", "n_events", "n_speeding"
    ).collect()]
    assert got == [(7, dt.datetime(2026, 3, 1, 10, 0), 2, 1)]
