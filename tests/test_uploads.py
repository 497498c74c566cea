"""Upload-line classification on made-up lines covering the dirty cases."""

from __future__ import annotations

import datetime as dt

from telesure.schemas import TELEMETRY_COLUMNS, TELEMETRY_LINES
from telesure.session import load
from telesure.sources import uploads

HEADER = "\t".join(TELEMETRY_COLUMNS)
GOOD = "7\tJ-1\t42\t3000\t55\t50\t4\t0\t1.000001\t2.5\t2026-03-01 10:00:00.5"

# Made up for the test: one upload file with every kind of dirty line.
LINES = [
    (1, HEADER, "header"),
    (2, GOOD, "valid"),
    (3, GOOD + "\r", "valid"),
    (4, "", "blank"),
    (5, "  \t ", "blank"),
    (6, "8\tJ-1\t42\t\t\t\t\t\t\t\t2026-03-01 10:00:10", "valid"),
    (7, "9\tJ-1\t42\tNaN\t55\t50\t4\t0\t1\t2\t2026-03-01 10:00:20", "invalid"),
    (8, "10\tJ-1\t42\t3000\t55", "invalid"),
    (9, GOOD + "\textra", "invalid"),
    (10, "11\tJ-1\t42\t3000\t1O\t50\t4\t0\t1\t2\t2026-03-01 10:00:30", "invalid"),
    (11, "12\t\t42\t3000\t55\t50\t4\t0\t1\t2\t2026-03-01 10:00:40", "invalid"),
    (12, " 13 \t J-2 \t 42 \t 3000 \t+55\t50\t4\t0\t.5\t2.\t2026-03-01 10:00:50.123456", "valid"),
    (13, "14\tJ-1\t42\t3000\t55\t50\t4\t0\t1\t2\t2026-02-30 10:00:00", "invalid"),
    (14, "15\tJ-1\t42\tn/a\t55\t50\t4\t0\t1\t2\t2026-03-01 10:00:00", "invalid"),
    (15, "16\tJ-1\t42\t-\t55\t50\t4\t0\t1\t2\t2026-03-01 10:00:00", "invalid"),
]

# Made up for the test: lines at the edges of what a field accepts.
EDGES = [
    (GOOD + " \r", "valid"),
    (GOOD + "\r ", "invalid"),
    (GOOD + "\r\r", "invalid"),
    (GOOD.replace("3000", "2147483647"), "valid"),
    (GOOD.replace("3000", "2147483648"), "invalid"),
    (GOOD.replace("3000", "\x013000"), "invalid"),
    (GOOD.replace("3000", "  "), "valid"),
    (GOOD.replace("J-1", "J\n1"), "valid"),
    (GOOD.replace("J-1", "  "), "invalid"),
    (GOOD.replace("10:00:00", "25:00:00"), "invalid"),
    (GOOD.replace("2.5", "."), "invalid"),
    (GOOD.replace("2.5", "1e5"), "invalid"),
    ("9999999999999999999" + GOOD, "invalid"),
    ("EventID\r", "header"),
    (" EventID", "invalid"),
    (None, "invalid"),
]


def test_classify_kinds_and_values(spark):
    t = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([("up-1.tsv", n, t, line) for n, line, _ in LINES], TELEMETRY_LINES)
    got = {r["line_no"]: r for r in uploads.classify(df).collect()}
    for n, _, kind in LINES:
        assert got[n]["kind"] == kind, (n, got[n]["kind"])
    assert got[2]["latitude"] == 1.000001 and got[2]["timastamp"] == dt.datetime(2026, 3, 1, 10, 0, 0, 500000)
    assert got[6]["engine_speed"] is None and got[6]["EventID"] == 8
    r = got[12]
    assert (r["EventID"], r["JourneyID"], r["vehicle_speed"], r["latitude"], r["longitude"]) == (13, "J-2", 55, 0.5, 2.0)
    assert r["timastamp"] == dt.datetime(2026, 3, 1, 10, 0, 50, 123456)
    counts = uploads.line_counts(uploads.classify(df)).first()
    assert (counts["n_valid"], counts["n_skipped"], counts["n_quarantined"]) == (4, 3, 8)


def test_classify_edges(spark):
    df = spark.createDataFrame([("up-1.tsv", n, None, line) for n, (line, _) in enumerate(EDGES)], TELEMETRY_LINES)
    classified = uploads.classify(df)
    assert [(EDGES[r["line_no"]][0], r["kind"]) for r in classified.orderBy("line_no").collect()] == EDGES
    for part, kind in ((uploads.valid_lines(classified), "valid"), (uploads.quarantine(classified), "invalid")):
        assert {r["line_no"] for r in part.collect()} == {n for n, (_, k) in enumerate(EDGES) if k == kind}


def test_filters_on_the_kind_split_a_line_few_times(spark, small_dir):
    classified = uploads.classify(load(spark, small_dir, "telemetry_lines"))
    for part in (uploads.valid_lines(classified), uploads.quarantine(classified)):
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        (condition,) = [line for line in plan.splitlines() if line.lstrip(" +-:").startswith("Filter ")]
        assert condition.count("split(") <= 2 * len(TELEMETRY_COLUMNS)


def test_earliest_line_wins(spark):
    rows = [
        ("b.tsv", 2, dt.datetime(2026, 3, 2), GOOD.replace("J-1", "late")),
        ("a.tsv", 5, dt.datetime(2026, 3, 1), GOOD.replace("J-1", "first")),
        ("a-retry.tsv", 1, dt.datetime(2026, 3, 1), GOOD.replace("J-1", "tie")),
    ]
    df = spark.createDataFrame(rows, TELEMETRY_LINES)
    best = uploads.earliest_per_event(uploads.valid_lines(uploads.classify(df))).collect()
    assert [(r["EventID"], r["JourneyID"]) for r in best] == [(7, "tie")]
