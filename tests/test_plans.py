"""Plan shape: one telemetry scan per fleet report, no Python in scoring,
filters pushed into the scan, and no window over a whole vehicle."""

from __future__ import annotations

import re

from telesure.operators import events, scoring
from telesure.plans import fleet
from telesure.session import load

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fleet_report_scans_telemetry_once_without_python(spark, small_dir):
    p, v, t = (load(spark, small_dir, n) for n in ("people", "vehicles", "telemetry"))
    for tariff in ("standard", "basic"):
        plan = _plan(fleet.fleet_report(p, v, t, tariff))
        assert len(re.findall(r"FileScan parquet [^\n]*telemetry", plan)) == 1, plan
        assert not any(n in plan for n in PYTHON_NODES)


def test_vehicle_filter_reaches_the_scan(spark, small_dir):
    t = load(spark, small_dir, "telemetry")
    plan = _plan(events.vehicle_events(t, 500001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(AutoID,500001\)", plan), plan


def test_projection_pruned(spark, small_dir):
    t = load(spark, small_dir, "telemetry")
    plan = _plan(scoring.speeding_pct(t))
    scan = re.search(r"FileScan parquet [^\n]*", plan).group(0)
    assert "latitude" not in scan and "JourneyID" not in scan and "vehicle_speed" in scan


def test_a_metric_reads_only_its_columns(spark, small_dir):
    t = load(spark, small_dir, "telemetry")
    for metric, unused in (
        (scoring.speeding_pct, ("timastamp", "transmission_gear_position")),
        (scoring.wrong_gear_pct, ("timastamp",)),
        (scoring.late_night_pct, ("vehicle_speed", "transmission_gear_position")),
    ):
        schema = re.search(r"ReadSchema: [^\n]*", _plan(metric(t))).group(0)
        assert not any(c in schema for c in unused), schema


def test_runs_never_window_over_a_whole_vehicle(spark, small_dir):
    t = load(spark, small_dir, "telemetry")
    plan = _plan(scoring.vehicle_stats(t))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert windows
    for partition, order in windows:
        # per element: partitioned by (vehicle, block); per vehicle: only the block table, ordered by block
        assert "_blk" in partition or order.strip().startswith("_blk"), (partition, order)
