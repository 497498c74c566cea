"""Ranks over the whole fleet, rebuilt trips and journey lookup, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from telesure.operators.ranking import with_places
from telesure.operators.trips import rebuilt_trips
from telesure.schemas import TELEMETRY
from telesure.session import load, new_work_path
from telesure.sources import parquet_io


def test_places_equal_plain_counting(spark):
    rng = random.Random(1)
    values = [float(rng.randint(0, 40)) for _ in range(500)] + [7.0] * 300 + [None, float("nan")]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double").repartition(5)
    found = {r["id"]: (r["n_lower"], r["n_higher"], r["n_ranked"]) for r in with_places(rows, F.col("v")).collect()}
    ranked = values[:800]
    assert found == {i: (sum(w < v for w in ranked), sum(w > v for w in ranked), 800) for i, v in enumerate(ranked)}
    assert with_places(rows.where("id < 0"), F.col("v")).collect() == []
    assert with_places(rows.where("id = 3"), F.col("v")).select("n_lower", "n_higher").first() == (0, 0)


def _trips(events: list[tuple], pause: int) -> set[tuple]:
    out, by_vehicle = set(), {}
    for vehicle, ts, event, journey, speed in sorted(set(events), key=lambda e: e[:3]):
        trips = by_vehicle.setdefault(vehicle, [])
        if not trips or (ts - trips[-1][-1][0]).total_seconds() > pause:
            trips.append([])
        trips[-1].append((ts, event, journey, speed))
    for vehicle, trips in by_vehicle.items():
        for n, t in enumerate(trips, 1):
            distance = round(sum(s or 0 for *_, s in t) / 360, 9)
            out.add((vehicle, n, t[0][1], t[0][0], t[-1][0], len(t), len({j for _, _, j, _ in t}), distance))
    return out


def test_trips_equal_a_plain_loop(spark):
    rng, start, events = random.Random(2), dt.datetime(2026, 3, 1, 22), []
    for vehicle in (1, 2, 3):
        ts = start
        for i in range(300):
            ts += dt.timedelta(seconds=rng.choice([0, 10, 10, 299, 300, 300, 301, 50_000 if i % 40 == 0 else 10]), microseconds=rng.choice([0, 0, 1]))
            events.append((vehicle, ts, rng.randint(1, 10**9), f"j{rng.randint(0, 50)}", rng.choice([None, 0, 55])))
    events += [(4, start + dt.timedelta(minutes=4 * i), 10**9 + i, "j", 60) for i in range(1500)]  # never pauses in four days
    rows = events + rng.choices(events, k=100)
    rng.shuffle(rows)
    telemetry = spark.createDataFrame(rows, "AutoID long, timastamp timestamp_ntz, EventID long, JourneyID string, vehicle_speed int")
    found = rebuilt_trips(telemetry.repartition(6)).withColumn("distance_km", F.round("distance_km", 9)).collect()
    assert {tuple(r) for r in found} == _trips(events, 300) and len(found) == len(_trips(events, 300))


def _rows_scanned(df) -> int:
    """Rows that the scan of a collected DataFrame handed on."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_journey_lookup_skips_row_groups(spark, small_dir):
    # Short journeys with random ids, so that the range of ids in a row group rules nothing out.
    journey = F.upper(F.md5(F.floor(F.col("EventID") / 3).cast("string")))
    telemetry = load(spark, small_dir, "telemetry").withColumn("JourneyID", journey)
    path = new_work_path(spark, "journeys")
    parquet_io.write_journey_index(telemetry.repartition(1), path, row_group_bytes=8_000)
    events = telemetry.distinct().collect()
    some = sorted({r["JourneyID"] for r in events})
    wanted = some[len(some) // 2]
    found = parquet_io.journey_events(spark, path, [wanted])
    assert _rows_scanned(found) < len(events) / 2
    assert {r["EventID"] for r in found.collect()} == {r["EventID"] for r in events if r["JourneyID"] == wanted}
    many = [*some[:600:2], some[0], None, "unknown", some[1].lower() + " "]
    found = parquet_io.journey_events(spark, path, many).collect()
    assert sorted(r["EventID"] for r in found) == sorted(r["EventID"] for r in events if r["JourneyID"] in set(some[:600:2]))
    assert parquet_io.journey_events(spark, path, []).collect() == []
    assert parquet_io.journey_events(spark, path, [None]).columns == TELEMETRY.names
