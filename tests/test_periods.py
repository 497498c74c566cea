"""Driver changes against plain search of every cut, on drives made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from telesure.operators.periods import driver_periods

SCHEMA = "EventID long, AutoID long, vehicle_speed int, road_speed_limit int, car long"


def _periods(x: list[float], ids: list[int], least: int, apart: float) -> list[tuple]:
    best = None
    for k in range(least, len(x) - least + 1):
        a, b = np.array(x[:k]), np.array(x[k:])
        loss = ((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()
        if best is None or loss < best[0] - 1e-12:
            best = loss, k, abs(a.mean() - b.mean())
    if best and best[2] >= apart:
        k = best[1]
        return _periods(x[:k], ids[:k], least, apart) + _periods(x[k:], ids[k:], least, apart)
    return [(ids[0], ids[-1], len(x), pytest.approx(sum(x) / len(x)))]


@pytest.fixture(scope="module")
def drives(spark):
    rng, rows = np.random.default_rng(3), []
    for auto in range(12):
        for style in rng.choice([50, 60, 75, 95], 4):
            speeds = (style + rng.normal(0, 8, rng.integers(15, 60))).astype(int)
            rows += [(int(rng.integers(10**9)), auto, int(max(v, 0)), 70, auto // 4) for v in speeds]
    rows += [(10**9 + i, 99, 70, 70, 99) for i in range(90)] + [(5, 3, None, 70, 0), (6, 3, 70, 0, 0), (7, 50, None, None, 50), rows[0], rows[0]]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("task_events", [10**6, 100, 25])
def test_equals_plain_search(drives, task_events):
    rows, telemetry = drives
    expected = {}
    for car in {r[4] for r in rows}:
        kept = sorted({(r[1], r[0], r[2] / r[3]) for r in rows if r[4] == car and r[2] is not None and r[3]})
        if kept:
            expected[car] = _periods([x for *_, x in kept], [i for _, i, _ in kept], 20, 0.05)
    found = {}
    for r in driver_periods(telemetry, "car", min_events=20, task_events=task_events).orderBy("car_id", "period_no").collect():
        assert r["period_no"] == len(found.setdefault(r["car_id"], [])) + 1
        found[r["car_id"]].append(tuple(r)[2:])
    assert found == expected and sum(map(len, found.values())) > 15


def test_planted_change_is_found(spark):
    rng = np.random.default_rng(1)
    speeds = np.concatenate([rng.normal(60, 6, 1000), rng.normal(75, 6, 700)]).astype(int)
    telemetry = spark.createDataFrame([(i, 1, int(v), 70, 1) for i, v in enumerate(speeds)], SCHEMA)
    first, second = driver_periods(telemetry).orderBy("period_no").collect()
    assert abs(second["first_event_id"] - 1000) < 10 and first["last_event_id"] == second["first_event_id"] - 1
    assert driver_periods(telemetry.where("EventID < 0")).collect() == []
