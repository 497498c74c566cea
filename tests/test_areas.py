"""Areas of touching cells against a plain flood fill, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from telesure.operators.areas import components, speeding_areas
from telesure.plans import queries
from telesure.session import load


def _areas(events: list, cell: int, least: int) -> set[tuple]:
    """Smallest cell, cells, events, vehicles and mean excess of each area."""
    cells = defaultdict(list)
    for r in {r["EventID"]: r for r in events}.values():
        speed, limit, at = r["vehicle_speed"], r["road_speed_limit"], (r["latitude"], r["longitude"])
        if None in (speed, limit, *at) or any(x != x or abs(x) == float("inf") for x in at) or not speed > limit > 0:
            continue
        cells[tuple(round(x * 1e6) // cell for x in at)].append((r["AutoID"], (speed - limit) / limit))
    left, out = {c for c, e in cells.items() if len(e) >= least}, set()
    while left:
        todo, area = [min(left)], []
        left.discard(todo[0])
        while todo:
            a, b = todo.pop()
            area.append((a, b))
            near = {(a + i, b + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= near
            todo += near
        found = [e for c in area for e in cells[c]]
        mean = sum(x for _, x in found) / len(found)
        out.add((*min(area), len(area), len(found), len({v for v, _ in found}), round(mean, 9)))
    return out


def _found(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return {(*r[:5], round(r[5], 9)) for r in rows}


SCHEMA = "EventID long, AutoID long, vehicle_speed int, road_speed_limit int, latitude double, longitude double"


def test_areas_wind_over_tiles(spark):
    rng, rows, path, at = random.Random(4), [], [], (-20, 250)
    for _ in range(1500):  # a long winding road over many tiles, also below zero
        at = at[0] + rng.choice([0, 1, 1]), at[1] + rng.choice([-1, 0, 1, 1])
        path.append(at)
    spots = [(rng.randint(-50, 900), rng.randint(-50, 900)) for _ in range(400)]
    for n, (a, b) in enumerate([*path, *spots] * 2):
        rows.append((n, n % 7, 60, 50, (a * 1000 + rng.randint(0, 999)) / 1e6, (b * 1000 + rng.randint(0, 999)) / 1e6))
    rows += [(10**6, 1, 60, 50, None, 1.0), (10**6 + 1, 1, 60, 0, 1.0, 1.0), (10**6 + 2, 1, 60, 50, float("nan"), 1.0), rows[0]]
    telemetry = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = _areas(telemetry.collect(), 1000, 2)
    assert max(a[2] for a in expected) > 1000
    assert _found(speeding_areas(telemetry, min_events=2)) == expected
    assert speeding_areas(telemetry.where("EventID < 0")).collect() == []


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert _found(queries.speeding_areas(spark, path)) == _areas(load(spark, path, "telemetry").collect(), 1000, 10)


def test_components_of_a_long_path(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    links = [*zip(order, order[1:]), (1000, 1001), (1001, 1002), (1002, 1000), (7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 300)}, 1001: 1000, 1002: 1000}
