"""Headlight alerts against a plain loop, on a stream made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from telesure.schemas import TELEMETRY
from telesure.session import new_work_path
from telesure.streaming.alerts import read_headlight_alerts, start_headlight_alerts


def _events(seed: int) -> list[tuple]:
    """Events of some journeys in the order of their time, with re-sent ones."""
    rng, at, events = random.Random(seed), dt.datetime(2026, 3, 1, 16, 50), []
    for n in range(1500):
        at += dt.timedelta(seconds=rng.choice([0, 1, 1, 2, 3]) + (310 if rng.random() < 0.01 else 0))
        beam = rng.choices([0, 1, None], [20, 1, 1])[0]
        events.append((n, f"j{rng.randint(0, 4)}", rng.randint(1, 2), 900, 50, 50, 3, beam, 1.0, 1.0, at))
        if rng.random() < 0.05:
            events.append(events[-1])
    return events


def _alerts(events: list[tuple]) -> set[tuple]:
    runs, out = {}, set()
    for e in sorted(set(events), key=lambda e: (e[10], e[0])):
        at, key = e[10], (e[2], e[1])
        run = runs.get(key, [])
        if run and (at - run[-1][1]).total_seconds() > 300:
            run = []
        runs[key] = run = [*run, (e[0], at)] if (at.hour >= 17 or at.hour <= 6) and e[7] == 0 else []
        if len(run) == 6:
            out.add((*key, run[0][0], run[0][1], e[0], at))
    return out


def test_one_alert_per_run_whatever_the_batches(spark):
    events = _events(1)
    expected = _alerts(events)
    assert len(expected) > 20
    for cuts in ([], [100, 101, 700, 1200]):
        work = new_work_path(spark, "alerts")
        for lo, hi in zip([0, *cuts], [*cuts, None]):
            spark.createDataFrame(events[lo:hi], TELEMETRY).write.mode("append").parquet(f"{work}/landing")
            stream = spark.readStream.schema(TELEMETRY).parquet(f"{work}/landing")
            query = start_headlight_alerts(stream, f"{work}/out", f"{work}/cp")
            query.awaitTermination()
        found = [tuple(r) for r in read_headlight_alerts(spark, f"{work}/out").collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_state_goes_when_journeys_fall_silent(spark):
    work, at = new_work_path(spark, "alerts"), dt.datetime(2026, 3, 1, 20)
    row = lambda n, journey, when: (n, journey, 1, 900, 50, 50, 3, 0, 1.0, 1.0, when)
    batches = [[row(i, f"j{i}", at) for i in range(50)], [row(100, "late", at + dt.timedelta(hours=1))], [row(101, "late", at + dt.timedelta(hours=2))]]
    for batch in batches:
        spark.createDataFrame(batch, TELEMETRY).write.mode("append").parquet(f"{work}/landing")
        stream = spark.readStream.schema(TELEMETRY).parquet(f"{work}/landing")
        query = start_headlight_alerts(stream, f"{work}/out", f"{work}/cp")
        query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 1
