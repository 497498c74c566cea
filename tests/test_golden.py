"""A hand-computed case on both sides of every threshold and both tariffs.

Clients 1, 2, 3; vehicles (AutoID, OwnerID) (1,1) (2,1) (3,2) (4,99): client 3
owns nothing, vehicle 2 never speeds, vehicle 3 has no events, vehicle 4 has
no registered owner and a headlight run crossing a journey boundary.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telesure import schemas
from telesure.operators import registry, scoring
from telesure.plans import fleet

EVENTS = [
    (1, "J1", 1, 60, 50, 4, 0, "2018-06-01 22:59:40"),
    (2, "J1", 1, 75, 50, 4, 0, "2018-06-01 22:59:50"),
    (3, "J1", 1, 50, 50, 4, 1, "2018-06-01 23:00:00"),
    (4, "J2", 1, 14, 30, 1, 0, "2018-06-02 06:59:50"),
    (5, "J2", 1, 15, 30, 1, 0, "2018-06-02 07:00:00"),
    (6, "J3", 2, 29, 30, 2, 0, "2018-06-01 16:59:50"),
    (7, "J3", 2, 30, 30, 3, 0, "2018-06-01 17:00:00"),
    (8, "J3", 2, 49, 50, 3, 1, "2018-06-01 17:00:10"),
    (9, "J3", 2, 74, 80, 5, 1, "2018-06-01 17:00:20"),
    (10, "J4", 4, 110, 100, 5, 0, "2018-06-01 02:00:00"),
    (11, "J5", 4, 90, 100, 5, 0, "2018-06-01 02:00:00"),
    (11, "J5", 4, 90, 100, 5, 0, "2018-06-01 02:00:00"),  # a re-sent copy
]

EXPECTED = {
    # AutoID: n_events, speeding, wrong gear, late night, standard, basic, delay intended, delay literal
    1: (5, 35.0, 40.0, 40.0, 1955.0, 1665.0, 15.0, 10.0),
    2: (4, 0.0, 25.0, 0.0, 1550.0, 1537.5, 10.0, 20.0),
    4: (2, 10.0, 0.0, 100.0, 2050.0, 1530.0, 20.0, 0.0),
}


@pytest.fixture(scope="module")
def tables(spark):
    rows = [
        (e, j, a, 1000, s, lim, g, b, 1.0, 2.0, dt.datetime.fromisoformat(ts))
        for e, j, a, s, lim, g, b, ts in EVENTS
    ]
    telemetry = spark.createDataFrame(rows, schemas.TELEMETRY)
    people = spark.createDataFrame(
        [(p, f"Name {p}", f"P{p}", "F", None, None, None, f"p{p}@example.test", None) for p in (1, 2, 3)],
        schemas.PEOPLE,
    )
    vehicles = spark.createDataFrame(
        [(a, o, "VIN", "Make", "Model", 2000, None, None, "Red", None, "Manual") for a, o in ((1, 1), (2, 1), (3, 2), (4, 99))],
        schemas.VEHICLES,
    )
    return people, vehicles, telemetry


@pytest.mark.parametrize("width", [1, 1 << 20])
def test_vehicle_statistics(tables, width):
    _, _, telemetry = tables
    stats = {r["AutoID"]: r for r in scoring.vehicle_stats(telemetry, block_width=width).collect()}
    literal = {r["AutoID"]: r for r in scoring.headlight_delay(telemetry, "literal", block_width=width).collect()}
    std = {r["AutoID"]: r["premium"] for r in scoring.premium(telemetry, "standard").collect()}
    basic = {r["AutoID"]: r["premium"] for r in scoring.premium(telemetry, "basic").collect()}
    assert set(stats) == set(EXPECTED)
    for a, (n, sp, wg, ln, ps, pb, di, dl) in EXPECTED.items():
        r = stats[a]
        assert r["n_events"] == n
        assert r["speeding_pct"] == pytest.approx(sp)
        assert r["wrong_gear_pct"] == pytest.approx(wg)
        assert r["late_night_pct"] == pytest.approx(ln)
        assert r["headlight_delay_s"] == pytest.approx(di)
        assert literal[a]["headlight_delay_s"] == pytest.approx(dl)
        assert std[a] == pytest.approx(ps)
        assert basic[a] == pytest.approx(pb)


def test_fleet_report_keeps_idle_and_ownerless(tables):
    people, vehicles, telemetry = tables
    report = {r["AutoID"]: r for r in fleet.fleet_report(people, vehicles, telemetry, "standard").collect()}
    assert set(report) == {1, 2, 3, 4}
    assert report[3]["n_events"] == 0 and report[3]["premium"] is None
    assert report[4]["owner_name"] is None and report[4]["premium"] == pytest.approx(2050.0)
    assert report[1]["owner_name"] == "Name 1"


def test_fleet_average_and_active_prefix(tables):
    _, vehicles, telemetry = tables
    avg = {r["tariff"]: r for r in fleet.fleet_average_premium(vehicles, telemetry).collect()}
    assert avg["standard"]["avg_premium"] == pytest.approx(5555 / 3)
    assert avg["basic"]["avg_premium"] == pytest.approx(1577.5)
    assert avg["standard"]["n_vehicles"] == 3
    prefix = fleet.active_prefix(vehicles, telemetry)
    assert sorted(r["AutoID"] for r in prefix.collect()) == [1, 2]
    assert prefix.agg(F.avg("premium")).first()[0] == pytest.approx(1601.25)


def test_registry_lookups(tables):
    people, vehicles, telemetry = tables
    assert [r["PersonID"] for r in registry.clients_without_vehicles(people, vehicles).collect()] == [3]
    assert [r["AutoID"] for r in registry.idle_vehicles(vehicles, telemetry).collect()] == [3]
    assert registry.nth_vehicle(vehicles, 1, 0).count() == 0
    assert registry.nth_vehicle(vehicles, 1, 3).count() == 0
    assert [r["AutoID"] for r in registry.nth_vehicle(vehicles, 1, 2).collect()] == [2]
    orphans = {r["AutoID"]: r["reason"] for r in registry.orphan_vehicles(vehicles, people).collect()}
    assert orphans == {4: "unknown_owner"}


def test_headlight_run_crosses_journeys(tables):
    _, _, telemetry = tables
    runs = scoring.headlight_runs(telemetry).where("AutoID = 4").collect()
    assert [(r["first_event_id"], r["last_event_id"], r["n_events"]) for r in runs] == [(10, 11, 2)]
    per_journey = scoring.headlight_runs(telemetry, per_journey=True).where("AutoID = 4").collect()
    assert sorted(r["JourneyID"] for r in per_journey) == ["J4", "J5"]


def test_dataframe_helpers(tables):
    from telesure.operators import events

    people, vehicles, telemetry = tables
    flagged = events.flag_headlight_violation(
        events.flag_night(events.flag_late_night(events.flag_wrong_gear(events.with_recommended_gear(telemetry))))
    )
    row = {r["EventID"]: r for r in flagged.collect()}
    assert (row[2]["recommended_gear"], row[2]["wrong_gear"]) == (5, True)
    assert (row[3]["late_night"], row[3]["night"], row[3]["headlight_violation"]) == (True, True, False)
    assert (row[7]["night"], row[7]["headlight_violation"]) == (True, True)
    rpm = {r["EventID"]: r["expected_rpm"] for r in events.with_expected_rpm(telemetry).collect()}
    assert rpm[1] == 3920  # 60 x 2.45 x 60 x 1.0 / 2.25 = 3920
    labels = {r["AutoID"]: r for r in registry.with_labels(vehicles, people).collect()}
    assert labels[2]["listing_label"] == "2 - Red Make Model 2000. (Manual)"
    assert labels[1]["client_label"] == 'Name 1 AKA "P1", F. eMail address: p1@example.test'
    assert labels[4]["client_label"] is None


def test_basic_tariff_text_and_drilldown(tables):
    texts = {r["AutoID"]: r["report_text"] for r in fleet.render_report(*tables, "basic").collect()}
    assert texts[1] == (
        "Vehicle number 1, model Make Model 2000, owned by Name 1, has the following:\n"
        "* Insurance price is: 1665.00₪\n"
        "* Percentage of 35.00% over the speed limit.\n"
        "* Percentage of 40.000% wrong transmission gear position.\n"
        "* Average delay of 15.00 seconds until beams are lit."
    )
    assert texts[3].endswith("has the following:\n* No recorded Events.")
    rows = {r["AutoID"]: r for r in fleet.client_drilldown(*tables, None, tariff="basic").collect()}
    assert {a: (r["PersonID"], r["vehicle_no"]) for a, r in rows.items()} == {1: (1, 1), 2: (1, 2), 3: (2, 1)}
    assert (rows[1]["headlight_delay_s"], rows[2]["premium"]) == (pytest.approx(15.0), pytest.approx(1537.5))
    assert rows[3]["n_events"] == 0 and rows[3]["premium"] is None
    second = fleet.client_drilldown(*tables, 1, 2, tariff="basic").collect()
    assert [r["AutoID"] for r in second] == [2]


def test_premium_history_carries_vehicles_forward(spark, tables):
    from telesure.plans import store

    def event(e, auto, speed, day):
        at = dt.datetime(2018, 6, 1, 12)
        return (e, "J9", auto, 1000, speed, 50, 4, 1, 1.0, 2.0, at, dt.datetime(2018, 6, day, 9))

    telemetry = tables[2]
    rows = [event(20, 2, 75, 3), event(21, 9, 50, 4), event(1, 1, 200, 3)]  # event 1 is stored already
    uploads = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TELEMETRY) + ", received_at timestamp_ntz")
    days = spark.createDataFrame([(dt.date(2018, 6, d),) for d in (2, 3, 4, 4)], "batch_date date")
    out = {(r["batch_date"].day, r["AutoID"]): r for r in store.premium_history(telemetry, uploads, days).collect()}
    assert set(out) == {(d, a) for d in (2, 3, 4) for a in (1, 2, 4)} | {(4, 9)}
    assert [out[d, 1]["premium"] for d in (2, 3, 4)] == pytest.approx([1955.0] * 3)
    assert [out[d, 2]["n_events"] for d in (2, 3, 4)] == [4, 5, 5]
    assert out[3, 2]["premium"] == pytest.approx(1500 + 500 * 0.5 + 200 * 2 / 5)
