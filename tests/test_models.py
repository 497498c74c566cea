"""Approximate summaries stay within their bounds; personas match a plain
implementation and a held-out accuracy bar."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from telesure.operators import approx, personas
from telesure.plans import queries
from telesure.session import load
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def test_approx_counts_within_bounds(spark, mid_dir):
    t = load(spark, mid_dir, "telemetry")
    est = {r["AutoID"]: r["n_journeys_est"] for r in approx.approx_journey_counts(t).collect()}
    exact = {r["AutoID"]: r["n"] for r in t.groupBy("AutoID").agg(F.count_distinct("JourneyID").alias("n")).collect()}
    assert set(est) == set(exact)
    for a, n in exact.items():
        assert abs(est[a] - n) <= max(1, 0.05 * n)
    days = {r["day"]: r for r in approx.approx_daily_active_vehicles(t).collect()}
    exact_days = t.groupBy(F.to_date("timastamp").alias("day")).agg(
        F.count_distinct("AutoID").alias("v"), F.count("*").alias("n")
    ).collect()
    for r in exact_days:
        assert days[r["day"]]["n_events"] == r["n"]
        assert abs(days[r["day"]]["n_vehicles_est"] - r["v"]) <= max(1, 0.05 * r["v"])


def test_approx_quantiles_within_bounds(spark, mid_dir):
    t = load(spark, mid_dir, "telemetry")
    got = {r["AutoID"]: r for r in approx.approx_speed_quantiles(t).collect()}
    speeds = {}
    for r in t.dropDuplicates(["EventID"]).where("vehicle_speed is not null").select("AutoID", "vehicle_speed").collect():
        speeds.setdefault(r["AutoID"], []).append(r["vehicle_speed"])
    assert set(got) == set(speeds)
    for a, values in speeds.items():
        v = np.array(values)
        n = len(v)
        assert got[a]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            x = got[a][col]
            assert x in set(values)
            assert (v < x).sum() <= q * n + 0.01 * n + 1
            assert (v <= x).sum() >= q * n - 0.01 * n - 1


def _lloyd(x, centres):
    centres = list(centres)
    assign = None
    while True:
        d = np.abs(x[:, None] - np.array(centres)[None, :])
        new = d.argmin(axis=1)  # argmin takes the first (lowest) centre on ties
        if assign is not None and (new == assign).all():
            return centres, assign
        assign = new
        centres = [x[assign == i].mean() if (assign == i).any() else centres[i] for i in range(len(centres))]


def test_persona_clustering_matches_lloyd(spark, mid_dir):
    t = load(spark, mid_dir, "telemetry")
    got = {r["AutoID"]: r for r in personas.persona_clustering(t).collect()}
    ratios = {r["AutoID"]: r["mean_ratio"] for r in personas.mean_ratios(t).collect()}
    ids = sorted(ratios)
    x = np.array([ratios[i] for i in ids])
    centres, assign = _lloyd(x, personas.INITIAL_CENTRES)
    order = sorted(range(3), key=lambda i: centres[i])
    names = {order[k]: personas.PERSONAS[k] for k in range(3)}
    for i, a in enumerate(ids):
        assert got[a]["centre"] == pytest.approx(centres[assign[i]], rel=1e-9)
        assert got[a]["persona"] == names[assign[i]]


def test_persona_classifier_held_out_accuracy(spark, mid_dir):
    scored = {r["AutoID"]: r["persona"] for r in queries.persona_classifier(spark, mid_dir).collect()}
    t = load(spark, mid_dir, "telemetry")
    assert set(scored) == {r["AutoID"] for r in t.select("AutoID").distinct().collect()}
    assert set(scored.values()) <= set(personas.PERSONAS)
    busy = {r["AutoID"] for r in t.dropDuplicates(["EventID"]).groupBy("AutoID").count().where("count >= 200").collect()}
    labels = [r for r in load(spark, mid_dir, "persona_labels").collect() if r["AutoID"] % 2 == 1 and r["AutoID"] in busy]
    assert labels, "no held-out labelled vehicle"
    hits = sum(scored.get(r["AutoID"]) == r["persona"] for r in labels)
    assert hits / len(labels) >= 0.8


def test_render_report_text(spark, small_dir):
    from decimal import ROUND_HALF_UP, Decimal

    def fx(v, p):
        return "null" if v is None else format(Decimal(v).quantize(Decimal(1).scaleb(-p), ROUND_HALF_UP), "f")

    report = {r["AutoID"]: r for r in queries.fleet_report_standard(spark, small_dir).collect()}
    texts = {r["AutoID"]: r["report_text"] for r in queries.render_report(spark, small_dir).collect()}
    assert set(texts) == set(report)
    for a, r in report.items():
        model = f"{r['Make']} {r['Model']} {r['Year']}".replace("None", "null")
        owner = f", owned by {r['owner_name']}" if r["owner_name"] is not None else ""
        head = f"Vehicle number {a}, model {model}{owner}, has the following:"
        if r["n_events"] == 0:
            body = "* No recorded Events."
        else:
            body = "\n".join(
                [
                    f"* Insurance price is: {fx(r['premium'], 2)}₪",
                    f"* Percentage of {fx(r['speeding_pct'], 2)}% over the speed limit.",
                    f"* Percentage of {fx(r['late_night_pct'], 3)}% time spent driving late at night.",
                    f"* Percentage of {fx(r['wrong_gear_pct'], 3)}% wrong transmission gear position.",
                ]
            )
        assert texts[a] == head + "\n" + body
