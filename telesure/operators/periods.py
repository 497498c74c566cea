"""Periods of one driving style: where a car seems to have changed its driver.

A sequence is cut where its two sides fit their own means best, and each side
is treated alike until no cut separates the means clearly.  With running sums,
the fit of every possible cut is a formula over one row, so a long sequence is
searched by all tasks at once and no window holds it.  Pieces that fit one
task are then cut to the end there.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesure.operators.dedup import distinct_events
from telesure.session import new_work_path

MIN_EVENTS = 180
MIN_DIFFERENCE = 0.05

_PERIOD = "car_id long, start long, first_event_id long, last_event_id long, n_events long, mean_ratio double"


def best_cuts(x: np.ndarray, min_events: int, min_difference: float) -> list[int]:
    """Starts of the periods of a sequence, 0 first."""
    sums, starts, todo = np.concatenate([[0.0], np.cumsum(x - 1)]), [], [(0, len(x))]
    while todo:
        lo, hi = todo.pop()
        cut = np.arange(lo + min_events, hi - min_events + 1)
        if len(cut):
            left, right = sums[cut] - sums[lo], sums[hi] - sums[cut]
            best = int(np.argmax(left**2 / (cut - lo) + right**2 / (hi - cut)))
            at = int(cut[best])
            if abs(left[best] / (at - lo) - right[best] / (hi - at)) >= min_difference:
                todo += [(at, hi), (lo, at)]
                continue
        starts.append(lo)
    return starts


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_sums(rows: DataFrame) -> DataFrame:
    """Long cars' events with their place (``at``, from 1) and the sum up to them, counted range by range."""
    ranged = _stored(rows.repartitionByRange("car_id", "AutoID", "EventID").withColumn("part", F.spark_partition_id()), "car-ranges")
    inside = Window.partitionBy("car_id", "part").orderBy("AutoID", "EventID").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", F.count("*").over(inside).alias("n"), F.sum(F.col("ratio") - 1).over(inside).alias("s"))
    earlier = Window.partitionBy("car_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("car_id", "part").agg(F.count("*").alias("n"), F.sum(F.col("ratio") - 1).alias("s"))
    before = totals.select("car_id", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "s")])
    placed = local.join(before, ["car_id", "part"])
    return placed.select("car_id", "EventID", "ratio", (F.col("n") + F.col("n_before")).alias("at"), (F.col("s") + F.col("s_before")).alias("sum"))


def _cut_long(rows: DataFrame, min_events: int, min_difference: float, task_events: int) -> tuple[DataFrame, list[DataFrame]]:
    """Cut pieces (car_id, start) of more than ``task_events`` events; returns shorter pieces and finished periods."""
    rows, finished = _stored(_with_sums(rows).withColumn("start", F.lit(0).cast("long")), "car-pieces"), []
    while True:
        pieces = rows.groupBy("car_id", "start").agg(
            F.max("at").alias("end"), F.max_by("sum", "at").alias("end_sum"), F.min_by(F.col("sum") - F.col("ratio") + 1, "at").alias("start_sum")
        )
        pieces = _stored(pieces.where(F.col("end") - F.col("start") > task_events), "long-pieces")
        if pieces.isEmpty():
            return rows, finished
        n_left, n_right = F.col("at") - F.col("start"), F.col("end") - F.col("at")
        left, right = F.col("sum") - F.col("start_sum"), F.col("end_sum") - F.col("sum")
        fit = F.struct((left * left / n_left + right * right / n_right).alias("fit"), (-F.col("at")).alias("at"), F.abs(left / n_left - right / n_right).alias("apart"))
        allowed = rows.join(pieces, ["car_id", "start"]).where((n_left >= min_events) & (n_right >= min_events))
        cuts = allowed.groupBy("car_id", "start").agg(F.max(fit).alias("best"))
        cuts = cuts.where(F.col("best.apart") >= min_difference).select("car_id", "start", (-F.col("best.at")).alias("cut"))
        cuts = _stored(pieces.select("car_id", "start").join(cuts, ["car_id", "start"], "left").withColumn("long", F.lit(True)), "cuts")
        marked = rows.join(cuts, ["car_id", "start"], "left")
        finished.append(_stored(
            marked.where("long and cut is null").groupBy("car_id", "start").agg(
                F.min_by("EventID", "at").alias("first_event_id"),
                F.max_by("EventID", "at").alias("last_event_id"),
                F.count("*").alias("n_events"),
                F.avg("ratio").alias("mean_ratio"),
            ), "periods"))
        start = F.when(F.col("at") > F.col("cut"), F.col("cut")).otherwise(F.col("start"))
        rows = _stored(marked.where("long is null or cut is not null").withColumn("start", start).drop("cut", "long"), "car-pieces")


def driver_periods(
    telemetry: DataFrame,
    car: str = "AutoID",
    *,
    min_events: int = MIN_EVENTS,
    min_difference: float = MIN_DIFFERENCE,
    task_events: int = 1_000_000,
) -> DataFrame:
    """One row per period: car_id, period_no, first and last event, events and mean ratio of speed to limit.

    A car's events are taken by AutoID, then EventID; re-sent ones count once,
    and those without a speed or a positive limit not at all.  A cut leaves
    ``min_events`` on each side and holds if the means of the sides are
    ``min_difference`` apart.  Sequences of up to ``task_events`` events are
    cut within one task; the result is the same.
    """
    events = distinct_events(telemetry, list(dict.fromkeys(["EventID", "AutoID", car, "vehicle_speed", "road_speed_limit"])))
    ratio = F.col("vehicle_speed") / F.col("road_speed_limit")
    rows = events.where("vehicle_speed is not null and road_speed_limit > 0").select(
        F.col(car).cast("long").alias("car_id"), "AutoID", "EventID", ratio.alias("ratio")
    )
    rows = _stored(rows, "driving")
    sizes = _stored(rows.groupBy("car_id").agg(F.count("*").alias("n")).where(F.col("n") > task_events).select("car_id"), "long-cars")

    def cut(key: tuple, piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values(["AutoID", "EventID"])
        x, ids = piece["ratio"].to_numpy(), piece["EventID"].to_numpy()
        starts = np.array(best_cuts(x, min_events, min_difference))
        ends = np.append(starts[1:], len(x))
        means = [x[a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame(
            {"car_id": key[0], "start": key[1] + starts, "first_event_id": ids[starts], "last_event_id": ids[ends - 1], "n_events": ends - starts, "mean_ratio": means}
        )

    short = rows.join(sizes, "car_id", "left_anti").withColumn("start", F.lit(0).cast("long"))
    finished: list[DataFrame] = []
    if not sizes.isEmpty():
        pieces, finished = _cut_long(rows.join(sizes, "car_id", "left_semi"), min_events, min_difference, task_events)
        # Within a piece, the place in the car is the order.
        short = short.unionByName(pieces.select("car_id", F.col("at").alias("AutoID"), "EventID", "ratio", "start"))
    periods = short.groupBy("car_id", "start").applyInPandas(cut, _PERIOD)
    for more in finished:
        periods = periods.unionByName(more)
    number = F.row_number().over(Window.partitionBy("car_id").orderBy("start"))
    return periods.select("car_id", number.alias("period_no"), "first_event_id", "last_event_id", "n_events", "mean_ratio")
