"""Trips rebuilt from the pauses between a vehicle's events.

Events are cut into days, and each day of a vehicle is split at its pauses on
its own, so a vehicle that holds a third of all events is spread over many
tasks.  A trip that runs past midnight is joined again through a small table
with one row per vehicle and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesure.operators.dedup import distinct_events

PAUSE_S = 300


def rebuilt_trips(telemetry: DataFrame, pause_s: int = PAUSE_S) -> DataFrame:
    """One row per trip: its number within the vehicle, first event, times, events, journeys and distance.

    A trip ends where the next event, by time and then EventID, comes more
    than ``pause_s`` seconds later.  Journey ids have no say.  Re-sent events
    count once.
    """
    events = distinct_events(telemetry, ["EventID", "AutoID", "JourneyID", "vehicle_speed", "timastamp"])
    events = events.withColumn("_day", F.to_date("timastamp"))
    pause = F.make_dt_interval(secs=F.lit(pause_s))
    in_order = Window.partitionBy("AutoID", "_day").orderBy("timastamp", "EventID")
    starts = F.coalesce(F.col("timastamp") - F.lag("timastamp").over(in_order) > pause, F.lit(False))
    cut = events.withColumn("_starts", starts).withColumn("_part", F.sum(F.col("_starts").cast("int")).over(in_order))
    # One row per journey and part of a day; both uses below share this exchange.
    parts = cut.groupBy("AutoID", "_day", "_part", "JourneyID").agg(
        F.min(F.struct("timastamp", "EventID")).alias("_first"),
        F.max("timastamp").alias("_last"),
        F.count("*").alias("_events"),
        F.sum(F.coalesce("vehicle_speed", F.lit(0)).cast("long")).alias("_speeds"),
    ).repartition("AutoID", "_day")

    days = parts.groupBy("AutoID", "_day").agg(
        F.min("_first.timastamp").alias("_first"), F.max("_last").alias("_last"), F.max("_part").alias("_pauses")
    )
    by_day = Window.partitionBy("AutoID").orderBy("_day")
    new_trip = F.coalesce(F.col("_first") - F.lag("_last").over(by_day) > pause, F.lit(True)).cast("int")
    days = days.withColumn("_new", new_trip)
    before = F.sum(F.col("_new") + F.col("_pauses")).over(by_day) - F.col("_pauses")
    numbered = parts.join(days.select("AutoID", "_day", before.alias("_before")), ["AutoID", "_day"])
    return numbered.groupBy("AutoID", (F.col("_before") + F.col("_part")).cast("int").alias("trip_no")).agg(
        F.min("_first")["EventID"].alias("first_event_id"),
        F.min("_first")["timastamp"].alias("start_ts"),
        F.max("_last").alias("end_ts"),
        F.sum("_events").alias("n_events"),
        F.count_distinct("JourneyID").alias("n_journeys"),
        (F.sum("_speeds") / 360).alias("distance_km"),
    )
