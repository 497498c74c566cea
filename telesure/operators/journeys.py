"""Journey-level and calendar-level views of telemetry.

Each ``EventID`` counts once.  Distances assume one sample every 10 s, so a
sample covers ``speed / 360`` km whatever the recorded timestamps say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesure.functions import rules as R
from telesure.operators import scoring
from telesure.operators import sequences as S
from telesure.operators.dedup import distinct_events

JOURNEY = ["AutoID", "JourneyID"]


def journey_summary(telemetry: DataFrame, interval_s: int = R.SAMPLE_INTERVAL_S) -> DataFrame:
    """Per journey: start, end, events, nominal duration (``interval_s`` per event) and km."""
    events = distinct_events(telemetry, [*JOURNEY, "timastamp", R.SPEED])
    agg = events.groupBy(*JOURNEY).agg(
        F.min("timastamp").alias("start_ts"),
        F.max("timastamp").alias("end_ts"),
        F.count("*").alias("n_events"),
        F.sum(R.distance_km()).alias("distance_km"),
    )
    return agg.select(
        *JOURNEY,
        "start_ts",
        "end_ts",
        "n_events",
        (F.col("n_events") * F.lit(interval_s)).cast("long").alias("duration_s"),
        "distance_km",
    )


def road_segments(telemetry: DataFrame, *, block_width: int = S.DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Split each journey (events by EventID) wherever the speed limit changes.

    A null limit equals only another null.  Segment totals add up to the
    journey totals of :func:`journey_summary`.
    """
    runs = S.list_runs(
        telemetry,
        JOURNEY,
        "EventID",
        F.col(R.LIMIT),
        keep=None,
        sums={"distance_km": R.distance_km()},
        block_width=block_width,
    )
    return runs.select(
        *JOURNEY,
        F.col("run_no").alias("segment_no"),
        F.col("state").cast("int").alias("speed_limit"),
        F.col("n_elements").alias("n_events"),
        F.col("first_key").alias("first_event_id"),
        "distance_km",
    )


def journey_risk(telemetry: DataFrame, *, block_width: int = S.DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Driving statistics per journey, the headlight delay restarted per journey."""
    stats = scoring.driving_stats(telemetry, JOURNEY, "intended", block_width=block_width)
    return stats.select(
        *JOURNEY, "n_events", "speeding_pct", "wrong_gear_pct", "late_night_pct", "headlight_delay_s"
    )


def daily_distance(telemetry: DataFrame) -> DataFrame:
    """Events and km per vehicle and local calendar day."""
    events = distinct_events(telemetry, ["AutoID", "timastamp", R.SPEED])
    return events.groupBy("AutoID", F.to_date("timastamp").alias("day")).agg(
        F.count("*").alias("n_events"), F.sum(R.distance_km()).alias("distance_km")
    )


def hourly_driving_profile(telemetry: DataFrame) -> DataFrame:
    """Events per vehicle and hour of day, with each hour's share of the vehicle's events.

    The share window runs over the aggregated table (at most 24 rows per vehicle).
    """
    events = distinct_events(telemetry, ["AutoID", "timastamp"])
    per_hour = events.groupBy("AutoID", F.hour("timastamp").alias("hour")).agg(
        F.count("*").alias("n_events")
    )
    total = F.sum("n_events").over(Window.partitionBy("AutoID"))
    return per_hour.select("AutoID", "hour", "n_events", (F.col("n_events") / total).alias("share"))


def limit_exposure(telemetry: DataFrame) -> DataFrame:
    """Per vehicle and speed limit: events, km and the share of events above the limit."""
    events = distinct_events(telemetry, ["AutoID", R.SPEED, R.LIMIT]).where(F.col(R.LIMIT).isNotNull())
    agg = events.groupBy("AutoID", R.LIMIT).agg(
        F.count("*").alias("n_events"),
        F.sum(R.distance_km()).alias("distance_km"),
        F.sum(F.coalesce(R.over_limit(), F.lit(False)).cast("long")).alias("n_over"),
    )
    return agg.select(
        "AutoID",
        F.col(R.LIMIT).alias("road_speed_limit"),
        "n_events",
        "distance_km",
        (F.col("n_over") / F.col("n_events")).alias("speeding_share"),
    )


# Width of the time buckets used to find overlapping journeys.
OVERLAP_BUCKET_S = 3600


def overlapping_journeys(telemetry: DataFrame, *, bucket_s: int = OVERLAP_BUCKET_S) -> DataFrame:
    """Pairs of journeys of one vehicle whose [start, end] spans intersect.

    A range join, not an all-pairs join: each journey is listed once per
    time bucket its span covers, and meets only the journeys that *start*
    in one of those buckets.  A pair is produced once, from the journey that
    starts first (ties by id), so the work grows with the overlaps found,
    not with the square of a vehicle's journeys.
    """
    spans = journey_summary(telemetry).select(
        "AutoID", "JourneyID", F.col("start_ts").alias("s"), F.col("end_ts").alias("e")
    )
    covering = spans.select(
        "AutoID",
        F.col("JourneyID").alias("ja"),
        F.col("s").alias("sa"),
        F.col("e").alias("ea"),
        F.explode(F.sequence(_bucket("s", bucket_s), _bucket("e", bucket_s))).alias("b"),
    )
    starting = spans.select(
        "AutoID",
        F.col("JourneyID").alias("jb"),
        F.col("s").alias("sb"),
        F.col("e").alias("eb"),
        _bucket("s", bucket_s).alias("b"),
    )
    first_starts = (F.col("sa") < F.col("sb")) | (
        (F.col("sa") == F.col("sb")) & (F.col("ja") < F.col("jb"))
    )
    pairs = covering.join(starting, ["AutoID", "b"], "inner").where(
        (F.col("sb") <= F.col("ea")) & first_starts
    )
    return pairs.select(
        "AutoID",
        F.least("ja", "jb").alias("journey_a"),
        F.greatest("ja", "jb").alias("journey_b"),
        (
            F.expr("timestampdiff(MICROSECOND, greatest(sa, sb), least(ea, eb))") / F.lit(1e6)
        ).alias("overlap_s"),
    )


def _bucket(c: str, bucket_s: int):
    """Time bucket of a wall-clock timestamp, independent of the session time zone."""
    secs = F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})")
    return F.floor(secs / F.lit(bucket_s)).cast("long")
