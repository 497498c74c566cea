"""Row-level selections and flags over telemetry (copies kept, as stored).

Filters are plain column predicates, so Spark pushes them into the
Parquet scan and prunes unread columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesure.functions import rules as R
from telesure.schemas import TELEMETRY_COLUMNS


def vehicle_events(telemetry: DataFrame, auto_id: int, columns: list[str] | None = None) -> DataFrame:
    """Events of one vehicle; with a table sorted by AutoID the scan skips other row groups."""
    return telemetry.where(F.col("AutoID") == F.lit(auto_id)).select(*(columns or TELEMETRY_COLUMNS))


def speeding_events(telemetry: DataFrame) -> DataFrame:
    """Events strictly above the limit, with the relative excess (null for a limit of 0)."""
    return telemetry.where(R.over_limit()).select(
        "EventID", "AutoID", R.SPEED, R.LIMIT, R.relative_excess().alias("excess")
    )


def wrong_gear_flags(telemetry: DataFrame) -> DataFrame:
    """Every event with its recommended gear and whether the gear differs from it."""
    return telemetry.select(
        "EventID",
        "AutoID",
        R.SPEED,
        R.GEAR,
        R.recommended_gear().alias("recommended_gear"),
        R.wrong_gear().alias("wrong_gear"),
    )


def late_night_events(telemetry: DataFrame) -> DataFrame:
    """Events between 23:00:00 and 06:59:59 local wall-clock time."""
    return telemetry.where(R.late_night()).select("EventID", "AutoID", R.TS)


def night_events(telemetry: DataFrame) -> DataFrame:
    """Events between 17:00:00 and 06:59:59 local wall-clock time."""
    return telemetry.where(R.night()).select("EventID", "AutoID", R.TS)


def headlight_violations(telemetry: DataFrame, mode: str = "intended") -> DataFrame:
    """Events breaking the headlight rule (``intended``: night with the beam off;
    ``literal``: any non-zero beam, at any hour)."""
    return telemetry.where(R.headlight_violation(mode)).select("EventID", "AutoID", R.BEAM, R.TS)


def with_recommended_gear(telemetry: DataFrame) -> DataFrame:
    """Adds ``recommended_gear`` (1 to 5 by speed; null for a null speed)."""
    return telemetry.withColumn("recommended_gear", R.recommended_gear())


def with_expected_rpm(telemetry: DataFrame) -> DataFrame:
    """Adds ``expected_rpm`` and its gap to the recorded engine speed, ``rpm_gap``."""
    exp = R.expected_rpm()
    return telemetry.withColumn("expected_rpm", exp).withColumn(
        "rpm_gap", F.col("engine_speed").cast("long") - exp
    )


def flag_wrong_gear(telemetry: DataFrame) -> DataFrame:
    """Adds ``wrong_gear``: gear and recommended gear known and different."""
    return telemetry.withColumn("wrong_gear", R.wrong_gear())


def flag_late_night(telemetry: DataFrame) -> DataFrame:
    """Adds ``late_night``: recorded between 23:00 and 06:59."""
    return telemetry.withColumn("late_night", R.late_night())


def flag_night(telemetry: DataFrame) -> DataFrame:
    """Adds ``night``: recorded between 17:00 and 06:59."""
    return telemetry.withColumn("night", R.night())


def flag_headlight_violation(telemetry: DataFrame, mode: str = "intended") -> DataFrame:
    """Adds ``headlight_violation`` under the ``intended`` or ``literal`` rule."""
    return telemetry.withColumn("headlight_violation", R.headlight_violation(mode))
