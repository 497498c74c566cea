"""Telemetry quality: rule checks, quarantine lists and rule-based profiles.

Nine rules are checked.  ``duplicate_event_id`` counts stored rows beyond
the first per ``EventID``.  Five value rules look at one event:
``gear_range`` (gear 1..5), ``limit_rule`` (multiple of 10 in 30..130),
``beam_range`` (0 or 1), ``coord_range`` (0..180) and ``missing_value``
(any measurement null).  Three continuity rules compare an event with the
previous event of its journey in ``EventID`` order and flag the later one:
``time_step`` (not exactly 10 s apart), ``coord_step`` (a coordinate moves
by more than 100 millionths) and ``beam_off`` (the beam goes from 1 to 0).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telesure.functions import rules as R
from telesure.operators import sequences as S
from telesure.operators.dedup import distinct_events

# Allowed values; parameters of :func:`rule_flags`.
GEARS = (1, 5)
LIMITS = (30, 130, 10)
BEAMS = (0, 1)
COORDS = (0.0, 180.0)
STEP_S = 10
MAX_COORD_STEP_MICRO = 100

RULES = [
    "duplicate_event_id",
    "gear_range",
    "limit_rule",
    "beam_range",
    "coord_range",
    "missing_value",
    "time_step",
    "coord_step",
    "beam_off",
]

MEASUREMENTS = [
    "engine_speed",
    R.SPEED,
    R.LIMIT,
    R.GEAR,
    R.BEAM,
    "latitude",
    "longitude",
]


def _outside(c: str, lo, hi) -> Column:
    return F.coalesce((F.col(c) < lo) | (F.col(c) > hi), F.lit(False))


def _micro(c: str) -> Column:
    return F.round(F.col(c) * F.lit(1_000_000.0)).cast("long")


@dataclass(frozen=True)
class Bounds:
    """Allowed values of the telemetry rules."""

    gears: tuple[int, int] = GEARS
    limits: tuple[int, int, int] = LIMITS
    beams: tuple[int, ...] = BEAMS
    coords: tuple[float, float] = COORDS
    step_s: int = STEP_S
    max_coord_step_micro: int = MAX_COORD_STEP_MICRO


DEFAULT_BOUNDS = Bounds()


def rule_flags(
    telemetry: DataFrame,
    bounds: Bounds = DEFAULT_BOUNDS,
    *,
    block_width: int = S.DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """One row per distinct event with a boolean column per per-event rule."""
    events = S.with_previous(
        telemetry,
        ["AutoID", "JourneyID"],
        "EventID",
        MEASUREMENTS + ["timastamp"],
        block_width=block_width,
    )
    lo_l, hi_l, step_l = bounds.limits
    limit = F.col(R.LIMIT)
    step_us = F.expr("timestampdiff(MICROSECOND, prev_timastamp, timastamp)")
    coords_known = (
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("prev_latitude").isNotNull()
        & F.col("prev_longitude").isNotNull()
    )
    max_step = bounds.max_coord_step_micro
    moved = (F.abs(_micro("latitude") - _micro("prev_latitude")) > max_step) | (
        F.abs(_micro("longitude") - _micro("prev_longitude")) > max_step
    )
    flags = {
        "gear_range": _outside(R.GEAR, *bounds.gears),
        "limit_rule": F.coalesce(
            (limit < lo_l) | (limit > hi_l) | (limit % step_l != 0), F.lit(False)
        ),
        "beam_range": F.coalesce(~F.col(R.BEAM).isin(*bounds.beams), F.lit(False)),
        "coord_range": _outside("latitude", *bounds.coords) | _outside("longitude", *bounds.coords),
        "missing_value": F.greatest(*[F.col(c).isNull() for c in MEASUREMENTS]),
        "time_step": F.coalesce(
            F.col("has_prev") & (step_us != F.lit(bounds.step_s * 1_000_000)), F.lit(False)
        ),
        "coord_step": F.coalesce(F.col("has_prev") & coords_known & moved, F.lit(False)),
        "beam_off": F.coalesce(
            F.col("has_prev") & (F.col("prev_beam_status") == 1) & (F.col(R.BEAM) == 0),
            F.lit(False),
        ),
    }
    return events.select("EventID", "AutoID", *[e.alias(n) for n, e in flags.items()])


def _duplicates(telemetry: DataFrame) -> DataFrame:
    return (
        telemetry.groupBy("EventID")
        .agg(F.count("*").alias("n"), F.first("AutoID").alias("AutoID"))
        .where(F.col("n") > 1)
    )


def telemetry_violation_rows(
    telemetry: DataFrame, bounds: Bounds = DEFAULT_BOUNDS, *, block_width: int = S.DEFAULT_BLOCK_WIDTH
) -> DataFrame:
    """Quarantine list: one row per (EventID, rule) broken."""
    flags = rule_flags(telemetry, bounds, block_width=block_width)
    per_event = [r for r in RULES if r != "duplicate_event_id"]
    stacked = flags.select(
        "EventID",
        "AutoID",
        F.explode(
            F.array(
                *[F.when(F.col(r), F.lit(r)) for r in per_event]
            )
        ).alias("rule"),
    ).where(F.col("rule").isNotNull())
    dups = _duplicates(telemetry).select("EventID", F.lit("duplicate_event_id").alias("rule"), "AutoID")
    return stacked.select("EventID", "rule", "AutoID").unionByName(dups)


def validate_telemetry(
    telemetry: DataFrame, bounds: Bounds = DEFAULT_BOUNDS, *, block_width: int = S.DEFAULT_BLOCK_WIDTH
) -> DataFrame:
    """Violation count per rule, all nine rules always present."""
    flags = rule_flags(telemetry, bounds, block_width=block_width)
    per_event = [r for r in RULES if r != "duplicate_event_id"]
    counts = flags.agg(*[F.sum(F.col(r).cast("long")).alias(r) for r in per_event])
    n_dups = telemetry.agg(F.count("*") - F.count_distinct("EventID")).scalar()
    wide = counts.select(n_dups.alias("duplicate_event_id"), *per_event)
    long = wide.unpivot([], RULES, "rule", "violations")
    return long.select("rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))


def gear_usage_matrix(telemetry: DataFrame) -> DataFrame:
    """Events per (recommended gear, used gear), with the share within the recommended gear."""
    events = distinct_events(telemetry, [R.SPEED, R.GEAR])
    counts = events.groupBy(
        R.recommended_gear().alias("recommended_gear"), F.col(R.GEAR).alias("transmission_gear_position")
    ).agg(F.count("*").alias("n_events"))
    total = F.sum("n_events").over(Window.partitionBy("recommended_gear"))
    return counts.select("*", (F.col("n_events") / total).alias("share"))


# Speed bands of the three driver personas, as multiples of the limit (lo, hi).
PERSONA_BANDS = {"careful": (0.75, 1.1), "normal": (0.85, 1.15), "fast": (0.90, 1.3)}
# Tie order when two bands hold the same share: normal, then careful, then fast.
PERSONA_TIE_ORDER = ("normal", "careful", "fast")


def in_band(lo: float, hi: float) -> Column:
    """floor(limit x lo) <= speed <= floor(limit x hi), products in doubles."""
    limit = F.col(R.LIMIT).cast("double")
    speed = F.col(R.SPEED)
    return F.coalesce(
        (speed >= F.floor(limit * F.lit(lo))) & (speed <= F.floor(limit * F.lit(hi))), F.lit(False)
    )


def driver_profile(telemetry: DataFrame) -> DataFrame:
    """Per vehicle, the share of events inside each persona's speed band and the best fit."""
    events = distinct_events(telemetry, ["AutoID", R.SPEED, R.LIMIT])
    agg = events.groupBy("AutoID").agg(
        F.count("*").alias("n"),
        *[F.sum(in_band(lo, hi).cast("long")).alias(p) for p, (lo, hi) in PERSONA_BANDS.items()],
    )
    shares = agg.select(
        "AutoID", *[(F.col(p) / F.col("n")).alias(f"{p}_share") for p in PERSONA_BANDS]
    )
    best = F.greatest(*[F.col(f"{p}_share") for p in PERSONA_BANDS])
    persona = None
    for p in PERSONA_TIE_ORDER:
        cond = F.col(f"{p}_share") == best
        persona = F.when(cond, F.lit(p)) if persona is None else persona.when(cond, F.lit(p))
    return shares.select("*", persona.alias("persona"))


def expected_rpm(telemetry: DataFrame) -> DataFrame:
    """Expected engine speed from speed and gear, and its gap to the recorded one."""
    exp = R.expected_rpm()
    return telemetry.select(
        "EventID",
        "AutoID",
        "engine_speed",
        exp.alias("expected_rpm"),
        (F.col("engine_speed").cast("long") - exp).alias("rpm_gap"),
    )
