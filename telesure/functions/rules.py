"""Driving rules as native column expressions.

All rules are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.  Rules that feed a percentage treat a null
input as "rule not broken" while the event still counts in the denominator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPEED = "vehicle_speed"
LIMIT = "road_speed_limit"
GEAR = "transmission_gear_position"
BEAM = "beam_status"
TS = "timastamp"

# Upper speed bounds (km/h, exclusive) of gears 1 to 4; at 75 or more gear 5.
GEAR_SPEED_BOUNDS = (15, 30, 50, 75)

# Late-night hours are 23:00 to 06:59; night (headlight rule) is 17:00 to 06:59.
LATE_NIGHT_FROM_HOUR = 23
NIGHT_FROM_HOUR = 17
NIGHT_UNTIL_HOUR = 6

# Gear ratios for gears 1 to 4; any other gear uses 0.9.  Expected engine
# speed = 60 x 2.45 x speed x ratio / 2.25, rounded half up.
GEAR_RATIOS = {1: 3.25, 2: 1.8, 3: 1.4, 4: 1.0}
OTHER_GEAR_RATIO = 0.9
RPM_FACTOR_A = 60.0
RPM_FACTOR_B = 2.45
RPM_DIVISOR = 2.25

# Seconds between two telemetry samples.
SAMPLE_INTERVAL_S = 10


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recommended_gear(speed: Column | str = SPEED) -> Column:
    """Gear recommended for a speed: <15 -> 1, <30 -> 2, <50 -> 3, <75 -> 4, else 5.

    A null speed gives null.
    """
    s = col(speed)
    b1, b2, b3, b4 = GEAR_SPEED_BOUNDS
    return (
        F.when(s < b1, 1)
        .when(s < b2, 2)
        .when(s < b3, 3)
        .when(s < b4, 4)
        .when(s >= b4, 5)
        .cast("int")
    )


def wrong_gear(gear: Column | str = GEAR, speed: Column | str = SPEED) -> Column:
    """True when gear and recommended gear are both known and differ."""
    return F.coalesce(col(gear) != recommended_gear(speed), F.lit(False))


def relative_excess(speed: Column | str = SPEED, limit: Column | str = LIMIT) -> Column:
    """(speed - limit) / limit as a double; null when the limit is 0 or a value is null."""
    return F.try_divide(
        (col(speed) - col(limit)).cast("double"), col(limit).cast("double")
    )


def over_limit(speed: Column | str = SPEED, limit: Column | str = LIMIT) -> Column:
    """Strictly above the limit, both known (null otherwise)."""
    return col(speed) > col(limit)


def priced_speeding(speed: Column | str = SPEED, limit: Column | str = LIMIT) -> Column:
    """Speeding that enters the speeding percentage: speed > limit > 0; false on nulls."""
    return F.coalesce((col(speed) > col(limit)) & (col(limit) > 0), F.lit(False))


def late_night(ts: Column | str = TS) -> Column:
    """Hour of the local wall-clock time is 23 or at most 6; false for a null time."""
    h = F.hour(col(ts))
    return F.coalesce((h >= LATE_NIGHT_FROM_HOUR) | (h <= NIGHT_UNTIL_HOUR), F.lit(False))


def night(ts: Column | str = TS) -> Column:
    """Hour is at least 17 or at most 6 (the real two-digit hour)."""
    h = F.hour(col(ts))
    return F.coalesce((h >= NIGHT_FROM_HOUR) | (h <= NIGHT_UNTIL_HOUR), F.lit(False))


HEADLIGHT_MODES = ("intended", "literal")


def headlight_violation(mode: str = "intended", beam: Column | str = BEAM, ts: Column | str = TS) -> Column:
    """Headlight rule of the encrypted reports.

    ``intended``: driving at night with the beam off (beam 0).
    ``literal``: any event with a non-zero beam flag, at any hour -- the
    rule as earlier encrypted reports computed it, kept so their figures can
    be reproduced.  A null beam never counts.
    """
    if mode == "intended":
        return F.coalesce(night(ts) & (col(beam) == 0), F.lit(False))
    if mode == "literal":
        return F.coalesce(col(beam) != 0, F.lit(False))
    raise ValueError(f"headlight mode must be one of {HEADLIGHT_MODES}, got {mode!r}")


def gear_ratio(gear: Column | str = GEAR) -> Column:
    g = col(gear)
    expr = F.when(g.isNull(), F.lit(None).cast("double"))
    for k, v in GEAR_RATIOS.items():
        expr = expr.when(g == k, F.lit(v))
    return expr.otherwise(F.lit(OTHER_GEAR_RATIO))


def expected_rpm(speed: Column | str = SPEED, gear: Column | str = GEAR) -> Column:
    """Expected engine speed: floor(60 x 2.45 x speed x ratio / 2.25 + 0.5), left to right in doubles."""
    x = (
        ((F.lit(RPM_FACTOR_A) * F.lit(RPM_FACTOR_B)) * col(speed).cast("double"))
        * gear_ratio(gear)
    ) / F.lit(RPM_DIVISOR)
    return F.floor(x + F.lit(0.5)).cast("long")


def distance_km(speed: Column | str = SPEED) -> Column:
    """Kilometres driven in one 10 s sample: speed / 360, a null speed counting 0."""
    return F.coalesce(col(speed).cast("double"), F.lit(0.0)) / F.lit(360.0)


@dataclass(frozen=True)
class Tariff:
    """Premium = base + weight x percentage / 100 for each priced metric."""

    name: str
    base: float
    speeding: float
    wrong_gear: float
    late_night: float

    def premium(
        self,
        speeding_pct: Column | str = "speeding_pct",
        wrong_gear_pct: Column | str = "wrong_gear_pct",
        late_night_pct: Column | str = "late_night_pct",
    ) -> Column:
        expr = (
            F.lit(self.base)
            + F.lit(self.speeding) * (col(speeding_pct) / F.lit(100.0))
            + F.lit(self.wrong_gear) * (col(wrong_gear_pct) / F.lit(100.0))
        )
        if self.late_night:
            expr = expr + F.lit(self.late_night) * (col(late_night_pct) / F.lit(100.0))
        return expr


# Tariff of the plain fleet report: 1500 + 500 x speeding + 200 x wrong gear + 500 x late night (fractions).
STANDARD = Tariff("standard", 1500.0, 500.0, 200.0, 500.0)
# Tariff of the encrypted fleet report: 1500 + 300 x speeding + 150 x wrong gear; headlights not priced.
BASIC = Tariff("basic", 1500.0, 300.0, 150.0, 0.0)

TARIFFS = {t.name: t for t in (STANDARD, BASIC)}


def tariff(name_or_tariff: str | Tariff) -> Tariff:
    if isinstance(name_or_tariff, Tariff):
        return name_or_tariff
    try:
        return TARIFFS[name_or_tariff]
    except KeyError:
        raise ValueError(f"unknown tariff {name_or_tariff!r}; known: {sorted(TARIFFS)}") from None
