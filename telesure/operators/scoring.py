"""Per-vehicle (or per-journey) driving statistics and premiums.

Percentages are weighted by event count, each ``EventID`` counting once:

* ``speeding_pct``: 100 x the mean relative excess ``(speed - limit) / limit``
  over the events with ``speed > limit > 0``; 0 with no such event.  It
  measures how far over the limit, not how often, and may exceed 100.
* ``wrong_gear_pct``: 100 x the share of events whose gear differs from the
  gear recommended for the speed.
* ``late_night_pct``: 100 x the share of events between 23:00 and 06:59.
* ``headlight_delay_s``: 10 s x the mean length of the runs of consecutive
  headlight violations, events ordered by ``EventID``; 0 with no run.

Without the headlight metric all statistics come from one hash aggregation
after removing copies (two shuffles, the second over partial aggregates
only).  With it, the statistics ride along the block-wise run detection of
:mod:`telesure.operators.sequences`: the events are shuffled twice, first to
remove copies, then by vehicle and block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesure.functions import rules as R
from telesure.operators import sequences as S
from telesure.operators.dedup import distinct_events

VEHICLE = ("AutoID",)
JOURNEY = ("AutoID", "JourneyID")


def _event_terms(headlights: str | None) -> dict[str, Column]:
    terms = {
        "n_events": F.lit(1).cast("long"),
        "n_speeding": R.priced_speeding().cast("long"),
        "sum_excess": F.when(R.priced_speeding(), R.relative_excess()).otherwise(F.lit(0.0)),
        "n_wrong_gear": R.wrong_gear().cast("long"),
        "n_late_night": R.late_night().cast("long"),
    }
    if headlights is not None:
        terms["n_violations"] = R.headlight_violation(headlights).cast("long")
    return terms


def _pct(count: str, total: str = "n_events") -> Column:
    return (F.col(count) / F.col(total)) * F.lit(100.0)


def _speeding_pct() -> Column:
    mean = (F.col("sum_excess") / F.col("n_speeding")) * F.lit(100.0)
    return F.when(F.col("n_speeding") > 0, mean).otherwise(F.lit(0.0)).alias("speeding_pct")


def _finish(df: DataFrame, keys: Sequence[str], headlights: str | None) -> DataFrame:
    out = [
        *keys,
        F.col("n_events").cast("long").alias("n_events"),
        _speeding_pct(),
        _pct("n_wrong_gear").alias("wrong_gear_pct"),
        _pct("n_late_night").alias("late_night_pct"),
        F.col("n_speeding").cast("long").alias("n_speeding"),
    ]
    if headlights is not None:
        out += [
            F.when(
                F.col("n_runs") > 0,
                F.lit(float(R.SAMPLE_INTERVAL_S)) * (F.col("n_violations") / F.col("n_runs")),
            )
            .otherwise(F.lit(0.0))
            .alias("headlight_delay_s"),
            F.col("n_runs").cast("long").alias("n_runs"),
            F.col("n_violations").cast("long").alias("n_violations"),
        ]
    return df.select(*out)


def driving_stats(
    telemetry: DataFrame,
    keys: Sequence[str] = VEHICLE,
    headlights: str | None = None,
    *,
    block_width: int = S.DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Statistics per group of ``keys`` (vehicle by default), copies once.

    Columns: keys, n_events, speeding_pct, wrong_gear_pct, late_night_pct,
    n_speeding and, when ``headlights`` is ``"intended"`` or ``"literal"``,
    headlight_delay_s, n_runs and n_violations.
    """
    keys = list(keys)
    terms = _event_terms(headlights)
    if headlights is None:
        events = distinct_events(telemetry, [*keys, R.SPEED, R.LIMIT, R.GEAR, R.TS])
        agg = events.groupBy(*keys).agg(*[F.sum(e).alias(n) for n, e in terms.items()])
        return _finish(agg, keys, None)
    counted = S.count_runs(
        telemetry,
        keys,
        "EventID",
        R.headlight_violation(headlights),
        S.KEEP_TRUE,
        sums={n: e for n, e in terms.items() if n != "n_events"},
        block_width=block_width,
    ).withColumnRenamed("n_elements", "n_events")
    return _finish(counted, keys, headlights)


def with_premium(stats: DataFrame, tariff: str | R.Tariff, name: str = "premium") -> DataFrame:
    """Adds the premium of a tariff; null where the statistics are null."""
    t = R.tariff(tariff)
    return stats.withColumn(name, t.premium())


def vehicle_stats(telemetry: DataFrame, *, block_width: int = S.DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """All per-vehicle statistics in one pass, for every telemetry vehicle."""
    return driving_stats(telemetry, VEHICLE, "intended", block_width=block_width).select(
        "AutoID", "n_events", "speeding_pct", "wrong_gear_pct", "late_night_pct", "headlight_delay_s"
    )


def _vehicle_sums(telemetry: DataFrame, columns: Sequence[str], *names: str) -> DataFrame:
    """Sums of the named terms per vehicle; only ``columns`` are read and shuffled."""
    terms = _event_terms(None)
    events = distinct_events(telemetry, [*VEHICLE, *columns])
    return events.groupBy(*VEHICLE).agg(*[F.sum(terms[n]).alias(n) for n in ("n_events", *names)])


def speeding_pct(telemetry: DataFrame) -> DataFrame:
    sums = _vehicle_sums(telemetry, [R.SPEED, R.LIMIT], "n_speeding", "sum_excess")
    return sums.select("AutoID", _speeding_pct(), "n_speeding")


def wrong_gear_pct(telemetry: DataFrame) -> DataFrame:
    sums = _vehicle_sums(telemetry, [R.SPEED, R.GEAR], "n_wrong_gear")
    return sums.select("AutoID", _pct("n_wrong_gear").alias("wrong_gear_pct"))


def late_night_pct(telemetry: DataFrame) -> DataFrame:
    sums = _vehicle_sums(telemetry, [R.TS], "n_late_night")
    return sums.select("AutoID", _pct("n_late_night").alias("late_night_pct"))


def headlight_delay(
    telemetry: DataFrame,
    mode: str = "intended",
    interval_s: float = R.SAMPLE_INTERVAL_S,
    *,
    block_width: int = S.DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Mean seconds per run of headlight violations (``mode``: intended or
    literal), each event standing for ``interval_s`` seconds."""
    counted = S.count_runs(
        telemetry,
        list(VEHICLE),
        "EventID",
        R.headlight_violation(mode),
        S.KEEP_TRUE,
        sums={"n_violations": R.headlight_violation(mode).cast("long")},
        block_width=block_width,
    )
    return counted.select(
        "AutoID",
        F.when(
            F.col("n_runs") > 0,
            F.lit(float(interval_s)) * (F.col("n_violations") / F.col("n_runs")),
        )
        .otherwise(F.lit(0.0))
        .alias("headlight_delay_s"),
        F.col("n_runs").cast("long").alias("n_runs"),
    )


def premium(telemetry: DataFrame, tariff: str | R.Tariff) -> DataFrame:
    """Premium per telemetry vehicle under a tariff."""
    return with_premium(driving_stats(telemetry), tariff).select("AutoID", "premium")


def headlight_runs(
    telemetry: DataFrame,
    *,
    per_journey: bool = False,
    mode: str = "intended",
    block_width: int = S.DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """One row per maximal run of consecutive headlight violations, events by EventID.

    Runs cross journey boundaries unless ``per_journey``.
    """
    keys = list(JOURNEY if per_journey else VEHICLE)
    runs = S.list_runs(
        telemetry, keys, "EventID", R.headlight_violation(mode), S.KEEP_TRUE, block_width=block_width
    )
    return runs.select(
        *keys,
        "run_no",
        F.col("first_key").alias("first_event_id"),
        F.col("last_key").alias("last_event_id"),
        F.col("n_elements").alias("n_events"),
    )
