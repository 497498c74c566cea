"""Live alerts for vehicles that drive at night without lights.

Each journey with a run under way has a small state: where the run began, how
long it is and when its last event came.  A run raises its alert with the
event that makes it long enough, so a driver is warned while still driving.
The state goes when the lights are switched on or the journey falls silent,
so it grows with the vehicles on the road, not with time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from telesure.functions import rules as R
from telesure.streaming.stats import wall_clock_instant

PAUSE_S = 300
RUN_EVENTS = 6
DELAY = "10 minutes"

_ALERT = "AutoID long, JourneyID string, first_event_id long, started long, alert_event_id long, alerted long"
_STATE = "n long, first_event_id long, started long, last_event_id long, last long"


def _follow(run_events: int, pause_s: int):
    """Follow the runs of one journey through its next events."""

    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        run, alerts = state.getOption, []
        events = pd.concat(parts).sort_values(["at", "EventID"])
        for event, at, violation in events[["EventID", "at", "violation"]].itertuples(index=False, name=None):
            if run and (at, event) <= (run[4], run[3]):
                continue  # re-sent
            if not violation:
                run = None
            elif run and at - run[4] <= pause_s * 1_000_000:
                run = (run[0] + 1, run[1], run[2], event, at)
            else:
                run = (1, event, at, event, at)
            if run and run[0] == run_events:
                alerts.append((*key, run[1], run[2], event, at))
        if run:
            state.update(run)
            state.setTimeoutTimestamp(run[4] // 1000 + pause_s * 1000 + 1)
        elif state.exists:
            state.remove()
        if alerts:
            yield pd.DataFrame(alerts, columns=[c.split()[0] for c in _ALERT.split(", ")])

    return follow


def start_headlight_alerts(
    telemetry: DataFrame,
    alerts: str,
    checkpoint: str,
    *,
    run_events: int = RUN_EVENTS,
    pause_s: int = PAUSE_S,
    delay: str = DELAY,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one alert per run of ``run_events`` violations in a journey to a Parquet table.

    More than ``pause_s`` seconds between two events end a run.  A journey's
    events come in the order of their time; a re-sent one counts once, and
    vehicles may lag behind each other by up to ``delay``.  The file sink and
    the checkpoint make each alert appear once, also after a restart.
    """
    events = telemetry.select(
        "AutoID", "JourneyID", "EventID", wall_clock_instant().alias("event_time"), R.headlight_violation("intended").alias("violation")
    )
    events = events.withColumn("at", F.unix_micros("event_time")).withWatermark("event_time", delay)
    found = events.groupBy("AutoID", "JourneyID").applyInPandasWithState(
        _follow(run_events, pause_s), _ALERT, _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    wall_clock = lambda c: F.expr(f"timestampadd(MICROSECOND, {c}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    found = found.select(
        "AutoID",
        "JourneyID",
        "first_event_id",
        wall_clock("started").alias("started_at"),
        "alert_event_id",
        wall_clock("alerted").alias("alerted_at"),
    )
    writer = found.writeStream.outputMode("append").format("parquet").option("path", alerts).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_headlight_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.parquet(alerts)
