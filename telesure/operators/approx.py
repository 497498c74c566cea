"""Approximate per-vehicle and per-day summaries.

Distinct-count sketches and quantile summaries are mergeable, so Spark
combines them map-side: a vehicle with a third of all rows is sketched in
many tasks and only sketches are shuffled.  The sketches of journeys start
small and grow with the count; those of days have a fixed size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesure.functions import rules as R
from telesure.operators.dedup import distinct_events

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: error about 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_journey_counts(telemetry: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct journeys per vehicle."""
    size = min(21, max(4, math.ceil(2 * math.log2(0.83 / rsd))))
    sketch = F.hll_sketch_agg("JourneyID", F.lit(size))
    return telemetry.groupBy("AutoID").agg(F.hll_sketch_estimate(sketch).cast("long").alias("n_journeys_est"))


def approx_speed_quantiles(telemetry: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of speed per vehicle (copies once)."""
    events = distinct_events(telemetry, ["AutoID", R.SPEED]).where(F.col(R.SPEED).isNotNull())
    q = F.percentile_approx(R.SPEED, [0.5, 0.95], accuracy)
    agg = events.groupBy("AutoID").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select(
        "AutoID", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p95")
    )


def approx_daily_active_vehicles(telemetry: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct vehicles per local day, with the exact row count."""
    return telemetry.groupBy(F.to_date("timastamp").alias("day")).agg(
        F.approx_count_distinct("AutoID", rsd).cast("long").alias("n_vehicles_est"),
        F.count("*").alias("n_events"),
    )
