"""Named views over the three core tables and caller SQL with bound parameters."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

VIEW_NAMES = ("people", "vehicles", "telemetry")


def register_views(people: DataFrame, vehicles: DataFrame, telemetry: DataFrame) -> None:
    """Register the tables as session views ``people``, ``vehicles`` and ``telemetry``."""
    for name, df in zip(VIEW_NAMES, (people, vehicles, telemetry)):
        df.createOrReplaceTempView(name)


def sql_over_views(
    spark: SparkSession,
    people: DataFrame,
    vehicles: DataFrame,
    telemetry: DataFrame,
    sql: str,
    args: dict[str, Any] | None = None,
) -> DataFrame:
    """Run caller SQL over the registered views; values are bound as named
    parameters (``:name``), never pasted into the text."""
    register_views(people, vehicles, telemetry)
    return spark.sql(sql, args=args or {})
