"""Exact ranks over a whole table, without a task that sees all of it.

A window without groups would sort every row in one task.  Here equal values
are counted first, the values are dealt to tasks by range, and the counts of
the ranges before it tell each task where its values start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telesure.session import new_work_path


def with_places(df: DataFrame, value: Column) -> DataFrame:
    """``df`` with how many rows have a lower (``n_lower``) and a higher value (``n_higher``), of how many (``n_ranked``).

    Equal values share their places.  Rows whose value is null or not a
    number are left out and not counted.
    """
    spark = df.sparkSession
    valued = df.withColumn("_value", value).where("_value is not null and not isnan(_value)")
    # The ranges are stored: they come from a sample and must not be drawn twice.
    path = new_work_path(spark, "ranked_values")
    ranges = valued.groupBy("_value").agg(F.count("*").alias("_n")).repartitionByRange("_value")
    ranges.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    values = spark.read.parquet(path)
    # One row per range, so at most as many as the shuffle has partitions.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = values.groupBy("_range").agg(F.sum("_n").alias("_size"))
    starts = starts.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    lower = Window.partitionBy("_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    n_lower = F.col("_start") + F.coalesce(F.sum("_n").over(lower), F.lit(0))
    placed = values.join(starts, "_range").select("_value", "_n", n_lower.alias("n_lower"))
    total = values.agg(F.sum("_n")).scalar()
    placed = placed.withColumn("n_ranked", total).select(
        "_value", "n_lower", (F.col("n_ranked") - F.col("n_lower") - F.col("_n")).alias("n_higher"), "n_ranked"
    )
    return valued.join(placed, "_value").drop("_value")
