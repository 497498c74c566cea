"""Usage-based vehicle insurance analytics on Spark.

The package scores recorded driving telemetry (speeding, gear choice,
late-night driving, headlight use), prices premiums under two tariffs,
summarises journeys and checks data quality.  Tables can be stored as
encrypted Parquet whose keys are released only to tokens holding a grant.

Every operator is a function from DataFrames to a DataFrame; nothing is
collected to the driver, and order-dependent metrics are computed in a
way that splits hot vehicles over many tasks.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
