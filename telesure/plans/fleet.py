"""Fleet-level reports: score, price and label every registered vehicle.

The fleet report is one lazy plan: a single telemetry scan aggregated per
vehicle, joined to the de-duplicated vehicle registry and to one owner
name per client.  Joins are on already aggregated sides (one row per
vehicle or client), so no telemetry row is shuffled by vehicle; Spark picks
broadcast or sort-merge joins from measured sizes (adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telesure.functions import rules as R
from telesure.functions import text
from telesure.operators import ranking, scoring
from telesure.operators import sequences as S
from telesure.operators.dedup import distinct_vehicles, owner_names, people_dedup
from telesure.operators.registry import active_ids

STANDARD_COLUMNS = ["n_events", "speeding_pct", "wrong_gear_pct", "late_night_pct", "premium"]
BASIC_COLUMNS = ["n_events", "speeding_pct", "wrong_gear_pct", "headlight_delay_s", "premium"]


def fleet_report(
    people: DataFrame,
    vehicles: DataFrame,
    telemetry: DataFrame,
    tariff: str | R.Tariff = "standard",
    *,
    block_width: int = S.DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """One row per registered vehicle with model, owner, statistics and premium.

    ``standard``: speeding, wrong gear and late night are priced.
    ``basic``: speeding and wrong gear are priced; the headlight delay is
    reported but not priced.  Vehicles without events keep ``n_events`` 0
    and null statistics; telemetry of unregistered vehicles is left out.
    """
    t = R.tariff(tariff)
    headlights = None if t.late_night else "intended"
    stats = scoring.with_premium(
        scoring.driving_stats(telemetry, headlights=headlights, block_width=block_width), t
    )
    metrics = STANDARD_COLUMNS if t.late_night else BASIC_COLUMNS
    registry = distinct_vehicles(vehicles, ["AutoID", "Make", "Model", "Year", "OwnerID"])
    owners = owner_names(people)
    report = registry.join(stats.select("AutoID", *metrics), "AutoID", "left").join(
        owners, registry["OwnerID"] == owners["PersonID"], "left"
    )
    return report.select(
        "AutoID",
        "Make",
        "Model",
        "Year",
        "OwnerID",
        "owner_name",
        F.coalesce(F.col("n_events"), F.lit(0)).cast("long").alias("n_events"),
        *metrics[1:],
    )


def read_input(spark: SparkSession, path: str, table: str, input_format: str = "parquet") -> DataFrame:
    """One of the three core tables, as Parquet or as tab-separated text with a header."""
    if input_format == "parquet":
        return spark.read.parquet(path)
    if input_format == "tsv":
        from telesure.sources import delimited

        return delimited.read_tsv_typed(spark, path, table)
    raise ValueError(f"input_format must be parquet or tsv, got {input_format!r}")


def run_fleet_report(
    spark: SparkSession,
    people_path: str,
    vehicles_path: str,
    telemetry_path: str,
    output_path: str,
    tariff: str = "standard",
    input_format: str = "parquet",
) -> DataFrame:
    """Job entry point: read the three tables (Parquet or TSV), write the report
    as Parquet, return it."""
    report = fleet_report(
        read_input(spark, people_path, "people", input_format),
        read_input(spark, vehicles_path, "vehicles", input_format),
        read_input(spark, telemetry_path, "telemetry", input_format),
        tariff,
    )
    report.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def vehicles_with_stats(
    vehicles: DataFrame, telemetry: DataFrame, *, block_width: int = S.DEFAULT_BLOCK_WIDTH
) -> DataFrame:
    """Every registered vehicle with its statistics; null statistics without events."""
    stats = scoring.vehicle_stats(telemetry, block_width=block_width)
    registry = distinct_vehicles(vehicles, ["AutoID"])
    out = registry.join(stats, "AutoID", "left")
    return out.select(
        "AutoID",
        F.coalesce(F.col("n_events"), F.lit(0)).cast("long").alias("n_events"),
        "speeding_pct",
        "wrong_gear_pct",
        "late_night_pct",
        "headlight_delay_s",
    )


def _registered_stats(vehicles: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Statistics of registered vehicles that have events (inner join)."""
    registry = distinct_vehicles(vehicles, ["AutoID"])
    return registry.join(scoring.driving_stats(telemetry), "AutoID", "inner")


def tariff_comparison(vehicles: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Premium under both tariffs per registered vehicle with events."""
    stats = _registered_stats(vehicles, telemetry)
    out = stats.select(
        "AutoID",
        R.STANDARD.premium().alias("premium_standard"),
        R.BASIC.premium().alias("premium_basic"),
    )
    return out.withColumn("difference", F.col("premium_standard") - F.col("premium_basic"))


def fleet_average_premium(vehicles: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Unweighted mean of unrounded premiums per tariff over registered vehicles with events.

    No rows when no vehicle qualifies.
    """
    stats = _registered_stats(vehicles, telemetry)
    priced = stats.select(
        R.STANDARD.premium().alias("standard"), R.BASIC.premium().alias("basic")
    )
    per_tariff = priced.select(
        F.explode(
            F.array(
                F.struct(F.lit("standard").alias("tariff"), F.col("standard").alias("p")),
                F.struct(F.lit("basic").alias("tariff"), F.col("basic").alias("p")),
            )
        ).alias("t")
    )
    return (
        per_tariff.groupBy(F.col("t.tariff").alias("tariff"))
        .agg(F.avg("t.p").alias("avg_premium"), F.count("t.p").alias("n_vehicles"))
        .where(F.col("n_vehicles") > 0)
    )


def owner_portfolio(people: DataFrame, vehicles: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per client: vehicles owned, vehicles driving, total and mean standard premium."""
    clients = people.select("PersonID").distinct()
    registry = distinct_vehicles(vehicles, ["AutoID", "OwnerID"])
    priced = scoring.with_premium(scoring.driving_stats(telemetry), R.STANDARD)
    owned = registry.join(priced.select("AutoID", "premium"), "AutoID", "left")
    per_owner = owned.groupBy("OwnerID").agg(
        F.count("AutoID").alias("n_vehicles"),
        F.count("premium").alias("n_active"),
        F.sum("premium").alias("total_premium"),
        F.avg("premium").alias("avg_premium"),
    )
    out = clients.join(per_owner, clients["PersonID"] == per_owner["OwnerID"], "left")
    return out.select(
        "PersonID",
        F.coalesce("n_vehicles", F.lit(0)).cast("long").alias("n_vehicles"),
        F.coalesce("n_active", F.lit(0)).cast("long").alias("n_active"),
        "total_premium",
        "avg_premium",
    )


def premium_by_make(vehicles: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Standard premium summary per make over registered vehicles that drive."""
    registry = distinct_vehicles(vehicles, ["AutoID", "Make"])
    priced = scoring.with_premium(scoring.driving_stats(telemetry), R.STANDARD)
    joined = registry.join(priced.select("AutoID", "premium"), "AutoID", "inner")
    return joined.groupBy("Make").agg(
        F.count("*").alias("n_vehicles"),
        F.avg("premium").alias("avg_premium"),
        F.max("premium").alias("max_premium"),
    )


def active_prefix(
    vehicles: DataFrame, telemetry: DataFrame, *, block_width: int = S.DEFAULT_BLOCK_WIDTH
) -> DataFrame:
    """Basic-tariff rows for the vehicles before the first registered vehicle
    with no events (all vehicles when every one has events).

    The cut-off is a scalar subquery: one value, whatever the fleet size.
    """
    registry = distinct_vehicles(vehicles, ["AutoID"])
    idle = registry.join(active_ids(telemetry), "AutoID", "left_anti")
    cutoff = idle.agg(F.min("AutoID")).scalar()
    kept = registry.where(cutoff.isNull() | (F.col("AutoID") < cutoff))
    stats = scoring.with_premium(
        scoring.driving_stats(telemetry, headlights="intended", block_width=block_width), R.BASIC
    )
    return kept.join(stats, "AutoID", "inner").select(
        "AutoID", "speeding_pct", "wrong_gear_pct", "headlight_delay_s", "premium"
    )


def client_drilldown(
    people: DataFrame,
    vehicles: DataFrame,
    telemetry: DataFrame,
    person_id: int | None,
    n: int | None = None,
    *,
    tariff: str | R.Tariff = "standard",
    block_width: int = S.DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """A client's profile, their vehicles numbered from 1 by AutoID, and the
    statistics and premium (standard tariff by default) of the chosen vehicle
    (all vehicles when ``n`` is None, all clients when ``person_id`` is None).
    The basic tariff shows the headlight delay in place of late-night driving.

    The client filter reaches the people and vehicles scans; for one client the
    telemetry scan is reduced to the chosen vehicles by a semi join against
    that (small, bounded-by-one-owner) vehicle list before aggregating.
    """
    from telesure.operators.registry import number_vehicles

    t = R.tariff(tariff)
    if person_id is not None:
        people = people.where(F.col("PersonID") == F.lit(person_id))
        vehicles = vehicles.where(F.col("OwnerID") == F.lit(person_id))
    profile = people_dedup(people).select(
        "PersonID",
        F.col("FullName").alias("full_name"),
        F.col("PreferredName").alias("preferred_name"),
        F.col("Gender").alias("gender"),
        F.col("EmailAddress").alias("email"),
    )
    owned = number_vehicles(vehicles, block_width=block_width)
    if n is not None:
        owned = owned.where(F.col("vehicle_no") == F.lit(n))
    chosen = owned.select("OwnerID", "AutoID", "vehicle_no")
    events = telemetry
    if person_id is not None:
        events = telemetry.join(chosen.select("AutoID"), "AutoID", "left_semi")
    headlights = None if t.late_night else "intended"
    stats = scoring.with_premium(scoring.driving_stats(events, headlights=headlights, block_width=block_width), t)
    out = profile.join(chosen, profile["PersonID"] == chosen["OwnerID"], "inner").join(
        stats, "AutoID", "left"
    )
    return out.select(
        "PersonID",
        "full_name",
        "preferred_name",
        "gender",
        "email",
        F.col("vehicle_no").cast("int"),
        "AutoID",
        F.coalesce(F.col("n_events"), F.lit(0)).cast("long").alias("n_events"),
        "speeding_pct",
        "wrong_gear_pct",
        "late_night_pct" if t.late_night else "headlight_delay_s",
        "premium",
    )


def render_report(
    people: DataFrame, vehicles: DataFrame, telemetry: DataFrame, tariff: str | R.Tariff = "standard"
) -> DataFrame:
    """Printable report text per registered vehicle, in the tariff's wording."""
    report = fleet_report(people, vehicles, telemetry, tariff)
    return report.select("AutoID", text.report_text(basic=not R.tariff(tariff).late_night).alias("report_text"))


def riskiest_vehicles(
    vehicles: DataFrame, telemetry: DataFrame, k: int = 10, tariff: str | R.Tariff = "standard"
) -> DataFrame:
    """The ``k`` registered vehicles with the highest premium (ties by AutoID), ranked.

    A distributed top-k: each task keeps its own best ``k`` before the final merge.
    """
    stats = scoring.with_premium(_registered_stats(vehicles, telemetry), tariff)
    top = stats.orderBy(F.desc("premium"), "AutoID").limit(k)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.desc("premium"), "AutoID")).alias("rank"),
        "AutoID",
        "n_events",
        "speeding_pct",
        "wrong_gear_pct",
        "late_night_pct",
        "premium",
    )
    return ranked


def premium_rank(vehicles: DataFrame, telemetry: DataFrame, tariff: str | R.Tariff = "standard") -> DataFrame:
    """Each priced vehicle's place in the fleet: 1 for the highest premium, and the share of vehicles below it.

    Premiums that are equal to six decimals share a place.
    """
    priced = _registered_stats(vehicles, telemetry).select("AutoID", R.tariff(tariff).premium().alias("premium"))
    placed = ranking.with_places(priced, F.round("premium", 6))
    below = F.col("n_lower") / F.greatest(F.col("n_ranked") - 1, F.lit(1))
    return placed.select("AutoID", "premium", (F.col("n_higher") + 1).alias("premium_rank"), below.alias("premium_percentile"))
