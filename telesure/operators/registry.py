"""Lookups and joins between the client registry, the vehicle registry and telemetry.

Joins against telemetry never shuffle raw events by vehicle: telemetry is
first reduced to its distinct vehicle ids (a map-side combined
aggregation), so a vehicle with a third of all rows costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesure.operators import sequences as S
from telesure.operators.dedup import distinct_vehicles, owner_names, people_dedup
from telesure.schemas import VEHICLE_COLUMNS


def active_ids(telemetry: DataFrame) -> DataFrame:
    """Distinct vehicle ids that have at least one event."""
    return telemetry.select("AutoID").distinct()


def client_profile(people: DataFrame, person_id: int) -> DataFrame:
    """Full name, preferred name, gender and email of one client; empty for an unknown id."""
    one = people.where(F.col("PersonID") == F.lit(person_id))
    return people_dedup(one).select("PersonID", "FullName", "PreferredName", "Gender", "EmailAddress")


def client_vehicles(vehicles: DataFrame, person_id: int) -> DataFrame:
    """Vehicles registered to one owner, each AutoID once."""
    return distinct_vehicles(vehicles.where(F.col("OwnerID") == F.lit(person_id))).select(
        *VEHICLE_COLUMNS
    )


def vehicles_with_owner(vehicles: DataFrame, people: DataFrame) -> DataFrame:
    """Each registered vehicle with its owner's name (smallest non-null FullName of the PersonID)."""
    registry = distinct_vehicles(vehicles, ["AutoID", "OwnerID"])
    owners = owner_names(people)
    out = registry.join(owners, registry["OwnerID"] == owners["PersonID"], "left")
    return out.select("AutoID", "OwnerID", "owner_name")


def active_vehicles(vehicles: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Registered vehicles with at least one event (all 11 columns, each AutoID once)."""
    return distinct_vehicles(vehicles).join(active_ids(telemetry), "AutoID", "left_semi").select(
        *VEHICLE_COLUMNS
    )


def idle_vehicles(vehicles: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Registered vehicles with no event."""
    return distinct_vehicles(vehicles).join(active_ids(telemetry), "AutoID", "left_anti").select(
        *VEHICLE_COLUMNS
    )


def clients_without_vehicles(people: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Clients that own no registered vehicle, with their smallest non-null FullName."""
    owners = vehicles.where(F.col("OwnerID").isNotNull()).select(
        F.col("OwnerID").alias("PersonID")
    ).distinct()
    names = people.groupBy("PersonID").agg(F.min("FullName").alias("FullName"))
    return names.join(owners, "PersonID", "left_anti")


def orphan_vehicles(vehicles: DataFrame, people: DataFrame) -> DataFrame:
    """Vehicles whose owner is null ('no_owner') or not a registered client ('unknown_owner')."""
    registry = distinct_vehicles(vehicles, ["AutoID", "OwnerID"])
    clients = people.select(F.col("PersonID").alias("OwnerID")).distinct()
    unknown = registry.where(F.col("OwnerID").isNotNull()).join(clients, "OwnerID", "left_anti")
    no_owner = registry.where(F.col("OwnerID").isNull())
    return no_owner.select("AutoID", "OwnerID", F.lit("no_owner").alias("reason")).unionByName(
        unknown.select("AutoID", "OwnerID", F.lit("unknown_owner").alias("reason"))
    )


def unregistered_vehicle_events(telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per telemetry vehicle missing from the registry: distinct events, rows and time span."""
    per_vehicle = telemetry.groupBy("AutoID").agg(
        F.count_distinct("EventID").alias("n_events"),
        F.count("*").alias("n_rows"),
        F.min("timastamp").alias("first_ts"),
        F.max("timastamp").alias("last_ts"),
    )
    registered = vehicles.select("AutoID").distinct()
    return per_vehicle.join(registered, "AutoID", "left_anti")


def registry_counts(people: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Exactly one row: row counts of both registries, copies included."""
    n_vehicles = vehicles.agg(F.count("*")).scalar()
    return people.agg(F.count("*").alias("n_people")).select(
        "n_people", n_vehicles.cast("long").alias("n_vehicles")
    )


def number_vehicles(vehicles: DataFrame, *, block_width: int = S.DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """Each owner's distinct vehicles numbered 1, 2, ... by ascending AutoID.

    Vehicles without an owner are left out.  A fleet owner with a huge
    number of vehicles is numbered block-wise, never in one task.
    """
    owned = vehicles.where(F.col("OwnerID").isNotNull())
    numbered = S.number_distinct(owned, ["OwnerID"], "AutoID", block_width=block_width)
    return numbered.select("OwnerID", "AutoID", F.col("n").cast("int").alias("vehicle_no"))


def nth_vehicle(
    vehicles: DataFrame, person_id: int, n: int, *, block_width: int = S.DEFAULT_BLOCK_WIDTH
) -> DataFrame:
    """A client's n-th vehicle by ascending AutoID; empty when n is out of range."""
    owned = distinct_vehicles(vehicles.where(F.col("OwnerID") == F.lit(person_id)))
    numbered = number_vehicles(owned, block_width=block_width).where(
        F.col("vehicle_no") == F.lit(n)
    )
    return numbered.select("vehicle_no", "AutoID").join(owned, "AutoID", "inner").select(
        "vehicle_no", *VEHICLE_COLUMNS
    )


def with_labels(vehicles: DataFrame, people: DataFrame) -> DataFrame:
    """Each registered vehicle with its model label, its numbered listing line
    within its owner's vehicles, and the owner's client line (null without a
    registered owner)."""
    from telesure.functions import text

    registry = distinct_vehicles(vehicles)
    numbered = number_vehicles(vehicles).select("AutoID", "vehicle_no")
    clients = people_dedup(people).select(
        F.col("PersonID").alias("OwnerID"), text.client_label().alias("client_label")
    )
    labelled = registry.join(numbered, "AutoID", "left").join(clients, "OwnerID", "left")
    return labelled.select(
        "AutoID",
        "OwnerID",
        "vehicle_no",
        text.model_label().alias("model_label"),
        text.listing_label().alias("listing_label"),
        "client_label",
    )
