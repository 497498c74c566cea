"""Named jobs over a data folder.

Each job takes a Spark session and the folder holding the Parquet tables
(``people``, ``vehicles``, ``telemetry``, ``telemetry_lines``,
``key_grants``, ``secret_rows``, ``persona_labels``) and returns a
DataFrame.  Jobs with a parameter (a client, a vehicle) choose it from the
data by a stated rule, so every job runs over the whole tables.  Jobs that
must leave a table behind write it under the session's shared work folder
and return the table read back.

Reference SQL for many jobs lives in ``sql/<job>.sql`` (DuckDB dialect, the
tables registered as views under their own names); see :func:`reference_sql`.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesure.functions import text
from telesure.operators import approx, events, journeys, keys, personas, quality, registry, scoring
from telesure.operators.dedup import distinct_vehicles, people_dedup as _people_dedup
from telesure.plans import fleet
from telesure.session import load, new_work_path, table_path

# Instant at which grants are checked in access reports.
ACCESS_AS_OF = dt.datetime(2026, 6, 1, 0, 0, 0)


def reference_sql(name: str) -> str | None:
    """DuckDB reference SQL of a job, or None when the job has none."""
    f = resources.files("telesure.plans").joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    d = resources.files("telesure.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [load(spark, folder, n) for n in names]


# -- parameters chosen from the data -------------------------------------------------


def repeated_or_smallest_person(people: DataFrame) -> int:
    """The smallest PersonID registered more than once, else the smallest PersonID."""
    row = people.groupBy("PersonID").agg(F.count("*").alias("n")).agg(
        F.min(F.when(F.col("n") > 1, F.col("PersonID"))).alias("rep"), F.min("PersonID").alias("low")
    ).first()
    return int(row["rep"] if row["rep"] is not None else row["low"])


def busiest_registered_owner(people: DataFrame, vehicles: DataFrame) -> int:
    """The registered client owning the most distinct vehicles (smallest id on ties)."""
    clients = people.select(F.col("PersonID").alias("OwnerID")).distinct()
    owned = distinct_vehicles(vehicles, ["AutoID", "OwnerID"]).join(clients, "OwnerID", "left_semi")
    row = owned.groupBy("OwnerID").count().orderBy(F.desc("count"), "OwnerID").first()
    if row is None:
        raise ValueError("no registered client owns a vehicle")
    return int(row["OwnerID"])


def busiest_vehicle(telemetry: DataFrame) -> int:
    """The vehicle with the most stored telemetry rows (smallest id on ties)."""
    row = telemetry.groupBy("AutoID").count().orderBy(F.desc("count"), "AutoID").first()
    return int(row["AutoID"])


# -- registries ------------------------------------------------------------------------


def people_dedup(spark: SparkSession, folder: str) -> DataFrame:
    (people,) = _tables(spark, folder, "people")
    return _people_dedup(people)


def client_profile(spark: SparkSession, folder: str) -> DataFrame:
    (people,) = _tables(spark, folder, "people")
    return registry.client_profile(people, repeated_or_smallest_person(people))


def client_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    people, vehicles = _tables(spark, folder, "people", "vehicles")
    return registry.client_vehicles(vehicles, busiest_registered_owner(people, vehicles))


def vehicles_with_owner(spark: SparkSession, folder: str) -> DataFrame:
    people, vehicles = _tables(spark, folder, "people", "vehicles")
    return registry.vehicles_with_owner(vehicles, people)


def active_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    vehicles, telemetry = _tables(spark, folder, "vehicles", "telemetry")
    return registry.active_vehicles(vehicles, telemetry)


def idle_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    vehicles, telemetry = _tables(spark, folder, "vehicles", "telemetry")
    return registry.idle_vehicles(vehicles, telemetry)


def clients_without_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    people, vehicles = _tables(spark, folder, "people", "vehicles")
    return registry.clients_without_vehicles(people, vehicles)


def orphan_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    people, vehicles = _tables(spark, folder, "people", "vehicles")
    return registry.orphan_vehicles(vehicles, people)


def unregistered_vehicle_events(spark: SparkSession, folder: str) -> DataFrame:
    vehicles, telemetry = _tables(spark, folder, "vehicles", "telemetry")
    return registry.unregistered_vehicle_events(telemetry, vehicles)


def registry_counts(spark: SparkSession, folder: str) -> DataFrame:
    people, vehicles = _tables(spark, folder, "people", "vehicles")
    return registry.registry_counts(people, vehicles)


def number_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    (vehicles,) = _tables(spark, folder, "vehicles")
    return registry.number_vehicles(vehicles)


def nth_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Second vehicle of the registered client owning the most vehicles."""
    people, vehicles = _tables(spark, folder, "people", "vehicles")
    return registry.nth_vehicle(vehicles, busiest_registered_owner(people, vehicles), 2)


def vehicle_labels(spark: SparkSession, folder: str) -> DataFrame:
    (vehicles,) = _tables(spark, folder, "vehicles")
    numbered = registry.number_vehicles(vehicles).select("AutoID", "vehicle_no")
    labelled = distinct_vehicles(vehicles).join(numbered, "AutoID", "left")
    return labelled.select(
        "AutoID",
        "vehicle_no",
        text.model_label().alias("model_label"),
        text.listing_label().alias("listing_label"),
    )


def client_labels(spark: SparkSession, folder: str) -> DataFrame:
    (people,) = _tables(spark, folder, "people")
    return people.select("PersonID", "EmailAddress", text.client_label().alias("client_label"))


# -- row-level telemetry -------------------------------------------------------------


def vehicle_events(spark: SparkSession, folder: str) -> DataFrame:
    """All events of the vehicle with the most rows (the filter reaches the scan)."""
    (telemetry,) = _tables(spark, folder, "telemetry")
    return events.vehicle_events(telemetry, busiest_vehicle(telemetry))


def speeding_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.speeding_events(load(spark, folder, "telemetry"))


def wrong_gear_flags(spark: SparkSession, folder: str) -> DataFrame:
    return events.wrong_gear_flags(load(spark, folder, "telemetry"))


def late_night_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.late_night_events(load(spark, folder, "telemetry"))


def night_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.night_events(load(spark, folder, "telemetry"))


def headlight_violations(spark: SparkSession, folder: str) -> DataFrame:
    return events.headlight_violations(load(spark, folder, "telemetry"), "intended")


def headlight_violations_literal(spark: SparkSession, folder: str) -> DataFrame:
    return events.headlight_violations(load(spark, folder, "telemetry"), "literal")


def expected_rpm(spark: SparkSession, folder: str) -> DataFrame:
    return quality.expected_rpm(load(spark, folder, "telemetry"))


# -- per-vehicle statistics --------------------------------------------------------------


def speeding_pct(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.speeding_pct(load(spark, folder, "telemetry"))


def wrong_gear_pct(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.wrong_gear_pct(load(spark, folder, "telemetry"))


def late_night_pct(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.late_night_pct(load(spark, folder, "telemetry"))


def headlight_delay(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.headlight_delay(load(spark, folder, "telemetry"), "intended")


def headlight_delay_literal(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.headlight_delay(load(spark, folder, "telemetry"), "literal")


def vehicle_stats(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.vehicle_stats(load(spark, folder, "telemetry"))


def premium_standard(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.premium(load(spark, folder, "telemetry"), "standard")


def premium_basic(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.premium(load(spark, folder, "telemetry"), "basic")


def headlight_runs(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.headlight_runs(load(spark, folder, "telemetry"))


def headlight_runs_per_journey(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.headlight_runs(load(spark, folder, "telemetry"), per_journey=True)


# -- fleet reports ---------------------------------------------------------------------


def fleet_report_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Standard fleet report, written as a table and read back."""
    return fleet.run_fleet_report(
        spark,
        table_path(folder, "people"),
        table_path(folder, "vehicles"),
        table_path(folder, "telemetry"),
        new_work_path(spark, "fleet_report_standard"),
        "standard",
    )


def fleet_report_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Basic fleet report over the whole fleet, written as a table and read back."""
    return fleet.run_fleet_report(
        spark,
        table_path(folder, "people"),
        table_path(folder, "vehicles"),
        table_path(folder, "telemetry"),
        new_work_path(spark, "fleet_report_basic"),
        "basic",
    )


def vehicles_with_stats(spark: SparkSession, folder: str) -> DataFrame:
    vehicles, telemetry = _tables(spark, folder, "vehicles", "telemetry")
    return fleet.vehicles_with_stats(vehicles, telemetry)


def client_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Drill-down of the registered client owning the most vehicles, over all their vehicles."""
    people, vehicles, telemetry = _tables(spark, folder, "people", "vehicles", "telemetry")
    owner = busiest_registered_owner(people, vehicles)
    return fleet.client_drilldown(people, vehicles, telemetry, owner, None)


def client_drilldown_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles, numbered vehicles and basic-tariff statistics of all clients."""
    return fleet.client_drilldown(*_tables(spark, folder, "people", "vehicles", "telemetry"), None, tariff="basic")


def fleet_average_premium(spark: SparkSession, folder: str) -> DataFrame:
    vehicles, telemetry = _tables(spark, folder, "vehicles", "telemetry")
    return fleet.fleet_average_premium(vehicles, telemetry)


def active_prefix(spark: SparkSession, folder: str) -> DataFrame:
    vehicles, telemetry = _tables(spark, folder, "vehicles", "telemetry")
    return fleet.active_prefix(vehicles, telemetry)


def render_report(spark: SparkSession, folder: str) -> DataFrame:
    people, vehicles, telemetry = _tables(spark, folder, "people", "vehicles", "telemetry")
    return fleet.render_report(people, vehicles, telemetry)


def render_report_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Printable basic-tariff report text per registered vehicle."""
    return fleet.render_report(*_tables(spark, folder, "people", "vehicles", "telemetry"), "basic")


def owner_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    people, vehicles, telemetry = _tables(spark, folder, "people", "vehicles", "telemetry")
    return fleet.owner_portfolio(people, vehicles, telemetry)


def tariff_comparison(spark: SparkSession, folder: str) -> DataFrame:
    vehicles, telemetry = _tables(spark, folder, "vehicles", "telemetry")
    return fleet.tariff_comparison(vehicles, telemetry)


def riskiest_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten registered vehicles with the highest standard premium."""
    vehicles, telemetry = _tables(spark, folder, "vehicles", "telemetry")
    return fleet.riskiest_vehicles(vehicles, telemetry, 10)


def premium_by_make(spark: SparkSession, folder: str) -> DataFrame:
    vehicles, telemetry = _tables(spark, folder, "vehicles", "telemetry")
    return fleet.premium_by_make(vehicles, telemetry)


# -- journeys and calendar -----------------------------------------------------------------


def journey_summary(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.journey_summary(load(spark, folder, "telemetry"))


def road_segments(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.road_segments(load(spark, folder, "telemetry"))


def journey_risk(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.journey_risk(load(spark, folder, "telemetry"))


def daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.daily_distance(load(spark, folder, "telemetry"))


def hourly_driving_profile(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.hourly_driving_profile(load(spark, folder, "telemetry"))


def overlapping_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.overlapping_journeys(load(spark, folder, "telemetry"))


def limit_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.limit_exposure(load(spark, folder, "telemetry"))


def rebuilt_trips(spark: SparkSession, folder: str) -> DataFrame:
    from telesure.operators import trips

    return trips.rebuilt_trips(load(spark, folder, "telemetry"))


def speeding_areas(spark: SparkSession, folder: str) -> DataFrame:
    from telesure.operators import areas

    return areas.speeding_areas(load(spark, folder, "telemetry"))


def journey_lookup(spark: SparkSession, folder: str, journey_ids: list[str] | None = None) -> DataFrame:
    """Events of the given journeys, by default the first and the last recorded one, from an indexed copy of telemetry."""
    from telesure.sources import parquet_io

    path = new_work_path(spark, "telemetry_by_journey")
    parquet_io.write_journey_index(load(spark, folder, "telemetry"), path)
    if journey_ids is None:
        ends = spark.read.parquet(path).agg(F.min_by("JourneyID", "EventID"), F.max_by("JourneyID", "EventID"))
        journey_ids = list(ends.first())
    return parquet_io.journey_events(spark, path, journey_ids)


# -- quality and profiles --------------------------------------------------------------------


def validate_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_telemetry(load(spark, folder, "telemetry"))


def telemetry_violation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine list, written as a table and read back."""
    rows = quality.telemetry_violation_rows(load(spark, folder, "telemetry"))
    out = new_work_path(spark, "telemetry_violation_rows")
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def gear_usage_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return quality.gear_usage_matrix(load(spark, folder, "telemetry"))


def driver_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.driver_profile(load(spark, folder, "telemetry"))


# -- approximate summaries and personas -----------------------------------------------------


def approx_journey_counts(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_journey_counts(load(spark, folder, "telemetry"))


def approx_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_speed_quantiles(load(spark, folder, "telemetry"))


def approx_daily_active_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_active_vehicles(load(spark, folder, "telemetry"))


def persona_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return personas.persona_clustering(load(spark, folder, "telemetry"))


def persona_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled vehicles with an even AutoID (the odd ones are held out),
    save the model under the work folder and score every telemetry vehicle."""
    telemetry, labels = _tables(spark, folder, "telemetry", "persona_labels")
    return personas.persona_classifier(
        telemetry,
        labels,
        new_work_path(spark, "persona_model"),
        train_filter=(F.col("AutoID") % 2 == 0),
    )


def fleet_premium_rank(spark: SparkSession, folder: str) -> DataFrame:
    return fleet.premium_rank(*_tables(spark, folder, "vehicles", "telemetry"))


# -- key store -------------------------------------------------------------------------------


def key_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return keys.key_inventory(load(spark, folder, "key_grants"), ACCESS_AS_OF)


# -- uploads, stores and file layouts ------------------------------------------------------


def telemetry_upload_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the upload lines once into a classified table; write the quarantine
    (invalid lines verbatim) and per-file line counts beside it; return the valid events."""
    from telesure.sources import uploads

    work = new_work_path(spark, "upload_load")
    uploads.classify(load(spark, folder, "telemetry_lines")).write.mode("overwrite").parquet(
        f"{work}/classified"
    )
    classified = spark.read.parquet(f"{work}/classified")
    uploads.quarantine(classified).write.mode("overwrite").parquet(f"{work}/quarantine")
    uploads.line_counts(classified).write.mode("overwrite").parquet(f"{work}/line_counts")
    return uploads.valid_events(classified)


def upload_file_report(spark: SparkSession, folder: str) -> DataFrame:
    from telesure.sources import uploads

    return uploads.upload_file_report(load(spark, folder, "telemetry_lines"))


def upload_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The valid uploaded events of a folder, one row per EventID (earliest received line).

    They are stored once, as a merge reads its batch several times.
    """
    from telesure.sources import uploads

    path = new_work_path(spark, "upload_batch")
    classified = uploads.classify_once(load(spark, folder, "telemetry_lines"))
    uploads.earliest_per_event(uploads.valid_lines(classified)).write.parquet(path)
    return spark.read.parquet(path)


def telemetry_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Load telemetry into a store, merge the valid uploads into it (insert-only)
    and return the merged table."""
    from telesure.plans import store

    path = new_work_path(spark, "telemetry_store")
    store.init_store(load(spark, folder, "telemetry"), path)
    store.merge_events(spark, path, upload_batch(spark, folder), "uploads")
    return store.read_store(spark, path)


def telemetry_store_compaction(spark: SparkSession, folder: str, n_batches: int = 4) -> DataFrame:
    """A store filled by telemetry and the uploads of ``n_batches`` periods of arrival, then compacted.

    Returns each day's events and its data files before and after.
    """
    from telesure.plans import store

    work = new_work_path(spark, "compacted_store")
    path = f"{work}/events"
    store.init_store(load(spark, folder, "telemetry"), path)
    uploads = upload_batch(spark, folder).withColumn("arrived", F.unix_micros(F.col("received_at").cast("timestamp")))
    first, last = uploads.agg(F.min("arrived"), F.max("arrived")).first()
    for i in range(n_batches if first is not None else 0):
        period = F.floor((F.col("arrived") - first) * n_batches / (last - first + 1)) == i
        store.merge_events(spark, path, uploads.where(period), f"uploads-{i + 1}")
    store.files_per_day(spark, path).write.parquet(f"{work}/files_before")
    store.compact_store(spark, path)
    events = store.read_rows(spark, path).groupBy("day").agg(F.count("*").alias("n_events"))
    before = spark.read.parquet(f"{work}/files_before").withColumnRenamed("n_files", "files_before")
    after = store.files_per_day(spark, path).withColumnRenamed("n_files", "files_after")
    return events.join(before, "day").join(after, "day")


def vehicle_stats_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of telemetry, then upserted with the valid uploads; returns the
    current statistics per vehicle."""
    from telesure.plans import store

    work = new_work_path(spark, "stats_upsert")
    events, stats = f"{work}/events", f"{work}/stats"
    store.init_store(load(spark, folder, "telemetry"), events)
    store.init_stats(spark, events, stats)
    store.upsert_stats(spark, events, stats, upload_batch(spark, folder), "uploads")
    return store.read_stats(spark, stats)


def premium_change(spark: SparkSession, folder: str) -> DataFrame:
    """Standard premium per vehicle before and after merging the valid uploads."""
    from telesure.plans import store

    work = new_work_path(spark, "premium_change")
    events, stats = f"{work}/events", f"{work}/stats"
    store.init_store(load(spark, folder, "telemetry"), events)
    store.init_stats(spark, events, stats)
    store.upsert_stats(spark, events, stats, upload_batch(spark, folder), "uploads")
    return store.premium_change(spark, stats, "uploads")


def premium_history(spark: SparkSession, folder: str) -> DataFrame:
    """Standard premium of each vehicle after each day's uploads."""
    from telesure.plans import store

    telemetry, lines = _tables(spark, folder, "telemetry", "telemetry_lines")
    batches = lines.select(F.to_date("received_at").alias("batch_date"))
    return store.premium_history(telemetry, upload_batch(spark, folder), batches)


def telemetry_store_write(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated telemetry partitioned by day and sorted by vehicle; read back."""
    from telesure.sources import parquet_io

    path = new_work_path(spark, "telemetry_by_day")
    parquet_io.write_telemetry_store(load(spark, folder, "telemetry"), path)
    return spark.read.parquet(path).select(
        "EventID", "JourneyID", "AutoID", "engine_speed", "vehicle_speed", "road_speed_limit",
        "transmission_gear_position", "beam_status", "latitude", "longitude", "timastamp", "day",
    )


# Layout used by the Parquet round trip: gzip, 1 MiB row groups, 64 KiB pages, no dictionary.
ROUNDTRIP_LAYOUT = {"codec": "gzip", "row_group_bytes": 1 << 20, "page_bytes": 64 << 10, "dictionary": False}


def parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry written with a chosen layout, clustered by vehicle, and read back."""
    from telesure.sources import parquet_io

    path = new_work_path(spark, "telemetry_layout")
    parquet_io.write_parquet(
        load(spark, folder, "telemetry"), path, sort_by=["AutoID", "EventID"], **ROUNDTRIP_LAYOUT
    )
    return parquet_io.read_parquet(spark, path)


# Example of caller SQL over the three views: fast events per client above a bound speed.
FAST_EVENTS_PER_CLIENT = """
SELECT p.PersonID, count(*) AS n_fast_events, count(DISTINCT t.AutoID) AS n_vehicles
FROM telemetry t
JOIN (SELECT DISTINCT AutoID, OwnerID FROM vehicles) v ON t.AutoID = v.AutoID
JOIN (SELECT DISTINCT PersonID FROM people) p ON p.PersonID = v.OwnerID
WHERE t.vehicle_speed > :min_speed
GROUP BY p.PersonID
"""


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    from telesure.plans import views

    people, vehicles, telemetry = _tables(spark, folder, "people", "vehicles", "telemetry")
    return views.sql_over_views(
        spark, people, vehicles, telemetry, FAST_EVENTS_PER_CLIENT, {"min_speed": 100}
    )


# -- encrypted tables ----------------------------------------------------------------------


def encrypted_fleet_report(spark: SparkSession, folder: str) -> DataFrame:
    from telesure.plans import secure

    return secure.encrypted_fleet_report(spark, folder)


def encrypted_vs_plain_report(spark: SparkSession, folder: str) -> DataFrame:
    from telesure.plans import secure

    return secure.encrypted_vs_plain_report(spark, folder)


def encrypt_table(spark: SparkSession, folder: str) -> DataFrame:
    from telesure.plans import secure

    return secure.encrypt_table(spark, folder)


def encrypt_columns(spark: SparkSession, folder: str) -> DataFrame:
    from telesure.plans import secure

    return secure.encrypt_columns(spark, folder)


def check_access(spark: SparkSession, folder: str) -> DataFrame:
    from telesure.plans import secure

    return secure.check_access_job(spark, folder, ACCESS_AS_OF)


def rotate_table_key(spark: SparkSession, folder: str) -> DataFrame:
    from telesure.plans import secure

    return secure.rotate_table_key(spark, folder, ACCESS_AS_OF)


def read_granted_columns(spark: SparkSession, folder: str) -> DataFrame:
    from telesure.plans import secure

    return secure.granted_columns_report(spark, folder, ACCESS_AS_OF)
