"""Jobs over encrypted tables: encrypted reports, table encryption and access checks.

Keys are chosen from the key-grant table by a stated rule (the smallest key
id whose material is a valid AES key and that has a never-revoked grant,
with that grant's token); only the key id and the token reach the driver,
never key material.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesure.operators import keys
from telesure.plans import fleet, rotation
from telesure.session import load, new_work_path, table_path
from telesure.sources import crypto

# Columns of the client registry that hold personal data.
PERSONAL_COLUMNS = [
    "FullName",
    "PreferredName",
    "DateOfBirth",
    "PhoneNumber",
    "FaxNumber",
    "EmailAddress",
    "Photo",
]


def granted_service(spark: SparkSession, folder: str) -> tuple[int, crypto.KeyService]:
    """A usable key id and a key service acting with a token granted to it."""
    key_store = table_path(folder, "key_grants")
    key_id, token = keys.pick_grant(spark.read.parquet(key_store))
    return key_id, crypto.KeyService(key_store, token)


def encrypt_tables(
    spark: SparkSession, folder: str, names: list[str], target: str, service, key_id: int
) -> dict[str, str]:
    """Write each named table of ``folder`` encrypted under ``key_id``; returns their paths."""
    paths = {}
    for name in names:
        path = f"{target}/{name}"
        sort_by = ["AutoID", "EventID"] if name == "telemetry" else None
        crypto.write_encrypted(load(spark, folder, name), path, service, key_id, sort_by=sort_by)
        paths[name] = path
    return paths


def encrypted_fleet_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encrypt people, vehicles and telemetry, read them back with the granted
    token and produce the basic-tariff fleet report from the encrypted copies."""
    key_id, service = granted_service(spark, folder)
    target = new_work_path(spark, "encrypted_tables")
    paths = encrypt_tables(spark, folder, ["people", "vehicles", "telemetry"], target, service, key_id)
    people, vehicles, telemetry = [
        crypto.read_table(spark, paths[n], service) for n in ("people", "vehicles", "telemetry")
    ]
    return fleet.fleet_report(people, vehicles, telemetry, "basic")


def compare_reports(plain: DataFrame, encrypted: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Two reports side by side by AutoID; ``same`` tells whether every pair agrees.

    Doubles may differ by ``tolerance``, relative to the larger one; null agrees with null.
    """
    kinds = {c: t for c, t in plain.dtypes if c != "AutoID"}
    sides = {"plain": plain, "encrypted": encrypted}
    p, e = (df.select("AutoID", *[F.col(c).alias(f"{side}_{c}") for c in kinds]) for side, df in sides.items())
    same = F.lit(True)
    for c, kind in kinds.items():
        a, b = F.col(f"plain_{c}"), F.col(f"encrypted_{c}")
        equal = a.eqNullSafe(b)
        if kind == "double":
            equal = equal | F.coalesce(F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * F.lit(tolerance), F.lit(False))
        same = same & equal
    pairs = [f"{side}_{c}" for c in kinds for side in sides]
    return p.join(e, "AutoID", "full").select("AutoID", *pairs, same.alias("same"))


def encrypted_vs_plain_report(spark: SparkSession, folder: str) -> DataFrame:
    """The basic fleet report from the plain tables beside the one from encrypted copies."""
    tables = [load(spark, folder, n) for n in ("people", "vehicles", "telemetry")]
    return compare_reports(fleet.fleet_report(*tables, "basic"), encrypted_fleet_report(spark, folder))


def encrypt_table(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry written with every column and the footer encrypted (AES-GCM), read back."""
    key_id, service = granted_service(spark, folder)
    path = new_work_path(spark, "telemetry_encrypted")
    crypto.write_encrypted(
        load(spark, folder, "telemetry"), path, service, key_id, sort_by=["AutoID", "EventID"]
    )
    return crypto.read_table(spark, path, service)


def encrypt_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Client registry with only its personal-data columns encrypted, read back."""
    key_id, service = granted_service(spark, folder)
    path = new_work_path(spark, "people_encrypted_columns")
    crypto.write_encrypted(
        load(spark, folder, "people"), path, service, key_id, columns=PERSONAL_COLUMNS
    )
    return crypto.read_table(spark, path, service)


def table_summary(name: str, df: DataFrame, footers: DataFrame) -> DataFrame:
    """Rows, distinct values of the first column and whether any column of any file is encrypted."""
    first = df.columns[0]
    counts = df.agg(
        F.count("*").alias("n_rows"), F.count_distinct(F.col(first)).alias("n_distinct_first")
    )
    flag = footers.agg(F.max("encrypted")).scalar()
    return counts.select(
        F.lit(name).alias("table_name"),
        "n_rows",
        "n_distinct_first",
        F.coalesce(flag, F.lit(False)).alias("encrypted"),
    )


def mixed_table_summary(
    spark: SparkSession, paths: dict[str, str], service: crypto.KeyService
) -> DataFrame:
    """Read plain and encrypted tables through one entry point with one token and
    summarise each: rows, distinct first-column values, and whether its files
    are encrypted (found from the files, not from the path or name)."""
    parts = []
    for name, path in paths.items():
        df = crypto.read_table(spark, path, service)
        parts.append(table_summary(name, df, crypto.file_footers(spark, path)))
    return reduce(DataFrame.unionByName, parts)


def check_access(
    spark: SparkSession, key_store: str, as_of: dt.datetime, work: str
) -> DataFrame:
    """For every key and every granted token (plus a missing token): can a
    table encrypted under that key be read, and if not, why.

    ``reason`` follows the grant rules (first match wins): ``no_key``,
    ``bad_key``, ``no_token``, ``not_granted``, ``revoked``, ``ok``.
    ``readable`` is the outcome of an actual read of a probe table written
    under the key.  The key store is small and fixed in size, so listing
    its keys and tokens is bounded.
    """
    grants = spark.read.parquet(key_store)
    key_rows = grants.groupBy("key_id").agg(
        F.min("key_b64").alias("_m"),
    ).select("key_id", F.col("_m").isNull().alias("no_material"), keys.material_bytes("_m").alias("nbytes"))
    tokens = grants.select(keys.clean_token().alias("token")).distinct().unionByName(
        grants.limit(1).select(F.lit(None).cast("string").alias("token"))
    )
    per_grant = grants.select(
        "key_id", keys.clean_token().alias("token"), keys.active_at(as_of).alias("active")
    ).groupBy("key_id", "token").agg(F.max("active").alias("any_active"))
    pairs = key_rows.crossJoin(tokens).join(per_grant, ["key_id", "token"], "left")
    reason = (
        F.when(F.col("no_material"), "no_key")
        .when(~F.coalesce(F.col("nbytes").isin(*keys.AES_KEY_BYTES), F.lit(False)), "bad_key")
        .when(F.col("token").isNull(), "no_token")
        .when(F.col("any_active").isNull(), "not_granted")
        .when(~F.col("any_active"), "revoked")
        .otherwise("ok")
    )
    expected = pairs.select("key_id", "token", reason.alias("reason"))
    readable = _probe_reads(spark, grants, key_store, as_of, work)
    r = readable.select(
        F.col("key_id").alias("_k"), F.col("token").alias("_t"), F.col("readable").alias("_ok")
    )
    out = expected.join(
        r, (F.col("key_id") == F.col("_k")) & F.col("token").eqNullSafe(F.col("_t")), "left"
    )
    return out.select(
        "key_id", "token", F.coalesce("_ok", F.lit(False)).alias("readable"), "reason"
    )


_PROBE_SCHEMA = T.StructType([T.StructField("key_id", T.LongType())])


def _probe_reads(spark, grants, key_store, as_of, work) -> DataFrame:
    """Write one probe table per usable key and try to read each with every token."""
    writers = (
        grants.where(keys.material_bytes().isin(*keys.AES_KEY_BYTES))
        .groupBy("key_id")
        .agg(F.max_by(F.struct(keys.clean_token().alias("token"), "granted_at"), "granted_at").alias("g"))
        .select("key_id", "g.token", "g.granted_at")
        .collect()
    )
    probes = {}
    for w in writers:
        service = crypto.KeyService(key_store, w["token"], w["granted_at"])
        path = f"{work}/probe-key-{w['key_id']}"
        probe = grants.where(F.col("key_id") == w["key_id"]).select("key_id").limit(1)
        try:
            crypto.write_encrypted(probe, path, service, w["key_id"])
        except Exception as e:
            if not crypto.is_refusal(spark, e):
                raise
            # No grant of this key is in force even at its own start: nothing
            # can be written under it, so no token can read it either.
            continue
        probes[w["key_id"]] = path
    token_rows = grants.select(keys.clean_token().alias("token")).distinct().collect()
    attempts = []
    paths = list(probes.values())
    if not paths:
        return spark.createDataFrame([], "key_id long, token string, readable boolean")
    for row in token_rows + [None]:
        token = row["token"] if row is not None else None
        reader = spark.read.schema(_PROBE_SCHEMA).option("ignoreCorruptFiles", "true")
        if token is not None:
            crypto.ensure_key_client(spark)
            reader = reader.options(**crypto.KeyService(key_store, token, as_of).read_options())
        attempts.append(
            reader.parquet(*paths).select(
                "key_id", F.lit(token).cast("string").alias("token"), F.lit(True).alias("readable")
            )
        )
    return reduce(DataFrame.unionByName, attempts).distinct()


def check_access_job(spark: SparkSession, folder: str, as_of: dt.datetime) -> DataFrame:
    work = new_work_path(spark, "access_probes")
    result = check_access(spark, table_path(folder, "key_grants"), as_of, work)
    out = f"{work}/report"
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def rotate_table_key(
    spark: SparkSession, folder: str, as_of: dt.datetime, old_key_id: int | None = None, new_key_id: int | None = None
) -> DataFrame:
    """Store people, vehicles and telemetry under one key, move them to another, and report who reads what.

    One row per table and token: whether the token opened the table before
    and after the rotation, and how many rows it reads now.  The keys are the
    two smallest usable ones unless given.
    """
    key_store = table_path(folder, "key_grants")
    grants = spark.read.parquet(key_store)
    usable = dict(keys.active_keys(grants, as_of))
    old_key_id = min(usable, default=None) if old_key_id is None else old_key_id
    new_key_id = min((k for k in usable if k != old_key_id), default=None) if new_key_id is None else new_key_id
    if old_key_id not in usable or new_key_id not in usable:
        raise ValueError("a rotation needs two usable keys")
    old, new = (crypto.KeyService(key_store, usable[k], as_of) for k in (old_key_id, new_key_id))

    target = new_work_path(spark, "rotated_tables")
    paths = {name: f"{target}/{name}" for name in ("people", "vehicles", "telemetry")}
    for name, path in paths.items():
        rotation.store_table(load(spark, folder, name), path, old, old_key_id)
    services = {token: crypto.KeyService(key_store, token, as_of) for token in keys.tokens(grants) if token}
    attempts = [(name, token) for name in paths for token in services]
    before = {(name, token): rotation.can_read(spark, paths[name], services[token]) for name, token in attempts}
    rotation.rotate_key(spark, list(paths.values()), old, new, new_key_id)
    rows = []
    for name, token in attempts:
        after = rotation.can_read(spark, paths[name], services[token])
        n_rows = rotation.read_stored(spark, paths[name], services[token]).count() if after else None
        rows.append((name, token, old_key_id, new_key_id, before[name, token], after, n_rows))
    schema = "table_name string, token string, old_key_id long, new_key_id long, readable_before boolean, readable_after boolean, n_rows long"
    return spark.createDataFrame(rows, schema)


#: Columns of the client registry that are encrypted together, each group under a key of its own.
COLUMN_GROUPS = [
    ["FullName", "PreferredName", "DateOfBirth"],
    ["PhoneNumber", "FaxNumber", "EmailAddress"],
    ["Photo"],
]


def granted_columns_report(
    spark: SparkSession, folder: str, as_of: dt.datetime, key_ids: list[int] | None = None
) -> DataFrame:
    """Store the client registry once with three keys in it, and report what each token reads of it.

    One row per token and column: the column's key, whether the token reads
    it, and how many values it finds there.  The keys are the three largest
    usable ones, in ascending order, unless given.
    """
    key_store = table_path(folder, "key_grants")
    grants = spark.read.parquet(key_store)
    usable = dict(keys.active_keys(grants, as_of))
    key_ids = sorted(usable)[-len(COLUMN_GROUPS) :] if key_ids is None else key_ids
    if len(set(key_ids)) < len(COLUMN_GROUPS) or set(key_ids) - set(usable):
        raise ValueError(f"the registry needs {len(COLUMN_GROUPS)} usable keys")
    people, path = load(spark, folder, "people"), new_work_path(spark, "people_by_grant")
    # The writer acts for a holder of each key.
    writer = crypto.KeyService(key_store, "\n".join(usable[k] for k in key_ids), as_of)
    crypto.write_column_keys(people, path, writer, dict(zip(key_ids, COLUMN_GROUPS)))

    key_of = {c: k for k, group in zip(key_ids, COLUMN_GROUPS) for c in group}
    rows = []
    for token in keys.tokens(grants):
        if not token:
            continue
        granted = crypto.read_granted_columns(spark, path, crypto.KeyService(key_store, token, as_of))
        found = granted.agg(*[F.count(c).alias(c) for c in granted.columns]).first().asDict()
        rows += [(token, c, key_of.get(c), c in found, found.get(c)) for c in people.columns]
    return spark.createDataFrame(rows, "token string, column_name string, key_id long, readable boolean, n_values long")
