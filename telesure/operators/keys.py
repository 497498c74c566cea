"""Key store views: which keys are usable and which tokens hold grants.

The key store is a table of grants: ``key_id``, ``token``, base64
``key_b64`` material and the grant's validity window.  Key material is
only ever measured (decoded length) here; it never leaves the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Byte lengths of a usable AES key.
AES_KEY_BYTES = (16, 24, 32)


def clean_token(c: Column | str = "token") -> Column:
    """Token with surrounding white space (blanks, tabs, line breaks) removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def material_bytes(c: Column | str = "key_b64") -> Column:
    """Decoded length of base64 key material; null when absent or not valid base64."""
    c = F.col(c) if isinstance(c, str) else c
    return F.octet_length(F.try_to_binary(c, F.lit("base64"))).cast("int")


def active_at(as_of: dt.datetime | Column) -> Column:
    """The grant is in force at ``as_of``: granted at or before it, not revoked by then."""
    t = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("timestamp_ntz")
    return (F.col("granted_at") <= t) & (F.col("revoked_at").isNull() | (F.col("revoked_at") > t))


def key_inventory(key_grants: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per key: grants, distinct tokens, grants active at ``as_of``, material length and validity."""
    agg = key_grants.groupBy("key_id").agg(
        F.count("*").alias("n_grants"),
        F.count_distinct(clean_token()).alias("n_tokens"),
        F.count_if(active_at(as_of)).alias("n_active"),
        F.min("key_b64").alias("_material"),
    )
    nbytes = material_bytes("_material")
    return agg.select(
        "key_id",
        "n_grants",
        "n_tokens",
        "n_active",
        nbytes.alias("material_bytes"),
        F.coalesce(nbytes.isin(*AES_KEY_BYTES), F.lit(False)).alias("valid_key"),
    )


def usable_grants(key_grants: DataFrame) -> DataFrame:
    """Grants never revoked whose key material is a valid AES key: (key_id, token)."""
    return key_grants.where(
        F.col("revoked_at").isNull() & material_bytes().isin(*AES_KEY_BYTES)
    ).select("key_id", clean_token().alias("token"))


def pick_grant(key_grants: DataFrame, exclude_keys: tuple[int, ...] = ()) -> tuple[int, str]:
    """The smallest usable key id and its smallest granted token.

    Returns one (key_id, token) pair to the driver -- the token is needed as
    a read/write option; the key material stays in the key store.
    """
    grants = usable_grants(key_grants)
    if exclude_keys:
        grants = grants.where(~F.col("key_id").isin(*exclude_keys))
    row = grants.orderBy("key_id", "token").select("key_id", "token").first()
    if row is None:
        raise ValueError("the key store holds no usable key with an unrevoked grant")
    return int(row["key_id"]), row["token"]


def active_keys(key_grants: DataFrame, as_of: dt.datetime) -> list[tuple[int, str]]:
    """Usable keys in ascending order, each with the smallest token that may use it at ``as_of``.

    A key is usable with valid AES material and a grant in force.  Only ids
    and tokens reach the driver, and a key store holds few of them.
    """
    usable = key_grants.where(active_at(as_of) & material_bytes().isin(*AES_KEY_BYTES))
    rows = usable.groupBy("key_id").agg(F.min(clean_token()).alias("token")).orderBy("key_id").collect()
    return [(int(r["key_id"]), r["token"]) for r in rows]


def tokens(key_grants: DataFrame) -> list[str]:
    """All distinct tokens of the key store, without surrounding white space."""
    return sorted(r["token"] for r in key_grants.select(clean_token().alias("token")).distinct().collect())
