"""One row per key for the dirty registries and the telemetry feed.

* telemetry: rows equal in ``EventID`` are re-sent copies; each event counts once.
* vehicles: rows equal in ``AutoID`` are copies.
* people: a ``PersonID`` may be registered twice with different details;
  the row with the smallest ``FullName`` (then ``EmailAddress``, then the
  other columns, nulls last, by code point) represents the client.

All reductions are hash aggregations: they combine map-side before the
shuffle, so a hot key never ships all its rows to one task.  Because copies
are exact, "one row per key" is a ``distinct`` over just the columns a
caller needs: the columns are pruned at the scan and string columns travel
as hash keys instead of forcing a sort-based aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesure.schemas import PEOPLE_COLUMNS


def distinct_events(telemetry: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Telemetry with each ``EventID`` once (copies are identical rows),
    restricted to ``columns`` (``EventID`` is always kept)."""
    cols = columns or telemetry.columns
    if "EventID" not in cols:
        cols = ["EventID", *cols]
    return telemetry.select(*cols).distinct()


def distinct_vehicles(vehicles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Vehicle registry with each ``AutoID`` once, restricted to ``columns``
    (``AutoID`` is always kept)."""
    cols = columns or vehicles.columns
    if "AutoID" not in cols:
        cols = ["AutoID", *cols]
    return vehicles.select(*cols).distinct()


def _null_last_key(c: str):
    # (is_null, value): false sorts before true, so nulls come last in a min().
    return F.struct(F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c))


def people_dedup(people: DataFrame) -> DataFrame:
    """One row per ``PersonID``: the smallest FullName, then EmailAddress, then
    the remaining columns in table order, each with nulls last; values as stored.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    order_cols = ["FullName", "EmailAddress"] + [
        c for c in PEOPLE_COLUMNS if c not in ("PersonID", "FullName", "EmailAddress")
    ]
    order_key = F.struct(*[_null_last_key(c) for c in order_cols])
    row = F.struct(*[F.col(c) for c in PEOPLE_COLUMNS if c != "PersonID"])
    best = people.groupBy("PersonID").agg(F.min_by(row, order_key).alias("r"))
    return best.select("PersonID", *[F.col(f"r.{c}").alias(c) for c in PEOPLE_COLUMNS if c != "PersonID"])


def owner_names(people: DataFrame) -> DataFrame:
    """``PersonID`` -> smallest non-null ``FullName`` (null if all are null)."""
    return people.groupBy("PersonID").agg(F.min("FullName").alias("owner_name"))
