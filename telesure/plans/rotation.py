"""Encrypted tables that can be moved to another key while they are in use.

Such a table is a folder of generations, each a complete set of Parquet files
under one key, and of empty markers that name the generations in force; the
latest one counts.  A marker exists or it does not, in any file store, so
readers get the whole old table or the whole new one, and a rotation that
stops halfway leaves at most a generation that no marker names.

Rows go from the old key to the new one in one pass without a shuffle, so
their plain text never reaches a disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesure.session import create_marker, file_names, remove_own
from telesure.sources import crypto

_MARKERS = "_current"


def _generations(spark: SparkSession, path: str) -> list[tuple[int, str, int]]:
    """Number, folder name and key id of the generations that were ever in force, in order."""
    names = file_names(spark, f"{path}/{_MARKERS}")
    return sorted((int(n.split("-")[1]), n, int(n.split("-")[3])) for n in names if n.startswith("generation-"))


def _write_generation(df: DataFrame, path: str, number: int, service: crypto.KeyService, key_id: int) -> str:
    name = f"generation-{number}-key-{key_id}-{uuid.uuid4().hex[:12]}"
    crypto.write_encrypted(df, f"{path}/{name}", service, key_id, mode="errorifexists")
    return name


def store_table(df: DataFrame, path: str, service: crypto.KeyService, key_id: int) -> None:
    """Store ``df`` at ``path`` under ``key_id``; replaces what the table held."""
    spark = df.sparkSession
    number = max((n for n, _, _ in _generations(spark, path)), default=0) + 1
    create_marker(spark, f"{path}/{_MARKERS}/{_write_generation(df, path, number, service, key_id)}")


def current_files(spark: SparkSession, path: str) -> str:
    """The folder with the files that are in force."""
    generations = _generations(spark, path)
    if not generations:
        raise ValueError(f"no stored table at {path}")
    return f"{path}/{generations[-1][1]}"


def read_stored(spark: SparkSession, path: str, service: crypto.KeyService) -> DataFrame:
    """The stored table, for a token that holds a grant for its key."""
    return crypto.read_table(spark, current_files(spark, path), service)


def can_read(spark: SparkSession, path: str, service: crypto.KeyService) -> bool:
    """Whether the token opens the table, found by trying; all its files are under one key."""
    folder = current_files(spark, path)
    file = next(n for n in file_names(spark, folder) if n.endswith(".parquet"))
    return crypto.opens(spark, f"{folder}/{file}", service)


def fingerprint(df: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes, which no order or file layout changes."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def rotate_key(
    spark: SparkSession, paths: list[str], old: crypto.KeyService, new: crypto.KeyService, key_id: int
) -> list[str]:
    """Move stored tables to ``key_id``; returns the folders under other keys that are left.

    ``old`` reads the tables as they are, ``new`` writes and checks them under
    the new key.  No table changes before all are written and hold the same
    rows as before.  Run again after a stop, it goes on with the tables that
    are still under another key.

    Generations that lie in a work folder of this run are deleted in the end.
    Others are returned: files under the old key stay readable for its
    holders until their owner deletes them.
    """
    moved = {}
    for path in paths:
        number, _, key = _generations(spark, path)[-1]
        if key == key_id:
            continue
        rows = read_stored(spark, path, old)
        name = _write_generation(rows, path, number + 1, new, key_id)
        if fingerprint(crypto.read_table(spark, f"{path}/{name}", new)) != fingerprint(rows):
            raise RuntimeError(f"the rows of {path} changed while they were written under another key")
        moved[path] = name
    for path, name in moved.items():
        create_marker(spark, f"{path}/{_MARKERS}/{name}")
    left = []
    for path in paths:
        current = current_files(spark, path)
        for name in file_names(spark, path):
            folder = f"{path}/{name}"
            if name.startswith("generation-") and folder != current and not remove_own(spark, folder):
                left.append(folder)
    return left
