"""Encrypted Parquet tables with token-gated keys, on stock Spark.

Tables are written with Parquet modular encryption (AES-GCM by default,
AES-GCM-CTR on request): either every column and the footer under one key,
or only chosen columns with the footer protected by the same key.  Keys
come from a key-grant table through :mod:`telesure.sources.kms`'s key
client, which releases a key only to a token holding a grant in force.
Readers give only a token: the key id is stored in the files themselves,
so plain and encrypted tables are read through the same entry point.

Everything is set per read and per write, so sessions shared with other
work are not reconfigured.  The key client is a small Java class compiled
on first use and added to the running session (Spark ships it to the
executors); on a cluster it can instead be passed with ``--jars``.

Parquet encryption covers files only.  Shuffle and spill files need
``spark.io.encryption.enabled``, set before the session starts.
"""

from __future__ import annotations

import datetime as dt
import glob
import hashlib
import logging
import os
import subprocess
import tempfile
import zipfile
from contextlib import contextmanager
from dataclasses import dataclass
from importlib import resources

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesure.session import local_path

log = logging.getLogger(__name__)

KMS_CLASS = "telesure.kms.GrantTableKmsClient"
CRYPTO_FACTORY = "org.apache.parquet.crypto.keytools.PropertiesDrivenCryptoFactory"
GRANTED_COLUMNS_FACTORY = "telesure.kms.GrantedColumnsCryptoFactory"
ALGORITHMS = ("AES_GCM_V1", "AES_GCM_CTR_V1")
AS_OF_OPTION = "telesure.kms.as.of"

_loaded_contexts: set[str] = set()


@dataclass(frozen=True)
class KeyService:
    """Where keys are resolved and on whose behalf.

    ``key_store``: location of the key-grant table.  ``token``: the caller's
    access token, or several, one a line.  ``as_of``: instant at which grants are checked (now when None).
    """

    key_store: str
    token: str | None
    as_of: dt.datetime | None = None

    def read_options(self) -> dict[str, str]:
        if self.token is None or not str(self.token).strip():
            raise ValueError("an access token is required to read encrypted tables")
        return self._common()

    def _common(self) -> dict[str, str]:
        as_of = self.as_of.isoformat() if self.as_of else ""
        instance = hashlib.sha256(f"{self.key_store}|{as_of}".encode()).hexdigest()[:16]
        opts = {
            "parquet.crypto.factory.class": CRYPTO_FACTORY,
            "parquet.encryption.kms.client.class": KMS_CLASS,
            "parquet.encryption.kms.instance.url": self.key_store,
            "parquet.encryption.kms.instance.id": f"grants-{instance}",
            "parquet.encryption.key.access.token": str(self.token).strip() if self.token else "",
        }
        if as_of:
            opts[AS_OF_OPTION] = as_of
        return opts


# -- key client ----------------------------------------------------------------------------


def _spark_jars() -> str:
    home = os.environ.get("SPARK_HOME")
    if home and os.path.isdir(os.path.join(home, "jars")):
        return os.path.join(home, "jars")
    import pyspark

    return os.path.join(os.path.dirname(pyspark.__file__), "jars")


def build_kms_jar(out_dir: str | None = None) -> str:
    """Compile the key client into a jar and return its path (needs ``javac``)."""
    out_dir = out_dir or tempfile.mkdtemp(prefix="telesure-kms-")
    classes = os.path.join(out_dir, "classes")
    os.makedirs(classes, exist_ok=True)
    sources = []
    for src in resources.files("telesure.sources").joinpath("kms").iterdir():
        if src.name.endswith(".java"):
            sources.append(os.path.join(out_dir, src.name))
            with open(sources[-1], "w") as fh:
                fh.write(src.read_text())
    cp = os.path.join(_spark_jars(), "*")
    try:
        subprocess.run(
            ["javac", "-proc:none", "-nowarn", "-cp", cp, "-d", classes, *sources],
            check=True,
            capture_output=True,
            text=True,
        )
    except FileNotFoundError as e:
        raise RuntimeError(
            "javac is needed to build the key client; build it elsewhere and pass it with --jars"
        ) from e
    except subprocess.CalledProcessError as e:
        raise RuntimeError(f"building the key client failed:\n{e.stderr}") from e
    jar = os.path.join(out_dir, "telesure-kms.jar")
    with zipfile.ZipFile(jar, "w") as z:
        for f in glob.glob(os.path.join(classes, "**", "*.class"), recursive=True):
            z.write(f, os.path.relpath(f, classes))
    return jar


def _class_visible(spark: SparkSession) -> bool:
    jvm = spark.sparkContext._jvm
    try:
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        jvm.java.lang.Class.forName(KMS_CLASS, False, loader)
        return True
    except Exception:
        return False


def ensure_key_client(spark: SparkSession) -> None:
    """Make the key client class available to this session (once per context).

    A jar added at run time is visible through the session's jar class
    loader; Hadoop configurations copied from the context's base
    configuration resolve classes through that configuration's loader, so
    the base configuration is pointed at the jar loader as well.
    """
    app = spark.sparkContext.applicationId
    if app in _loaded_contexts:
        return
    if not _class_visible(spark):
        jar = build_kms_jar()
        spark.sql(f"ADD JAR '{jar}'")
        loader = spark._jsparkSession.sharedState().jarClassLoader()
        spark.sparkContext._jsc.hadoopConfiguration().setClassLoader(loader)
    _loaded_contexts.add(app)


# -- writers and readers -------------------------------------------------------------------


def encryption_options(
    service: KeyService,
    key_id: int | None,
    *,
    columns: list[str] | None = None,
    algorithm: str = "AES_GCM_V1",
    plaintext_footer: bool = False,
) -> dict[str, str]:
    """Writer options; refuses to proceed without a token or key id, so a
    missing setting can never silently produce plaintext files."""
    if service.token is None or not str(service.token).strip():
        raise ValueError("an access token is required to write an encrypted table")
    if key_id is None:
        raise ValueError("a key id is required to write an encrypted table")
    if algorithm not in ALGORITHMS:
        raise ValueError(f"algorithm must be one of {ALGORITHMS}, got {algorithm!r}")
    opts = service._common()
    opts["parquet.encryption.algorithm"] = algorithm
    opts["parquet.encryption.plaintext.footer"] = "true" if plaintext_footer else "false"
    if columns:
        opts["parquet.encryption.footer.key"] = str(key_id)
        opts["parquet.encryption.column.keys"] = f"{key_id}:{','.join(columns)}"
    else:
        opts["parquet.encryption.uniform.key"] = str(key_id)
    return opts


def write_encrypted(
    df: DataFrame,
    path: str,
    service: KeyService,
    key_id: int | None,
    *,
    columns: list[str] | None = None,
    algorithm: str = "AES_GCM_V1",
    mode: str = "overwrite",
    codec: str = "snappy",
    sort_by: list[str] | None = None,
) -> None:
    """Write ``df`` as encrypted Parquet: all columns under ``key_id``, or only
    ``columns`` (names matched exactly; an unknown name fails the job)."""
    opts = encryption_options(service, key_id, columns=columns, algorithm=algorithm)
    if columns:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"columns to encrypt are not in the table: {missing}")
    ensure_key_client(df.sparkSession)
    out = df
    if sort_by:
        out = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    out.write.mode(mode).options(**opts).option("compression", codec).parquet(path)


def write_column_keys(
    df: DataFrame, path: str, service: KeyService, columns: dict[int, list[str]], *, mode: str = "overwrite"
) -> None:
    """Write ``df`` with each listed column encrypted under its key id; the others stay plain.

    The footer is plain too, signed under the first key, so that every token
    can see which columns there are.  ``service`` needs a grant for each key.
    """
    listed = [c for names in columns.values() for c in names]
    if not listed or len(set(listed)) < len(listed) or set(listed) - set(df.columns):
        raise ValueError("each column to encrypt must be in the table and have one key")
    opts = encryption_options(service, next(iter(columns)), columns=listed, plaintext_footer=True)
    opts["parquet.encryption.column.keys"] = ";".join(f"{key}:{','.join(names)}" for key, names in columns.items() if names)
    ensure_key_client(df.sparkSession)
    df.write.mode(mode).options(**opts).parquet(path)


def read_granted_columns(spark: SparkSession, path: str, service: KeyService) -> DataFrame:
    """All rows of a table, with only the columns that the token may read.

    A column's key is asked for when its entry in a file's footer is opened,
    so nothing of a refused column is read or decrypted.  A token without any
    grant gets the plain columns.
    """
    ensure_key_client(spark)
    options = service.read_options() | {"parquet.crypto.factory.class": GRANTED_COLUMNS_FACTORY}
    table = spark.read.options(**options).parquet(path)
    refused: set[str] = set()
    for file in table.inputFiles():
        with _file_footer(spark, file, options) as footer:
            blocks = footer.getBlocks()
            if blocks.isEmpty():  # a file without rows has no column entries
                continue
            for entry in blocks.get(0).getColumns():
                try:
                    entry.getStatistics()
                except Exception as e:
                    if not is_refusal(spark, e):
                        raise
                    refused.add(entry.getPath().toArray()[0])
            break
    return table.select(*[F.col(f"`{c}`") for c in table.columns if c not in refused])


def read_table(
    spark: SparkSession, path: str, service: KeyService | None = None, *, schema=None
) -> DataFrame:
    """Read a Parquet table, plain or encrypted; Parquet tells them apart from the files.

    Without ``service`` only plain files can be read.
    """
    reader = spark.read
    if service is not None:
        ensure_key_client(spark)
        reader = reader.options(**service.read_options())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_encrypted(spark: SparkSession, path: str, service: KeyService) -> DataFrame:
    """Read an encrypted table with only a token; key ids come from the files."""
    return read_table(spark, path, service)


def encrypt_delimited(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: T.StructType,
    service: KeyService,
    key_id: int | None,
    *,
    header: bool = False,
    sep: str = ",",
) -> None:
    """Ingest delimited text with a declared schema into an encrypted table.

    Options are checked before any text is read.
    """
    from telesure.sources import delimited

    encryption_options(service, key_id)
    df = delimited.read_delimited(spark, src, schema, sep=sep, header=header)
    write_encrypted(df, dst, service, key_id)


# -- file-level views ------------------------------------------------------------------------

_FOOTER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("footer", T.StringType()),
        T.StructField("footer_rows", T.LongType()),
        T.StructField("encrypted", T.BooleanType()),
    ]
)


def _footer_kinds(batches):
    for pdf in batches:
        kinds, rows, encrypted = [], [], []
        for p in pdf["path"]:
            kind = _footer_kind(p)
            n, signed = _plain_footer(p) if kind == "plain" else (None, False)
            kinds.append(kind)
            rows.append(n)
            encrypted.append(kind == "encrypted" or signed)
        yield pd.DataFrame(
            {"path": pdf["path"], "footer": kinds, "footer_rows": pd.array(rows, dtype="Int64"), "encrypted": encrypted}
        )


def _plain_footer(uri: str) -> tuple[int | None, bool]:
    """Row count from a plain footer (no credentials needed; None if unreadable)
    and whether columns are encrypted: such a footer is followed by a signature."""
    import pyarrow.parquet as pq

    try:
        fs, p = pafs.FileSystem.from_uri(uri if "://" in uri else "file://" + local_path(uri))
        with fs.open_input_file(p) as fh:
            metadata = pq.ParquetFile(fh).metadata
            footer_bytes = int.from_bytes(fh.read_at(4, fh.size() - 8), "little")
            return int(metadata.num_rows), footer_bytes > metadata.serialized_size
    except Exception:
        return None, False


def _footer_kind(uri: str) -> str:
    """'plain' (PAR1 magic at both ends), 'encrypted' (PARE) or 'invalid'."""
    try:
        fs, p = pafs.FileSystem.from_uri(uri if "://" in uri else "file://" + local_path(uri))
    except Exception:
        fs, p = pafs.LocalFileSystem(), local_path(uri)
    try:
        with fs.open_input_file(p) as fh:
            size = fh.size()
            if size < 12:
                return "invalid"
            head = fh.read_at(4, 0)
            tail = fh.read_at(4, size - 4)
    except Exception:
        return "invalid"
    if head == tail == b"PAR1":
        return "plain"
    if head == tail == b"PARE":
        return "encrypted"
    return "invalid"


def is_refusal(spark: SparkSession, error: Exception) -> bool:
    """Whether a failed job was refused a key, rather than stopped by a fault."""
    origin = getattr(error, "_origin", None) or getattr(error, "java_exception", None)
    causes = spark._jvm.org.apache.spark.util.Utils.exceptionString(origin) if origin else ""
    return "KeyAccessDenied" in f"{error}{causes}"


@contextmanager
def _file_footer(spark: SparkSession, file: str, options: dict[str, str]):
    """The footer of one file, opened here with the given read options, without a job."""
    ensure_key_client(spark)
    jvm = spark.sparkContext._jvm
    hadoop, parquet = jvm.org.apache.hadoop, jvm.org.apache.parquet
    conf = hadoop.conf.Configuration(spark.sparkContext._jsc.hadoopConfiguration())
    for name, value in options.items():
        conf.set(name, value)
    path = hadoop.fs.Path(jvm.java.net.URI(file))
    source = parquet.hadoop.util.HadoopInputFile.fromPath(path, conf)
    reader = parquet.hadoop.ParquetFileReader.open(source, parquet.HadoopReadOptions.builder(conf, path).build())
    try:
        yield reader.getFooter()
    finally:
        reader.close()


def opens(spark: SparkSession, file: str, service: KeyService) -> bool:
    """Whether the token opens one encrypted file, found by reading its footer; other faults are raised."""
    try:
        with _file_footer(spark, file, service.read_options()):
            return True
    except Exception as e:
        if not is_refusal(spark, e):
            raise
        return False


def file_footers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data file: path, footer kind, footer_rows (of plain footers) and
    whether any of its columns is encrypted."""
    paths = spark.read.format("binaryFile").load(folder).select("path")
    return paths.mapInPandas(_footer_kinds, _FOOTER_SCHEMA)


def audit_files(spark: SparkSession, folder: str, service: KeyService | None = None) -> DataFrame:
    """One row per data file of a table folder: name, size, footer kind and
    row count (null when the footer cannot be read with these credentials).

    File listing and sizes come from Spark's file source (content is not
    read); the footer kind from each file's first and last four bytes, read
    inside the tasks, and for plain footers the row count stored there; other
    row counts from a scan that skips files it cannot read.
    """
    listing = spark.read.format("binaryFile").load(folder).select("path", "length")
    kinds = file_footers(spark, folder)
    reader = spark.read.option("ignoreCorruptFiles", "true").option("mergeSchema", "true")
    if service is not None:
        ensure_key_client(spark)
        reader = reader.options(**service.read_options())
    try:
        counts = (
            reader.parquet(folder)
            .groupBy(F.col("_metadata.file_path").alias("path"))
            .agg(F.count("*").alias("n_rows"))
        )
        counts.schema  # analysis fails here when no footer is readable
    except Exception:
        counts = spark.createDataFrame([], "path string, n_rows long")
    files = listing.join(kinds, "path", "left").join(counts, "path", "left")
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").cast("long").alias("size_bytes"),
        "footer",
        F.coalesce(F.col("n_rows"), F.col("footer_rows")).cast("long").alias("n_rows"),
    )
