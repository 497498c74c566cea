"""Session helpers: table loading and the shared work folder.

Jobs that write intermediate or result tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that is a shared
file system; a machine-local folder is only created when the setting is
absent in a local session, as in tests.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_CHECKPOINT_KEY = "spark.checkpoint.dir"

#: Work folders that this run has made.
_made: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for written tables and streaming checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint folder).  Only when neither is set is a local folder made
    and registered, which is what a local test session needs.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        # The setting cannot be changed in a running session; the context's
        # checkpoint folder is, and later calls find it there.
        root = tempfile.mkdtemp(prefix="telesure-work-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared work folder."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    fs, hadoop_path = _file_system(spark, path)
    fs.create(hadoop_path, False).close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    fs, hadoop_path = _file_system(spark, folder)
    return [f.getPath().getName() for f in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def remove_own(spark: SparkSession, folder: str) -> bool:
    """Delete a folder inside a work folder that this run has made.

    Any other folder stays, and the answer is False: its owner decides when
    no reader needs it any more.
    """
    if not any(folder.startswith(f"{made}/") for made in _made):
        return False
    fs, hadoop_path = _file_system(spark, folder)
    return fs.delete(hadoop_path, True)


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def table_path(folder: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(folder, f"{name}.parquet")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
