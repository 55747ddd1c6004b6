"""Session helpers: where jobs keep their intermediate tables and checkpoints.

Jobs never pick a machine-local folder on their own. They write under the
shared folder the cluster names in ``spark.checkpoint.dir``; only when a session
has none (a laptop or a test) do they create one under the system temp folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Folders that this process has made. Only these may be removed again.
_MADE: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local-mode
    session without one gets a fresh folder under the system temp folder.
    """
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        value = tempfile.mkdtemp(prefix="ratesmith-")
        spark.conf.set(_CHECKPOINT_KEY, value)
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one job run."""
    return claim(f"{shared_dir(spark)}/ratesmith/{name}/{uuid.uuid4().hex}")


def claim(path: str) -> str:
    """Note that this process makes the folder ``path``, which did not exist before."""
    _MADE.add(path)
    return path


def _hadoop_path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    files, found = _hadoop_path(spark, path)
    return files.exists(found)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, ascending; none if it does not exist."""
    files, found = _hadoop_path(spark, path)
    return sorted(x.getPath().getName() for x in files.listStatus(found)) if files.exists(found) else []


def discard(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this process made, or one inside it; leave any other where it is.

    Returns whether it was removed. What stays is left to the storage's own lifecycle rules.
    """
    if not any(path == made or path.startswith(f"{made}/") for made in _MADE):
        return False
    files, found = _hadoop_path(spark, path)
    return files.delete(found, True)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one lake table stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is left to
    Spark's own join choice (a shuffled join).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
