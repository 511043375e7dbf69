"""Access to stored tables and to the job's shared work folder."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw tables a folder of inputs may hold, one Parquet dataset each.
RAW_TABLES = (
    "kat_sale",
    "real_time",
    "fcst_short",
    "wrn",
    "weather_stations",
    "price_conditions",
    "auction",
    "api_pages",
)
# Columns of names that don't end in ``_nm``.
NAMES = ("category", "item", "variety", "trd_se")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def names_last(columns: Sequence[str]) -> list[str]:
    """The columns of trades in the order to shuffle them in: names behind codes and numbers.

    A row notes where each of its texts begins.  Names differ in length and move every text behind them,
    while codes hardly do, so with names last more of a row equals the row before and compresses away.
    """
    return sorted(columns, key=lambda c: c.endswith("_nm") or c in NAMES)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that store intermediate or result tables put them here, so that every
    executor can reach them and a lost executor does not lose them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so its own disk is shared by all of them.
        path = tempfile.mkdtemp(prefix="agrilens-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return posixpath.join(shared_dir(spark), "agrilens", f"{job}-{uuid.uuid4().hex}")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000, otherwise_shuffle: bool = False) -> DataFrame:
    """Broadcast ``df`` only when a count proves it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and Spark picks a shuffle
    join (or AQE converts it at run time if it turns out small after all).
    With ``otherwise_shuffle`` it is marked for a sort-merge join instead, so
    that a size estimate that cannot see through an ``explode`` never
    broadcasts it.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df.hint("merge") if otherwise_shuffle else df


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path`` (local, HDFS or object store), and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = file_system(spark, path)
    return fs.exists(p)
