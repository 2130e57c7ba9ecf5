"""Intermediate results on the cluster's shared storage, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.config import work_path

# A side of a join is broadcast only when its row count is at most this.
SMALL_ROWS = 200_000


def settle(frame: DataFrame) -> DataFrame:
    """Computes ``frame`` once and keeps it in the shared checkpoint folder.

    Later steps read the stored rows, so lost executors cost a read and not a
    recomputation.  The folder is the session's; without one the library's
    own work folder is set.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(frame.sparkSession.conf.get("spark.checkpoint.dir", None) or work_path(frame.sparkSession, "checkpoints"))
    return frame.checkpoint()


def write_table(frame: DataFrame) -> DataFrame:
    """Like :func:`settle`, but as well compressed Parquet, for large tables.

    The table lies under the library's work folder and isn't removed.
    """
    path = work_path(frame.sparkSession, "tables", uuid.uuid4().hex)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def store_rows(frame: DataFrame) -> DataFrame:
    """Stores ``frame`` with a key of its own for every row, in the column ``_stored_row``."""
    return write_table(frame.withColumn("_stored_row", F.monotonically_increasing_id()))


def small_side(frame: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Marks a settled frame for a broadcast join if it has at most ``max_rows`` rows.

    Beyond that the join shuffles both sides, with Spark's handling of skew.
    """
    return F.broadcast(frame) if frame.limit(max_rows + 1).count() <= max_rows else large_side(frame)


def large_side(frame: DataFrame) -> DataFrame:
    """Keeps Spark from broadcasting a stored frame in a join.

    Spark judges a table by the size of its compressed files, which can be far
    below what it takes in memory.
    """
    return frame.hint("merge")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
