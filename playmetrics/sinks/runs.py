"""Stored runs: every run of a job keeps its result in a folder of its own.

A frame over a run's folder stays valid whatever runs later, and a new run
over corrected input leaves nothing of the old one behind.  A run counts once
its data is written and it is listed; the latest listed run of each source is
the current one.  Folders of earlier runs stay until a retention policy of the
storage removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS_SCHEMA = "source string, path string, finished_at bigint"


def run_folder(root: str) -> str:
    """A new folder for one run under ``root``."""
    return f"{root.rstrip('/')}/run-{uuid.uuid4().hex}"


def list_run(spark: SparkSession, root: str, source: str, path: str) -> None:
    """Makes the finished run at ``path`` the current one of ``source``."""
    row = [(source, path, time.time_ns())]
    spark.createDataFrame(row, RUNS_SCHEMA).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/runs")


def current_runs(spark: SparkSession, root: str) -> dict[str, str]:
    """The current run's folder of every source under ``root``."""
    try:
        runs = spark.read.schema(RUNS_SCHEMA).json(f"{root.rstrip('/')}/runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["source"]: r["path"] for r in runs.groupBy("source").agg(F.max_by("path", "finished_at").alias("path")).collect()}


def store_run(frame: DataFrame, root: str) -> DataFrame:
    """Writes ``frame`` to a run folder under ``root`` and returns the stored rows."""
    path = run_folder(root)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
