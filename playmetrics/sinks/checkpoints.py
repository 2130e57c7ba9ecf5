"""Intermediate results that several steps of a job read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmetrics.config import work_path


def settle(frame: DataFrame) -> DataFrame:
    """Computes ``frame`` once and keeps it in the shared checkpoint folder.

    Later steps read the stored rows instead of parsing the log again, and a
    lost executor costs a read.  Without a checkpoint folder in the session, one
    under the library's work folder is set.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(frame.sparkSession.conf.get("spark.checkpoint.dir", None) or work_path(frame.sparkSession, "checkpoints"))
    return frame.checkpoint()
