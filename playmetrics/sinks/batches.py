"""Tables that jobs fill batch by batch, and their compaction.

A batch's rows are stored under the batch's number, and under the hour or day
they belong to where the table has one.  So a batch that is retried replaces
what its first attempt wrote, and a job reads back only the hours or days that
a batch touched.  Nothing is dropped for arriving late.

Batches leave many small files.  :func:`compact_batches` merges them into a
copy that readers use once it is complete and listed, together with the batches
that came later.  The merged files themselves stay until a retention policy of
the storage removes them.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.sinks.runs import current_runs, list_run, run_folder


def append_batch(rows: DataFrame, path: str, by: str | None, batch_id: int) -> None:
    """Stores ``rows`` partitioned by column ``by`` (if any) and by batch.

    Rows of one hour or day are brought together first, so that a batch leaves
    few files however many tasks it had; a busy day is still split.
    """
    (
        (rows.hint("rebalance", by) if by else rows).withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*filter(None, [by]), "batch_id")
        .parquet(path)
    )


def _merged(path: str) -> str:
    return f"{path.rstrip('/')}-merged"


def _merged_copy(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """The merged copy that readers use, if any, and the last batch in it."""
    copy = current_runs(spark, _merged(path)).get(path)
    return copy and (copy, int(re.search(r"/upto-(-?[0-9]+)/", copy)[1]))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All stored rows with their ``batch_id``; none if no batch has written yet."""
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    merged = _merged_copy(spark, path)
    if merged is None:
        return rows
    copy, last = merged
    return rows.where(F.col("batch_id") > last).unionByName(spark.read.schema(schema).parquet(copy))


def batch_files(spark: SparkSession, path: str) -> DataFrame:
    """``path, batch_id`` of every data file behind :func:`read_batches`; merged files go by their last batch.

    Files are listed and not opened, so this costs the same however many rows they hold.
    """
    nothing = spark.createDataFrame([], "path string, batch_id bigint")
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing
    if "batch_id" not in files.columns:
        return nothing
    files, merged = files.select("path", F.col("batch_id").cast("long")), _merged_copy(spark, path)
    if merged is None:
        return files
    copy, last = merged
    in_copy = spark.read.format("binaryFile").load(copy).select("path", F.lit(last).cast("long").alias("batch_id"))
    return files.where(F.col("batch_id") > last).unionByName(in_copy)


def compact_batches(spark: SparkSession, path: str, schema: str, by: str | None = None) -> None:
    """Merges the files of all batches but the newest, which may still be retried.

    Safe to run while the job that fills the table goes on, and to repeat.
    """
    newest = batch_files(spark, path).select("batch_id").distinct().orderBy(F.desc("batch_id")).take(2)
    if len(newest) < 2:
        return
    last = newest[1]["batch_id"]
    copy = run_folder(f"{_merged(path)}/upto-{last}")
    done = read_batches(spark, path, schema).where(F.col("batch_id") <= last)
    writer = done.hint("rebalance", *filter(None, [by])).write
    (writer.partitionBy(by) if by else writer).parquet(copy)
    list_run(spark, _merged(path), path, copy)
