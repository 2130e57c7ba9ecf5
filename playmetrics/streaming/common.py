"""Shared pieces of the streaming jobs: sources, checkpoint folders, runners.

Every streaming job keeps its progress and state in a checkpoint folder
under the session's shared checkpoint folder, named after the job and its
source, so stopping and starting the job again resumes where it stopped.
Sinks are idempotent per micro-batch: a batch that is retried after a
failure overwrites what its first attempt wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playmetrics.config import work_path


def table_glob(data_dir: str, name: str) -> str:
    """A glob naming exactly table ``name`` of a data folder.

    File stream sources take folders or globs; the glob lets them read a
    table stored as a single Parquet file as well as a folder of parts.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (folder or glob) as a stream; new files become new input."""
    return spark.readStream.schema(schema).options(**file_options(max_files_per_trigger)).parquet(path)


def file_options(max_files_per_trigger: int | None) -> dict[str, int]:
    """Options of a file stream that takes at most so many files in a micro-batch (None: all)."""
    return {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}


# Version of the streaming jobs' state and table layout.  A checkpoint can only
# be resumed by a query whose stateful operators match it, so this is raised
# whenever a job's stateful plan or a stored table's partitioning changes; older
# checkpoints are left alone.
STATE_VERSION = "state-v3"


def job_folder(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """Folder for a job's checkpoint or output, keyed by the job, its source and the state version."""
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "streams", job, key, STATE_VERSION, *parts)


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None, query_name: str) -> StreamingQuery:
    """Starts a query; ``trigger=None`` processes what is available and stops.

    The query name carries a short hash of the checkpoint folder, so the
    same job over two sources can run side by side in one session.
    """
    suffix = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:8]
    writer = writer.option("checkpointLocation", checkpoint).queryName(f"{query_name}_{suffix}")
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Waits for an available-now query to finish; errors propagate."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
