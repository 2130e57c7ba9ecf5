"""Continuous ingestion of game log files into the typed event table.

New log files are picked up as they appear (the file source remembers which
files it has read).  Each micro-batch parses its lines once and stores events
by day and rejected lines in a table of their own; a batch that is retried
after a failure replaces what it wrote.  A file written days late lands in its
events' own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmetrics.sinks.batches import append_batch, read_batches
from playmetrics.sources.game_log import EVENT_COLUMNS, REJECT_COLUMNS, game_events, game_log_rejects, parse_game_log
from playmetrics.sources.tables import GAME_LOG_SCHEMA
from playmetrics.plans.logs import READ_GAME_LOG_SQL
from playmetrics.streaming.common import job_folder, read_table_stream, run_until_caught_up, start, table_glob

EVENTS_SCHEMA = (
    "log_file string, line_no bigint, event_type string, ts timestamp, ip string, player string, "
    "detail string, gender string, level int, day date, batch_id bigint"
)
REJECTS_SCHEMA = "log_file string, line_no bigint, line string, reason string, batch_id bigint"

# After all input is ingested the event table equals the parsed log.
INGEST_GAME_LOG_INCREMENTAL_SQL = READ_GAME_LOG_SQL


def start_game_log_ingest(
    lines: DataFrame, events_path: str, rejects_path: str, checkpoint: str, trigger: str | None = "1 minute"
) -> StreamingQuery:
    """Starts the ingestion of a stream of raw lines; ``trigger=None`` processes what is available and stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_game_log(batch)
        append_batch(game_events(parsed), events_path, "day", batch_id)
        append_batch(game_log_rejects(parsed), rejects_path, None, batch_id)

    return start(lines.writeStream.foreachBatch(write_batch), checkpoint, trigger, "game_log")


def read_ingested_events(spark: SparkSession, events_path: str) -> DataFrame:
    """The ingested event table."""
    return read_batches(spark, events_path, EVENTS_SCHEMA).select(*EVENT_COLUMNS)


def read_ingested_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """The ingested rejects table."""
    return read_batches(spark, rejects_path, REJECTS_SCHEMA).select(*REJECT_COLUMNS)


def ingest_game_log_incremental(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingests the folder's game log as a stream and returns the event table.

    Running it again resumes from the checkpoint and adds nothing twice.
    """
    source = table_glob(data_dir, "game_log")
    lines = read_table_stream(spark, source, GAME_LOG_SCHEMA, max_files_per_trigger)
    events_path = job_folder(spark, "ingest_game_log", source, "events")
    rejects_path = job_folder(spark, "ingest_game_log", source, "rejects")
    run_until_caught_up(start_game_log_ingest(lines, events_path, rejects_path, job_folder(spark, "ingest_game_log", source, "checkpoint"), None))
    return read_ingested_events(spark, events_path)
