"""Continuous decoding of the action topic into typed rows and rejects.

The topic is read from the earliest offset.  Each micro-batch decodes its
records and stores them by arrival day: valid ones in the actions table,
invalid ones with their reason in the rejects table.  A topic may deliver a
record again at any time; copies are identical and arrive, by their time
stamp, on the same day, so readers count them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmetrics.plans.cheats import ACTION_REJECTS_SQL, DECODE_ACTIONS_SQL
from playmetrics.sinks.batches import append_batch, read_batches
from playmetrics.sources.actions import ACTION_COLUMNS, REJECT_COLUMNS, parse_action_records, read_action_stream
from playmetrics.streaming.common import file_options, job_folder, run_until_caught_up, start, table_glob

ACTIONS_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, arrival_ts timestamp, event_type string, "
    "player string, item string, ts timestamp, arrival_day date, batch_id bigint"
)
REJECTS_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, value string, reason string, arrival_day date, batch_id bigint"
)

# After all records: the decoded table and rejects equal the batch decoding.
DECODE_ACTIONS_STREAM_SQL = DECODE_ACTIONS_SQL
ACTION_REJECTS_STREAM_SQL = ACTION_REJECTS_SQL


def store_decoded(parsed: DataFrame, actions_path: str, rejects_path: str, batch_id: int) -> None:
    """Stores one batch of :func:`~playmetrics.sources.actions.parse_action_records`."""
    dated = parsed.withColumn("arrival_day", F.to_date("arrival_ts"))
    append_batch(dated.where("reason is null").select(*ACTION_COLUMNS, "arrival_day"), actions_path, "arrival_day", batch_id)
    append_batch(dated.where("reason is not null").select(*REJECT_COLUMNS, "arrival_day"), rejects_path, "arrival_day", batch_id)


def run_action_decoder(
    records: DataFrame, actions_path: str, rejects_path: str, checkpoint: str, trigger: str | None = "10 seconds"
) -> StreamingQuery:
    """Starts decoding a stream of records; ``trigger=None`` processes what is available and stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store_decoded(parse_action_records(batch), actions_path, rejects_path, batch_id)

    return start(records.writeStream.foreachBatch(write_batch), checkpoint, trigger, "actions")


def read_stored_actions(spark: SparkSession, actions_path: str) -> DataFrame:
    """Decoded records, each delivered record once."""
    return read_batches(spark, actions_path, ACTIONS_SCHEMA).select(*ACTION_COLUMNS).distinct()


def read_stored_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Records that couldn't be decoded, each delivered record once."""
    return read_batches(spark, rejects_path, REJECTS_SCHEMA).select(*REJECT_COLUMNS).distinct()


def _replay(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> tuple[str, str]:
    source = table_glob(data_dir, "action_log")
    records = read_action_stream(spark, "parquet", file_options(max_files_per_trigger), source)
    actions, rejects, checkpoint = (job_folder(spark, "decode_actions", source, part) for part in ("actions", "rejects", "checkpoint"))
    run_until_caught_up(run_action_decoder(records, actions, rejects, checkpoint, None))
    return actions, rejects


def decode_actions_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replays the folder's topic export through the decoder; returns the actions table."""
    return read_stored_actions(spark, _replay(spark, data_dir, max_files_per_trigger)[0])


def action_rejects_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replays the folder's topic export through the decoder; returns the rejects table."""
    return read_stored_rejects(spark, _replay(spark, data_dir, max_files_per_trigger)[1])
