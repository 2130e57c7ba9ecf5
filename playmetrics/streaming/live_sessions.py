"""Live play sessions from the action topic, right however late a record comes.

Each micro-batch stores its decoded actions by event day.  Then it counts anew
the hours of play of the players that it touched, from all that is stored for
them, and appends these hours as a new version.  Readers take the latest version
of every hour and join the hours to sessions.  A record that comes days late so
extends a session, or joins two, at the cost of one hour's actions.

A record that is delivered again falls on the same day, as it is identical, and
is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmetrics.operators.play_sessions import GAP_SECONDS, event_hour, hourly_play, play_sessions
from playmetrics.plans.cheats import DECODE_ACTIONS_SQL
from playmetrics.sinks.batches import append_batch, read_batches
from playmetrics.sources.actions import parse_action_records, read_action_stream
from playmetrics.streaming.common import job_folder, run_until_caught_up, start, table_glob

RECORD = ["topic", "kafka_partition", "kafka_offset"]
ACTIONS_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, player string, ts timestamp, day date, batch_id bigint"
HOURS_SCHEMA = "player string, hour bigint, stretches array<struct<start_ts: timestamp, end_ts: timestamp, actions: bigint>>, batch_id bigint"

LIVE_PLAY_SESSIONS_SQL = "WITH actions AS (" + DECODE_ACTIONS_SQL + """), cut AS (
    SELECT player, ts, ts - lag(ts) OVER (PARTITION BY player ORDER BY ts) < INTERVAL 30 MINUTE AS goes_on FROM actions
), numbered AS (
    SELECT player, ts, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY player ORDER BY ts) AS number FROM cut
)
SELECT player, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS actions FROM numbered GROUP BY player, number
"""


def start_live_sessions(
    records: DataFrame, table_path: str, checkpoint: str, trigger: str | None = "10 seconds", gap_seconds: int = GAP_SECONDS
) -> StreamingQuery:
    """Starts the job on a stream of action records; ``trigger=None`` processes what is available and stops."""
    actions_path, hours_path = f"{table_path}/actions", f"{table_path}/hours"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = parse_action_records(batch).where("reason is null").select(*RECORD, "player", "ts", F.to_date("ts").alias("day"))
        append_batch(decoded, actions_path, "day", batch_id)
        stored = read_batches(batch.sparkSession, actions_path, ACTIONS_SCHEMA)
        mine = stored.where(F.col("batch_id") == batch_id)
        days = [row["day"] for row in mine.select("day").distinct().collect()]
        touched = mine.select("player", event_hour().alias("hour")).distinct()
        concerned = stored.where(F.col("day").isin(days)).withColumn("hour", event_hour()).join(touched, ["player", "hour"], "left_semi")
        append_batch(hourly_play(concerned.select(*RECORD, "player", "ts").distinct(), gap_seconds), hours_path, None, batch_id)

    return start(records.writeStream.foreachBatch(write_batch), checkpoint, trigger, "live_sessions")


def read_live_sessions(spark: SparkSession, table_path: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The sessions as of the last finished batch: ``player, start_ts, end_ts, actions``."""
    versions = read_batches(spark, f"{table_path}/hours", HOURS_SCHEMA)
    latest = versions.groupBy("player", "hour").agg(F.max_by("stretches", "batch_id").alias("stretches"))
    return play_sessions(latest, gap_seconds)


def live_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the folder's action topic export and returns every player's sessions.

    Running it again resumes from the checkpoint and adds nothing twice.
    """
    source = table_glob(data_dir, "action_log")
    table = job_folder(spark, "live_sessions", source, "table")
    records = read_action_stream(spark, "parquet", {}, source)
    run_until_caught_up(start_live_sessions(records, table, job_folder(spark, "live_sessions", source, "checkpoint"), None))
    return read_live_sessions(spark, table)
