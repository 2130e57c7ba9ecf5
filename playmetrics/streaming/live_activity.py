"""Live daily active players while log lines stream in.

Each micro-batch stores its distinct active players by game day, then counts
anew the days that it touched from all that is stored for them and replaces
these days in the result table.  Lines that arrive days late update their own
day like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmetrics.functions.events import ACTIVE_TYPES
from playmetrics.operators.filters import filter_event_types
from playmetrics.plans.activity import DAILY_ACTIVE_USERS_SQL
from playmetrics.sinks.batches import append_batch, read_batches
from playmetrics.sinks.files import read_daily_report, write_daily_report
from playmetrics.sources.game_log import game_events, parse_game_log
from playmetrics.sources.tables import GAME_LOG_SCHEMA
from playmetrics.streaming.common import job_folder, read_table_stream, run_until_caught_up, start, table_glob

PLAYERS_SCHEMA = "player string, day date, batch_id bigint"

# After all lines: the days of the batch DAU with at least one active player.
LIVE_ACTIVE_PLAYERS_SQL = "SELECT day, dau FROM (" + DAILY_ACTIVE_USERS_SQL + ") WHERE dau > 0"


def start_live_active_players(lines: DataFrame, table_path: str, checkpoint: str, trigger: str | None = "1 minute") -> StreamingQuery:
    """Starts the live DAU table; ``trigger=None`` processes what is available and stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        players = filter_event_types(game_events(parse_game_log(batch)), ACTIVE_TYPES).select("day", "player").distinct()
        append_batch(players, f"{table_path}/players", "day", batch_id)
        stored = read_batches(batch.sparkSession, f"{table_path}/players", PLAYERS_SCHEMA)
        touched = stored.where(F.col("batch_id") == batch_id).select("day").distinct()
        counts = stored.join(touched, "day", "left_semi").groupBy("day").agg(F.count_distinct("player").alias("dau"))
        write_daily_report(counts, f"{table_path}/dau", "dau", "dau", "bigint")

    return start(lines.writeStream.foreachBatch(write_batch), checkpoint, trigger, "live_active_players")


def read_live_active_players(spark: SparkSession, table_path: str) -> DataFrame:
    """The current per-day table: ``day, dau``."""
    return read_daily_report(spark, f"{table_path}/dau", "dau", "bigint")


def live_active_players(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the folder's game log through the live DAU job; returns the table."""
    source = table_glob(data_dir, "game_log")
    lines = read_table_stream(spark, source, GAME_LOG_SCHEMA, max_files_per_trigger)
    table = job_folder(spark, "live_active_players", source, "table")
    run_until_caught_up(start_live_active_players(lines, table, job_folder(spark, "live_active_players", source, "checkpoint"), None))
    return read_live_active_players(spark, table)
