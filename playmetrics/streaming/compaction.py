"""Compaction of what the streaming jobs have stored.

A job that runs for months leaves a few files for every micro-batch, and reading
its result gets slower with each.  Compaction merges them, table by table.  A
merged copy counts only once it is complete, so readers and the running job see
whole results at any time, also if compaction fails midway.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.sinks.batches import batch_files, compact_batches
from playmetrics.sinks.keyvalue import DirectoryStore
from playmetrics.streaming import actions, cheat_monitor, ingest, live_activity, revenue_monitor
from playmetrics.streaming.common import job_folder, table_glob


@dataclass(frozen=True)
class BatchTable:
    """A table filled batch by batch, and the column that its folders go by."""

    path: str
    schema: str
    by: str | None = None


@dataclass(frozen=True)
class StoredResult:
    """How a job's result is read, from which batch tables, and what else the job keeps."""

    read: Callable[[], DataFrame]
    tables: list[BatchTable] = field(default_factory=list)
    others: list[BatchTable] = field(default_factory=list)


def stored_results(spark: SparkSession, data_dir: str) -> dict[str, StoredResult]:
    """What the streaming jobs over a data folder have stored, by job."""
    log, topic, payments = (table_glob(data_dir, name) for name in ("game_log", "action_log", "purchases"))
    events, log_rejects = (job_folder(spark, "ingest_game_log", log, part) for part in ("events", "rejects"))
    decoded, rejects = (job_folder(spark, "decode_actions", topic, part) for part in ("actions", "rejects"))
    alerts, pairs = (job_folder(spark, "cheat_monitor", topic, part) for part in ("store", "kv"))
    players = job_folder(spark, "live_active_players", log, "table")
    totals = job_folder(spark, "revenue_monitor", payments, "totals")
    return {
        "ingest_game_log_incremental": StoredResult(
            lambda: ingest.read_ingested_events(spark, events),
            [BatchTable(events, ingest.EVENTS_SCHEMA, "day")],
            [BatchTable(log_rejects, ingest.REJECTS_SCHEMA)],
        ),
        "decode_actions": StoredResult(
            lambda: actions.read_stored_actions(spark, decoded), [BatchTable(decoded, actions.ACTIONS_SCHEMA, "arrival_day")]
        ),
        "action_rejects": StoredResult(
            lambda: actions.read_stored_rejects(spark, rejects), [BatchTable(rejects, actions.REJECTS_SCHEMA, "arrival_day")]
        ),
        "cheat_monitor": StoredResult(
            lambda: cheat_monitor.read_alert_store(spark, alerts),
            [BatchTable(f"{alerts}/windows", cheat_monitor.STORE_SCHEMA)],
            [
                BatchTable(f"{alerts}/uses", cheat_monitor.USES_SCHEMA, "day"),
                BatchTable(f"{alerts}/rejects", actions.REJECTS_SCHEMA, "arrival_day"),
                BatchTable(pairs, DirectoryStore.OPS_SCHEMA),
            ],
        ),
        # The daily counts are rewritten day by day and need no merging.
        "live_active_players": StoredResult(
            lambda: live_activity.read_live_active_players(spark, players), [], [BatchTable(f"{players}/players", live_activity.PLAYERS_SCHEMA, "day")]
        ),
        "revenue_monitor": StoredResult(lambda: revenue_monitor.read_running_revenue(spark, totals), [BatchTable(totals, revenue_monitor.TOTAL_SCHEMA)]),
    }


def _files(spark: SparkSession, stored: StoredResult) -> int:
    """Data files that a reader of the result opens."""
    if not stored.tables:
        return stored.read().select(F.input_file_name()).distinct().count()
    return sum(batch_files(spark, table.path).count() for table in stored.tables)


def compact_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the stored files of all streaming jobs over a data folder.

    Returns ``job, row_count, files_before, files_after`` for each job.  It may
    run beside the jobs, and repeatedly.  The newest batch stays as it is, as it
    may still be retried.
    """
    rows = []
    for job, stored in stored_results(spark, data_dir).items():
        before = _files(spark, stored)
        for table in stored.tables + stored.others:
            compact_batches(spark, table.path, table.schema, table.by)
        rows.append((job, stored.read().count(), before, _files(spark, stored)))
    return spark.createDataFrame(rows, "job string, row_count bigint, files_before bigint, files_after bigint")
