"""The live cheat monitor: action topic in, alerts out, resumable.

Records are read from the topic (from the earliest offset on first start) in
micro-batches of ten seconds.  Each batch stores its uses of the watched
potion by arrival day and sets undecodable records aside.  Then it counts
anew the 30-second windows that it touched, from all stored uses of those
hours, so a record counts however late it comes and the job holds no state of
its own but these tables.

The alert store is a changelog of window scores: each batch writes the windows
it touched that have enough uses, overwriting its own folder when it is
retried.  A window that no longer qualifies (a late use stretched its gap) is
written with ``alert = false`` and drops out.  :func:`read_alert_store` takes
the latest version of each (window, player).  Given a key-value client
(:mod:`playmetrics.sinks.keyvalue`), each batch also sets the new alerts' keys
and deletes withdrawn ones, one connection per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmetrics.operators.cheats import (
    MAX_GAP_MS,
    MIN_USES,
    alert_key,
    alert_value,
    filter_item_use,
    frequent_item_users,
    sliding_item_usage,
)
from playmetrics.plans.cheats import DETECT_CHEATERS_CTE
from playmetrics.sinks.batches import append_batch, read_batches
from playmetrics.sinks.keyvalue import DirectoryStore, write_key_values
from playmetrics.sources.actions import ACTION_COLUMNS, REJECT_COLUMNS, parse_action_records, read_action_stream
from playmetrics.streaming.common import file_options, job_folder, run_until_caught_up, start, table_glob

USES_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, arrival_ts timestamp, event_type string, "
    "player string, item string, ts timestamp, hour bigint, day date, batch_id bigint"
)
STORE_COLUMNS = ["window_start", "window_end", "player", "uses", "gap_ms", "alert", "key", "value"]
STORE_SCHEMA = (
    "window_start timestamp, window_end timestamp, player string, uses bigint, gap_ms double, "
    "alert boolean, key string, value string, batch_id bigint"
)

# After all records the store holds exactly the batch alerts, with their keys.
CHEAT_MONITOR_SQL = DETECT_CHEATERS_CTE + """
SELECT window_start, window_end, player, uses, gap_ms,
    player || '_' || CAST(epoch_ms(window_end) AS VARCHAR) AS key, CAST(gap_ms AS VARCHAR) AS value
FROM alerts
"""


def _hour(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / 3600)


def touched_windows(spark: SparkSession, uses: DataFrame, uses_path: str) -> DataFrame:
    """Counts anew every window in which ``uses`` fall, from all stored uses.

    Only the arrival days that these windows overlap are read, and only their
    touched hours are counted.
    """
    windows = sliding_item_usage(uses).select("window_start", "window_end", "player")
    hours = windows.select(F.explode(F.sequence(_hour("window_start"), _hour("window_end"))).alias("hour")).distinct()
    days = [row["day"] for row in hours.select(F.to_date(F.timestamp_seconds(F.col("hour") * 3600)).alias("day")).distinct().collect()]
    stored = read_batches(spark, uses_path, USES_SCHEMA).where(F.col("day").isin(days)).join(hours, "hour", "left_semi")
    usage = sliding_item_usage(stored.select(*ACTION_COLUMNS).distinct())
    return usage.join(windows.select("window_start", "player"), ["window_start", "player"], "left_semi")


def _batch_writer(store_path: str, min_uses: int, max_gap_ms: float, kv_store=None):
    def write_batch(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        parsed = parse_action_records(records)
        rejects = parsed.where("reason is not null").select(*REJECT_COLUMNS, F.to_date("arrival_ts").alias("arrival_day"))
        append_batch(rejects, f"{store_path}/rejects", "arrival_day", batch_id)
        uses = filter_item_use(parsed.where("reason is null")).select(*ACTION_COLUMNS, _hour("arrival_ts").alias("hour"), F.to_date("arrival_ts").alias("day")).persist()
        if not uses.isEmpty():
            append_batch(uses, f"{store_path}/uses", "day", batch_id)
            rows = frequent_item_users(touched_windows(spark, uses, f"{store_path}/uses"), min_uses).select(
                "*", (F.col("gap_ms") < max_gap_ms).alias("alert"), alert_key().alias("key"), alert_value().alias("value")
            )
            append_batch(rows.select(*STORE_COLUMNS), f"{store_path}/windows", None, batch_id)
            if kv_store is not None:
                stored = read_batches(spark, f"{store_path}/windows", STORE_SCHEMA).where(F.col("batch_id") == batch_id)
                write_key_values(stored.select("key", F.when(F.col("alert"), F.col("value")).alias("value")), kv_store)
        uses.unpersist()

    return write_batch


def run_cheat_monitor(
    records: DataFrame,
    store_path: str,
    checkpoint: str,
    trigger: str | None = "10 seconds",
    kv_store=None,
    min_uses: int = MIN_USES,
    max_gap_ms: float = MAX_GAP_MS,
) -> StreamingQuery:
    """Starts the monitor on a stream of action records.

    ``trigger=None`` processes what is available and stops (a replay).
    """
    writer = records.writeStream.foreachBatch(_batch_writer(store_path, min_uses, max_gap_ms, kv_store))
    return start(writer, checkpoint, trigger, "cheat_monitor")


def read_alert_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Current alerts: the latest version of each (window, player) still flagged."""
    versions = read_batches(spark, f"{store_path}/windows", STORE_SCHEMA)
    carried = [c for c in STORE_COLUMNS if c not in ("window_start", "player")]
    latest = versions.groupBy("window_start", "player").agg(F.max_by(F.struct(*carried), "batch_id").alias("v"))
    return latest.where(F.col("v.alert")).select(
        "window_start", "v.window_end", "player", "v.uses", "v.gap_ms", "v.key", "v.value"
    )


def cheat_monitor(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replays the folder's action topic export through the monitor and returns the alert store.

    Alongside the alert changelog, each batch sets or deletes the alerts' keys
    in a key-value store.  Progress lives in a checkpoint, so running it again
    resumes and adds no alert twice.
    """
    source = table_glob(data_dir, "action_log")
    store = job_folder(spark, "cheat_monitor", source, "store")
    kv_store = DirectoryStore(job_folder(spark, "cheat_monitor", source, "kv"))
    records = read_action_stream(spark, "parquet", file_options(max_files_per_trigger), source)
    checkpoint = job_folder(spark, "cheat_monitor", source, "checkpoint")
    run_until_caught_up(run_cheat_monitor(records, store, checkpoint, trigger=None, kv_store=kv_store))
    return read_alert_store(spark, store)
