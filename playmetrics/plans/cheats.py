"""Action-stream jobs in batch: decoding, cheat windows, alerts and item use.

The streaming cheat monitor (:mod:`playmetrics.streaming.cheat_monitor`)
produces the same alerts continuously; these batch jobs replay it over a
stored topic export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.operators import cheats
from playmetrics.plans import inputs
from playmetrics.sinks.keyvalue import DirectoryStore, write_key_values
from playmetrics.sources import actions as actions_source
from playmetrics.config import source_path

# Distinct records, typed, with their reject reason.
ACTION_RECORDS_CTE = r"""
WITH records AS (
    SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM action_log
), fielded AS (
    SELECT *, string_split(value, chr(9)) AS f FROM records
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[13], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             THEN try_strptime(f[13], '%Y-%m-%d %H:%M:%S') END AS local_ts
    FROM fielded
), decoded AS (
    SELECT topic, kafka_partition, kafka_offset, arrival_ts, value,
        f[4] AS event_type, f[8] AS player, f[9] AS item, local_ts - INTERVAL 8 HOUR AS ts,
        CASE WHEN len(f) < 13 THEN 'too_few_fields' WHEN local_ts IS NULL THEN 'bad_time' END AS reason
    FROM typed
), actions AS (
    SELECT topic, kafka_partition, kafka_offset, CAST(arrival_ts AS TIMESTAMP) AS arrival_ts,
        event_type, player, item, ts
    FROM decoded WHERE reason IS NULL
), uses AS (
    SELECT * FROM actions WHERE event_type = '11' AND item = '强效太阳水'
)
"""

DECODE_ACTIONS_SQL = ACTION_RECORDS_CTE + "SELECT * FROM actions"

ACTION_REJECTS_SQL = ACTION_RECORDS_CTE + """
SELECT topic, kafka_partition, kafka_offset, value, reason FROM decoded WHERE reason IS NOT NULL
"""


def _windows_sql(time_col: str) -> str:
    """Uses per player in 30 s windows starting every 20 s since the epoch."""
    return f"""
, windowed AS (
    SELECT player, ts, make_timestamp(w * 1000000) AS window_start, make_timestamp((w + 30) * 1000000) AS window_end
    FROM (
        SELECT player, ts, epoch_us({time_col}) AS t_us,
            unnest([
                (floor(epoch_us({time_col}) / 20000000) * 20)::BIGINT,
                (floor(epoch_us({time_col}) / 20000000) * 20 - 20)::BIGINT
            ]) AS w
        FROM uses
    ) WHERE t_us >= w * 1000000 AND t_us < (w + 30) * 1000000
), usage AS (
    SELECT window_start, window_end, player, count(*) AS uses, min(ts) AS first_ts, max(ts) AS last_ts
    FROM windowed GROUP BY ALL
), scored AS (
    SELECT *, (epoch_ms(last_ts) - epoch_ms(first_ts)) / uses AS gap_ms FROM usage
)
"""


SLIDING_ITEM_USAGE_SQL = ACTION_RECORDS_CTE + _windows_sql("arrival_ts") + """
SELECT window_start, window_end, player, uses, first_ts, last_ts FROM usage
"""

USAGE_GAP_SCORE_SQL = ACTION_RECORDS_CTE + _windows_sql("arrival_ts") + """
SELECT window_start, player, uses, gap_ms FROM scored
"""

FREQUENT_ITEM_USERS_SQL = ACTION_RECORDS_CTE + _windows_sql("arrival_ts") + """
SELECT window_start, window_end, player, uses, gap_ms FROM scored WHERE uses >= 5
"""

DETECT_CHEATERS_CTE = ACTION_RECORDS_CTE + _windows_sql("arrival_ts") + """
, alerts AS (SELECT window_start, window_end, player, uses, gap_ms FROM scored WHERE uses >= 5 AND gap_ms < 10000)
"""

DETECT_CHEATERS_SQL = DETECT_CHEATERS_CTE + "SELECT * FROM alerts"

DETECT_CHEATERS_EVENT_TIME_SQL = ACTION_RECORDS_CTE + _windows_sql("ts") + """
SELECT window_start, window_end, player, uses, gap_ms FROM scored WHERE uses >= 5 AND gap_ms < 3000
"""

WRITE_ALERTS_SQL = DETECT_CHEATERS_CTE + """
SELECT player || '_' || CAST(epoch_ms(window_end) AS VARCHAR) AS key, CAST(gap_ms AS VARCHAR) AS value FROM alerts
"""

ALERTS_PER_WINDOW_SQL = DETECT_CHEATERS_CTE + """
SELECT make_timestamp((epoch_ms(window_end) // 3000) * 3000000) AS bucket_start, count(*) AS alerts
FROM alerts GROUP BY ALL
"""

REPEAT_CHEATERS_SQL = DETECT_CHEATERS_CTE + """
SELECT player, count(*) AS windows, min(window_start) AS first_window, max(window_start) AS last_window,
    min(gap_ms) AS min_gap_ms, count(DISTINCT CAST(window_start + INTERVAL 8 HOUR AS DATE)) AS days
FROM alerts GROUP BY player
"""

# Epoch milliseconds truncate the microseconds of arrival times.
LATE_ACTIONS_SQL = ACTION_RECORDS_CTE + """
SELECT topic, kafka_partition, kafka_offset, player, ts, arrival_ts,
    epoch_us(arrival_ts) // 1000 - epoch_us(ts) // 1000 AS delay_ms
FROM actions WHERE epoch_us(arrival_ts) - epoch_us(ts) > 60000000
"""

ITEM_USE_DAILY_SQL = ACTION_RECORDS_CTE + """
SELECT CAST(ts + INTERVAL 8 HOUR AS DATE) AS day, item, count(*) AS uses, count(DISTINCT player) AS players
FROM actions WHERE event_type = '11' GROUP BY ALL
"""


def decode_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed action rows, one per distinct valid record."""
    return inputs.actions(spark, data_dir)


def action_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records that cannot be decoded, with the reason."""
    return actions_source.action_rejects(inputs.action_records(spark, data_dir))


def sliding_item_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched-potion uses per player in sliding arrival-time windows."""
    return cheats.sliding_item_usage(inputs.actions(spark, data_dir))


def usage_gap_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gap of every player window of potion use."""
    return cheats.usage_gap_score(cheats.sliding_item_usage(inputs.actions(spark, data_dir)))


def frequent_item_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player windows with at least five uses, with their mean gap."""
    return cheats.frequent_item_users(cheats.sliding_item_usage(inputs.actions(spark, data_dir)))


def detect_cheaters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheat alerts: five or more uses in a window with a mean gap under 10 s."""
    return cheats.detect_cheaters(inputs.actions(spark, data_dir))


def detect_cheaters_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheat alerts replayed on event-time windows with a 3 s limit."""
    return cheats.detect_cheaters_event_time(inputs.actions(spark, data_dir))


def alert_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts as the key-value pairs the alert store receives."""
    return cheats.alert_pairs(cheats.detect_cheaters(inputs.actions(spark, data_dir)))


def write_alerts(spark: SparkSession, data_dir: str, store=None) -> DataFrame:
    """Sets every alert's key-value pair in the alert store and reads the store back.

    ``store`` is a key-value store such as
    :class:`playmetrics.sinks.keyvalue.RedisStore`; by default a
    :class:`~playmetrics.sinks.keyvalue.DirectoryStore` in the shared work
    folder.  Keys depend only on the alert, so a rerun sets the same keys; in
    the folder store it also deletes those that are no longer alerts.
    """
    pairs = cheats.alert_pairs(cheats.detect_cheaters(inputs.actions(spark, data_dir)))
    if store is None:
        store = DirectoryStore(source_path(spark, data_dir, "write_alerts", "kv"))
    if isinstance(store, DirectoryStore):
        withdrawn = store.read(spark).join(pairs, "key", "left_anti")
        pairs = pairs.unionByName(withdrawn.select("key", F.lit(None).cast("string").alias("value")))
    write_key_values(pairs, store)
    return store.read(spark) if isinstance(store, DirectoryStore) else pairs


def alerts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per 3-second window of their window end."""
    return cheats.alerts_per_window(cheats.detect_cheaters(inputs.actions(spark, data_dir)))


def repeat_cheaters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players ranked by flagged windows."""
    return cheats.repeat_cheaters(cheats.detect_cheaters(inputs.actions(spark, data_dir)))


def late_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived over a minute after their event time."""
    return cheats.late_actions(inputs.actions(spark, data_dir))


def item_use_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily uses and players per item."""
    return cheats.item_use_daily(inputs.actions(spark, data_dir))
