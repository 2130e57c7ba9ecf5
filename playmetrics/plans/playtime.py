"""Play-time jobs: per player-day time, sessions, daily averages, peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import playtime
from playmetrics.plans import inputs
from playmetrics.plans.activity import DAILY_ACTIVITY_CTE

# Sessions straight from the definition: a window over each player-day.
PLAYER_SESSIONS_CTE = DAILY_ACTIVITY_CTE + """
, sev AS (
    SELECT day, player, event_type, epoch_ms(ts) AS t_ms,
        epoch_ms(CAST(day AS TIMESTAMP) - INTERVAL 8 HOUR) AS d0,
        lead(epoch_ms(ts)) OVER (PARTITION BY day, player ORDER BY ts, log_file, line_no) AS next_ms,
        row_number() OVER (PARTITION BY day, player ORDER BY ts, log_file, line_no) AS rn
    FROM events WHERE event_type IN ('1', '2', '3')
), spans AS (
    SELECT day, player, t_ms AS s_ms, coalesce(next_ms, d0 + 86400000) AS e_ms, event_type AS start_kind
    FROM sev WHERE event_type IN ('1', '2')
    UNION ALL
    SELECT day, player, d0, t_ms, 'midnight' FROM sev WHERE rn = 1 AND event_type = '3'
), play AS (
    SELECT s.day, s.player, CAST(sum(e_ms - s_ms) AS BIGINT) AS play_ms FROM spans s GROUP BY s.day, s.player
), play_compat AS (
    SELECT day, player, CAST(
        sum(CASE WHEN event_type = '3' THEN epoch_ms(ts) ELSE -epoch_ms(ts) END)
        - CASE WHEN arg_min(event_type, (log_file, line_no)) = '3'
               THEN epoch_ms(CAST(day AS TIMESTAMP) - INTERVAL 8 HOUR) ELSE 0 END
        + CASE WHEN arg_max(event_type, (log_file, line_no)) <> '3'
               THEN epoch_ms(CAST(day AS TIMESTAMP) - INTERVAL 8 HOUR) + 86400000 ELSE 0 END AS BIGINT) AS play_ms
    FROM events WHERE event_type IN ('1', '2', '3') GROUP BY day, player
)
"""

PLAYER_PLAY_TIME_SQL = PLAYER_SESSIONS_CTE + "SELECT day, player, play_ms FROM play"

PLAYER_PLAY_TIME_COMPAT_SQL = PLAYER_SESSIONS_CTE + "SELECT day, player, play_ms FROM play_compat"

PLAYER_SESSIONS_SQL = PLAYER_SESSIONS_CTE + """
SELECT day, player, make_timestamp(s_ms * 1000) AS start_ts, make_timestamp(e_ms * 1000) AS end_ts,
    start_kind, e_ms - s_ms AS duration_ms
FROM spans
"""


def _average_hours_sql(play_table: str) -> str:
    return PLAYER_SESSIONS_CTE + f"""
, totals AS (SELECT day, sum(play_ms) AS total_ms FROM {play_table} WHERE play_ms <= 86400000 GROUP BY day)
SELECT d.day, coalesce(t.total_ms, 0) / 3600000.0 AS total_hours, d.dau,
    CASE WHEN d.dau > 0 THEN sign(coalesce(t.total_ms, 0)) *
        ((200 * abs(CAST(coalesce(t.total_ms, 0) AS HUGEINT)) + 3600000 * d.dau) // (2 * 3600000 * d.dau)) / 100.0
    END AS avg_hours
FROM daily d LEFT JOIN totals t USING (day)
"""


AVERAGE_PLAY_HOURS_SQL = _average_hours_sql("play")
AVERAGE_PLAY_HOURS_COMPAT_SQL = _average_hours_sql("play_compat")

PEAK_ONLINE_PLAYERS_SQL = PLAYER_SESSIONS_CTE + """
, changes AS (
    SELECT day, s_ms AS at_ms, 1 AS delta FROM spans WHERE e_ms > s_ms
    UNION ALL
    SELECT day, e_ms, -1 FROM spans WHERE e_ms > s_ms
), per_instant AS (SELECT day, at_ms, sum(delta) AS delta FROM changes GROUP BY day, at_ms)
, online AS (
    SELECT day, at_ms, sum(delta) OVER (PARTITION BY day ORDER BY at_ms) AS online FROM per_instant
)
SELECT day, CAST(max(online) AS BIGINT) AS peak, make_timestamp(arg_min(at_ms, (-online, at_ms)) * 1000) AS peak_at
FROM online GROUP BY day
"""


SESSION_LENGTH_DISTRIBUTION_SQL = PLAYER_SESSIONS_CTE + """
, positive AS (SELECT day, player, e_ms - s_ms AS d FROM spans WHERE e_ms > s_ms)
SELECT day,
    CASE WHEN d >= 240 * 60000 THEN '>=4h' WHEN d >= 120 * 60000 THEN '2-4h' WHEN d >= 60 * 60000 THEN '1-2h'
         WHEN d >= 30 * 60000 THEN '30-60m' WHEN d >= 10 * 60000 THEN '10-30m' WHEN d >= 60000 THEN '1-10m'
         ELSE '<1m' END AS band,
    count(*) AS sessions, count(DISTINCT player) AS players, sum(d) / 60000.0 AS minutes
FROM positive GROUP BY ALL
"""


def player_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online time per player and day, open sessions cut at midnight."""
    return playtime.player_play_time(inputs.events(spark, data_dir))


def player_play_time_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy report's signed play-time sum per player and day."""
    return playtime.player_play_time_compat(inputs.events(spark, data_dir))


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player-day cut into the spans that make up its play time."""
    return playtime.player_sessions(inputs.events(spark, data_dir))


def average_play_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily play hours per active player."""
    return playtime.average_play_hours(inputs.events(spark, data_dir))


def average_play_hours_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy report's average play hours, from the signed sums."""
    return playtime.average_play_hours_compat(inputs.events(spark, data_dir))


def peak_online_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most players online at once per day."""
    return playtime.peak_online_players(inputs.events(spark, data_dir))


def approx_play_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily play time."""
    return playtime.approx_play_time_quantiles(inputs.events(spark, data_dir))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per day and length band."""
    return playtime.session_length_distribution(inputs.events(spark, data_dir))
