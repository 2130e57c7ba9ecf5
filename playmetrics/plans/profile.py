"""Player breakdown jobs: gender, levels, level bands and player profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import profile
from playmetrics.plans import inputs
from playmetrics.plans.geo import LOCATED_CTES
from playmetrics.plans.logs import GAME_EVENTS_CTE
from playmetrics.plans.playtime import PLAYER_SESSIONS_CTE

GENDER_DISTRIBUTION_SQL = GAME_EVENTS_CTE + """
SELECT 'male' AS gender, count(*) FILTER (WHERE gender = '男') AS players FROM events WHERE event_type = '1'
UNION ALL
SELECT 'female', count(*) FILTER (WHERE gender IS DISTINCT FROM '男') FROM events WHERE event_type = '1'
"""

LATEST_PLAYER_LEVEL_SQL = GAME_EVENTS_CTE + """
SELECT player, arg_max(level, (ts, log_file, line_no)) AS level FROM events
WHERE event_type NOT IN ('6', '8') AND level IS NOT NULL GROUP BY player
"""

LATEST_PLAYER_LEVEL_COMPAT_SQL = GAME_EVENTS_CTE + """
SELECT player, arg_max(level, (log_file, line_no)) AS level FROM events
WHERE event_type NOT IN ('6', '8') AND level IS NOT NULL GROUP BY player
"""

LEVEL_DISTRIBUTION_CTE = GAME_EVENTS_CTE + """
, levels AS (
    SELECT player, arg_max(level, (ts, log_file, line_no)) AS level FROM events
    WHERE event_type NOT IN ('6', '8') AND level IS NOT NULL GROUP BY player
), bands(band, lo, hi) AS (
    VALUES ('1-10', -2147483648, 9), ('10-20', 10, 19), ('20-30', 20, 29), ('30-40', 30, 39), ('40-50', 40, 2147483647)
), level_bands AS (
    SELECT b.band, count(l.player) AS players
    FROM bands b LEFT JOIN levels l ON l.level BETWEEN b.lo AND b.hi GROUP BY b.band
)
"""

LEVEL_DISTRIBUTION_SQL = LEVEL_DISTRIBUTION_CTE + "SELECT band, players FROM level_bands"



def _player_profile_sql() -> str:
    sessions_ctes = PLAYER_SESSIONS_CTE[PLAYER_SESSIONS_CTE.index(", daily AS ("):]
    return "WITH RECURSIVE " + LOCATED_CTES + sessions_ctes + """
, orders AS (SELECT DISTINCT ON (order_id) * FROM purchases)
, spend AS (SELECT player, sum(amount) AS spend FROM orders WHERE amount IS NOT NULL GROUP BY player)
, levels AS (
    SELECT player, arg_max(level, (ts, log_file, line_no)) AS level FROM events
    WHERE event_type NOT IN ('6', '8') AND level IS NOT NULL GROUP BY player
), total_play AS (SELECT player, sum(play_ms) AS play_ms FROM play GROUP BY player)
, firsts AS (
    SELECT player, min(ts) AS first_reg, count(*) AS registrations,
        arg_min(province, (ts, log_file, line_no)) AS province,
        arg_min(gender, (ts, log_file, line_no)) AS gender
    FROM located WHERE event_type = '1' GROUP BY player
)
SELECT f.player, f.first_reg, f.registrations, f.province, f.gender, l.level,
    CAST(coalesce(t.play_ms, 0) AS BIGINT) AS play_ms, CAST(coalesce(s.spend, 0) AS DECIMAL(28, 2)) AS spend
FROM firsts f LEFT JOIN levels l USING (player) LEFT JOIN total_play t USING (player)
LEFT JOIN spend s USING (player)
"""


PLAYER_PROFILE_SQL = _player_profile_sql()


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations marked male, and all others."""
    return profile.gender_distribution(inputs.events(spark, data_dir))


def latest_player_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's latest level."""
    return profile.latest_player_level(inputs.events(spark, data_dir))


def latest_player_level_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's last level in file order."""
    return profile.latest_player_level_compat(inputs.events(spark, data_dir))


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per level band."""
    return profile.level_distribution(profile.latest_player_level(inputs.events(spark, data_dir)))


def player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registered player with location, level, play time and spend."""
    return profile.player_profile(
        inputs.events(spark, data_dir), inputs.ip_ranges(spark, data_dir), inputs.orders(spark, data_dir)
    )
