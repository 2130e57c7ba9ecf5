"""Daily activity jobs: new and active players, sessions, event mix, weekly actives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import activity
from playmetrics.plans import inputs
from playmetrics.plans.logs import GAME_EVENTS_CTE

# Per day with any event: registrations, distinct active players and
# registrations plus logins.
DAILY_ACTIVITY_CTE = GAME_EVENTS_CTE + """
, daily AS (
    SELECT day,
        count(*) FILTER (WHERE event_type = '1') AS dnu,
        count(DISTINCT player) FILTER (WHERE event_type IN ('1', '2')) AS dau,
        count(*) FILTER (WHERE event_type IN ('1', '2')) AS sessions
    FROM events GROUP BY day
)
"""

DAILY_NEW_USERS_SQL = DAILY_ACTIVITY_CTE + "SELECT day, dnu FROM daily"

DAILY_ACTIVE_USERS_SQL = DAILY_ACTIVITY_CTE + "SELECT day, dau FROM daily"

AVERAGE_SESSIONS_SQL = DAILY_ACTIVITY_CTE + """
SELECT day, sessions, dau,
    CASE WHEN dau > 0 THEN ((200 * sessions + dau) // (2 * dau)) / 100.0 END AS avg_sessions
FROM daily
"""

DAILY_EVENT_MIX_SQL = GAME_EVENTS_CTE + """
SELECT day, event_type,
    CASE event_type WHEN '0' THEN 'admin_login' WHEN '1' THEN 'register' WHEN '2' THEN 'login'
        WHEN '3' THEN 'logout' WHEN '4' THEN 'level_up' WHEN '5' THEN 'reserved'
        WHEN '6' THEN 'recycle_equipment' WHEN '7' THEN 'cash_out' WHEN '8' THEN 'pk'
        WHEN '9' THEN 'growth_quest' WHEN '10' THEN 'claim_reward' WHEN '11' THEN 'divine_protection'
        WHEN '12' THEN 'purchase' END AS event_name,
    count(*) AS events, count(DISTINCT player) AS players
FROM events GROUP BY day, event_type
"""

WEEKLY_ACTIVE_USERS_SQL = DAILY_ACTIVITY_CTE + """
, cal AS (
    SELECT CAST(d AS DATE) AS day
    FROM (SELECT min(day) AS lo, max(day) AS hi FROM events) b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
), active AS (
    SELECT DISTINCT day, player FROM events WHERE event_type IN ('1', '2')
)
, weekly AS (
    SELECT c.day, count(DISTINCT a.player) AS wau
    FROM cal c LEFT JOIN active a ON a.day BETWEEN c.day - 6 AND c.day
    GROUP BY c.day
)
SELECT w.day, w.wau, coalesce(d.dau, 0) AS dau,
    CASE WHEN w.wau > 0 THEN coalesce(d.dau, 0) / w.wau END AS stickiness
FROM weekly w LEFT JOIN daily d USING (day)
"""


def daily_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """DNU: registration events per game day."""
    return activity.daily_new_users(inputs.events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU: distinct players with a registration or login per game day."""
    return activity.daily_active_users(inputs.events(spark, data_dir))


def average_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations and logins per active player per day."""
    return activity.average_sessions(inputs.events(spark, data_dir))


def daily_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and players per day and event type."""
    return activity.daily_event_mix(inputs.events(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active players over the seven days ending each day, and DAU/WAU."""
    return activity.weekly_active_users(inputs.events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based DAU estimate for very large logs."""
    return activity.approx_daily_active_users(inputs.events(spark, data_dir))
