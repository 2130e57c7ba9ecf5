"""Revenue jobs: totals, per-second revenue, daily ARPU and whales per province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import activity, profile, revenue
from playmetrics.plans import inputs
from playmetrics.plans.activity import DAILY_ACTIVITY_CTE
from playmetrics.plans.profile import PLAYER_PROFILE_SQL

ORDERS_CTE = """
WITH orders AS (SELECT DISTINCT ON (order_id) * FROM purchases)
, paid AS (SELECT * FROM orders WHERE amount IS NOT NULL)
"""

READ_PURCHASES_SQL = ORDERS_CTE + """
SELECT order_id, player, CAST(ts AS TIMESTAMP) AS ts, amount, item, channel,
    CAST(received_at AS TIMESTAMP) AS received_at FROM orders
"""

TOTAL_REVENUE_SQL = ORDERS_CTE + """
SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS revenue, count(*) AS orders FROM paid
"""

REVENUE_PER_WINDOW_SQL = ORDERS_CTE + """
SELECT make_timestamp((epoch_us(ts) // 1000000) * 1000000) AS window_start,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue, count(*) AS orders
FROM paid GROUP BY ALL
"""

DAILY_REVENUE_ARPU_SQL = DAILY_ACTIVITY_CTE + """
, orders AS (SELECT DISTINCT ON (order_id) * FROM purchases)
, per_day AS (
    SELECT CAST(CAST(ts AS TIMESTAMP) + INTERVAL 8 HOUR AS DATE) AS day,
        sum(amount) AS revenue, count(DISTINCT player) AS payers
    FROM orders WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT day, CAST(coalesce(p.revenue, 0) AS DECIMAL(28, 2)) AS revenue, coalesce(p.payers, 0) AS payers,
    coalesce(d.dau, 0) AS dau,
    CASE WHEN coalesce(d.dau, 0) > 0 THEN CAST(coalesce(p.revenue, 0) AS DOUBLE) / d.dau END AS arpu
FROM per_day p FULL JOIN (SELECT day, dau FROM daily) d USING (day)
"""


def _whales_sql() -> str:
    profile_select = PLAYER_PROFILE_SQL[PLAYER_PROFILE_SQL.rindex("SELECT f.player"):]
    ctes = PLAYER_PROFILE_SQL[: PLAYER_PROFILE_SQL.rindex("SELECT f.player")]
    return ctes + ", profiles AS (" + profile_select + """)
, provinces AS (SELECT DISTINCT province FROM kept_rules UNION SELECT 'unknown')
SELECT p.province, count(f.player) AS players, count(f.player) FILTER (WHERE f.spend >= 1000) AS whales
FROM provinces p LEFT JOIN profiles f USING (province) GROUP BY p.province
"""


WHALES_BY_PROVINCE_SQL = _whales_sql()



def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment records, one row per order id."""
    return inputs.orders(spark, data_dir)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount paid and number of paid orders."""
    return revenue.total_revenue(inputs.orders(spark, data_dir))


def revenue_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per one-second window of payment time."""
    return revenue.revenue_per_window(inputs.orders(spark, data_dir))


def daily_revenue_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, payers and revenue per active player."""
    dau = activity.daily_active_users(inputs.events(spark, data_dir))
    return revenue.daily_revenue_arpu(inputs.orders(spark, data_dir), dau)


def whales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered players and big spenders per province."""
    ranges = inputs.ip_ranges(spark, data_dir)
    profiles = profile.player_profile(inputs.events(spark, data_dir), ranges, inputs.orders(spark, data_dir))
    return revenue.whales_by_province(profiles, ranges)
