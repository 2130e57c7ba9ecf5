"""Jobs on growth: weekly changes, cohort value and restated daily figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import growth
from playmetrics.plans import inputs
from playmetrics.plans.logs import GAME_EVENTS_CTE

WEEKLY_GROWTH_ACCOUNTING_SQL = GAME_EVENTS_CTE + """
, active AS (SELECT DISTINCT day, player FROM events WHERE event_type IN ('1', '2'))
, cal AS (
    SELECT CAST(d AS DATE) AS day
    FROM (SELECT min(day) AS lo, max(day) AS hi FROM events) b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
), seen AS (
    SELECT c.day, a.player, bool_or(a.day >= c.day - 6) AS this, bool_or(a.day BETWEEN c.day - 13 AND c.day - 7) AS last,
        bool_or(a.day < c.day - 6) AS before
    FROM cal c JOIN active a ON a.day <= c.day GROUP BY ALL
)
SELECT c.day, count(*) FILTER (this AND NOT before) AS new_players, count(*) FILTER (this AND last) AS retained,
    count(*) FILTER (this AND NOT last AND before) AS resurrected, count(*) FILTER (last AND NOT this) AS churned
FROM cal c LEFT JOIN seen s USING (day) GROUP BY c.day
"""

COHORT_LTV_SQL = GAME_EVENTS_CTE + """
, cohorts AS (SELECT player, min(day) AS day FROM events WHERE event_type = '1' GROUP BY player)
, orders AS (
    SELECT DISTINCT order_id, player, amount, CAST(ts + INTERVAL 8 HOUR AS DATE) AS paid_on
    FROM purchases WHERE amount IS NOT NULL
), grid AS (
    SELECT day, CAST(n AS INTEGER) AS n, count(*) AS players FROM cohorts, range(0, 31) r(n)
    WHERE day + CAST(n AS INTEGER) <= (SELECT max(day) FROM events) GROUP BY ALL
), paid AS (
    SELECT g.day, g.n, count(DISTINCT o.player) AS payers, sum(o.amount) AS revenue
    FROM grid g JOIN cohorts c USING (day) JOIN orders o ON o.player = c.player AND o.paid_on BETWEEN g.day AND g.day + g.n
    GROUP BY ALL
)
SELECT day, n, players, coalesce(payers, 0) AS payers, CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)) AS revenue,
    CAST(coalesce(revenue, 0) AS DOUBLE) / players AS ltv
FROM grid LEFT JOIN paid USING (day, n)
"""

KPI_RESTATEMENTS_SQL = GAME_EVENTS_CTE + r"""
, dated AS (
    SELECT *, CAST(try_strptime(nullif(regexp_extract(log_file, '([0-9]{8})\.log$', 1), ''), '%Y%m%d') AS DATE) AS file_date
    FROM events
)
SELECT day, count(*) FILTER (event_type = '1' AND file_date <= day) AS first_dnu,
    count(*) FILTER (event_type = '1') AS final_dnu,
    count(DISTINCT player) FILTER (event_type IN ('1', '2') AND file_date <= day) AS first_dau,
    count(DISTINCT player) FILTER (event_type IN ('1', '2')) AS final_dau,
    count(*) FILTER (file_date > day) AS late_events, max(file_date) AS last_file
FROM dated GROUP BY day
"""


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, resurrected and churned players of the week up to each day."""
    return growth.weekly_growth_accounting(inputs.events(spark, data_dir))


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative payers and revenue of each registration day's players."""
    return growth.cohort_ltv(inputs.events(spark, data_dir), inputs.orders(spark, data_dir))


def kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's new and active players as first reported and after late lines."""
    return growth.kpi_restatements(inputs.events(spark, data_dir))
