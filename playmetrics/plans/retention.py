"""Retention jobs: day-1 and day-7 rates, their legacy-report variants, the full curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import retention
from playmetrics.plans import inputs
from playmetrics.plans.logs import GAME_EVENTS_CTE

RETENTION_BASE_CTE = GAME_EVENTS_CTE + """
, regs AS (SELECT log_file, line_no, day, player FROM events WHERE event_type = '1')
, logins AS (SELECT DISTINCT day, player FROM events WHERE event_type = '2')
, last_day AS (SELECT max(day) AS last_day FROM events)
"""


def _retention_sql(first: int, last: int, rate: str, nullable: bool) -> str:
    cond = f"WHEN r.day + {last} > (SELECT last_day FROM last_day) THEN NULL" if nullable else ""
    return RETENTION_BASE_CTE + f"""
, flagged AS (
    SELECT r.day, EXISTS (
        SELECT 1 FROM logins l WHERE l.player = r.player AND l.day BETWEEN r.day + {first} AND r.day + {last}
    ) AS hit
    FROM regs r
), counts AS (
    SELECT day, count(*) AS cohort, count(*) FILTER (WHERE hit) AS retained FROM flagged GROUP BY day
)
SELECT day, cohort, retained,
    CASE {cond} WHEN true THEN {rate} END AS rate
FROM counts r
"""


DAY1_RETENTION_SQL = _retention_sql(1, 1, "retained / cohort", True)
DAY1_RETENTION_COMPAT_SQL = _retention_sql(0, 0, "retained / cohort", False)
DAY7_RETENTION_SQL = _retention_sql(7, 7, "retained / cohort", True)
DAY7_RETENTION_COMPAT_SQL = _retention_sql(0, 6, "CAST(retained // cohort AS DOUBLE)", False)

RETURNING_REGISTRATIONS_SQL = RETENTION_BASE_CTE + """
SELECT r.log_file, r.line_no, r.day, r.player FROM regs r
WHERE EXISTS (SELECT 1 FROM logins l WHERE l.player = r.player AND l.day = r.day + 1)
"""

RETENTION_MATRIX_SQL = RETENTION_BASE_CTE + """
, cohorts AS (SELECT day, count(*) AS cohort FROM regs GROUP BY day)
, grid AS (
    SELECT c.day, n, c.cohort FROM cohorts c, range(1, 31) t(n)
    WHERE c.day + CAST(n AS INTEGER) <= (SELECT last_day FROM last_day)
)
SELECT g.day, CAST(g.n AS INTEGER) AS n, g.cohort, coalesce(h.retained, 0) AS retained,
    coalesce(h.retained, 0) / g.cohort AS rate
FROM grid g LEFT JOIN (
    SELECT r.day, l.day - r.day AS n, count(*) AS retained
    FROM regs r JOIN logins l ON l.player = r.player AND l.day - r.day BETWEEN 1 AND 30
    GROUP BY ALL
) h ON h.day = g.day AND h.n = g.n
"""


def day1_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's registrations whose player logs in the next day."""
    return retention.day1_retention(inputs.events(spark, data_dir))


def day1_retention_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-1 figure as the legacy report computes it: logins on the registration day."""
    return retention.day1_retention_compat(inputs.events(spark, data_dir))


def day7_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's registrations whose player logs in exactly a week later."""
    return retention.day7_retention(inputs.events(spark, data_dir))


def day7_retention_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-7 figure as the legacy report computes it: days D..D+6, integer division."""
    return retention.day7_retention_compat(inputs.events(spark, data_dir))


def returning_registrations(spark: SparkSession, data_dir: str, first: int = 1, last: int = 1) -> DataFrame:
    """Registrations whose player logs in again ``first..last`` days later."""
    return retention.returning_registrations(inputs.events(spark, data_dir), first, last)


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention for offsets 1 to 30 days."""
    return retention.retention_matrix(inputs.events(spark, data_dir))
