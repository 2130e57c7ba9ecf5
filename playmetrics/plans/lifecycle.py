"""Jobs on how players start and stop: the onboarding funnel and churn risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import lifecycle
from playmetrics.plans import inputs
from playmetrics.plans.logs import GAME_EVENTS_CTE

AS_OF = dt.date(2016, 2, 29)


def _step_sql(step: int, code: str) -> str:
    return f"""
), s{step} AS (
    SELECT e.player, any_value(s.start) AS start, min(e.mark) AS mark FROM marks e JOIN s{step - 1} s USING (player)
    WHERE e.event_type = '{code}' AND e.mark > s.mark AND e.mark.ts < s.start + INTERVAL 168 HOUR GROUP BY e.player"""


ONBOARDING_FUNNEL_SQL = GAME_EVENTS_CTE + """
, marks AS (
    SELECT player, event_type, {'ts': ts, 'log_file': log_file, 'line_no': line_no} AS mark FROM events WHERE event_type IN ('1', '9', '4', '12')
), s1 AS (
    SELECT player, min(mark).ts AS start, min(mark) AS mark FROM marks WHERE event_type = '1' GROUP BY player""" + "".join(
    _step_sql(step, code) for step, code in ((2, "9"), (3, "4"), (4, "12"))
) + """
), reached AS (
    SELECT 1 AS step, start FROM s1 UNION ALL SELECT 2, start FROM s2 UNION ALL SELECT 3, start FROM s3 UNION ALL SELECT 4, start FROM s4
), counts AS (SELECT CAST(start + INTERVAL 8 HOUR AS DATE) AS day, step, count(*) AS players FROM reached GROUP BY ALL
), grid AS (
    SELECT day, players AS started, CAST(s.step AS INTEGER) AS step, ['1', '9', '4', '12'][s.step] AS event_type
    FROM counts, generate_series(1, 4) s(step) WHERE counts.step = 1
)
SELECT day, step, event_type, coalesce(players, 0) AS players, coalesce(players, 0) / started AS share,
    day + 7 <= (SELECT max(day) FROM events) AS complete
FROM grid LEFT JOIN counts USING (day, step)
"""

# Only whether players stayed away; the risk is an estimate.
CHURNED_PLAYERS_SQL = GAME_EVENTS_CTE + """
, active AS (SELECT DISTINCT player, day FROM events WHERE event_type IN ('1', '2'))
SELECT player, CASE WHEN DATE '2016-03-06' <= (SELECT max(day) FROM events)
    THEN count(*) FILTER (day BETWEEN DATE '2016-02-29' AND DATE '2016-03-06') = 0 END AS churned
FROM active GROUP BY player HAVING count(*) FILTER (day BETWEEN DATE '2016-02-15' AND DATE '2016-02-28') > 0
"""


def onboarding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's new players reach a quest, a level-up and a purchase in their first week."""
    return lifecycle.onboarding_funnel(inputs.events(spark, data_dir))


def churn_risk(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The probability that each recently active player stays away for the week from ``as_of``."""
    return lifecycle.churn_risk(inputs.events(spark, data_dir), as_of)
