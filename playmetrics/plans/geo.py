"""Geographic jobs: IP rules, event locations and counts per province."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playmetrics.config import source_path
from playmetrics.functions.events import ACTIVE_TYPES
from playmetrics.operators import geo, periods, retention
from playmetrics.operators.filters import filter_event_types
from playmetrics.plans import inputs
from playmetrics.plans.logs import GAME_EVENTS_CTES
from playmetrics.sinks.runs import store_run
from playmetrics.sources import ip_rules as rules_source

# Rules walked in rule order, keeping a rule unless it overlaps one already
# kept.  Ends with CTEs ``rules`` (every line, typed, with well_formed) and
# ``kept_rules`` (rule_no, ip_start, ip_end, province).
IP_RULES_CTES = r"""
rule_fields AS (
    SELECT rule_no, line, string_split(line, '|') AS f FROM ip_rules
), rules AS (
    SELECT rule_no, line,
        CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS s,
        CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS e,
        f[7] AS province, len(f) AS n,
        coalesce(len(f) >= 7 AND s IS NOT NULL AND e IS NOT NULL AND s <= e AND f[7] <> '', false) AS well_formed
    FROM rule_fields
), good AS (
    SELECT row_number() OVER (ORDER BY rule_no) AS k, rule_no, s, e, province FROM rules WHERE well_formed
), walk(k, kept) AS (
    SELECT 0, CAST([] AS STRUCT(r BIGINT, s BIGINT, e BIGINT)[])
    UNION ALL
    SELECT w.k + 1,
        CASE WHEN len(list_filter(w.kept, lambda x: x.s <= g.e AND g.s <= x.e)) = 0
             THEN list_append(w.kept, {'r': g.rule_no, 's': g.s, 'e': g.e}) ELSE w.kept END
    FROM walk w JOIN good g ON g.k = w.k + 1
), kept_ids AS (
    SELECT unnest(kept).r AS rule_no FROM (SELECT kept FROM walk ORDER BY k DESC LIMIT 1)
), kept_rules AS (
    SELECT g.rule_no, g.s AS ip_start, g.e AS ip_end, g.province FROM good g JOIN kept_ids USING (rule_no)
)
"""

# Events with their numeric address and province.
LOCATED_CTES = IP_RULES_CTES + ", " + GAME_EVENTS_CTES + r"""
, addressed AS (
    SELECT *, regexp_extract(ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$', ['a', 'b', 'c', 'd']) AS o
    FROM events
), numbered AS (
    SELECT * EXCLUDE (o),
        CASE WHEN o.a <> '' AND TRY_CAST(o.a AS INT) <= 255 AND TRY_CAST(o.b AS INT) <= 255
                  AND TRY_CAST(o.c AS INT) <= 255 AND TRY_CAST(o.d AS INT) <= 255
             THEN TRY_CAST(o.a AS BIGINT) * 16777216 + TRY_CAST(o.b AS BIGINT) * 65536
                  + TRY_CAST(o.c AS BIGINT) * 256 + TRY_CAST(o.d AS BIGINT) END AS ip_num
    FROM addressed
), located AS (
    SELECT n.*, coalesce(k.province, 'unknown') AS province
    FROM numbered n LEFT JOIN kept_rules k ON n.ip_num BETWEEN k.ip_start AND k.ip_end
)
"""

READ_IP_RANGES_SQL = "WITH RECURSIVE " + IP_RULES_CTES + "SELECT rule_no, ip_start, ip_end, province FROM kept_rules"

IP_RULE_CONFLICTS_SQL = "WITH RECURSIVE " + IP_RULES_CTES + """
SELECT r.rule_no, r.line,
    CASE WHEN NOT r.well_formed THEN 'malformed' ELSE 'overlap' END AS reason,
    CASE WHEN r.well_formed THEN (
        SELECT min(k.rule_no) FROM kept_rules k WHERE k.ip_start <= r.e AND r.s <= k.ip_end
    ) END AS conflicts_with
FROM rules r WHERE r.rule_no NOT IN (SELECT rule_no FROM kept_rules)
"""

LOCATE_EVENTS_SQL = "WITH RECURSIVE " + LOCATED_CTES + """
SELECT log_file, line_no, player, ip, ip_num, province FROM located
"""

PROVINCE_DISTRIBUTION_SQL = "WITH RECURSIVE " + LOCATED_CTES + """
SELECT province, count(*) AS players FROM located WHERE event_type = '1' GROUP BY province
"""

DNU_BY_PROVINCE_SQL = "WITH RECURSIVE " + LOCATED_CTES + """
SELECT day, province, count(*) AS dnu FROM located WHERE event_type = '1' GROUP BY day, province
"""

DAU_BY_PROVINCE_SQL = "WITH RECURSIVE " + LOCATED_CTES + """
SELECT day, province, count(DISTINCT player) AS dau FROM located
WHERE event_type IN ('1', '2') GROUP BY day, province
"""


RETENTION_BY_PROVINCE_SQL = "WITH RECURSIVE " + LOCATED_CTES + """
, logins AS (SELECT DISTINCT day, player FROM events WHERE event_type = '2')
, last_day AS (SELECT max(day) AS last_day FROM events)
, flagged AS (
    SELECT r.day, r.province,
        EXISTS (SELECT 1 FROM logins l WHERE l.player = r.player AND l.day = r.day + 1) AS h1,
        EXISTS (SELECT 1 FROM logins l WHERE l.player = r.player AND l.day = r.day + 7) AS h7
    FROM located r WHERE r.event_type = '1'
), counts AS (
    SELECT day, province, count(*) AS cohort, count(*) FILTER (WHERE h1) AS d1_retained,
        count(*) FILTER (WHERE h7) AS d7_retained
    FROM flagged GROUP BY day, province
)
SELECT day, province, cohort, d1_retained, d7_retained,
    CASE WHEN day + 1 <= (SELECT last_day FROM last_day) THEN d1_retained / cohort END AS d1_rate,
    CASE WHEN day + 7 <= (SELECT last_day FROM last_day) THEN d7_retained / cohort END AS d7_rate
FROM counts
"""

# Exact counts, which the estimates come close to.
PERIOD_ACTIVE_PLAYERS_SQL = "WITH RECURSIVE " + LOCATED_CTES + """
, active AS (SELECT DISTINCT day, province, player FROM located WHERE event_type IN ('1', '2')
), asked AS (
    SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS first_day, last_day(day) AS last_day FROM active
    UNION SELECT DISTINCT CAST(date_trunc('week', day) AS DATE), CAST(date_trunc('week', day) AS DATE) + 6 FROM active
)
SELECT first_day, last_day, province, CAST(count(DISTINCT player) AS DOUBLE) AS players_est
FROM asked JOIN active ON day BETWEEN first_day AND last_day
GROUP BY GROUPING SETS ((first_day, last_day, province), (first_day, last_day))
"""


def read_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept IP rules: well formed and not overlapping an earlier kept rule."""
    return inputs.ip_ranges(spark, data_dir)


def ip_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP rules that are dropped, with the reason and the kept rule they clash with."""
    return rules_source.ip_rule_conflicts(inputs.ip_rule_lines(spark, data_dir))


def locate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its numeric address and province."""
    return geo.locate_events(inputs.events(spark, data_dir), inputs.ip_ranges(spark, data_dir))


def province_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per province over the whole log."""
    return geo.province_distribution(inputs.events(spark, data_dir), inputs.ip_ranges(spark, data_dir))


def dnu_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per day and province."""
    return geo.dnu_by_province(inputs.events(spark, data_dir), inputs.ip_ranges(spark, data_dir))


def dau_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active players per day and province."""
    return geo.dau_by_province(inputs.events(spark, data_dir), inputs.ip_ranges(spark, data_dir))


def impute_unmatched_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per province, unmatched addresses given a drawn rule's province."""
    return geo.impute_unmatched_ips(inputs.events(spark, data_dir), inputs.ip_ranges(spark, data_dir))


def retention_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-1 and day-7 retention per registration day and province."""
    events = inputs.events(spark, data_dir)
    located = geo.located_registrations(events, inputs.ip_ranges(spark, data_dir))
    return retention.retention_by_province(events, located)


def period_active_players(
    spark: SparkSession, data_dir: str, asked: list[tuple[dt.date, dt.date]] | None = None, output_dir: str | None = None
) -> DataFrame:
    """Estimated distinct players of any periods, per province and overall.

    Stores one small summary for each day and province, from which all periods
    are answered; by default every calendar month and week.
    """
    active = filter_event_types(inputs.events(spark, data_dir), ACTIVE_TYPES).select("day", "player", "ip")
    located = geo.join_ip_ranges(geo.encode_ip_addresses(active), inputs.ip_ranges(spark, data_dir))
    folder = f"{output_dir.rstrip('/')}/player_summaries" if output_dir else source_path(spark, data_dir, "player_summaries")
    return periods.period_active_players(store_run(periods.summarise_players(located), folder), asked)
