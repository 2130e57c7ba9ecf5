"""The batch report jobs: parse once, compute, write the report tables.

Outputs go under ``output_dir``; by default under a folder for the data
source inside the session's shared checkpoint folder
(:func:`playmetrics.config.source_path`), so every executor can read and
write it, a lost executor never loses a written table, and reruns over the
same source replace only what they recompute.

* :func:`daily_kpi_report` stores the parsed log (events by day, plus
  rejects) in one pass, computes the six daily metrics from the stored
  events and writes one day-keyed table with all of them and one for each.
  Reruns replace the days they compute.
* the distribution jobs replace their snapshot table;
* :func:`publish_report_tables` saves the nine reports as catalog tables.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.config import source_path, work_path
from playmetrics.operators import activity, geo, kpi, playtime, profile, retention
from playmetrics.plans import inputs
from playmetrics.plans.activity import AVERAGE_SESSIONS_SQL, DAILY_NEW_USERS_SQL
from playmetrics.plans.geo import LOCATED_CTES, PROVINCE_DISTRIBUTION_SQL
from playmetrics.plans.playtime import AVERAGE_PLAY_HOURS_SQL, PLAYER_SESSIONS_CTE
from playmetrics.plans.profile import GENDER_DISTRIBUTION_SQL, LEVEL_DISTRIBUTION_SQL
from playmetrics.sinks import catalog, files
from playmetrics.sinks.checkpoints import settle
from playmetrics.sinks.concurrent import run_concurrently
from playmetrics.sinks.runs import current_runs, list_run, run_folder, store_run
from playmetrics.sources.game_log import store_game_log, stored_events

# The six daily report tables: metric column, table name, stored column, type.
DAILY_TABLES = [
    ("dnu", "dnu", "user_num", "int"),
    ("dau", "dau", "user_num", "int"),
    ("d1_rate", "d1rr", "rate", "double"),
    ("d7_rate", "d7rr", "rate", "double"),
    ("avg_sessions", "average_game_times", "times", "double"),
    ("avg_hours", "average_game_time", "time", "double"),
]

KPI_COLUMNS = ["day", "dnu", "dau", "d1_rate", "d7_rate", "avg_sessions", "avg_hours"]


def _daily_kpi_sql(compat: bool) -> str:
    d1 = "l.day = r.day" if compat else "l.day = r.day + 1"
    d7 = "l.day BETWEEN r.day AND r.day + 6" if compat else "l.day = r.day + 7"
    d1_rate = "k.r1 / k.cohort" if compat else "CASE WHEN c.day + 1 <= (SELECT last_day FROM last_day) THEN k.r1 / k.cohort END"
    d7_rate = (
        "CAST(k.r7 // k.cohort AS DOUBLE)"
        if compat
        else "CASE WHEN c.day + 7 <= (SELECT last_day FROM last_day) THEN k.r7 / k.cohort END"
    )
    play = "play_compat" if compat else "play"
    label = ", strftime(c.day, '%m-%d') AS label" if compat else ""
    return PLAYER_SESSIONS_CTE + f"""
, regs AS (SELECT day, player FROM events WHERE event_type = '1')
, logins AS (SELECT DISTINCT day, player FROM events WHERE event_type = '2')
, last_day AS (SELECT max(day) AS last_day FROM events)
, cal AS (
    SELECT CAST(d AS DATE) AS day
    FROM (SELECT min(day) AS lo, max(day) AS hi FROM events) b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
), flags AS (
    SELECT r.day,
        EXISTS (SELECT 1 FROM logins l WHERE l.player = r.player AND {d1}) AS h1,
        EXISTS (SELECT 1 FROM logins l WHERE l.player = r.player AND {d7}) AS h7
    FROM regs r
), cohorts AS (
    SELECT day, count(*) AS cohort, count(*) FILTER (WHERE h1) AS r1, count(*) FILTER (WHERE h7) AS r7
    FROM flags GROUP BY day
), hours AS (SELECT day, sum(play_ms) AS total_ms FROM {play} WHERE play_ms <= 86400000 GROUP BY day)
SELECT c.day, coalesce(d.dnu, 0) AS dnu, coalesce(d.dau, 0) AS dau,
    {d1_rate} AS d1_rate, {d7_rate} AS d7_rate,
    CASE WHEN d.dau > 0 THEN ((200 * d.sessions + d.dau) // (2 * d.dau)) / 100.0 END AS avg_sessions,
    CASE WHEN d.dau > 0 THEN sign(coalesce(h.total_ms, 0)) *
        ((200 * abs(CAST(coalesce(h.total_ms, 0) AS HUGEINT)) + 3600000 * d.dau) // (2 * 3600000 * d.dau)) / 100.0
    END AS avg_hours{label}
FROM cal c LEFT JOIN daily d USING (day) LEFT JOIN cohorts k USING (day) LEFT JOIN hours h USING (day)
"""


DAILY_KPI_REPORT_SQL = _daily_kpi_sql(False)
DAILY_KPI_REPORT_COMPAT_SQL = _daily_kpi_sql(True)

PROVINCE_REPORT_SQL = PROVINCE_DISTRIBUTION_SQL
GENDER_REPORT_SQL = GENDER_DISTRIBUTION_SQL
LEVEL_REPORT_SQL = LEVEL_DISTRIBUTION_SQL

PLAY_TIME_REPORT_SQL = "SELECT day, avg_hours FROM (" + AVERAGE_PLAY_HOURS_SQL + ")"
SESSION_REPORT_SQL = "SELECT day, avg_sessions FROM (" + AVERAGE_SESSIONS_SQL + ")"

WRITE_DAILY_REPORT_SQL = "SELECT day, CAST(dnu AS DOUBLE) AS value FROM (" + DAILY_NEW_USERS_SQL + ")"
WRITE_DISTRIBUTION_SQL = "SELECT province AS label, players FROM (" + PROVINCE_DISTRIBUTION_SQL + ")"

KPI_SERIES_SUMMARY_SQL = "WITH kpi AS (" + DAILY_KPI_REPORT_SQL + """)
, long AS (
    UNPIVOT (SELECT day, CAST(dnu AS DOUBLE) AS dnu, CAST(dau AS DOUBLE) AS dau, d1_rate, d7_rate,
                    avg_sessions, avg_hours FROM kpi)
    ON dnu, dau, d1_rate, d7_rate, avg_sessions, avg_hours INTO NAME metric VALUE value
)
, metrics(metric) AS (VALUES ('dnu'), ('dau'), ('d1_rate'), ('d7_rate'), ('avg_sessions'), ('avg_hours'))
SELECT m.metric, min(value) AS min, arg_min(day, (value, day)) AS min_day,
    max(value) AS max, arg_max(day, (value, -epoch(day))) AS max_day, avg(value) AS mean
FROM metrics m LEFT JOIN long l USING (metric) GROUP BY m.metric
"""

DISTRIBUTION_SHARE_SQL = "WITH dist AS (" + """
    SELECT 'province' AS distribution, province AS label, players FROM (""" + PROVINCE_DISTRIBUTION_SQL + """)
    UNION ALL SELECT 'gender', gender, players FROM (""" + GENDER_DISTRIBUTION_SQL + """)
    UNION ALL SELECT 'level', band, players FROM (""" + LEVEL_DISTRIBUTION_SQL + """)
)
SELECT distribution, label, players,
    CASE WHEN sum(players) OVER (PARTITION BY distribution) > 0
         THEN 100.0 * players / sum(players) OVER (PARTITION BY distribution) END AS pct
FROM dist
"""

# Rows per published table: one per day with an event for the daily
# counts and averages, one per day with a registration for the rates, one per
# province with a registration, and always two genders and five level bands.
PUBLISH_REPORT_TABLES_SQL = "WITH RECURSIVE " + LOCATED_CTES + """
SELECT 'dnu' AS "table", (SELECT count(DISTINCT day) FROM events) AS row_count
UNION ALL SELECT 'dau', (SELECT count(DISTINCT day) FROM events)
UNION ALL SELECT 'd1rr', (SELECT count(DISTINCT day) FROM events WHERE event_type = '1')
UNION ALL SELECT 'd7rr', (SELECT count(DISTINCT day) FROM events WHERE event_type = '1')
UNION ALL SELECT 'average_game_times', (SELECT count(DISTINCT day) FROM events)
UNION ALL SELECT 'average_game_time', (SELECT count(DISTINCT day) FROM events)
UNION ALL SELECT 'province', (SELECT count(DISTINCT province) FROM located WHERE event_type = '1')
UNION ALL SELECT 'gender', 2
UNION ALL SELECT 'rank', 5
"""

UNUSUAL_KPI_DAYS_SQL = "WITH kpi AS (" + DAILY_KPI_REPORT_SQL + """), series AS (
    SELECT day, unnest(['dnu', 'dau', 'd1_rate', 'd7_rate', 'avg_sessions', 'avg_hours']) AS metric,
        unnest([CAST(dnu AS DOUBLE), dau, d1_rate, d7_rate, avg_sessions, avg_hours]) AS value
    FROM kpi
), expected AS (
    SELECT s.*, (
        SELECT CASE WHEN count(p.value) >= 2 THEN median(p.value) END FROM series p
        WHERE p.metric = s.metric AND s.day - p.day IN (7, 14, 21, 28)
    ) AS expected
    FROM series s
), spread AS (
    SELECT e.*, (
        SELECT CASE WHEN count(abs(p.value - p.expected)) >= 7 THEN median(abs(p.value - p.expected)) END FROM expected p
        WHERE p.metric = e.metric AND p.day BETWEEN e.day - 28 AND e.day - 1
    ) AS spread
    FROM expected e
)
SELECT day, metric, value, expected, expected - 5 * spread AS low, expected + 5 * spread AS high,
    value < expected - 5 * spread - 0.000000001 OR value > expected + 5 * spread + 0.000000001 AS unusual
FROM spread
"""


def _out(spark: SparkSession, data_dir: str, output_dir: str | None, *parts: str) -> str:
    if output_dir:
        return "/".join([output_dir.rstrip("/"), *parts])
    return source_path(spark, data_dir, *parts)


def daily_kpi_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six daily metrics for every calendar day, computed without writing tables."""
    return kpi.daily_kpi(inputs.events(spark, data_dir))


def export_daily_tables(report: DataFrame, url: str, properties: dict[str, str]) -> None:
    """Replaces the six daily tables of a relational database with the days of ``report``."""
    for metric, table, column, dtype in DAILY_TABLES:
        rows = report.select(F.date_format("day", "yyyy-MM-dd").alias("day"), F.col(metric).cast(dtype).alias(column))
        files.write_jdbc(rows, url, table, "overwrite", properties, "day VARCHAR(10)")


def daily_kpi_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None
) -> DataFrame:
    """The daily batch job: parse the log, compute six metrics, write the daily tables.

    The parsed log is stored as a run of its own (events by day plus rejects).
    Several folders may share an ``output_dir``, such as one for each day with
    a few late lines of the days before.  So the metrics come from the latest
    run of every folder, for the days that this run, or the one it replaces,
    has events of, and for the week before them, whose retention may change.
    Returns these days, with the quiet ones among them.  With a ``jdbc_url``
    the tables also go to that database, with every day stored so far.
    """
    root = _out(spark, data_dir, output_dir, "game_log")
    before = current_runs(spark, root)
    path = run_folder(root)
    store_game_log(inputs.parsed_log(spark, data_dir), path)
    list_run(spark, root, data_dir.rstrip("/"), path)
    current = before | {data_dir.rstrip("/"): path}

    last_before = _days(spark, *before.values())[1]
    first, last = _days(spark, *current.values())
    touched = [day for bounds in (_days(spark, path), _days(spark, before.get(data_dir.rstrip("/")))) for day in bounds if day]
    if first is None or not touched or last_before is None:
        low, high = first, last
    else:
        low, high = min(*touched, last_before) - dt.timedelta(days=7), max(*touched, last)
    events = stored_events(spark, *current.values())
    if low:
        needed = F.col("day").between(low, high + dt.timedelta(days=7))
        events = events.where(needed | F.col("day").isin(first, last))
    report = kpi.daily_kpi(events).select(*KPI_COLUMNS)
    report = store_run(report.where(F.col("day").between(low, high)) if low else report, _out(spark, data_dir, output_dir, "daily_kpi_runs"))
    writes = [partial(_write_kpi_table, report, _out(spark, data_dir, output_dir, "daily_kpi"))] + [
        partial(files.write_daily_report, report, _out(spark, data_dir, output_dir, "daily", table), metric, column, dtype)
        for metric, table, column, dtype in DAILY_TABLES
    ]
    run_concurrently(writes)
    if jdbc_url:
        stored = spark.read.schema(report.schema).parquet(_out(spark, data_dir, output_dir, "daily_kpi"))
        export_daily_tables(stored, jdbc_url, jdbc_properties or {})
    return report


def _write_kpi_table(report: DataFrame, path: str) -> None:
    (
        report.repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def _days(spark: SparkSession, *paths: str | None) -> tuple[dt.date | None, dt.date | None]:
    """First and last day with an event in the stored logs at ``paths``."""
    if not any(paths):
        return None, None
    return tuple(stored_events(spark, *filter(None, paths)).agg(F.min("day"), F.max("day")).first())


def daily_kpi_report_compat(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The daily job with the legacy report's metric definitions, appended under ``MM-dd`` labels."""
    report = kpi.daily_kpi(inputs.events(spark, data_dir), compat=True)
    path = _out(spark, data_dir, output_dir, "daily_kpi_compat_runs", f"run-{spark.sparkContext.applicationId}-{id(report)}")
    report.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    run_concurrently(
        [
            partial(files.append_labelled_report, stored, _out(spark, data_dir, output_dir, "daily_compat", table), metric, column, dtype)
            for metric, table, column, dtype in DAILY_TABLES
        ]
    )
    return stored.select(*KPI_COLUMNS, "label")


def _snapshot(spark: SparkSession, df: DataFrame, data_dir: str, output_dir: str | None, table: str, label_col: str) -> DataFrame:
    """Replaces a snapshot table; returns its rows from a folder of this run, which a later one leaves alone."""
    counts = df.select(F.col(label_col).cast("string").alias(label_col), F.col("players").cast("long").alias("players"))
    stored = store_run(counts, _out(spark, data_dir, output_dir, "snapshot_runs", table))
    files.write_distribution(stored, _out(spark, data_dir, output_dir, "snapshots", table), label_col)
    return stored


def province_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Registrations per province, replacing the province table."""
    dist = geo.province_distribution(inputs.events(spark, data_dir), inputs.ip_ranges(spark, data_dir))
    return _snapshot(spark, dist, data_dir, output_dir, "province", "province")


def gender_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Male and female registrations, replacing the gender table."""
    dist = profile.gender_distribution(inputs.events(spark, data_dir))
    return _snapshot(spark, dist, data_dir, output_dir, "gender", "gender")


def level_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Players per level band, replacing the rank table."""
    dist = profile.level_distribution(profile.latest_player_level(inputs.events(spark, data_dir)))
    return _snapshot(spark, dist, data_dir, output_dir, "rank", "band")


def _daily_job(spark: SparkSession, computed: DataFrame, data_dir: str, output_dir: str | None, metric: str) -> DataFrame:
    """Stores one metric's days in its daily report table; returns exactly these days."""
    (table, column, dtype) = next(names for name, *names in DAILY_TABLES if name == metric)
    stored = store_run(computed.select("day", metric), _out(spark, data_dir, output_dir, "daily_runs", table))
    files.write_daily_report(stored, _out(spark, data_dir, output_dir, "daily", table), metric, column, dtype)
    return stored


def play_time_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Average play hours per day, replacing the days it computes."""
    return _daily_job(spark, playtime.average_play_hours(inputs.events(spark, data_dir)), data_dir, output_dir, "avg_hours")


def session_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Average sessions per day, replacing the days it computes."""
    return _daily_job(spark, activity.average_sessions(inputs.events(spark, data_dir)), data_dir, output_dir, "avg_sessions")


def nine_reports(events: DataFrame, ranges: DataFrame) -> dict[str, DataFrame]:
    """The nine report results keyed by their table names."""
    days = activity.daily_activity(activity.player_days(events))
    return {
        "dnu": days.select("day", "dnu"),
        "dau": days.select("day", "dau"),
        "d1rr": retention.day1_retention(events),
        "d7rr": retention.day7_retention(events),
        "average_game_times": activity.average_sessions(events),
        "average_game_time": playtime.average_play_hours(events),
        "province": geo.province_distribution(events, ranges),
        "gender": profile.gender_distribution(events),
        "rank": profile.level_distribution(profile.latest_player_level(events)),
    }


def publish_report_tables(spark: SparkSession, data_dir: str, database: str = "playmetrics_reports", location: str | None = None) -> DataFrame:
    """Saves the nine reports as catalog tables; returns ``table, row_count``.

    The log is parsed once into the stored event table, and the nine reports
    are computed from it and saved as concurrent jobs.
    """
    location = location or work_path(spark, "warehouse", f"{database}.db")
    catalog.ensure_database(spark, database, location)
    log_path = run_folder(source_path(spark, data_dir, "parsed_log"))
    store_game_log(inputs.parsed_log(spark, data_dir), log_path)
    reports = nine_reports(stored_events(spark, log_path), inputs.ip_ranges(spark, data_dir))
    return catalog.publish_report_tables(spark, reports, database, location)


def kpi_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and mean of each daily metric."""
    return kpi.kpi_series_summary(kpi.daily_kpi(inputs.events(spark, data_dir)))


def distribution_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentages of the province, gender and level distributions."""
    events = inputs.events(spark, data_dir)
    return kpi.distribution_share(
        {
            "province": (geo.province_distribution(events, inputs.ip_ranges(spark, data_dir)), "province"),
            "gender": (profile.gender_distribution(events), "gender"),
            "level": (profile.level_distribution(profile.latest_player_level(events)), "band"),
        }
    )


def unusual_kpi_days(spark: SparkSession, data_dir: str, width: float = 5.0) -> DataFrame:
    """Days whose figures leave their weekday's usual range, so that outages and campaigns are noticed."""
    return kpi.unusual_kpi_days(settle(kpi.daily_kpi(inputs.events(spark, data_dir))), width)


def write_daily_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stores daily new users in a day-keyed table and reads the table back."""
    path = _out(spark, data_dir, output_dir, "daily", "dnu_values")
    files.write_daily_report(activity.daily_new_users(inputs.events(spark, data_dir)), path, "dnu")
    return files.read_daily_report(spark, path)


def write_distribution(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stores the province distribution as a snapshot and returns its rows, also readable after the next run."""
    dist = geo.province_distribution(inputs.events(spark, data_dir), inputs.ip_ranges(spark, data_dir))
    return _snapshot(spark, dist, data_dir, output_dir, "province_values", "province").withColumnRenamed("province", "label")
