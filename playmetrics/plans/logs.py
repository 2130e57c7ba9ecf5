"""Jobs over the raw game log: typed events, rejects and time slices.

Each job takes a Spark session and a data folder.  The ``*_SQL`` constants
state the same results in DuckDB SQL over the raw tables (registered as
views under their table names); the test suite compares the two.
``GAME_EVENTS_CTE`` is the shared parse: it ends with CTEs ``lines`` (every
raw line with its reject reason) and ``events`` (accepted lines, typed),
with ``ts`` as a UTC timestamp and ``day`` the written game date.
``GAME_EVENTS_CTES`` is the same list without the leading ``WITH``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.config import source_path
from playmetrics.operators.filters import filter_time_range as slice_time_range
from playmetrics.plans import inputs
from playmetrics.sinks.runs import run_folder
from playmetrics.sources.game_log import store_game_log, stored_events, stored_rejects

GAME_EVENTS_CTES = r"""
split_lines AS (
    SELECT log_file, line_no, line, string_split(line, '|') AS f
    FROM game_log
), timed_lines AS (
    SELECT *, len(f) AS n_fields,
        regexp_extract(f[2],
            '^([0-9]{1,4})年([0-9]{1,2})月([0-9]{1,2})日,[^,]*,([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$',
            ['y', 'm', 'd', 'hh', 'mi', 'ss']) AS p
    FROM split_lines
), local_lines AS (
    SELECT *,
        CASE WHEN p.y <> '' THEN try_strptime(
            lpad(p.y, 4, '0') || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') || ' '
            || p.hh || ':' || p.mi || ':' || p.ss, '%Y-%m-%d %H:%M:%S') END AS local_ts
    FROM timed_lines
), lines AS (
    SELECT log_file, line_no, line, f, local_ts,
        CASE WHEN n_fields < 4 THEN 'too_few_fields'
             WHEN local_ts IS NULL THEN 'bad_time'
             WHEN f[4] = '' THEN 'no_player' END AS reason
    FROM local_lines
), events AS (
    SELECT log_file, line_no, f[1] AS event_type,
        local_ts - INTERVAL 8 HOUR AS ts, CAST(local_ts AS DATE) AS day,
        f[3] AS ip, f[4] AS player, f[5] AS detail, f[6] AS gender,
        CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS level
    FROM lines WHERE reason IS NULL
)
"""

GAME_EVENTS_CTE = "WITH " + GAME_EVENTS_CTES

READ_GAME_LOG_SQL = GAME_EVENTS_CTE + """
SELECT log_file, line_no, event_type, ts, day, ip, player, detail, gender, level FROM events
"""

GAME_LOG_REJECTS_SQL = GAME_EVENTS_CTE + """
SELECT log_file, line_no, line, reason FROM lines WHERE reason IS NOT NULL
"""

# Default slice: the game day 2016-02-09 (UTC+8), half open.
SLICE_START = "2016-02-09 00:00:00"
SLICE_END = "2016-02-10 00:00:00"

FILTER_TIME_RANGE_SQL = GAME_EVENTS_CTE + """
SELECT log_file, line_no, event_type, ts, day, ip, player, detail, gender, level FROM events
WHERE ts >= TIMESTAMP '2016-02-09 00:00:00' - INTERVAL 8 HOUR
  AND ts <  TIMESTAMP '2016-02-10 00:00:00' - INTERVAL 8 HOUR
"""


def _stored_log(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    path = run_folder(f"{output_dir.rstrip('/')}/parsed_log" if output_dir else source_path(spark, data_dir, "parsed_log"))
    store_game_log(inputs.parsed_log(spark, data_dir), path)
    return path


def read_game_log(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parses the log, stores events by day and rejects, and returns the stored events.

    One pass over the raw lines writes both outputs to a folder of this run.
    """
    return stored_events(spark, _stored_log(spark, data_dir, output_dir))


def game_log_rejects(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parses and stores the log like :func:`read_game_log`; returns the stored rejects."""
    return stored_rejects(spark, _stored_log(spark, data_dir, output_dir))


def filter_time_range(spark: SparkSession, data_dir: str, start: str = SLICE_START, end: str = SLICE_END) -> DataFrame:
    """Events with ``start <= ts < end``, bounds given as game-zone wall times."""
    return slice_time_range(inputs.events(spark, data_dir), start, end)
