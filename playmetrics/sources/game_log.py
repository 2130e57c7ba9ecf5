"""Game server logs: raw pipe-delimited lines to typed events plus rejects.

A line looks like ``1|2016年2月1日,星期一,10:01:08|10.0.0.1|name|S1|男|12``:
event code, local time, IPv4 address, character name, a server field, gender
and level.  Equipment recycling (6) and fights (8) stop after five fields.
Lines that cannot become events are kept with a reason instead of failing
the job, so that no input line is lost silently.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.parsing import strict_int, with_game_time
from playmetrics.functions.timecols import game_day
from playmetrics.operators.numbering import read_text_lines
from playmetrics.sources.tables import GAME_LOG_SCHEMA

EVENT_COLUMNS = [
    "log_file",
    "line_no",
    "event_type",
    "ts",
    "day",
    "ip",
    "player",
    "detail",
    "gender",
    "level",
]
REJECT_COLUMNS = ["log_file", "line_no", "line", "reason"]

# Reasons a line is rejected, in the order they are checked.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"
NO_PLAYER = "no_player"


def parse_game_log(raw: DataFrame) -> DataFrame:
    """Every raw line with its typed fields and a reject reason.

    ``reason`` is null for lines that become events.  Works on batch and
    streaming DataFrames alike.  The line is split once and each field is
    parsed once, in stacked projections; the result then passes an
    observation point that reports lines read and accepted (see
    ``DataFrame.observe``), so the accept/reject filters that follow read the
    parsed columns instead of parsing again.
    """
    split = raw.select("log_file", "line_no", "line", F.split(F.col("line"), r"\|", -1).alias("_fields"))
    fields = F.col("_fields")
    cut = split.select(
        "log_file",
        "line_no",
        "line",
        F.when(F.col("line").isNull(), 0).otherwise(F.size(fields)).alias("_n_fields"),
        F.get(fields, 0).alias("event_type"),
        F.get(fields, 1).alias("_time_text"),
        F.get(fields, 2).alias("ip"),
        F.get(fields, 3).alias("player"),
        F.get(fields, 4).alias("detail"),
        F.get(fields, 5).alias("gender"),
        F.get(fields, 6).alias("_level_text"),
    )
    timed = with_game_time(cut, "_time_text", "ts")
    reason = (
        F.when(F.col("_n_fields") < 4, F.lit(TOO_FEW_FIELDS))
        .when(F.col("ts").isNull(), F.lit(BAD_TIME))
        .when(F.col("player") == "", F.lit(NO_PLAYER))
    )
    parsed = timed.select(
        "log_file",
        "line_no",
        "line",
        "event_type",
        "ts",
        "ip",
        "player",
        "detail",
        "gender",
        strict_int(F.col("_level_text")).alias("level"),
        reason.alias("reason"),
        game_day(F.col("ts")).alias("day"),
    )
    return parsed.observe(
        f"game_log_lines_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
    )


def game_events(parsed: DataFrame) -> DataFrame:
    """Accepted lines of :func:`parse_game_log` as typed events."""
    return parsed.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def game_log_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected lines of :func:`parse_game_log`, unchanged, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines (``log_file, line_no, line``) from pipe-delimited text log files.

    ``log_file`` is the file's server folder and name (``gs000/game-20160201.log``)
    and ``line_no`` its 1-based line number, assigned without collecting a
    file into one task (:func:`~playmetrics.operators.numbering.read_text_lines`).
    Files must be UTF-8.
    """
    lines = read_text_lines(spark, path, "_path", "line_no")
    return lines.select(
        F.regexp_extract("_path", r"([^/]+/[^/]+)$", 1).alias("log_file"),
        F.col("line_no").cast("long").alias("line_no"),
        "line",
    )


def read_game_log(spark: SparkSession, path: str) -> DataFrame:
    """Typed events from a raw log table (``log_file, line_no, line``)."""
    return game_events(parse_game_log(spark.read.schema(GAME_LOG_SCHEMA).parquet(path)))


def read_game_log_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Rejected lines of a raw log table, with the reason."""
    return game_log_rejects(parse_game_log(spark.read.schema(GAME_LOG_SCHEMA).parquet(path)))


def store_game_log(parsed: DataFrame, path: str) -> None:
    """Writes events and rejects in one pass over the raw lines.

    The output is one Parquet dataset partitioned by ``kind`` (``event`` or
    ``reject``) and, for events, by ``day``; :func:`stored_events` and
    :func:`stored_rejects` read the two parts back with partition pruning.
    Each call takes a new folder.  Rows are
    rebalanced by (kind, day) first: adaptive execution cuts each day into
    files of the advisory partition size, so a day is never written by a
    single task and small days do not scatter into many small files.
    """
    kind = F.when(F.col("reason").isNull(), F.lit("event")).otherwise(F.lit("reject"))
    out = parsed.select(
        *[c for c in EVENT_COLUMNS if c != "day"],
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        "reason",
        kind.alias("kind"),
        F.col("day"),
    )
    (
        out.hint("rebalance", "kind", "day")
        .write.partitionBy("kind", "day")
        .parquet(path)
    )


def _stored(spark: SparkSession, paths: tuple[str, ...]) -> DataFrame:
    schema = (
        "log_file string, line_no bigint, event_type string, ts timestamp, ip string, "
        "player string, detail string, gender string, level int, line string, "
        "reason string, kind string, day date"
    )
    parts = [spark.read.schema(schema).parquet(path) for path in paths]
    return reduce(DataFrame.union, parts)


def stored_events(spark: SparkSession, *paths: str) -> DataFrame:
    """Events written by :func:`store_game_log` to one folder or several."""
    return _stored(spark, paths).where(F.col("kind") == "event").select(*EVENT_COLUMNS)


def stored_rejects(spark: SparkSession, *paths: str) -> DataFrame:
    """Rejected lines written by :func:`store_game_log` to one folder or several."""
    return _stored(spark, paths).where(F.col("kind") == "reject").select(*REJECT_COLUMNS)
