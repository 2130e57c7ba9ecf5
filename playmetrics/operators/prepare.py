"""Preparing typed log tables: event times, report days and event names.

These are table-level steps for logs that arrive with their time still as
text, or that need day bounds and labels for reporting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.events import event_name
from playmetrics.functions.parsing import with_game_time
from playmetrics.functions.timecols import day_start_ms, game_day, month_day_label


def normalize_event_time(df: DataFrame, text_col: str, out_col: str = "ts") -> DataFrame:
    """Adds ``out_col`` from a game-log time text and ``<out_col>_valid`` flagging failures."""
    return with_game_time(df, text_col, out_col).withColumn(f"{out_col}_valid", F.col(out_col).isNotNull())


def assign_report_day(df: DataFrame, ts_col: str = "ts", days: int = 1) -> DataFrame:
    """Adds the game day of ``ts_col``, the bounds ``[day, day + days)`` and the ``MM-dd`` label."""
    day = game_day(F.col(ts_col))
    return (
        df.withColumn("day", day)
        .withColumn("day_start", F.timestamp_millis(day_start_ms(F.col("day"))))
        .withColumn("day_end", F.timestamp_millis(day_start_ms(F.date_add("day", days))))
        .withColumn("label", month_day_label(F.col("day")))
    )


def label_event_types(events: DataFrame, code_col: str = "event_type") -> DataFrame:
    """Adds ``event_name``; codes the game does not define give null."""
    return events.withColumn("event_name", event_name(F.col(code_col)))
