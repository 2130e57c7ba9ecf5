"""Cheat detection on the action stream: rapid use of a watched potion.

A bot drinks the same potion every few seconds.  Uses are counted per player
in 30-second windows that start every 20 seconds (so a use falls in one or
two windows), by arrival time as the live job sees them; a window with at
least five uses whose mean gap ``(last - first) / uses`` in event time is
under ten seconds raises an alert.  Everything here is a windowed aggregate
that works on batch and streaming DataFrames; state per window and player is
only a count, a minimum and a maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.events import ITEM_USE, WATCHED_ITEM
from playmetrics.functions.timecols import game_day

WINDOW = "30 seconds"
SLIDE = "20 seconds"
MIN_USES = 5
MAX_GAP_MS = 10_000.0
EVENT_TIME_MAX_GAP_MS = 3_000.0


def filter_item_use(actions: DataFrame, code: str = ITEM_USE, item: str = WATCHED_ITEM) -> DataFrame:
    """Actions of the item-use code with exactly the watched item."""
    return actions.where((F.col("event_type") == code) & (F.col("item") == item))


def gap_ms(first: Column, last: Column, uses: Column) -> Column:
    """Mean gap between uses in ms: the span divided by the number of uses."""
    return (F.unix_millis(last) - F.unix_millis(first)).cast("double") / uses


def sliding_item_usage(
    actions: DataFrame,
    time_col: str = "arrival_ts",
    size: str = WINDOW,
    slide: str = SLIDE,
    offset: str = "0 seconds",
) -> DataFrame:
    """Watched-potion uses per player and sliding window on ``time_col``.

    Columns: window_start, window_end, player, uses, first_ts, last_ts
    (earliest and latest event time of the uses).
    """
    uses = filter_item_use(actions)
    return (
        uses.groupBy(F.window(time_col, size, slide, offset).alias("w"), "player")
        .agg(F.count(F.lit(1)).alias("uses"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "player",
            "uses",
            "first_ts",
            "last_ts",
        )
    )


def usage_gap_score(usage: DataFrame) -> DataFrame:
    """Every window's mean gap, whatever its number of uses (0 for one use)."""
    return usage.select(
        "window_start", "player", "uses", gap_ms(F.col("first_ts"), F.col("last_ts"), F.col("uses")).alias("gap_ms")
    )


def frequent_item_users(usage: DataFrame, min_uses: int = MIN_USES) -> DataFrame:
    """Windows with at least ``min_uses`` uses, scored by their mean gap."""
    return usage.where(F.col("uses") >= min_uses).select(
        "window_start",
        "window_end",
        "player",
        "uses",
        gap_ms(F.col("first_ts"), F.col("last_ts"), F.col("uses")).alias("gap_ms"),
    )


def detect_cheaters(
    actions: DataFrame,
    time_col: str = "arrival_ts",
    size: str = WINDOW,
    slide: str = SLIDE,
    offset: str = "0 seconds",
    min_uses: int = MIN_USES,
    max_gap_ms: float = MAX_GAP_MS,
) -> DataFrame:
    """Alerts: windows with enough uses and a mean gap strictly below ``max_gap_ms``.

    A burst seen by two overlapping windows gives two alerts.
    """
    usage = sliding_item_usage(actions, time_col, size, slide, offset)
    return frequent_item_users(usage, min_uses).where(F.col("gap_ms") < max_gap_ms)


def detect_cheaters_event_time(actions: DataFrame, max_gap_ms: float = EVENT_TIME_MAX_GAP_MS) -> DataFrame:
    """Replays detection with windows on event time, where a tighter limit applies.

    Inside a 30 s event-time window five uses always have a mean gap under
    6 s, so the live limit of 10 s would flag everything; 3 s is the default.
    """
    return detect_cheaters(actions, time_col="ts", max_gap_ms=max_gap_ms)


def alert_key() -> Column:
    """Alert key ``<player>_<epoch ms of window end>``; the same alert always gets the same key."""
    return F.concat(F.col("player"), F.lit("_"), F.unix_millis("window_end").cast("string"))


def alert_value() -> Column:
    """Alert value: the gap score as text."""
    return F.col("gap_ms").cast("string")


def alert_pairs(alerts: DataFrame) -> DataFrame:
    """Alerts as key-value pairs for the alert store.

    The key depends only on the alert, so writing an alert again overwrites
    the same key.
    """
    return alerts.select(alert_key().alias("key"), alert_value().alias("value"))


def alerts_per_window(alerts: DataFrame, size: str = "3 seconds") -> DataFrame:
    """Alerts per tumbling window of their window end, for a live gauge."""
    return (
        alerts.groupBy(F.window("window_end", size).alias("b"))
        .agg(F.count(F.lit(1)).alias("alerts"))
        .select(F.col("b.start").alias("bucket_start"), "alerts")
    )


def repeat_cheaters(alerts: DataFrame) -> DataFrame:
    """Per player: flagged windows, first and last window, best gap, distinct days."""
    return alerts.groupBy("player").agg(
        F.count(F.lit(1)).alias("windows"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.min("gap_ms").alias("min_gap_ms"),
        F.count_distinct(game_day(F.col("window_start"))).alias("days"),
    )


def late_actions(actions: DataFrame, lateness_ms: int = 60_000) -> DataFrame:
    """Records that arrived more than ``lateness_ms`` after their event time."""
    late = F.unix_micros("arrival_ts") - F.unix_micros("ts") > lateness_ms * 1000
    delay = F.unix_millis("arrival_ts") - F.unix_millis("ts")
    return actions.where(late).select(
        "topic", "kafka_partition", "kafka_offset", "player", "ts", "arrival_ts", delay.alias("delay_ms")
    )


def item_use_daily(actions: DataFrame, code: str = ITEM_USE) -> DataFrame:
    """Uses and distinct players per game day and item."""
    return (
        actions.where(F.col("event_type") == code)
        .groupBy(game_day(F.col("ts")).alias("day"), "item")
        .agg(F.count(F.lit(1)).alias("uses"), F.count_distinct("player").alias("players"))
    )
