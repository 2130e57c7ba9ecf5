"""Row filters over typed game events and actions.

They are plain ``where`` clauses, so on a stored log Catalyst pushes them
into the Parquet scan (and prunes day partitions for time ranges).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.config import GAME_ZONE


def game_wall_time(text: str):
    """A literal game-zone wall time ``yyyy-MM-dd HH:mm:ss`` as an instant."""
    return F.to_timestamp(F.lit(f"{text}{GAME_ZONE}"), "yyyy-MM-dd HH:mm:ssXXX")


def filter_time_range(events: DataFrame, start: str, end: str) -> DataFrame:
    """Events with ``start <= ts < end`` (game-zone wall times, half open)."""
    return events.where((F.col("ts") >= game_wall_time(start)) & (F.col("ts") < game_wall_time(end)))


def filter_event_type(events: DataFrame, code: str) -> DataFrame:
    """Events of one code, compared as exact text."""
    return events.where(F.col("event_type") == code)


def filter_event_types(events: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Events of any listed code; an empty list keeps nothing."""
    codes = list(codes)
    if not codes:
        return events.where(F.lit(False))
    return events.where(F.col("event_type").isin(codes))


def exclude_event_types(events: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Events of no listed code; an empty list keeps all."""
    codes = list(codes)
    if not codes:
        return events
    return events.where(~F.col("event_type").isin(codes))


def filter_type_in_range(events: DataFrame, code: str, start: str, end: str) -> DataFrame:
    """Events of one code within a half-open time range."""
    return filter_time_range(filter_event_type(events, code), start, end)


def filter_gender(events: DataFrame, value: str) -> DataFrame:
    """Events whose gender field is exactly ``value``."""
    return events.where(F.col("gender") == value)


def filter_play_hours(play: DataFrame, max_hours: int = 24) -> DataFrame:
    """Player-days with at most ``max_hours`` of play; there is no lower bound."""
    return play.where(F.col("play_ms") <= F.lit(max_hours * 3_600_000))
