"""Play sessions from in-game actions: a pause of half an hour ends one.

Actions are first cut into parts by player and hour.  A part holds the stretches
of play inside its hour, which no action of another hour can change, so it is
counted anew from its own actions alone whenever one comes in late.  Sessions are
put together from the parts, of which even the busiest player has few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

GAP_SECONDS = 1800


def _starts(previous_end: Column, start: Column, gap_seconds: int) -> Column:
    """1 where a new stretch of play starts, else 0."""
    pause = F.unix_micros(start) - F.unix_micros(previous_end)
    return F.when(pause < gap_seconds * 1_000_000, 0).otherwise(1)


def _join_stretches(stretches: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Joins the stretches (``start_ts, end_ts, actions``) of each key that are less than the gap apart."""
    ordered = W.partitionBy(*keys).orderBy("start_ts")
    numbered = stretches.withColumn("new", _starts(F.lag("end_ts").over(ordered), F.col("start_ts"), gap_seconds))
    numbered = numbered.withColumn("number", F.sum("new").over(ordered.rowsBetween(W.unboundedPreceding, 0)))
    joined = numbered.groupBy(*keys, "number").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("actions").alias("actions"))
    return joined.drop("number")


def event_hour(ts: str = "ts") -> Column:
    return F.floor(F.unix_seconds(ts) / 3600)


def hourly_play(actions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``player, hour, stretches``: the stretches of play of each player within each hour of event time.

    Actions at the same time are counted together before anything is sorted.
    """
    moments = actions.groupBy("player", event_hour().alias("hour"), "ts").agg(F.count("*").alias("actions"))
    stretches = _join_stretches(moments.select("player", "hour", F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"), "actions"), ["player", "hour"], gap_seconds)
    return stretches.groupBy("player", "hour").agg(F.collect_list(F.struct("start_ts", "end_ts", "actions")).alias("stretches"))


def play_sessions(hours: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``player, start_ts, end_ts, actions`` from the result of :func:`hourly_play`."""
    stretches = hours.select("player", F.explode("stretches").alias("s")).select("player", "s.*")
    return _join_stretches(stretches, ["player"], gap_seconds).select("player", "start_ts", "end_ts", "actions")
