"""Daily activity metrics: new players, active players, sessions, event mix.

Most metrics start from :func:`player_days`, one row per player and day.  It
is a plain aggregate, so Spark combines rows map-side before the shuffle and
an account that writes a large share of all lines still collapses to one row
per day early.  The daily numbers are then a second, small roll-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.events import ACTIVE_TYPES, LOGIN, REGISTER, event_name
from playmetrics.functions.ratios import ratio, round_ratio


def player_days(events: DataFrame) -> DataFrame:
    """``day, player, events, registrations, logins`` for every player-day with an event."""
    etype = F.col("event_type")
    return events.groupBy("day", "player").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(etype == REGISTER).alias("registrations"),
        F.count_if(etype == LOGIN).alias("logins"),
    )


def daily_activity(days: DataFrame) -> DataFrame:
    """``day, dnu, dau, sessions`` from :func:`player_days` rows.

    dnu counts registration events (a name registered twice counts twice),
    dau counts players with a registration or login, and sessions counts
    registration and login events.
    """
    active = F.col("registrations") + F.col("logins")
    return days.groupBy("day").agg(
        F.sum("registrations").alias("dnu"),
        F.count_if(active > 0).alias("dau"),
        F.sum(active).alias("sessions"),
    )


def daily_new_users(events: DataFrame) -> DataFrame:
    """Registrations per day, for every day with an event."""
    return events.groupBy("day").agg(F.count_if(F.col("event_type") == REGISTER).alias("dnu"))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct players with a registration or login, for every day with an event."""
    return daily_activity(player_days(events)).select("day", "dau")


def average_sessions(events: DataFrame) -> DataFrame:
    """Registrations and logins per active player, rounded to two decimals."""
    return daily_activity(player_days(events)).select(
        "day",
        "sessions",
        "dau",
        round_ratio(F.col("sessions"), F.col("dau")).alias("avg_sessions"),
    )


def daily_event_mix(events: DataFrame) -> DataFrame:
    """Events and distinct players per day and event code, with the code's name."""
    return events.groupBy("day", "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("player").alias("players"),
    ).select("day", "event_type", event_name(F.col("event_type")).alias("event_name"), "events", "players")


def calendar(days: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last ``day`` of a table (events or their aggregates)."""
    bounds = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    return bounds.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last")).alias("day")
    )


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Distinct active players over the seven days ending each calendar day.

    Each distinct active player-day is spread over the seven days it counts
    for (a fixed factor of seven), then distinct players are counted per day.
    """
    days = player_days(events)
    active = days.where((F.col("registrations") + F.col("logins")) > 0).select("day", "player")
    spread = active.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("day"), "player"
    )
    wau = spread.groupBy("day").agg(F.count_distinct("player").alias("wau"))
    dau = daily_activity(days).select("day", "dau")
    return (
        calendar(dau)
        .join(wau, "day", "left")
        .join(dau, "day", "left")
        .select(
            "day",
            F.coalesce("wau", F.lit(0)).alias("wau"),
            F.coalesce("dau", F.lit(0)).alias("dau"),
        )
        .withColumn("stickiness", ratio(F.col("dau"), F.col("wau")))
    )


def approx_daily_active_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of daily active players, for very large logs.

    Avoids the exact distinct shuffle of (day, player); the relative standard
    deviation is ``rsd``.
    """
    active = F.when(F.col("event_type").isin(*ACTIVE_TYPES), F.col("player"))
    return events.groupBy("day").agg(
        F.approx_count_distinct(active, rsd).cast("double").alias("dau_est")
    )
