"""Distinct players of any span of days, from small summaries kept for each day and province.

A summary is a mergeable sketch of the names, so a month needs the month's
summaries and not its log.  With 2**15 registers the estimate's standard error is
about 0.6%, whatever the number of players.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 15


def summarise_players(logins: DataFrame) -> DataFrame:
    """``day, province, players``: a sketch of the names in ``logins`` for each day and province."""
    return logins.groupBy("day", "province").agg(F.hll_sketch_agg("player", F.lit(SKETCH_BITS)).alias("players"))


def months_and_weeks(summaries: DataFrame) -> DataFrame:
    """``first_day, last_day`` of every calendar month, and week from Monday, that has a summary."""
    monday = F.date_trunc("week", "day").cast("date")
    month = F.struct(F.trunc("day", "month").alias("first_day"), F.last_day("day").alias("last_day"))
    week = F.struct(monday.alias("first_day"), F.date_add(monday, 6).alias("last_day"))
    return summaries.select(F.explode(F.array(month, week)).alias("p")).select("p.*").distinct()


def period_active_players(summaries: DataFrame, periods: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """``first_day, last_day, province, players_est`` for each period and province with a player.

    ``periods`` lists first and last days, both included; without it, every
    calendar month and week with a summary counts.  A null province stands for
    all of them together, where each player counts once.
    """
    spark = summaries.sparkSession
    asked = months_and_weeks(summaries) if periods is None else spark.createDataFrame(periods, "first_day date, last_day date").distinct()
    inside = summaries.join(F.broadcast(asked), F.col("day").between(F.col("first_day"), F.col("last_day")))
    by_province = inside.groupBy("first_day", "last_day", "province").agg(F.hll_union_agg("players").alias("players"))
    overall = by_province.groupBy("first_day", "last_day").agg(F.hll_union_agg("players").alias("players")).withColumn("province", F.lit(None).cast("string"))
    estimate = F.hll_sketch_estimate("players").cast("double").alias("players_est")
    return by_province.unionByName(overall).select("first_day", "last_day", "province", estimate)
