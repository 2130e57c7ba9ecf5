"""How the player base changes: weekly growth, cohort value, and figures restated by late lines.

A player's active days are gathered once, as one short list for each player;
what a day means for its week is read off that list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from playmetrics.functions.events import ACTIVE_TYPES, REGISTER
from playmetrics.functions.timecols import game_day
from playmetrics.operators.activity import calendar
from playmetrics.operators.filters import filter_event_type, filter_event_types

LTV_DAYS = 30


def weekly_growth_accounting(events: DataFrame) -> DataFrame:
    """``day, new_players, retained, resurrected, churned`` for every calendar day.

    This week is the seven days up to the day, last week the seven before.
    New players were never active before this week, retained ones were active
    in both, resurrected ones this week and at some time before last week,
    churned ones last week only.
    """
    active = filter_event_types(events, ACTIVE_TYPES).groupBy("player").agg(F.collect_set("day").alias("days"))
    concerned = F.array_distinct(F.flatten(F.transform("days", lambda day: F.sequence(day, F.date_add(day, 13)))))
    seen = active.select("days", F.explode(concerned).alias("day"))

    def between(oldest: int, newest: int) -> Column:
        return F.exists("days", lambda day: day.between(F.date_sub("day", oldest), F.date_sub("day", newest)))

    this, last, before = between(6, 0), between(13, 7), F.array_min("days") < F.date_sub("day", 6)
    kinds = {"new_players": this & ~before, "retained": this & last, "resurrected": this & ~last & before, "churned": last & ~this}
    counts = seen.groupBy("day").agg(*(F.count_if(kind).alias(name) for name, kind in kinds.items()))
    return calendar(events).join(counts, "day", "left").select("day", *(F.coalesce(name, F.lit(0)).alias(name) for name in kinds))


def cohort_ltv(events: DataFrame, orders: DataFrame, days: int = LTV_DAYS) -> DataFrame:
    """``day, n, players, payers, revenue, ltv``: what each day's new players have paid n days later.

    A player belongs to the day of their first registration.  Orders without
    an amount, before that day or of unregistered names count nowhere.  Days
    after the log's last event are left out.
    """
    cohorts = filter_event_type(events, REGISTER).groupBy("player").agg(F.min("day").alias("day"))
    paid = orders.where("amount is not null").join(cohorts, "player").withColumn("n", F.date_diff(game_day(F.col("ts")), "day"))
    paid = paid.where(F.col("n").between(0, days)).groupBy("day", "player", "n").agg(F.sum("amount").alias("revenue"))
    first = F.min("n").over(W.partitionBy("day", "player"))
    daily = paid.withColumn("starts", F.col("n") == first).groupBy("day", "n").agg(F.count_if("starts").alias("payers"), F.sum("revenue").alias("revenue"))
    sizes = cohorts.groupBy("day").agg(F.count("*").alias("players"))
    last_day = events.select(F.max("day")).scalar()
    grid = sizes.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(days)))).where(F.date_add("day", F.col("n")) <= last_day)
    so_far = W.partitionBy("day").orderBy("n").rowsBetween(W.unboundedPreceding, 0)
    revenue = F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast("decimal(28,2)")
    return (
        grid.join(daily, ["day", "n"], "left")
        .select("day", "n", "players", F.coalesce(F.sum("payers").over(so_far), F.lit(0)).alias("payers"), revenue.alias("revenue"))
        .withColumn("ltv", F.col("revenue").cast("double") / F.col("players"))
    )


def file_date(log_file: Column) -> Column:
    """The date right before ``.log`` at the end of a file's name; null if there is none."""
    return F.try_to_timestamp(F.nullif(F.regexp_extract(log_file, r"([0-9]{8})\.log$", 1), F.lit("")), F.lit("yyyyMMdd")).cast("date")


def kpi_restatements(events: DataFrame) -> DataFrame:
    """``day, first_dnu, final_dnu, first_dau, final_dau, late_events, last_file`` for every day with an event.

    The first figures count only lines in files dated that day or earlier, as
    a report run on the day did; the final ones count all lines.
    """
    dated = events.withColumn("file_date", file_date(F.col("log_file")))
    in_time, active = F.col("file_date") <= F.col("day"), F.col("event_type").isin(*ACTIVE_TYPES)
    new = F.col("event_type") == REGISTER
    players = dated.groupBy("day", "player").agg(
        F.count_if(new & in_time).alias("first_dnu"),
        F.count_if(new).alias("final_dnu"),
        F.count_if(active & in_time).alias("first_active"),
        F.count_if(active).alias("final_active"),
        F.count_if(F.col("file_date") > F.col("day")).alias("late_events"),
        F.max("file_date").alias("last_file"),
    )
    return players.groupBy("day").agg(
        F.sum("first_dnu").alias("first_dnu"),
        F.sum("final_dnu").alias("final_dnu"),
        F.count_if(F.col("first_active") > 0).alias("first_dau"),
        F.count_if(F.col("final_active") > 0).alias("final_dau"),
        F.sum("late_events").alias("late_events"),
        F.max("last_file").alias("last_file"),
    )
