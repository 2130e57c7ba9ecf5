"""How players start and stop: the first week's steps, and the risk that they stay away."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from playmetrics.functions.events import ACTIVE_TYPES, LEVEL_UP, REGISTER
from playmetrics.functions.timecols import game_day
from playmetrics.operators.hot_keys import join_facts
from playmetrics.sinks.checkpoints import settle

GROWTH_QUEST, PURCHASE = "9", "12"
ONBOARDING_STEPS = (REGISTER, GROWTH_QUEST, LEVEL_UP, PURCHASE)
ONBOARDING_HOURS = 168

# Players are told apart by their last two weeks, and churned if away for one.
LOOKBACK_DAYS = 14
AWAY_DAYS = 7
# So many past days serve as examples.
EXAMPLE_DAYS = 28
# Rates of rare cases are drawn towards the more general rate by so many players.
PRIOR_PLAYERS = 20


def _with_last_day(events: DataFrame, rows) -> tuple[DataFrame, dt.date | None]:
    """What ``rows`` makes of the events, stored, and the last day with any event, in one pass.

    The day is None if no rows are left, as nothing depends on it then.
    """
    seen = Observation()
    kept = settle(rows(events.observe(seen, F.max("day").alias("last_day"))))
    return kept, None if kept.isEmpty() else seen.get["last_day"]


def onboarding_funnel(events: DataFrame, steps: tuple[str, ...] = ONBOARDING_STEPS) -> DataFrame:
    """``day, step, event_type, players, share, complete`` for each day with new players.

    A player starts with the first event of the first step's type and takes each
    further step with the earliest event of its type after the step before,
    within 168 hours of the start.  Taking the earliest one always leaves the
    most time for what follows.  So each step only needs a minimum for every
    player, whose events are never sorted or gathered.
    """
    order = F.struct("ts", "log_file", "line_no")
    relevant, last_day = _with_last_day(
        events, lambda rows: rows.where(F.col("event_type").isin(*steps)).select("player", "event_type", order.alias("at"))
    )
    start = relevant.where(F.col("event_type") == steps[0]).groupBy("player").agg(F.min("at").alias("reached"))
    reached = settle(start.select("player", "reached", F.col("reached.ts").alias("start")))
    counts = []
    for number, code in enumerate(steps, 1):
        if number > 1:
            later = join_facts(relevant.where(F.col("event_type") == code), reached, "player")
            in_time = F.col("at.ts") < F.col("start") + F.make_dt_interval(hours=F.lit(ONBOARDING_HOURS))
            reached = settle(later.where(F.col("at") > F.col("reached")).where(in_time).groupBy("player").agg(F.min("at").alias("reached"), F.first("start").alias("start")))
        counts.append(reached.groupBy(game_day(F.col("start")).alias("day")).agg(F.count("*").alias("players")).withColumn("step", F.lit(number)))
    days = counts[0].select("day", F.col("players").alias("started"))
    names = F.array(*map(F.lit, steps))
    grid = days.select("*", F.posexplode(names).alias("place", "event_type")).withColumn("step", F.col("place") + 1)
    players = F.coalesce("players", F.lit(0))
    return grid.join(reduce(DataFrame.union, counts), ["day", "step"], "left").select(
        "day", "step", "event_type", players.alias("players"), (players / F.col("started")).alias("share"),
        (F.date_add("day", 7) <= F.lit(last_day)).alias("complete"),
    )


def _habits(players: DataFrame, day) -> DataFrame:
    """Players of ``players`` (``player, days``) active in the two weeks before ``day``, by how often and how lately."""
    recent = F.filter("days", lambda d: d.between(F.date_sub(day, LOOKBACK_DAYS), F.date_sub(day, 1)))
    habits = players.withColumn("recent", recent).where(F.size("recent") > 0)
    return habits.withColumns({"idle": F.date_diff(day, F.array_max("recent")), "often": F.size("recent")})


def _stays_away(day):
    return ~F.exists("days", lambda d: d.between(day, F.date_add(day, AWAY_DAYS - 1)))


def churn_rates(players: DataFrame, as_of: dt.date, first_day: dt.date | None) -> DataFrame:
    """``idle, often, churn_risk``: how many players with these habits stayed away for a week in the past.

    Examples are the days whose following week ended before ``as_of``, if
    possible with two full weeks of log before them.  The rate for both traits is
    drawn towards the one for ``idle`` alone, and that towards the overall one.
    """
    last = as_of - dt.timedelta(days=AWAY_DAYS)
    first = min(last, max((first_day or last) + dt.timedelta(days=LOOKBACK_DAYS), last - dt.timedelta(days=EXAMPLE_DAYS - 1)))
    examples = players.withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last))))
    counted = _habits(examples, F.col("day")).groupBy("idle", "often").agg(F.count("*").alias("n"), F.count_if(_stays_away(F.col("day"))).alias("away"))
    every = F.sequence(F.lit(1), F.lit(LOOKBACK_DAYS))
    grid = players.sparkSession.range(1).select(F.explode(every).alias("idle")).withColumn("often", F.explode(every))
    filled = grid.join(F.broadcast(counted), ["idle", "often"], "left").na.fill(0, ["n", "away"])

    def drawn(away, n, prior):
        return (away + prior * PRIOR_PLAYERS) / (n + PRIOR_PLAYERS)

    alike, all_cells = W.partitionBy("idle"), W.partitionBy(F.lit(0))
    overall = drawn(F.sum("away").over(all_cells), F.sum("n").over(all_cells), F.lit(0.5))
    by_idle = filled.withColumn("overall", overall).withColumn("by_idle", drawn(F.sum("away").over(alike), F.sum("n").over(alike), F.col("overall")))
    return by_idle.select("idle", "often", drawn(F.col("away"), F.col("n"), F.col("by_idle")).alias("churn_risk"))


def churn_risk(events: DataFrame, as_of: dt.date) -> DataFrame:
    """``player, churned, churn_risk`` for the players active in the two weeks before ``as_of``.

    The risk is learnt from earlier weeks of the same log; nothing from ``as_of``
    on has a part in it.  ``churned`` tells whether the player stayed away for
    the week from ``as_of``, null while the log doesn't cover it.
    """
    end = as_of + dt.timedelta(days=AWAY_DAYS)
    active, last_day = _with_last_day(
        events, lambda rows: rows.where(F.col("event_type").isin(*ACTIVE_TYPES) & (F.col("day") < F.lit(end))).select("player", "day").distinct()
    )
    players = settle(active.groupBy("player").agg(F.collect_set("day").alias("days")))
    known = players.withColumn("days", F.filter("days", lambda d: d < F.lit(as_of)))
    first_day = active.where(F.col("day") < F.lit(as_of)).agg(F.min("day")).first()[0]
    scored = _habits(players, F.lit(as_of)).join(F.broadcast(churn_rates(known, as_of, first_day)), ["idle", "often"])
    observed = last_day is not None and as_of + dt.timedelta(days=AWAY_DAYS - 1) <= last_day
    return scored.select("player", F.when(F.lit(observed), _stays_away(F.lit(as_of))).alias("churned"), "churn_risk")
