"""The combined daily KPI table and summaries over report results.

:func:`daily_kpi` builds the six daily metrics from one events table.  The
player-day aggregate is shared by new users, active users, sessions and
both retention figures (one login mask per cohort key covers both offsets),
so the log is shuffled once for all of them, plus once for play time, which
needs event order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from playmetrics.functions.ratios import ratio, round_ratio
from playmetrics.functions.timecols import month_day_label
from playmetrics.operators.activity import calendar, daily_activity, player_days
from playmetrics.operators.filters import filter_play_hours
from playmetrics.operators.playtime import player_play_time, player_play_time_compat
from playmetrics.operators.retention import cohort_masks, last_event_day, retained

KPI_METRICS = ["dnu", "dau", "d1_rate", "d7_rate", "avg_sessions", "avg_hours"]


def _rate_column(count_col: str, span: tuple[int, int], daily: DataFrame, observed_only: bool, integer: bool):
    if integer:
        rate = F.floor(F.col(count_col) / F.col("cohort")).cast("double")
    else:
        rate = ratio(F.col(count_col), F.col("cohort"))
    if observed_only:
        rate = F.when(F.date_add("day", span[1]) <= last_event_day(daily), rate)
    return rate


def daily_kpi(events: DataFrame, compat: bool = False) -> DataFrame:
    """``day, dnu, dau, d1_rate, d7_rate, avg_sessions, avg_hours`` for every calendar day.

    Days run from the first to the last day with an event; quiet days have
    zero counts and null ratios, and rates are null on days without
    registrations.  ``compat`` switches to the legacy report's definitions
    (same-day day-1 logins, days 0..6 with integer division for day 7, and
    the signed play-time sum) and adds the ``MM-dd`` label.
    """
    days = player_days(events)
    # The per-day roll-up also bounds the calendar and the observed days, so
    # the events are not scanned again for them.
    activity = daily_activity(days)
    if compat:
        d1_span, d7_span, play = (0, 0), (0, 6), player_play_time_compat(events)
    else:
        d1_span, d7_span, play = (1, 1), (7, 7), player_play_time(events)
    masks = cohort_masks(days, list(range(d1_span[0], d1_span[1] + 1)) + list(range(d7_span[0], d7_span[1] + 1)))
    rates = masks.groupBy("day").agg(
        F.sum("registrations").alias("cohort"),
        F.sum(F.when(retained("logins_mask", *d1_span), F.col("registrations")).otherwise(0)).alias("r1"),
        F.sum(F.when(retained("logins_mask", *d7_span), F.col("registrations")).otherwise(0)).alias("r7"),
    )
    rates = rates.select(
        "day",
        _rate_column("r1", d1_span, activity, observed_only=not compat, integer=False).alias("d1_rate"),
        _rate_column("r7", d7_span, activity, observed_only=not compat, integer=compat).alias("d7_rate"),
    )
    hours = filter_play_hours(play).groupBy("day").agg(F.sum("play_ms").alias("total_ms"))
    report = (
        calendar(activity)
        .join(activity, "day", "left")
        .join(rates, "day", "left")
        .join(hours, "day", "left")
        .select(
            "day",
            F.coalesce("dnu", F.lit(0)).cast("long").alias("dnu"),
            F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
            "d1_rate",
            "d7_rate",
            round_ratio(F.col("sessions"), F.col("dau")).alias("avg_sessions"),
            round_ratio(F.coalesce("total_ms", F.lit(0)), F.col("dau") * F.lit(3_600_000)).alias("avg_hours"),
        )
    )
    if compat:
        report = report.withColumn("label", month_day_label(F.col("day")))
    return report


def kpi_series_summary(report: DataFrame, metrics: list[str] = KPI_METRICS) -> DataFrame:
    """Minimum, maximum (with their days, earliest on ties) and mean of each metric.

    The daily table is unpivoted to ``(metric, day, value)`` and aggregated
    per metric; nulls are skipped, and a metric without values gives nulls.
    """
    long = report.select(
        "day",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("m"),
    ).select("day", "m.metric", "m.value")
    present = long.where(F.col("value").isNotNull())
    stats = present.groupBy("metric").agg(
        F.min("value").alias("min"),
        F.min_by("day", F.struct("value", "day")).alias("min_day"),
        F.max("value").alias("max"),
        F.max_by("day", F.struct("value", -F.unix_date("day"))).alias("max_day"),
        F.avg("value").alias("mean"),
    )
    names = report.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, metrics))).alias("metric"))
    return names.join(stats, "metric", "left").select("metric", "min", "min_day", "max", "max_day", "mean")


def distribution_share(distributions: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Each label's percentage of its distribution.

    ``distributions`` maps a name to ``(df, label_col)`` with a ``players``
    column.  Percentages are null when a distribution's total is 0.
    """
    parts = None
    for name, (df, label_col) in distributions.items():
        part = df.select(F.lit(name).alias("distribution"), F.col(label_col).cast("string").alias("label"), "players")
        parts = part if parts is None else parts.unionByName(part)
    totals = parts.groupBy("distribution").agg(F.sum("players").alias("_total"))
    return parts.join(totals, "distribution").select(
        "distribution",
        "label",
        "players",
        (F.lit(100.0) * ratio(F.col("players"), F.col("_total"))).alias("pct"),
    )


def _median(values):
    """Median of an array without nulls; null if it is empty."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def unusual_kpi_days(report: DataFrame, width: float = 5.0) -> DataFrame:
    """``day, metric, value, expected, low, high, unusual`` for each metric of every calendar day.

    A day should resemble the same weekday of the four weeks before: ``expected``
    is their median, of two at least.  How far the days of the last four weeks
    missed theirs, as a median of seven at least, times ``width`` is the room on
    either side.  Medians keep a single bad day from widening the limits.
    """
    values = report.select("day", F.explode(F.create_map(*[part for name in KPI_METRICS for part in (F.lit(name), F.col(name).cast("double"))])).alias("metric", "value"))
    days = W.partitionBy("metric").orderBy("day")
    weekdays = F.array_compact(F.array(*(F.lag("value", 7 * weeks).over(days) for weeks in range(1, 5))))
    expected = values.withColumn("weekdays", weekdays).withColumn("expected", F.when(F.size("weekdays") >= 2, _median(F.col("weekdays"))))
    misses = F.collect_list(F.abs(F.col("value") - F.col("expected"))).over(days.rowsBetween(-28, -1))
    judged = expected.withColumn("misses", misses).withColumn("room", F.when(F.size("misses") >= 7, width * _median(F.col("misses"))))
    limits = judged.withColumns({"low": F.col("expected") - F.col("room"), "high": F.col("expected") + F.col("room")})
    outside = (F.col("value") < F.col("low") - 1e-9) | (F.col("value") > F.col("high") + 1e-9)
    return limits.select("day", "metric", "value", "expected", "low", "high", outside.alias("unusual"))
