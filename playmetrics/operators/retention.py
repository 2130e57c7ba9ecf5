"""Cohort retention: do a day's new players log in again n days later?

A cohort is a day's registration events (a repeated registration counts
again).  A cohort row is retained when its player has a login on one of the
days ``D + first .. D + last``.

Everything is computed in one pass over :func:`player_days` with no join:
each player-day emits its cohort record and, for every offset ``n``, a login
record dated ``n`` days earlier.  Grouping by (day, player) then yields the
registrations of each cohort key and a bit mask of the offsets on which the
player logged in (``bit_or``, at most 31 bits).  The shuffle carries one row
per player-day and offset at most, never raw events, so a very active
account cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.events import REGISTER
from playmetrics.functions.ratios import ratio
from playmetrics.operators.activity import player_days
from playmetrics.operators.filters import filter_event_type

MAX_OFFSET = 30


def offset_bits(first: int, last: int) -> int:
    """Mask with the bits of offsets ``first..last`` set."""
    return sum(1 << n for n in range(first, last + 1))


def cohort_masks(days: DataFrame, offsets) -> DataFrame:
    """``day, player, registrations, logins_mask`` for every cohort key.

    Bit ``n`` of ``logins_mask`` is set when the player logs in on
    ``day + n``, for each ``n`` in ``offsets`` (0 to 30).
    """
    offsets = sorted(set(offsets))
    if not offsets or offsets[0] < 0 or offsets[-1] > MAX_OFFSET:
        raise ValueError(f"offsets must lie in 0..{MAX_OFFSET}")
    zero = F.lit(0).cast("long")
    records = [F.struct(F.col("day").alias("day"), F.col("registrations").alias("registrations"), zero.alias("mask"))]
    logged_in = F.col("logins") > 0
    for n in offsets:
        records.append(
            F.struct(
                F.date_add("day", -n).alias("day"),
                zero.alias("registrations"),
                F.when(logged_in, F.lit(1 << n)).otherwise(0).cast("long").alias("mask"),
            )
        )
    spread = days.select("player", F.explode(F.array(*records)).alias("r")).select(
        "r.day", "player", "r.registrations", "r.mask"
    )
    useful = spread.where((F.col("registrations") > 0) | (F.col("mask") != 0))
    keyed = useful.groupBy("day", "player").agg(
        F.sum("registrations").alias("registrations"), F.bit_or("mask").alias("logins_mask")
    )
    return keyed.where(F.col("registrations") > 0)


def retained(mask_col: str, first: int, last: int):
    """True when the mask has a login on any offset ``first..last``."""
    return (F.col(mask_col).bitwiseAND(F.lit(offset_bits(first, last))) != 0)


def last_event_day(days: DataFrame):
    """Scalar subquery: the last day of a table with a ``day`` column (events or their aggregates)."""
    return days.select(F.max("day")).scalar()


def retention_counts(masks: DataFrame, first: int, last: int) -> DataFrame:
    """``day, cohort, retained`` from :func:`cohort_masks` rows."""
    return masks.groupBy("day").agg(
        F.sum("registrations").alias("cohort"),
        F.sum(F.when(retained("logins_mask", first, last), F.col("registrations")).otherwise(0)).alias("retained"),
    )


def retention_rate(first: int, last: int, days: DataFrame, null_when_unobserved: bool, integer_rate: bool):
    """The rate column for :func:`retention_counts` rows; ``days`` bounds the observed days."""
    if integer_rate:
        rate = F.floor(F.col("retained") / F.col("cohort")).cast("double")
    else:
        rate = ratio(F.col("retained"), F.col("cohort"))
    if null_when_unobserved:
        rate = F.when(F.date_add("day", last) <= last_event_day(days), rate)
    return rate


def retention(
    events: DataFrame,
    first: int,
    last: int,
    null_when_unobserved: bool = True,
    integer_rate: bool = False,
) -> DataFrame:
    """``day, cohort, retained, rate`` for every day with a registration.

    With ``null_when_unobserved`` the rate is null while ``D + last`` lies
    after the last day of the log, since those logins cannot have been seen.
    ``integer_rate`` truncates ``retained / cohort`` to a whole number.
    """
    days = player_days(events)
    masks = cohort_masks(days, range(first, last + 1))
    out = retention_counts(masks, first, last)
    rate = retention_rate(first, last, days, null_when_unobserved, integer_rate)
    return out.select("day", "cohort", "retained", rate.alias("rate"))


def day1_retention(events: DataFrame) -> DataFrame:
    """Share of a day's registrations whose player logs in the next day."""
    return retention(events, 1, 1)


def day1_retention_compat(events: DataFrame) -> DataFrame:
    """The legacy report's day-1 figure, which counts logins on the registration day."""
    return retention(events, 0, 0, null_when_unobserved=False)


def day7_retention(events: DataFrame) -> DataFrame:
    """Share of a day's registrations whose player logs in exactly seven days later."""
    return retention(events, 7, 7)


def day7_retention_compat(events: DataFrame) -> DataFrame:
    """The legacy report's day-7 figure: any login on days D..D+6, integer division."""
    return retention(events, 0, 6, null_when_unobserved=False, integer_rate=True)


def returning_registrations(events: DataFrame, first: int = 1, last: int = 1) -> DataFrame:
    """Registration events whose player logs in ``first..last`` days later."""
    masks = cohort_masks(player_days(events), range(first, last + 1))
    keys = masks.where(retained("logins_mask", first, last)).select("day", "player")
    regs = filter_event_type(events, REGISTER).select("log_file", "line_no", "day", "player")
    return regs.join(keys, ["day", "player"], "left_semi").select("log_file", "line_no", "day", "player")


def retention_matrix(events: DataFrame, max_offset: int = MAX_OFFSET) -> DataFrame:
    """Retention for every offset 1..max_offset, the full retention curve.

    One mask per cohort key covers all offsets; each cohort key is then
    spread over the offsets (a fixed factor of ``max_offset``) and summed
    per (day, n), keeping offsets whose day is within the log.
    """
    days = player_days(events)
    masks = cohort_masks(days, range(1, max_offset + 1))
    spread = masks.select(
        "day", "registrations", "logins_mask", F.explode(F.sequence(F.lit(1), F.lit(max_offset))).alias("n")
    ).where(F.date_add("day", F.col("n")) <= last_event_day(days))
    hit = F.expr("shiftright(logins_mask, n) & 1") == 1
    return (
        spread.groupBy("day", "n")
        .agg(
            F.sum("registrations").alias("cohort"),
            F.sum(F.when(hit, F.col("registrations")).otherwise(0)).alias("retained"),
        )
        .select("day", F.col("n").cast("int").alias("n"), "cohort", "retained")
        .withColumn("rate", ratio(F.col("retained"), F.col("cohort")))
    )


def retention_by_province(events: DataFrame, located_registrations: DataFrame) -> DataFrame:
    """Day-1 and day-7 retention per registration day and province.

    ``located_registrations`` holds ``day, player, province`` for every
    registration event.  They are counted per (day, player, province) and
    joined to the login masks on (day, player) -- both sides one row per key
    and partitioned alike -- so a player registering from two provinces
    counts in both.
    """
    events_days = player_days(events)
    masks = cohort_masks(events_days, [1, 7]).select("day", "player", "logins_mask")
    regs = located_registrations.groupBy("day", "player", "province").agg(F.count(F.lit(1)).alias("registrations"))
    joined = regs.join(masks, ["day", "player"], "left").withColumn("logins_mask", F.coalesce("logins_mask", F.lit(0).cast("long")))
    counts = joined.groupBy("day", "province").agg(
        F.sum("registrations").alias("cohort"),
        F.sum(F.when(retained("logins_mask", 1, 1), F.col("registrations")).otherwise(0)).alias("d1_retained"),
        F.sum(F.when(retained("logins_mask", 7, 7), F.col("registrations")).otherwise(0)).alias("d7_retained"),
    )
    last_day = last_event_day(events_days)
    return counts.select(
        "day",
        "province",
        "cohort",
        "d1_retained",
        "d7_retained",
        F.when(F.date_add("day", 1) <= last_day, ratio(F.col("d1_retained"), F.col("cohort"))).alias("d1_rate"),
        F.when(F.date_add("day", 7) <= last_day, ratio(F.col("d7_retained"), F.col("cohort"))).alias("d7_rate"),
    )
