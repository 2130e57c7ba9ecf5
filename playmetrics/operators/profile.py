"""Player breakdowns: gender, latest level and level bands, player profiles.

All of these are aggregates keyed by player or by nothing, so Spark combines
rows map-side and an account with a huge share of lines costs no more than
a few partial rows.  "Latest" uses ``max_by`` over an ordering struct rather
than a window, which keeps it a combinable aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.events import NO_LEVEL_TYPES, REGISTER
from playmetrics.operators.filters import exclude_event_types, filter_event_type
from playmetrics.operators.geo import UNKNOWN, join_ip_ranges, encode_ip_addresses
from playmetrics.operators.playtime import player_play_time

MALE = "男"

# Level bands: label and the lowest level of the band, from low to high.
LEVEL_BANDS = [("1-10", None), ("10-20", 10), ("20-30", 20), ("30-40", 30), ("40-50", 40)]


def gender_distribution(events: DataFrame, male_value: str = MALE) -> DataFrame:
    """Two rows, always: registrations marked male, and all other registrations.

    Any value other than ``male_value`` -- empty, unknown or null -- counts as
    female, as the legacy report does.
    """
    regs = filter_event_type(events, REGISTER)
    counts = regs.agg(
        F.count_if(F.col("gender") == male_value).alias("male"),
        F.count(F.lit(1)).alias("all"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("male").alias("gender"), F.col("male").alias("players")),
                F.struct(F.lit("female").alias("gender"), (F.col("all") - F.col("male")).alias("players")),
            )
        ).alias("row")
    ).select("row.gender", "row.players")


def _levelled(events: DataFrame) -> DataFrame:
    return exclude_event_types(events, NO_LEVEL_TYPES).where(F.col("level").isNotNull())


def latest_player_level(events: DataFrame) -> DataFrame:
    """Each player's level on their latest event by ``(ts, log_file, line_no)``.

    The latest event of each log file comes first, by one number made of time
    and line, so that lines are combined in a hash table and never sorted.
    """
    moment = F.unix_micros("ts").cast("decimal(38,0)") * F.lit(10**13).cast("decimal(14,0)") + F.col("line_no")
    in_file = _levelled(events).groupBy("player", "log_file").agg(
        F.max_by("level", moment.cast("decimal(38,0)")).alias("level"), F.max("ts").alias("ts")
    )
    return in_file.groupBy("player").agg(F.max_by("level", F.struct("ts", "log_file")).alias("level"))


def latest_player_level_compat(events: DataFrame) -> DataFrame:
    """Each player's level on their last event in file order, ignoring event time."""
    in_file = _levelled(events).groupBy("player", "log_file").agg(F.max_by("level", "line_no").alias("level"))
    return in_file.groupBy("player").agg(F.max_by("level", "log_file").alias("level"))


def level_band(level) -> F.Column:
    """Band label of a level; below 10 (zero and negative included) is ``1-10``."""
    expr = F.lit(LEVEL_BANDS[0][0])
    for label, low in LEVEL_BANDS[1:]:
        expr = F.when(level >= low, F.lit(label)).otherwise(expr)
    return expr


def level_distribution(levels: DataFrame) -> DataFrame:
    """Players per level band: five rows, always, empty bands with 0."""
    band = level_band(F.col("level"))
    counts = levels.agg(*[F.count_if(band == label).alias(f"b{i}") for i, (label, _) in enumerate(LEVEL_BANDS)])
    rows = [
        F.struct(F.lit(label).alias("band"), F.col(f"b{i}").alias("players")) for i, (label, _) in enumerate(LEVEL_BANDS)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("row")).select("row.band", "row.players")


def player_profile(events: DataFrame, ranges: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per registered player.

    ``first_reg`` is the earliest registration by ``(ts, log_file, line_no)``;
    province and gender come from that registration; ``level`` is the latest
    level; ``play_ms`` is the total play time over all days; ``spend`` sums
    the player's distinct orders with an amount.  Every input is reduced to
    one row per player before the joins on player; registrations and levels
    come from a single aggregate.
    """
    order = F.struct("ts", "log_file", "line_no")
    is_reg = F.col("event_type") == REGISTER
    has_level = ~F.col("event_type").isin(*NO_LEVEL_TYPES) & F.col("level").isNotNull()
    # Registration facts and the latest level in one pass: orderings are
    # null on rows that do not qualify, and min_by/max_by skip those rows.
    per_player = events.groupBy("player").agg(
        F.min(F.when(is_reg, F.col("ts"))).alias("first_reg"),
        F.count_if(is_reg).alias("registrations"),
        F.min_by("ip", F.when(is_reg, order)).alias("ip"),
        F.min_by("gender", F.when(is_reg, order)).alias("gender"),
        F.max_by("level", F.when(has_level, order)).alias("level"),
    ).where(F.col("registrations") > 0)
    located = join_ip_ranges(encode_ip_addresses(per_player), ranges).drop("ip", "ip_num")
    play = player_play_time(events).groupBy("player").agg(F.sum("play_ms").alias("play_ms"))
    spend = (
        orders.where(F.col("amount").isNotNull())
        .groupBy("player")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("spend"))
    )
    return (
        located.join(play, "player", "left")
        .join(spend, "player", "left")
        .select(
            "player",
            "first_reg",
            "registrations",
            F.coalesce("province", F.lit(UNKNOWN)).alias("province"),
            "gender",
            "level",
            F.coalesce("play_ms", F.lit(0)).cast("long").alias("play_ms"),
            F.coalesce("spend", F.lit(0).cast("decimal(28,2)")).alias("spend"),
        )
    )
