"""Locating game events by IP address, and counts per province.

Addresses become numbers (``a*2^24 + b*2^16 + c*2^8 + d``) and are looked
up in the disjoint kept IP rules with the bucketed range join of
:mod:`playmetrics.operators.range_join`.  The rules are a dimension whose
size does not grow with the log, so the join is normally a broadcast hash
join with no shuffle of the events; an address no rule covers, or an
invalid one, is placed in ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.config import BROADCAST_MAX_ROWS
from playmetrics.functions.events import ACTIVE_TYPES, REGISTER
from playmetrics.functions.parsing import ipv4_number
from playmetrics.operators.filters import filter_event_type, filter_event_types
from playmetrics.operators.numbering import number_rows
from playmetrics.operators.range_join import point_in_range_join

UNKNOWN = "unknown"


def encode_ip_addresses(df: DataFrame, ip_col: str = "ip", out_col: str = "ip_num") -> DataFrame:
    """Adds the numeric IPv4 address (null when the address is invalid)."""
    return df.withColumn(out_col, ipv4_number(F.col(ip_col)))


def join_ip_ranges(df: DataFrame, ranges: DataFrame, num_col: str = "ip_num") -> DataFrame:
    """Adds ``province`` from the range holding ``num_col``, else ``unknown``."""
    rules = ranges.select(
        F.col("ip_start").alias("_ip_start"), F.col("ip_end").alias("_ip_end"), F.col("province").alias("_province")
    )
    joined = point_in_range_join(df, num_col, rules, "_ip_start", "_ip_end", how="left")
    return joined.withColumn("province", F.coalesce(F.col("_province"), F.lit(UNKNOWN))).drop(
        "_ip_start", "_ip_end", "_province"
    )


def locate_events(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """``log_file, line_no, player, ip, ip_num, province`` for every event."""
    located = join_ip_ranges(encode_ip_addresses(events.select("log_file", "line_no", "player", "ip")), ranges)
    return located.select("log_file", "line_no", "player", "ip", "ip_num", "province")


def _located(events: DataFrame, ranges: DataFrame) -> DataFrame:
    return join_ip_ranges(encode_ip_addresses(events), ranges)


def province_distribution(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Registration events per province over the whole log (``unknown`` included)."""
    regs = filter_event_type(events, REGISTER).select("ip")
    return _located(regs, ranges).groupBy("province").agg(F.count(F.lit(1)).alias("players"))


def dnu_by_province(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Registration events per day and province."""
    regs = filter_event_type(events, REGISTER).select("day", "ip")
    return _located(regs, ranges).groupBy("day", "province").agg(F.count(F.lit(1)).alias("dnu"))


def dau_by_province(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct active players per day and province, by each event's own address."""
    active = filter_event_types(events, ACTIVE_TYPES).select("day", "player", "ip")
    return _located(active, ranges).groupBy("day", "province").agg(F.count_distinct("player").alias("dau"))


def impute_unmatched_ips(events: DataFrame, ranges: DataFrame, seed: int = 0) -> DataFrame:
    """Registrations per province where an unmatched address takes a drawn rule's province.

    This is how the legacy report fills gaps: an address no rule covers is
    given the province of a rule drawn at random from all but the last rule
    in rule order.  The draw here is a seeded hash of the event's position,
    so reruns agree.  Rules are numbered in rule order without a single-task
    window (:func:`~playmetrics.operators.numbering.number_rows`); the
    numbered list is broadcast only within ``BROADCAST_MAX_ROWS``.
    """
    numbered = number_rows(ranges.select("rule_no", "province"), "rule_no", "_draw").select(
        "_draw", F.col("province").alias("_drawn_province")
    )
    n_rules = ranges.count()
    if n_rules <= BROADCAST_MAX_ROWS:
        numbered = F.broadcast(numbered)
    regs = filter_event_type(events, REGISTER).select("log_file", "line_no", "ip")
    located = _located(regs, ranges)
    draws = max(n_rules - 1, 1)
    drawn = located.withColumn(
        "_draw",
        F.when(F.col("province") == UNKNOWN, F.pmod(F.xxhash64("log_file", "line_no", F.lit(seed)), F.lit(draws))),
    ).join(numbered, "_draw", "left")
    filled = F.when(F.col("province") == UNKNOWN, F.coalesce("_drawn_province", F.lit(UNKNOWN))).otherwise(
        F.col("province")
    )
    return drawn.groupBy(filled.alias("province")).agg(F.count(F.lit(1)).alias("players"))


def located_registrations(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """``day, player, province`` for every registration event."""
    regs = filter_event_type(events, REGISTER).select("day", "player", "ip")
    return _located(regs, ranges).select("day", "player", "province")
