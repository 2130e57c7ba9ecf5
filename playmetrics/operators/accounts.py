"""Who is behind an account: shared addresses, sudden moves and the login behind a payment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.events import ACTIVE_TYPES
from playmetrics.functions.parsing import ipv4_number
from playmetrics.operators.components import connected_components
from playmetrics.operators.filters import filter_event_types
from playmetrics.operators.geo import UNKNOWN, encode_ip_addresses, join_ip_ranges
from playmetrics.operators.hot_keys import join_facts, last_before
from playmetrics.sinks.checkpoints import settle

MAX_GAP_SECONDS = 3600

# Busy accounts are gone through hour by hour.
BUCKET_SECONDS = 3600


def sightings(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Distinct ``player, ip_num`` from logins, registrations and access documents, valid addresses only."""
    played = filter_event_types(events, ACTIVE_TYPES).select("player", ipv4_number(F.col("ip")).alias("ip_num"))
    visited = documents.where("player != ''").select("player", ipv4_number(F.col("ip")).alias("ip_num"))
    return played.union(visited).where("ip_num is not null").distinct()


def linked_accounts(seen: DataFrame) -> DataFrame:
    """``player, group_id, group_size, addresses`` for every player of ``seen`` (``player, ip_num``).

    Players seen at one address belong together, and so do all who are linked
    over any number of others.  A group is named after its least player, by the
    bytes of the name.  Each address ties its players to the least of them, so
    an address that thousands share gives thousands of links, not millions.
    """
    seen = settle(seen)
    hosts = settle(seen.groupBy("ip_num").agg(F.min("player").alias("host"), F.count("*").alias("players")))
    links = join_facts(seen, settle(hosts.where("players > 1")), "ip_num").select(F.col("player").alias("a"), F.col("host").alias("b"))
    grouped = connected_components(links).toDF("player", "group_id")

    def with_group(players: DataFrame) -> DataFrame:
        return players.join(grouped, "player", "left").withColumn("group_id", F.coalesce("group_id", "player"))

    players = settle(with_group(seen.select("player").distinct()))
    places = with_group(hosts.select(F.col("host").alias("player"))).groupBy("group_id").agg(F.count("*").alias("addresses"))
    sizes = players.groupBy("group_id").agg(F.count("*").alias("group_size")).join(places, "group_id")
    return join_facts(players, settle(sizes), "group_id").select("player", "group_id", "group_size", "addresses")


def located_logins(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Registrations and logins with their province."""
    logins = filter_event_types(events, ACTIVE_TYPES).select("log_file", "line_no", "player", "ts", "ip", "level")
    return join_ip_ranges(encode_ip_addresses(logins), ranges).drop("ip_num")


def login_location_alerts(logins: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Logins from another province less than ``max_gap_seconds`` after the player's login before.

    ``logins`` is the result of :func:`located_logins`.  Those without a known
    province are skipped, as if they weren't there.
    """
    known = logins.where(F.col("province") != UNKNOWN).select("log_file", "line_no", "player", "ts", "province", F.struct("ts", "province").alias("place"))
    hour = F.floor(F.unix_seconds("ts") / BUCKET_SECONDS)
    moved = last_before(known, "player", hour, ["ts", "log_file", "line_no"], "place").where("province != previous.province")
    gap = F.unix_micros("ts") - F.unix_micros("previous.ts")
    return moved.where(gap < max_gap_seconds * 1_000_000).select(
        "log_file", "line_no", "player", "ts", "province",
        F.col("previous.ts").alias("previous_ts"), F.col("previous.province").alias("previous_province"), F.floor(gap / 1000).alias("gap_ms"),
    )


def purchase_logins(orders: DataFrame, logins: DataFrame) -> DataFrame:
    """Every order with the player's last login or registration up to its time.

    ``logins`` is the result of :func:`located_logins`.  An event at the very
    time of the order counts.  The login's columns are null if there is none.
    """
    carried = ["log_file", "line_no", F.col("ts").alias("login_ts"), "ip", "province", "level"]
    offered = logins.select("player", "ts", F.lit(0).alias("kind"), "log_file", "line_no", F.struct(*carried).alias("login"))
    asked = orders.select("player", "ts", F.lit(1).alias("kind"), "order_id", "amount")
    both = offered.unionByName(asked, allowMissingColumns=True)
    hour = F.floor(F.unix_seconds("ts") / BUCKET_SECONDS)
    found = last_before(both, "player", hour, ["ts", "kind", "log_file", "line_no"], "login").where("kind = 1")
    since = F.floor((F.unix_micros("ts") - F.unix_micros("previous.login_ts")) / 1000)
    return found.select(
        "order_id", "player", "ts", "amount", "previous.log_file", "previous.line_no", "previous.login_ts",
        "previous.ip", "previous.province", "previous.level", since.alias("since_login_ms"),
    )
