"""Player, revenue and growth results worked out by hand on a few made-up log lines."""

import datetime as dt
from decimal import Decimal

import pytest

from lines import action_records, log_lines, rule_lines
from playmetrics.operators import activity, cheats, growth, profile, retention, revenue
from playmetrics.operators.geo import encode_ip_addresses, join_ip_ranges
from playmetrics.sources.actions import decode_actions
from playmetrics.sources.game_log import game_events, parse_game_log
from playmetrics.sources.ip_rules import read_ip_ranges
from playmetrics.sources.purchases import read_purchases
from playmetrics.sources.tables import PURCHASES_SCHEMA

RULES = ["a|b|16777216|16777471|c|d|North", "a|b|33554432|9223372036854775807|c|d|South"]
NORTH, SOUTH, NOWHERE = "1.0.0.5", "2.0.0.1", "1.0.1.0"


def line(code, day, player, ip=NORTH, hour=10, gender="男", level=1):
    return f"{code}|2016年2月{day}日,星期一,{hour:02d}:00:00|{ip}|{player}|x|{gender}|{level}"


ON_TIME = [
    line(1, 1, "ann"),
    line(3, 1, "ann", hour=12, level=12),
    line(1, 1, "bob", SOUTH, gender="女"),
    line(3, 1, "bob", SOUTH, hour=11),
    line(2, 2, "ann", level=13),
    line(3, 2, "ann", hour=11, level="NaN"),
    line(1, 3, "cat", NOWHERE),
    line(3, 3, "cat", NOWHERE, hour=10),
    line(2, 9, "ann", hour=0),
    line(3, 9, "ann", hour=1, level=20),
    line(2, 17, "bob", hour=0),
    line(3, 17, "bob", hour=0),
]


def order(number, player, day, amount, hour=2):
    at = dt.datetime(2016, 2, day, hour)
    return (number, player, at, None if amount is None else Decimal(amount), "box", "card", at)


ORDERS = [order(1, "ann", 1, "60.00"), order(1, "ann", 1, "60.00"), order(2, "ann", 3, "600.50"), order(3, "bob", 2, None), order(4, "eve", 2, "1.00"), order(5, "bob", 1, "5.00", 17)]


@pytest.fixture()
def events(spark):
    return game_events(parse_game_log(log_lines(spark, ON_TIME, "gs/game-20160202.log")))


@pytest.fixture()
def orders(spark):
    return read_purchases(spark.createDataFrame(ORDERS, PURCHASES_SCHEMA))


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def day(number):
    return dt.date(2016, 2, number)


def test_profiles_and_whales(spark, events, orders):
    ranges = read_ip_ranges(rule_lines(spark, RULES))
    profiles = profile.player_profile(events, ranges, orders)
    hour = 3_600_000
    assert rows(profiles, "player", "province", "gender", "level", "play_ms", "spend") == [
        ("ann", "North", "男", 20, 4 * hour, Decimal("660.50")),
        ("bob", "South", "女", 1, hour, Decimal("5.00")),
        ("cat", "unknown", "男", 1, 0, Decimal("0.00")),
    ]
    whales = revenue.whales_by_province(profiles, ranges, "600")
    assert rows(whales, "province", "players", "whales") == [("North", 1, 1), ("South", 1, 0), ("unknown", 1, 0)]


def test_retention_curve_and_weekly_actives(events):
    curve = {(r["day"].day, r["n"]): (r["cohort"], r["retained"]) for r in retention.retention_matrix(events).collect()}
    assert {k: v for k, v in curve.items() if v[1]} == {(1, 1): (2, 1), (1, 8): (2, 1), (1, 16): (2, 1)}
    assert max(n for d, n in curve if d == 3) == 14
    weekly = {r["day"].day: r["wau"] for r in activity.weekly_active_users(events).collect()}
    assert weekly == {1: 2, 2: 2, 3: 3, 4: 3, 5: 3, 6: 3, 7: 3, 8: 2, 9: 2, 10: 1, 11: 1, 12: 1, 13: 1, 14: 1, 15: 1, 16: 0, 17: 1}


def test_weekly_growth(events):
    got = {r["day"].day: tuple(r)[1:] for r in growth.weekly_growth_accounting(events).collect()}
    # new, retained, resurrected, churned
    assert got[1] == (2, 0, 0, 0) and got[3] == (3, 0, 0, 0)
    assert got[8] == (1, 1, 0, 1)
    assert got[9] == (1, 1, 0, 1)
    assert got[17] == (0, 0, 1, 1)


def test_revenue_by_day_and_cohort(events, orders):
    arpu = revenue.daily_revenue_arpu(orders, activity.daily_active_users(events))
    got = {r["day"].day: (r["revenue"], r["payers"], r["dau"]) for r in arpu.collect()}
    # The order at 17:00 UTC falls on the next game day.
    assert got[1] == (Decimal("60.00"), 1, 2) and got[2] == (Decimal("6.00"), 2, 1) and got[3] == (Decimal("600.50"), 1, 1)
    value = {(r["day"].day, r["n"]): (r["players"], r["payers"], r["revenue"]) for r in growth.cohort_ltv(events, orders).collect()}
    assert [value[1, n] for n in (0, 1, 2, 16)] == [(2, 1, Decimal("60.00")), (2, 2, Decimal("65.00")), (2, 2, Decimal("665.50")), (2, 2, Decimal("665.50"))]
    assert value[3, 0] == (1, 0, Decimal("0.00")) and (3, 15) not in value


def test_restated_days(events):
    got = {r["day"].day: tuple(r)[1:] for r in growth.kpi_restatements(events).collect()}
    # All lines stand in the file of 2 February: late for the first, in time for later days.
    assert got[1] == (0, 2, 0, 2, 4, day(2)) and got[2] == (0, 0, 1, 1, 0, day(2)) and got[3] == (1, 1, 1, 1, 0, day(2))


def test_rule_without_end_covers_its_addresses(spark):
    ranges = read_ip_ranges(rule_lines(spark, RULES))
    located = join_ip_ranges(encode_ip_addresses(spark.createDataFrame([(NORTH,), (SOUTH,), (NOWHERE,), ("255.255.255.255",), ("x",)], "ip string")), ranges)
    assert rows(located, "ip", "province") == sorted([(NORTH, "North"), (SOUTH, "South"), (NOWHERE, "unknown"), ("255.255.255.255", "South"), ("x", "unknown")])


def test_half_a_millisecond_makes_an_action_late(spark):
    from test_cheats import BASE, value

    delays = [60_000_000, 60_000_500, 59_999_999]
    records = action_records(spark, [(0, i, BASE + dt.timedelta(microseconds=d), value("p", 0)) for i, d in enumerate(delays)])
    assert rows(cheats.late_actions(decode_actions(records)), "kafka_offset", "delay_ms") == [(1, 60_000)]


def test_only_watched_items_are_shuffled(spark):
    from test_cheats import records

    plan = cheats.detect_cheaters(decode_actions(records(spark)))._jdf.queryExecution().executedPlan().toString()
    before_any_exchange = plan[plan.rindex("Exchange") :]
    assert "强效太阳水" in before_any_exchange
