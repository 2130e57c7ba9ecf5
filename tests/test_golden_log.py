"""A worked example: a hand-made log whose metrics were computed by hand.

All names and addresses are made up for the test.  It covers an event at
midnight, a session across midnight, a double login, a login exactly seven
days after registration, short type 6 and 8 rows, an unknown gender, both
ends of an IP range, an unmatched address and a level above 50.
"""

import datetime as dt

import pytest

from lines import as_dict, log_lines, rule_lines
from playmetrics.operators import activity, geo, kpi, playtime, profile, retention
from playmetrics.sources.game_log import game_events, parse_game_log
from playmetrics.sources.ip_rules import read_ip_ranges

GOLDEN = [
    "1|2016年2月1日,星期一,10:00:00|10.0.0.0|p1|x|女|1",
    "1|2016年2月1日,星期一,10:30:00|10.0.0.255|p2|x|男|1",
    "3|2016年2月1日,星期一,11:00:00|10.0.0.0|p1|x|女|9",
    "3|2016年2月1日,星期一,11:00:00|10.0.0.255|p2|x|男|9",
    "2|2016年2月1日,星期一,12:00:00|10.0.0.0|p1|x|女|9",
    "4|2016年2月1日,星期一,12:30:00|10.0.0.0|p1|x|女|10",
    "3|2016年2月1日,星期一,13:00:00|10.0.0.0|p1|x|女|10",
    "1|2016年2月1日,星期一,23:00:00|10.0.1.5|p3|x|未知|1",
    "6|2016年2月1日,星期一,23:30:00|10.0.1.5|p3|500",
    "2|2016年2月2日,星期二,00:00:00|10.0.0.255|p2|x|男|9",
    "3|2016年2月2日,星期二,01:00:00|10.0.1.5|p3|x|未知|20",
    "3|2016年2月2日,星期二,02:00:00|10.0.0.255|p2|x|男|9",
    "2|2016年2月2日,星期二,22:00:00|10.0.1.5|p3|x|未知|20",
    "3|2016年2月2日,星期二,23:00:00|10.0.1.5|p3|x|未知|20",
    "2|2016年2月8日,星期一,00:00:00|10.0.0.0|p1|x|女|55",
    "2|2016年2月8日,星期一,01:00:00|10.0.0.0|p1|x|女|55",
    "3|2016年2月8日,星期一,02:00:00|10.0.0.0|p1|x|女|55",
    "8|2016年2月8日,星期一,03:00:00|10.0.0.0|p1|p2",
]

# 10.0.0.0-10.0.0.255, 10.0.2.0-10.0.2.255 and 10.0.255.0-10.1.0.255 (two buckets).
RULES = [
    "x|x|167772160|167772415|x|x|north",
    "x|x|167772672|167772927|x|x|south",
    "x|x|167837440|167837951|x|x|east",
]

D1, D2, D8 = dt.date(2016, 2, 1), dt.date(2016, 2, 2), dt.date(2016, 2, 8)


@pytest.fixture(scope="module")
def events(spark):
    return game_events(parse_game_log(log_lines(spark, GOLDEN))).cache()


@pytest.fixture(scope="module")
def ranges(spark):
    return read_ip_ranges(rule_lines(spark, RULES))


def test_daily_counts(events):
    dnu = as_dict(activity.daily_new_users(events), "day", "dnu")
    dau = as_dict(activity.daily_active_users(events), "day", "dau")
    assert dnu == {D1: 3, D2: 0, D8: 0}
    assert dau == {D1: 3, D2: 2, D8: 1}


def test_average_sessions(events):
    assert as_dict(activity.average_sessions(events), "day", "avg_sessions") == {D1: 1.33, D2: 1.0, D8: 2.0}


def test_average_hours(events):
    assert as_dict(playtime.average_play_hours(events), "day", "avg_hours") == {D1: 1.17, D2: 2.0, D8: 2.0}
    compat = as_dict(playtime.average_play_hours_compat(events), "day", "avg_hours")
    assert compat[D1] == 1.17 and compat[D2] == 2.0 and compat[D8] == -404127.0


def test_retention(events):
    assert as_dict(retention.day1_retention(events), "day", "rate")[D1] == pytest.approx(2 / 3)
    assert as_dict(retention.day1_retention_compat(events), "day", "rate")[D1] == pytest.approx(1 / 3)
    assert as_dict(retention.day7_retention(events), "day", "rate")[D1] == pytest.approx(1 / 3)
    assert as_dict(retention.day7_retention_compat(events), "day", "rate")[D1] == 1.0


def test_gender_levels_and_bands(events):
    assert as_dict(profile.gender_distribution(events), "gender", "players") == {"male": 1, "female": 2}
    levels = profile.latest_player_level(events)
    assert as_dict(levels, "player", "level") == {"p1": 55, "p2": 9, "p3": 20}
    bands = as_dict(profile.level_distribution(levels), "band", "players")
    assert [bands[b] for b in ["1-10", "10-20", "20-30", "30-40", "40-50"]] == [1, 0, 1, 0, 1]


def test_provinces(events, ranges):
    assert as_dict(geo.province_distribution(events, ranges), "province", "players") == {"north": 2, "unknown": 1}


def test_kpi_quiet_days(events):
    rows = {r["day"]: r for r in kpi.daily_kpi(events).collect()}
    assert len(rows) == 8
    quiet = rows[dt.date(2016, 2, 5)]
    assert (quiet["dnu"], quiet["dau"], quiet["d1_rate"], quiet["avg_hours"]) == (0, 0, None, None)


def test_sessions_sum_to_play_time(events):
    sessions = playtime.player_sessions(events)
    totals = {}
    for r in sessions.collect():
        totals[(r["day"], r["player"])] = totals.get((r["day"], r["player"]), 0) + r["duration_ms"]
    play = {(r["day"], r["player"]): r["play_ms"] for r in playtime.player_play_time(events).collect()}
    assert totals == play
    assert play[(D2, "p3")] == 2 * 3_600_000
