"""Account jobs against plain versions, with a busy account, chains, stars and ties.  All accounts are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from playmetrics.operators import accounts, hot_keys
from playmetrics.operators.components import connected_components

BASE = dt.datetime(2016, 2, 1)
LOGINS = "log_file string, line_no long, player string, ts timestamp, ip string, level int, province string"


def groups_of(pairs):
    """Least node of each node's group, by merging groups one link at a time."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)), key=str)
        parent[high] = low
    return {x: root(x) for x in parent}


def shared_addresses():
    draw = random.Random(5)
    chain = [(f"c{i:03}", n) for i in range(200) for n in (i, i + 1)]
    star = [(f"s{draw.random()}", 1_000) for _ in range(300)] + [("s-far", 1_000), ("s-far", 1_001), ("末", 1_001)]
    return chain + star + [("alone", 5_000), ("alone", 5_001), (" alone", 5_002)] + [(f"r{draw.randint(0, 150)}", draw.randint(6_000, 6_200)) for _ in range(160)]


@pytest.mark.parametrize("shuffled", [False, True])
def test_linked_accounts_follow_chains_and_stars(spark, monkeypatch, shuffled):
    if shuffled:  # as with more accounts than can be broadcast
        monkeypatch.setattr(hot_keys.join_facts, "__defaults__", (0, 50))
    seen = shared_addresses()
    root = groups_of([(player, ip) for player, ip in seen])
    players, places = defaultdict(set), defaultdict(set)
    for player, ip in seen:
        players[root[player]].add(player)
        places[root[player]].add(ip)
    expected = {p: (min(players[g], key=str.encode), len(players[g]), len(places[g])) for g in players for p in players[g]}
    got = accounts.linked_accounts(spark.createDataFrame(seen, "player string, ip_num long").distinct()).collect()
    assert {r["player"]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def test_components_ignore_loops_and_nulls(spark):
    links = spark.createDataFrame([(1, 1), (2, None), (5, 4), (4, 5), (3, 4), (9, 8)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(4, 3), (5, 3), (9, 8)}
    assert connected_components(links.where("a > 100")).collect() == []


def made_up_logins():
    draw = random.Random(7)
    rows = []
    for i in range(2_000):
        who = "busy" if draw.random() < 0.5 else f"p{draw.randint(1, 30)}"
        rows.append((f"f{i % 3}", i, who, BASE + dt.timedelta(seconds=60 * draw.randint(0, 4_000)), "1.2.3.4", i, draw.choice(["A", "B", "unknown"])))
    return rows


def test_moves_are_found_across_hours(spark):
    a_to_b = [("f", i, "commuter", BASE + dt.timedelta(minutes=59 * i), "", 1, "AB"[i % 2]) for i in range(10)]
    late = [("f", i, "slow", BASE + dt.timedelta(hours=i), "", 1, "AB"[i % 2]) for i in range(5)]
    rows = made_up_logins() + a_to_b + late
    known = sorted((r for r in rows if r[6] != "unknown"), key=lambda r: (r[2], r[3], r[0], r[1]))
    expected = {(b[0], b[1], b[2], a[3], a[6]) for a, b in zip(known, known[1:]) if a[2] == b[2] and a[6] != b[6] and b[3] - a[3] < dt.timedelta(hours=1)}
    got = accounts.login_location_alerts(spark.createDataFrame(rows, LOGINS)).collect()
    assert {(r["log_file"], r["line_no"], r["player"], r["previous_ts"], r["previous_province"]) for r in got} == expected and len(got) == len(expected)
    assert sum(r["player"] == "commuter" for r in got) == 9 and not any(r["player"] == "slow" for r in got)


def test_orders_find_the_last_login_before_them(spark):
    logins, draw = made_up_logins(), random.Random(8)
    orders = [(i, draw.choice(["busy", "p1", "nobody"]), BASE + dt.timedelta(seconds=60 * draw.randint(-100, 9_000)), None) for i in range(300)]
    expected = {}
    for order, who, at, _ in orders:
        before = [r for r in logins if r[2] == who and r[3] <= at]
        last = max(before, key=lambda r: (r[3], r[0], r[1]), default=None)
        expected[order] = last and (last[0], last[1], last[3], (at - last[3]) // dt.timedelta(milliseconds=1))
    frame = spark.createDataFrame(orders, "order_id long, player string, ts timestamp, amount decimal(18,2)")
    got = accounts.purchase_logins(frame, spark.createDataFrame(logins, LOGINS)).collect()
    found = {r["order_id"]: r["log_file"] and (r["log_file"], r["line_no"], r["login_ts"], r["since_login_ms"]) for r in got}
    assert found == expected and len(got) == len(orders)
