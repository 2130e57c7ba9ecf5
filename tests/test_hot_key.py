"""One account writing a third of all lines: results equal a brute-force reading.

The log is made up for the test: a busy idle account ('bot') logs in and
out all day long, next to a handful of ordinary players.
"""

import datetime as dt
import random

from lines import log_lines
from playmetrics.operators import activity, playtime, profile
from playmetrics.sources.game_log import game_events, parse_game_log

BASE = dt.datetime(2016, 2, 1)


def make_log(seed=17):
    rng = random.Random(seed)
    rows = []
    for day in range(3):
        for _ in range(900):
            who = "bot" if rng.random() < 0.4 else f"p{rng.randint(1, 8)}"
            t = BASE + dt.timedelta(days=day, seconds=rng.randint(0, 86399))
            code = rng.choice(["1", "2", "2", "3", "3", "9"])
            level = rng.randint(1, 60)
            rows.append((t, code, who, level))
    lines = [
        f"{code}|{t.year}年{t.month}月{t.day}日,星期一,{t:%H:%M:%S}|1.2.3.4|{who}|x|男|{level}"
        for t, code, who, level in rows
    ]
    return rows, lines


def brute_play_time(rows):
    """Play time per (day, player) straight from the definition."""
    by_key = {}
    for i, (t, code, who, _) in enumerate(rows):
        if code in ("1", "2", "3"):
            by_key.setdefault((t.date(), who), []).append((t, i + 1, code))
    out = {}
    for (day, who), evs in by_key.items():
        evs.sort()
        start = dt.datetime.combine(day, dt.time())
        end = start + dt.timedelta(days=1)
        total = 0
        for k, (t, _, code) in enumerate(evs):
            if code in ("1", "2"):
                nxt = evs[k + 1][0] if k + 1 < len(evs) else end
                total += (nxt - t) // dt.timedelta(milliseconds=1)
            elif k == 0:
                total += (t - start) // dt.timedelta(milliseconds=1)
        out[(day, who)] = total
    return out


def test_hot_account_results(spark):
    rows, lines = make_log()
    assert sum(1 for r in rows if r[2] == "bot") > len(rows) / 3
    events = game_events(parse_game_log(log_lines(spark, lines))).cache()

    got_play = {(r["day"], r["player"]): r["play_ms"] for r in playtime.player_play_time(events).collect()}
    assert got_play == brute_play_time(rows)

    dau = {r["day"]: r["dau"] for r in activity.daily_active_users(events).collect()}
    expected_dau = {}
    for t, code, who, _ in rows:
        expected_dau.setdefault(t.date(), set())
        if code in ("1", "2"):
            expected_dau[t.date()].add(who)
    assert dau == {day: len(players) for day, players in expected_dau.items()}

    latest = {r["player"]: r["level"] for r in profile.latest_player_level(events).collect()}
    expected_latest = {}
    for i, (t, code, who, level) in enumerate(rows):
        key = (t, i + 1)
        if who not in expected_latest or key > expected_latest[who][0]:
            expected_latest[who] = (key, level)
    assert latest == {who: level for who, (_, level) in expected_latest.items()}
