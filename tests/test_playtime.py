"""Play time: the bucketed computation equals a one-bucket window, and laws hold."""

import datetime as dt
import random

from lines import log_lines
from playmetrics.operators import playtime
from playmetrics.sources.game_log import game_events, parse_game_log


def random_log(n_players=6, n_events=400, seed=3):
    rng = random.Random(seed)
    lines = []
    for _ in range(n_events):
        player = f"p{rng.randint(1, n_players)}"
        code = rng.choice(["1", "2", "2", "3", "3", "4"])
        day = rng.randint(1, 3)
        second = rng.choice([0, 59, 60, 3599, rng.randint(0, 86399)])
        t = dt.timedelta(seconds=second)
        clock = f"{t.seconds // 3600:02d}:{t.seconds // 60 % 60:02d}:{t.seconds % 60:02d}"
        lines.append(f"{code}|2016年2月{day}日,星期一,{clock}|1.2.3.4|{player}|x|男|5")
    return lines


def test_buckets_do_not_change_results(spark):
    events = game_events(parse_game_log(log_lines(spark, random_log()))).cache()
    whole_day = {(r["day"], r["player"]): r["play_ms"] for r in playtime.player_play_time(events, 86_400).collect()}
    for bucket in (1, 60, 3600):
        got = {(r["day"], r["player"]): r["play_ms"] for r in playtime.player_play_time(events, bucket).collect()}
        assert got == whole_day
    assert all(0 <= v <= 86_400_000 for v in whole_day.values())


def test_sessions_sum_to_play_time(spark):
    events = game_events(parse_game_log(log_lines(spark, random_log(seed=11)))).cache()
    play = {(r["day"], r["player"]): r["play_ms"] for r in playtime.player_play_time(events).collect()}
    totals = {}
    for r in playtime.player_sessions(events, 60).collect():
        key = (r["day"], r["player"])
        totals[key] = totals.get(key, 0) + r["duration_ms"]
        assert r["start_ts"] <= r["end_ts"]
    assert totals == play


def test_alternating_sessions_agree_with_compat(spark):
    lines = [
        "1|2016年2月1日,星期一,08:00:00|1.2.3.4|a|x|男|5",
        "3|2016年2月1日,星期一,09:00:00|1.2.3.4|a|x|男|5",
        "2|2016年2月1日,星期一,10:00:00|1.2.3.4|a|x|男|5",
        "3|2016年2月1日,星期一,10:30:00|1.2.3.4|a|x|男|5",
        "3|2016年2月2日,星期二,01:00:00|1.2.3.4|a|x|男|5",
        "2|2016年2月2日,星期二,23:00:00|1.2.3.4|a|x|男|5",
    ]
    events = game_events(parse_game_log(log_lines(spark, lines)))
    default = {(r["day"], r["player"]): r["play_ms"] for r in playtime.player_play_time(events).collect()}
    compat = {(r["day"], r["player"]): r["play_ms"] for r in playtime.player_play_time_compat(events).collect()}
    assert default == compat
    assert default[(dt.date(2016, 2, 1), "a")] == 90 * 60_000
    assert default[(dt.date(2016, 2, 2), "a")] == 2 * 3_600_000


def test_peak_online(spark):
    lines = [
        "2|2016年2月1日,星期一,08:00:00|1.2.3.4|a|x|男|5",
        "3|2016年2月1日,星期一,10:00:00|1.2.3.4|a|x|男|5",
        "2|2016年2月1日,星期一,09:00:00|1.2.3.4|b|x|男|5",
        "3|2016年2月1日,星期一,11:00:00|1.2.3.4|b|x|男|5",
        "2|2016年2月1日,星期一,10:00:00|1.2.3.4|c|x|男|5",
        "3|2016年2月1日,星期一,10:30:00|1.2.3.4|c|x|男|5",
    ]
    events = game_events(parse_game_log(log_lines(spark, lines)))
    (row,) = playtime.peak_online_players(events).collect()
    # a leaves at 10:00 exactly when c arrives, so at most two are online; first at 09:00.
    assert row["peak"] == 2
    assert row["peak_at"] == dt.datetime(2016, 2, 1, 1, 0, 0)
