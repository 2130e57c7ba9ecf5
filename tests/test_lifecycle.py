"""Funnel, churn risk, period counts and unusual days on made-up logs and on the data folders."""

import datetime as dt
import random

import pytest

from compare import duckdb_rows
from lines import log_lines
from playmetrics.operators import kpi, lifecycle, periods
from playmetrics.plans import geo as geo_jobs
from playmetrics.plans import lifecycle as jobs
from playmetrics.sources.game_log import game_events, parse_game_log

DAY = dt.date(2016, 2, 1)
EVENTS = "log_file string, line_no long, player string, event_type string, ts timestamp, day date"


def events(spark, rows):
    """rows: (player, code, hours since the first midnight of the game zone)."""
    start = dt.datetime(2016, 1, 31, 16)
    timed = [("f", i, player, code, start + dt.timedelta(hours=hours), DAY + dt.timedelta(days=int(hours // 24))) for i, (player, code, hours) in enumerate(rows)]
    return spark.createDataFrame(timed, EVENTS)


def funnel_by_hand(rows, steps):
    reached = {}
    for player in {r[0] for r in rows}:
        ordered = sorted((hours, i, code) for i, (who, code, hours) in enumerate(rows) if who == player)
        step, start = 0, None
        for hours, _, code in ordered:
            if step < len(steps) and code == steps[step] and (start is None or hours < start + 168):
                start = hours if start is None else start
                step += 1
        for k in range(1, step + 1):
            key = (DAY + dt.timedelta(days=int(start // 24)), k)
            reached[key] = reached.get(key, 0) + 1
    return reached


@pytest.mark.parametrize("steps", [("1", "9", "4", "12"), ("1", "9", "9"), ("1",)])
def test_funnel_equals_going_step_by_step(spark, steps):
    draw = random.Random(3)
    rows = [(f"p{draw.randint(1, 40)}" if draw.random() < 0.7 else "busy", draw.choice(["1", "9", "4", "12", "2"]), draw.choice([draw.randint(0, 300), 5])) for _ in range(600)]
    rows += [("edge", "1", 10), ("edge", "9", 178), ("in time", "1", 10), ("in time", "9", 177.99), ("tie", "9", 20), ("tie", "1", 20), ("tie", "9", 20)]
    got = lifecycle.onboarding_funnel(events(spark, rows), steps).collect()
    assert {(r["day"], r["step"]): r["players"] for r in got if r["players"]} == funnel_by_hand(rows, steps)
    assert all(r["complete"] == (r["day"] + dt.timedelta(days=7) <= DAY + dt.timedelta(days=12)) for r in got)


def test_churn_risk_learns_only_from_the_past(spark):
    draw = random.Random(4)
    loyal = [(f"l{i}", "2", 24 * d + 1) for i in range(60) for d in range(36) if draw.random() < 0.7]
    leaving = [(f"q{i}", "2", 24 * d + 1) for i in range(120) for d in range(i % 30) if d > i % 30 - 5]
    as_of = DAY + dt.timedelta(days=28)
    full = {r["player"]: r for r in lifecycle.churn_risk(events(spark, loyal + leaving), as_of).collect()}
    past = lifecycle.churn_risk(events(spark, [r for r in loyal + leaving if r[2] < 28 * 24]), as_of).collect()
    assert {r["player"]: r["churn_risk"] for r in past} == {p: r["churn_risk"] for p, r in full.items()}
    assert all(r["churned"] is None for r in past) and {r["churned"] for r in full.values()} == {True, False}
    assert lifecycle.churn_risk(events(spark, []), as_of).collect() == []


def test_churn_risk_ranks_and_is_calibrated(spark, data_root):
    rows = jobs.churn_risk(spark, f"{data_root}/sf0.01").collect()
    _, expected = duckdb_rows(jobs.CHURNED_PLAYERS_SQL, f"{data_root}/sf0.01")
    assert sorted((r["player"], r["churned"]) for r in rows) == sorted(expected)
    away, back = ([r["churn_risk"] for r in rows if r["churned"] is gone] for gone in (True, False))
    assert len(away) >= 50 and len(back) >= 50
    right = sum((a > b) + (a == b) / 2 for a in away for b in back) / (len(away) * len(back))
    assert right >= 0.75 and abs(sum(away + back) / len(rows) - len(away) / len(rows)) <= 0.15


def test_period_estimates_are_close_to_exact_counts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {tuple(r)[:3]: r["players_est"] for r in geo_jobs.period_active_players(spark, folder).collect()}
    exact = {row[:3]: row[3] for row in duckdb_rows(geo_jobs.PERIOD_ACTIVE_PLAYERS_SQL, folder)[1]}
    assert got.keys() == exact.keys() and all(abs(got[k] / exact[k] - 1) < 0.05 for k in exact)


def test_merged_summaries_count_each_player_once(spark):
    logins = spark.range(300_000).selectExpr("date_add(date'2016-02-01', int(id % 3)) as day", "concat('P', id % 2) as province", "string(id % 100000) as player")
    day, next_day = DAY, DAY + dt.timedelta(days=1)
    asked = [(day, next_day), (day, day), (dt.date(2017, 1, 1), dt.date(2017, 2, 1))]
    got = {tuple(r)[:3]: r["players_est"] for r in periods.period_active_players(periods.summarise_players(logins), asked).collect()}
    ids = range(300_000)
    count = lambda days, provinces: len({i % 100_000 for i in ids if i % 3 in days and i % 2 in provinces})
    wanted = {(day, next_day, None): count({0, 1}, {0, 1}), (day, day, None): count({0}, {0, 1})}
    wanted |= {(day, next_day, f"P{p}"): count({0, 1}, {p}) for p in (0, 1)} | {(day, day, f"P{p}"): count({0}, {p}) for p in (0, 1)}
    assert got.keys() == wanted.keys() and all(abs(got[k] / wanted[k] - 1) < 0.03 for k in wanted)


def test_planted_outliers_stand_out_and_a_weekly_pattern_does_not(spark):
    def report(changes):
        rows = [(DAY + dt.timedelta(days=i), 100 + 10 * (i % 7) + changes.get(i, 0), 500, None, 0.5, 1.0, 2.0) for i in range(60)]
        return spark.createDataFrame(rows, "day date, dnu long, dau long, d1_rate double, d7_rate double, avg_sessions double, avg_hours double")

    quiet = kpi.unusual_kpi_days(report({})).collect()
    assert len(quiet) == 360 and not any(r["unusual"] for r in quiet)
    noisy = {i: i * 37 % 5 for i in range(60)}
    found = kpi.unusual_kpi_days(report(noisy | {45: 200, 52: -90})).where("unusual").collect()
    assert {(r["metric"], (r["day"] - DAY).days) for r in found} == {("dnu", 45), ("dnu", 52)}


def test_funnel_reads_late_lines_in_order(spark):
    """Made-up log lines; the quest is written to a later file with an earlier time."""
    time = "2016年2月1日,星期一,10:00:0"
    first = log_lines(spark, [f"1|{time}1|1.2.3.4|a|x|男|1", f"9|{time}3|1.2.3.4|a|x|男|1"])
    late = log_lines(spark, [f"9|{time}0|1.2.3.4|b|x|男|1", f"1|{time}2|1.2.3.4|b|x|男|1"], "gs000/game-20160202.log")
    got = lifecycle.onboarding_funnel(game_events(parse_game_log(first.union(late)))).orderBy("step").collect()
    assert [r["players"] for r in got] == [2, 1, 0, 0] and [r["share"] for r in got] == [1, 0.5, 0, 0]
