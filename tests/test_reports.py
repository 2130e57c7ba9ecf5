"""Report jobs rerun, over corrected input and over folders that share their tables.

All log lines are made up for the test.
"""

import os

from lines import log_lines
from playmetrics.plans import logs, reports
from playmetrics.sinks.files import read_daily_report, read_distribution


def line(code, day, player, hour=10):
    return f"{code}|2016年2月{day}日,星期一,{hour:02d}:00:00|1.2.3.4|{player}|x|男|1"


def folder(spark, tmp_dir, name, lines):
    path = os.path.join(tmp_dir, name)
    log_lines(spark, lines, f"gs/{name}.log").coalesce(1).write.mode("overwrite").parquet(f"{path}/game_log.parquet")
    return path


def by_day(frame):
    return {r["day"].day: tuple(r)[1:] for r in frame.collect()}


def test_a_result_outlives_later_jobs_and_corrected_input(spark, tmp_dir):
    data, out = folder(spark, tmp_dir, "log", [line(1, 1, "a"), line(1, 3, "b"), "bad line"]), os.path.join(tmp_dir, "out")
    first = logs.read_game_log(spark, data, out)
    assert logs.game_log_rejects(spark, data, out).count() == 1
    assert first.count() == 2
    folder(spark, tmp_dir, "log", [line(1, 1, "a")])
    assert logs.read_game_log(spark, data, out).count() == 1
    assert logs.game_log_rejects(spark, data, out).count() == 0


def test_a_late_line_in_another_folder_adds_to_its_day(spark, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    monday = folder(spark, tmp_dir, "monday", [line(1, 1, f"p{i}") for i in range(5)])
    tuesday = folder(spark, tmp_dir, "tuesday", [line(2, 2, "p0"), line(2, 2, "p1"), line(2, 1, "late")])
    reports.daily_kpi_report(spark, monday, out)
    got = by_day(reports.daily_kpi_report(spark, tuesday, out).select("day", "dnu", "dau", "d1_rate"))
    assert got == {1: (5, 6, 0.4), 2: (0, 2, None)}
    assert by_day(read_daily_report(spark, f"{out}/daily/dnu", "user_num", "int")) == {1: (5,), 2: (0,)}
    assert by_day(read_daily_report(spark, f"{out}/daily/d1rr", "rate")) == {1: (0.4,), 2: (None,)}


def test_daily_tables_have_one_schema_whoever_writes_them(spark, tmp_dir):
    data = folder(spark, tmp_dir, "log", [line(1, 1, "a"), line(3, 1, "a", 12), line(2, 3, "a"), line(3, 3, "a", 11)])
    jobs = [reports.daily_kpi_report, reports.play_time_report, reports.session_report]
    for name, order in (("forth", jobs), ("back", jobs[::-1])):
        out = os.path.join(tmp_dir, name)
        results = {job: job(spark, data, out) for job in order}
        assert by_day(results[reports.play_time_report]) == {1: (2.0,), 3: (1.0,)}
        assert by_day(results[reports.session_report]) == {1: (1.0,), 3: (1.0,)}
        assert by_day(read_daily_report(spark, f"{out}/daily/average_game_time", "time")) == {1: (2.0,), 2: (None,), 3: (1.0,)}
        assert by_day(read_daily_report(spark, f"{out}/daily/average_game_times", "times")) == {1: (1.0,), 2: (None,), 3: (1.0,)}


def test_summary_names_every_metric_of_an_empty_log(spark, tmp_dir):
    rows = reports.kpi_series_summary(spark, folder(spark, tmp_dir, "log", ["bad line"])).collect()
    assert {r["metric"] for r in rows} == {"dnu", "dau", "d1_rate", "d7_rate", "avg_sessions", "avg_hours"}
    assert all(r["min"] is None and r["mean"] is None for r in rows)


def test_lines_are_combined_before_any_shuffle(spark, tmp_dir, data_root):
    from playmetrics.operators.profile import latest_player_level
    from playmetrics.plans import inputs

    events = inputs.events(spark, f"{data_root}/sf0.001")
    plan = latest_player_level(events)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.rindex("Exchange") :]
    assert "HashAggregate" in below and "Scan parquet" in below and "Sort" not in below


def test_a_distribution_outlives_the_next_run(spark, tmp_dir):
    data, out = folder(spark, tmp_dir, "log", [line(1, 1, "a"), line(1, 3, "b")]), os.path.join(tmp_dir, "out")
    first = reports.gender_report(spark, data, out)
    folder(spark, tmp_dir, "log", [line(1, 1, "a")])
    second = reports.gender_report(spark, data, out)
    males = lambda frame: max(r["players"] for r in frame.collect())
    assert (males(first), males(second)) == (2, 1)
    assert males(read_distribution(spark, f"{out}/snapshots/gender")) == 1
