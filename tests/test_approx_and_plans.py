"""Held-out accuracy of the approximate jobs, imputation laws, and plan shapes."""

import os

from pyspark.sql import functions as F

from playmetrics.operators import activity, geo, playtime
from playmetrics.plans import inputs, reports
from playmetrics.sources.game_log import store_game_log, stored_events


def folder(data_root, name="sf0.01"):
    return os.path.join(data_root, name)


def test_approx_dau_within_five_percent(spark, data_root):
    events = inputs.events(spark, folder(data_root))
    exact = {r["day"]: r["dau"] for r in activity.daily_active_users(events).collect()}
    est = {r["day"]: r["dau_est"] for r in activity.approx_daily_active_users(events).collect()}
    assert set(est) == set(exact)
    for day, dau in exact.items():
        assert abs(est[day] - dau) <= 0.05 * dau


def test_approx_quantiles_rank_error(spark, data_root):
    events = inputs.events(spark, folder(data_root))
    exact = {}
    for r in playtime.player_play_time(events).collect():
        exact.setdefault(r["day"], []).append(r["play_ms"])
    for r in playtime.approx_play_time_quantiles(events).collect():
        values = sorted(exact[r["day"]])
        n = len(values)
        assert r["players"] == n
        for q, got in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"])):
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_imputation_keeps_totals_and_fills_unknown(spark, data_root):
    events = inputs.events(spark, folder(data_root))
    ranges = inputs.ip_ranges(spark, folder(data_root))
    imputed = {r["province"]: r["players"] for r in geo.impute_unmatched_ips(events, ranges).collect()}
    plain = {r["province"]: r["players"] for r in geo.province_distribution(events, ranges).collect()}
    assert sum(imputed.values()) == sum(plain.values())
    assert "unknown" not in imputed
    again = {r["province"]: r["players"] for r in geo.impute_unmatched_ips(events, ranges).collect()}
    assert again == imputed


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, data_root):
    d = folder(data_root, "sf0.001")
    for df in [
        reports.daily_kpi_metrics(spark, d),
        reports.distribution_share(spark, d),
        playtime.peak_online_players(inputs.events(spark, d)),
    ]:
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_stored_log_prunes_days_and_columns(spark, data_root, tmp_dir):
    path = os.path.join(tmp_dir, "log")
    store_game_log(inputs.parsed_log(spark, folder(data_root, "sf0.001")), path)
    sliced = stored_events(spark, path).where(F.col("day") == "2016-02-09").groupBy().count()
    plan = plan_of(sliced)
    assert "PartitionFilters: [isnotnull(kind" in plan and "(day#" in plan
    assert "ReadSchema: struct<>" in plan


def test_player_days_aggregate_combines_map_side(spark, data_root):
    plan = plan_of(activity.daily_active_users(inputs.events(spark, folder(data_root, "sf0.001"))))
    assert "partial_count" in plan
