"""Each batch job equals its DuckDB reference SQL on the small and the odd data folders."""

import importlib
import os

import pytest

from compare import assert_matches_sql

# (module, job, reference SQL constant)
CASES = [
    ("playmetrics.plans.logs", "read_game_log", "READ_GAME_LOG_SQL"),
    ("playmetrics.plans.logs", "game_log_rejects", "GAME_LOG_REJECTS_SQL"),
    ("playmetrics.plans.logs", "filter_time_range", "FILTER_TIME_RANGE_SQL"),
    ("playmetrics.plans.activity", "daily_new_users", "DAILY_NEW_USERS_SQL"),
    ("playmetrics.plans.activity", "daily_active_users", "DAILY_ACTIVE_USERS_SQL"),
    ("playmetrics.plans.activity", "average_sessions", "AVERAGE_SESSIONS_SQL"),
    ("playmetrics.plans.activity", "daily_event_mix", "DAILY_EVENT_MIX_SQL"),
    ("playmetrics.plans.activity", "weekly_active_users", "WEEKLY_ACTIVE_USERS_SQL"),
    ("playmetrics.plans.retention", "day1_retention", "DAY1_RETENTION_SQL"),
    ("playmetrics.plans.retention", "day1_retention_compat", "DAY1_RETENTION_COMPAT_SQL"),
    ("playmetrics.plans.retention", "day7_retention", "DAY7_RETENTION_SQL"),
    ("playmetrics.plans.retention", "day7_retention_compat", "DAY7_RETENTION_COMPAT_SQL"),
    ("playmetrics.plans.retention", "returning_registrations", "RETURNING_REGISTRATIONS_SQL"),
    ("playmetrics.plans.retention", "retention_matrix", "RETENTION_MATRIX_SQL"),
    ("playmetrics.plans.playtime", "player_play_time", "PLAYER_PLAY_TIME_SQL"),
    ("playmetrics.plans.playtime", "player_play_time_compat", "PLAYER_PLAY_TIME_COMPAT_SQL"),
    ("playmetrics.plans.playtime", "player_sessions", "PLAYER_SESSIONS_SQL"),
    ("playmetrics.plans.playtime", "average_play_hours", "AVERAGE_PLAY_HOURS_SQL"),
    ("playmetrics.plans.playtime", "average_play_hours_compat", "AVERAGE_PLAY_HOURS_COMPAT_SQL"),
    ("playmetrics.plans.playtime", "peak_online_players", "PEAK_ONLINE_PLAYERS_SQL"),
    ("playmetrics.plans.playtime", "session_length_distribution", "SESSION_LENGTH_DISTRIBUTION_SQL"),
    ("playmetrics.plans.geo", "read_ip_ranges", "READ_IP_RANGES_SQL"),
    ("playmetrics.plans.geo", "ip_rule_conflicts", "IP_RULE_CONFLICTS_SQL"),
    ("playmetrics.plans.geo", "locate_events", "LOCATE_EVENTS_SQL"),
    ("playmetrics.plans.geo", "province_distribution", "PROVINCE_DISTRIBUTION_SQL"),
    ("playmetrics.plans.geo", "dnu_by_province", "DNU_BY_PROVINCE_SQL"),
    ("playmetrics.plans.geo", "dau_by_province", "DAU_BY_PROVINCE_SQL"),
    ("playmetrics.plans.geo", "retention_by_province", "RETENTION_BY_PROVINCE_SQL"),
    ("playmetrics.plans.profile", "gender_distribution", "GENDER_DISTRIBUTION_SQL"),
    ("playmetrics.plans.profile", "latest_player_level", "LATEST_PLAYER_LEVEL_SQL"),
    ("playmetrics.plans.profile", "latest_player_level_compat", "LATEST_PLAYER_LEVEL_COMPAT_SQL"),
    ("playmetrics.plans.profile", "level_distribution", "LEVEL_DISTRIBUTION_SQL"),
    ("playmetrics.plans.profile", "player_profile", "PLAYER_PROFILE_SQL"),
    ("playmetrics.plans.cheats", "decode_actions", "DECODE_ACTIONS_SQL"),
    ("playmetrics.plans.cheats", "action_rejects", "ACTION_REJECTS_SQL"),
    ("playmetrics.plans.cheats", "sliding_item_usage", "SLIDING_ITEM_USAGE_SQL"),
    ("playmetrics.plans.cheats", "usage_gap_score", "USAGE_GAP_SCORE_SQL"),
    ("playmetrics.plans.cheats", "frequent_item_users", "FREQUENT_ITEM_USERS_SQL"),
    ("playmetrics.plans.cheats", "detect_cheaters", "DETECT_CHEATERS_SQL"),
    ("playmetrics.plans.cheats", "detect_cheaters_event_time", "DETECT_CHEATERS_EVENT_TIME_SQL"),
    ("playmetrics.plans.cheats", "alert_key_values", "WRITE_ALERTS_SQL"),
    ("playmetrics.plans.cheats", "write_alerts", "WRITE_ALERTS_SQL"),
    ("playmetrics.plans.cheats", "alerts_per_window", "ALERTS_PER_WINDOW_SQL"),
    ("playmetrics.plans.cheats", "repeat_cheaters", "REPEAT_CHEATERS_SQL"),
    ("playmetrics.plans.cheats", "late_actions", "LATE_ACTIONS_SQL"),
    ("playmetrics.plans.cheats", "item_use_daily", "ITEM_USE_DAILY_SQL"),
    ("playmetrics.plans.revenue", "read_purchases", "READ_PURCHASES_SQL"),
    ("playmetrics.plans.revenue", "total_revenue", "TOTAL_REVENUE_SQL"),
    ("playmetrics.plans.revenue", "revenue_per_window", "REVENUE_PER_WINDOW_SQL"),
    ("playmetrics.plans.revenue", "daily_revenue_arpu", "DAILY_REVENUE_ARPU_SQL"),
    ("playmetrics.plans.revenue", "whales_by_province", "WHALES_BY_PROVINCE_SQL"),
    ("playmetrics.plans.search", "read_access_documents", "READ_ACCESS_DOCUMENTS_SQL"),
    ("playmetrics.plans.search", "search_documents", "SEARCH_DOCUMENTS_SQL"),
    ("playmetrics.plans.search", "access_search", "SEARCH_DOCUMENTS_SQL"),
    ("playmetrics.plans.search", "count_document_hits", "COUNT_DOCUMENT_HITS_SQL"),
    ("playmetrics.plans.search", "access_hits_per_hour", "ACCESS_HITS_PER_HOUR_SQL"),
    ("playmetrics.plans.reports", "daily_kpi_metrics", "DAILY_KPI_REPORT_SQL"),
    ("playmetrics.plans.reports", "daily_kpi_report", "DAILY_KPI_REPORT_SQL"),
    ("playmetrics.plans.reports", "daily_kpi_report_compat", "DAILY_KPI_REPORT_COMPAT_SQL"),
    ("playmetrics.plans.reports", "province_report", "PROVINCE_REPORT_SQL"),
    ("playmetrics.plans.reports", "gender_report", "GENDER_REPORT_SQL"),
    ("playmetrics.plans.reports", "level_report", "LEVEL_REPORT_SQL"),
    ("playmetrics.plans.reports", "play_time_report", "PLAY_TIME_REPORT_SQL"),
    ("playmetrics.plans.reports", "session_report", "SESSION_REPORT_SQL"),
    ("playmetrics.plans.reports", "kpi_series_summary", "KPI_SERIES_SUMMARY_SQL"),
    ("playmetrics.plans.reports", "distribution_share", "DISTRIBUTION_SHARE_SQL"),
    ("playmetrics.plans.reports", "write_daily_report", "WRITE_DAILY_REPORT_SQL"),
    ("playmetrics.plans.reports", "write_distribution", "WRITE_DISTRIBUTION_SQL"),
    ("playmetrics.plans.reports", "publish_report_tables", "PUBLISH_REPORT_TABLES_SQL"),
    ("playmetrics.plans.growth", "weekly_growth_accounting", "WEEKLY_GROWTH_ACCOUNTING_SQL"),
    ("playmetrics.plans.growth", "cohort_ltv", "COHORT_LTV_SQL"),
    ("playmetrics.plans.growth", "kpi_restatements", "KPI_RESTATEMENTS_SQL"),
    ("playmetrics.plans.accounts", "login_location_alerts", "LOGIN_LOCATION_ALERTS_SQL"),
    ("playmetrics.plans.accounts", "purchase_logins", "PURCHASE_LOGINS_SQL"),
    ("playmetrics.plans.lifecycle", "onboarding_funnel", "ONBOARDING_FUNNEL_SQL"),
    ("playmetrics.plans.reports", "unusual_kpi_days", "UNUSUAL_KPI_DAYS_SQL"),
    ("playmetrics.streaming.cheat_monitor", "cheat_monitor", "CHEAT_MONITOR_SQL"),
    ("playmetrics.streaming.actions", "decode_actions_stream", "DECODE_ACTIONS_STREAM_SQL"),
    ("playmetrics.streaming.actions", "action_rejects_stream", "ACTION_REJECTS_STREAM_SQL"),
    ("playmetrics.streaming.live_sessions", "live_play_sessions", "LIVE_PLAY_SESSIONS_SQL"),
    ("playmetrics.streaming.revenue_monitor", "revenue_monitor", "REVENUE_MONITOR_SQL"),
    ("playmetrics.streaming.ingest", "ingest_game_log_incremental", "INGEST_GAME_LOG_INCREMENTAL_SQL"),
    ("playmetrics.streaming.live_activity", "live_active_players", "LIVE_ACTIVE_PLAYERS_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, module, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} folder")
    mod = importlib.import_module(module)
    assert_matches_sql(getattr(mod, job)(spark, data_dir), getattr(mod, sql), data_dir, f"{job}@{folder}")
