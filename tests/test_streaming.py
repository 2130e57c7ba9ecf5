"""Streaming jobs stopped and restarted from their checkpoints, input arriving in two files.

All records and log lines are made up for the test.
"""

import datetime as dt
import os
from decimal import Decimal

from lines import action_records, log_lines
from test_cheats import BASE, value
from playmetrics.operators import cheats
from playmetrics.sources.actions import action_rejects, decode_actions, read_action_stream
from playmetrics.sources.tables import ACTION_LOG_SCHEMA, GAME_LOG_SCHEMA, PURCHASES_SCHEMA
from playmetrics.streaming import actions, cheat_monitor, ingest, live_activity, revenue_monitor
from playmetrics.streaming.common import read_table_stream, run_until_caught_up


def burst(player, first_offset, start_s, gap_s, n):
    return [(0, first_offset + i, BASE + dt.timedelta(seconds=start_s + i * gap_s), value(player, start_s + i * gap_s)) for i in range(n)]


def test_cheat_monitor_restart(spark, tmp_dir):
    src, store, ckpt = (os.path.join(tmp_dir, x) for x in ("src", "store", "ckpt"))
    first = burst("bot", 1, 0, 2, 8) + burst("slow", 100, 0, 9, 3)
    second = burst("slow", 103, 27, 9, 3) + burst("bot", 9, 40, 3, 6)
    all_rows = first + second
    for i, rows in enumerate([first, second]):
        action_records(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"part={i}"))
        records = read_table_stream(spark, src, ACTION_LOG_SCHEMA)
        run_until_caught_up(cheat_monitor.run_cheat_monitor(records, store, ckpt, trigger=None))
    records = read_table_stream(spark, src, ACTION_LOG_SCHEMA)
    run_until_caught_up(cheat_monitor.run_cheat_monitor(records, store, ckpt, trigger=None))
    got = cheat_monitor.read_alert_store(spark, store)
    expected = cheats.detect_cheaters(decode_actions(action_records(spark, all_rows)))
    key = lambda r: (r["window_start"], r["player"], r["uses"], r["gap_ms"])
    assert sorted(map(key, got.collect())) == sorted(map(key, expected.collect()))
    keys = [r["key"] for r in got.collect()]
    assert len(keys) == len(set(keys)) > 0


def test_revenue_monitor_ignores_resent_orders(spark, tmp_dir):
    src, totals, ckpt = (os.path.join(tmp_dir, x) for x in ("src", "totals", "ckpt"))
    t = dt.datetime(2016, 2, 1)
    batches = [
        [(1, "a", t, Decimal("6.00"), "x", None, t), (2, "b", t, Decimal("30.00"), "y", "card", t)],
        [(2, "b", t, Decimal("30.00"), "y", "card", t), (3, "c", t, None, "z", "card", t), (4, "c", t, Decimal("1.50"), "z", "", t)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, PURCHASES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"part={i}"))
        stream = read_table_stream(spark, src, PURCHASES_SCHEMA)
        run_until_caught_up(revenue_monitor.start_revenue_monitor(stream, totals, ckpt, trigger=None))
    (row,) = revenue_monitor.read_running_revenue(spark, totals).collect()
    assert row["revenue"] == Decimal("37.50") and row["orders"] == 3


LINES_DAY1 = [
    "1|2016年2月1日,星期一,10:00:00|1.2.3.4|a|x|男|1",
    "2|2016年2月1日,星期一,11:00:00|1.2.3.4|b|x|男|1",
    "bad line",
]
LINES_DAY2 = [
    "2|2016年2月2日,星期二,10:00:00|1.2.3.4|a|x|男|1",
    "2|2016年2月1日,星期一,23:00:00|1.2.3.4|c|x|男|1",  # written a day late
]


def write_log(spark, src, i, lines, name):
    log_lines(spark, lines, name).coalesce(1).write.mode("overwrite").parquet(os.path.join(src, f"part={i}"))


def test_ingest_restart_keeps_each_line_once(spark, tmp_dir):
    src, events, rejects, ckpt = (os.path.join(tmp_dir, x) for x in ("src", "events", "rejects", "ckpt"))
    for i, (lines, name) in enumerate([(LINES_DAY1, "gs/game-20160201.log"), (LINES_DAY2, "gs/game-20160202.log")]):
        write_log(spark, src, i, lines, name)
        run_until_caught_up(ingest.start_game_log_ingest(read_table_stream(spark, src, GAME_LOG_SCHEMA), events, rejects, ckpt, None))
    run_until_caught_up(ingest.start_game_log_ingest(read_table_stream(spark, src, GAME_LOG_SCHEMA), events, rejects, ckpt, None))
    stored = ingest.read_ingested_events(spark, events).collect()
    assert sorted((r["log_file"], r["line_no"]) for r in stored) == [
        ("gs/game-20160201.log", 1), ("gs/game-20160201.log", 2), ("gs/game-20160202.log", 1), ("gs/game-20160202.log", 2)
    ]
    late = [r for r in stored if r["player"] == "c"][0]
    assert late["day"] == dt.date(2016, 2, 1)
    assert [r["reason"] for r in ingest.read_ingested_rejects(spark, rejects).collect()] == ["too_few_fields"]


def test_live_active_players_updates_late_days(spark, tmp_dir):
    src, table, ckpt = (os.path.join(tmp_dir, x) for x in ("src", "table", "ckpt"))
    for i, (lines, name) in enumerate([(LINES_DAY1, "f1"), (LINES_DAY2, "f2")]):
        write_log(spark, src, i, lines, name)
        stream = read_table_stream(spark, src, GAME_LOG_SCHEMA)
        run_until_caught_up(live_activity.start_live_active_players(stream, table, ckpt, None))
    got = {r["day"]: r["dau"] for r in live_activity.read_live_active_players(spark, table).collect()}
    assert got == {dt.date(2016, 2, 1): 3, dt.date(2016, 2, 2): 1}


def test_records_an_hour_late_are_decoded_and_raise_alerts(spark, tmp_dir):
    src, out = os.path.join(tmp_dir, "src"), lambda name: os.path.join(tmp_dir, name)
    newer = burst("bot", 1, 3600, 2, 8) + [(0, 50, BASE, "not a record")]
    older = burst("early", 100, 0, 2, 6) + burst("bot", 1, 3600, 2, 3) + [(0, 51, BASE, "neither")]
    for i, rows in enumerate([newer, older]):
        action_records(spark, rows).coalesce(1).write.parquet(os.path.join(src, f"part={i}"))
        records = read_action_stream(spark, "parquet", {}, src)
        run_until_caught_up(actions.run_action_decoder(records, out("actions"), out("rejects"), out("decoder"), None))
        run_until_caught_up(cheat_monitor.run_cheat_monitor(records, out("store"), out("monitor"), trigger=None))
    everything = action_records(spark, newer + older)
    rows = lambda frame: sorted(map(tuple, frame.collect()))
    assert rows(actions.read_stored_actions(spark, out("actions"))) == rows(decode_actions(everything))
    assert rows(actions.read_stored_rejects(spark, out("rejects"))) == rows(action_rejects(everything))
    alerts = cheat_monitor.read_alert_store(spark, out("store")).drop("key", "value")
    assert rows(alerts) == rows(cheats.detect_cheaters(decode_actions(everything)))
    assert {r["player"] for r in alerts.collect()} == {"bot", "early"}


def test_live_active_players_counts_lines_weeks_late(spark, tmp_dir):
    src, table, ckpt = (os.path.join(tmp_dir, x) for x in ("src", "table", "ckpt"))
    newer = ["2|2016年2月20日,星期六,10:00:00|1.2.3.4|a|x|男|1"]
    for i, lines in enumerate([newer, LINES_DAY1]):
        write_log(spark, src, i, lines, f"f{i}")
        stream = read_table_stream(spark, src, GAME_LOG_SCHEMA)
        run_until_caught_up(live_activity.start_live_active_players(stream, table, ckpt, None))
    got = {r["day"]: r["dau"] for r in live_activity.read_live_active_players(spark, table).collect()}
    assert got == {dt.date(2016, 2, 1): 2, dt.date(2016, 2, 20): 1}
