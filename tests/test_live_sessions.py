"""Live sessions, with records that come late, twice and over several restarts, equal those of all records at once."""

import datetime as dt
import os
import random

from lines import action_records
from test_cheats import BASE, value
from playmetrics.operators.play_sessions import hourly_play, play_sessions
from playmetrics.sources.actions import decode_actions
from playmetrics.sources.tables import ACTION_LOG_SCHEMA
from playmetrics.streaming import live_sessions
from playmetrics.streaming.common import read_table_stream, run_until_caught_up


def sessions_by_hand(records):
    times = {}
    for player, second in records:
        times.setdefault(player, []).append(second)
    found = []
    for player, seconds in times.items():
        for second in sorted(seconds):
            if found and found[-1][0] == player and second - found[-1][2] < 1800:
                found[-1][2:] = [second, found[-1][3] + 1]
            else:
                found.append([player, second, second, 1])
    return sorted(map(tuple, found))


def test_late_and_repeated_records_over_restarts(spark, tmp_dir):
    draw = random.Random(9)
    played = [("busy" if draw.random() < 0.4 else f"p{i % 9}", draw.randint(0, 200_000)) for i in range(400)]
    played += [("bridge", 0), ("bridge", 3_000), ("bridge", 1_500), ("edge", 0), ("edge", 1_800), ("edge", 3_599), ("", 7)]
    rows = [(i % 3, i, BASE + dt.timedelta(seconds=i), value(player, second)) for i, (player, second) in enumerate(played)]
    draw.shuffle(rows)
    src, table, ckpt = (os.path.join(tmp_dir, x) for x in ("src", "table", "ckpt"))
    for i, part in enumerate([rows[:150], rows[100:300], rows[300:]]):
        action_records(spark, part).coalesce(1).write.parquet(os.path.join(src, f"part={i}"))
        run_until_caught_up(live_sessions.start_live_sessions(read_table_stream(spark, src, ACTION_LOG_SCHEMA), table, ckpt, None))
    at_once = play_sessions(hourly_play(decode_actions(action_records(spark, rows)))).collect()
    got = live_sessions.read_live_sessions(spark, table).collect()
    assert sorted(got) == sorted(at_once)
    first = min(r["start_ts"] for r in got if r["player"] == "bridge")
    as_seconds = lambda t: int((t - first).total_seconds())
    assert sorted((r["player"], as_seconds(r["start_ts"]), as_seconds(r["end_ts"]), r["actions"]) for r in got) == sessions_by_hand(played)
