"""Cheat windows on hand-made potion bursts (players and items are made up).

Times are seconds after 10:00:00 game time; windows are 30 s long, start
every 20 s, and use arrival time.
"""

import datetime as dt

import pytest

from lines import action_records
from playmetrics.operators import cheats
from playmetrics.sources.actions import decode_actions

BASE = dt.datetime(2016, 2, 1, 2, 0, 0)  # 10:00:00 in UTC+8
POTION = "强效太阳水"

# player -> (event seconds, arrival seconds or None for "same")
BURSTS = {
    "fast": ([11, 12, 13, 14, 15], None),
    "four": ([11, 12, 13, 14], None),
    "twice": ([21, 22, 23, 24, 25], None),
    "dupes": ([12, 12, 12, 12, 12], None),
    "at_limit": ([-50, -30, -20, -10, 0], 15),
    "under": ([-49, -30, -20, -10, 0], 15),
}


def value(player, t, item=POTION, code="11"):
    clock = (BASE + dt.timedelta(hours=8, seconds=t)).strftime("%Y-%m-%d %H:%M:%S")
    return "\t".join(["gs", "1", "ios", code, "m", "1", "2", player, item, "1", "5", "v", clock])


def records(spark, item=POTION, code="11"):
    rows, offset = [], 0
    for player, (events, arrival) in BURSTS.items():
        for t in events:
            offset += 1
            at = BASE + dt.timedelta(seconds=t if arrival is None else arrival)
            rows.append((0, offset, at, value(player, t, item, code)))
    return action_records(spark, rows)


def window(start):
    return BASE + dt.timedelta(seconds=start)


def test_alerts(spark):
    alerts = cheats.detect_cheaters(decode_actions(records(spark)))
    got = sorted((r["player"], r["window_start"], r["gap_ms"]) for r in alerts.collect())
    assert got == sorted(
        [
            ("fast", window(0), 800.0),
            ("twice", window(0), 800.0),
            ("twice", window(20), 800.0),
            ("dupes", window(0), 0.0),
            ("under", window(0), 9800.0),
        ]
    )


@pytest.mark.parametrize("item,code", [("金创药", "11"), (POTION, "12")])
def test_other_items_or_codes_raise_nothing(spark, item, code):
    assert cheats.detect_cheaters(decode_actions(records(spark, item, code))).count() == 0


def test_keys_and_values(spark):
    pairs = {r["key"]: r["value"] for r in cheats.alert_pairs(cheats.detect_cheaters(decode_actions(records(spark)))).collect()}
    end_ms = int((window(30) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    assert pairs[f"fast_{end_ms}"] == "800.0"
    assert pairs[f"dupes_{end_ms}"] == "0.0"
    assert len(pairs) == 5


def test_gap_score_of_single_use_is_zero(spark):
    usage = cheats.sliding_item_usage(decode_actions(records(spark)))
    scores = cheats.usage_gap_score(usage).collect()
    assert all(r["gap_ms"] >= 0 for r in scores)
    assert all(r["gap_ms"] == 0.0 for r in scores if r["uses"] == 1)


def test_event_time_windows(spark):
    alerts = cheats.detect_cheaters_event_time(decode_actions(records(spark)))
    got = {(r["player"], r["window_start"]) for r in alerts.collect()}
    # At 3 s on event time: the steady bursts qualify, the spread-out ones do not.
    assert ("fast", window(0)) in got and ("twice", window(20)) in got
    assert not any(p in ("at_limit", "under", "four") for p, _ in got)
