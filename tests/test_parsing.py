"""Raw line parsing: odd rows go to rejects with the right reason; fields are typed exactly.

Every line here is made up for the test, including the deliberately broken ones.
"""

import datetime as dt

from lines import action_records, log_lines
from playmetrics.sources.actions import action_rejects, decode_actions
from playmetrics.sources.game_log import game_events, game_log_rejects, parse_game_log

ODD_LINES = [
    "",                                                       # empty line
    "1|2016年2月1日,星期一,10:00:00",                          # three fields
    "1|2016年2月30日,星期二,10:00:00|1.2.3.4|a|x|男|3",         # impossible date
    "1|2016-02-01 10:00:00|1.2.3.4|b|x|男|3",                  # ISO date
    "1|2016年2月1日,星期一,10:00:00|1.2.3.4||x|男|3",           # no player
    "1|2016年2月1日,星期一,23:59:60|1.2.3.4|c|x|男|3",          # second 60
    "1|2016年2月1日,星期一,24:00:00|1.2.3.4|d|x|男|3",          # hour 24
    "02|2016年2月1日,星期一,10:00:00|1.2.3.4|e|x|男|23\r",      # leading zero code, CR after level
    "2|2016年2月1日,星期一,10:00:00|256.1.2.3|f|x||lv12",       # bad octet, empty gender, bad level
    "2|2016年02月01日,周一,10:00:00|1.2.3|g|x|M|12.5",          # zero-padded date, other weekday text
    "8|2016年2月29日,星期一,00:00:00|1.2.3.4|h|opponent",       # leap day, five fields
    "4|2016年2月1日,星期一,10:00:00|1.2.3.4|i",                  # exactly four fields
    "4|2016年2月1日,星期一,10:00:00|1.2.3.4| spaced |x|男|-7|extra",
]


def test_rejects_and_reasons(spark):
    parsed = parse_game_log(log_lines(spark, ODD_LINES))
    rejects = {r["line_no"]: r["reason"] for r in game_log_rejects(parsed).collect()}
    assert rejects == {
        1: "too_few_fields",
        2: "too_few_fields",
        3: "bad_time",
        4: "bad_time",
        5: "no_player",
        6: "bad_time",
        7: "bad_time",
    }
    events = {r["line_no"]: r for r in game_events(parsed).collect()}
    assert set(events) | set(rejects) == set(range(1, len(ODD_LINES) + 1))
    assert not set(events) & set(rejects)


def test_event_fields(spark):
    events = {r["player"]: r for r in game_events(parse_game_log(log_lines(spark, ODD_LINES))).collect()}
    e = events["e"]
    assert e["event_type"] == "02" and e["level"] is None and e["gender"] == "男"
    assert e["ts"] == dt.datetime(2016, 2, 1, 2, 0, 0) and e["day"] == dt.date(2016, 2, 1)
    f = events["f"]
    assert f["gender"] == "" and f["level"] is None and f["ip"] == "256.1.2.3"
    assert events["g"]["level"] is None and events["g"]["day"] == dt.date(2016, 2, 1)
    h = events["h"]
    assert h["day"] == dt.date(2016, 2, 29) and h["ts"] == dt.datetime(2016, 2, 28, 16, 0, 0)
    assert h["detail"] == "opponent" and h["gender"] is None and h["level"] is None
    i = events["i"]
    assert i["detail"] is None and i["gender"] is None and i["level"] is None
    assert events[" spaced "]["level"] == -7


def test_action_decoding(spark):
    at = dt.datetime(2016, 2, 1, 2, 0, 5)
    good = "\t".join(["gs", "1", "ios", "11", "m", "1", "2", "p", "强效太阳水", "1", "5", "v", "2016-02-01 10:00:01"])
    rows = [
        (0, 1, at, good),
        (0, 1, at, good),                          # delivered twice
        (0, 2, at, good.replace("\t", ",")),        # commas instead of tabs
        (0, 3, at, good.replace("2016-02-01 10:00:01", "2016-02-30 10:00:01")),
        (0, 4, at, good.replace("2016-02-01 10:00:01", "")),
        (0, 5, at, good + "\textra"),               # a 14th field is fine
        (1, 1, at, "\t".join(good.split("\t")[:9])),  # nine fields
    ]
    records = action_records(spark, rows)
    decoded = {(r["kafka_partition"], r["kafka_offset"]): r for r in decode_actions(records).collect()}
    assert set(decoded) == {(0, 1), (0, 5)}
    assert decoded[(0, 1)]["ts"] == dt.datetime(2016, 2, 1, 2, 0, 1)
    assert decoded[(0, 1)]["item"] == "强效太阳水"
    rejects = {(r["kafka_partition"], r["kafka_offset"]): r["reason"] for r in action_rejects(records).collect()}
    assert rejects == {(0, 2): "too_few_fields", (0, 3): "bad_time", (0, 4): "bad_time", (1, 1): "too_few_fields"}
