"""Event and play-time filters on made-up rows, nulls included."""

import datetime as dt

import pytest

from playmetrics.operators import filters

EVENTS = [("1", "男", 16), ("02", "女", 17), ("2", "", 40), (None, None, 17), ("3", "男", 15)]


@pytest.fixture()
def events(spark):
    # Times are hours in UTC on 1 February; the game zone is eight hours ahead.
    rows = [(code, gender, dt.datetime(2016, 2, 1) + dt.timedelta(hours=hour)) for code, gender, hour in EVENTS]
    return spark.createDataFrame(rows, "event_type string, gender string, ts timestamp")


def codes(frame):
    return [r["event_type"] for r in frame.collect()]


@pytest.mark.parametrize(
    "name,arguments,expected",
    [
        ("filter_event_type", ["2"], ["2"]),
        ("filter_event_types", [["1", "2"]], ["1", "2"]),
        ("filter_event_types", [[]], []),
        ("exclude_event_types", [["1", "2"]], ["02", "3"]),
        ("exclude_event_types", [[]], ["1", "02", "2", None, "3"]),
        ("filter_gender", ["男"], ["1", "3"]),
        ("filter_time_range", ["2016-02-02 00:00:00", "2016-02-02 01:00:00"], ["1"]),
        ("filter_type_in_range", ["02", "2016-02-02 00:00:00", "2016-02-02 02:00:00"], ["02"]),
    ],
)
def test_event_filters(events, name, arguments, expected):
    assert codes(getattr(filters, name)(events, *arguments)) == expected


def test_play_hours_have_no_lower_bound(spark):
    hour = 3_600_000
    play = spark.createDataFrame([(-5,), (0,), (2 * hour,), (2 * hour + 1,), (None,)], "play_ms bigint")
    assert [r["play_ms"] for r in filters.filter_play_hours(play, 2).collect()] == [-5, 0, 2 * hour]
