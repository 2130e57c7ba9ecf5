"""Table-level preparation steps on made-up rows."""

import datetime as dt

from playmetrics.operators.prepare import assign_report_day, label_event_types, normalize_event_time


def test_normalize_event_time(spark):
    df = spark.createDataFrame([("2016年2月1日,星期一,00:00:01",), ("2016年2月30日,星期二,00:00:01",), (None,)], "t string")
    rows = normalize_event_time(df, "t").collect()
    assert rows[0]["ts"] == dt.datetime(2016, 1, 31, 16, 0, 1) and rows[0]["ts_valid"]
    assert rows[1]["ts"] is None and not rows[1]["ts_valid"]
    assert rows[2]["ts"] is None and not rows[2]["ts_valid"]


def test_assign_report_day(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 2, 1, 16, 30),)], "ts timestamp")
    (row,) = assign_report_day(df, days=7).collect()
    assert row["day"] == dt.date(2016, 2, 2)
    assert row["day_start"] == dt.datetime(2016, 2, 1, 16, 0) and row["day_end"] == dt.datetime(2016, 2, 8, 16, 0)
    assert row["label"] == "02-02"


def test_label_event_types(spark):
    df = spark.createDataFrame([("1",), ("02",), ("12",), (None,)], "event_type string")
    assert [r["event_name"] for r in label_event_types(df).collect()] == ["register", None, "purchase", None]
