"""Search over nested documents and revenue from resent payment records (all made up)."""

import datetime as dt
import os
from decimal import Decimal

from playmetrics.operators import revenue, search
from playmetrics.sources.purchases import read_purchases
from playmetrics.sources.tables import ACCESS_DOCS_SCHEMA, PURCHASES_SCHEMA


def docs(spark):
    def access(t, time):
        return (t, time, None, None, None, None, None)

    ingested = dt.datetime(2016, 2, 1)
    rows = [
        ("a", access(1, 99), ingested),
        ("b", access(1, 100), ingested),
        ("c", access(1, 102), ingested),
        ("d", access(1, 103), ingested),
        ("e", access(2, 101), ingested),
        ("f", None, ingested),
        ("g", access(None, 101), ingested),
        ("h", access(1, None), ingested),
    ]
    return spark.createDataFrame(rows, ACCESS_DOCS_SCHEMA)


def test_closed_range_search(spark):
    hits = search.search_documents(docs(spark), 1, 100, 102)
    assert sorted(r["doc_id"] for r in hits.collect()) == ["b", "c"]
    assert search.count_document_hits(docs(spark), 1, 100, 102).collect()[0]["hits"] == 2
    assert search.count_document_hits(docs(spark), 9, 100, 102).collect()[0]["hits"] == 0


def test_search_filters_reach_parquet(spark, tmp_dir):
    path = f"{tmp_dir}/docs"
    docs(spark).write.parquet(path)
    from playmetrics.sources.access_docs import load_access_documents

    plan = search.search_documents(load_access_documents(spark, path), 1, 100, 102)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(access.type), IsNotNull(access.time), EqualTo(access.type,1)" in plan


def test_orders_counted_once(spark):
    t = dt.datetime(2016, 2, 1, 1, 0, 0)
    rows = [
        (1, "a", t, Decimal("6.00"), "x", "card", t),
        (1, "a", t, Decimal("6.00"), "x", "card", t),
        (2, "b", t + dt.timedelta(milliseconds=500), Decimal("30.00"), "y", None, t),
        (3, "b", t + dt.timedelta(seconds=1), None, "y", "", t),
        (4, "c", t + dt.timedelta(days=1), Decimal("648.00"), "z", "alipay", t + dt.timedelta(days=2)),
    ]
    orders = read_purchases(spark.createDataFrame(rows, PURCHASES_SCHEMA))
    assert orders.count() == 4
    (total,) = revenue.total_revenue(orders).collect()
    assert total["revenue"] == Decimal("684.00") and total["orders"] == 3
    per_second = {r["window_start"]: (r["revenue"], r["orders"]) for r in revenue.revenue_per_window(orders).collect()}
    assert per_second[t] == (Decimal("36.00"), 2)


def test_no_orders_gives_zero_total(spark):
    empty = spark.createDataFrame([], PURCHASES_SCHEMA)
    (total,) = revenue.total_revenue(read_purchases(empty)).collect()
    assert total["revenue"] == Decimal("0.00") and total["orders"] == 0


def test_search_over_json_export(spark, tmp_dir):
    from playmetrics.sources.access_docs import load_access_documents

    path = os.path.join(tmp_dir, "docs_json")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.json"), "w", encoding="utf-8") as fh:
        # Made-up documents in the export's JSON Lines form.
        fh.write('{"doc_id": "a", "access": {"type": 1, "time": 99}, "ingested_at": "2016-02-01T00:00:00Z"}\n')
        fh.write('{"doc_id": "b", "access": {"type": 1, "time": 100}, "ingested_at": "2016-02-01T00:00:00Z"}\n')
        fh.write('{"doc_id": "f", "ingested_at": "2016-02-01T00:00:00Z"}\n')
    docs_json = load_access_documents(spark, path, source_format="json")
    assert [r["doc_id"] for r in search.search_documents(docs_json, 1, 100, 102).collect()] == ["b"]
