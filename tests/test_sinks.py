"""Report sinks: day-keyed replacement, snapshots, key-value stores, catalog tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from playmetrics.sinks import files
from playmetrics.sinks.batches import append_batch, compact_batches, read_batches
from playmetrics.sinks.catalog import REPORT_SCHEMAS
from playmetrics.sinks.keyvalue import DirectoryStore, write_key_values
from playmetrics.sinks.runs import current_runs
from playmetrics.plans import reports

D = [dt.date(2016, 2, d) for d in range(1, 5)]


def daily(spark, rows):
    return spark.createDataFrame(rows, "day date, dnu bigint")


def stored(spark, path):
    return {r["day"]: r["value"] for r in files.read_daily_report(spark, path).collect()}


def test_rerun_replaces_only_its_days(spark, tmp_dir):
    path = os.path.join(tmp_dir, "dnu")
    files.write_daily_report(daily(spark, [(D[0], 1), (D[1], 2)]), path, "dnu")
    files.write_daily_report(daily(spark, [(D[1], 20), (D[2], 30)]), path, "dnu")
    assert stored(spark, path) == {D[0]: 1.0, D[1]: 20.0, D[2]: 30.0}
    files.write_daily_report(daily(spark, [(D[1], 20), (D[2], 30)]), path, "dnu")
    assert stored(spark, path) == {D[0]: 1.0, D[1]: 20.0, D[2]: 30.0}


def test_snapshot_replaces_everything(spark, tmp_dir):
    path = os.path.join(tmp_dir, "gender")
    files.write_distribution(spark.createDataFrame([("male", 1), ("female", 2)], "gender string, players bigint"), path, "gender")
    files.write_distribution(spark.createDataFrame([("male", 5)], "gender string, players bigint"), path, "gender")
    assert [tuple(r) for r in files.read_distribution(spark, path).collect()] == [("male", 5)]


def test_directory_store_sets_and_deletes(spark, tmp_dir):
    store = DirectoryStore("file:" + os.path.join(tmp_dir, "kv"))
    write_key_values(spark.createDataFrame([("a_1", "800.0"), ("b_1", "0.0")], "key string, value string"), store)
    write_key_values(spark.createDataFrame([("a_1", "800.0"), ("b_1", None)], "key string, value string"), store)
    assert {r["key"]: r["value"] for r in store.read(spark).collect()} == {"a_1": "800.0"}


def test_publish_report_tables(spark, data_root):
    counts = reports.publish_report_tables(spark, os.path.join(data_root, "sf0.001"), database="report_check")
    by_table = {r["table"]: r["row_count"] for r in counts.collect()}
    assert set(by_table) == set(REPORT_SCHEMAS)
    assert by_table["gender"] == 2 and by_table["rank"] == 5
    for table, columns in REPORT_SCHEMAS.items():
        schema = spark.table(f"report_check.{table}").schema
        assert [(f.name, f.dataType.simpleString()) for f in schema] == [(c, t) for _, c, t in columns]
    counts_again = {r["table"]: r["row_count"] for r in reports.publish_report_tables(spark, os.path.join(data_root, "sf0.001"), database="report_check").collect()}
    assert counts_again == by_table


def test_daily_kpi_report_writes_its_tables(spark, data_root, tmp_dir):
    out = os.path.join(tmp_dir, "kpi_out")
    report = {r["day"]: r for r in reports.daily_kpi_report(spark, os.path.join(data_root, "sf0.001"), out).collect()}
    for metric, table, column, dtype in reports.DAILY_TABLES:
        stored = {r["day"]: r[column] for r in files.read_daily_report(spark, os.path.join(out, "daily", table), column, dtype).collect()}
        assert stored == {day: row[metric] for day, row in report.items()}
    (log,) = current_runs(spark, os.path.join(out, "game_log")).values()
    events_days = {r["day"] for r in spark.read.parquet(log).where("kind = 'event'").select("day").distinct().collect()}
    assert events_days <= set(report)


def test_compaction_keeps_every_row_and_later_batches(spark, tmp_dir):
    path, schema = os.path.join(tmp_dir, "table"), "n bigint, day int, batch_id bigint"
    for batch in range(6):
        append_batch(spark.range(5).selectExpr(f"id + {10 * batch} as n", "cast(id % 2 as int) as day"), path, "day", batch)
    rows = lambda: sorted(map(tuple, read_batches(spark, path, schema).select("n", "day", "batch_id").collect()))
    opened = lambda: read_batches(spark, path, schema).select(F.input_file_name()).distinct().count()
    before, files_before = rows(), opened()
    compact_batches(spark, path, schema, "day")
    assert rows() == before and opened() < files_before
    append_batch(spark.range(1).selectExpr("id as n", "1 as day"), path, "day", 5)  # the newest batch, retried
    append_batch(spark.range(1).selectExpr("99 as n", "1 as day"), path, "day", 6)
    compact_batches(spark, path, schema, "day")
    assert rows() == sorted([r for r in before if r[1:] != (1, 5)] + [(0, 1, 5), (99, 1, 6)])


def test_compacted_store_keeps_its_pairs(spark, tmp_dir):
    store = DirectoryStore(os.path.join(tmp_dir, "kv"))
    for pairs in ([("a", "1"), ("b", "2")], [("a", None), ("c", "3")], [("b", "4")]):
        store.write_frame(spark.createDataFrame(pairs, "key string, value string"))
    store.compact(spark)
    store.write_frame(spark.createDataFrame([("d", "5")], "key string, value string"))
    assert {r["key"]: r["value"] for r in store.read(spark).collect()} == {"b": "4", "c": "3", "d": "5"}
