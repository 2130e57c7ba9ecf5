"""Jobs go on after compaction, and after one that failed, as if it hadn't happened.  All input is made up."""

import pytest

from lines import action_records, log_lines
from test_streaming import LINES_DAY1, LINES_DAY2, burst
from playmetrics.sinks import batches
from playmetrics.sinks.keyvalue import DirectoryStore
from playmetrics.sources.tables import PURCHASES_SCHEMA
from playmetrics.streaming import actions, cheat_monitor, compaction, ingest, live_activity, revenue_monitor
from playmetrics.streaming.common import job_folder, table_glob

JOBS = [ingest.ingest_game_log_incremental, actions.decode_actions_stream, cheat_monitor.cheat_monitor, live_activity.live_active_players, revenue_monitor.revenue_monitor]


def arrive(spark, folder, i):
    """The i-th delivery of every table."""
    lines = [LINES_DAY1, LINES_DAY2, LINES_DAY1[:2]][i]
    log_lines(spark, lines, f"gs/game-2016020{i + 1}.log").coalesce(1).write.mode("append").parquet(f"{folder}/game_log.parquet")
    records = [burst("bot", 1, 0, 2, 8), burst("bot", 5, 8, 2, 8) + [(1, 1, burst("x", 1, 0, 1, 1)[0][2], "not an action")], burst("late", 50, 3, 1, 7)][i]
    action_records(spark, records).coalesce(1).write.mode("append").parquet(f"{folder}/action_log.parquet")
    order = (i // 2, "a", burst("x", 1, i, 1, 1)[0][2], None if i == 1 else i + 1, "gold", None, burst("x", 1, i, 1, 1)[0][2])
    frame = spark.createDataFrame([order[:3] + (None,) + order[4:]], PURCHASES_SCHEMA).withColumn("amount", batches.F.lit(order[3]).cast("decimal(18,2)"))
    frame.coalesce(1).write.mode("append").parquet(f"{folder}/purchases.parquet")


def results(spark, folder):
    stored = {job: sorted(map(str, result.read().collect())) for job, result in compaction.stored_results(spark, folder).items()}
    pairs = DirectoryStore(job_folder(spark, "cheat_monitor", table_glob(folder, "action_log"), "kv"))
    return stored | {"pairs": sorted(map(str, pairs.read(spark).collect()))}


def test_jobs_resume_after_compaction_as_without_it(spark, tmp_dir, monkeypatch):
    compacted, plain = f"{tmp_dir}/compacted", f"{tmp_dir}/plain"
    for i in range(3):
        arrive(spark, plain, i)
        arrive(spark, compacted, i)
        for job in JOBS:
            job(spark, compacted)
        if i == 1:
            before = results(spark, compacted)
            with monkeypatch.context() as failing:
                failing.setattr(batches, "list_run", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    compaction.compact_stored_results(spark, compacted)
            assert results(spark, compacted) == before
            rows = compaction.compact_stored_results(spark, compacted).collect()
            assert all(r["files_after"] <= r["files_before"] for r in rows)
            assert results(spark, compacted) == before
    for job in JOBS:
        job(spark, plain)
    assert results(spark, compacted) == results(spark, plain) and all(results(spark, plain).values())


def test_compaction_reads_the_stored_rows_once(spark, tmp_dir, monkeypatch):
    path, schema, read = f"{tmp_dir}/table", "id bigint, day string, batch_id bigint", spark.sparkContext.accumulator(0)
    opened = lambda: {row[0] for row in batches.read_batches(spark, path, schema).select(batches.F.input_file_name()).distinct().collect()}
    listed = lambda: batches.batch_files(spark, path).collect()
    assert listed() == []
    for batch_id, n in enumerate([4, 0, 3, 2]):
        rows = spark.range(n).select("id", batches.F.when(batches.F.col("id") > 0, batches.F.col("id") % 2).cast("string").alias("day"))
        batches.append_batch(rows, path, "day", batch_id)
    assert len(listed()) == len(opened()) and {row["batch_id"] for row in listed()} == {0, 2, 3}

    def counted(spark, path, schema, plain=batches.read_batches):
        def count(parts):
            for part in parts:
                read.add(part.num_rows)
                yield part

        return plain(spark, path, schema).mapInArrow(count, schema)

    before = sorted(map(str, batches.read_batches(spark, path, schema).collect()))
    for _ in range(2):
        with monkeypatch.context() as counting:
            counting.setattr(batches, "read_batches", counted)
            batches.compact_batches(spark, path, schema, "day")
        assert sorted(map(str, batches.read_batches(spark, path, schema).collect())) == before
        assert len(listed()) == len(opened()) and {row["batch_id"] for row in listed()} == {2, 3}
    assert read.value == 2 * len(before)
    plan = batches.batch_files(spark, path)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan and "Format: Parquet" not in plan


def test_a_table_without_rows_has_nothing_to_merge(spark, tmp_dir):
    path, schema = f"{tmp_dir}/table", "id bigint, batch_id bigint"
    for batch_id in range(2):
        batches.append_batch(spark.range(0), path, None, batch_id)
        batches.compact_batches(spark, path, schema)
    assert batches.batch_files(spark, path).count() == batches.read_batches(spark, path, schema).count() == 0
