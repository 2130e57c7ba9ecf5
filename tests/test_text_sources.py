"""Text inputs round-trip to the same raw tables, and rows are numbered exactly."""

import os
import random

from pyspark.sql import functions as F

from lines import log_lines
from playmetrics.operators.numbering import number_rows, read_text_lines
from playmetrics.sources.game_log import read_log_text
from playmetrics.sources.ip_rules import read_ip_rules_text


def test_log_text_round_trip(spark, tmp_dir):
    rng = random.Random(5)
    expected = []
    for server in ("gs000", "gs001"):
        os.makedirs(os.path.join(tmp_dir, "logs", server))
        for day in (1, 2):
            name = f"{server}/game-2016020{day}.log"
            # Made-up lines, some empty or broken, as logs contain them.
            lines = [f"2|2016年2月{day}日,星期一,10:00:{i % 60:02d}|1.2.3.4|p{rng.randint(1, 9)}|x|男|{i}" for i in range(rng.randint(1, 400))]
            lines[0:0] = ["", "broken|line"]
            with open(os.path.join(tmp_dir, "logs", name), "w", encoding="utf-8") as fh:
                fh.write("\n".join(lines) + "\n")
            expected += [(name, i + 1, line) for i, line in enumerate(lines)]
    got = read_log_text(spark, os.path.join(tmp_dir, "logs", "*", "*.log"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_line_numbers_across_splits(spark, tmp_dir):
    path = os.path.join(tmp_dir, "big.txt")
    with open(path, "w", encoding="utf-8") as fh:
        for i in range(200_000):
            fh.write(f"line {i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        df = read_text_lines(spark, path)
        assert df.rdd.getNumPartitions() >= 1
        bad = df.where(F.col("line") != F.concat(F.lit("line "), (F.col("line_no") - 1).cast("string"))).count()
        assert bad == 0 and df.count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_rule_text_numbers(spark, tmp_dir):
    path = os.path.join(tmp_dir, "rules.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a|b|1|2|c|d|north\n\nx|y|3|4|c|d|south\n")
    assert [tuple(r) for r in read_ip_rules_text(spark, path).orderBy("rule_no").collect()] == [
        (1, "a|b|1|2|c|d|north"), (2, ""), (3, "x|y|3|4|c|d|south")
    ]


def test_number_rows_is_consecutive(spark):
    df = spark.createDataFrame([(k * 7 % 1000,) for k in range(1000)], "k long")
    numbered = number_rows(df, "k", blocks=5)
    got = numbered.collect()
    assert sorted((r["k"], r["row_index"]) for r in got) == [(k, k) for k in range(1000)]
    assert numbered.join(numbered.withColumnRenamed("row_index", "again"), "k").where("row_index != again").count() == 0


def test_log_text_matches_parquet_lines(spark, tmp_dir):
    lines = ["1|2016年2月1日,星期一,10:00:00|1.2.3.4|a|x|男|1", "3|2016年2月1日,星期一,11:00:00|1.2.3.4|a|x|男|1"]
    os.makedirs(os.path.join(tmp_dir, "l", "gs9"))
    with open(os.path.join(tmp_dir, "l", "gs9", "game-20160201.log"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    from_text = read_log_text(spark, os.path.join(tmp_dir, "l", "*", "*.log"))
    from_table = log_lines(spark, lines, "gs9/game-20160201.log")
    assert sorted(from_text.collect()) == sorted(from_table.collect())
