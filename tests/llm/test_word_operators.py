"""Passages, counts and mixes against versions that go word by word."""

import re

from corpus import collected, documents, prose, words
from pyspark.sql import functions as F

from playmetrics.llm import decontamination, quality_rules, source_mixing
from playmetrics.llm.boosting import fit_trees

import numpy as np

PLAIN = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def test_passages_match_a_search_of_every_window(spark):
    items = [" ".join(words(30, 1)), " ".join(words(12, 2)), " ".join(words(4, 3)), " ".join(words(12, 2))]
    item = items[0].split()
    texts = [
        prose(80, 9) + " " + " ".join(item[5:15]).upper() + ", " + prose(20, 10),
        " ".join(item[5:14]) + " " + prose(50, 11),
        items[1] + " " + items[1] + "! " + items[2],
        "-".join(words(4, 3)),
        prose(200, 12),
    ]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    expected = []
    for i, text in enumerate(texts):
        found, hit, named = PLAIN.findall(text.lower()), set(), set()
        for n, item in enumerate(PLAIN.findall(x.lower()) for x in items):
            size = min(len(item), 10)
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)}
            for k in range(len(found) - size + 1):
                if tuple(found[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    named.add(str(n))
        expected.append((i, len(found), len(hit), tuple(sorted(named))))
    assert collected(decontamination.find_passages(documents(spark, texts), benchmark)) == sorted(expected, key=str)
    kept = decontamination.drop_contaminated(documents(spark, texts), benchmark)
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, _, hit, _ in expected if not hit] == [1, 4]


def test_targets_share_the_excess_of_full_sources(spark):
    sizes = {"a": 100, "b": 2, "c": 10, None: 1, "é": 50}
    frame = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    weight = dict(zip(["a", "b", "c", "é", None], [1, 2, 3, 1, 2]))
    target, full, left = {}, set(), sum(sizes.values())
    while True:
        share = (left - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and share * weight[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    target = {s: 3 * sizes[s] if s in full else share * weight[s] for s in sizes}
    got = {r["source"]: r["target"] for r in source_mixing.source_targets(frame).collect()}
    assert got.keys() == target.keys() and all(abs(got[s] - target[s]) < 1e-9 for s in target)


def test_mix_fills_budgets_to_the_word_and_repeats_itself(spark):
    docs = documents(spark, [prose(10 + i % 50, i) for i in range(300)], ("a", "a", "a", "b", "c"))
    mixed = source_mixing.mix_documents(docs)
    again = source_mixing.mix_documents(docs.orderBy(F.desc("doc_id")))
    assert collected(mixed) == collected(again)
    by_source = mixed.join(docs, "doc_id").groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert all(abs(r["taken"] - r["target"]) <= 0.5 for r in by_source.collect())
    assert mixed.filter("taken > 3 * size").isEmpty()
    selected = source_mixing.select_mix(docs.withColumn("taken", F.lit("own")))
    assert {r["doc_id"]: r["taken"] for r in selected.collect()} == {r["doc_id"]: r["taken"] for r in mixed.filter("taken > 0").collect()}


def test_trees_keep_their_constraints():
    draw = np.random.default_rng(1)
    rows = draw.uniform(size=(2_000, 3))
    labels = (rows[:, 0] + 0.1 * np.sin(20 * rows[:, 1]) + draw.normal(0, 0.05, 2_000) > 0.5).astype(float)
    trees = fit_trees(rows, labels, np.array([1, 1, 0]))
    assert ((trees.score(rows) > 0.5) == labels).mean() > 0.8
    for feature in (0, 1):
        line = np.repeat(draw.uniform(size=(50, 3)), 101, axis=0)
        line[:, feature] = np.tile(np.linspace(0, 1, 101), 50)
        assert (np.diff(trees.score(line).reshape(50, 101), axis=1) >= -1e-12).all()


def test_rules_reject_decorated_and_repetitive_text(spark):
    good = [prose(100 + i, i) for i in range(120)]
    poor = [" ".join(w + "###" for w in words(100, i)) for i in range(120, 180)] + [prose(20, 1), prose(30, 2) * 9]
    docs = documents(spark, good + poor)
    labels = spark.createDataFrame([(i, int(i < 120), 0) for i in range(0, 180, 2)], "doc_id long, quality int, toxic int")
    rules = quality_rules.fit_rules(docs, labels)
    assert sorted(r["doc_id"] for r in quality_rules.keep_documents(docs, rules).collect()) == list(range(120))
    assert sorted(r["doc_id"] for r in quality_rules.judge(docs, rules).filter("kept").collect()) == list(range(120))


def test_rows_without_an_id_or_with_one_id_stay_within_the_budget(spark):
    docs = documents(spark, [prose(10 + i % 50, i) for i in range(200)], ("a", "a", "a", "b"))
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 == 0, None).when(F.col("doc_id") % 3 == 1, 7).otherwise(F.col("doc_id")))
    selected = source_mixing.select_mix(unnamed).groupBy("source").agg(F.sum("taken").alias("taken"))
    sizes = source_mixing.measure_documents(docs)
    target = {r["source"]: r["target"] for r in source_mixing.source_targets(sizes).collect()}
    assert all(abs(r["taken"] - target[r["source"]]) <= 0.5 for r in selected.collect())


def test_base_counts_of_quality_rules_equal_counting_by_hand(spark):
    texts = [prose(90, 1), prose(30, 2) * 3, "# a | b\n\n a \n a \nA b\n" * 4, "ÄÖ 漢字 $$ <p>&", " \n\t\n", "", None, "x y z x y z x", "one\x0btwo three\none\x0btwo three\n"]

    def by_hand(text):
        found = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        repeated = {k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(i, i + 3)}
        lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        symbols = len(re.findall("[#*$%&|<>]", text or ""))
        failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
        return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated), failed

    docs = documents(spark, texts)
    rules = quality_rules.fit_rules(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    got = {r["doc_id"]: tuple(r)[1:7] for r in quality_rules.judge(docs, rules).collect()}
    assert got == {i: by_hand(text) for i, text in enumerate(texts)}
