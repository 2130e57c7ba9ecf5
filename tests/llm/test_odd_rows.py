"""Every operator on nulls, empty and long texts, repeated rows, clashing columns and empty tables."""

import pytest
from corpus import documents, prose
from pyspark.sql import functions as F

from playmetrics.llm import (
    decontamination,
    html_text,
    language_model,
    line_dedup,
    near_duplicates,
    personal_data,
    quality_network,
    quality_rules,
    source_mixing,
    toxicity,
)


def never():
    return F.lit(False)


ODD = [None, "", " \n\t ", "one", "a@b.co", "x" * 50_000, "\n" * 2_000, prose(3_000, 1), prose(60, 2), prose(60, 2), "é ß 漢字 " * 30, "7 " * 400]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def benchmark(spark):
    return spark.createDataFrame([(1, prose(60, 2)), (2, None), (None, "one"), (3, "")], "item_id long, text string")


def train_and(score, fit):
    """Scores with a model that has one label, several, contradicting or none."""

    def run(spark, docs):
        odd = [(7, 1, 0), (8, 0, 1), (8, 0, 1), (10, 1, 0), (10, 0, 1), (None, 1, 1), (5, None, None), (99, 1, 1)]
        for rows in ([], odd):
            result = score(docs, fit(docs, labels(spark, rows)))
        return result

    return run


OPERATORS = {
    "language model": lambda spark, docs: language_model.score_texts(docs, F.col("doc_id") % 7 == 2),
    "near duplicates": lambda spark, docs: near_duplicates.link_documents(docs),
    "toxicity": train_and(lambda docs, index: toxicity.score_documents(docs, index, never()), toxicity.fit_index),
    "personal data": lambda spark, docs: personal_data.find_personal_data(docs),
    "repeated lines": lambda spark, docs: line_dedup.drop_repeated_lines(docs),
    "quality network": train_and(lambda docs, model: quality_network.score_documents(docs, model, never()), quality_network.fit_network),
    "passages": lambda spark, docs: decontamination.find_passages(docs, benchmark(spark)),
    "source mix": lambda spark, docs: source_mixing.mix_documents(docs),
    "quality rules": train_and(quality_rules.judge, quality_rules.fit_rules),
    "page text": lambda spark, docs: html_text.extract_text(docs.select("*", F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))),
}

# Columns that some operator makes itself.
CLASHING = ["row", "id", "key", "size", "score", "label", "taken", "bucket", "component", "node", "hash", "line", "_id"]


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_one_row_for_each_odd_document(spark, name):
    docs = documents(spark, ODD, ("a", None, ""))
    docs = docs.union(docs.filter("doc_id in (3, 7)")).withColumns({c: F.lit("own") for c in CLASHING})
    docs = docs.union(docs.filter("doc_id = 8").withColumn("doc_id", F.lit(None).cast("long")))
    assert len(OPERATORS[name](spark, docs).collect()) == len(ODD) + 3


def test_rows_without_an_id_are_judged_one_by_one(spark):
    item, copied = prose(60, 2), prose(60, 3)
    texts = ["first\nsecond", "other\nsecond", "third\nunlike the rest"]
    unnamed = lambda texts: documents(spark, texts).withColumn("doc_id", F.lit(None).cast("long"))
    lines = [r["text"] for r in line_dedup.drop_repeated_lines(unnamed(texts).coalesce(1)).collect()]
    assert sorted(lines) == ["first\nsecond", "other", "third\nunlike the rest"]
    assert [r["text"] for r in near_duplicates.keep_one_of_each(unnamed([copied, copied])).collect()] == [copied]
    assert [r["text"] for r in decontamination.drop_contaminated(unnamed([item, copied]), benchmark(spark)).collect()] == [copied]


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](spark, documents(spark, [])).collect() == []
