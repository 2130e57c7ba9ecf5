"""Turns a folder's documents into a training corpus, stage by stage.

Every stage takes what the one before it kept, and its result is written to the
session's shared folder and read again, so a lost executor never costs more
than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from playmetrics.config import work_path
from playmetrics.llm import decontamination, line_dedup, near_duplicates, quality_rules, source_mixing
from playmetrics.llm.storage import read_table


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that pass the quality rules, which learn from the folder's labels."""
    return quality_rules.keep_documents(docs, quality_rules.fit_rules(docs, read_table(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of similar lines; documents without a line of their own go."""
    return line_dedup.drop_repeated_lines(docs).filter("text is null or text != ''")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that share no passage with the folder's benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the source mix reads, with the number of words it takes of each."""
    return source_mixing.select_mix(docs)


STAGES = [
    ("quality rules", reject_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir`` and returns the corpus."""
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
