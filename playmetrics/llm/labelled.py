"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.storage import settle


def id_remainder(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` equal folds a document falls in, by its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """doc_id, text and label of at most ``rows`` labelled documents.

    The rows are drawn by a hash of their id, so a rerun gets the same ones.
    Rows without an id or a 0/1 label are left out, and so is an id whose
    labels disagree.  Of documents that share an id, the least text counts, so
    that they don't lift the bound.
    """
    given = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    agreed = (
        given.filter("doc_id is not null and label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("most"))
        .filter("label = most")
        .select("doc_id", "label")
    )
    drawn = settle(agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = texts.join(F.broadcast(drawn), "doc_id")
    return found.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label"))
