"""Searching access documents and counting hits.

Search conditions are written on the nested ``access`` fields of the raw
documents, before flattening, so Parquet receives them as pushed filters
(and a search-index connector as a query).  Ranges are closed at both ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.sources.access_docs import flatten_access_documents

# The first game day, 2016-02-01 in UTC+8, as epoch seconds (inclusive).
FIRST_DAY_START = 1454256000
FIRST_DAY_END = 1454342399

SEARCH_COLUMNS = ["doc_id", "access_type", "access_time", "player", "ip", "url"]

# Times at or above this are stored in milliseconds and are not corrected.
SECONDS_LIMIT = 100_000_000_000


def search_documents(docs: DataFrame, access_type: int = 1, start: int = FIRST_DAY_START, end: int = FIRST_DAY_END) -> DataFrame:
    """Documents of one access type whose time lies in ``[start, end]``."""
    hits = docs.where(
        (F.col("access.type") == access_type)
        & (F.col("access.time") >= start)
        & (F.col("access.time") <= end)
    )
    return flatten_access_documents(hits).select(*SEARCH_COLUMNS)


def count_document_hits(docs: DataFrame, access_type: int = 1, start: int = FIRST_DAY_START, end: int = FIRST_DAY_END) -> DataFrame:
    """One row with the number of matching documents, counted on the executors."""
    return search_documents(docs, access_type, start, end).agg(F.count(F.lit(1)).alias("hits"))


def access_hits_per_hour(docs: DataFrame) -> DataFrame:
    """Documents and distinct players per hour and access type."""
    valid = docs.where(
        F.col("access.type").isNotNull()
        & (F.col("access.time") >= 0)
        & (F.col("access.time") < SECONDS_LIMIT)
    )
    flat = flatten_access_documents(valid)
    hour = F.timestamp_seconds(F.col("access_time") - F.pmod(F.col("access_time"), F.lit(3600)))
    return flat.groupBy(hour.alias("hour"), "access_type").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("player").alias("players")
    )
