"""Search jobs over exported access documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import search
from playmetrics.plans import inputs
from playmetrics.sources.access_docs import read_access_documents as flatten

READ_ACCESS_DOCUMENTS_SQL = """
SELECT doc_id, access.type AS access_type, access.time AS access_time, access.ip AS ip,
    access.player AS player, access.url AS url, access.status AS status, access.bytes AS bytes,
    CAST(ingested_at AS TIMESTAMP) AS ingested_at
FROM access_docs
"""

SEARCH_DOCUMENTS_SQL = """
SELECT doc_id, access.type AS access_type, access.time AS access_time, access.player AS player,
    access.ip AS ip, access.url AS url
FROM access_docs WHERE access.type = 1 AND access.time BETWEEN 1454256000 AND 1454342399
"""

COUNT_DOCUMENT_HITS_SQL = """
SELECT count(*) AS hits FROM access_docs
WHERE access.type = 1 AND access.time BETWEEN 1454256000 AND 1454342399
"""

ACCESS_HITS_PER_HOUR_SQL = """
SELECT make_timestamp((access.time // 3600) * 3600 * 1000000) AS hour, access.type AS access_type,
    count(*) AS hits, count(DISTINCT access.player) AS players
FROM access_docs
WHERE access.type IS NOT NULL AND access.time >= 0 AND access.time < 100000000000
GROUP BY ALL
"""


def read_access_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access documents flattened into typed rows."""
    return flatten(inputs.access_documents(spark, data_dir))


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of access type 1 from the first game day (closed range)."""
    return search.search_documents(inputs.access_documents(spark, data_dir))


def count_document_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of documents the default search matches."""
    return search.count_document_hits(inputs.access_documents(spark, data_dir))


def access_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search job: documents of one type in a closed time range, filters pushed to the source."""
    return search.search_documents(inputs.access_documents(spark, data_dir))


def access_hits_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly documents and players per access type."""
    return search.access_hits_per_hour(inputs.access_documents(spark, data_dir))
