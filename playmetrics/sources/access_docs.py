"""Access documents exported from a search index.

Each document has an id, a nested ``access`` record and the time it was
indexed.  Search conditions are applied to the nested fields before
flattening so that Parquet (or a search connector) receives them as pushed
filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.sources.tables import ACCESS_DOCS_SCHEMA

ACCESS_COLUMNS = [
    "doc_id",
    "access_type",
    "access_time",
    "ip",
    "player",
    "url",
    "status",
    "bytes",
    "ingested_at",
]


def flatten_access_documents(docs: DataFrame) -> DataFrame:
    """One typed row per document; fields are null when ``access`` is null."""
    return docs.select(
        "doc_id",
        F.col("access.type").alias("access_type"),
        F.col("access.time").alias("access_time"),
        F.col("access.ip").alias("ip"),
        F.col("access.player").alias("player"),
        F.col("access.url").alias("url"),
        F.col("access.status").alias("status"),
        F.col("access.bytes").alias("bytes"),
        "ingested_at",
    )


def load_access_documents(spark: SparkSession, path: str, source_format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Raw nested documents.

    ``source_format`` may be ``parquet`` or ``json`` for exports, or a search
    index connector's format name with its options.  The schema is declared.
    """
    reader = spark.read.format(source_format).schema(ACCESS_DOCS_SCHEMA).options(**(options or {}))
    return reader.load(path)


def read_access_documents(docs: DataFrame) -> DataFrame:
    """Flattened access documents."""
    return flatten_access_documents(docs)
