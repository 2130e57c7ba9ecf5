"""Payment records.

Payment providers resend records; copies share the ``order_id`` and are
identical, so one row per order id is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.sources.tables import PURCHASES_SCHEMA

PURCHASE_COLUMNS = ["order_id", "player", "ts", "amount", "item", "channel", "received_at"]


def read_purchases(raw: DataFrame) -> DataFrame:
    """One row per order id, values unchanged (null amounts included)."""
    return raw.dropDuplicates(["order_id"]).select(*PURCHASE_COLUMNS)


def load_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Raw payment records from a Parquet table."""
    return spark.read.schema(PURCHASES_SCHEMA).parquet(path)
