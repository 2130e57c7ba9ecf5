"""Declared schemas of the raw input tables and a reader for a data folder.

A data folder holds one Parquet dataset per raw table, named
``<table>.parquet`` (a file or a folder of part files).  Schemas are declared
here rather than inferred, so a changed upstream layout fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw server log lines: the log file, the 1-based line number and the text.
GAME_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# IP-to-province rule lines with their 1-based line number.
IP_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Action records as a message topic delivers them.
ACTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Access documents exported from the search index.
ACCESS_SCHEMA = T.StructType(
    [
        T.StructField("type", T.LongType()),
        T.StructField("time", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
    ]
)
ACCESS_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("access", ACCESS_SCHEMA),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Payment records; resent copies share an order_id.
PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("player", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("item", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RAW_SCHEMAS = {
    "game_log": GAME_LOG_SCHEMA,
    "ip_rules": IP_RULES_SCHEMA,
    "action_log": ACTION_LOG_SCHEMA,
    "access_docs": ACCESS_DOCS_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one raw table of a data folder with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))
