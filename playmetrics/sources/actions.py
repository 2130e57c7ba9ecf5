"""Action stream: topic records to typed item-use rows plus rejects.

A record's value is tab-delimited with at least 13 fields: 3 is the event
code, 7 the player, 8 the item and 12 the event time ``yyyy-MM-dd HH:mm:ss``
in the game zone.  A topic may deliver a record twice; records with the same
``(topic, kafka_partition, kafka_offset)`` are one record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.parsing import action_time
from playmetrics.sources.tables import ACTION_LOG_SCHEMA

ACTION_COLUMNS = [
    "topic",
    "kafka_partition",
    "kafka_offset",
    "arrival_ts",
    "event_type",
    "player",
    "item",
    "ts",
]
REJECT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "value", "reason"]

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"


def parse_action_records(records: DataFrame) -> DataFrame:
    """Every record with its typed fields and a reject reason (null if valid).

    Usable on batch and streaming DataFrames.  The value is split once, and
    the parsed rows pass an observation point (records read and accepted)
    before any accept/reject filter, so the parse is not repeated there.
    """
    split = records.select(
        "topic", "kafka_partition", "kafka_offset", "arrival_ts", "value",
        F.split(F.col("value"), "\t", -1).alias("_fields"),
    )
    fields = F.col("_fields")
    cut = split.select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "arrival_ts",
        "value",
        F.when(F.col("value").isNull(), 0).otherwise(F.size(fields)).alias("_n_fields"),
        F.get(fields, 3).alias("event_type"),
        F.get(fields, 7).alias("player"),
        F.get(fields, 8).alias("item"),
        action_time(F.get(fields, 12)).alias("ts"),
    )
    reason = F.when(F.col("_n_fields") < 13, F.lit(TOO_FEW_FIELDS)).when(F.col("ts").isNull(), F.lit(BAD_TIME))
    parsed = cut.select(
        "topic", "kafka_partition", "kafka_offset", "arrival_ts", "value",
        "event_type", "player", "item", "ts", reason.alias("reason"),
    )
    return parsed.observe(
        f"action_records_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
    )


def decode_actions(records: DataFrame) -> DataFrame:
    """Typed action rows, one per distinct valid record.

    Copies of a record are identical, so they are removed as equal rows after
    decoding; filters on any column then apply before the copies are looked
    for, and only what is left is shuffled.
    """
    return parse_action_records(records).where(F.col("reason").isNull()).select(*ACTION_COLUMNS).distinct()


def action_rejects(records: DataFrame) -> DataFrame:
    """Distinct records that cannot be decoded, with the reason."""
    return parse_action_records(records).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).distinct()


def load_action_log(spark: SparkSession, path: str) -> DataFrame:
    """Action records stored as a Parquet table, read as a batch."""
    return spark.read.schema(ACTION_LOG_SCHEMA).parquet(path)


def read_action_stream(spark: SparkSession, source_format: str, options: dict[str, str | int], path: str | None = None) -> DataFrame:
    """Action records as a streaming DataFrame.

    With ``source_format="kafka"`` the options name the brokers and topics
    (``kafka.bootstrap.servers``, ``subscribe``); reading starts from the
    earliest offset unless the options say otherwise, and the record time is
    used as ``arrival_ts``.  Any file format (``parquet`` for exported
    topics) reads records with the declared layout from ``path``.
    """
    reader = spark.readStream.format(source_format)
    if source_format == "kafka":
        opts = {"startingOffsets": "earliest", **options}
        raw = reader.options(**opts).load()
        return raw.select(
            "topic",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("arrival_ts"),
            F.col("value").cast("string").alias("value"),
        )
    return reader.schema(ACTION_LOG_SCHEMA).options(**options).load(path)
