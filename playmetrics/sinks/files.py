"""File-backed report tables: day-keyed tables and snapshot tables.

A day-keyed table is Parquet partitioned by ``day``; writing uses dynamic
partition overwrite, so a rerun replaces exactly the days it computed and
keeps every other day, and writing the same rows twice leaves the same
table.  A snapshot table is replaced as a whole.  Write errors propagate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_daily_report(df: DataFrame, path: str, value_col: str, stored_name: str = "value", value_type: str = "double") -> None:
    """Stores ``(day, value_col)`` rows under ``path``, replacing the days present."""
    out = df.select("day", F.col(value_col).cast(value_type).alias(stored_name))
    (
        out.repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def read_daily_report(spark: SparkSession, path: str, stored_name: str = "value", value_type: str = "double") -> DataFrame:
    """A day-keyed table read back as ``day, <stored_name>``."""
    return spark.read.schema(f"{stored_name} {value_type}, day date").parquet(path).select("day", stored_name)


def append_labelled_report(df: DataFrame, path: str, value_col: str, stored_name: str, value_type: str) -> None:
    """Appends ``(label, value)`` rows, as the legacy report tables do.

    Appending is not idempotent: a rerun adds the same labels again.
    """
    df.select(F.col("label").alias("day"), F.col(value_col).cast(value_type).alias(stored_name)).coalesce(1).write.mode(
        "append"
    ).parquet(path)


def write_distribution(df: DataFrame, path: str, label_col: str, count_col: str = "players") -> None:
    """Replaces the snapshot at ``path`` with ``(label, players)`` rows."""
    out = df.select(F.col(label_col).cast("string").alias("label"), F.col(count_col).cast("long").alias("players"))
    out.coalesce(1).write.mode("overwrite").parquet(path)


def read_distribution(spark: SparkSession, path: str) -> DataFrame:
    """A snapshot table read back as ``label, players``."""
    return spark.read.schema("label string, players bigint").parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str, properties: dict[str, str], column_types: str | None = None, num_partitions: int = 8) -> None:
    """Writes report rows to a relational table with Spark's JDBC writer.

    Rows are sent in batches over at most ``num_partitions`` connections;
    ``column_types`` sets the DDL types when Spark creates the table.
    Appending to a keyless table is not idempotent.
    """
    writer = df.write.mode(mode).option("numPartitions", num_partitions).option("batchsize", 1000)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties)
