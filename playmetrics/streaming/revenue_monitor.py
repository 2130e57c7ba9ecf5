"""The live sales monitor: a running total of payments, resumable.

Payment records are deduplicated on ``order_id`` before they are summed, so
a resent copy changes nothing whenever it arrives.  Copies may arrive at any
time, so the dedupe state has no watermark and holds every order id seen;
for very large volumes configure the RocksDB state store provider.  The
running total is a complete-mode aggregate written per micro-batch to
``batch_id=<n>`` (overwritten if the batch is retried); the latest batch is
the current total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmetrics.operators.revenue import REVENUE_TYPE
from playmetrics.sinks.batches import append_batch, read_batches
from playmetrics.sources.tables import PURCHASES_SCHEMA
from playmetrics.plans.revenue import TOTAL_REVENUE_SQL
from playmetrics.streaming.common import job_folder, read_table_stream, run_until_caught_up, start, table_glob

TOTAL_SCHEMA = f"revenue {REVENUE_TYPE}, orders bigint, batch_id bigint"

# After all records the running total equals the batch total.
REVENUE_MONITOR_SQL = TOTAL_REVENUE_SQL


def running_revenue(purchases: DataFrame) -> DataFrame:
    """Streaming total of distinct paid orders: ``revenue, orders``."""
    orders = purchases.dropDuplicates(["order_id"]).where(F.col("amount").isNotNull())
    return orders.agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def start_revenue_monitor(purchases: DataFrame, total_path: str, checkpoint: str, trigger: str | None = "10 seconds") -> StreamingQuery:
    """Starts the running total; ``trigger=None`` processes what is available and stops."""

    def write_batch(total: DataFrame, batch_id: int) -> None:
        append_batch(total, total_path, None, batch_id)

    writer = running_revenue(purchases).writeStream.outputMode("complete").foreachBatch(write_batch)
    return start(writer, checkpoint, trigger, "revenue_monitor")


def read_running_revenue(spark: SparkSession, total_path: str) -> DataFrame:
    """The latest running total: one row ``revenue, orders``."""
    versions = read_batches(spark, total_path, TOTAL_SCHEMA)
    latest = versions.agg(F.max_by(F.struct("revenue", "orders"), "batch_id").alias("t"))
    return latest.select(
        F.coalesce(F.col("t.revenue"), F.lit(0).cast(REVENUE_TYPE)).alias("revenue"),
        F.coalesce(F.col("t.orders"), F.lit(0).cast("long")).alias("orders"),
    )


def revenue_monitor(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replays the folder's payment records through the monitor; returns the total."""
    source = table_glob(data_dir, "purchases")
    purchases = read_table_stream(spark, source, PURCHASES_SCHEMA, max_files_per_trigger)
    totals = job_folder(spark, "revenue_monitor", source, "totals")
    query = start_revenue_monitor(purchases, totals, job_folder(spark, "revenue_monitor", source, "checkpoint"), trigger=None)
    run_until_caught_up(query)
    return read_running_revenue(spark, totals)
