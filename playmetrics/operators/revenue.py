"""Revenue from payment records: totals, per-second and daily figures, whales.

Amounts are decimals and are summed exactly.  Orders are the distinct order
ids of :func:`playmetrics.sources.purchases.read_purchases` with an amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.ratios import ratio
from playmetrics.functions.timecols import game_day
from playmetrics.operators.geo import UNKNOWN

WHALE_MIN_SPEND = "1000.00"
REVENUE_TYPE = "decimal(28,2)"


def paid_orders(orders: DataFrame) -> DataFrame:
    """Orders with a non-null amount."""
    return orders.where(F.col("amount").isNotNull())


def total_revenue(orders: DataFrame) -> DataFrame:
    """One row: exact total of amounts (0.00 when none) and the number of orders."""
    return paid_orders(orders).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def revenue_per_window(orders: DataFrame, size: str = "1 second") -> DataFrame:
    """Revenue and orders per tumbling window of payment time."""
    return (
        paid_orders(orders)
        .groupBy(F.window("ts", size).alias("w"))
        .agg(F.sum("amount").cast(REVENUE_TYPE).alias("revenue"), F.count(F.lit(1)).alias("orders"))
        .select(F.col("w.start").alias("window_start"), "revenue", "orders")
    )


def daily_revenue_arpu(orders: DataFrame, dau: DataFrame) -> DataFrame:
    """Revenue, paying players and revenue per active player per game day.

    Rows cover every day with an order or an active-player count.
    """
    daily = (
        paid_orders(orders)
        .groupBy(game_day(F.col("ts")).alias("day"))
        .agg(F.sum("amount").cast(REVENUE_TYPE).alias("revenue"), F.count_distinct("player").alias("payers"))
    )
    joined = daily.join(dau.select("day", "dau"), "day", "full")
    return joined.select(
        "day",
        F.coalesce("revenue", F.lit(0).cast(REVENUE_TYPE)).alias("revenue"),
        F.coalesce("payers", F.lit(0)).alias("payers"),
        F.coalesce("dau", F.lit(0)).alias("dau"),
    ).withColumn("arpu", ratio(F.col("revenue"), F.col("dau")))


def whales_by_province(profiles: DataFrame, ranges: DataFrame, min_spend: str = WHALE_MIN_SPEND) -> DataFrame:
    """Registered players and big spenders per province, every province listed."""
    provinces = ranges.select("province").unionByName(
        ranges.sparkSession.range(1).select(F.lit(UNKNOWN).alias("province"))
    ).distinct()
    counts = profiles.groupBy("province").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("spend") >= F.lit(min_spend).cast(REVENUE_TYPE)).alias("whales"),
    )
    return provinces.join(counts, "province", "left").select(
        "province",
        F.coalesce("players", F.lit(0)).alias("players"),
        F.coalesce("whales", F.lit(0)).alias("whales"),
    )
