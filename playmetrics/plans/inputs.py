"""Typed inputs of a data folder, shared by the batch jobs.

A data folder holds the raw tables as ``<name>.parquet``: ``game_log``,
``ip_rules``, ``action_log``, ``access_docs`` and ``purchases``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.sources.access_docs import load_access_documents
from playmetrics.sources.actions import decode_actions, load_action_log
from playmetrics.sources.game_log import game_events, parse_game_log
from playmetrics.sources.ip_rules import load_ip_rules, read_ip_ranges
from playmetrics.sources.purchases import load_purchases, read_purchases
from playmetrics.sources.tables import read_raw_table, table_path


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw log line, typed, with a reject reason (null when accepted)."""
    return parse_game_log(read_raw_table(spark, data_dir, "game_log"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed game events of the folder's log."""
    return game_events(parsed_log(spark, data_dir))


def ip_rule_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ip_rules(spark, table_path(data_dir, "ip_rules"))


def ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, pairwise disjoint IP rules."""
    return read_ip_ranges(ip_rule_lines(spark, data_dir))


def action_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_action_log(spark, table_path(data_dir, "action_log"))


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded action records, each delivered record once."""
    return decode_actions(action_records(spark, data_dir))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment records, one row per order id."""
    return read_purchases(load_purchases(spark, table_path(data_dir, "purchases")))


def access_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw nested access documents."""
    return load_access_documents(spark, table_path(data_dir, "access_docs"))
