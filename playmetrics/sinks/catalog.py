"""Publishing report results as catalog tables with the report schemas.

The nine reports keep the column names and types of the legacy report
tables: days as ``yyyy-MM-dd`` text, counts as int, rates and averages as
double.  Each table is created or replaced as a whole.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.sinks.concurrent import run_concurrently

# Report table name to (source column, stored column, stored type), in order.
REPORT_SCHEMAS = {
    "dnu": [("day", "day", "string"), ("dnu", "user_num", "int")],
    "dau": [("day", "day", "string"), ("dau", "user_num", "int")],
    "d1rr": [("day", "day", "string"), ("rate", "rate", "double")],
    "d7rr": [("day", "day", "string"), ("rate", "rate", "double")],
    "average_game_times": [("day", "day", "string"), ("avg_sessions", "times", "double")],
    "average_game_time": [("day", "day", "string"), ("avg_hours", "time", "double")],
    "province": [("province", "name", "string"), ("players", "user", "int")],
    "gender": [("gender", "sex", "string"), ("players", "number", "int")],
    "rank": [("band", "rank_block", "string"), ("players", "count", "int")],
}


def conform_report(df: DataFrame, table: str) -> DataFrame:
    """Renames and casts a report's columns to its table schema."""
    cols = []
    for source, stored, dtype in REPORT_SCHEMAS[table]:
        col = F.col(source)
        if source == "day":
            col = F.date_format(col, "yyyy-MM-dd")
        cols.append(col.cast(dtype).alias(stored))
    return df.select(*cols)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Creates the database if it is absent, optionally at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def publish_report_tables(spark: SparkSession, reports: dict[str, DataFrame], database: str, location: str | None = None) -> DataFrame:
    """Creates or replaces one catalog table per report; returns ``table, row_count``.

    With ``location`` each table is stored at ``<location>/<table>`` as an
    external table, so a later session -- whose catalog may not know the
    table yet -- replaces the same files instead of refusing a non-empty
    location.  The tables are saved as concurrent jobs.  Row counts are read
    back from the saved tables, so they describe what was stored.  Any write
    error propagates.
    """
    def save(table: str, df: DataFrame) -> tuple[str, int]:
        name = f"`{database}`.`{table}`"
        writer = conform_report(df, table).write.mode("overwrite").format("parquet")
        if location:
            writer = writer.option("path", f"{location.rstrip('/')}/{table}")
        writer.saveAsTable(name)
        return table, spark.table(name).count()

    counts = run_concurrently([partial(save, table, df) for table, df in reports.items()])
    return spark.createDataFrame(counts, "table string, row_count bigint")
