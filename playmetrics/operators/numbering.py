"""Consecutive row numbers without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are numbered inside blocks, and each block's first number comes
from a running total over the blocks' row counts -- a table with one row
per block, however many rows there are.

:func:`number_rows` numbers rows in the order of a numeric key, cut into
key ranges at approximate quantiles.  :func:`read_text_lines`
uses the same idea to give every line of a set of text files its 1-based
line number within its file: lines of one split keep their order, and the
splits of a file are ordered by their byte offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PART = "_part"
_POS = "_pos"


def _with_offsets(df: DataFrame, group_cols: list[str], block_col: str) -> DataFrame:
    """Adds ``_first``: rows before each block within its group, in block order."""
    counts = df.groupBy(*group_cols, block_col).agg(F.count(F.lit(1)).alias("_rows"))
    order = Window.partitionBy(*group_cols).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_first", F.coalesce(F.sum("_rows").over(order), F.lit(0))).drop("_rows")
    return df.join(F.broadcast(offsets) if not group_cols else offsets, [*group_cols, block_col])


def number_rows(df: DataFrame, order_col: str, out_col: str = "row_index", blocks: int | None = None) -> DataFrame:
    """Adds a 0-based ``out_col`` following the order of the numeric column ``order_col``.

    Rows are cut into about ``blocks`` key ranges at approximate quantiles
    (a few numbers computed once), numbered inside each range by a window
    over that range only, and offset by the row counts of the earlier
    ranges.  Block membership is a plain expression of the key, so every
    evaluation of the plan agrees.  Keys must be unique.
    """
    n = blocks or df.sparkSession.sparkContext.defaultParallelism
    bounds = sorted(set(df.approxQuantile(order_col, [i / n for i in range(1, n)], 0.001))) if n > 1 else []
    block = F.lit(0)
    for bound in bounds:
        block = block + F.when(F.col(order_col) > F.lit(bound), 1).otherwise(0)
    keyed = df.withColumn(_PART, block)
    positioned = keyed.withColumn(_POS, F.row_number().over(Window.partitionBy(_PART).orderBy(order_col)) - 1)
    numbered = _with_offsets(positioned, [], _PART)
    return numbered.withColumn(out_col, F.col("_first") + F.col(_POS)).drop(_PART, _POS, "_first")


def read_text_lines(spark: SparkSession, path: str, file_col: str = "file", number_col: str = "line_no") -> DataFrame:
    """Lines of the text files under ``path`` with their file and 1-based line number.

    Each input split is read in order by one task; a line's number is its
    position in the split plus the line counts of the file's earlier splits.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias(file_col),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    first_id = lines.groupBy(file_col, "_block").agg(F.min("_id").alias("_first_id"))
    positioned = lines.join(first_id, [file_col, "_block"]).withColumn(_POS, F.col("_id") - F.col("_first_id"))
    numbered = _with_offsets(positioned, [file_col], "_block")
    return numbered.select(file_col, (F.col("_first") + F.col(_POS) + 1).alias(number_col), "line")
