"""Work on keys of which one may hold a great part of all rows.

A shop's shared address or an idle bot has far more rows than any other key, and
a plain join or window would send all of them to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from playmetrics.config import BROADCAST_MAX_ROWS
from playmetrics.sinks.checkpoints import settle

# A key with more rows than this is joined apart from the others.
HOT_ROWS = 1_000_000


def join_facts(rows: DataFrame, facts: DataFrame, key: str | list[str], broadcast_max_rows: int = BROADCAST_MAX_ROWS, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has at most one row for each key.

    Few facts are broadcast.  Beyond ``broadcast_max_rows``, only those of keys
    with more than ``hot_rows`` rows are, of which there can't be many, and the
    rest is shuffled.  Both frames should be stored ones, as they are read
    several times.
    """
    if facts.count() <= broadcast_max_rows:
        return rows.join(F.broadcast(facts), key)
    hot = settle(rows.groupBy(key).count().where(F.col("count") > hot_rows).select(key))
    often = rows.join(F.broadcast(facts.join(F.broadcast(hot), key, "left_semi")), key)
    return often.union(rows.join(F.broadcast(hot), key, "left_anti").join(facts, key).select(often.columns))


def last_before(rows: DataFrame, group: str, bucket: Column, order: list[str], value: str) -> DataFrame:
    """Adds ``previous``: the last ``value`` that isn't null among the rows before each row of its group.

    ``bucket`` cuts a group into consecutive parts in the order of ``order``.
    Each part is gone through by itself; its last value then reaches the parts
    behind it, so that a busy group never lies in one task.
    """
    cut = settle(rows.withColumn("_bucket", bucket))
    within = W.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    before = W.partitionBy(group).orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    newest = F.max(F.when(F.col(value).isNotNull(), F.struct(*order, value)))
    parts = cut.groupBy(group, "_bucket").agg(newest.alias("_newest"))
    earlier = parts.select(group, "_bucket", F.last("_newest", ignorenulls=True).over(before)[value].alias("_earlier"))
    here = cut.withColumn("previous", F.last(value, ignorenulls=True).over(within))
    joined = here.join(earlier, [group, "_bucket"])
    return joined.withColumn("previous", F.coalesce("previous", "_earlier")).drop("_bucket", "_earlier")
