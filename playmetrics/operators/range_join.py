"""Point-in-range join as an equi-join on address buckets.

Spark plans a bare ``start <= p <= end`` join as a nested-loop join.  Here
each range is exploded over the buckets ``start >> shift .. end >> shift`` it
touches, and points join on ``p >> shift`` plus the range condition, which
plans as a hash join.  For pairwise disjoint ranges the exploded side has at
most ``2^(32-shift) + n`` rows, so its size is bounded by the rule count and
not by the data; it is broadcast when that count is within
``BROADCAST_MAX_ROWS``, and shuffled (with adaptive skew handling) beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.config import BROADCAST_MAX_ROWS, IP_BUCKET_SHIFT

BUCKET = "_range_bucket"


def _bucket(value: Column, shift: int) -> Column:
    """Bucket of an address; all values outside the 32-bit address space share the two edge buckets."""
    return F.greatest(F.least(F.shiftright(value, shift), F.lit(1 << (32 - shift))), F.lit(-1))


def explode_ranges(ranges: DataFrame, start: str, end: str, shift: int = IP_BUCKET_SHIFT) -> DataFrame:
    """One row per (range, bucket) the closed range touches."""
    return ranges.withColumn(
        BUCKET,
        F.explode(F.sequence(_bucket(F.col(start), shift), _bucket(F.col(end), shift))),
    )


def point_in_range_join(
    points: DataFrame,
    point: str,
    ranges: DataFrame,
    start: str,
    end: str,
    how: str = "left",
    shift: int = IP_BUCKET_SHIFT,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
    extra_condition: Column | None = None,
) -> DataFrame:
    """Joins each point to the ranges with ``start <= point <= end``.

    ``how`` is ``"left"`` (unmatched points kept with null range columns) or
    ``"inner"``.  Column names of ``points`` and ``ranges`` must not clash.
    """
    exploded = explode_ranges(ranges, start, end, shift)
    if exploded.count() <= broadcast_max_rows:
        exploded = F.broadcast(exploded)
    keyed = points.withColumn(BUCKET, _bucket(F.col(point), shift))
    cond = (
        (keyed[BUCKET] == exploded[BUCKET])
        & (keyed[point] >= exploded[start])
        & (keyed[point] <= exploded[end])
    )
    if extra_condition is not None:
        cond = cond & extra_condition
    return keyed.join(exploded, cond, how).drop(keyed[BUCKET]).drop(exploded[BUCKET])
