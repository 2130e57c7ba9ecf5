"""Time arithmetic in the game zone, written with epoch milliseconds.

Working in epoch units keeps results independent of the session time zone:
the report day of an instant is its date in UTC+8, whatever the cluster's
default zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmetrics.config import DAY_MS, GAME_ZONE_OFFSET_MS


def game_day(ts: Column) -> Column:
    """Calendar date of an instant in the game zone."""
    return F.date_from_unix_date(
        F.floor((F.unix_millis(ts) + F.lit(GAME_ZONE_OFFSET_MS)) / F.lit(DAY_MS)).cast("int")
    )


def day_start_ms(day: Column) -> Column:
    """Epoch milliseconds of 00:00 game time on ``day``."""
    return F.unix_date(day).cast("long") * F.lit(DAY_MS) - F.lit(GAME_ZONE_OFFSET_MS)


def day_end_ms(day: Column) -> Column:
    """Epoch milliseconds of 00:00 game time on the day after ``day``."""
    return day_start_ms(day) + F.lit(DAY_MS)


def month_day_label(day: Column) -> Column:
    """The day written MM-dd, as the legacy report tables store it."""
    return F.date_format(day, "MM-dd")
