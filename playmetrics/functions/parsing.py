"""Column expressions that parse raw text fields into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.  Regular expressions end
in ``\\z`` rather than ``$`` because Java's ``$`` also matches before a final
carriage return, and ``"23\\r"`` must not read as a level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.config import GAME_ZONE_OFFSET_MS

# Game log time: "2016年2月1日,星期一,10:01:08" -- year, month and day with or
# without leading zeros, any weekday text, then a 24-hour HH:mm:ss.
GAME_TIME_PATTERN = (
    r"^([0-9]{1,4})年([0-9]{1,2})月([0-9]{1,2})日,[^,]*,"
    r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
)

# Action stream time: "2016-02-01 10:00:11".
ACTION_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) "
    r"([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"
)

# A whole number with an optional minus sign and nothing else.
STRICT_INT_PATTERN = r"^-?[0-9]+\z"

# Dotted IPv4 address: four groups of one to three digits.
IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def _game_zone_instant(valid: Column, y: Column, m: Column, d: Column, hh: Column, mi: Column, ss: Column) -> Column:
    """Instant of a wall time in the game zone from integer parts; null if not a real date.

    Built with date arithmetic (``unix_date`` of the calendar date plus the
    seconds of the day, minus the zone offset) so that nothing per row goes
    through a formatter or a time-zone lookup.  The month and the day of the
    month are checked before any date is built.
    """
    month_ok = valid & (y >= 1) & (m >= 1) & (m <= 12) & (d >= 1)
    month_length = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    seconds = (
        F.unix_date(F.make_date(y, m, d)).cast("long") * F.lit(86_400)
        + hh * F.lit(3_600)
        + mi * F.lit(60)
        + ss
        - F.lit(GAME_ZONE_OFFSET_MS // 1000)
    )
    return F.when(month_ok, F.when(d <= month_length, F.timestamp_seconds(seconds)))


def with_game_time(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``, the instant of game-log time field ``text_col`` (null if invalid).

    The text must match :data:`GAME_TIME_PATTERN`; its date and clock parts
    are then cut out with plain string functions.  Each step is its own
    projection, so every part is computed once per row rather than once per
    use.
    """
    text = F.col(text_col)
    sections = df.withColumns(
        {"_time_ok": text.rlike(GAME_TIME_PATTERN), "_time_sections": F.split(text, ",", -1)}
    )
    date, clock = F.get(F.col("_time_sections"), 0), F.get(F.col("_time_sections"), 2)
    parts = sections.withColumns(
        {
            "_y": F.substring_index(date, "年", 1).try_cast("int"),
            "_m": F.substring_index(F.substring_index(date, "月", 1), "年", -1).try_cast("int"),
            "_d": F.substring_index(F.substring_index(date, "日", 1), "月", -1).try_cast("int"),
            "_hh": F.substring(clock, 1, 2).try_cast("int"),
            "_mi": F.substring(clock, 4, 2).try_cast("int"),
            "_ss": F.substring(clock, 7, 2).try_cast("int"),
        }
    )
    instant = _game_zone_instant(*[F.col(c) for c in ("_time_ok", "_y", "_m", "_d", "_hh", "_mi", "_ss")])
    return parts.withColumn(out_col, instant).drop("_time_ok", "_time_sections", "_y", "_m", "_d", "_hh", "_mi", "_ss")


def game_time(text: Column) -> Column:
    """Timestamp of a game-log time field as one expression (see :func:`with_game_time`)."""
    sections = F.split(text, ",", -1)
    date, clock = F.get(sections, 0), F.get(sections, 2)
    year = F.substring_index(date, "年", 1)
    month = F.substring_index(F.substring_index(date, "月", 1), "年", -1)
    day = F.substring_index(F.substring_index(date, "日", 1), "月", -1)
    parts = [year, month, day, F.substring(clock, 1, 2), F.substring(clock, 4, 2), F.substring(clock, 7, 2)]
    return _game_zone_instant(text.rlike(GAME_TIME_PATTERN), *[p.try_cast("int") for p in parts])


def action_time(text: Column) -> Column:
    """Timestamp of an action-stream time field, or null when invalid."""
    positions = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    parts = [F.substring(text, pos, length).try_cast("int") for pos, length in positions]
    return _game_zone_instant(text.rlike(ACTION_TIME_PATTERN), *parts)


def strict_int(text: Column) -> Column:
    """An int when the text is an optional minus sign and digits that fit."""
    return F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast("int"))


def strict_long(text: Column) -> Column:
    """A long when the text is an optional minus sign and digits that fit."""
    return F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast("long"))


def ipv4_number(text: Column) -> Column:
    """Numeric value a*2^24 + b*2^16 + c*2^8 + d of a dotted IPv4 address.

    Null unless the address is exactly four groups of 1 to 3 digits, each at
    most 255.
    """
    octets = [F.regexp_extract(text, IPV4_PATTERN, i).cast("long") for i in range(1, 5)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    number = (
        F.shiftleft(octets[0], 24)
        + F.shiftleft(octets[1], 16)
        + F.shiftleft(octets[2], 8)
        + octets[3]
    )
    return F.when(text.rlike(IPV4_PATTERN) & in_range, number)
