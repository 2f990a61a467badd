"""Encode and decode calendar bitmaps and normalize clock times."""

from pyspark.sql import DataFrame

from taktline.functions.clock import (
    parse_clock_seconds,
    format_clock_time,
    day_shift_to_seconds,
)
from taktline.functions.dates import days_to_bitmap


def pack_calendars(calendars: DataFrame) -> DataFrame:
    """Add ``validfrom``, ``bitmap`` and ``day_count`` for ``days``, a sorted array of distinct dates."""
    return calendars.selectExpr(
        "*",
        "get(days, 0) AS validfrom",
        f"{days_to_bitmap('days')} AS bitmap",
        "CAST(size(days) AS BIGINT) AS day_count",
    )


def expand_calendars(
    packed: DataFrame, start: str = "validfrom", bitmap: str = "bitmap"
) -> DataFrame:
    """Explode a start date and bitmap into one row per set bit, with the date in ``day``."""
    bits = packed.selectExpr(
        f"* EXCEPT ({bitmap})", f"posexplode(split({bitmap}, '')) AS (_offset, _bit)"
    )
    return bits.filter("_bit = '1'").selectExpr(
        f"* EXCEPT ({start}, _offset, _bit)", f"date_add({start}, _offset) AS day"
    )


def find_packing_errors(packed: DataFrame, key: str) -> DataFrame:
    """Return the keys of calendars whose bitmap has a date not in ``days`` or the wrong day count, without a shuffle."""
    unexpected_days = expand_calendars(packed).filter("NOT array_contains(days, day)")
    count_mismatches = packed.filter("length(replace(bitmap, '0', '')) != size(days)")
    return unexpected_days.select(key).union(count_mismatches.select(key))


def normalize_clock(df: DataFrame, time_column: str, day_shift: str = "0") -> DataFrame:
    """Add ``total_seconds`` and ``clock_time`` (HH:MM:SS, where hours may exceed 23) to a timetable.

    ``time_column`` holds H:M[:S] strings or seconds. ``day_shift`` is a column or constant in whole
    days. Both outputs are null if either input cannot be parsed.
    """
    seconds_expr = (
        parse_clock_seconds(time_column)
        if dict(df.dtypes)[time_column] == "string"
        else f"CAST({time_column} AS BIGINT)"
    )
    with_seconds = df.selectExpr(
        "*", f"{seconds_expr} + {day_shift_to_seconds(day_shift)} AS total_seconds"
    )
    return with_seconds.selectExpr(
        "*", f"{format_clock_time('total_seconds')} AS clock_time"
    )
