"""Expressions for operating days stored as sorted arrays, bitmaps or hexadecimal masks."""

MASK_DIGITS = 256


def format_gtfs_date(day: str) -> str:
    """Format a date as yyyyMMdd."""
    return f"replace(CAST({day} AS STRING), '-', '')"


def utc_date(timestamp: str) -> str:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def is_hex_mask(mask: str) -> str:
    """Check whether a string consists of one or more hexadecimal digits."""
    return rf"{mask} RLIKE r'\A[0-9A-Fa-f]+\z'"


def mask_to_bitmap(mask: str) -> str:
    """Convert the first 1,024 bits of a hexadecimal mask to a bit string, most significant bit first."""
    digits = f"split(left({mask}, {MASK_DIGITS}), '')"
    return f"array_join(transform({digits}, digit -> lpad(conv(digit, 16, 2), 4, '0')), '')"


def days_to_bitmap(days: str) -> str:
    """Encode a sorted array of distinct dates as a bit string with one character per day from first to last."""
    gap_days = f"coalesce(datediff(marked, get({days}, place - 1)) - 1, 0)"
    return f"array_join(transform({days}, (marked, place) -> repeat('0', {gap_days}) || '1'), '')"
