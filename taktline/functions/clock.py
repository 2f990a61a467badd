"""Timetable times as seconds since midnight of the service day. Values may exceed 24 or even 100 hours."""

SECONDS_PER_DAY = 86400

_TWO_DIGITS = "split('{}', ' ')".format(
    " ".join(f"{number:02d}" for number in range(60))
)


def format_clock_time(seconds: str) -> str:
    """Format seconds as HH:MM:SS without wrapping or truncating the hours. Negative values yield null.

    This runs twice per stop time, so the digits are looked up in a constant array instead of formatted.
    """
    hours, minutes, remaining_seconds = (
        f"get({_TWO_DIGITS}, CAST({seconds} {part} AS INT))"
        for part in ("DIV 3600", "DIV 60 % 60", "% 60")
    )
    fallback_hours = f"if({seconds} >= 0, CAST({seconds} DIV 3600 AS STRING), NULL)"
    return f"concat(coalesce({hours}, {fallback_hours}), ':', {minutes}, ':', {remaining_seconds})"


def parse_clock_seconds(text: str) -> str:
    """Parse H:M or H:M:S to seconds, or null if malformed. Each part has one to four digits; '7:75' parses as 8:15."""
    hours, minutes, seconds = (
        f"try_cast(split_part({text}, ':', {n}) AS BIGINT)" for n in (1, 2, 3)
    )
    is_valid = rf"{text} RLIKE r'\A[0-9]{{1,4}}(:[0-9]{{1,4}}){{1,2}}\z'"
    return f"CASE WHEN {is_valid} THEN {hours} * 3600 + {minutes} * 60 + coalesce({seconds}, 0) END"


def day_shift_to_seconds(days: str) -> str:
    """Convert a day offset of up to four digits to seconds. Null input yields 0; malformed input yields null."""
    is_valid = rf"CAST({days} AS STRING) RLIKE r'\A[0-9]{{1,4}}\z'"
    return f"CASE WHEN {days} IS NULL THEN 0 WHEN {is_valid} THEN try_cast({days} AS BIGINT) * {SECONDS_PER_DAY} END"
