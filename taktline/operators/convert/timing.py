"""Timing profiles: the arrival offset and dwell time at each position of a route."""

from pyspark.sql import DataFrame

from taktline.functions.keys import PROFILE_KEY, ROUTE, fingerprint
from taktline.operators.relational import aggregate, over_clause, cumulative_over_clause

PROFILE_KEY_COLUMNS = (*ROUTE, "timing_group_nr")
PROFILE_CONTENT_COLUMNS = ("pointorder", "totaldrivetime", "stopwaittime")


def build_timing_points(lid_travel_time_type: DataFrame) -> DataFrame:
    """Compute the arrival offset and dwell time in seconds per profile and position. Null times default to 0.

    The offset is the cumulative run time plus the dwell times at preceding stops. The dwell time at the
    first position is excluded because it only delays the departure from that stop.
    """
    point_times = aggregate(
        lid_travel_time_type,
        [*PROFILE_KEY_COLUMNS, "line_consec_nr AS pointorder"],
        "CAST(coalesce(max(tt_rel), 0) AS BIGINT) AS runtime",
        "coalesce(max(stopping_time), 0) AS stopwaittime",
    )
    dwell_expr = f"if(row_number() {over_clause(PROFILE_KEY_COLUMNS, 'pointorder')} = 1, 0, stopwaittime)"
    return point_times.selectExpr("*", f"{dwell_expr} AS dwell").selectExpr(
        *PROFILE_KEY_COLUMNS,
        f"{PROFILE_KEY} AS profile_key",
        "pointorder",
        f"sum(runtime + dwell) {cumulative_over_clause(PROFILE_KEY_COLUMNS, 'pointorder')} - dwell AS totaldrivetime",
        "stopwaittime",
    )


def fingerprint_profiles(
    timing_points: DataFrame, key_column: str = "profile_key"
) -> DataFrame:
    """Compute each profile's ``point_count`` and ``profile_hash``. Profiles with identical points have the same hash."""
    return aggregate(
        timing_points,
        [key_column],
        "count(*) AS point_count",
        f"{fingerprint(*PROFILE_CONTENT_COLUMNS)} AS profile_hash",
    )


def deduplicate_profiles(fingerprints: DataFrame) -> DataFrame:
    """Return one row per ``profile_hash`` with the profile count and the minimum profile key."""
    return aggregate(
        fingerprints,
        ["profile_hash"],
        "count(*) AS group_size",
        "min(profile_key) AS first_key",
    )


def get_distinct_profile_points(
    timing_points: DataFrame, distinct_profiles: DataFrame
) -> DataFrame:
    """Return the timing points of each deduplicated profile, joined with the columns of ``distinct_profiles``."""
    return timing_points.selectExpr(
        "profile_key AS first_key", *PROFILE_CONTENT_COLUMNS
    ).join(distinct_profiles, "first_key")
