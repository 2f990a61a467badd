"""Build stop points, stop areas and headsigns. Stop numbers are stable across versions."""

from pyspark.sql import DataFrame

from taktline.functions.keys import (
    PLATFORM,
    STOP_AREA_KEY,
    STOP_POINT_KEY,
    VERSION,
    natural_key,
)
from taktline.operators.relational import aggregate, distinct, first_per_key
from taktline.operators.skew import lookup_join

STOP_KEY_COLUMNS = ("datasource", "stop_nr")
FULL_NAME_EXPR = "place || ', ' || stop_name"
DESTINATION_KEY = natural_key("concat(if(within_place, '', 'P'), arr_stop_nr)")

_HAS_COORDINATES = (
    "stopping_point_pos_x IS NOT NULL AND stopping_point_pos_y IS NOT NULL"
)
_COORDINATE_ORDER = "stopping_point_pos_x NULLS LAST, stopping_point_pos_y NULLS LAST"
_COORDINATE_COLUMNS = {
    "latitude": "stopping_point_pos_y",
    "longitude": "stopping_point_pos_x",
}


def stop_names(rec_stop: DataFrame) -> DataFrame:
    """Return the name and place from the latest version of each stop."""
    latest_stops = first_per_key(
        rec_stop,
        STOP_KEY_COLUMNS,
        "version DESC, stop_name NULLS LAST, place NULLS LAST",
    )
    return latest_stops.selectExpr(*STOP_KEY_COLUMNS, "stop_name", "place")


def get_platform_coordinates(rec_stopping_points: DataFrame) -> DataFrame:
    """Return platform coordinates per version in exact decimal degrees, skipping rows missing either coordinate."""
    key_columns = (*VERSION, *PLATFORM)
    platforms = first_per_key(
        rec_stopping_points.filter(_HAS_COORDINATES), key_columns, _COORDINATE_ORDER
    )
    return platforms.selectExpr(
        *key_columns,
        *(
            f"{_to_degrees_expr(source)} AS {axis}"
            for axis, source in _COORDINATE_COLUMNS.items()
        ),
    )


def build_stop_points(names: DataFrame, rec_stopping_points: DataFrame) -> DataFrame:
    """Build one stop point per platform, preferring the latest version and then the lowest stop type."""
    points = first_per_key(
        rec_stopping_points,
        [*STOP_KEY_COLUMNS, "stopping_point_nr"],
        f"version DESC, stop_type_nr, {_COORDINATE_ORDER}",
    )
    return lookup_join(points, names, STOP_KEY_COLUMNS).selectExpr(
        f"{STOP_POINT_KEY} AS operator_id",
        "concat(stop_nr, ':', stopping_point_nr) AS privatecode",
        f"{STOP_AREA_KEY} AS stoparearef",
        f"{FULL_NAME_EXPR} AS name",
        "place AS town",
        *(
            f"if({_HAS_COORDINATES}, {_to_degrees_expr(source)}, NULL) AS {axis}"
            for axis, source in _COORDINATE_COLUMNS.items()
        ),
    )


def build_stop_areas(names: DataFrame, rec_stopping_points: DataFrame) -> DataFrame:
    """Build one stop area per stop with platforms, averaging their coordinates across all versions."""
    coordinate_sums = aggregate(
        rec_stopping_points,
        STOP_KEY_COLUMNS,
        f"nullif(count_if({_HAS_COORDINATES}), 0) AS entries",
        *(
            f"sum({source}) FILTER (WHERE {_HAS_COORDINATES}) AS {source}"
            for source in _COORDINATE_COLUMNS.values()
        ),
    )
    return coordinate_sums.join(names, list(STOP_KEY_COLUMNS)).selectExpr(
        f"{STOP_AREA_KEY} AS operator_id",
        "CAST(stop_nr AS STRING) AS privatecode",
        f"{FULL_NAME_EXPR} AS name",
        "place AS town",
        *(
            f"{_to_degrees_expr(_rounded_division_expr(source, 'entries'))} AS {axis}"
            for axis, source in _COORDINATE_COLUMNS.items()
        ),
    )


def join_end_stops(trips: DataFrame, names: DataFrame) -> DataFrame:
    """Inner-join trips to both end stops, adding the arrival stop's names and ``within_place`` (same place at both ends)."""
    departure_stops = names.selectExpr(
        "datasource", "stop_nr AS dep_stop_nr", "place AS dep_place"
    )
    arrival_stops = names.withColumnRenamed("stop_nr", "arr_stop_nr")
    joined = lookup_join(
        lookup_join(trips, departure_stops, ["datasource", "dep_stop_nr"]),
        arrival_stops,
        ["datasource", "arr_stop_nr"],
    )
    return joined.selectExpr(
        "* EXCEPT (dep_place)", "dep_place = place AS within_place"
    )


def build_destinations(rec_trip: DataFrame, names: DataFrame) -> DataFrame:
    """Build the distinct trip headsigns: the stop name for trips within one place, otherwise the place and stop name."""
    end_stops = join_end_stops(
        distinct(rec_trip, "datasource", "dep_stop_nr", "arr_stop_nr"), names
    )
    return distinct(
        end_stops.filter("within_place IS NOT NULL"),
        f"{DESTINATION_KEY} AS operator_id",
        "CAST(arr_stop_nr AS STRING) AS privatecode",
        f"if(within_place, stop_name, {FULL_NAME_EXPR}) AS name",
        "if(within_place, stop_name, place) AS shortname",
    )


def _to_degrees_expr(microdegrees: str) -> str:
    return f"CAST({microdegrees} * 0.000001 AS DECIMAL(10, 6))"


def _rounded_division_expr(numerator: str, denominator: str) -> str:
    """Return a SQL expression for integer division, rounding half away from zero."""
    return f"(if({numerator} < 0, -1, 1) * ((2 * abs({numerator}) + {denominator}) DIV (2 * {denominator})))"
