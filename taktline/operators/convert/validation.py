"""Validate a staged delivery before it is converted and loaded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from taktline import schemas
from taktline.errors import MissingInputError
from taktline.functions.keys import LINE, PLATFORM, ROUTE, VERSION
from taktline.functions.literals import literal
from taktline.operators.convert.journeys import TRIP
from taktline.operators.convert.lines import VEHICLE_TYPE
from taktline.operators.convert.routes import POSITION, deduplicate_route_stops
from taktline.operators.convert.stops import (
    FULL_NAME_EXPR,
    STOP_KEY_COLUMNS,
    get_platform_coordinates,
)
from taktline.operators.convert.timing import PROFILE_KEY_COLUMNS
from taktline.operators.relational import aggregate, distinct, union_all
from taktline.operators.skew import lookup_join
from taktline.tables import Tables


def require_columns(columns_by_table: Mapping[str, Sequence[str]]) -> None:
    """Raise ``MissingInputError`` unless all 13 staging tables are present with their declared columns."""
    missing_columns = [
        f"{table}.{column}"
        for table, schema in schemas.STAGING.items()
        for column in schema.names
        if column not in columns_by_table.get(table, ())
    ]
    if missing_columns:
        raise MissingInputError(
            f"the staged delivery lacks {', '.join(missing_columns)}"
        )


def find_delivery_violations(staging: Tables) -> DataFrame:
    """Return one row per invalid record and rule, with its version, the ``record`` as JSON and a ``violations`` count."""
    return union_all(
        check(staging)
        for check in (
            _validate_trips,
            _find_duplicate_trips,
            _validate_route_stops,
            _validate_stops,
            _validate_lines,
        )
    )


def _validate_trips(staging: Tables) -> DataFrame:
    """Check referential integrity per distinct foreign key combination, then join only the violations back to the trips."""
    # Wrap the vehicle type in a struct to make the join null-safe.
    trips = staging["rec_trip"].selectExpr("*", "struct(veh_type_nr) AS vehicle")
    join_keys = [*PROFILE_KEY_COLUMNS, "dep_stop_nr", "arr_stop_nr", "vehicle"]
    stops = staging["rec_stop"]
    references = distinct(trips, *join_keys, "veh_type_nr")
    references = _with_match_flag(references, staging["lid_course"], ROUTE, "has_route")
    references = _with_match_flag(
        references, staging["lid_travel_time_type"], PROFILE_KEY_COLUMNS, "has_timing"
    )
    references = _with_match_flag(
        references,
        stops.withColumnRenamed("stop_nr", "dep_stop_nr"),
        ["datasource", "dep_stop_nr"],
        "has_start",
    )
    references = _with_match_flag(
        references,
        stops.withColumnRenamed("stop_nr", "arr_stop_nr"),
        ["datasource", "arr_stop_nr"],
        "has_end",
    )
    references = _with_match_flag(
        references, staging["set_vehicle_type"], VEHICLE_TYPE, "has_vehicle"
    )
    rules = {
        "trip_route": "has_route IS NULL",
        "trip_timing": "has_timing IS NULL",
        "trip_stop": "has_start IS NULL OR has_end IS NULL",
        "trip_vehicle": "has_vehicle IS NULL",
    }
    invalid_references = _find_rule_violations(references, rules).selectExpr(
        *join_keys, "rule"
    )
    return _format_violations(
        lookup_join(trips, invalid_references, join_keys), "rec_trip"
    )


def _find_duplicate_trips(staging: Tables) -> DataFrame:
    duplicate_counts = aggregate(staging["rec_trip"], TRIP, "count(*) - 1 AS surplus")
    return _format_violations(
        _find_rule_violations(duplicate_counts, {"trip_repeat": "surplus > 0"}),
        "rec_trip",
        TRIP[1:],
        violations="surplus",
    )


def _validate_route_stops(staging: Tables) -> DataFrame:
    route_stops = _with_match_flag(
        deduplicate_route_stops(staging["lid_course"]),
        staging["rec_lin_ber"],
        LINE,
        "has_line",
    )
    route_stops = lookup_join(
        route_stops,
        get_platform_coordinates(staging["rec_stopping_points"]),
        [*VERSION, *PLATFORM],
        "left",
    )
    rules = {"course_line": "has_line IS NULL", "course_position": "latitude IS NULL"}
    return _format_violations(
        _find_rule_violations(route_stops, rules),
        "lid_course",
        [*POSITION[1:], *PLATFORM],
    )


def _validate_stops(staging: Tables) -> DataFrame:
    stops = distinct(
        staging["rec_stop"], *STOP_KEY_COLUMNS, "version", "stop_name", "place"
    )
    rules = {
        "stop_name_missing": "stop_name IS NULL OR place IS NULL",
        "stop_name_long": f"length({FULL_NAME_EXPR}) > {schemas.MAX_TEXT_LENGTH}",
    }
    return _format_violations(_find_rule_violations(stops, rules), "rec_stop")


def _validate_lines(staging: Tables) -> DataFrame:
    lines = distinct(staging["rec_lin_ber"], *LINE, "branch_nr", "line_name")
    lines = _with_match_flag(
        lines, staging["branch"], ["datasource", "branch_nr"], "has_branch"
    )
    return _format_violations(
        _find_rule_violations(lines, {"line_branch": "has_branch IS NULL"}),
        "rec_lin_ber",
    )


def _with_match_flag(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], flag_column: str
) -> DataFrame:
    return lookup_join(
        df, distinct(lookup_df, *join_keys, f"true AS {flag_column}"), join_keys, "left"
    )


def _find_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    rule_exprs = ", ".join(
        f"if({condition}, {literal(rule)}, NULL)" for rule, condition in rules.items()
    )
    return df.selectExpr("*", f"explode(array({rule_exprs})) AS rule").filter(
        "rule IS NOT NULL"
    )


def _format_violations(
    df: DataFrame, table: str, columns: Sequence[str] = (), violations: str = "1L"
) -> DataFrame:
    record_expr = (
        f"to_json(struct({', '.join(columns or schemas.STAGING[table].names)}))"
    )
    return df.selectExpr(
        *VERSION,
        "rule",
        f"'{table}' AS table_name",
        f"{record_expr} AS record",
        f"{violations} AS violations",
    )
