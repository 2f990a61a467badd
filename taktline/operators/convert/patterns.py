"""Build journey patterns, the route segments that trips serve."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from taktline.functions.keys import (
    PATTERN_KEY,
    PLATFORM,
    ROUTE,
    ROUTE_KEY,
    STOP_POINT_KEY,
)
from taktline.operators.convert.routes import at_previous_position
from taktline.operators.convert.stops import DESTINATION_KEY, join_end_stops
from taktline.operators.relational import (
    aggregate,
    distinct,
    first_per_key,
    cumulative_over_clause,
)
from taktline.operators.skew import lookup_join

DEPARTURE = tuple(f"dep_{column}" for column in PLATFORM)
ARRIVAL = tuple(f"arr_{column}" for column in PLATFORM)
ROUTE_SEGMENT = (*ROUTE, *DEPARTURE, *ARRIVAL)


def build_patterns(rec_trip: DataFrame, stop_names: DataFrame) -> DataFrame:
    """Build one pattern per route, pair of known end stops and notice, with its headsign and trip count."""
    trip_counts = aggregate(
        rec_trip,
        [*ROUTE, "dep_stop_nr", "arr_stop_nr", "notice"],
        "count(*) AS trip_count",
    )
    return join_end_stops(trip_counts, stop_names).selectExpr(
        f"{PATTERN_KEY} AS operator_id",
        f"{ROUTE_KEY} AS routeref",
        "line_dir_nr AS directiontype",
        f"{DESTINATION_KEY} AS destinationdisplayref",
        "trip_count",
    )


def filter_to_trip_segment(
    positions: DataFrame, segment_columns: Sequence[str]
) -> DataFrame:
    """Filter route positions, already joined to a trip's end platforms, to the segment that the trip covers.

    The segment runs from the first visit to the departure platform to the last visit to the arrival platform.
    It is empty if either is not on the route or they are reversed. ``segment_columns`` identifies each
    combination of route and end platforms and is used to partition the window.
    """

    def build_bound_expr(agg_func: str, endpoint_columns: Sequence[str]) -> str:
        at_platform = " AND ".join(
            f"{column} = {endpoint_column}"
            for column, endpoint_column in zip(PLATFORM, endpoint_columns)
        )
        return f"{agg_func}(if({at_platform}, pointorder, NULL)) OVER (PARTITION BY {', '.join(segment_columns)})"

    with_bounds = positions.selectExpr(
        "*",
        f"{build_bound_expr('min', DEPARTURE)} AS _first",
        f"{build_bound_expr('max', ARRIVAL)} AS _last",
    )
    return with_bounds.filter("pointorder BETWEEN _first AND _last").drop(
        "_first", "_last"
    )


def build_pattern_points(
    rec_trip: DataFrame, route_stops: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the positions covered by any trip of each pattern, keeping their route sequence numbers.

    ``onwardpointref`` is the route's previous stop, even if that lies outside the pattern. ``extra_columns``
    lists additional columns of ``route_stops`` to keep.
    """
    stops = route_stops.selectExpr(
        *ROUTE,
        *PLATFORM,
        *extra_columns,
        "line_consec_nr AS pointorder",
        f"{at_previous_position(STOP_POINT_KEY)} AS onwardpointref",
    )
    segments = distinct(rec_trip, *ROUTE_SEGMENT, "notice").selectExpr(
        "*", f"{PATTERN_KEY} AS journeypatternref"
    )
    by_pattern = lookup_join(segments, stops, ROUTE).repartition("journeypatternref")
    segment_stops = filter_to_trip_segment(
        by_pattern, ["journeypatternref", *DEPARTURE, *ARRIVAL]
    )
    return first_per_key(
        segment_stops, ["journeypatternref", "pointorder"], "stop_nr"
    ).selectExpr(
        "journeypatternref",
        "pointorder",
        f"{STOP_POINT_KEY} AS pointref",
        "onwardpointref",
        "datasource AS administrativezoneref",
        *extra_columns,
    )


def locate_pattern_points(
    rec_trip: DataFrame, stops_with_distance: DataFrame
) -> DataFrame:
    """Build pattern points with ``distancefromstartroute``, using each stop's first visit at or after the previous point.

    Each distance depends on the previous result, which a window function cannot express, so each pattern's
    points are folded as an array. A point holds only the ``visits`` to its own stop, usually just one.
    """
    stop_window = cumulative_over_clause(
        [*ROUTE, "stop_nr", "stopping_point_nr"], "line_consec_nr"
    )
    with_visits = stops_with_distance.selectExpr(
        "*", f"collect_list(distancefromstart) {stop_window} AS visits"
    )
    points = build_pattern_points(rec_trip, with_visits, "visits")
    sorted_points_expr = "sort_array(collect_list(struct(pointorder, * EXCEPT (journeypatternref, pointorder)))) AS points"
    next_distance_expr = (
        "array_min(filter(options, metres -> metres >= element_at(reached, -1)))"
    )
    distances_expr = f"aggregate(points.visits, array(0D), (reached, options) -> array_append(reached, {next_distance_expr})) AS walk"
    return (
        aggregate(points, ["journeypatternref"], sorted_points_expr)
        .selectExpr("*", distances_expr)
        .selectExpr("journeypatternref", "walk", "posexplode(points) AS (place, point)")
        .selectExpr(
            "journeypatternref", "point.*", "walk[place + 1] AS distancefromstartroute"
        )
        .drop("visits")
    )
