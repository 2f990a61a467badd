"""Build routes (the stop sequence for each direction and variant of a line) and the distances along them."""

from pyspark.sql import DataFrame

from taktline.functions.geo import ellipsoid_point, geodesic_metres
from taktline.functions.keys import (
    LINE_KEY,
    PLATFORM,
    ROUTE,
    ROUTE_KEY,
    STOP_POINT_KEY,
    VERSION,
)
from taktline.operators.convert.stops import get_platform_coordinates
from taktline.operators.relational import (
    distinct,
    first_per_key,
    over_clause,
    cumulative_over_clause,
)
from taktline.operators.skew import lookup_join

POSITION = (*ROUTE, "line_consec_nr")


def at_previous_position(value: str) -> str:
    """Return a SQL expression for ``value`` at the previous route position, which is null after a sequence gap."""
    route_window = over_clause(ROUTE, "line_consec_nr")
    return f"if(lag(line_consec_nr) {route_window} + 1 = line_consec_nr, lag({value}) {route_window}, NULL)"


def deduplicate_route_stops(lid_course: DataFrame) -> DataFrame:
    """Keep one row per route and position, so that later window partitions hold at most one route's stops."""
    return first_per_key(lid_course, POSITION, ", ".join(PLATFORM)).selectExpr(
        *POSITION, *PLATFORM
    )


def build_routes(route_stops: DataFrame) -> DataFrame:
    """Build one row per route, with its line reference."""
    return distinct(
        route_stops, f"{ROUTE_KEY} AS operator_id", f"{LINE_KEY} AS lineref"
    )


def add_hop_distances(
    route_stops: DataFrame, rec_stopping_points: DataFrame
) -> DataFrame:
    """Add each position's coordinates and its ``hop_metres`` from the previous one, null where unknown."""
    return (
        lookup_join(
            route_stops,
            get_platform_coordinates(rec_stopping_points),
            [*VERSION, *PLATFORM],
            "left",
        )
        .selectExpr("*", f"{ellipsoid_point('latitude', 'longitude')} AS here")
        .selectExpr("*", f"{at_previous_position('here')} AS behind")
        .selectExpr(
            "* EXCEPT (here, behind)",
            f"{geodesic_metres('behind', 'here')} AS hop_metres",
        )
    )


def add_cumulative_distances(
    route_stops: DataFrame, rec_stopping_points: DataFrame
) -> DataFrame:
    """Add coordinates and the cumulative ``distancefromstart`` in metres. Unknown hop distances count as zero."""
    distance_expr = f"coalesce(sum(hop_metres) {cumulative_over_clause(ROUTE, 'line_consec_nr')}, 0D) AS distancefromstart"
    return add_hop_distances(route_stops, rec_stopping_points).selectExpr(
        "* EXCEPT (hop_metres)", distance_expr
    )


def build_route_points(stops_with_distance: DataFrame) -> DataFrame:
    """Build each route's points, with coordinates rounded to five decimal places."""
    return stops_with_distance.selectExpr(
        f"{ROUTE_KEY} AS routeref",
        f"{LINE_KEY} AS lineref",
        "line_consec_nr AS pointorder",
        f"{STOP_POINT_KEY} AS privatecode",
        "CAST(latitude AS DECIMAL(9, 5)) AS latitude",
        "CAST(longitude AS DECIMAL(9, 5)) AS longitude",
        "distancefromstart",
    )
