"""Build GTFS agencies, routes and shapes. Warehouse lines map to GTFS routes, and their routes to GTFS shapes."""

from pyspark.sql import DataFrame

from taktline.functions.literals import recode
from taktline.functions.modes import ROUTE_TYPES
from taktline.operators import views
from taktline.operators.relational import aggregate, first_per_key
from taktline.tables import Tables

_AGENCY_COLUMNS = (
    "operator_key AS agency_id",
    "operator_name AS agency_name",
    "operator_url AS agency_url",
    "operator_timezone AS agency_timezone",
    "operator_phone AS agency_phone",
)


def build_latest_agencies(warehouse: Tables) -> DataFrame:
    """Build one agency per operator from its latest revision."""
    routes_with_operator = warehouse["line_route"].filter("operator_key IS NOT NULL")
    return first_per_key(
        routes_with_operator, ["operator_key"], "operatorref DESC NULLS LAST, id"
    ).selectExpr(*_AGENCY_COLUMNS)


def build_agency_revisions(warehouse: Tables) -> DataFrame:
    """Build one agency per operator revision."""
    routes_with_operator = warehouse["line_route"].filter("operatorref IS NOT NULL")
    return first_per_key(routes_with_operator, ["operatorref"], "id").selectExpr(
        *_AGENCY_COLUMNS
    )


def build_all_routes(warehouse: Tables) -> DataFrame:
    """Build one GTFS route per line. ``route_type`` is null for transport modes with no GTFS equivalent."""
    return views.lines_of_routes(warehouse["line_route"]).selectExpr(
        "id AS route_id",
        "operator_key AS agency_id",
        "publiccode AS route_short_name",
        "name AS route_long_name",
        "CAST(NULL AS STRING) AS route_desc",
        f"{recode('transportmode', ROUTE_TYPES)} AS route_type",
        "color_shield AS route_color",
        "color_text AS route_text_color",
        "url AS route_url",
    )


def detailed_routes(warehouse: Tables, ratio: float) -> DataFrame:
    """Return the ``shape_id`` of routes with more than ``ratio`` times as many points as their longest pattern.

    Other routes are mostly straight lines between stops, so their shapes are not worth exporting.
    """
    pattern_lengths = aggregate(
        warehouse["pointinjourneypattern"],
        ["journeypatternref AS id"],
        "count(*) AS stops",
    )
    max_pattern_lengths = aggregate(
        pattern_lengths.join(warehouse["journeypattern"], "id"),
        ["routeref AS id"],
        "max(stops) AS stops",
    )
    routes = warehouse["line_route"].selectExpr(
        "id", "array_size(points.pointorder) AS points"
    )
    return (
        routes.join(max_pattern_lengths, "id")
        .filter(f"points > {ratio} * stops")
        .selectExpr("id AS shape_id")
    )


def build_shape_points(line_route: DataFrame) -> DataFrame:
    """Explode the given routes into GTFS shape points. The load step only stores points that have coordinates."""
    return line_route.selectExpr("id", "inline(points)").selectExpr(
        "id AS shape_id",
        "pointorder AS shape_pt_sequence",
        "latitude AS shape_pt_lat",
        "longitude AS shape_pt_lon",
        "distancefromstart AS shape_dist_traveled",
    )
