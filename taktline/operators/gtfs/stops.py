"""Build the GTFS stops table from platforms and their parent stations."""

from pyspark.sql import DataFrame

from taktline.config import FeedConfig
from taktline.functions.literals import is_in, starts_with
from taktline.operators import views
from taktline.operators.relational import distinct, union_all
from taktline.operators.skew import lookup_join
from taktline.tables import Tables

STATION_PREFIX = "stoparea:"


def exported_stops(
    warehouse: Tables, calls: DataFrame, config: FeedConfig
) -> DataFrame:
    """Return the scheduled stops that are referenced by ``calls`` or belong to the home network."""
    served_stops = distinct(calls, "pointref AS id", "true AS served")
    flagged_stops = views.scheduled_stops(warehouse).join(served_stops, "id", "left")
    return flagged_stops.filter(
        f"served OR {starts_with('operator_id', config.home_prefix)}"
    ).drop("served")


def platforms(warehouse: Tables, stops: DataFrame, config: FeedConfig) -> DataFrame:
    """Build platform rows for the given scheduled stops, assigning parent stations and fare zones as configured."""
    areas = views.stop_areas(warehouse).selectExpr(
        "id AS stoparearef", "operator_id AS area_key"
    )
    has_parent = (
        f"operator_id IS NOT NULL AND NOT {starts_with('operator_id', *config.parentless_prefixes)}"
        f" AND name IS NOT NULL AND NOT {is_in('name', config.parentless_names)}"
    )
    source_expr = "substring_index(operator_id, ':', 1)"
    zone_expr = (
        f"CASE WHEN {is_in(source_expr, config.stop_zone_sources)} THEN operator_id"
        f" WHEN {is_in(source_expr, config.area_zone_sources)} THEN area_key END AS zone_id"
    )
    columns = _platform_columns(
        has_parent, wheelchair="CAST(restrictedmobilitysuitable AS INT)"
    )
    return lookup_join(stops, areas, ["stoparearef"], "left").selectExpr(
        *columns, zone_expr
    )


def build_parent_stations(warehouse: Tables, platforms_df: DataFrame) -> DataFrame:
    """Build rows for the stations referenced as ``parent_station`` by the given platforms."""
    return _build_stations(warehouse).join(
        distinct(platforms_df, "parent_station AS stop_id"), "stop_id", "left_semi"
    )


def build_all_stops(warehouse: Tables) -> DataFrame:
    """Build rows for all scheduled stops and stop areas, with no fare zones and accessibility set to unknown."""
    all_platforms = views.scheduled_stops(warehouse).selectExpr(
        *_platform_columns(has_parent="true", wheelchair="0")
    )
    return union_all([all_platforms, _build_stations(warehouse).drop("zone_id")])


def _location_columns(stop_id_expr: str, location_type: int) -> list[str]:
    return [
        f"{stop_id_expr} AS stop_id",
        "publiccode AS stop_code",
        "name AS stop_name",
        "latitude AS stop_lat",
        "longitude AS stop_lon",
        f"{location_type} AS location_type",
    ]


def _platform_columns(has_parent: str, wheelchair: str) -> list[str]:
    return [
        *_location_columns("CAST(id AS STRING)", location_type=0),
        f"if({has_parent}, concat('{STATION_PREFIX}', stoparearef), NULL) AS parent_station",
        "if(stoparearef IS NULL, timezone, NULL) AS stop_timezone",
        f"{wheelchair} AS wheelchair_boarding",
        "platformcode AS platform_code",
    ]


def _build_stations(warehouse: Tables) -> DataFrame:
    return views.stop_areas(warehouse).selectExpr(
        *_location_columns(f"concat('{STATION_PREFIX}', id)", location_type=1),
        "timezone AS stop_timezone",
        "0 AS wheelchair_boarding",
        "if(isfarestation, operator_id, NULL) AS zone_id",
    )
