"""Build GTFS trips, stop times and transfers."""

from pyspark.sql import DataFrame

from taktline.functions.clock import format_clock_time
from taktline.functions.literals import recode
from taktline.operators import views
from taktline.operators.relational import aggregate, cumulative_over_clause
from taktline.operators.skew import salted_join, lookup_join
from taktline.tables import Tables

# Maps stored transfer types to GTFS transfer_type: not possible, recommended, timed.
TRANSFER_TYPES = {0: 3, 1: 0, 2: 1}
# Pattern point and timing columns of a call that are needed to build stop times.
CALL_COLUMNS = (
    "pointorder",
    "pointref",
    "arrives",
    "departs",
    "forboarding",
    "foralighting",
    "requeststop",
    "iswaitpoint",
    "distancefromstartroute",
    "fareunitspassed",
)

WHEELCHAIR_ACCESSIBLE_EXPR = (
    "CASE WHEN hasliftorramp OR lowfloor THEN 1 WHEN coalesce(hasliftorramp, lowfloor) IS NULL THEN 0 ELSE 2 END"
    " AS wheelchair_accessible"
)


def get_pattern_headers(warehouse: Tables) -> DataFrame:
    """Return trip attributes per pattern. ``route_id`` and ``stored_route`` are null if the route is missing."""
    routes = warehouse["line_route"].selectExpr(
        "id AS routeref", "id AS stored_route", "lineref AS route_id"
    )
    return lookup_join(
        warehouse["journeypattern"], routes, ["routeref"], "left"
    ).selectExpr(
        "id AS journeypatternref",
        "route_id",
        "stored_route",
        "destinationdisplayref AS headsign_ref",
        "destination AS headsign",
        "1 - pmod(directiontype, 2) AS direction_id",
    )


def with_stop_headsigns(calls: DataFrame) -> DataFrame:
    """Add ``stop_headsign`` where it differs from the trip headsign. Requires the pattern header columns."""
    return calls.selectExpr(
        "*",
        "if(destinationdisplayref != headsign_ref, destination, NULL) AS stop_headsign",
    )


def rebase_call_offsets(calls: DataFrame) -> DataFrame:
    """Make arrival and departure offsets relative to the first call of each run."""
    calls_with_start = calls.selectExpr(
        "*",
        f"first(arrives) {cumulative_over_clause(views.RUN_KEY_COLUMNS, 'pointorder')} AS _start",
    )
    return calls_with_start.selectExpr(
        "* EXCEPT (arrives, departs, _start)",
        "arrives - _start AS arrives",
        "departs - _start AS departs",
    )


def stop_times(
    journeys: DataFrame, calls: DataFrame, headsign: str, distance: str
) -> DataFrame:
    """Return one row per journey and call. ``headsign`` and ``distance`` are SQL expressions over ``calls``.

    This is by far the largest table, so it is built without shuffling or sorting the output. Each journey is
    joined to a presorted array of its run's calls, which keeps a trip's rows contiguous and in order.
    """
    call_fields = (
        "pointorder",
        "pointref",
        "arrives",
        "departs",
        "forboarding",
        "foralighting",
        "requeststop",
        f"{headsign} AS stop_headsign",
        "CAST(iswaitpoint AS INT) AS timepoint",
        f"{distance} AS shape_dist_traveled",
        "fareunitspassed AS fare_units_traveled",
    )
    calls_by_run = aggregate(
        calls,
        [*views.RUN_KEY_COLUMNS, "journeys"],
        f"sort_array(collect_list(struct({', '.join(call_fields)}))) AS calls",
    )
    joined = salted_join(
        journeys,
        calls_by_run,
        views.RUN_KEY_COLUMNS,
        spread_by="id",
        row_count="journeys",
        detail_size="size(calls)",
    )
    return joined.selectExpr(
        "id", "departuretime", "ondemand", "inline(calls)"
    ).selectExpr(
        "id AS trip_id",
        "pointorder AS stop_sequence",
        "pointref AS stop_id",
        "stop_headsign",
        f"{format_clock_time('(departuretime + arrives)')} AS arrival_time",
        f"{format_clock_time('(departuretime + departs)')} AS departure_time",
        f"{_pickup_drop_off_type_expr('forboarding')} AS pickup_type",
        f"{_pickup_drop_off_type_expr('foralighting')} AS drop_off_type",
        "timepoint",
        "shape_dist_traveled",
        "fare_units_traveled",
    )


def to_gtfs_transfers(transfers: DataFrame) -> DataFrame:
    """Map resolved transfers to GTFS columns and transfer type codes."""
    return transfers.selectExpr(
        "pointref AS from_stop_id",
        "onwardpointref AS to_stop_id",
        "CAST(NULL AS STRING) AS from_route_id",
        "CAST(NULL AS STRING) AS to_route_id",
        "journeyref AS from_trip_id",
        "onwardjourneyref AS to_trip_id",
        f"{recode('transfer_type', TRANSFER_TYPES)} AS transfer_type",
    )


def _pickup_drop_off_type_expr(allowed_column: str) -> str:
    """Return SQL for the GTFS pickup or drop-off type: 1 none, 2 book ahead, 3 on request, 0 regular."""
    return f"CASE WHEN NOT {allowed_column} THEN 1 WHEN ondemand THEN 2 WHEN requeststop THEN 3 ELSE 0 END"
