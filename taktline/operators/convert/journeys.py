"""Build journeys and their stop times directly from staging tables."""

from pyspark.sql import DataFrame

from taktline import schemas
from taktline.functions import keys
from taktline.functions.modes import (
    LOW_FLOOR_KEYWORDS,
    ON_DEMAND_KEYWORDS,
    contains_any_keyword,
)
from taktline.operators.convert.lines import VEHICLE_TYPE, build_vehicle_types
from taktline.operators.convert.patterns import ROUTE_SEGMENT, filter_to_trip_segment
from taktline.operators.convert.timing import PROFILE_KEY_COLUMNS
from taktline.operators.relational import aggregate, cumulative_over_clause
from taktline.operators.skew import salted_join, lookup_join, running_total

TRIP = (*keys.VERSION, "trip_id")


def build_journeys(rec_trip: DataFrame, set_vehicle_type: DataFrame) -> DataFrame:
    """Build one journey per delivered trip, with its references as natural keys.

    Trip ids are not unique, so the key is suffixed with the row number within each id.
    ``lowfloor`` is true or null, since a vehicle may be low-floor even if its description does not say so.
    """
    leading_columns = ["line_nr", "departure_time"]
    order_by = leading_columns + [
        name
        for name in schemas.STAGING["rec_trip"].names
        if name not in (*TRIP, *leading_columns)
    ]
    numbered_trips = running_total(
        rec_trip, TRIP, order_by, "1", "occurrence", has_ties=True
    )
    vehicles = build_vehicle_types(set_vehicle_type).selectExpr(
        *VEHICLE_TYPE,
        "str_veh_type",
        f"nullif({contains_any_keyword('veh_type_text', LOW_FLOOR_KEYWORDS)}, false) AS lowfloor",
        f"{contains_any_keyword('veh_type_text', ON_DEMAND_KEYWORDS)} AS ondemand",
    )
    return lookup_join(numbered_trips, vehicles, VEHICLE_TYPE, "left").selectExpr(
        f"{keys.natural_key('version', 'trip_id', 'occurrence')} AS operator_id",
        f"{keys.natural_key('version', 'line_nr', 'trip_id')} AS privatecode",
        f"{keys.CONDITION_KEY} AS availabilityconditionref",
        f"{keys.PATTERN_KEY} AS journeypatternref",
        f"{keys.PROFILE_KEY} AS timedemandgroupref",
        f"{keys.CATEGORY_KEY} AS productcategoryref",
        "departure_time AS departuretime",
        "CAST(coalesce(trip_id_printing, train_nr, trip_id) AS STRING) AS name",
        "lowfloor",
        "ondemand",
        "version",
        "line_nr",
        "trip_id",
    )


def build_delivery_stop_times(
    rec_trip: DataFrame, route_stops: DataFrame, timing_points: DataFrame
) -> DataFrame:
    """Compute the arrival and departure time of each delivered trip at each stop.

    Offsets are relative to the start of the route, even for a trip that starts midway;
    ``rebased_arrival_seconds`` uses the trip's own first call instead. Calls are computed once per
    route segment and timing group, so trips fan out only in the final join.
    """
    variant_columns = [*ROUTE_SEGMENT, "timing_group_nr"]
    variants = aggregate(rec_trip, variant_columns, "count(*) AS trips")
    positions = lookup_join(
        variants,
        route_stops.withColumnRenamed("line_consec_nr", "pointorder"),
        keys.ROUTE,
    )
    calls = (
        filter_to_trip_segment(
            lookup_join(
                positions, timing_points, [*PROFILE_KEY_COLUMNS, "pointorder"], "left"
            ),
            variant_columns,
        )
        .filter("totaldrivetime IS NOT NULL")
        .selectExpr(
            *variant_columns,
            "trips",
            "pointorder",
            "totaldrivetime",
            "stopwaittime",
            f"{keys.STOP_POINT_KEY} AS stop_key",
            f"first(totaldrivetime) {cumulative_over_clause(variant_columns, 'pointorder')} AS first_offset",
        )
    )
    # Include the partition id in the salt, since nothing else distinguishes duplicate rows.
    salt_exprs = "trip_id, departure_time, spark_partition_id()"
    return salted_join(
        rec_trip, calls, variant_columns, salt_exprs, row_count="trips"
    ).selectExpr(
        "version",
        "line_nr",
        "trip_id",
        "pointorder AS stop_sequence",
        "stop_key",
        "departure_time + totaldrivetime AS arrival_seconds",
        "departure_time + totaldrivetime + stopwaittime AS departure_seconds",
        "departure_time + totaldrivetime - first_offset AS rebased_arrival_seconds",
    )
