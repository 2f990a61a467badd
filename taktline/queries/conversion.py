"""Queries that convert the staged delivery to the timetable model."""

from pyspark.sql import DataFrame, SparkSession

from taktline.operators.convert import (
    calendars,
    journeys,
    lines,
    patterns,
    timing,
    validation,
)
from taktline.operators.relational import aggregate, union_all
from taktline.operators.skew import lookup_join
from taktline.plans import convert
from taktline.queries import example
from taktline.sources.parquet import read_nested_delivery_columns, read_nested_delivery
from taktline.sources.scratch import materialize

# Maps each model entity that has its own natural key to the foreign key column referencing its parent, if any.
PARENT_ENTITIES = {
    "version": None,
    "operator": None,
    "productcategory": None,
    "line": None,
    "stoparea": None,
    "stoppoint": "stoparearef",
    "route": "lineref",
    "journeypattern": "routeref",
    "journey": None,
}


def convert_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full timetable model and return each entity's natural key and parent key."""
    validation.require_columns(read_nested_delivery_columns(spark, folder))
    staging = read_nested_delivery(spark, folder)
    model = convert.convert_delivery(
        staging,
        example.new_store(spark, "model"),
        example.PREFIX,
        example.DELIVERY_CONFIG,
    )
    return union_all(
        model[entity].selectExpr(
            f"'{entity}' AS entity",
            "operator_id AS natural_key",
            f"CAST({parent or 'NULL'} AS STRING) AS parent_key",
        )
        for entity, parent in PARENT_ENTITIES.items()
    )


def validate_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Write violations (broken references, missing values, overlong names) and return counts by version and rule."""
    violations = validation.find_delivery_violations(
        example.create_conversion(spark, folder).staging
    )
    release = example.new_store(spark, "validation").publish({"findings": violations})
    return aggregate(
        release["findings"], ["version", "rule"], "sum(violations) AS violations"
    )


def build_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the delivery's timetable versions with their validity periods."""
    return example.create_conversion(spark, folder).version


def build_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Build one transport operator per branch number."""
    return example.create_conversion(spark, folder).operator


def build_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Build each version's product categories from its vehicle types."""
    return example.create_conversion(spark, folder).productcategory


def classify_vehicle_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Map vehicle type descriptions to transport modes, passing unmatched descriptions through for inspection."""
    return lines.build_vehicle_types(
        example.create_conversion(spark, folder).staging["set_vehicle_type"]
    ).drop("datasource")


def build_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Build the public lines, each with its branch number and the transport mode of its vehicles."""
    return example.create_conversion(spark, folder).line.selectExpr(
        "operator_id", "branch_nr AS operatorref", "publiccode", "transportmode"
    )


def build_stop_points(spark: SparkSession, folder: str) -> DataFrame:
    """Build one stop point per platform number, with its name and coordinates."""
    return example.create_conversion(spark, folder).stoppoint


def build_stop_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Build one stop area per stop, located at the centroid of its platforms."""
    return example.create_conversion(spark, folder).stoparea


def build_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Build the local and interurban headsigns for arrival stops."""
    return example.create_conversion(spark, folder).destinationdisplay


def build_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Build one route per line direction and variant that has a stop sequence."""
    return example.create_conversion(spark, folder).route


def build_route_points(spark: SparkSession, folder: str) -> DataFrame:
    """Build each route's points, with coordinates and cumulative distance."""
    return example.create_conversion(spark, folder).pointinroute


def build_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Build the journey patterns used by trips, each with its route, direction and headsign."""
    return example.create_conversion(spark, folder).journeypattern


def build_pattern_points(spark: SparkSession, folder: str) -> DataFrame:
    """Build each pattern's points by trimming its route's stop sequence to the section its trips serve."""
    delivery = example.create_conversion(spark, folder)
    points = patterns.build_pattern_points(
        delivery.staging["rec_trip"], delivery.course
    )
    return points.selectExpr(
        "journeypatternref", "pointorder", "pointref", "onwardpointref"
    )


def locate_pattern_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each pattern stop's distance along its route, matching stops so that distances never decrease."""
    return example.create_conversion(spark, folder).served_points.selectExpr(
        "journeypatternref", "pointorder", "distancefromstartroute"
    )


def expand_restrictions(spark: SparkSession, folder: str) -> DataFrame:
    """Decode restriction bitmasks into one row per flagged day, and write invalid masks with the failure reason."""
    restrictions = example.create_conversion(spark, folder).staging[
        "service_restriction"
    ]
    example.new_store(spark, "restrictions").publish(
        {"unreadable_masks": calendars.find_invalid_masks(restrictions)}
    )
    return calendars.decode_restriction_days(restrictions).selectExpr(
        "version", "restriction", "explode(marked) AS marked_day"
    )


def build_service_days(spark: SparkSession, folder: str) -> DataFrame:
    """Build the service dates for each combination of day attribute and restriction used by trips."""
    conditions = example.create_conversion(spark, folder).availabilitycondition
    return conditions.selectExpr(
        "operator_id AS condition_key", "explode(days) AS service_date"
    )


def build_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Build a calendar header with its date range for each combination of day attribute and restriction in use."""
    return example.create_conversion(spark, folder).availabilitycondition.selectExpr(
        "operator_id",
        "unitcode",
        "versionref",
        "fromdate",
        "todate",
        "CAST(size(days) AS BIGINT) AS day_count",
    )


def build_timing_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the arrival offset and dwell time at each point of each timing profile."""
    return example.create_conversion(spark, folder).timing_points.selectExpr(
        "profile_key", *timing.PROFILE_CONTENT_COLUMNS
    )


def dedupe_timing_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated timing profiles and map each delivered profile to its canonical profile."""
    delivery = example.create_conversion(spark, folder, share=materialize)
    example.new_store(spark, "profiles").publish(
        {"pointintimedemandgroup": delivery.pointintimedemandgroup}
    )
    profiles = delivery.timedemandgroup
    return lookup_join(
        profiles, timing.deduplicate_profiles(profiles), ["profile_hash"]
    ).selectExpr(
        "profile_key", "point_count", "group_size", "first_key", "profile_hash"
    )


def build_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Build one journey per delivered trip, with a unique key, four foreign keys, a name and vehicle flags."""
    return example.create_conversion(spark, folder).journey.drop(
        "version", "line_nr", "trip_id"
    )


def delivery_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each delivered trip's stop times, with a rebased arrival time for trips that start mid-route."""
    delivery = example.create_conversion(spark, folder)
    return journeys.build_delivery_stop_times(
        delivery.staging["rec_trip"], delivery.course, delivery.timing_points
    )
