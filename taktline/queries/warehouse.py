"""Queries that read, validate and clean the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from taktline.errors import DataQualityError
from taktline.functions.literals import literal
from taktline.operators import codecs, constraints, views
from taktline.plans import clean, maintain
from taktline.queries import example
from taktline.sources.parquet import read_timetable
from taktline.sources.scratch import materialize


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Write the row keys of primary key, foreign key, not-null and length violations, and return counts per rule."""
    violations = constraints.find_violations(read_timetable(spark, folder))
    return constraints.count_violations(
        example.new_store(spark, "constraints").publish({"violations": violations})[
            "violations"
        ]
    )


def scheduled_stop_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passenger stop points, each with the station it maps to."""
    return views.scheduled_stops(read_timetable(spark, folder)).drop(
        "isarea", "isscheduled", "isfarestation", "loaded_at"
    )


def service_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Return journeys explicitly marked as non-virtual, without their notice and transfer arrays."""
    return views.service_journeys(read_timetable(spark, folder)).drop(
        "isvirtual", "notices", "transfers", "loaded_at"
    )


def service_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per calendar and available date."""
    return views.service_days(read_timetable(spark, folder))


def active_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return calendars with available days and their effective date ranges, overall and from yesterday onward."""
    return views.active_availability(
        read_timetable(spark, folder), example.RETENTION_CONFIG.first_day
    )


def active_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-virtual journeys whose calendar has not been fully superseded."""
    is_current = (
        f"last_day >= {literal(example.RETENTION_CONFIG.first_day)} AS is_current"
    )
    return views.active_journeys(read_timetable(spark, folder)).selectExpr(
        "id",
        "operator_id",
        "journeypatternref",
        "departuretime",
        "first_day",
        "last_day",
        is_current,
    )


def scheduled_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges of the directed stop graph: pairs of consecutive scheduled stops in any pattern."""
    return views.scheduled_links(read_timetable(spark, folder))


def line_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edges of the directed stop graph for each line."""
    return views.line_links(read_timetable(spark, folder))


def encode_calendar_bitmaps(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each calendar as a start date and a bitmap, and verify that it decodes to the original days."""
    calendars = views.active_conditions(read_timetable(spark, folder)).selectExpr(
        "id AS condition_id", "days"
    )
    encoded_calendars = materialize(codecs.pack_calendars(calendars))
    if error := codecs.find_packing_errors(encoded_calendars, "condition_id").first():
        raise DataQualityError(
            f"the bitmap of calendar {error.condition_id} does not expand to its days"
        )
    return encoded_calendars.drop("days")


def expire_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Delete expired journeys and return each journey's retention status and number of deleted transfers."""
    return maintain.expire_journeys(
        example.new_warehouse(spark, seed=folder), example.RETENTION_CONFIG
    )


def keep_latest_stop_points(spark: SparkSession, folder: str) -> DataFrame:
    """Delete a datasource's outdated stop point revisions, keeping the latest and any that are still referenced."""
    retention_actions = maintain.keep_latest_stop_points(
        example.new_warehouse(spark, seed=folder), example.RETENTION_CONFIG
    )
    return retention_actions.selectExpr("id", "operator_id", "newest_id", "action")


def clean_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Delete expired journeys and the records they leave orphaned, and return a report of the deletions."""
    return clean.clean_warehouse(
        example.new_warehouse(spark, seed=folder), example.RETENTION_CONFIG
    )[clean.REMOVALS]
