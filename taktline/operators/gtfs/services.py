"""Build the feed's validity period and service calendars."""

from pyspark.sql import DataFrame

from taktline.config import FeedConfig
from taktline.functions.dates import format_gtfs_date
from taktline.functions.literals import is_in, literal, starts_with
from taktline.operators import views
from taktline.operators.relational import aggregate
from taktline.operators.skew import lookup_join
from taktline.tables import Tables

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
# GTFS exception_type values.
ADDED, REMOVED = 1, 2


def get_last_available_day(warehouse: Tables, prefix: str) -> DataFrame:
    """Return one row with ``last_day``, the latest available date among conditions whose key starts with ``prefix``."""
    valid_days = (
        warehouse["availabilitycondition"]
        .filter(starts_with("operator_id", prefix))
        .selectExpr("inline(validdays)")
    )
    return valid_days.filter("isavailable").selectExpr("max(validdate) AS last_day")


def feed_info(
    last_day: DataFrame, start_date_expr: str, config: FeedConfig
) -> DataFrame:
    """Build the single-row ``feed_info`` table, valid from ``start_date_expr`` to ``last_day``."""
    return last_day.selectExpr(
        f"{literal(config.publisher_name)} AS feed_publisher_name",
        f"{literal(config.feed_id)} AS feed_id",
        f"{literal(config.publisher_url)} AS feed_publisher_url",
        f"{literal(config.feed_language)} AS feed_lang",
        f"{format_gtfs_date(start_date_expr)} AS feed_start_date",
        f"{format_gtfs_date('last_day')} AS feed_end_date",
        f"CAST({literal(config.feed_version)} AS BIGINT) AS feed_version",
    )


def clip_calendars(warehouse: Tables, config: FeedConfig) -> DataFrame:
    """Return each condition's available ``days`` from yesterday through the end of the home network's timetable."""
    conditions = warehouse["availabilitycondition"].filter(
        f"NOT {is_in('datasource', config.excluded_datasources)}"
    )
    with_horizon = conditions.withColumn(
        "horizon", get_last_available_day(warehouse, config.home_prefix).scalar()
    )
    clipped = views.with_available_days(
        with_horizon, f"BETWEEN {literal(config.first_day)} AND horizon"
    )
    return clipped.selectExpr("id AS availabilityconditionref", "days")


def merge_services(calendars: DataFrame) -> DataFrame:
    """Deduplicate calendars into one service per set of days, using the minimum condition ID as ``service_id``."""
    return aggregate(calendars, ["days"], "min(availabilityconditionref) AS service_id")


def assign_service_ids(calendars: DataFrame) -> DataFrame:
    """Add a ``service_id`` to each calendar. Calendars with identical days share the same ID."""
    return lookup_join(calendars, merge_services(calendars), ["days"])


def calendar_dates(services: DataFrame) -> DataFrame:
    """Build one row per service and date. Every date is an ``ADDED`` exception, so no weekly calendar is needed."""
    return services.selectExpr("service_id", "explode(days) AS served").selectExpr(
        "service_id",
        f"{format_gtfs_date('served')} AS date",
        f"{ADDED} AS exception_type",
    )


def with_weekdays(services: DataFrame) -> DataFrame:
    """Add ``idle`` (inactive dates in a service's date range) and ``weekdays`` (those it runs on more often than not)."""
    active_count_expr, idle_count_expr = (
        f"size(filter({column}, served -> weekday(served) = number))"
        for column in ("days", "idle")
    )
    idle_expr = "array_except(sequence(array_min(days), array_max(days)), days) AS idle"
    weekdays_expr = f"filter(sequence(0, 6), number -> {active_count_expr} > {idle_count_expr}) AS weekdays"
    return services.selectExpr("*", idle_expr).selectExpr("*", weekdays_expr)


def build_weekly_calendars(services: DataFrame) -> DataFrame:
    """Build the GTFS ``calendar`` table from the output of ``with_weekdays``."""
    return services.selectExpr(
        "service_id",
        *(
            f"int(array_contains(weekdays, {day_index})) AS {day_name}"
            for day_index, day_name in enumerate(WEEKDAYS)
        ),
        f"{format_gtfs_date('array_min(days)')} AS start_date",
        f"{format_gtfs_date('array_max(days)')} AS end_date",
    )


def build_calendar_exceptions(services: DataFrame) -> DataFrame:
    """Build the date exceptions to each service's weekly calendar from the output of ``with_weekdays``."""
    matches_weekday = "array_contains(weekdays, weekday(served))"
    exceptions_expr = f"stack(2, {ADDED}, filter(days, served -> NOT {matches_weekday}), {REMOVED}, filter(idle, served -> {matches_weekday}))"
    return (
        services.selectExpr(
            "service_id", f"{exceptions_expr} AS (exception_type, dates)"
        )
        .selectExpr("service_id", "exception_type", "explode(dates) AS served")
        .selectExpr(
            "service_id", f"{format_gtfs_date('served')} AS date", "exception_type"
        )
    )
