"""Queries that export the warehouse to GTFS, either as individual tables or as complete feeds written to storage."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from taktline.functions.literals import literal
from taktline.operators.gtfs import audit, blocks, services
from taktline.operators.gtfs.feeds import FullFeed, ActiveFeed
from taktline.operators.relational import aggregate
from taktline.operators.skew import lookup_join
from taktline.operators.views import CONDITION_KEY_COLUMNS
from taktline.plans import batch, export, load
from taktline.queries import example
from taktline.sources.parquet import read_nested_delivery, read_timetable
from taktline.sources.scratch import materialize
from taktline.tables import Share, unshared


def export_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Export the active feed as nine GTFS files and return a per-trip summary of the output."""
    return audit.summarize_trips(
        export.export_feed(
            read_timetable(spark, folder),
            example.new_store(spark, "feed"),
            example.FEED_CONFIG,
        )
    )


def export_full_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Export the entire warehouse as nine GTFS files and return the row count of each file."""
    feed = export.export_full_feed(
        read_timetable(spark, folder),
        example.new_store(spark, "dump"),
        example.FEED_CONFIG,
    )
    return audit.summarize_files(feed)


def clean_and_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the warehouse, export the feed from the cleaned tables, and count stop times per platform."""
    warehouse = example.new_warehouse(spark, seed=folder)
    feed = batch.clean_and_export(
        warehouse,
        example.new_store(spark, "feed"),
        example.RETENTION_CONFIG,
        example.FEED_CONFIG,
    )
    return audit.summarize_platforms(feed)


def republish_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Run import, cleanup and export, and return the home network's exported trips with their preserved IDs."""
    staging = read_nested_delivery(spark, folder)
    warehouse = example.new_warehouse(spark, seed=folder)
    store = example.new_store(spark, "feed")
    options = replace(example.LOAD_OPTIONS, load_id="next feed")
    feed = batch.republish(
        staging,
        warehouse,
        store,
        options,
        example.RETENTION_CONFIG,
        example.FEED_CONFIG,
    )

    published = warehouse.published()
    home_calendars = published["availabilitycondition"].filter(
        f"datasource = {literal(example.PREFIX)}"
    )
    journeys = lookup_join(
        published["journey"],
        home_calendars.selectExpr("id AS availabilityconditionref"),
        CONDITION_KEY_COLUMNS,
        "left_semi",
    )
    day_counts = aggregate(
        feed["calendar_dates"], ["service_id"], "count(*) AS service_days"
    )
    return (
        lookup_join(feed["trips"], day_counts, ["service_id"])
        .join(journeys.selectExpr("id AS trip_id", "operator_id"), "trip_id")
        .join(
            published[load.KEPT_IDS].selectExpr("id AS trip_id", "id AS kept_id"),
            "trip_id",
            "left",
        )
        .selectExpr(
            "operator_id",
            "realtime_trip_id",
            "service_days",
            "kept_id",
            "trip_id AS feed_trip_id",
        )
    )


def weekly_calendars(spark: SparkSession, folder: str) -> DataFrame:
    """Export each service as a weekly calendar with exceptions, and summarize the written files."""
    store = example.new_store(spark, "calendars")
    exported = export.export_weekly_calendars(
        read_timetable(spark, folder), store, example.FEED_CONFIG
    )
    return audit.summarize_weekly_calendars(exported).withColumnRenamed(
        "service_id", "first_condition"
    )


def audit_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return consistency check counts for the active feed."""
    return audit.audit_feed(_load_active_feed(spark, folder, share=materialize))


def gtfs_feed_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return the single feed_info row, including the publisher and validity period."""
    return _load_active_feed(spark, folder).feed_info


def assign_service_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Clip calendars to the feed period and assign the same service ID to those with identical remaining dates."""
    return services.assign_service_ids(
        _load_active_feed(spark, folder).calendars
    ).selectExpr(
        "availabilityconditionref AS condition_id",
        "service_id AS first_condition",
        "array_min(days) AS validfrom",
        "CAST(size(days) AS BIGINT) AS day_count",
        "service_id",
    )


def gtfs_calendar_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the operating dates of each deduplicated service."""
    return _load_active_feed(spark, folder).calendar_dates.selectExpr(
        "service_id AS first_condition", "*"
    )


def select_detailed_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return routes, including unused ones, that qualify as shapes by having significantly more points than stops."""
    return _load_active_feed(spark, folder).detailed_routes


def gtfs_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return shapes for routes that are used by active trips and have significantly more points than stops."""
    return _load_active_feed(spark, folder).shapes


def check_block_coherence(spark: SparkSession, folder: str) -> DataFrame:
    """Check each vehicle block for consecutive journeys that overlap in time."""
    return blocks.check_block_overlaps(read_timetable(spark, folder))


def assign_block_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign IDs to allow-listed vehicle blocks without overlaps so that the feed can link their trips."""
    return blocks.block_ids(read_timetable(spark, folder), example.FEED_CONFIG)


def gtfs_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return one trip per active journey, with its line, service, headsign, shape and accessibility."""
    return _load_active_feed(spark, folder).unblocked_trips


def gtfs_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines used by active trips as GTFS routes."""
    return _load_active_feed(spark, folder).routes


def gtfs_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Return one agency per operator of an exported line, using the operator's latest revision."""
    return _load_active_feed(spark, folder).agency


def gtfs_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the arrival and departure times at each stop of every active trip."""
    return _load_active_feed(spark, folder).stop_times


def rebased_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return stop times with offsets relative to each trip's first stop, so trips starting mid-route are not shifted later."""
    return ActiveFeed(
        read_timetable(spark, folder), replace(example.FEED_CONFIG, rebase_offsets=True)
    ).stop_times


def gtfs_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the platform rows of the stops file: served or home network stops, with parent station and fare zone."""
    return _load_active_feed(spark, folder).platforms


def gtfs_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the station rows of the stops file: the parent stop areas of exported platforms."""
    return _load_active_feed(spark, folder).stations


def gtfs_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rows of the stops file: exported platforms and their parent stations."""
    return _load_active_feed(spark, folder, share=materialize).stops


def gtfs_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return trip-to-trip transfers where both trips and both stops exist in the feed."""
    return _load_active_feed(spark, folder, share=materialize).transfers


def full_feed_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full feed's single feed_info row, valid from yesterday to the last stored date."""
    return _load_full_feed(spark, folder).feed_info


def full_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Return one agency row per operator revision."""
    return _load_full_feed(spark, folder).agency


def full_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return all lines as GTFS routes, including unused ones."""
    return _load_full_feed(spark, folder).routes


def full_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shape points of all routes, regardless of level of detail."""
    return _load_full_feed(spark, folder).shapes


def full_calendar_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all available dates with one service per calendar, without clipping or deduplication."""
    return _load_full_feed(spark, folder).calendar_dates


def full_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all transfers whose stops and journeys exist in the warehouse, including inactive journeys."""
    return _load_full_feed(spark, folder).transfers


def full_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return all scheduled stops and all stop areas, including unserved ones."""
    return _load_full_feed(spark, folder).stops


def full_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return one trip per real journey, active or not, using its calendar ID as the service ID."""
    return _load_full_feed(spark, folder).trips


def full_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stop times of every real journey, active or not."""
    return _load_full_feed(spark, folder).stop_times


def _load_active_feed(
    spark: SparkSession, folder: str, share: Share = unshared
) -> ActiveFeed:
    return ActiveFeed(read_timetable(spark, folder), example.FEED_CONFIG, share)


def _load_full_feed(spark: SparkSession, folder: str) -> FullFeed:
    return FullFeed(read_timetable(spark, folder), example.FEED_CONFIG)
