"""Streaming queries that process all available rows of a source table and return the output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from taktline.queries import example
from taktline.sources.parquet import read_table, read_timetable, read_table_stream
from taktline.streaming import deliveries, journeys, stops, trips
from taktline.streaming.runner import BatchUpdate, process_available


def stream_delivery_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Track incoming files and report when each delivery has all the files required for conversion."""
    return _run_stream_to_table(
        spark,
        folder,
        "delivery_files",
        deliveries.track_deliveries,
        deliveries.DELIVERY_STATUS,
    )


def stream_import_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load each delivery as soon as it is complete, and reload it when a file is resent."""
    files = read_table_stream(spark, folder, "delivery_files")
    return deliveries.get_import_progress(
        process_available(
            files, example.new_warehouse(spark), deliveries.import_complete_deliveries
        )
    )


def stream_trip_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Stage incoming trips, drop exact duplicates, quarantine trips on unknown routes and return counts per line."""
    update = partial(
        trips.take_in_trips, lid_course=read_table(spark, folder, "lid_course")
    )
    return _run_stream_to_table(spark, folder, "rec_trip", update, trips.INTAKE_COUNTS)


def stream_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Update stop times as journeys are loaded. A reloaded journey replaces its earlier revisions."""
    update = partial(
        journeys.refresh_stop_times, warehouse=read_timetable(spark, folder)
    )
    return _run_stream_to_table(spark, folder, "journey", update, journeys.STOP_TIMES)


def stream_stop_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the SCD Type 2 history of each stop and stop area, with validity periods and change flags."""
    history = _run_stream_to_table(
        spark, folder, "stopplace", stops.extend_stop_history, stops.STOP_HISTORY
    )
    return history.selectExpr(
        "id", "operator_id", "revision", "valid_from", "valid_to", "renamed", "moved"
    )


def stream_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count loaded journeys per datasource and day."""
    update = partial(
        journeys.count_loads,
        conditions=read_table(spark, folder, "availabilitycondition"),
    )
    return _run_stream_to_table(spark, folder, "journey", update, journeys.LOAD_COUNTS)


def _run_stream_to_table(
    spark: SparkSession, folder: str, source: str, update: BatchUpdate, table: str
) -> DataFrame:
    return process_available(
        read_table_stream(spark, folder, source),
        example.new_store(spark, table),
        update,
    )[table]
