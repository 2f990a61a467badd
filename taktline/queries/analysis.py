"""Service analysis and data quality queries on the stored timetable."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from taktline.operators.analysis import connections, estimates, quality, service
from taktline.queries import example
from taktline.sources.parquet import read_timetable


def departure_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return tomorrow's departures per stop, including trips that run past midnight from earlier service days."""
    return service.departure_board(
        read_timetable(spark, folder), example.TODAY + timedelta(days=1)
    )


def line_daily_service(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips, stop calls, vehicle time and distance by line and service day."""
    return service.line_daily_service(read_timetable(spark, folder))


def stop_headways(spark: SparkSession, folder: str) -> DataFrame:
    """Compute today's headways by line and stop."""
    return service.stop_headways(read_timetable(spark, folder), example.TODAY)


def link_run_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stop graph's edges, with run counts across all service days and scheduled run times."""
    return service.link_run_times(read_timetable(spark, folder))


def peak_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each line's peak number of concurrent journeys today, a lower bound on its fleet size."""
    return service.peak_vehicles(read_timetable(spark, folder), example.TODAY)


def delivery_service_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the delivery's trip count changes against the stored timetable, by line and date."""
    delivery = example.create_conversion(spark, folder)
    return service.delivery_service_changes(
        read_timetable(spark, folder),
        delivery.staging["rec_trip"],
        delivery.availabilitycondition,
        example.PREFIX,
        example.TODAY,
    )


def duplicate_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Find journeys that would be duplicated in the feed: same pattern, timing and departure on a shared day."""
    return quality.find_duplicate_journeys(read_timetable(spark, folder))


def transfer_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each listed transfer's wait time and check whether both journeys share a service day."""
    return quality.transfer_waits(read_timetable(spark, folder))


def line_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Compute today's transfer wait times for each pair of lines at each station."""
    return connections.line_connections(read_timetable(spark, folder), example.TODAY)


def timetable_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing timings, negative run times and implausible speeds."""
    return quality.find_timetable_defects(read_timetable(spark, folder))


def approx_station_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct trip count per station, counting reloaded trips once."""
    return estimates.estimate_station_trips(read_timetable(spark, folder))


def approx_run_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of scheduled stop-to-stop run times by transport mode and hour of day."""
    return estimates.run_time_quantiles(read_timetable(spark, folder))
