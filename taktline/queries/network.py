"""Queries for station proximity and network connectivity."""

from pyspark.sql import DataFrame, SparkSession

from taktline.operators.analysis import proximity, similarity
from taktline.operators.graph import components, reach
from taktline.queries import example
from taktline.sources.parquet import read_timetable

DEPARTURE_TIME_SECONDS = 8 * 3600


def nearby_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Find walking connections between platforms of different stations at most 150 metres apart."""
    return proximity.find_nearby_stops(read_timetable(spark, folder), metres=150)


def cluster_stop_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster stop areas by single linkage within 100 metres, so stations can be merged across datasources."""
    return proximity.cluster_stop_areas(read_timetable(spark, folder), metres=100)


def similar_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Find patterns of different lines that share at least 80% of their stations and may be the same route."""
    return similarity.find_similar_patterns(read_timetable(spark, folder))


def network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the stop graph to identify isolated stations and networks."""
    return components.find_connected_components(read_timetable(spark, folder))


def fewest_boardings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum number of boardings needed to reach each station from the busiest station."""
    return reach.fewest_boardings(read_timetable(spark, folder))


def shortest_ride_times(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's nearest rail fare station and the minimum in-vehicle time from it."""
    warehouse = read_timetable(spark, folder)
    return reach.shortest_ride_times(warehouse, reach.get_fare_stations(warehouse))


def earliest_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the earliest arrival at each station when departing from the rail fare stations at 08:00 today."""
    warehouse = read_timetable(spark, folder)
    return reach.earliest_arrivals(
        warehouse,
        reach.get_fare_stations(warehouse),
        example.TODAY,
        DEPARTURE_TIME_SECONDS,
    )
