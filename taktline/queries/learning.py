"""Queries that train a model, save it, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from taktline.operators.learning.run_times import EXAMPLE_KEY_COLUMNS
from taktline.plans import learn
from taktline.queries import example
from taktline.sources.parquet import read_timetable


def learn_run_times(spark: SparkSession, folder: str) -> DataFrame:
    """Predict stop-to-stop run times for the delivery's missing timings and held-out lines."""
    release = learn.learn_run_times(
        example.create_conversion(spark, folder).staging,
        example.new_store(spark, "run-times"),
    )
    return (
        release["predictions"]
        .selectExpr(*EXAMPLE_KEY_COLUMNS, "tt_rel", "predicted_seconds")
        .drop("datasource")
    )


def learn_route_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Predict transport modes for routes that have a free-text mode or belong to a held-out line."""
    release = learn.learn_route_modes(
        read_timetable(spark, folder), example.new_store(spark, "route-modes")
    )
    return release["predictions"].selectExpr(
        "route_id", "transportmode", "held_out", "predicted_mode"
    )
