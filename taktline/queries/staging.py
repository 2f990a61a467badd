"""Queries over the raw delivery files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from taktline import schemas
from taktline.operators.codecs import normalize_clock
from taktline.operators.gtfs.audit import summarize_realtime_ids
from taktline.plans import batch, stage
from taktline.queries import example
from taktline.sources import din
from taktline.sources.parquet import read_table
from taktline.sources.scratch import new_scratch_path, materialize


def stage_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all deliveries into typed tables, quarantine invalid records and return each file's column profile."""
    files = read_table(spark, folder, "delivery_files")
    return stage.stage_files(files, example.new_store(spark, "staging"))[
        stage.COLUMN_PROFILE_TABLE
    ]


def stage_trip_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse trip files, stage valid records and quarantine the rest. Return all records with any invalid column."""
    records = materialize(
        din.parse_typed_records(
            _read_file_blocks(spark, folder, "rec_trip.din"),
            schemas.STAGING["rec_trip"],
        )
    )
    draft = example.new_store(spark, "staging").draft()
    draft.put_all(
        {
            "rec_trip": stage.accepted(records),
            stage.QUARANTINE_TABLE: stage.get_quarantined_records([records]),
        }
    )
    draft.publish()
    return records.drop("file_name", "raw_line")


def normalize_clock_times(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize service hours to seconds and HH:MM:SS, with hours of 24 or more for times past midnight."""
    records = din.parse_text_records(
        _read_file_blocks(spark, folder, "service_hours.din"),
        ["clock_text", "day_shift"],
    )
    return normalize_clock(records, "clock_text", "day_shift").selectExpr(
        "delivery_id", "file_line", "clock_text", "total_seconds", "clock_time"
    )


def files_to_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stage raw files, load them into a new warehouse, export a feed and summarize its trips' service days."""
    stage_fn = partial(
        stage.stage_files, read_table(spark, folder, "delivery_files"), profile=False
    )
    feed = batch.files_to_feed(
        spark,
        stage_fn,
        new_scratch_path(spark, "files-to-feed"),
        example.LOAD_OPTIONS,
        example.FEED_CONFIG,
    )
    return summarize_realtime_ids(feed)


def _read_file_blocks(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    return din.split_files_into_blocks(
        read_table(spark, folder, "delivery_files").filter(f"file_name = '{file_name}'")
    )
