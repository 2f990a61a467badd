"""Readers for folders that contain one ``<table>.parquet`` file or dataset per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructField, StructType

from taktline import schemas
from taktline.tables import LazyTables, Tables

# In a nested delivery these staging tables are array columns of a parent table, whose key they share.
PARENT_TABLES = {
    "branch": "set_version",
    "set_vehicle_type": "set_version",
    "rec_lin_ber": "set_version",
    "set_day_attribute": "set_version",
    "day_type_2_day_attribute": "set_version",
    "calendar_of_the_company": "set_version",
    "service_restriction": "set_version",
    "rec_stopping_points": "rec_stop",
    "lid_travel_time_type": "lid_course",
}

# Limit the micro-batch size when processing a backlog, so that an interruption loses little work.
BYTES_PER_BATCH = 256 * 1024**3

_TABLE_SCHEMAS = {
    "delivery_files": schemas.DELIVERY_FILES,
    **schemas.STAGING,
    **schemas.WAREHOUSE,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table within ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def create_stream_reader(
    spark: SparkSession, name: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a rate-limited stream reader with the table's declared schema."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )
    return spark.readStream.schema(_TABLE_SCHEMAS[name]).options(**rate_limit)


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return create_stream_reader(spark, name, files_per_batch).parquet(
        f"{folder}/{{{name}.parquet}}"
    )


def read_timetable(spark: SparkSession, folder: str) -> Tables:
    """Lazily read the seven timetable tables of a warehouse."""
    return LazyTables(schemas.TIMETABLE, lambda name: read_table(spark, folder, name))


def read_nested_delivery(spark: SparkSession, folder: str) -> Tables:
    """Flatten a delivery stored as four tables with array columns into the 13 staging tables."""

    def load_table(name: str) -> DataFrame:
        return (
            _unnest(spark, folder, name)
            if name in PARENT_TABLES
            else read_table(spark, folder, name)
        )

    return LazyTables(schemas.STAGING, load_table)


def read_nested_delivery_columns(
    spark: SparkSession, folder: str
) -> dict[str, list[str]]:
    """Return the columns present in a nested delivery's files. A declared schema would read missing ones as null."""
    file_schemas = {
        name: spark.read.parquet(table_path(folder, name)).schema
        for name in schemas.STAGING.keys() - PARENT_TABLES
    }
    columns = {name: schema.names for name, schema in file_schemas.items()}
    for name, parent in PARENT_TABLES.items():
        if name in columns[parent]:
            columns[name] = (
                columns[parent] + file_schemas[parent][name].dataType.elementType.names
            )
    return columns


def _unnest(spark: SparkSession, folder: str, name: str) -> DataFrame:
    parent = PARENT_TABLES[name]
    key_schema = StructType(
        [
            field
            for field in schemas.STAGING[name]
            if field.name in schemas.STAGING[parent].names
        ]
    )
    element_schema = StructType(
        [field for field in schemas.STAGING[name] if field.name not in key_schema.names]
    )
    schema = StructType([*key_schema, StructField(name, ArrayType(element_schema))])
    parent_df = spark.read.schema(schema).parquet(table_path(folder, parent))
    if name == "rec_stopping_points":
        # Deduplicate stops: stop area coordinates are the mean of these points, so duplicates would bias them.
        parent_df = parent_df.distinct()
    return parent_df.selectExpr(*key_schema.names, f"inline({name})")
