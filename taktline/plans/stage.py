"""Staging: parse delivered files into tables and quarantine records that fail schema validation.

A release contains a typed table for each of the 13 known files. Every other file type, regardless of name
or header, gets its own partition in ``other_records``, read with ``get_untyped_table``. The release also
contains ``quarantine`` and, if ``profile`` is enabled, ``column_profile``, which requires a shuffle of all
distinct values. Every record keeps its source delivery, file and line number for lineage.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from taktline import schemas
from taktline.errors import MissingInputError
from taktline.functions.literals import is_in
from taktline.operators.relational import distinct, literal_table, union_all
from taktline.sources import din
from taktline.sources.scratch import materialize, scratch_scope
from taktline.sources.store import Draft, Partitioning, Release, TableStore
from taktline.tables import LazyTables, Tables, map_concurrently

KNOWN_FILES = tuple(name + din.SUFFIX for name in schemas.STAGING)
QUARANTINE_TABLE = "quarantine"
OTHER_RECORDS_TABLE = "other_records"
COLUMN_PROFILE_TABLE = "column_profile"


def stage_files(files: DataFrame, store: TableStore, profile: bool = True) -> Release:
    """Stage a DataFrame of received files, overwriting all previously staged data for their deliveries."""
    with store.draft() as draft, scratch_scope():
        write_staged(
            draft,
            parse_blocks(din.split_files_into_blocks(files), profile),
            distinct(files, "delivery_id"),
        )
        return draft.publish()


def stage_folders(root: str, store: TableStore, profile: bool = True) -> Release:
    """Stage a delivery folder, or a parent folder of deliveries, in the same way as ``stage_files``."""
    with store.draft() as draft, scratch_scope():
        blocks = din.read_blocks_from_folders(store.spark, root)
        write_staged(
            draft, parse_blocks(blocks, profile), distinct(blocks, "delivery_id")
        )
        return draft.publish()


def get_untyped_table(staged: Release, name: str) -> DataFrame:
    """Return the records of one unknown file type. ``fields`` has a string for each column in any of its headers."""
    records = staged.rows_with(
        OTHER_RECORDS_TABLE, literal_table(staged.store.spark, ["table_name"], [[name]])
    )
    columns = sorted(
        column for (column,) in distinct(records, "explode(map_keys(fields))").collect()
    )
    fields = struct(*(col("fields")[column].alias(column) for column in columns))
    return records.select(*din.FILE_KEY, "file_line", fields.alias("fields"))


def filter_deliveries(staged: Tables, delivery_ids: Sequence[int]) -> Tables:
    """Filter the 13 typed tables to the given deliveries.

    Raises ``MissingInputError`` if a delivery has no trips, so a mistyped id cannot clear existing data.
    """
    filtered = LazyTables(
        schemas.STAGING,
        lambda name: staged[name].filter(is_in("delivery_id", delivery_ids)),
    )
    found_ids = {
        row.delivery_id
        for row in distinct(filtered["rec_trip"], "delivery_id").collect()
    }
    if missing_ids := sorted(set(delivery_ids) - found_ids):
        raise MissingInputError(f"no trips are staged for the deliveries {missing_ids}")
    return filtered


def parse_blocks(blocks: DataFrame, profile: bool) -> Tables:
    """Parse blocks into staging tables. Blocks are partitioned by table first, so each table scans only its own."""
    kind_expr = (
        f"if({is_in('file_name', KNOWN_FILES)}, {din.TABLE_NAME_EXPR}, 'other') AS kind"
    )
    partitioned = materialize(blocks.selectExpr("*", kind_expr), "kind")

    def parse_table(name: str) -> DataFrame:
        return materialize(
            din.parse_typed_records(
                partitioned.filter(f"kind = '{name}'"), schemas.STAGING[name]
            )
        )

    typed = LazyTables(schemas.STAGING, parse_table)
    builders = {
        OTHER_RECORDS_TABLE: lambda: din.parse_untyped_records(
            partitioned.filter("kind = 'other'")
        ),
        QUARANTINE_TABLE: lambda: get_quarantined_records(typed.values()),
    }
    if profile:
        builders[COLUMN_PROFILE_TABLE] = lambda: din.profile_columns(partitioned)
    return LazyTables(
        [*typed, *builders],
        lambda name: accepted(typed[name]) if name in typed else builders[name](),
    )


def write_staged(
    draft: Draft,
    tables: Tables,
    keys: DataFrame,
    partitioning: Partitioning | None = None,
) -> None:
    """Delete all staged rows matching ``keys``, then append the rows from ``tables``."""

    def write_table(name: str) -> None:
        draft.remove_keys(name, keys)
        if name in tables:
            by_table_name = Partitioning.by_value("table_name")
            draft.declare(
                name,
                tables[name].schema,
                by_table_name if name == OTHER_RECORDS_TABLE else partitioning,
            )
            draft.append(name, tables[name])

    map_concurrently(draft.store.spark, {*tables, COLUMN_PROFILE_TABLE}, write_table)


def accepted(typed_records: DataFrame) -> DataFrame:
    """Return the typed records that passed schema validation."""
    return typed_records.filter("bad_column IS NULL").drop("bad_column", "raw_line")


def get_quarantined_records(typed_tables: Iterable[DataFrame]) -> DataFrame:
    """Return the records that failed schema validation, with their raw input lines."""
    columns = (*din.FILE_KEY, "file_line", "bad_column", "raw_line")
    return union_all(
        records.filter("bad_column IS NOT NULL").selectExpr(*columns)
        for records in typed_tables
    )
