"""State carried between micro-batches, hash-partitioned so that each batch processes only the affected partitions."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from taktline.sources.store import Draft, Partitioning


def read_state(draft: Draft, table_name: str, keys_df: DataFrame) -> list[DataFrame]:
    """Return the state rows for the given keys as a list of DataFrames to union, empty before the first batch."""
    return [draft.rows_with(table_name, keys_df)] if table_name in draft else []


def replace_state(
    draft: Draft, table_name: str, keys_df: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Replace the rows for the given keys with ``state_df``, hash-partitioned by key. Return the written rows."""
    draft.declare(
        table_name,
        state_df.schema,
        Partitioning.by_hash(state_df.sparkSession, *keys_df.columns),
    )
    return draft.replace_keys(table_name, keys_df, state_df)


def aggregate_utc_timestamp(df: DataFrame, agg_expr: str) -> datetime | None:
    """Evaluate a timestamp aggregate as a UTC datetime regardless of the local time zone, or None for empty input."""
    microseconds = df.selectExpr(f"unix_micros({agg_expr})").first()[0]
    return (
        None
        if microseconds is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=microseconds)
    )
