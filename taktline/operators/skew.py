"""Joins and running totals that preserve parallelism on skewed data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr
from pyspark.sql.types import IntegralType

from taktline.operators.relational import aggregate, distinct, cumulative_over_clause
from taktline.sources.scratch import materialize

HOT_KEY_THRESHOLD_CONF = "spark.taktline.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 50_000
MAX_BROADCAST_KEYS = 10_000
MAX_BROADCAST_DETAILS = 200_000
SHARDS_PER_TASK = 40


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one or a few rows per key.

    Adaptive query execution (AQE) broadcasts a small lookup table and otherwise splits skewed partitions,
    but it can only split them if both join inputs are shuffles. A lookup table that was just grouped by
    the same keys is not reshuffled, which would leave the hot key in one task. To force a shuffle, the join
    uses an equivalent derived key: the bitwise complement of an integer key, or else the keys plus their
    hash. The derived column is named after the keys to make the join identifiable in query plans.
    """
    integer_key = next(
        (key for key in keys if isinstance(lookup.schema[key].dataType, IntegralType)),
        None,
    )
    derived_key = f"_by_{'_'.join(keys)}"
    derived_key_expr = (
        f"~{integer_key} AS {derived_key}"
        if integer_key
        else f"hash({', '.join(keys)}) AS {derived_key}"
    )
    keyed_lookup = lookup.selectExpr(
        f"* EXCEPT ({integer_key})" if integer_key else "*", derived_key_expr
    )
    join_keys = [key for key in (*keys, derived_key) if key != integer_key]
    return (
        df.selectExpr("*", derived_key_expr)
        .join(keyed_lookup, join_keys, how)
        .drop(derived_key)
    )


def lookup_by_distinct_keys(
    df: DataFrame, keys: Sequence[str], lookup_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run multiple lookups on the distinct key combinations, so that wide rows are shuffled only once.

    The output of ``lookup_fn`` replaces the key columns. It must pass other columns through, and may filter out
    key combinations, which drops the matching rows. Keys may be null. Requires an extra scan of the key columns.
    """
    keys_sql = ", ".join(keys)
    # Put the hash first, because sorting by an integer is much faster than sorting by a struct.
    join_key_exprs = (
        f"hash({keys_sql}) AS _combination_hash",
        f"struct({keys_sql}) AS _combination",
    )
    lookup = lookup_fn(distinct(df, *keys).selectExpr("*", *join_key_exprs))
    join_keys = ["_combination_hash", "_combination"]
    return (
        df.selectExpr(f"* EXCEPT ({keys_sql})", *join_key_exprs)
        .join(lookup.hint("merge"), join_keys)
        .drop(*join_keys)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large stored table to the rows whose key is in ``keys_df``.

    A min/max filter is applied first, so the scan can skip row groups outside the key range.
    """
    bounds = keys_df.selectExpr(
        *(
            f"array(min({column}), max({column})) AS {column}"
            for column in keys_df.columns
        )
    ).first()
    for column, (lower_bound, upper_bound) in bounds.asDict().items():
        df = df.filter((col(column) >= lower_bound) & (col(column) <= upper_bound))
    return lookup_join(df, keys_df, keys_df.columns, "left_semi")


def salted_join(
    df: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    row_count: str | None = None,
    detail_size: str = "1",
) -> DataFrame:
    """Inner-join each row to many detail rows, or to an array of ``detail_size`` details, salting by ``spread_by``.

    AQE measures join input rather than output, so it misses skew caused by fan-out and coalesces partitions
    that are about to grow. The output size is therefore computed first and determines the partition count.
    Up to ``MAX_BROADCAST_DETAILS`` details are broadcast, unless broadcast joins are disabled in the session.
    Otherwise, each key whose output exceeds the shard size is split into shards, and its details are
    replicated to each one. The shard size is at least the total output divided by ``MAX_BROADCAST_KEYS``,
    so the set of hot keys is always small enough to broadcast.

    If ``details`` has a column with the per-key row count of ``df``, pass it as ``row_count`` to avoid an extra scan.
    """
    spark = df.sparkSession
    if row_count:
        details = materialize(details.selectExpr("*", f"{row_count} AS _rows"))
    else:
        details = materialize(
            lookup_join(details, aggregate(df, keys, "count(*) AS _rows"), keys)
        )
    output_size_expr = f"sum(double(_rows) * {detail_size})"
    output_size, detail_count = (
        value or 0
        for value in details.selectExpr(output_size_expr, f"sum({detail_size})").first()
    )
    num_partitions = max(
        math.ceil(output_size / (SHARDS_PER_TASK * get_hot_key_threshold(spark))),
        spark.sparkContext.defaultParallelism,
    )
    if (
        detail_count <= MAX_BROADCAST_DETAILS
        and spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    ):
        repartitioned = df.repartition(
            num_partitions, *keys, expr(f"hash({spread_by})")
        )
        return repartitioned.join(broadcast(details.drop("_rows")), list(keys))

    rows_per_shard = max(get_hot_key_threshold(spark), output_size / MAX_BROADCAST_KEYS)
    shard_counts = aggregate(
        details,
        keys,
        f"CAST(least(ceil({output_size_expr} / {rows_per_shard}D), max(_rows)) AS INT) AS _shards",
    )
    hot_keys = broadcast(shard_counts.filter("_shards > 1"))
    salted = df.join(hot_keys, list(keys), "left").selectExpr(
        "* EXCEPT (_shards)", f"pmod(hash({spread_by}), coalesce(_shards, 1)) AS _shard"
    )
    replicated_details = details.join(hot_keys, list(keys), "left").selectExpr(
        "* EXCEPT (_rows, _shards)",
        "explode(sequence(0, coalesce(_shards, 1) - 1)) AS _shard",
    )
    salted_keys = [*keys, "_shard"]
    left, right = (
        side.repartition(num_partitions, *salted_keys)
        for side in (salted, replicated_details)
    )
    return left.join(right, salted_keys).drop("_shard")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_column: str,
    has_ties: bool = False,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, sorted ascending by ``order_by`` with nulls last.

    A value of ``1`` produces row numbers. Non-skewed keys use a plain window. Hot keys, or the whole table if
    ``keys`` is empty, are range-partitioned first. Detecting hot keys requires an extra scan of the key columns.
    Set ``has_ties`` if a large number of rows within a key may share the same ``order_by`` values.
    """
    if not keys:
        with_constant_key = df.selectExpr("*", "0 AS _whole")
        return _running_total_in_ranges(
            with_constant_key, ["_whole"], order_by, value, output_column
        ).drop("_whole")

    def add_window_sum(subset: DataFrame) -> DataFrame:
        return subset.selectExpr(
            "*",
            f"sum({value}) {cumulative_over_clause(keys, _ascending_nulls_last(order_by))} AS {output_column}",
        )

    threshold = get_hot_key_threshold(df.sparkSession)
    hot_keys = (
        aggregate(df, keys, "count(*) AS _rows")
        .filter(f"_rows > {threshold}")
        .drop("_rows")
    )
    if hot_keys.isEmpty():
        return add_window_sum(df)
    hot_keys = materialize(hot_keys)
    if hot_keys.count() <= MAX_BROADCAST_KEYS:
        hot_keys = broadcast(hot_keys)
    hot_rows = lookup_join(df, hot_keys, keys, "left_semi")
    sort_columns = list(order_by)
    if has_ties:
        # Range partitioning cannot split tied rows, so add a tiebreaker and materialize it to keep it stable.
        hot_rows = materialize(
            hot_rows.selectExpr("*", "monotonically_increasing_id() AS _tie")
        )
        sort_columns.append("_tie")
    hot_totals = _running_total_in_ranges(
        hot_rows, keys, sort_columns, value, output_column
    ).drop("_tie")
    return add_window_sum(lookup_join(df, hot_keys, keys, "left_anti")).unionByName(
        hot_totals
    )


def _running_total_in_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_column: str,
) -> DataFrame:
    """Compute running totals in similarly sized range partitions, then add the key's total from earlier partitions."""
    partitioned = df.repartitionByRange(*map(asc_nulls_last, [*keys, *order_by]))
    partitioned = materialize(
        partitioned.selectExpr("*", "spark_partition_id() AS _range")
    )
    range_keys = [*keys, "_range"]
    partition_offsets = aggregate(
        partitioned, range_keys, f"sum({value}) AS _total"
    ).selectExpr(
        *range_keys,
        f"sum(_total) {cumulative_over_clause(keys, '_range')} - _total AS _before",
    )
    return partitioned.join(partition_offsets, range_keys).selectExpr(
        "* EXCEPT (_range, _before)",
        f"_before + sum({value}) {cumulative_over_clause(range_keys, _ascending_nulls_last(order_by))} AS {output_column}",
    )


def _ascending_nulls_last(order_by: Sequence[str]) -> str:
    return ", ".join(f"{column} NULLS LAST" for column in order_by)
