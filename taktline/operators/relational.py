"""Helpers for common relational DataFrame operations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taktline.functions.literals import Value, literal


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute SQL aggregate expressions, such as ``count(*) AS trips``."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def distinct(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of the given columns or expressions."""
    return df.selectExpr(*columns).distinct()


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row for each key according to the SQL sort order ``order_by``.

    Spark applies this limit in every task before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS _place"
    return df.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")


def prevent_filter_pushdown(expression: str) -> str:
    """Wrap an expensive select expression in a generator so that a downstream filter does not re-evaluate it.

    The optimizer pushes a filter below a projection by inlining the projected expression, once
    per reference. It cannot do so with the output of a generator.
    """
    return f"explode(array({expression}))"


def over_clause(keys: Sequence[str], order_by: str) -> str:
    """Build the OVER clause for a window partitioned by ``keys`` and sorted by ``order_by``."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"


def cumulative_over_clause(keys: Sequence[str], order_by: str) -> str:
    """Build the OVER clause for a running aggregate, up to and including the current row."""
    return over_clause(keys, f"{order_by} ROWS UNBOUNDED PRECEDING")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_columns else 'NULL'} AS {field.dataType.simpleString()})"
            f" AS `{field.name}`"
            for field in schema
        )
    )


def with_defaults(df: DataFrame, **defaults: str) -> DataFrame:
    """Add any missing columns from ``defaults``, which maps column names to SQL expressions."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        "*",
        *(
            f"{expr} AS {name}"
            for name, expr in defaults.items()
            if name not in existing_columns
        ),
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    return conform_to_schema(spark.range(0).drop("id").limit(0), schema)


def literal_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[Value]]
) -> DataFrame:
    """Create a small DataFrame from literal values. Requires at least one row."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS settings({', '.join(columns)})")
