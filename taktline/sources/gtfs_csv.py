"""Read and write the GTFS CSV dialect: UTF-8, commas, a header, doubled quotes, and null as an empty field."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Quoted fields may contain line breaks, so files are not splittable. This limit keeps read tasks short.
ROWS_PER_FILE = 2_000_000
# Timetable data is so repetitive that even the fastest level compresses it well.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a table as a folder of CSV files, each with a header. Compressed files end in ``.csv.gz``."""
    columns = [
        (
            f"{_plain_decimal_expr(field.name)} AS {field.name}"
            if isinstance(field.dataType, DoubleType)
            else field.name
        )
        for field in df.schema
    ]
    options = _CSV_OPTIONS | _GZIP_OPTIONS if compressed else _CSV_OPTIONS
    df.selectExpr(*columns).write.options(
        **options, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read a table written by ``write_csv``, compressed or not. A malformed row fails the job."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(list(paths))
    )


def _plain_decimal_expr(column: str) -> str:
    string_expr = f"CAST({column} AS STRING)"
    return f"if(contains({string_expr}, 'E'), format_number({column}, '0.0{'#' * 30}'), {string_expr})"
