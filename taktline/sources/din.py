"""Parse delivered ``.din`` files: ISO-8859-1 text with a header and unquoted, space-padded, ``;``-delimited fields.

Every file has its own column order, so Spark's CSV reader, which applies one header to all files,
cannot read many deliveries at once. Files are instead split into *blocks* of lines that carry their
file's header. Blocks are distributed across the cluster, so a large file is parsed in parallel.

A block has ``delivery_id``, ``file_name``, ``header`` (lower-cased names), ``header_line``,
``first_line`` and ``lines``. Line numbers are 1-based and include blank lines.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

from taktline.errors import MissingInputError
from taktline.functions.literals import first_matching_label, literal
from taktline.functions.text import lower_latin
from taktline.operators.relational import (
    aggregate,
    prevent_filter_pushdown,
    cumulative_over_clause,
)
from taktline.sources.filesystem import SharedPath
from taktline.sources.scratch import materialize

FILE_KEY = ("delivery_id", "file_name")
SUFFIX = ".din"
# Small enough that a reader's batch of a few thousand blocks fits in memory.
LINES_PER_BLOCK = 500
CELLS_PER_TASK = 2_000_000
TABLE_NAME_EXPR = "substring_index(file_name, '.', 1)"


def get_latest_files(files: DataFrame) -> DataFrame:
    """Deduplicate resent files, keeping the most recently received copy.

    The latest file IDs are selected without reading file contents. They are materialized first, so that
    Spark knows their size and can broadcast them when small instead of shuffling the contents.
    """
    latest_ids = aggregate(
        files, FILE_KEY, "max_by(file_id, struct(received_at, file_id)) AS file_id"
    )
    return files.join(materialize(latest_ids.select("file_id")), "file_id", "left_semi")


def split_files_into_blocks(files: DataFrame) -> DataFrame:
    """Split the latest copy of each received ``.din`` file into blocks.

    Each file is stored as a single value, so the task that reads it only chunks it; lines are split after the shuffle.
    """
    decoded_files = get_latest_files(
        files.filter(f"endswith(file_name, '{SUFFIX}')")
    ).selectExpr(*FILE_KEY, r"decode(file_bytes, 'ISO-8859-1') || '\n' AS text")
    leading_lines_expr = r"split(regexp_extract(text, r'\A((?: *\r?\n)*+[^\n]*?)\r?\n', 1), r'\n') AS opening"
    chunks_expr = (
        rf"regexp_extract_all(text, r'(?:[^\n]*+\n){{1,{LINES_PER_BLOCK}}}+', 0)"
    )
    return (
        decoded_files.selectExpr("*", leading_lines_expr)
        .selectExpr(
            *FILE_KEY,
            "text",
            "size(opening) AS header_line",
            "element_at(opening, -1) AS names",
        )
        .selectExpr("* EXCEPT (text)", f"posexplode({chunks_expr}) AS (number, piece)")
        .repartition(*FILE_KEY, "number")
        .selectExpr(
            *FILE_KEY,
            f"{_column_names_expr('names')} AS header",
            "CAST(header_line AS BIGINT) AS header_line",
            f"number * {LINES_PER_BLOCK}L + 1 AS first_line",
            r"split(piece, r'\r?\n') AS lines",
        )
    )


def read_blocks_from_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read ``.din`` files of any size as blocks, from ``root`` or, if it has none, from its subfolders.

    Each folder is one delivery. A numeric folder name is used as the ``delivery_id``; any other name is hashed.
    """
    child_names = SharedPath(spark, root).child_names()
    if not child_names:
        raise MissingInputError(f"there are no deliveries in {root}")
    folders = (
        [root]
        if any(name.endswith(SUFFIX) for name in child_names)
        else [f"{root}/{name}" for name in child_names]
    )
    text_df = spark.read.text(folders, lineSep="\n", pathGlobFilter=f"*{SUFFIX}")
    lines = text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS serial",
        r"regexp_replace(decode(CAST(value AS BINARY), 'ISO-8859-1'), r'\r\z', '') AS line",
    )
    block_key = ["path", "split_start", "batch"]
    batched_lines = lines.selectExpr("*", f"serial DIV {LINES_PER_BLOCK} AS batch")
    blocks = materialize(
        aggregate(
            batched_lines,
            block_key,
            "sort_array(collect_list(struct(serial, line))).line AS lines",
        )
    )

    # The per-file window runs over one small metadata row per block, so it does not shuffle the lines.
    file_window = cumulative_over_clause(["path"], "split_start, batch")
    first_non_blank_expr = (
        "CAST(array_position(transform(lines, line -> trim(line) != ''), true) AS INT)"
    )
    block_metadata = (
        blocks.selectExpr("*", f"nullif({first_non_blank_expr}, 0) AS filled")
        .selectExpr(
            *block_key,
            "filled",
            "size(lines) AS length",
            "get(lines, filled - 1) AS opening",
        )
        .selectExpr("*", f"sum(length) {file_window} - length + 1 AS first_line")
        .selectExpr(
            *block_key,
            "first_line",
            f"first(opening, true) {file_window} AS opening",
            f"first(first_line + filled - 1, true) {file_window} AS header_line",
        )
    )
    folder_expr, file_name_expr = (
        f"url_decode(replace(element_at(split(path, '/'), {n}), '+', '%2B'))"
        for n in (-2, -1)
    )
    return blocks.join(block_metadata, block_key).selectExpr(
        f"coalesce(try_cast({folder_expr} AS BIGINT), shiftrightunsigned(xxhash64({folder_expr}), 1)) AS delivery_id",
        f"{file_name_expr} AS file_name",
        f"{_column_names_expr('opening')} AS header",
        "header_line",
        "first_line",
        "lines",
    )


def parse_text_records(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per record with ``file_line``, ``raw_line`` and the given columns as nullable strings."""
    indexes_expr = ", ".join(
        f"CAST(array_position(header, {literal(name)}) AS INT) - 1" for name in columns
    )
    records = _split_non_blank_lines(blocks, f"array({indexes_expr}) AS places").filter(
        "is_record"
    )
    field_exprs = (
        f"{_field_expr(f'places[{index}]')} AS `{name}`"
        for index, name in enumerate(columns)
    )
    return records.selectExpr(*FILE_KEY, "file_line", "raw_line", *field_exprs)


def parse_typed_records(blocks: DataFrame, schema: StructType) -> DataFrame:
    """Parse records and cast them to ``schema``. Values that fail to cast become null.

    ``bad_column`` names the first column that fails to cast, or is required but empty.
    """
    casts = ", ".join(f"{_cast_expr(field)} AS {field.name}" for field in schema)
    typed_df = parse_text_records(blocks, schema.names).selectExpr(
        "*", f"{prevent_filter_pushdown(f'struct({casts})')} AS typed"
    )
    error_conditions = {
        field.name: f"typed.{field.name} IS NULL"
        + (f" AND {field.name} IS NOT NULL" if field.nullable else "")
        for field in schema
    }
    return typed_df.selectExpr(
        *FILE_KEY,
        "file_line",
        "typed.*",
        f"{first_matching_label(error_conditions)} AS bad_column",
        "raw_line",
    )


def parse_untyped_records(blocks: DataFrame) -> DataFrame:
    """Parse records that have no declared schema into a ``fields`` map of column name to string value."""
    column_expr = "(name, int(array_position(header, name)) - 1 AS place)"
    columns_expr = (
        f"transform(array_distinct(array_remove(header, '')), name -> {column_expr})"
    )
    fields_expr = f"map_from_arrays(columns.name, transform(columns.place, place -> {_field_expr('place')}))"
    records = _split_non_blank_lines(blocks, f"{columns_expr} AS columns").filter(
        "is_record"
    )
    return records.selectExpr(
        *FILE_KEY,
        f"{TABLE_NAME_EXPR} AS table_name",
        "file_line",
        f"{fields_expr} AS fields",
    )


def profile_columns(blocks: DataFrame) -> DataFrame:
    """Compute row, non-empty and distinct counts and the maximum string value per file and header column.

    Values are deduplicated within each block, then aggregated across blocks. The partition count scales with
    the cell count, so that per-task aggregation state does not grow with the files. Counting cells costs an extra scan.
    """
    cell_count = (
        blocks.filter("header IS NOT NULL")
        .selectExpr("sum(bigint(size(lines)) * size(header))")
        .first()[0]
        or 0
    )
    num_partitions = max(
        math.ceil(cell_count / CELLS_PER_TASK),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    data_lines_expr = "filter(lines, (line, place) -> first_line + place > header_line AND trim(line) != '')"
    records_expr = prevent_filter_pushdown(
        f"transform({data_lines_expr}, line -> split(line, ';'))"
    )
    values_expr = f"array_compact(transform(records, fields -> {_field_expr('place')}))"
    columns_expr = f"inline(transform(header, (name, place) -> struct(name AS column_name, {values_expr} AS texts)))"
    value_key = [*FILE_KEY, "column_name", "text"]
    # Attach a block's counts to its first value only, or to a null row so that an empty column is still reported.
    count_exprs = (
        "if(turn > 0, 0, record_count) AS records",
        "if(turn > 0, 0, filled) AS filled",
    )
    block_values = (
        blocks.selectExpr(*FILE_KEY, "header", f"{records_expr} AS records")
        .selectExpr("*", "size(records) AS record_count")
        .selectExpr(*FILE_KEY, "record_count", columns_expr)
        .filter("column_name != ''")
        .selectExpr("*", "size(texts) AS filled")
        .selectExpr(
            "* EXCEPT (texts)",
            "posexplode_outer(array_distinct(texts)) AS (turn, text)",
        )
        .selectExpr(*value_key, *count_exprs)
    )
    distinct_values = aggregate(
        block_values.repartition(num_partitions, *value_key),
        value_key,
        "sum(records) AS records",
        "sum(filled) AS filled",
    )
    return aggregate(
        distinct_values,
        [*FILE_KEY, f"{TABLE_NAME_EXPR} AS table_name", "column_name"],
        "sum(records) AS row_count",
        "sum(filled) AS filled_count",
        "count(text) AS distinct_count",
        "max(text) AS max_text",
    )


def _split_non_blank_lines(blocks: DataFrame, block_expr: str) -> DataFrame:
    """Explode blocks into non-blank lines split into ``fields``, adding ``block_expr`` evaluated once per block."""
    return (
        blocks.selectExpr(*FILE_KEY, "header_line", "first_line", "lines", block_expr)
        .selectExpr("* EXCEPT (lines)", "posexplode(lines) AS (line_offset, raw_line)")
        .filter("trim(raw_line) != ''")
        .selectExpr(
            "*",
            "first_line + line_offset AS file_line",
            "first_line + line_offset > header_line AS is_record",
            prevent_filter_pushdown("split(raw_line, ';')") + " AS fields",
        )
    )


def _column_names_expr(line: str) -> str:
    return f"transform(split({line}, ';'), name -> {lower_latin('trim(name)')})"


def _field_expr(place: str) -> str:
    return f"nullif(trim(get(fields, {place})), '')"


def _cast_expr(field: StructField) -> str:
    name = field.name
    if isinstance(field.dataType, StringType):
        return name
    if isinstance(field.dataType, DateType):
        pattern = r"r'\A([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})\z'"
        return f"if({name} RLIKE {pattern}, try_cast(regexp_replace({name}, {pattern}, '$1-$3-$4') AS DATE), NULL)"
    return rf"if({name} RLIKE r'\A[+-]?[0-9]+\z', try_cast({name} AS {field.dataType.simpleString()}), NULL)"
