"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, inline, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from taktline.llm.memory import limit_arrow_batch_size, release_memory
from taktline.llm.words import iter_text_slices
from taktline.sources.scratch import materialize

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 1024**2


def make_text_udf(
    batch_fn: Callable[..., Sequence], schema: str
) -> Callable[..., Column]:
    """Wrap a function over a batch of texts in an Arrow UDF that returns a struct.

    ``batch_fn`` receives a size-limited batch of whole texts as bytes (empty for nulls) and the matching slice of each
    additional column. It returns one array per schema field. No other columns leave the JVM.
    """
    limit_arrow_batch_size(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batch(texts: pa.Array, *extra_columns: pa.Array) -> pa.Array:
        chunks = []
        for rows, values in iter_text_slices(texts):
            columns = batch_fn(
                values, *(extra_column[rows] for extra_column in extra_columns)
            )
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        release_memory()
        return pa.concat_arrays(chunks)

    return arrow_udf(process_batch, return_type)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any with the same name. The struct is evaluated once per row."""
    fields = inline(array(struct))
    field_names = {name.lower() for name in rows.select(fields).columns}
    return rows.select(
        *(quoted_col(name) for name in rows.columns if name.lower() not in field_names),
        fields,
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize a table and add a broadcast hint if it fits ``BROADCAST_ROWS`` and, as JSON, ``BROADCAST_BYTES``.

    The row count alone does not bound the size, since hostnames and source names can be arbitrarily long.
    """
    table = materialize(table)
    if table.count() > BROADCAST_ROWS:
        return table
    size_bytes = table.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return broadcast(table) if size_bytes <= BROADCAST_BYTES else table


def text_hash() -> Column:
    """Hash ``text``. Combined with ``doc_id``, this distinguishes documents even when ids are null or duplicated."""
    return xxhash64("text").alias("text_hash")


def filter_documents_by_keys(
    docs: DataFrame, doc_keys: DataFrame, how: str
) -> DataFrame:
    """Semi-join or anti-join documents to ``doc_keys`` on ``doc_id`` and ``text_hash``, using null-safe equality."""
    join_key = unique_column_name(docs, "listed")
    distinct_keys = broadcast_if_small(
        doc_keys.select(F.struct("doc_id", "text_hash").alias(join_key)).distinct()
    )
    return docs.join(
        distinct_keys, F.struct("doc_id", text_hash()) == col(join_key), how
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by hash and return their documents with a 0/1 ``label``.

    Null ids and null labels are ignored. If an id has several labels, the highest is used.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("boolean")).cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return docs.join(broadcast(sampled_labels), "doc_id")


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def as_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), width)
    )
