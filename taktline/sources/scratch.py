"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results are written as Parquet rather than cached: they survive executor loss, the lineage is
truncated, and downstream joins are planned from actual sizes. A scratch table is retained until its
``scratch_scope`` exits. Outside a scope, it is retained until the application ends, since a lazily
evaluated DataFrame may still read it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from taktline.errors import MissingInputError
from taktline.sources.filesystem import SharedPath

_scoped_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, SharedPath] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise MissingInputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="taktline-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/taktline-{context.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it, avoiding recomputation."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    path = SharedPath(spark, scratch_dir)
    try:
        rows.write.parquet(scratch_dir, partitionBy=list(partition_by) or None)
    finally:
        _register_for_cleanup(path)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir)
    _materialized_paths[materialized_df] = path
    return materialized_df


def discard(df: DataFrame) -> None:
    """Delete the scratch table backing ``df``. The DataFrame must not be read afterwards."""
    _materialized_paths.pop(df).remove_tree()


def advance_state(current_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's state, then delete the current state's scratch table."""
    materialized_df = materialize(next_df)
    discard(current_df)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[list[SharedPath]]:
    """Track the scratch tables created inside the block and delete them on exit."""
    scratch_paths: list[SharedPath] = []
    token = _scoped_paths.set(scratch_paths)
    try:
        yield scratch_paths
    finally:
        _scoped_paths.reset(token)
        for path in scratch_paths:
            path.remove_tree()


def keeps_only_result[**Arguments](
    compute: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch tables."""

    @wraps(compute)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope() as scratch_paths:
            result_df = compute(*args, **kwargs)
            if _materialized_paths.get(result_df) not in scratch_paths:
                result_df = materialize(result_df)
            scratch_paths.remove(_materialized_paths[result_df])
        _register_for_cleanup(_materialized_paths[result_df])
        return result_df

    return wrapper


def _register_for_cleanup(path: SharedPath) -> None:
    scratch_paths = _scoped_paths.get()
    if scratch_paths is None:
        path.remove_at_exit()
    else:
        scratch_paths.append(path)
