"""Apply micro-batches to a table store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from taktline.operators.relational import empty_table
from taktline.sources.scratch import scratch_scope
from taktline.sources.store import Draft, Release, TableStore

BatchUpdate = Callable[[DataFrame, Draft], None]


def start_stream(
    stream: DataFrame,
    store: TableStore,
    update: BatchUpdate,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply ``update`` to each micro-batch, triggered at ``interval`` (e.g. '1 minute') or else with ``availableNow``.

    The checkpoint is kept in the store, so each store supports only one stream. If Spark replays a batch after
    a restart, the batch ID in the latest release shows whether it was already published.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            lambda batch_df, batch_id: apply_batch(batch_df, batch_id, store, update)
        )
        .option("checkpointLocation", f"{store.root}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def process_available(
    stream: DataFrame, store: TableStore, update: BatchUpdate
) -> Release:
    """Process all available input, then stop. The tables are created even if there is no input."""
    start_stream(stream, store, update).awaitTermination()
    if not store.latest().number:
        apply_batch(empty_table(store.spark, stream.schema), -1, store, update)
    return store.latest()


def apply_batch(
    batch_df: DataFrame, batch_id: int, store: TableStore, update: BatchUpdate
) -> None:
    """Apply and publish a micro-batch idempotently, skipping it if it was already published."""
    with store.draft() as draft, scratch_scope():
        if "batch" not in draft.marks or draft.marks["batch"] < batch_id:
            update(batch_df, draft)
            draft.publish(batch=batch_id)
