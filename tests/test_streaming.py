"""Streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from taktline.plans.warehouse import Warehouse
from taktline.queries import streams_sql
from taktline.sources.parquet import read_table, read_timetable, read_table_stream
from taktline.sources.store import TableStore
from taktline.streaming import deliveries, journeys, stops, trips
from taktline.streaming.runner import apply_batch, process_available
from tests.builders import make_dataframe, values
from tests.comparison import assert_same_rows, run_sql


def stream_shuffled_batches(
    spark, data_dir: str, table_name: str, store: TableStore, update_fn, input_dir: Path
):
    """Stream a table's rows in random order as three micro-batches, restarting after the first."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(2).sample(range(table.num_rows), table.num_rows)
    (input_dir / f"{table_name}.parquet").mkdir(parents=True)
    for batch_ids in ([0], [1, 2]):
        for batch_id in batch_ids:
            pq.write_table(
                table.take(shuffled_indices[batch_id::3]),
                input_dir / f"{table_name}.parquet" / f"{batch_id}.parquet",
            )
        release = process_available(
            read_table_stream(spark, str(input_dir), table_name, files_per_batch=1),
            store,
            update_fn,
        )
    assert release.marks["batch"] == 2
    return release


@pytest.fixture
def shuffled(spark, medium, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    return lambda table_name, update_fn: stream_shuffled_batches(
        spark, medium, table_name, store, update_fn, tmp_path / "inbox"
    )


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert_same_rows(df.select(*expected.column_names), expected)


def test_delivery_status(shuffled, medium):
    release = shuffled("delivery_files", deliveries.track_deliveries)
    assert_matches_sql(
        release[deliveries.DELIVERY_STATUS], medium, streams_sql.STREAM_DELIVERY_INTAKE
    )


def test_trip_ingestion(spark, shuffled, medium):
    release = shuffled(
        "rec_trip",
        partial(
            trips.take_in_trips, lid_course=read_table(spark, medium, "lid_course")
        ),
    )
    assert_matches_sql(
        release[trips.INTAKE_COUNTS], medium, streams_sql.STREAM_TRIP_INTAKE
    )
    assert_matches_sql(
        release[trips.ACCEPTED].union(release[trips.QUARANTINED]),
        medium,
        "SELECT DISTINCT * FROM rec_trip",
    )


def test_stop_times(spark, shuffled, medium):
    release = shuffled(
        "journey",
        partial(journeys.refresh_stop_times, warehouse=read_timetable(spark, medium)),
    )
    assert_matches_sql(
        release[journeys.STOP_TIMES], medium, streams_sql.STREAM_STOP_TIMES
    )


def test_single_journey_batch_rewrites_small_fraction_of_stop_times(
    spark, medium, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    journeys_df = read_table(spark, medium, "journey")
    update_fn = partial(
        journeys.refresh_stop_times, warehouse=read_timetable(spark, medium)
    )
    apply_batch(journeys_df, 0, store, update_fn)
    original_df = store.latest()[journeys.STOP_TIMES]
    reloaded_df = journeys_df.filter(
        f"id = {original_df.first().journey_id}"
    ).selectExpr("id + 1000000000 AS id", "* EXCEPT (id)")
    apply_batch(reloaded_df, 1, store, update_fn)

    release = store.latest()
    assert release[journeys.STOP_TIMES].count() == original_df.count()
    assert (
        release.written_since(2)[journeys.STOP_TIMES].count() < original_df.count() / 20
    )
    scanned_files = release.rows_with(
        journeys.STOP_TIMES,
        make_dataframe(spark, operator_id=values(reloaded_df, "operator_id")),
    ).inputFiles()
    assert len({Path(file).parent.name for file in scanned_files}) == 1


def test_load_counts(spark, shuffled, medium):
    conditions_df = read_table(spark, medium, "availabilitycondition")
    release = shuffled(
        "journey", partial(journeys.count_loads, conditions=conditions_df)
    )
    assert_matches_sql(
        release[journeys.LOAD_COUNTS], medium, streams_sql.STREAM_LOAD_COUNTS
    )


def test_stop_history(shuffled, medium):
    release = shuffled("stopplace", stops.extend_stop_history)
    assert_matches_sql(
        release[stops.STOP_HISTORY], medium, streams_sql.STREAM_STOP_REVISIONS
    )


def test_delivery_is_loaded_when_complete_and_reloaded_when_newer_file_arrives(
    spark, small, tmp_path
):
    files_df = read_table(spark, small, "delivery_files")
    trip_files_df = files_df.filter("file_name = 'rec_trip.din'")
    warehouse = Warehouse(spark, str(tmp_path))

    def ingest_batch(batch_id, batch_df):
        apply_batch(
            batch_df, batch_id, warehouse, deliveries.import_complete_deliveries
        )
        return deliveries.get_import_progress(warehouse.latest())

    def make_truncated_files(days_earlier):
        """Return truncated copies of the trip files, backdated by `days_earlier` days."""
        return trip_files_df.selectExpr(
            f"-file_id * {days_earlier} AS file_id",
            "delivery_id",
            "file_name",
            f"received_at - INTERVAL {days_earlier} DAYS AS received_at",
            "substr(file_bytes, 1, 2000) AS file_bytes",
        )

    partial_load_counts = values(
        ingest_batch(
            0,
            files_df.filter("file_name != 'rec_trip.din'").union(
                make_truncated_files(100)
            ),
        ),
        "journeys",
    )
    full_load_df = ingest_batch(1, trip_files_df)
    assert 0 < sum(partial_load_counts) < sum(values(full_load_df, "journeys"))
    assert_matches_sql(full_load_df, small, streams_sql.STREAM_IMPORT_DELIVERIES)

    original_folders = warehouse.latest().folders("journey")
    assert_matches_sql(
        ingest_batch(2, make_truncated_files(50)),
        small,
        streams_sql.STREAM_IMPORT_DELIVERIES,
    )
    assert warehouse.latest().folders("journey") == original_folders


def test_replaying_published_batch_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        apply_batch(
            make_dataframe(spark, id=[batch_id]),
            batch_id,
            store,
            lambda batch_df, draft: draft.append("seen", batch_df),
        )
    assert values(store.latest()["seen"], "id") == [0, 1]


def test_batch_that_fails_before_publish_is_retried_on_restart(spark, small, tmp_path):
    store = TableStore(spark, str(tmp_path))
    stream_df = read_table_stream(spark, small, "journeypattern")

    def append_batch(batch_df, draft, should_fail=False):
        draft.append("seen", batch_df)
        if should_fail:
            raise InterruptedError

    with pytest.raises(StreamingQueryException):
        process_available(stream_df, store, partial(append_batch, should_fail=True))
    assert not store.latest()
    assert values(
        process_available(stream_df, store, append_batch)["seen"], "id"
    ) == values(read_table(spark, small, "journeypattern"), "id")
