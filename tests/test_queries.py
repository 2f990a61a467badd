"""Check that each query with DuckDB reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from taktline.queries import (
    analysis,
    analysis_sql,
    conversion,
    conversion_sql,
    feed,
    feed_sql,
    loading,
    loading_sql,
    network,
    network_sql,
    staging,
    staging_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.comparison import assert_same_rows, run_sql

SQL_MODULES = {
    staging: staging_sql,
    conversion: conversion_sql,
    loading: loading_sql,
    warehouse: warehouse_sql,
    feed: feed_sql,
    analysis: analysis_sql,
    network: network_sql,
    streams: streams_sql,
}
QUERY_CASES = [
    pytest.param(getattr(query_module, name.lower()), statement, id=name.lower())
    for query_module, sql_module in SQL_MODULES.items()
    for name, statement in vars(sql_module).items()
    if name.isupper() and callable(getattr(query_module, name.lower(), None))
]
# Surrogate key values are arbitrary, so each key is only checked for a one-to-one mapping to its paired column.
SURROGATE_KEY_COLUMNS = {
    "profile_hash": "first_key",
    "group_id": "first_journey",
    "feed_trip_id": "operator_id",
}


@pytest.fixture(scope="module")
def results(request, spark, small):
    """Run the selected queries concurrently, since query planning dominates runtime on small tables."""
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    ]
    queries = [item.callspec.params["query"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        query: pool.submit(lambda query_fn: query_fn(spark, small).toArrow(), query)
        for query in queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), QUERY_CASES)
def test_query_matches_its_statement(results, small, query, statement):
    result = results[query].result()
    for column in SURROGATE_KEY_COLUMNS.keys() & result.column_names:
        surrogate_keys = result[column].to_pylist()
        natural_keys = result[SURROGATE_KEY_COLUMNS[column]].to_pylist()
        assert (
            len(set(surrogate_keys))
            == len(set(natural_keys))
            == len(set(zip(surrogate_keys, natural_keys)))
        )
        result = result.drop_columns(column)
    assert_same_rows(result, run_sql(small, statement))


def test_approx_station_trips_within_tolerance(spark, medium):
    estimates_by_station = {
        row.station: row
        for row in analysis.approx_station_trips(spark, medium).collect()
    }
    exact_rows = run_sql(medium, analysis_sql.STATION_TRIPS).to_pylist()
    assert estimates_by_station.keys() == {row["station"] for row in exact_rows}
    for row in exact_rows:
        estimate = estimates_by_station[row["station"]]
        assert estimate.calls == row["calls"]
        assert estimate.distinct_trips == pytest.approx(
            row["distinct_trips"], rel=0.04, abs=1
        )
