"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from taktline.queries import analysis, conversion, feed, staging, warehouse
from tests.comparison import get_physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize(
    "query",
    [
        staging.normalize_clock_times,
        conversion.locate_pattern_points,
        conversion.build_service_days,
        conversion.build_journeys,
        warehouse.line_links,
        feed.full_trips,
        feed.assign_block_ids,
        analysis.line_daily_service,
        analysis.peak_vehicles,
        analysis.approx_run_time_quantiles,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_forced_broadcasts_and_single_partitions(
    spark, small, query
):
    assert not re.findall(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast|SinglePartition",
        get_physical_plan(query(spark, small)),
    )


def test_stop_times_are_not_shuffled_after_final_join(spark, small):
    plan_after_final_join = get_physical_plan(feed.gtfs_stop_times(spark, small)).split(
        "SortMergeJoin"
    )[0]
    assert "Exchange" not in plan_after_final_join


@pytest.mark.parametrize("query", [feed.gtfs_stop_times, feed.full_stop_times])
def test_stop_times_join_scans_journeys_once_and_limits_shuffles(spark, small, query):
    plan = get_physical_plan(query(spark, small))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= 8
    assert len(re.findall(r"Location: .*/journey\.parquet", plan)) == 1


def test_stop_times_use_column_pruning_and_predicate_pushdown(spark, small):
    plan = get_physical_plan(feed.gtfs_stop_times(spark, small))
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert not re.findall(
        "transfers|notices|privatecode|loaded_at|operator_name", read_schemas
    )
    assert "isvirtual" in " ".join(re.findall("PushedFilters: .*", plan))
