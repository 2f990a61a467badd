"""Skew handling changes how rows are partitioned but never changes the result."""

import random
from itertools import accumulate, groupby

import pytest

from taktline.operators.merge.ids import with_new_ids
from taktline.operators.relational import aggregate, first_per_key
from taktline.operators.skew import (
    HOT_KEY_THRESHOLD_CONF,
    salted_join,
    lookup_join,
    filter_by_keys,
    running_total,
)
from taktline.sources.scratch import materialize
from tests.builders import make_dataframe, collect_sorted, values
from tests.comparison import get_physical_plan


@pytest.fixture(autouse=True)
def small_limits(configure):
    configure(
        {
            HOT_KEY_THRESHOLD_CONF: "50",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.mark.parametrize("has_ties", [False, True])
def test_row_numbering_is_consistent_for_hot_and_regular_keys(spark, has_ties):
    rng = random.Random(1)
    keys = (
        ["hot"] * 400
        + ["warm"] * 60
        + [None] * 70
        + [f"cold {n % 30}" for n in range(100)]
    )
    times = [rng.choice([None, 5, 5, 5, rng.randrange(100)]) for _ in keys]
    df = make_dataframe(spark, key=keys, time=times)
    numbered_df = running_total(
        df.repartition(4), ["key"], ["time"], "1", "place", has_ties
    )
    assert collect_sorted(numbered_df, "key", "time") == collect_sorted(df)
    for _, group in groupby(
        collect_sorted(numbered_df, "key", "place", "time"), key=lambda row: row[0]
    ):
        _, row_numbers, ordered_times = zip(*group)
        assert row_numbers == tuple(range(1, len(row_numbers) + 1))
        assert list(ordered_times) == sorted(
            ordered_times, key=lambda time: (time is None, time)
        )


def test_global_running_total_avoids_single_partition(spark):
    names = sorted(
        f"{prefix}{number}"
        for prefix in ("a", "Z", "ä", "🚋", "￮")
        for number in range(60)
    )
    weights = [index % 7 for index in range(len(names))]
    totals_df = running_total(
        make_dataframe(spark, name=names[::-1], weight=weights[::-1]),
        [],
        ["name"],
        "weight",
        "total",
    )
    assert collect_sorted(totals_df, "name", "total") == list(
        zip(names, accumulate(weights))
    )
    assert "SinglePartition" not in get_physical_plan(totals_df)


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "salted"])
def either_join(request, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": request.param})


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, either_join):
    facts_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 2500 THEN 0 WHEN id < 2990 THEN id % 70 END AS key"
    )
    details_df = spark.range(180).selectExpr("id % 60 AS key", "id AS detail")
    joined_df = salted_join(facts_df, details_df, ["key"], spread_by="id")
    assert collect_sorted(joined_df) == collect_sorted(facts_df.join(details_df, "key"))
    rows_per_task = values(
        aggregate(
            joined_df.selectExpr("spark_partition_id() AS task"),
            ["task"],
            "count(*) AS n",
        ),
        "n",
    )
    assert max(rows_per_task) < sum(rows_per_task) / 4


def test_salted_join_scales_partitions_with_output_and_limits_skew(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr("taktline.operators.skew.MAX_BROADCAST_KEYS", 400)
    details_df = spark.range(60).selectExpr("id % 3 AS key", "id AS detail")
    for row_count, expected_tasks in ((3000, 30), (9000, 90)):
        joined_df = salted_join(
            spark.range(row_count).selectExpr("id", "id % 3 AS key"),
            details_df,
            ["key"],
            spread_by="id",
        )
        rows_per_task = values(
            aggregate(
                joined_df.selectExpr("spark_partition_id() AS task"),
                ["task"],
                "count(*) AS n",
            ),
            "n",
        )
        assert (
            sum(rows_per_task) == 20 * row_count
            and len(rows_per_task) > 0.9 * expected_tasks
            and max(rows_per_task) < 6000
        )


def test_lookup_join_on_aggregate_allows_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "id", "if(id % 100 = 0, id, 0) AS key"
    )
    joined_df = lookup_join(
        facts_df, aggregate(facts_df, ["key"], "max(id) AS newest"), ["key"]
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_filter_by_keys_pushes_down_key_range(spark):
    stored_df = materialize(spark.range(100).selectExpr("id", "id % 2 = 0 AS even"))
    keys_df = make_dataframe(spark, id=[40, 43, 44], even=[True, True, True])
    matched_df = filter_by_keys(stored_df, keys_df)
    assert values(matched_df, "id") == [40, 44]
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,44)" in get_physical_plan(
        matched_df
    )
    assert filter_by_keys(stored_df, keys_df.limit(0)).isEmpty()


def test_first_per_key_limits_before_the_shuffle(spark):
    latest_df = first_per_key(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], "id DESC"
    )
    assert "Partial" in get_physical_plan(latest_df)
    assert values(latest_df, "id") == [98, 99]


def test_new_ids_are_unique_and_do_not_depend_on_partitioning(spark):
    keys_df = spark.range(20_000).selectExpr(
        "concat('key ', id) AS key", "if(id < 10, id, NULL) AS known"
    )
    rows = collect_sorted(with_new_ids(keys_df, "key", 500, existing="known"))
    assert rows == collect_sorted(
        with_new_ids(keys_df.repartition(5), "key", 500, existing="known")
    )
    assert len({new_id for *_, new_id in rows}) == 20_000
    assert all(
        new_id > 500 if existing_id is None else new_id == existing_id
        for _, existing_id, new_id in rows
    )
