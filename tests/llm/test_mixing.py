import math
from collections import Counter

import pytest

from taktline.llm import queries, queries_sql
from taktline.llm.mixing import (
    assign_copies,
    assign_cyclic_weights,
    mix_sources,
    plan_mixture,
)
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tests.llm.corpus import collect_by_id, with_conflicting_columns

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def corpus(spark, doc_counts_by_source):
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return spark.createDataFrame(
        [(doc_id, "two words", source) for doc_id, source in enumerate(sources)], SCHEMA
    )


def weights(spark, **weights_by_source):
    return spark.createDataFrame(
        list(weights_by_source.items()), "source STRING, weight INT"
    )


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs = corpus(spark, {None: 1, "b": 2, "Z": 1, "é": 1, "": 1})
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "": 5,
        "Z": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    docs = corpus(spark, {"a": 10, "b": 90, "c": 500, "d": 300, "unweighted": 100})
    plan = collect_by_id(
        plan_mixture(docs, weights(spark, a=5, b=2, c=1, d=3)), "source"
    )
    targets = {source: row.target for source, row in plan.items()}
    assert targets == pytest.approx(
        {"a": 60, "b": 540, "c": 350, "d": 1050, "unweighted": 0}
    )


def test_caps_rates_at_max_repeats_when_budget_exceeds_capacity(spark):
    plan = plan_mixture(
        corpus(spark, {"a": 3, "b": 4}),
        weights(spark, a=1, b=9),
        budget_share=10,
        max_repeats=2,
    )
    assert [row.rate for row in plan.collect()] == [2, 2]


def test_copy_counts_use_stochastic_rounding_of_sampling_rate(spark):
    docs = corpus(spark, {"a": 2000, "b": 3000})
    plan = plan_mixture(docs, weights(spark, a=9, b=1), seeds=[0])
    copy_counts = Counter(row.doc_id for row in mix_sources(docs, plan).collect())
    for doc_ids, rate in ((range(2000), 2.25), (range(2000, 5000), 1 / 6)):
        assert {copy_counts[doc_id] for doc_id in doc_ids} == {
            math.floor(rate),
            math.ceil(rate),
        }
        assert sum(copy_counts[doc_id] for doc_id in doc_ids) / len(
            doc_ids
        ) == pytest.approx(rate, abs=0.04)
    assert copy_counts == Counter(
        row.doc_id for row in mix_sources(docs.repartition(7), plan).collect()
    )
    assert copy_counts == Counter(
        {row.doc_id: row.copies for row in assign_copies(docs, plan).collect()}
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, "blank"),
        (2, " \t\x0b", "blank"),
        (None, "a\u00a0b c", None),
        (None, "a\u00a0b c", None),
    ]
    rows += [(3, "word " * 200_000, "long")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA),
        "size",
        "plan",
        "plan_key",
        "copy",
        "rate",
        "key",
    )
    plan = queries.build_mixture_plan(docs)
    assigned = assign_copies(docs, plan).select(
        "doc_id", "size", "source_size", "target", "copies", "plan"
    )
    assert collect_by_id(assigned) == {
        1: (1, 0, 0, 0, 0, "own"),
        2: (2, 0, 0, 0, 0, "own"),
        None: (None, 2, 4, 12, 3, "own"),
        3: (3, 200_000, 200_000, 199_992, 1, "own"),
    }
    mixed = mix_sources(docs, plan)
    assert mixed.columns == docs.columns and mixed.count() == 7


def test_empty_input_returns_empty_mixture(spark):
    docs = corpus(spark, {})
    assert mix_sources(docs, queries.build_mixture_plan(docs)).collect() == []


def test_query_meets_targets_within_tolerance_without_python_udfs(spark, medium):
    mixture = queries.source_mixture(spark, medium)
    assert_same_rows(
        mixture.select("doc_id", "size", "source_size"),
        run_sql(medium, queries_sql.SOURCE_SIZES),
    )
    for _, target, sampled_size in (
        mixture.groupBy("source", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.1)
    assert not any(
        operator in get_physical_plan(mixture)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
