import numpy as np
import pytest

from taktline.llm import queries
from taktline.llm.quality import (
    CoTrainingConfig,
    drop_low_quality,
    fit_quality,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id BIGINT, text STRING, source STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def row(number: int) -> tuple:
    """Build a synthetic document row. Every third document is spam, all from the same source."""
    text = generate_text(number, 40 + number % 70)
    if number % 3:
        return number, text, f"press{number % 2}"
    return (
        number,
        text.upper().replace(" ", "!! ") if number % 2 else f"{text.split()[0]} " * 80,
        "farm",
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        *map(row, range(900)),
        *map(row, range(20)),
        *((None, text, None) for text in EDGE_CASE_TEXTS),
    ]
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(120)]
    labels_df = spark.createDataFrame(
        [*label_rows, *label_rows[:9], (None, 0), (500, None), (9999, 1)], LABELS_SCHEMA
    )
    return (
        with_conflicting_columns(
            spark.createDataFrame(rows, SCHEMA), "label", "content", "accepted"
        ),
        labels_df,
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_quality(*corpus, CoTrainingConfig(per_exchange=60))


def test_each_view_classifies_unseen_documents_correctly(spark, model):
    for scored in score_quality(
        spark.createDataFrame(map(row, range(2000, 2150)), SCHEMA), model
    ).collect():
        predictions = {
            scored.accepted,
            scored.content_score > 0.5,
            scored.metadata_score > 0.5,
        }
        assert predictions == {scored.doc_id % 3 > 0}


def test_pseudo_label_count_is_capped_per_view(model):
    assert model.pseudo_labels == (180, 180)


def test_content_view_learns_unlabeled_spam_type_from_metadata_view(spark):
    def make_row(number: int) -> tuple:
        text = generate_text(number, 40 + number % 70)
        if number % 2:
            return number, text, "press"
        return (
            number,
            (
                text.upper()
                if number < 100
                else text.translate(str.maketrans("aeiou", "43107"))
            ),
            "farm",
        )

    docs_df = spark.createDataFrame(map(make_row, range(600)), SCHEMA)
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(100)], LABELS_SCHEMA
    )
    unseen_df = spark.createDataFrame(map(make_row, range(1000, 1100, 2)), SCHEMA)
    models = (
        fit_quality(docs_df, labels_df, CoTrainingConfig(exchanges=count))
        for count in (0, 2)
    )
    baseline_score, cotrained_score = (
        score_quality(unseen_df, model).selectExpr("avg(content_score)").first()[0]
        for model in models
    )
    assert baseline_score > 0.5 and cotrained_score < 0.1


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "buy " * 400_000,
        generate_text(1, 80),
        generate_text(1, 80),
    ]
    with_source_df = documents(spark, texts).selectExpr(
        "*", "if(text LIKE 'buy %', 'farm', 'press0') AS source"
    )
    docs_df = with_conflicting_columns(with_source_df, "accepted", "quality_score")
    rows = sorted(score_quality(docs_df, model).drop("text").collect())
    assert [scored.quality_score for scored in rows[:3]] == [0, 0, 0]
    assert all(0 <= scored.quality_score <= 1 for scored in rows)
    assert [scored.accepted for scored in rows[-3:]] == [False, True, True]
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(filtered_df.select("doc_id", "accepted").collect()) == [
        (r.doc_id, "own") for r in rows if r.accepted
    ]


def test_training_is_independent_of_partitioning(corpus, model):
    retrained_model = fit_quality(
        *(df.repartition(5) for df in corpus), CoTrainingConfig(per_exchange=60)
    )
    assert np.array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize(
    "marks, accepted", [([], True), ([(0, 1), (1, 1)], True), ([(0, 0), (1, 0)], False)]
)
def test_empty_or_single_class_labels_give_constant_predictions(spark, marks, accepted):
    docs_df = documents(spark, [generate_text(seed, 30) for seed in range(5)])
    constant_model = fit_quality(docs_df, spark.createDataFrame(marks, LABELS_SCHEMA))
    assert {
        scored.accepted for scored in score_quality(docs_df, constant_model).collect()
    } == {accepted}


def test_query_is_accurate_on_held_out_documents(spark, medium):
    predictions_df = queries.quality_scores(spark, medium).join(
        queries.read_corpus(spark, medium, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        predictions_df.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.15
