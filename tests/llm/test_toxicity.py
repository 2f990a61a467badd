import random

import numpy as np
import pytest

from taktline.llm import queries
from taktline.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic toxic phrases in English and an invented language.
TOXIC_PHRASES = ["you idiot", "STUPID moron!!", "grozzak", "grozzaken", "du blurfig"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def text(number: int) -> str:
    insults = (
        random.Random(number).choices(TOXIC_PHRASES, k=2) if number % 5 == 0 else []
    )
    return " ".join(
        [generate_text(number, 20 + number % 90), *insults, generate_text(-number, 10)]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    docs_df = documents(spark, [*map(text, range(500)), *EDGE_CASE_TEXTS])
    label_rows = [
        (doc_id, int(doc_id % 5 == 0 and doc_id < 500))
        for doc_id in range(500 + len(EDGE_CASE_TEXTS))
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, *label_rows[:20], (None, 1), (1, None), (9999, 1)], LABELS_SCHEMA
    )
    return (
        with_conflicting_columns(
            docs_df.union(docs_df.limit(30)), "label", "fold", "toxic"
        ),
        labels_df,
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus)


def test_classifies_unseen_texts_correctly(spark, model):
    rows_by_id = collect_by_id(
        score_toxicity(
            documents(spark, [text(n) for n in range(1000, 1200)], range(1000, 1200)),
            model,
        )
    )
    assert [doc_id for doc_id, row in sorted(rows_by_id.items()) if row.toxic] == list(
        range(1000, 1200, 5)
    )


def test_detects_obfuscated_and_inflected_insults(spark, model):
    variants = ("you 1d10t, m0r0n", "s.t.u.p.i.d idiooooot", "grozzakil grozzakun")
    texts = [f"{generate_text(1, 40)} {variant}" for variant in variants]
    assert all(
        row.toxic for row in score_toxicity(documents(spark, texts), model).collect()
    )


def test_learns_stems_from_inflections_but_not_repetition_or_cooccurrence(spark):
    toxic_texts = [
        "grozzaken grozzakil grozzakun",
        "blurfig " * 9,
        *(f"zebra {n} is an idiot" for n in range(5)),
    ]
    docs_df = documents(
        spark, [*toxic_texts, *(generate_text(seed, 30) for seed in range(60))]
    )
    labels_df = spark.createDataFrame(
        [
            (doc_id, int(doc_id < len(toxic_texts)))
            for doc_id in range(len(toxic_texts) + 60)
        ],
        LABELS_SCHEMA,
    )
    assert set(fit_toxicity(docs_df, labels_df).lexicon.terms.to_pylist()) == {
        "groz ",
        "grozz ",
        "grozza ",
        "grozzak ",
    }


def test_learns_no_terms_when_all_examples_contain_known_insults(spark):
    docs_df = documents(
        spark, [f"{generate_text(seed, 9)} you idiot" for seed in range(12)]
    )
    fitted_model = fit_toxicity(docs_df, docs_df.selectExpr("doc_id", "1 AS toxic"))
    assert len(fitted_model.lexicon.terms) == 0 and all(
        row.toxic for row in score_toxicity(docs_df, fitted_model).collect()
    )


def test_pronoun_proximity_affects_features_only_within_same_text(model):
    filler = b" ta ri mo ne su ka "
    near_features, far_features = model.lexicon.features(
        [b"you idiot" + filler, b"you" + filler + b"idiot"]
    )
    assert (near_features >= far_features).all() and (
        near_features > far_features
    ).any()
    assert (
        model.lexicon.features([b"you", b"idiot"])[1]
        == model.lexicon.features([b"idiot"])[0]
    ).all()


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300_000),
        generate_text(1, 300_000) + " you idiot" * 9000,
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, texts), "Toxicity", "x"), model
    )
    assert scored_df.columns == ["doc_id", "text", "x", "odd.name", "toxicity", "toxic"]
    rows = sorted(scored_df.drop("text").collect())
    assert [row.toxicity for row in rows[:3]] == [0, 0, 0]
    assert [row.toxic for row in rows] == [False] * (len(texts) - 1) + [True]


def test_training_is_independent_of_partitioning(corpus, model):
    retrained_model = fit_toxicity(*(df.repartition(5) for df in corpus))
    texts = [text(seed).encode() for seed in range(2000, 2050)]
    assert np.array_equal(retrained_model.scores(texts), model.scores(texts))


def test_empty_training_set_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    untrained_model = fit_toxicity(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_toxicity(empty_df, untrained_model).collect() == []
    assert (
        not score_toxicity(documents(spark, ["some text"]), untrained_model)
        .first()
        .toxic
    )


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, corpus_dir).join(
        queries.read_corpus(spark, corpus_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
