import numpy as np
import pytest

from taktline.llm import queries
from taktline.llm.language_id import (
    CALIBRATION_ONE_IN,
    Subwords,
    TrainingConfig,
    fit_languages,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages; the first two share some syllables.
SYLLABLES = {
    "aa": "ta ri mo ne su ka",
    "bb": "ta ri zug fer öl sch",
    "cc": "да ре ми фо сол",
}
SCHEMA = "lang STRING, text STRING"


@pytest.fixture(scope="module")
def corpus(spark):
    doc_counts = {"aa": 2000, "bb": 150, "cc": 40}
    rows = [
        (lang, generate_text(seed, 50, SYLLABLES[lang]))
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    rows += [
        *rows[:50],
        (None, "unlabelled"),
        ("aa", None),
        ("digits", "123"),
        ("blank", ""),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "texts", "text_hash", "examples"
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_languages(corpus, TrainingConfig(max_documents=400))


def collect_language_predictions(spark, model, texts):
    return sorted(
        identify_languages(
            with_conflicting_columns(documents(spark, texts), "Language"), model
        )
        .drop("text")
        .collect()
    )


def test_subwords_are_character_ngrams_with_word_boundaries():
    subwords = Subwords.of(
        [b"ab", b"AB, ab", b"12 ?", "É".encode(), "é".encode()], 2**30
    )
    assert subwords.counts().tolist() == [8, 16, 0, 4, 4]
    assert (
        len(set(subwords.listed(np.array([0, 1])))) == 8
        and len(set(subwords.listed(np.array([3, 4])))) == 4
    )


def test_bags_preserve_ngram_counts():
    texts = [generate_text(0, 2000), *EDGE_CASE_TEXTS, "ab AB ab", ""]
    subwords = Subwords.of([(text or "").encode() for text in texts], 2**18)
    for text_index in np.arange(len(texts))[:, None]:
        bag = subwords.bags().take(text_index)
        assert np.array_equal(
            np.repeat(bag.buckets, bag.repeats), np.sort(subwords.listed(text_index))
        )


def test_learns_rare_languages_from_small_sample(spark, model):
    assert model.languages == tuple(SYLLABLES)
    languages = list(SYLLABLES) * 30
    predictions = collect_language_predictions(
        spark,
        model,
        [
            generate_text(5000 + n, 15, SYLLABLES[lang])
            for n, lang in enumerate(languages)
        ],
    )
    assert [row.language for row in predictions] == languages
    assert all(row.confidence > 0.9 and not row.rejected for row in predictions)


@pytest.mark.parametrize("separator", [" ", ""])
def test_training_does_not_truncate_long_texts(spark, separator):
    # Two synthetic languages in which every character occurs only once.
    words = {
        lang: [
            chr(code_point) + chr(code_point + 1)
            for code_point in range(start, start + 4000, 2)
        ]
        for lang, start in (("aa", 0x4E00), ("bb", 0x6E00))
    }
    texts = {lang: separator.join(words[lang]) for lang in words}
    trained_model = fit_languages(spark.createDataFrame(list(texts.items()), SCHEMA))
    lang_by_chunk = {
        separator.join(words[lang][start : start + 20]): lang
        for lang in words
        for start in range(0, 2000, 20)
    }
    assert [
        row.language
        for row in collect_language_predictions(
            spark, trained_model, list(lang_by_chunk)
        )
    ] == list(lang_by_chunk.values())
    assert trained_model.read([text.encode() for text in texts.values()])[
        2
    ].tolist() == [1, 1]


def test_training_uses_all_texts_outside_calibration_split(spark):
    # Synthetic single-character texts.
    texts = [chr(0x4E00 + offset) for offset in range(400)]
    docs = spark.createDataFrame([("aa", text) for text in texts], SCHEMA)
    _, _, ngram_coverage = fit_languages(
        docs, TrainingConfig(epochs=1, min_steps=0)
    ).read([text.encode() for text in texts])
    assert (
        np.count_nonzero(ngram_coverage == 1)
        == len(texts) - len(texts) // CALIBRATION_ONE_IN
    )


def test_rejects_ambiguous_texts_and_unknown_languages(spark, model):
    predictions = collect_language_predictions(
        spark, model, ["ta", "日本語のテキストです " * 20, "ελληνικά γράμματα"]
    )
    assert all(row.rejected and row.language in SYLLABLES for row in predictions)


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(2, 300_000, SYLLABLES['bb'])}"
    assert collect_language_predictions(spark, model, [text])[0].language == "bb"


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 3 €🙂 ²", "7x7"]
    for text, row in zip(texts, collect_language_predictions(spark, model, texts)):
        assert (
            (row.language == "und")
            == (row.confidence == 0)
            == (not any(map(str.isalpha, text or "")))
        )


def test_training_is_independent_of_partitioning(corpus, model):
    retrained_model = fit_languages(
        corpus.repartition(5), TrainingConfig(max_documents=400)
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


@pytest.mark.parametrize("rows, language", [([], "und"), ([("aa", "tari")], "aa")])
def test_handles_empty_or_single_example_training_set(spark, rows, language):
    trained_model = fit_languages(spark.createDataFrame(rows, SCHEMA))
    assert collect_language_predictions(spark, trained_model, []) == []
    assert (
        collect_language_predictions(spark, trained_model, ["anything"])[0].language
        == language
    )


def test_query_is_accurate_on_held_out_documents(spark, medium):
    predictions = queries.document_languages(spark, medium).join(
        queries.read_corpus(spark, medium), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
