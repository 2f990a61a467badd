import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from taktline.llm import frames, words
from taktline.llm.words import ALPHANUMERIC, NON_SPACE, TokenizedTexts
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    alphanumeric_words,
    documents,
    with_conflicting_columns,
)

texts_strategy = st.lists(
    st.text(st.sampled_from("aB9 \t\n.-é\u00a0\x00日"), max_size=30),
    min_size=1,
    max_size=6,
)


def listed(tokenized: TokenizedTexts) -> list[list[str]]:
    vocabulary, codes = tokenized.vocabulary()
    return [
        [vocabulary[code] for code in codes[start:end]]
        for start, end in zip(tokenized.first, tokenized.first[1:])
    ]


@settings(database=None, deadline=None)
@given(texts_strategy)
def test_tokenization_matches_reference_regex(texts):
    encoded = [text.encode() for text in texts]
    assert listed(TokenizedTexts(encoded, ALPHANUMERIC)) == [
        alphanumeric_words(text) for text in texts
    ]
    assert listed(TokenizedTexts(encoded, NON_SPACE)) == [
        re.findall(r"[^\x20\x09-\x0D]+", t.translate(ASCII_LOWERCASE_TABLE))
        for t in texts
    ]


def test_totals_are_zero_for_texts_without_words():
    tokenized = TokenizedTexts([b"", b"a b", b"..", b"c", b""], ALPHANUMERIC)
    assert tokenized.totals(np.array([1, 2, 4])).tolist() == [0, 3, 0, 4, 0]


def test_slices_cover_all_texts_and_split_by_size(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 4)
    slices = list(words.iter_text_slices(pa.array(["ab", None, "cdefgh", "i"])))
    assert slices == [(slice(0, 3), [b"ab", b"", b"cdefgh"]), (slice(3, 4), [b"i"])]


def test_anti_join_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = with_conflicting_columns(
        documents(spark, ["a", "b", None, "c"], [1, 1, None, None]),
        "listed",
        "text_hash",
    )
    excluded_keys_df = docs_df.filter("text IS NULL OR text = 'a'").select(
        "doc_id", frames.text_hash()
    )
    for threshold in (0, 10):
        monkeypatch.setattr(frames, "BROADCAST_ROWS", threshold)
        filtered_df = frames.filter_documents_by_keys(
            docs_df, excluded_keys_df, "left_anti"
        )
        assert filtered_df.columns == docs_df.columns
        assert sorted(row.text for row in filtered_df.collect()) == ["b", "c"]
