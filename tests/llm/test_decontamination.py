import random

import numpy as np
import pytest

from taktline.llm import decontamination, queries, queries_sql
from taktline.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(text, items, window):
    words = alphanumeric_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in enumerate(map(alphanumeric_words, items)):
        width = min(len(item_words), window)
        item_ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in item_ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(item_ids)


def summary(row):
    hit_positions = [position for span in row.spans for position in range(*span)]
    assert row.n_hit == len(hit_positions) and row.contaminated == bool(hit_positions)
    return row.n_words, hit_positions, row.item_ids


@pytest.mark.parametrize("window, sieve_bits", [(10, 2**20), (10, 64), (3, 2**20)])
def test_contamination_matches_brute_force_with_frequent_hash_ties(
    spark, monkeypatch, window, sieve_bits
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(window)
    items = [" ".join(rng.choices("ab", k=size)) for size in (7, 9, 10, 11, 25, 40)] + [
        "a " * 30,
        "É",
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        ",".join(rng.choices("aBc", (9, 9, 1), k=rng.randint(0, 90)))
        for _ in range(150)
    ]
    texts += ["A " * 500, *EDGE_CASE_TEXTS]
    results = collect_by_id(
        find_contamination(
            documents(spark, texts), make_benchmark(spark, items), window
        )
    )
    assert [summary(results[doc_id]) for doc_id in range(len(texts))] == [
        brute_force_contamination(t, items, window) for t in texts
    ]
    clean_docs = collect_by_id(
        drop_contaminated(documents(spark, texts), make_benchmark(spark, items), window)
    )
    assert set(clean_docs) == {
        doc_id for doc_id, row in results.items() if not row.contaminated
    }


def test_shared_prompt_reports_all_matching_items(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    prompt = generate_text(1, 120, "xa xe xi xo xu")
    questions = [generate_text(seed, 12, "ba be bi bo bu") for seed in range(3000)]
    items = [f"{prompt} {question}" for question in questions[:2000]] + questions[2000:]
    texts = [
        f"{prompt} and {questions[2000 + doc_id % 3]} {generate_text(doc_id, 5)}"
        for doc_id in range(300)
    ]
    results = collect_by_id(
        find_contamination(documents(spark, texts), make_benchmark(spark, items))
    )
    assert all(
        summary(results[doc_id])
        == (138, [*range(120), *range(121, 133)], [*range(2000), 2000 + doc_id % 3])
        for doc_id in results
    )
    assert len(results) == len(texts)


def test_detects_ten_word_overlap_at_end_of_long_text_and_ignores_shorter_overlaps(
    spark,
):
    item_words = alphanumeric_words(generate_text(1, 30, "xa xe xi xo xu"))
    texts = [
        f"{generate_text(2, 400_000)} {'-'.join(item_words[5:15]).upper()}",
        " ".join(item_words[5:14]),
        " ".join(item_words[14:20]),
    ]
    results = collect_by_id(
        find_contamination(
            documents(spark, texts), make_benchmark(spark, [" ".join(item_words)])
        )
    )
    assert [results[doc_id].spans for doc_id in range(3)] == [
        [(400_000, 400_010)],
        [],
        [],
    ]


def test_winnowing_has_expected_fingerprint_density():
    hashes = np.random.default_rng(0).integers(0, 2**64, 10_000, np.uint64)
    assert 0.25 < len(set(winnow(hashes, np.arange(9991), 10))) / 9991 < 0.32


def test_rows_with_null_or_duplicate_ids_are_checked_independently(spark):
    leaked_text = generate_text(3, 12)
    docs = with_conflicting_columns(
        documents(
            spark,
            [leaked_text, leaked_text, "clean", leaked_text, None],
            [1, 1, 1, None, None],
        ),
        "row_id",
        "hit",
    )
    items = make_benchmark(spark, [leaked_text, leaked_text, leaked_text], [7, 7, None])
    results = find_contamination(docs, items).collect()
    assert sorted(row.item_ids for row in results) == [[], [], [7], [7], [7]]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and {
        row[:2] for row in clean_docs.collect()
    } == {(1, "clean"), (None, None)}


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(documents(spark, []), make_benchmark(spark, ["a"])).collect()
        == []
    )
    assert summary(
        find_contamination(documents(spark, ["a b"]), make_benchmark(spark, [])).first()
    ) == (2, [], [])


def test_query_matches_reference_sql(spark, small):
    assert_same_rows(
        queries.benchmark_contamination(spark, small),
        run_sql(small, queries_sql.BENCHMARK_CONTAMINATION),
    )
