from collections import Counter

import pytest

import corpus_pipeline
from taktline.llm.__main__ import main
from taktline.llm.token_files import read_documents
from taktline.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
QUESTION = generate_text(77, 14, "ta ri mo ne su")
CLEAN, JUNK = range(200), range(200, 260)
COPY, NEAR_COPY, LEAK, LONG = 300, 301, 302, 303


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus with spam, duplicates, a leaked benchmark item and edge-case rows."""
    texts = {doc_id: generate_text(doc_id, 50 + 9 * doc_id) for doc_id in CLEAN}
    texts |= {doc_id: f"BUY{doc_id}!! " * (doc_id - 150) for doc_id in JUNK}
    texts |= {
        COPY: texts[3],
        NEAR_COPY: texts[199] + " Tari.",
        LEAK: f"{generate_text(900, 90)} {QUESTION}",
    }
    texts |= {LONG: generate_text(901, 100_000)}
    rows = [
        (doc_id, text, "xx", ("a", "b", None)[doc_id % 3])
        for doc_id, text in texts.items()
    ]
    rows += [
        rows[5],
        rows[5],
        *((None, text, None, None) for text in EDGE_CASE_TEXTS[:3]),
    ]
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame(rows, SCHEMA),
            "accepted",
            "text_hash",
            "size",
            "plan",
            "copy",
        ),
        "labels": spark.range(0, 260, 2).selectExpr(
            "id AS doc_id", "int(id < 200) AS quality"
        ),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION), (2, None)], "item_id BIGINT, text STRING"
        ),
    }
    root = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(root / "full" / f"{name}.parquet"))
        df.limit(0).write.parquet(str(root / "empty" / f"{name}.parquet"))
    return root


def test_each_stage_outputs_expected_documents(spark, folder):
    docs_df = source_df = spark.read.parquet(str(folder / "full" / "documents.parquet"))
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(folder / "full")))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    filtered, deduplicated, decontaminated, mixed, written = id_counts_by_stage
    assert filtered == Counter([*CLEAN, 5, 5, COPY, NEAR_COPY, LEAK, LONG])
    assert deduplicated == Counter([*CLEAN, LEAK, LONG])
    assert decontaminated == Counter([*CLEAN, LONG])
    assert (
        set(mixed) < set(decontaminated)
        and max(mixed.values()) == 2
        and written == mixed
    )

    result_df = corpus_pipeline.run(spark, str(folder / "full"), str(folder / "tokens"))
    assert sorted(result_df.collect()) == sorted(docs_df.collect())
    assert read_documents(spark, str(folder / "tokens")).count() == mixed.total()


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    calls = []

    def first_stage(session, docs_df, corpus_dir):
        calls.append("first")
        return docs_df.filter("doc_id < 4")

    def fail_once_stage(session, docs_df, corpus_dir):
        calls.append("second")
        return docs_df.filter(
            "doc_id > 0"
            if calls.count("second") > 1
            else "assert_true(doc_id < 3) IS NULL"
        )

    stages = [
        ("first", first_stage),
        ("second", fail_once_stage),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    output_dirs = str(tmp_path / "tokens"), str(tmp_path / "work")
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, str(folder / "full"), *output_dirs)
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, str(folder / "full"), *output_dirs)
        assert sorted(row.doc_id for row in result_df.collect()) == [1, 2, 3]
    assert calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="another work folder"):
        corpus_pipeline.run(spark, str(folder / "empty"), *output_dirs)


def test_cli_runs_single_operator(spark, folder):
    main(["benchmark_contamination", str(folder / "full"), str(folder / "leaks")])
    assert [
        row.doc_id
        for row in spark.read.parquet(str(folder / "leaks"))
        .filter("contaminated")
        .collect()
    ] == [LEAK]


def test_empty_input_produces_empty_output(spark, folder):
    assert corpus_pipeline.run(spark, str(folder / "empty")).collect() == []
