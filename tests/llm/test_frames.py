import pytest

from taktline.llm import frames
from taktline.llm.frames import broadcast_if_small, filter_documents_by_keys
from tests.comparison import get_physical_plan
from tests.llm.corpus import documents


@pytest.fixture(autouse=True)
def only_hinted_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize(
    "rows, width, broadcast",
    [(0, 1, True), (10, 9, True), (11, 1, False), (2, 600, False)],
)
def test_broadcasts_only_within_row_and_byte_limits(
    spark, monkeypatch, rows, width, broadcast
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)
    lookup_df = broadcast_if_small(
        spark.range(rows).selectExpr(
            "id", f"struct(repeat('x', {width}) AS name) AS host"
        )
    )
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(spark.range(99).join(lookup_df, "id", "left"))
    ) == broadcast


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_filter_by_keys_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    docs = documents(spark, ["a", "a", "b", None, "c"], [1, 1, 1, None, None])
    keys_df = docs.filter("text = 'a' OR text IS NULL").select(
        "doc_id", frames.text_hash()
    )
    assert sorted(
        row.text
        for row in filter_documents_by_keys(docs, keys_df, "left_anti").collect()
    ) == ["b", "c"]
    assert filter_documents_by_keys(docs, keys_df, "left_semi").count() == 3
