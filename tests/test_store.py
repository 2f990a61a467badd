import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from taktline.errors import MissingInputError, PublishConflictError
from taktline.sources.filesystem import SharedPath
from taktline.sources.scratch import (
    advance_state,
    new_scratch_path,
    keeps_only_result,
    materialize,
    scratch_scope,
)
from taktline.sources.store import Partitioning, TableStore
from tests.builders import make_dataframe, collect_sorted, values


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


def test_draft_changes_are_not_visible_until_published(spark, store):
    with pytest.raises(MissingInputError):
        store.published()
    first_release = store.publish(
        {"left": make_dataframe(spark, id=[1]), "right": make_dataframe(spark, id=[1])}
    )
    draft = store.draft()
    draft.append("left", make_dataframe(spark, id=[2]))
    draft.overwrite("right", make_dataframe(spark, id=[3], surplus=["x"]))
    assert values(store.latest()["left"], "id") == [1]
    draft.publish()
    assert (
        collect_sorted(store.latest()["left"]),
        collect_sorted(store.latest()["right"]),
    ) == ([(1,), (2,)], [(3,)])
    assert values(first_release["right"], "id") == [1]


def test_concurrent_publish_raises_conflict_for_second_writer(spark, store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.put("table", make_dataframe(spark, id=[1]))
    second_draft.put("table", make_dataframe(spark, id=[2]))
    first_draft.publish()
    with pytest.raises(PublishConflictError):
        second_draft.publish()
    assert values(store.latest()["table"], "id") == [1]


def test_replace_keys_rewrites_only_folders_with_matching_keys(spark, store):
    draft = store.draft()
    for keys in ([1, 2], [3, 4], [5]):
        draft.append(
            "table", make_dataframe(spark, key=keys, state=["old"] * len(keys))
        )
    original_folders = draft.folders("table")
    draft.replace_keys(
        "table",
        make_dataframe(spark, key=[3, 5]),
        make_dataframe(spark, key=[3], state=["new"]),
    )
    assert collect_sorted(draft["table"]) == [
        (1, "old"),
        (2, "old"),
        (3, "new"),
        (4, "old"),
    ]
    assert set(original_folders) & set(draft.folders("table")) == {original_folders[0]}
    assert all(Path(folder).exists() for folder in original_folders)


def test_external_data_is_copied_on_write_only_when_keys_match(spark, store, tmp_path):
    seed_df = make_dataframe(spark, key=[1, 3])
    draft = store.draft()
    seed_df.write.parquet(str(tmp_path / "seed"))
    draft.adopt("table", seed_df.schema, str(tmp_path / "seed"))
    external_folders = draft.folders("table")
    for unmatched_keys_df in (make_dataframe(spark, key=[2]), seed_df.limit(0)):
        draft.remove_keys("table", unmatched_keys_df)
        assert draft.folders("table") == external_folders
    draft.remove_keys("table", make_dataframe(spark, key=[3]))
    assert values(draft["table"], "key") == [1] and values(
        spark.read.parquet(*external_folders), "key"
    ) == [1, 3]


def test_key_lookup_and_replacement_prune_partitions(spark, store):
    draft = store.draft()
    df = spark.range(3200).selectExpr("id AS key", "'old' AS state")
    draft.declare("table", df.schema, Partitioning.by_hash(spark, "key"))
    draft.append("table", df)
    original_folders = draft.publish().folders("table")

    draft = store.draft()
    key_df = make_dataframe(spark, key=[7]).selectExpr("int(key) AS key")
    assert len(draft.rows_with("table", key_df).inputFiles()) == 1
    draft.replace_keys("table", key_df, make_dataframe(spark, key=[7], state=["new"]))
    assert (
        len(original_folders),
        len(set(original_folders) - set(draft.folders("table"))),
    ) == (32, 1)
    assert collect_sorted(draft["table"]) == [
        (key, "new" if key == 7 else "old") for key in range(3200)
    ]


def test_partition_values_support_arbitrary_strings(spark, store):
    names = ["plain", "a/b", "a b", "", "Ä" * 300, "..", "%2F"]
    draft = store.draft()
    df = make_dataframe(spark, name=[*names, None])
    draft.declare("table", df.schema, Partitioning.by_value("name"))
    draft.append("table", df)
    assert len(draft.folders("table")) == len(names) + 1
    draft.remove_keys("table", make_dataframe(spark, name=names[1:]))
    assert values(draft["table"], "name") == [None, "plain"]


def test_aborted_draft_rolls_back_only_its_own_writes(spark, store):
    (published_folder,) = store.publish(
        {"table": make_dataframe(spark, id=[1])}
    ).folders("table")
    with pytest.raises(InterruptedError), store.draft() as draft:
        draft.overwrite("table", make_dataframe(spark, id=[2]))
        raise InterruptedError
    assert [str(path) for path in Path(store.root).glob("data/*/*")] == [
        published_folder
    ]


def test_unused_folders_excludes_retained_external_and_pending_data(
    spark, store, tmp_path
):
    make_dataframe(spark, id=[0]).write.parquet(str(tmp_path / "seed"))
    draft = store.draft()
    df = make_dataframe(spark, name=["a", "b"])
    draft.adopt("seeded", make_dataframe(spark, id=[0]).schema, str(tmp_path / "seed"))
    draft.declare("table", df.schema, Partitioning.by_value("name"))
    draft.append("table", df)
    stale_folder, _ = draft.publish().folders("table")
    draft = store.draft()
    draft.overwrite("seeded", make_dataframe(spark, id=[1]))
    draft.rewrite(
        "table", make_dataframe(spark, name=["a"]), lambda stored_df: stored_df
    )
    draft.publish()
    store.draft().put("pending", df)
    assert (store.unused_folders(2), store.unused_folders(1)) == ([], [stale_folder])


def test_store_is_readable_after_copy_to_new_root(spark, store, tmp_path):
    store.publish({"table": make_dataframe(spark, id=[1])})
    copied_release = TableStore(
        spark, str(shutil.copytree(store.root, tmp_path / "copy"))
    ).latest()
    assert copied_release.folders("table")[0].startswith(str(tmp_path / "copy"))
    assert values(copied_release["table"], "id") == [1]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_file = materialize(outer_df).inputFiles()[0]
        assert SharedPath(spark, scoped_file).exists()
    assert not SharedPath(spark, scoped_file).exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_shared_directory_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}), "job"
    ).startswith("hdfs:///shared/")
    with pytest.raises(MissingInputError):
        new_scratch_path(make_cluster_session({}), "job")


def test_advance_state_deletes_previous_state(spark):
    initial_df = materialize(spark.range(1))
    initial_file = initial_df.inputFiles()[0]
    assert values(
        advance_state(initial_df, initial_df.selectExpr("id + 1 AS id")), "id"
    ) == [1]
    assert not SharedPath(spark, initial_file).exists()


def test_keeps_only_result_deletes_intermediate_files(spark):
    intermediate_files = []

    @keeps_only_result
    def compute():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    with scratch_scope():
        result_df = compute()
        assert (
            values(result_df, "id") == [1, 2]
            and not SharedPath(spark, intermediate_files[0]).exists()
        )
    assert not SharedPath(spark, result_df.inputFiles()[0]).exists()


def test_small_appends_are_compacted_without_rewriting_large_folder(
    spark, store, monkeypatch
):
    monkeypatch.setattr("taktline.sources.store.MAX_PARTS", 4)
    draft = store.draft()
    draft.append("table", spark.range(10, 5000))
    (large_folder,) = draft.folders("table")
    for row_id in range(10):
        draft.append("table", make_dataframe(spark, id=[row_id]))
    assert large_folder in draft.folders("table") and len(draft.folders("table")) <= 4
    assert values(draft["table"], "id") == list(range(5000))
