"""Tests for table staging, commits and the workspace directory."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from habitlens.operators.merging import merge_max
from habitlens.storage import workspace
from habitlens.storage.store import BatchId
from tests.support import day, make_df, reopen_store, rows


def make_counts_df(spark, *values):
    return make_df(spark, "day date, n bigint", values)


def test_staged_tables_are_not_visible_until_atomic_commit(spark, store):
    store.save("a", make_counts_df(spark, ("2026-01-01", 1)))
    staged = store.stage_all(
        a=make_counts_df(spark, ("2026-01-01", 2)), b=make_counts_df(spark)
    )
    assert rows(reopen_store(store).read("a"), "n") == [(1,)]
    assert "b" not in reopen_store(store).tables

    store.commit(*staged, notes={"why": "test"})
    assert rows(reopen_store(store).read("a"), "n") == [(2,)]
    assert rows(reopen_store(store).read("b")) == []
    assert reopen_store(store).notes == {"why": "test"}


def test_reader_is_isolated_from_later_writes(spark, store):
    original_df = store.save("a", make_counts_df(spark, ("2026-01-01", 1)))
    store.save("a", make_counts_df(spark))
    assert rows(original_df, "n") == [(1,)]


def test_rejects_conflicting_concurrent_write(spark, store):
    concurrent_store = reopen_store(store)
    store.save("a", make_counts_df(spark, ("2026-01-01", 1)))
    with pytest.raises(FileExistsError):
        concurrent_store.save("a", make_counts_df(spark))
    assert rows(reopen_store(store).read("a"), "n") == [(1,)]


def test_merge_rewrites_only_affected_partitions(spark, store):
    initial_df = make_counts_df(spark, ("2026-01-01", 1), ("2026-01-02", 5), (None, 1))
    store.commit(store.stage_merge("a", initial_df, merge_max, "day"))
    initial_paths = set(store.tables["a"].paths)
    updates_df = make_counts_df(spark, ("2026-01-02", 2), ("2026-01-03", 3), (None, 4))
    store.commit(store.stage_merge("a", updates_df, merge_max, "day"))

    (unchanged_path,) = initial_paths & set(store.tables["a"].paths)
    assert unchanged_path.endswith("day=2026-01-01")
    days = [day("2026-01-01"), day("2026-01-02"), day("2026-01-03"), None]
    assert rows(store.read("a")) == list(zip(days, [1, 5, 3, 4], strict=True))


def test_superseded_lists_unreferenced_directories(spark, store):
    initial_df = make_counts_df(spark, ("2026-01-01", 1), ("2026-01-02", 1))
    updates_df = make_counts_df(spark, ("2026-01-02", 2))
    store.commit(
        store.stage("whole", initial_df), store.stage("daily", initial_df, "day")
    )
    replaced_paths = [store.tables["daily"].paths[1], store.tables["whole"].paths[0]]
    store.commit(
        store.stage("whole", updates_df),
        store.stage_merge("daily", updates_df, merge_max, "day"),
    )
    uncommitted_paths = store.stage("abandoned", initial_df).paths
    assert store.superseded() == [
        store.folder.path(path) for path in uncommitted_paths + replaced_paths
    ]


def test_append_never_rewrites_existing_files(spark, store):
    initial_table = store.stage("a", make_counts_df(spark, (None, 1)))
    store.commit(replace(initial_table, paths=initial_table.paths * 500))
    appended_table = store.stage_append("a", make_counts_df(spark, (None, 2)))
    assert appended_table.paths[:-1] == initial_table.paths * 500
    assert rows(
        store.read(replace(appended_table, paths=appended_table.paths[-1:])), "n"
    ) == [(2,)]


def test_oversized_partition_is_written_by_multiple_tasks(spark, store):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    skewed_df = session.range(200_000, numPartitions=8).selectExpr(
        "id", "DATE '2026-01-01' AS day"
    )
    assert len(store.read(store.stage("a", skewed_df, "day")).inputFiles()) >= 4


def test_empty_partitioned_table_preserves_schema(spark, store):
    store.commit(store.stage("a", make_counts_df(spark), "day"))
    assert reopen_store(store).read("a").dtypes == [("day", "date"), ("n", "bigint")]


def test_contains_batches_up_to_committed_offset_of_same_source(store):
    store.commit(batch=BatchId("log", 5))
    batches = [
        BatchId("log", 4),
        BatchId("log", 5),
        BatchId("log", 6),
        BatchId("other"),
    ]
    assert list(map(reopen_store(store).contains, batches)) == [
        True,
        True,
        False,
        False,
    ]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (file,) = workspace.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def session_without_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_only_local_session_falls_back_to_temp_dir():
    assert Path(
        workspace.shared_root(session_without_shared_folder("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(session_without_shared_folder("yarn"))
