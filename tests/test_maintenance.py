"""Tests for table compaction and purging deleted users."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from habitlens.cli import main
from habitlens.jobs import incremental, maintenance
from habitlens.jobs.load import load_source_tables
from habitlens.sources.schemas import USER_COLUMNS
from habitlens.storage.store import BatchId, Store
from tests.support import make_checkin, reopen_store, rows, table, write_tables


def stop(*_, **__):
    raise KeyboardInterrupt


@pytest.fixture
def extracts(tmp_path):
    return write_tables(
        tmp_path / "in",
        app_users=[{"id": 1}],
        identities=[{"id": 1}, {"id": 2}],
        activity=[make_checkin(user, "2026-06-01") for user in (1, 2, 2, 3, None)],
        subscriptions=[{"user_id": None}],
        streaks=[{"user_id": 3}],
        locations=[],
    )


def read_stored_user_ids(store):
    """Return the user IDs present in any stored version of the purged tables."""
    return {
        user_id
        for name in maintenance.PURGED_TABLES
        for file in Path(store.folder.path(name)).rglob("*.parquet")
        for user_id in pq.ParquetFile(file).read()[USER_COLUMNS[name]].to_pylist()
    }


@pytest.mark.parametrize("name, distinct_rows", [("activity", 3), ("checkins", 1)])
def test_compaction_preserves_rows_even_if_interrupted(
    spark, store, monkeypatch, name, distinct_rows
):
    activity = table(spark, "activity", [make_checkin(1, "2026-06-01")] * 4)
    expected = rows(
        incremental.merge_new_rows(store, name, activity.filter("log_id < 4"))
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "commit", stop)
        maintenance.compact(store, name)

    store = reopen_store(store)
    assert rows(maintenance.read_current(store, name)) == expected
    assert [maintenance.compact(store, name) for _ in range(2)] == [(3, 1), (1, 1)]
    assert rows(store.read(name)) == expected
    incremental.merge_new_rows(store, name, activity)
    assert store.read(name).count() == distinct_rows + 1


def test_purge_deletes_old_versions_written_by_same_run(store, extracts, monkeypatch):
    load_source_tables(store, extracts)
    users = store.read("app_users")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "commit", stop)
        maintenance.purge_deleted_users(store, users)
    assert reopen_store(store).read("activity").count() == 5

    assert rows(maintenance.purge_deleted_users(store, users)) == [
        ("activity", 3, 2, 2, 1),
        ("identities", 1, 1, 1, 1),
        ("streaks", 1, 1, 0, 0),
        ("subscriptions", 0, 0, 1, 0),
    ]
    assert read_stored_user_ids(store) == {1, None}
    assert pq.read_table(f"{extracts}/activity.parquet").num_rows == 5
    next_batch = table(
        store.spark, "activity", [make_checkin(1, "2026-06-02", log_id=6)]
    )
    incremental.append_activity(store, next_batch, BatchId("later"))
    assert rows(store.read("activity"), "log_id") == [(1,), (5,), (6,)]


def test_purge_logs_but_does_not_delete_versions_from_other_runs(
    store, extracts, caplog
):
    load_source_tables(store, extracts)
    main(["purge", extracts, store.folder.path("")])
    assert rows(reopen_store(store).read("activity"), "user_id") == [(1,), (None,)]
    assert read_stored_user_ids(store) == {1, 2, 3, None}
    assert store.folder.path(store.tables["streaks"].paths[0]) in caplog.text
