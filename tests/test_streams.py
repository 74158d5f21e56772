"""Streaming results match batch results despite late data, out-of-order arrival and crashes."""

from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from habitlens.jobs.maintenance import compact
from habitlens.operators.streaks import compute_streaks
from habitlens.plans import streams
from habitlens.snapshot.history import outreach_history, get_previous_document
from habitlens.sources.tables import scan_table
from habitlens.storage.store import BatchId, Store
from habitlens.streaming import activity, feeds, signups
from habitlens.streaming.sources import replay_table, stream_files
from tests.support import (
    TODAY,
    make_input_table,
    assert_matches_sql,
    at,
    make_checkin,
    with_read_counter,
    day,
    make_ios_review,
    make_page,
    read_records,
    reopen_store,
    rows,
    rows_written,
    run_sql,
    table,
)


class LandingZone:
    """Landing directories holding each source table's rows, shuffled and split into three files."""

    def __init__(self, spark, data_dir, root):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root

    def fixed(self, name):
        return scan_table(self.spark, self.data_dir, name)

    def stream(self, name):
        landing_dir = self.root / name
        if not landing_dir.exists():
            records = read_records(self.data_dir, name)
            Random(name).shuffle(records)
            for part in range(3):
                write_landing_file(landing_dir, name, records[part::3])
        return stream_files(self.spark, str(landing_dir), name, files_per_batch=1)


def write_landing_file(landing_dir: Path, name, records):
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_input_table(name, records),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )


STREAMS = {
    "daily_active": (
        lambda src, store: activity.stream_daily_active(src.stream("activity"), store),
        streams.STREAM_DAILY_ACTIVE_SQL,
    ),
    "checkins_24h": (
        lambda src, store: activity.stream_checkins_24h(src.stream("activity"), store),
        streams.STREAM_CHECKINS_24H_SQL,
    ),
    "user_streaks": (
        lambda src, store: activity.stream_user_streaks(
            src.stream("activity"), store, today=TODAY
        ),
        streams.STREAM_USER_STREAKS_SQL,
    ),
    "signups": (
        lambda src, store: signups.stream_signups(
            src.stream("app_users"), src.fixed("identities"), store
        ),
        streams.STREAM_SIGNUPS_SQL,
    ),
    "first_checkins": (
        lambda src, store: signups.stream_first_checkins(
            src.stream("app_users"), src.stream("activity"), store
        ),
        streams.STREAM_FIRST_CHECKINS_SQL,
    ),
    "edit_counts": (
        lambda src, store: feeds.stream_log_counts(
            src.stream("edit_log"),
            outreach_history(get_previous_document(src.fixed("snapshots"))),
            store,
        ),
        streams.STREAM_LOG_COUNTS_SQL,
    ),
    "rating_histogram": (
        lambda src, store: feeds.stream_rating_histogram(
            src.stream("review_pages"), store
        ),
        streams.STREAM_RATING_HISTOGRAM_SQL,
    ),
    "vitals_alerts": (
        lambda src, store: feeds.stream_vitals_alerts(
            src.stream("vitals_pages"), store
        ),
        streams.STREAM_VITALS_ALERTS_SQL,
    ),
}
QUARANTINE_TABLES = {
    "rating_histogram": ("ratings_bad_pages", "review_pages"),
    "vitals_alerts": ("vitals_alerts_bad_pages", "vitals_pages"),
}


class CrashingStore(Store):
    """Store that fails once, immediately before or after committing the second micro-batch."""

    def __init__(self, store, after_commit):
        super().__init__(store.spark, store.folder.path(""))
        self.after_commit = after_commit

    def commit(self, *staged, batch=None, notes=None):
        should_crash = batch is not None and batch.position == 1
        if self.after_commit or not should_crash:
            super().commit(*staged, batch=batch, notes=notes)
        if should_crash:
            raise OSError("crash made up for the test")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, awkward_dir, store, tmp_path, name
):
    start, expected_sql = STREAMS[name]
    landing_zone = LandingZone(spark, awkward_dir, tmp_path)
    for after_commit in (False, True):
        with pytest.raises(StreamingQueryException, match="crash made up"):
            start(landing_zone, CrashingStore(store, after_commit)).awaitTermination()
    start(landing_zone, reopen_store(store)).awaitTermination()

    store = reopen_store(store)
    assert store.progress == {name: 2}
    result_df = (
        activity.read_user_streaks(store, TODAY)
        if name == "user_streaks"
        else store.read(name)
    )
    assert_matches_sql(result_df.drop("week"), awkward_dir, expected_sql)
    if name in QUARANTINE_TABLES:
        quarantine_table, source_table = QUARANTINE_TABLES[name]
        invalid_predicate = (
            "(http_status = 200 AND json_type(try(body::JSON)) = 'OBJECT') IS NOT TRUE"
        )
        _, expected = run_sql(
            awkward_dir, f"SELECT page_id FROM {source_table} WHERE {invalid_predicate}"
        )
        assert rows(store.read(quarantine_table), "page_id") == expected


def test_watermark_drops_late_rows_for_expired_days(spark, store, tmp_path):
    landing_dir = tmp_path / "activity"
    batches = [
        ["2026-06-01", "2026-06-08"],
        ["2026-06-08"],
        ["2026-06-01", "2026-06-07"],
    ]
    for user_id, timestamps in enumerate(batches):
        write_landing_file(
            landing_dir, "activity", [make_checkin(user_id, ts) for ts in timestamps]
        )
        stream_df = stream_files(spark, str(landing_dir), "activity", files_per_batch=1)
        activity.stream_daily_active(
            stream_df, store, lateness="2 days"
        ).awaitTermination()
    actual = rows(store.read("daily_active"), "day", "dau")
    assert actual == [
        (day("2026-06-01"), 1),
        (day("2026-06-07"), 1),
        (day("2026-06-08"), 2),
    ]


@pytest.mark.parametrize("files", [1, 2, 4, 7])
def test_replay_delivers_all_rows_across_multiple_batches(
    spark, store, tmp_path, files
):
    for _ in range(files):
        write_landing_file(
            tmp_path / "activity.parquet",
            "activity",
            [make_checkin(1, "2026-06-01")] * 4,
        )
    query = activity.stream_checkins_24h(
        replay_table(spark, str(tmp_path), "activity"), store
    )
    query.awaitTermination()
    assert store.version >= 3
    assert rows(store.read("checkins_24h"), "checkins") == [(4 * files,)] * 24


def test_stream_preserves_session_config(spark, empty_dir):
    original_conf = spark.conf.getAll
    streams.stream_signups(spark, empty_dir)
    streams.stream_user_streaks(spark, empty_dir)
    assert spark.conf.getAll == original_conf


def test_stream_rejects_store_with_missing_checkpoint(spark, store, tmp_path):
    store.commit(batch=BatchId("checkins_24h", 3))
    with pytest.raises(FileNotFoundError, match="start a new store"):
        activity.stream_checkins_24h(
            stream_files(spark, str(tmp_path), "activity", 1), store
        )


def test_running_stream_merges_streaks_when_gap_is_filled(spark, store, tmp_path):
    landing_dir = tmp_path / "activity"
    write_landing_file(
        landing_dir, "activity", [make_checkin(1, f"2026-06-0{n}") for n in (1, 2, 4)]
    )
    stream_df = stream_files(spark, str(landing_dir), "activity", files_per_batch=1)
    query = activity.stream_user_streaks(
        stream_df, store, every="1 second", today=TODAY
    )
    try:
        query.processAllAvailable()
        assert rows(activity.read_user_streaks(store, TODAY)) == [
            (1, day("2026-06-04"), 1, 2)
        ]
        # Move the file in atomically so the running stream never sees a partial write.
        write_landing_file(
            tmp_path / "incoming", "activity", [make_checkin(1, "2026-06-03")]
        )
        (tmp_path / "incoming" / "0.parquet").rename(landing_dir / "1.parquet")
        query.processAllAvailable()
        assert rows(activity.read_user_streaks(store, TODAY)) == [
            (1, day("2026-06-04"), 4, 4)
        ]
    finally:
        query.stop()


def catch_up(start, store, root, **records_by_table):
    """Write one landing file per table and run the stream until all available data is processed."""
    for name, records in records_by_table.items():
        write_landing_file(root / name, name, records)
    input_streams = (
        stream_files(store.spark, str(root / name), name, 1)
        for name in records_by_table
    )
    start(*input_streams, store).awaitTermination()


def corrupt_table_files(store, name):
    """Corrupt the table's existing Parquet files so that any batch reading them fails."""
    for file in Path(store.folder.path(name)).rglob("*.parquet"):
        file.write_bytes(b"spoilt")


def test_future_dated_checkins_extend_streak_once_date_is_reached(
    spark, store, tmp_path
):
    start = partial(activity.stream_user_streaks, today=TODAY)
    history = [make_checkin(user_id, "2026-06-08") for user_id in range(300)]
    updates = [make_checkin(1, f"2026-06-{n}") for n in ("09", "10", "12")] + [
        make_checkin(-1, "2026-06-11")
    ]
    for batch in (history, updates):
        catch_up(start, store, tmp_path, activity=batch)
    assert rows_written(store) == 4

    activity_df = table(spark, "activity", history + updates)
    columns = ["last_date", "longest_streak"]
    for today in ("2026-06-09", "2026-06-10", "2026-06-12"):
        result_df = activity.read_user_streaks(store, day(today))
        assert rows(result_df, *columns) == rows(
            compute_streaks(activity_df, at(today)), *columns
        )
        compact(store, "user_streaks")
    assert store.read("user_streaks").count() == 303


def test_review_batch_skips_unaffected_week_partitions(store, tmp_path):
    def ingest_reviews(pulled_at, ratings):
        reviews = [make_ios_review(*review) for review in ratings.items()]
        pages = [make_page({"data": reviews}, store="ios", pulled_at=pulled_at)]
        catch_up(feeds.stream_rating_histogram, store, tmp_path, review_pages=pages)

    ingest_reviews("2026-01-05", {f"old{n}": 3 for n in range(200)})
    corrupt_table_files(store, "ratings")
    ingest_reviews("2026-05-04", {"edited": 1, "cleared": 2})
    ingest_reviews("2026-06-08", {"edited": 5, "cleared": None})
    assert rows_written(store) == 2 + 10
    assert rows(store.read("rating_histogram").filter("n > 0")) == [
        ("ios", 3, 200),
        ("ios", 5, 1),
    ]


def test_signup_batch_does_not_read_unrelated_pending_checkins(store, tmp_path):
    ingest = partial(catch_up, signups.stream_first_checkins, store, tmp_path)
    existing_users = [
        {"id": user_id, "created_at": "2026-01-01"} for user_id in range(200)
    ]
    ingest(
        app_users=existing_users,
        activity=[make_checkin(-user_id, "2026-01-05") for user_id in range(1, 300)],
    )
    corrupt_table_files(store, "waiting_checkins")
    ingest(
        app_users=[],
        activity=[make_checkin(500, "2026-06-08 01:00"), make_checkin(7, "2026-06-08")],
    )
    assert rows_written(store) == 1
    ingest(app_users=[{"id": 500, "created_at": "2026-06-07 23:00"}], activity=[])
    assert rows_written(store) == 1
    assert rows(store.read("first_checkins"), "user_id", "checkins") == [(500, 1)]


def test_batch_reads_pending_checkins_once(spark, store, tmp_path, monkeypatch):
    ingest = partial(catch_up, signups.stream_first_checkins, store, tmp_path)
    ingest(
        app_users=[],
        activity=[make_checkin(1, f"2026-06-0{n} 12:00") for n in (2, 3, 4)],
    )
    original_read = store.read
    read_counter = spark.sparkContext.accumulator(0)
    with monkeypatch.context() as patch:
        patch.setattr(
            store,
            "read",
            lambda stored_table: with_read_counter(
                original_read(stored_table), read_counter
            ),
        )
        ingest(app_users=[{"id": 1, "created_at": "2026-06-03"}], activity=[])
    assert read_counter.value == 3
    actual = rows(store.read("first_checkins"), "first_at", "checkins")
    assert actual == [(at("2026-06-03 12:00"), 1)]


def test_pending_checkins_join_earliest_duplicate_signup_and_ignore_nulls(
    store, tmp_path
):
    ingest = partial(catch_up, signups.stream_first_checkins, store, tmp_path)
    timestamps = ["2026-06-03 01:00", "2026-06-03 01:00", "2026-06-04 00:00"]
    early_checkins = [
        make_checkin(user_id, ts) for user_id in (1, 2, 3, None) for ts in timestamps
    ]
    ingest(app_users=[], activity=[*early_checkins, {"user_id": 1}, {"user_id": 4}])
    signup_records = [
        (1, "2026-06-03"),
        (1, "2026-06-03 12:00"),
        (2, None),
        (4, "2026-06-03"),
    ]
    ingest(
        app_users=[{"id": user_id, "created_at": ts} for user_id, ts in signup_records],
        activity=[],
    )
    actual = rows(store.read("first_checkins").drop("week"))
    assert actual == [(1, at("2026-06-03"), at("2026-06-03 01:00"), 2)]
    assert store.read("waiting_checkins").count() == 9
