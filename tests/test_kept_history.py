"""Tests comparing a refresh that reads past activation from ``user_days`` with a full log scan."""

import pytest
from pyspark.sql import functions as F

from habitlens.functions.dates import day_of
from habitlens.jobs import incremental, maintenance
from habitlens.jobs.refresh import SOURCE_PARTS, refresh
from habitlens.operators.filters import CREATED_DAY
from habitlens.operators.log_summary import compact_log, summarize_log
from habitlens.sources.schemas import APP_TABLES
from tests.support import AS_OF, make_checkin, rows, table, write_tables

MERGED = [
    make_checkin(1, "2025-12-05 08:00", log_id=1),
    make_checkin(2, "2025-12-06 08:00", log_id=2, activity_date="2026-06-08"),
    make_checkin(3, "2025-12-07", log_id=3, created_at=None),
    make_checkin(4, "2026-03-10 23:59", log_id=4),
    make_checkin(5, "2026-03-11 12:00", log_id=5, activity_date=None),
    make_checkin(None, "2025-12-08 08:00", log_id=6),
    make_checkin(1, "2026-06-09 08:00", log_id=7),
]
UNMERGED = [
    make_checkin(6, "2025-12-09 08:00", log_id=8),
    make_checkin(7, "2025-12-09 09:00", log_id=None),
    make_checkin(None, "2026-06-09 09:00", log_id=None),
]


@pytest.mark.parametrize("by_day", [False, True])
def test_compact_log_drops_old_rows_and_preserves_summary(spark, store, by_day):
    user_days = incremental.merge_new_rows(
        store, "user_days", table(spark, "activity", MERGED), 1
    )
    activity = table(spark, "activity", MERGED + UNMERGED)
    if by_day:
        activity_with_day = activity.withColumn(CREATED_DAY, day_of("created_at"))
        activity = store.read(store.stage("activity", activity_with_day, CREATED_DAY))

    compacted = compact_log(activity, user_days, store.progress["user_days"], AS_OF)
    assert rows(compacted.dropna(subset="log_id"), "log_id") == [
        (2,),
        (3,),
        (5,),
        (7,),
        (8,),
    ]
    actual = summarize_log(compacted, AS_OF)
    expected = summarize_log(activity, AS_OF)
    assert rows(actual.actors.fillna(False)) == rows(expected.actors.fillna(False))
    assert rows(actual.tallies) == rows(expected.tallies)


def test_refresh_counts_historical_users_until_purged(spark, store, tmp_path):
    history = [
        make_checkin(1, "2025-12-05 08:00"),
        make_checkin(2, "2025-12-06 08:00", category=None),
    ]
    for name in ("user_days", "checkins"):
        incremental.merge_new_rows(store, name, table(spark, "activity", history), 1)
    extract = dict.fromkeys(APP_TABLES, ()) | {
        "activity": [make_checkin(3, "2026-06-08", log_id=3)]
    }
    input_dir = write_tables(tmp_path / "in", **extract)
    sources = dict.fromkeys(SOURCE_PARTS.keys() - {"database"})

    def refresh_activated_count():
        published = refresh(
            spark, input_dir, f"{tmp_path}/out", AS_OF, sources=sources, kept=store
        )
        return published.read("kpi_totals").first().activated

    assert refresh_activated_count() == 3
    report = maintenance.purge_deleted_users(
        store, table(spark, "app_users", [{"id": 3}])
    )
    removed = dict(rows(report, "table_name", "removed"))
    assert removed == {"user_days": 2, "checkins": 1, "unkeyed_checkins": 1}
    assert refresh_activated_count() == 1
