"""Tests for reading extracts, raw API responses and JDBC sources, and for loading app tables."""

import json
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from habitlens.jobs.load import load_source_tables, count_loaded_rows
from habitlens.operators.engagement import daily_activity
from habitlens.sources.commits import COMMIT_FEED, read_commits
from habitlens.sources.database import Database
from habitlens.sources.reviews import read_ios_reviews
from habitlens.sources.schemas import APP_TABLES, PAGE_TABLES, SchemaMismatchError
from habitlens.sources.tables import scan_table
from habitlens.sources.vitals import read_metric_timeline
from habitlens.storage.store import Store
from tests.support import (
    AS_OF,
    make_input_table,
    at,
    make_checkin,
    commit,
    make_ios_review,
    make_page,
    physical_plan,
    read_records,
    make_vitals_reading,
    reopen_store,
    rows,
    table,
    write_tables,
)


def write_extracts(directory, **tables):
    return write_tables(directory, **dict.fromkeys(APP_TABLES, ()) | tables)


@pytest.mark.parametrize("name", PAGE_TABLES)
def test_pages_read_from_individual_json_files_match_extract(
    spark, data_root, tmp_path, name
):
    raw_pages = read_records(str(data_root / "sf0.001"), name)
    pages = [record for record in raw_pages if record["body"] and record["http_status"]]
    for record in pages:
        partition_cols = (
            column for column in record if column not in ("page_id", "body")
        )
        segments = (
            f"{column}={quote(str(record[column]), safe='')}"
            for column in partition_cols
        )
        partition_dir = tmp_path.joinpath(name, *segments)
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"{record['page_id']}.json").write_text(
            record["body"], encoding="utf-8"
        )
    assert rows(scan_table(spark, str(tmp_path), name)) == rows(
        table(spark, name, pages)
    )


def test_reads_edit_log_from_sheet_responses(spark, tmp_path):
    log_dir = tmp_path / "edit_log"
    log_dir.mkdir()
    (log_dir / "2.json").write_text(json.dumps({"values": [["2026-06-01", "ann"], []]}))
    (log_dir / "4.json").write_text(json.dumps({"values": [[7]]}))
    (log_dir / "5.json").write_text("{}")
    actual = rows(scan_table(spark, str(tmp_path), "edit_log"))
    assert actual == [(2, ["2026-06-01", "ann"]), (3, []), (4, ["7"])]

    # This response is intentionally truncated.
    (log_dir / "9.json").write_text('{"values": [["2026')
    with pytest.raises(Exception, match="malformed sheet response 9.json"):
        rows(scan_table(spark, str(tmp_path), "edit_log"))


def test_bad_pages_are_skipped_and_reported_with_reason(spark):
    body = json.dumps([commit("2026-06-01"), commit("2026-06-02")])
    # The second page is intentionally truncated after its first commit.
    raw_pages = [
        make_page(body),
        make_page(body[:-20]),
        make_page(body, http_status=None),
        make_page({}),
        make_page([]),
    ]
    pages = table(spark, "commit_pages", raw_pages)
    assert rows(read_commits(pages), "page_id", "pos") == [(1, 0), (1, 1)]
    reasons = rows(COMMIT_FEED.bad_pages(pages), "page_id", "reason")
    assert reasons == [(2, "malformed"), (3, "failed"), (4, "malformed")]


def test_fields_of_the_wrong_type_are_null(spark):
    records = [
        make_ios_review("r", rating) for rating in (4, 4.5, True, "five", [5], 10**12)
    ]
    reviews = read_ios_reviews(
        table(spark, "review_pages", [make_page({"data": records}, store="ios")])
    )
    assert [rating for _, rating in rows(reviews, "pos", "rating")] == [4] + [None] * 5

    raw_values = ["4.10E-3", "NaN", "Infinity", "1d", "0x1p3", " 1", "1\n"]
    records = [
        make_vitals_reading("2026-06-01", "anrRate", raw_value)
        for raw_value in raw_values
    ]
    pages = table(
        spark, "vitals_pages", [make_page({"rows": records}, metric="anrRate")]
    )
    values = rows(read_metric_timeline(pages), "pos", "value")
    assert [value for _, value in values] == [0.0041] + [None] * 6


@pytest.mark.parametrize(
    "change, complaint",
    [
        (lambda t: t.drop_columns("status"), "status: expected string, found none"),
        (lambda t: t.append_column("x", pa.array([1])), "x: expected no such column"),
        (
            lambda t: t.set_column(1, "user_id", pa.array(["1"])),
            "expected bigint, found string",
        ),
    ],
)
def test_load_rejects_schema_mismatch(store, tmp_path, change, complaint):
    input_dir = write_extracts(tmp_path / "in")
    activity = make_input_table("activity", [make_checkin(1, "2026-06-01")])
    pq.write_table(change(activity), f"{input_dir}/activity.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        load_source_tables(store, input_dir)
    assert not reopen_store(store).tables


def test_reload_overwrites_rows_unless_interrupted(store, tmp_path, monkeypatch):
    initial_dir = write_extracts(
        tmp_path / "a", activity=[make_checkin(1, "2026-06-01")], streaks=[{}]
    )
    reload_dir = write_extracts(
        tmp_path / "b", activity=[make_checkin(1, "2026-06-02")] * 2
    )
    load_source_tables(store, initial_dir)
    initial_counts = rows(count_loaded_rows(store))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "commit", raise_interrupt)
        load_source_tables(store, reload_dir)
    assert rows(count_loaded_rows(reopen_store(store))) == initial_counts

    load_source_tables(store, reload_dir)
    assert rows(count_loaded_rows(store), "table_name", "n") == [("activity", 2)]


def test_reports_prune_date_partitions_of_loaded_table(spark, store, tmp_path):
    activity = [
        make_checkin(1, "2026-01-01"),
        make_checkin(1, "2026-06-08 23:59"),
        make_checkin(2, "2026-06-09"),
    ]
    load_source_tables(store, write_extracts(tmp_path / "in", activity=activity))
    daily_df = daily_activity(scan_table(spark, store, "activity"), AS_OF)
    assert rows(daily_df, "dau", "checkins") == [(1, 1)]
    assert "PartitionFilters: [isnotnull(created_day" in physical_plan(daily_df)


def test_reads_tables_over_parallel_jdbc_connections(spark):
    # Derby ships with Spark and runs embedded, so no server or port is needed.
    url = "jdbc:derby:memory:app;create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for statement in (
        "CREATE TABLE people (id BIGINT, created_at TIMESTAMP, lang VARCHAR(9), unused INT)",
        "INSERT INTO people VALUES (1, '2026-03-08 02:30:00', 'en', 0), (90, NULL, NULL, 0)",
        "CREATE TABLE locations (cell VARCHAR(20), response VARCHAR(20))",
        "INSERT INTO locations VALUES ('1.000,2.003', '{}'), ('1.000,2.009', NULL), ('?', '{}')",
        "CREATE TABLE identities (id VARCHAR(9), meta VARCHAR(9))",
        "INSERT INTO identities VALUES ('0f', NULL), ('a7', '{}'), ('User-Z', '{}')",
        "CREATE TABLE streaks (user_id BIGINT, current_streak VARCHAR(9))",
    ):
        connection.createStatement().execute(statement)
    connection.close()
    database = Database(url, tables={"app_users": "people"}, connections=3)

    users = scan_table(spark, database, "app_users")
    assert rows(users) == [(1, at("2026-03-08 02:30"), "en"), (90, None, None)]
    assert "numPartitions=3" in physical_plan(users)
    cells = rows(scan_table(spark, database, "locations"), "cell")
    assert cells == [("1.000,2.003",), ("1.000,2.009",), ("?",)]
    identities = scan_table(spark, Database(url, text_ids=True), "identities")
    assert rows(identities, "id") == [("0f",), ("User-Z",), ("a7",)]
    with pytest.raises(SchemaMismatchError, match="current_streak.*longest_streak"):
        scan_table(spark, database, "streaks")
