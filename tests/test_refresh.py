"""Tests for the refresh job: published output and fallback to previous data on source failure."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from habitlens.cli import main
from habitlens.execution import session_settings
from habitlens.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF
from habitlens.jobs import feeds, product, publish
from habitlens.jobs.refresh import SOURCE_PARTS, refresh
from habitlens.operators.engagement import STICKINESS_POINTS
from habitlens.operators.log_summary import LogSummary
from habitlens.plans import (
    audience,
    engagement,
    engineering,
    growth,
    retention,
    reviews,
    snapshots,
)
from habitlens.plans import sql_parts as sql
from habitlens.plans.outreach import LOG_DAILY_COUNTS_SQL
from habitlens.snapshot.writing import HISTORY_SOURCE
from habitlens.sources.schemas import APP_TABLES, USER_COLUMNS
from habitlens.sources.tables import scan_table
from habitlens.storage.store import Store
from tests.support import (
    AS_OF,
    KEY,
    OTHER_KEY,
    make_input_table,
    at,
    make_checkin,
    commit,
    with_read_counter,
    load_reference_documents,
    make_df,
    make_ios_review,
    reference_decrypt,
    make_page,
    read_records,
    make_vitals_reading,
    rows,
    run_sql,
    reference_encrypt,
    table,
    write_tables,
)

NOW = "2026-06-09T12:00:00.000Z"
LATER = at("2026-06-09 18:00")


def disable_sources_except(*names):
    return dict.fromkeys(SOURCE_PARTS.keys() - set(names))


def make_plaintext_snapshot_rows(document):
    return [{"sealed": False, "payload": json.dumps(document)}]


def read_published_document(store, key=None):
    """Read the published snapshot as the dashboard would, decrypting it if a key is given."""
    content = json.loads(
        Path(publish.published_path(store, key)).read_text(encoding="utf-8")
    )
    return json.loads(reference_decrypt(store.spark, content, key)) if key else content


def expected_document(input_dir, previous):
    """Build the expected result of a full refresh in Python from the plans' SQL statements."""

    def query_lists(statement, columns, order_by):
        list_sql = f"SELECT list(row({columns}) ORDER BY {order_by}) FROM ({statement})"
        _, [(records,)] = run_sql(input_dir, list_sql)
        return [[str(v) if isinstance(v, date) else v for v in row] for row in records]

    def query_dicts(names, *query_args):
        return [
            dict(zip(names.split(), row, strict=True))
            for row in query_lists(*query_args)
        ]

    (kpis,) = query_dicts(
        """appOpens accounts activationPct mau30 checkins24 paying dauLatest prayedEver
           leaked active30""",
        f"FROM ({growth.KPI_TOTALS_SQL}) POSITIONAL JOIN ({growth.KPI_RATES_SQL})",
        """app_opens, accounts, activation_pct, mau30, checkins24, paying, dau_latest, activated,
           leaked, active30_pct""",
        "app_opens",
    )
    streaks = query_lists(
        engagement.STREAK_DISTRIBUTION_SQL,
        "total_users, streak_ge7, pct_ge7, streak_ge30, pct_ge30, max_longest_streak",
        "ord",
    )[0]
    (stickiness,) = query_dicts(
        "dauMau dau mau", engagement.STICKINESS_SQL, "dau_mau, dau, mau", "dau"
    )
    commits = dict(query_lists(engineering.COMMITS_DAILY_SQL, "day, n", "day"))
    ios, play = query_lists(
        reviews.REFRESH_STORE_REVIEWS_SQL, "rating, reviews, dist", "store"
    )
    edits = dict(query_lists(LOG_DAILY_COUNTS_SQL, "day, n", "day"))
    history = previous["reachoutHistory"]["byDay"]

    def get_recent_reviews(app_store, names, columns):
        query = f"""SELECT *, left(coalesce(body, ''), 120) AS excerpt FROM {sql.LATEST_REVIEWS}
                    WHERE store = '{app_store}'
                      AND (store = 'ios' OR written_at >= '2026-06-02 12:00')"""
        return query_dicts(names, query, columns, sql.FEED_ORDER)[:6]

    def get_daily_rates(metric):
        return query_lists(
            f"{engineering.VITALS_SERIES_SQL} AND metric = '{metric}'",
            "day, rate",
            "day",
        )

    return previous | {
        "generatedAt": NOW,
        "kpis": kpis | {name: previous["kpis"][name] for name in ("rating", "reviews")},
        "signups": query_lists(
            growth.SIGNUPS_BY_PROVIDER_SQL, "day, anonymous, google, apple", "day"
        ),
        "dau": query_lists(engagement.DAILY_ACTIVITY_SQL, "day, dau, checkins", "day"),
        "outcomes": query_lists(engagement.OUTCOME_DISTRIBUTION_SQL, "label, n", "ord"),
        "activationByType": query_lists(
            growth.ACTIVATION_BY_PROVIDER_SQL,
            "upper(provider[1]) || provider[2:], pct, n",
            "provider = 'apple', provider",
        ),
        "cohort": query_lists(growth.ACTIVATION_BY_MONTH_SQL, "label, pct", "month"),
        "retention": query_dicts(
            "cohortWeek size d1 d7 d30",
            retention.COHORT_RETENTION_SQL,
            "cohort_week, size, d1, d7, d30",
            "cohort_week",
        ),
        "geo": {
            "countries": query_lists(audience.TOP_COUNTRIES_SQL, "country, cnt", "ord"),
            "countries_pct": query_lists(
                audience.TOP_COUNTRIES_SQL, "country, pct", "ord"
            ),
            "languages": [],
        },
        "streaks": {
            "buckets": query_dicts(
                "label users", engagement.STREAK_DISTRIBUTION_SQL, "label, users", "ord"
            ),
            "total_users": streaks[0],
            "streak_ge7": {"users": streaks[1], "pct": streaks[2]},
            "streak_ge30": {"users": streaks[3], "pct": streaks[4]},
            "max_longest_streak": streaks[5],
        },
        "stickiness": {
            **stickiness,
            "series": query_lists(
                engagement.STICKINESS_SERIES_SQL, "week_end, dau_mau", "week_end"
            ),
        },
        "engagement": {
            "byPrayer": query_lists(
                engagement.CATEGORY_QUALITY_SQL,
                "category, total, on_time_pct, late_pct, missed_pct",
                "ord",
            )
        },
        "github": {
            "daily": commits,
            "perRepo": query_lists(engineering.COMMITS_PER_REPO_SQL, "name, n", "repo"),
            "total": sum(commits.values()),
            "activeDays": len(commits),
        },
        "stores": {
            "ios": {
                "rating": ios[0],
                "reviews": ios[1],
                "dist": dict(zip("12345", ios[2], strict=True)),
                "recent": get_recent_reviews(
                    "ios",
                    "rating title body territory",
                    "rating, title, excerpt, territory",
                ),
            },
            "play": {
                "ratingAllTime": previous["stores"]["play"]["ratingAllTime"] or 4.82,
                "reviewsAllTime": previous["stores"]["play"]["reviewsAllTime"] or 94261,
                "ratingLast7d": play[0],
                "distLast7d": dict(zip("12345", play[2], strict=True)),
                "recent": get_recent_reviews(
                    "play",
                    "rating text device author",
                    "rating, excerpt, device, author",
                ),
            },
            "pulledAt": NOW,
        },
        "reachoutHistory": {
            "byDay": {
                d: max(history.get(d, 0), edits.get(d, 0)) for d in history | edits
            },
            "liveUpdatedAt": NOW,
            "source": HISTORY_SOURCE,
        },
        "vitals": {
            "crash": get_daily_rates("crashRate"),
            "anr": get_daily_rates("anrRate"),
            "pulledAt": NOW,
        },
    }


def read_latest_document(spark, input_dir, sealed):
    snapshot_rows = read_records(input_dir, "snapshots")
    latest_id = max(
        row["snapshot_id"] for row in snapshot_rows if row["sealed"] == sealed
    )
    return load_reference_documents(spark, input_dir)[latest_id]


def assert_section_summary_matches(summary_rows, document, fresh_sections):
    assert {row.section: json.loads(row.doc) for row in summary_rows} == document
    assert {row.section for row in summary_rows if row.state == "fresh"} == set(
        fresh_sections
    )
    for row in summary_rows:
        value = document[row.section]
        assert row.entries == (len(value) if isinstance(value, list | dict) else None)


def test_full_refresh_merges_all_sections_into_encrypted_snapshot(spark, sample_dir):
    expected = expected_document(
        sample_dir, read_latest_document(spark, sample_dir, sealed=True)
    )
    fresh_sections = expected.keys() - {
        "reviews",
        "funnel",
        "reachout",
        "activityLogUrl",
    }
    assert_section_summary_matches(
        snapshots.refresh_snapshot(spark, sample_dir).collect(),
        expected,
        fresh_sections,
    )


def test_degraded_refresh_carries_forward_unavailable_sections(spark, sample_dir):
    def flatten_stores(document):
        stores = {f"stores.{name}": value for name, value in document["stores"].items()}
        return {
            name: value for name, value in document.items() if name != "stores"
        } | stores

    previous = read_latest_document(spark, sample_dir, sealed=False)
    refreshed = flatten_stores(expected_document(sample_dir, previous))
    fresh_sections = [
        "generatedAt",
        "github",
        "reachoutHistory",
        "stores.play",
        "stores.pulledAt",
    ]
    expected = flatten_stores(previous) | {
        name: refreshed[name] for name in fresh_sections
    }
    assert_section_summary_matches(
        snapshots.refresh_degraded(spark, sample_dir).collect(),
        expected,
        fresh_sections,
    )


def test_first_run_on_empty_tables_writes_explicit_nulls(spark, empty_dir):
    (snapshot,) = snapshots.write_snapshot(spark, empty_dir).collect()
    document = json.loads(snapshot.document)
    assert set(document) == {
        *SOURCE_PARTS["database"],
        "generatedAt",
        "reachoutHistory",
    }
    assert (snapshot.sealed, snapshot.sections) == (True, 13)
    assert document["dau"] == document["retention"] == []
    assert (
        document["kpis"].items()
        >= {"appOpens": 0, "rating": None, "active30": None}.items()
    )
    assert document["stickiness"]["series"][-1] == ["2026-06-08", None]
    assert document["reachoutHistory"]["byDay"] == {}


def test_reports_every_failed_or_skipped_source(spark, tmp_path):
    previous = {
        "github": 1,
        "stores": {"ios": 2, "web": [None]},
        "a.b": {"c": None},
        "": None,
    }
    input_dir = write_tables(
        tmp_path / "in",
        snapshots=make_plaintext_snapshot_rows(previous),
        commit_pages=[make_page([], http_status=403, repo="a/b")],
        review_pages=[make_page({}, store="play"), make_page(None, store="ios")],
        vitals_pages=[
            make_page(
                {"rows": [make_vitals_reading("2026-06-01", "anrRate", None)]},
                metric="anrRate",
            )
        ],
    )
    store = refresh(
        spark, input_dir, str(tmp_path / "out"), AS_OF, sources={"sheet": None}
    )

    reasons = store.notes["reasons"]
    assert all(
        "PATH_NOT_FOUND" in reasons.pop(section) for section in SOURCE_PARTS["database"]
    )
    assert reasons == {
        "github": "skipped: no good page",
        "stores.ios": "skipped: no good page",
        "reachoutHistory.byDay": "skipped: sheet is not configured",
        "vitals.crash": "skipped: no reading in the window",
    }
    play = {
        "ratingAllTime": 4.82,
        "reviewsAllTime": 94261,
        "ratingLast7d": None,
        "recent": [],
    }
    play["distLast7d"] = dict.fromkeys("12345", 0)
    assert read_published_document(store) == previous | {
        "generatedAt": NOW,
        "stores": previous["stores"] | {"play": play, "pulledAt": NOW},
        "vitals": {"crash": [], "anr": [["2026-06-01", None]], "pulledAt": NOW},
    }
    assert store.notes["states"]["github"] == "carried"
    assert rows(store.read("bad_commit_pages"), "reason") == [("failed",)]


def test_reruns_interrupts_and_wrong_keys_preserve_published_snapshot(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    initial_dir = write_tables(
        tmp_path / "a",
        snapshots=make_plaintext_snapshot_rows({"funnel": [["x", 1]]}),
        edit_log=[{"cells": ["2026-06-01"]}] * 2,
    )
    trimmed_dir = write_tables(
        tmp_path / "b", edit_log=[{"cells": [f"2026-06-0{n}"]} for n in (1, 2)]
    )

    def run_refresh(input_dir, key=KEY):
        return refresh(
            spark, input_dir, output_dir, AS_OF, key, disable_sources_except("sheet")
        )

    first_run = run_refresh(initial_dir)
    rerun = run_refresh(initial_dir)
    assert read_published_document(first_run, KEY) == read_published_document(
        rerun, KEY
    )
    files = (Path(publish.published_path(store, KEY)) for store in (first_run, rerun))
    envelopes = [file.read_text() for file in files]
    assert json.loads(envelopes[0])["iv"] != json.loads(envelopes[1])["iv"]

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "commit", raise_interrupt)
        run_refresh(trimmed_dir)
    with pytest.raises(publish.UnreadableSnapshotError):
        run_refresh(trimmed_dir, OTHER_KEY)
    assert Store(spark, output_dir).version == rerun.version

    resumed_document = read_published_document(run_refresh(trimmed_dir), KEY)
    assert resumed_document["funnel"] == [["x", 1]]
    assert resumed_document["reachoutHistory"]["byDay"] == {
        "2026-06-01": 2,
        "2026-06-02": 1,
    }


def test_refresh_succeeds_after_key_rotation(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", snapshots=make_plaintext_snapshot_rows({"funnel": []})
    )
    output_dir = str(tmp_path / "out")
    store = refresh(spark, input_dir, output_dir, AS_OF, KEY, disable_sources_except())
    with pytest.raises(publish.UnreadableSnapshotError, match="not_authentic"):
        publish.reencrypt_snapshot(store, OTHER_KEY, KEY)

    main(["reseal", output_dir])
    store = refresh(
        spark, str(tmp_path), output_dir, AS_OF, OTHER_KEY, disable_sources_except()
    )
    assert read_published_document(store, OTHER_KEY) == {
        "funnel": [],
        "generatedAt": NOW,
    }


@pytest.mark.parametrize("damaged", ["", '{"funnel": ['])
def test_corrupt_published_snapshot_fails_refresh(spark, tmp_path, damaged):
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    file = Path(
        publish.published_path(
            refresh(
                spark, input_dir, output_dir, AS_OF, sources=disable_sources_except()
            )
        )
    )
    # Simulate corruption. Empty the checksum file so the read reaches the corrupt content.
    file.write_text(damaged)
    file.with_name(f".{file.name}.crc").write_text("")
    with pytest.raises(publish.UnreadableSnapshotError):
        refresh(spark, input_dir, output_dir, AS_OF, sources=disable_sources_except())
    assert file.read_text() == damaged


def test_rejects_unknown_source(spark, tmp_path):
    with pytest.raises(ValueError, match="vitls"):
        refresh(spark, str(tmp_path), str(tmp_path), AS_OF, sources={"vitls": None})


def test_core_sections_fail_together_and_others_fail_independently(spark, tmp_path):
    def run_refresh(name, as_of, missing_table=None, **table_rows):
        tables = {
            table: table_rows.get(table, ())
            for table in APP_TABLES
            if table != missing_table
        }
        input_dir = write_tables(tmp_path / name, **tables)
        return refresh(
            spark,
            input_dir,
            str(tmp_path / "out"),
            as_of,
            sources=disable_sources_except("database"),
        )

    locations = [{"response": '{"country": "A"}'}]
    complete = run_refresh(
        "complete", AS_OF, activity=[make_checkin(1, "2026-06-01")], locations=locations
    )

    no_core = run_refresh("no-core", LATER, missing_table="subscriptions")
    assert all(
        no_core.tables[name] == complete.tables[name] for name in product.RESULT_TABLES
    )
    assert read_published_document(no_core) == read_published_document(complete) | {
        "generatedAt": "2026-06-09T18:00:00.000Z"
    }

    no_geo = run_refresh("no-geo", LATER, missing_table="locations")
    assert no_geo.notes["reasons"].keys() & SOURCE_PARTS["database"] == {"geo"}
    assert rows(no_geo.read("top_countries"), "country", "as_of") == [("A", AS_OF)]
    assert rows(no_geo.read("kpi_totals"), "activated", "as_of") == [(0, LATER)]
    assert rows(no_geo.read("daily_activity")) == []
    assert (
        read_published_document(no_geo)["geo"]
        == read_published_document(complete)["geo"]
    )


def test_stored_feed_results_are_retained_when_fetch_has_no_usable_data(spark, store):
    previous = make_df(spark, "document string", [("{}",)])

    def ingest_feeds(as_of, status, metrics):
        commits = [make_page([commit("2026-06-01")], repo="a/b", http_status=status)]
        ios = [
            make_page(
                {"data": [make_ios_review("r", 4)]}, store="ios", http_status=status
            )
        ]
        vitals = [
            make_page(
                {"rows": [make_vitals_reading("2026-06-01", m, "0.01")]}, metric=m
            )
            for m in metrics
        ]
        edits = [{"cells": ["2026-06-01"]} for _ in metrics]
        review_pages = table(spark, "review_pages", ios)
        outcome = (
            feeds.stage_commit_activity(
                store, table(spark, "commit_pages", commits), as_of
            )
            + feeds.stage_store_reviews(store, "ios", review_pages, previous, as_of)
            + feeds.stage_vitals(store, table(spark, "vitals_pages", vitals), as_of)
            + feeds.stage_outreach_history(
                store, table(spark, "edit_log", edits), previous, as_of
            )
        )
        store.commit(*outcome.tables)

    ingest_feeds(AS_OF, 200, ["anrRate", "crashRate"])
    ingest_feeds(LATER, 500, ["crashRate"])
    assert rows(store.read("commit_activity"), "n", "as_of") == [(1, AS_OF)] * 4
    assert rows(store.read("store_ios"), "rating", "as_of") == [(4.0, AS_OF)]
    as_of_by_metric = dict(rows(store.read("vitals"), "metric", "as_of"))
    assert as_of_by_metric == {"anrRate": AS_OF, "crashRate": LATER}
    assert store.read("vitals").count() == 2
    assert rows(store.read("outreach_history"), "live_n", "n", "as_of") == [
        (1, 2, LATER)
    ]
    assert rows(store.read("bad_ios_pages"), "reason") == [("failed",)]


def test_renamed_source_column_falls_back_to_previous_metrics(spark, tmp_path):
    previous = {"kpis": {"mau30": 7}, "github": {"total": 3}}
    tables = dict.fromkeys(APP_TABLES, ())
    input_dir = write_tables(
        tmp_path / "in", snapshots=make_plaintext_snapshot_rows(previous), **tables
    )
    for name, column, record in (
        ("activity", "user_id", make_checkin(1, "2026-06-08")),
        ("commit_pages", "repo", make_page([], repo="a/b")),
    ):
        renamed = make_input_table(name, [record]).rename_columns({column: "renamed"})
        pq.write_table(renamed, f"{input_dir}/{name}.parquet")
    store = refresh(
        spark,
        input_dir,
        str(tmp_path / "out"),
        AS_OF,
        None,
        disable_sources_except("database", "commits"),
    )
    assert read_published_document(store) == previous | {"generatedAt": NOW}
    assert store.notes["states"]["kpis"] == "carried"
    assert "user_id: expected bigint, found none" in store.notes["reasons"]["kpis"]


def test_refresh_tolerates_duplicate_json_keys_regardless_of_session_config(
    spark, tmp_path
):
    payload = '{"funnel": 1, "funnel": [["a", 1]], "x": {"a": 1, "a": 2}}'
    input_dir = write_tables(
        tmp_path / "in", snapshots=[{"sealed": False, "payload": payload}]
    )
    with session_settings(spark, dict.fromkeys(ALLOW_DUPLICATE_KEYS_CONF, "false")):
        json_by_section = dict(
            rows(snapshots.refresh_degraded(spark, input_dir), "section", "doc")
        )
    assert (json_by_section["funnel"], json_by_section["x"]) == ('[["a",1]]', '{"a":2}')


def test_staging_reads_activity_log_twice_and_each_page_once(
    spark, store, tmp_path, monkeypatch
):
    tables = dict.fromkeys(APP_TABLES, ()) | {
        "activity": [make_checkin(1, "2026-06-08")]
    }
    input_dir = write_tables(tmp_path / "in", **tables)
    rows_read = spark.sparkContext.accumulator(0)
    previous = make_df(spark, "document string", [("{}",)])
    monkeypatch.setattr(
        product,
        "scan_checked",
        lambda *args, **_: with_read_counter(scan_table(*args), rows_read),
    )
    assert not product.stage_product_metrics(store, input_dir, previous, AS_OF).reasons
    assert rows_read.value == 2

    def make_page_df(name, body, **request):
        return with_read_counter(
            table(spark, name, [make_page(body, **request)]), rows_read
        )

    feeds.stage_commit_activity(
        store, make_page_df("commit_pages", [], repo="a/b"), AS_OF
    )
    feeds.stage_vitals(store, make_page_df("vitals_pages", {}, metric="anrRate"), AS_OF)
    ios_pages = make_page_df("review_pages", {}, store="ios")
    feeds.stage_store_reviews(store, "ios", ios_pages, previous, AS_OF)
    assert rows_read.value == 2 + 3


def test_end_to_end_refresh_reads_each_page_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def scan_with_counter(*args, **_):
        return with_read_counter(scan_table(*args), rows_read)

    monkeypatch.setattr("habitlens.jobs.refresh.scan_checked", scan_with_counter)
    disabled_sources = dict.fromkeys(["database", "sheet", "play"])
    with session_settings(spark, dict.fromkeys(ALLOW_DUPLICATE_KEYS_CONF, "false")):
        store = refresh(
            spark, awkward_dir, str(tmp_path / "out"), AS_OF, KEY, disabled_sources
        )
    assert {"github", "stores.ios"} <= set(store.notes["fresh_parts"])
    page_tables = ["commit_pages", "review_pages", "vitals_pages"]
    assert rows_read.value == sum(
        len(read_records(awkward_dir, name)) for name in page_tables
    )


def test_stickiness_and_its_series_are_computed_together(
    spark, store, tmp_path, monkeypatch
):
    activity = [make_checkin(user_id, "2026-06-08") for user_id in (1, 1, None)] + [
        make_checkin(2, "2026-06-07"),
        {},
    ]
    input_dir = write_tables(
        tmp_path / "in", **dict.fromkeys(APP_TABLES, ()) | {"activity": activity}
    )
    original_series = LogSummary.stickiness_series
    points_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        LogSummary,
        "stickiness_series",
        lambda self: with_read_counter(original_series(self), points_read),
    )
    previous = make_df(spark, "document string", [("{}",)])
    store.commit(
        *product.stage_product_metrics(store, input_dir, previous, AS_OF).tables
    )
    assert points_read.value == STICKINESS_POINTS
    assert rows(store.read("stickiness"), "dau", "mau") == [(1, 2)]


def test_outreach_history_replay_is_idempotent(spark, store):
    document = json.dumps({"reachoutHistory": {"byDay": {"2026-06-01": 1}}})
    previous = make_df(spark, "document string", [(document,)])
    edit_log = table(
        spark, "edit_log", [{"cells": [f"2026-06-0{n}"]} for n in (1, 1, 2)]
    )
    for _ in range(2):
        store.commit(
            *feeds.stage_outreach_history(store, edit_log, previous, AS_OF).tables
        )
        actual = rows(store.read("outreach_history"), "history_n", "live_n", "n")
        assert actual == [(1, 2, 2), (None, 1, 1)]


def test_cli_migrates_existing_dashboard(spark, tmp_path, capsys):
    cli_args = ["--text-ids"]
    records = {
        "app_users": [{"created_at": "2026-06-01"}],
        "activity": [make_checkin(1, "2026-06-02")],
    }
    for name in APP_TABLES:
        extract = make_input_table(name, records.get(name, []))
        if user_col := USER_COLUMNS.get(name):
            text_ids = pa.array(
                [f"user-{n}" for n in extract[user_col].to_pylist()], pa.string()
            )
            extract = extract.drop_columns(user_col).append_column(user_col, text_ids)
        pq.write_table(extract, tmp_path / f"their_{name}.parquet")
        cli_args += ["--table", name, f"their_{name}"]
    history = {
        "funnel": [],
        "reachoutHistory": {"byDay": {"2026-06-01": 5, "2026-06-02": 1}},
    }
    encrypted_path = tmp_path / "served.json"
    counts_path = tmp_path / "counts.json"
    encrypted_path.write_text(
        json.dumps(reference_encrypt(spark, json.dumps(history)), indent=2)
    )
    counts_path.write_text(json.dumps({"byDay": {"2026-06-01": 2, "2026-06-02": 3}}))
    write_tables(
        tmp_path, commit_pages=[make_page([commit("2026-06-01")], repo="a/app")]
    )

    output_dir = str(tmp_path / "out")
    cli_args += [
        "refresh",
        str(tmp_path),
        output_dir,
        "--sealed-file",
        str(encrypted_path),
    ]
    main(
        [
            *cli_args,
            "--source",
            "sheet",
            str(counts_path),
            "--repo",
            "z/app",
            "--repo",
            "a/app",
        ]
    )
    assert json.loads(capsys.readouterr().out)["started_from"] == "sealed file"
    document = read_published_document(Store(spark, output_dir), KEY)
    assert document["funnel"] == []
    assert document["retention"][0]["d1"] == document["kpis"]["activationPct"] == 100
    assert document["github"]["perRepo"] == [["app", 0], ["app", 1]]
    assert document["reachoutHistory"]["byDay"] == {"2026-06-01": 5, "2026-06-02": 3}


@pytest.mark.parametrize(
    "plain, origin", [('{"reachoutHistory": 1}', "plain file"), ("[", "empty")]
)
def test_unreadable_standalone_files_are_skipped_and_not_modified(
    spark, tmp_path, plain, origin
):
    # Simulate a lost encryption key and a truncated counts file.
    undecryptable = json.dumps(reference_encrypt(spark, "{}", OTHER_KEY))
    contents = {
        "sealed.json": undecryptable,
        "plain.json": plain,
        "counts.json": '{"byDay": {"2026',
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    *snapshot_paths, counts_path = (str(tmp_path / name) for name in contents)
    sources = disable_sources_except() | {"sheet": counts_path}
    store = refresh(
        spark,
        str(tmp_path),
        f"{tmp_path}/out",
        AS_OF,
        KEY,
        sources,
        None,
        *snapshot_paths,
    )
    assert store.notes["started_from"] == origin
    assert "no readable counts" in store.notes["reasons"]["reachoutHistory.byDay"]
    assert read_published_document(store, KEY).get("reachoutHistory") == (
        1 if origin == "plain file" else None
    )
    assert (tmp_path / "sealed.json").read_text() == undecryptable
