"""Tests for decrypting stored snapshots and unpacking them into tables."""

import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from habitlens.jobs.publish import unpack_snapshots
from habitlens.plans import snapshots
from habitlens.snapshot import reading
from habitlens.snapshot.history import decrypt_snapshots, get_previous_document
from habitlens.snapshot.layout import SECTIONS
from tests.support import (
    KEY,
    OTHER_KEY,
    day,
    load_reference_documents,
    rows,
    reference_encrypt,
    table,
)

DATED_LISTS = "stickiness.series vitals.crash vitals.anr github.daily reachoutHistory.byDay".split()


def plain(text):
    return {"sealed": False, "payload": text}


def sealed(spark, text, key=KEY):
    return {"sealed": True, "payload": json.dumps(reference_encrypt(spark, text, key))}


@pytest.fixture(scope="module")
def documents(spark, sample_dir):
    return load_reference_documents(spark, sample_dir)


def test_previous_document_prefers_latest_encrypted_then_latest_readable_plaintext(
    spark,
):
    def get_previous_id(snapshot_rows, key):
        (row,) = get_previous_document(
            table(spark, "snapshots", snapshot_rows), key
        ).collect()
        return json.loads(row.document).get("n")

    # The last plaintext snapshot is intentionally truncated.
    snapshot_rows = [
        plain('{"n": 1}'),
        sealed(spark, '{"n": 2}'),
        plain('{"n": 3}'),
        plain('{"n": 4'),
    ]
    assert get_previous_id(snapshot_rows, KEY) == 2
    assert get_previous_id(snapshot_rows, None) == 3
    assert (
        get_previous_id([*snapshot_rows, sealed(spark, '{"n": 5}', OTHER_KEY)], KEY)
        == 3
    )
    assert get_previous_id([], KEY) is None


def test_dashboard_cards_match_document_metrics(spark, sample_dir, documents):
    cards = snapshots.dashboard_cards(spark, sample_dir).collect()
    assert sorted(card.snapshot_id for card in cards) == sorted(documents)
    for snapshot_id, *card in cards:
        document = documents[snapshot_id]
        if document is None:
            assert card == [False] + [None] * 10
            continue
        kpis = document["kpis"]
        mau_pct = Decimal(100 * kpis["mau30"]) / kpis["appOpens"]
        assert card == [
            True,
            document["generatedAt"],
            *(
                kpis[name]
                for name in ("appOpens", "accounts", "activationPct", "mau30")
            ),
            float(mau_pct.quantize(Decimal("0.1"), ROUND_HALF_UP)),
            kpis["dauLatest"],
            kpis["paying"],
            len(document["dau"]),
            (
                document["stores"]["ios"]["rating"]
                if "stores" in document
                else kpis["rating"]
            ),
        ]


def test_dashboard_cards_return_null_for_missing_fields(spark):
    kpis = '"kpis": {"appOpens": 0, "mau30": 3.0, "rating": 4}'
    payloads = ["{}", f"{{{kpis}}}", f'{{{kpis}, "stores": {{}}}}']
    snapshots_df = table(spark, "snapshots", map(plain, payloads))
    cards = reading.build_dashboard_cards(
        reading.parse_documents(decrypt_snapshots(snapshots_df))
    )
    assert rows(
        cards, "snapshot_id", "ok", "mau30", "mau_pct", "days_tracked", "store_rating"
    ) == [
        (1, True, None, None, None, None),
        (2, True, 3, None, None, 4.0),
        (3, True, 3, None, None, None),
    ]


def test_daily_series_match_documents(spark, sample_dir, documents):
    expected = {}
    for snapshot_id, document in documents.items():
        document = document or {}
        for section, names in (
            ("signups", "anonymous google apple"),
            ("dau", "dau checkins"),
        ):
            for date_str, *values in document.get(section, []):
                for name, value in zip(names.split(), values, strict=True):
                    expected[snapshot_id, f"{section}.{name}", day(date_str)] = value
        for path in DATED_LISTS:
            section, name = path.split(".")
            for date_str, value in dict(
                document.get(section, {}).get(name, [])
            ).items():
                expected[snapshot_id, path, day(date_str)] = value
    assert {
        row[:3]: row[3] for row in rows(snapshots.read_snapshot(spark, sample_dir))
    } == expected


def test_unpack_writes_typed_section_tables_and_reports_unreadable_snapshots(
    spark, store
):
    # Synthetic documents with duplicate and invalid dates.
    document = """{
        "dau": [["2026-06-01", 1, 2], ["2026-06-01", null], ["2026-02-30", 1, 1], [], 7],
        "github": {"daily": {"2026-06-01": 1, "soon": 2}, "perRepo": [["app", 3]], "total": 3},
        "vitals": "none", "funnel": [["Stage 1", 5]], "activityLogUrl": "u"}"""
    duplicate_key_document = '{"github": {"daily": {"2026-06-01": 1, "2026-06-01": 2}}}'
    snapshot_rows = [sealed(spark, document), plain(duplicate_key_document)]
    snapshot_rows += [sealed(spark, "{}", OTHER_KEY), plain("[]")]
    unpack_snapshots(store, table(spark, "snapshots", snapshot_rows), KEY)

    assert set(store.tables) == {*SECTIONS, "unreadable_snapshots"}
    assert rows(store.read("funnel")) == [(1, 0, "Stage 1", 5)]
    assert rows(store.read("activityLogUrl")) == [(1, "u")]
    assert rows(store.read("github"), "snapshot_id", "perRepo.name", "total")[0] == (
        1,
        ["app"],
        3,
    )
    unreadable = rows(store.read("unreadable_snapshots"), "snapshot_id", "reason")
    assert unreadable == [(3, "not_authentic"), (4, "not_a_json_object")]
    first_day = date(2026, 6, 1)
    assert rows(reading.extract_daily_series(store.read)) == [
        (1, "dau.checkins", first_day, None),
        (1, "dau.dau", first_day, None),
        (1, "github.daily", first_day, 1.0),
        (2, "github.daily", first_day, 2.0),
    ]
