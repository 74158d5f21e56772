"""Small edge-case tables: window boundaries, nulls, duplicates, hot keys and malformed JSON.

All data here, including the malformed pages, is synthetic.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, time, timedelta
from random import Random
from typing import Any

from tests.support import (
    AS_OF,
    TODAY,
    commit,
    make_ios_review,
    make_page,
    make_vitals_reading,
)

# Offsets, in days before today, that fall on a window boundary.
_EDGE_DAYS = (-1, 0, 1, 2, 7, 8, 9, 10, 29, 30, 31)
_EDGE_DAYS += (71, 72, 89, 90, 91, 119, 120, 128, 140, 141, 190)
_AROUND_NOON = (time(11, 59, 59, 999999), time(12), time(12, 0, 0, 1))
_EDGE_TIMES = (time.min, time(2, 30), *_AROUND_NOON, time.max)
_LEAD_STATUSES = (None, "", " Queued ", "CONTACTED", "replied\t", "replied")
_METAS = (
    None,
    "{}",
    "null",
    '["provider"]',
    '{"provider": null}',
    '{"provider": ""}',
    '{"provider": "Google"}',
    '{"provider": "anonymous"}',
    '{"provider": "google"}',
    '{"provider": "google", "providers": [',
    '{"provider": "apple"}',
    '{"provider": "apple"} trailing',
    "{'provider': 'apple'}",
    '{"old": {"provider": "google"}}',
)
_TEXTS = (
    None,
    "",
    "  fine  ",
    "🌙" * 130,
    "çok iyi\nuygulama",
    "تطبيق رائع",
    "落ちる",
    "x" * 121,
)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    users = [
        {"id": n, "created_at": _maybe_null(rng, _random_edge_timestamp(rng))}
        for n in range(-3, 150)
    ]
    return {
        "app_users": users,
        "identities": [{"id": n, "meta": rng.choice(_METAS)} for n in range(5, 160)],
        "activity": _generate_activity(rng, users),
        "subscriptions": [
            {
                "user_id": _maybe_null(rng, rng.randrange(160)),
                "status": rng.choice([None, "", "free", "Free", "active", "expired"]),
                "created_at": _maybe_null(
                    rng, AS_OF - timedelta(days=rng.randrange(3))
                ),
            }
            for _ in range(150)
        ],
        "streaks": [
            {
                "current_streak": current,
                "longest_streak": rng.choice([None, 0, 30, 2**40]),
            }
            for current in (None, -1, 0, 1, 2, 3, 6, 7, 13, 14, 29, 30, 59, 60, 2**40)
        ],
        "locations": _generate_locations(rng),
        "commit_pages": _generate_commit_pages(rng),
        "review_pages": _generate_review_pages(rng),
        "vitals_pages": _generate_vitals_pages(rng),
        "edit_log": _generate_edit_log(rng),
        "leads": [
            {
                "lead_id": rng.choice([0, rng.randrange(60)]),
                "stage": rng.choice([None, -1, 0, 1, 2, 3, 3, 9]),
                "status": rng.choice(_LEAD_STATUSES),
                "market": rng.choice([None, "eu ", "UK", "APAC", "MENA"]),
            }
            for _ in range(120)
        ],
        "snapshots": _generate_snapshots(),
        "review_export": [
            {
                "written_at": _maybe_null(rng, _random_edge_timestamp(rng)),
                "rating": rng.choice([None, 0, 1, 1, 5, 6]),
                "replied_at": _maybe_null(rng, _random_edge_timestamp(rng)),
            }
            for _ in range(400)
        ],
    }


def _maybe_null(rng: Random, value: Any) -> Any:
    return None if rng.random() < 0.05 else value


def _random_edge_timestamp(rng: Random) -> datetime:
    day = TODAY - timedelta(days=rng.choice(_EDGE_DAYS))
    return datetime.combine(day, rng.choice(_EDGE_TIMES))


def _generate_activity(rng: Random, users: list[dict]) -> list[dict]:
    user_dates: list[tuple[int, date]] = []
    for user in rng.sample(users, 100):
        signup_date = (user["created_at"] or AS_OF).date()
        offsets = rng.sample([-1, 0, 1, 2, 3, 6, 7, 9, 10, 27, 28, 31, 32, 60, 61], 3)
        user_dates += [
            (user["id"], signup_date + timedelta(days=offset)) for offset in offsets
        ]
    for user_id, streak_length in enumerate(
        [2, 3, 6, 7, 13, 14, 29, 30, 59, 60, 135], start=20
    ):
        streak_end = TODAY - timedelta(days=rng.choice([0, 1, 2, 8, 9, 12]))
        user_dates += [
            (user_id, streak_end - timedelta(days=offset))
            for offset in range(streak_length)
        ]
        user_dates.append((user_id, streak_end + timedelta(days=rng.choice([2, 8, 9]))))
    user_dates += [
        (rng.randrange(100, 200), _random_edge_timestamp(rng).date())
        for _ in range(150)
    ]
    user_dates += [
        (7, date(1970, 1, 1)),
        (7, date(1969, 12, 31)),
        (8, date(2037, 1, 1)),
    ]
    user_dates += [
        (9, _random_edge_timestamp(rng).date()) for _ in range(len(user_dates) // 2)
    ]
    rng.shuffle(user_dates)
    statuses = ["on_time"] * 4 + [
        "late",
        "late",
        "missed",
        "menstruation",
        "Late",
        "",
        "é",
    ]
    categories = ["fajr", "asr", "isha", "Fajr", "witr", "", "🌙", "～"]

    def make_checkin(user_id: int, activity_date: date) -> dict:
        row = {"user_id": user_id, "activity_date": activity_date, "status": "late"}
        if not 20 <= user_id <= 30:
            row["status"] = rng.choice(statuses)
            row = {name: _maybe_null(rng, value) for name, value in row.items()}
        extra_fields = {
            "created_at": _random_edge_timestamp(rng),
            "category": rng.choice(categories),
        }
        return row | {
            name: _maybe_null(rng, value) for name, value in extra_fields.items()
        }

    return [make_checkin(*pair) for pair in user_dates]


def _generate_locations(rng: Random) -> list[dict]:
    countries = [None, "", "  ", "\t", " Aland", "Aland", "Åland", "aland", *"BCDEFGHI"]
    codes = [None, "AA"]
    responses = [
        json.dumps(
            {"country": rng.choice(countries), "country_code": rng.choice(codes)}
        )
        for _ in range(80)
    ]
    responses += [
        None,
        "",
        "[]",
        '{"country": "Aland"',
        '{"nearest": {"country": "Aland"}}',
    ]
    return [
        {"cell": f"{rng.uniform(-1, 1):.3f},{i / 30 - 1:.3f}", "response": response}
        for i, response in enumerate(responses)
    ]


def _generate_invalid_pages(body: Any, **request: Any) -> list[dict]:
    text = json.dumps(body)
    wrong_type_body = {} if isinstance(body, list) else [body]
    invalid_bodies = (
        None,
        "",
        "null",
        "<html>",
        text[:-1],
        text + "}",
        text + text,
        wrong_type_body,
    )
    failed_pages = [
        make_page(body, **request, http_status=status) for status in (None, 500)
    ]
    return [
        make_page(invalid_body, **request) for invalid_body in invalid_bodies
    ] + failed_pages


def _generate_commit_pages(rng: Random) -> list[dict]:
    timestamps = [
        None,
        "",
        "2026-02-30T00:00:00Z",
        "2026-6-1",
        "1970-01-01T00:00:00Z",
        "2025-06-14",
    ]
    timestamps += [
        "2025-06-15T23:59:59-11:00",
        "2026-03-11T00:00:00+14:00",
        "2026-06-09T01:00:00Z",
    ]
    malformed_commits = [None, 7, {}, {"commit": {"author": None}}, {"commit": "gone"}]

    def make_body() -> list:
        return [commit(rng.choice(timestamps)) for _ in range(8)] + rng.sample(
            malformed_commits, 1
        )

    repos = ["a/app", "a/app", "A/app", "b/app", "solo", "c/d/e", "f/"]
    valid_pages = [make_page(make_body(), repo=repo) for repo in repos] + [
        make_page([], repo="g/empty")
    ]
    return valid_pages + _generate_invalid_pages(make_body(), repo="h/refused")


def _generate_review_pages(rng: Random) -> list[dict]:
    def random_rating() -> int | None:
        return rng.choice([None, 0, 1, 2, 3, 4, 5, 5, 6])

    def random_review_id() -> str | None:
        return rng.choice(
            [None, "hot", "HOT", *(f"r{rng.randrange(90)}" for _ in range(6))]
        )

    def generate_ios_review() -> dict:
        created_at = _random_edge_timestamp(rng).isoformat() + rng.choice(
            ["Z", "-07:00", "+05:30"]
        )
        return make_ios_review(
            random_review_id(),
            random_rating(),
            title=rng.choice(_TEXTS),
            body=rng.choice(_TEXTS),
            territory=rng.choice([None, "", "AA", "aa"]),
            createdDate=rng.choice([created_at] * 5 + [None, "soon"]),
        )

    def generate_play_review() -> dict:
        seconds = str(int(_random_edge_timestamp(rng).replace(tzinfo=UTC).timestamp()))
        comment = {
            "userComment": {
                "text": rng.choice(_TEXTS),
                "starRating": random_rating(),
                "lastModified": {"seconds": rng.choice([seconds] * 5 + [None, "x"])},
                "deviceMetadata": {"productName": rng.choice([None, "", "P1", "P2"])},
            }
        }
        reply = {"developerComment": {}}
        no_reply = {"developerComment": None}
        comments = rng.choice(
            [
                [comment],
                [comment, reply],
                [comment, no_reply],
                [reply, comment],
                [],
                None,
            ]
        )
        return {
            "reviewId": random_review_id(),
            "authorName": _maybe_null(rng, "A."),
            "comments": comments,
        }

    pages = []
    for _ in range(45):
        links = {"next": rng.choice([None, "", "lost", *"abcdabcd"])}
        body = {
            "data": [generate_ios_review() for _ in range(4)],
            "reviews": [generate_play_review() for _ in range(9)],
        }
        pages.append(
            make_page(
                body | {"links": links},
                store=rng.choice(["ios", "ios", "ios", "play", "play", "web"]),
                pulled_at=AS_OF - timedelta(microseconds=rng.randrange(3)),
                page=rng.choice([1, 1, 2]),
                url=rng.choice("abcd"),
            )
        )
    self_linked_body = {"data": [generate_ios_review(), 7], "links": {"next": "loop"}}
    pages += [
        make_page(self_linked_body, store="ios", url="loop"),
        make_page({}, store="play"),
    ]
    pages += [make_page({"links": {"next": "broken"}}, store="ios")]
    pages += _generate_invalid_pages(
        {"data": [generate_ios_review()]}, store="ios", url="broken"
    )
    return pages + _generate_invalid_pages(
        {"reviews": [generate_play_review()]}, store="play"
    )


def _generate_vitals_pages(rng: Random) -> list[dict]:
    days = [
        "2026-03-11",
        "2026-05-10",
        "2026-05-11",
        "2026-06-07",
        "2026-06-08",
        "2026-06-00",
    ]
    days += ["2026-02-30", *(f"2026-05-{n}" for n in range(20, 28))]
    values = [None, "", "n/a", "0"]
    values += ["0.0047", "0.00474999", "0.00475", "0.0109", "10.95E-3", "0.00015"]

    def make_row(metric: str) -> dict:
        reading = make_vitals_reading(rng.choice(days), metric, rng.choice(values))
        other_metric = {"metric": "distinctUsers", "decimalValue": {"value": "9000"}}
        flat_metric = {"metric": metric, "value": "0.02"}
        base_metrics = reading["metrics"]
        empty_decimal = flat_metric | {"decimalValue": {}}
        variants = [
            base_metrics,
            base_metrics,
            [other_metric, *base_metrics, flat_metric],
            [flat_metric],
            [empty_decimal],
            None,
        ]
        return reading | {"metrics": rng.choice(variants)}

    pages = [
        make_page(
            {
                "rows": [make_row(metric) for _ in range(9)]
                + [{"startTime": {"year": 2026}}]
            },
            metric=metric,
            pulled_at=AS_OF - timedelta(hours=rng.randrange(2)),
        )
        for metric in ["crashRate", "anrRate", "slowStartRate"] * 4
    ]
    invalid_pages = _generate_invalid_pages(
        {"rows": [make_row("anrRate")]}, metric="anrRate"
    )
    return pages + [make_page({}, metric="crashRate")] + invalid_pages


def _generate_edit_log(rng: Random) -> list[dict]:
    cell_rng = Random(1)

    def random_timestamp() -> str | None:
        # Cover the night US daylight saving time starts, in steps around the session gap.
        timestamp = datetime(2026, 3, 7, 22) + timedelta(
            minutes=15 * rng.randrange(40), seconds=rng.choice([0, 0, 1])
        )
        invalid = [None, "", "Timestamp", "3/8/2026 10:00:00"]
        invalid += [" 2026-03-08", "2026-02-30 10:00:00"]
        date_only = ["2026-06-09", "2026-06-09 25:00:00"]
        valid = [str(timestamp), timestamp.isoformat() + ".999Z"]
        return rng.choice(valid * 8 + invalid + date_only)

    def make_cells() -> list:
        editor = rng.choice([None, "", "ann", "ann", "Ann", "bo"])
        event_type = rng.choice(
            [None, "", "edit", "edit", "note", "system", "System", "error"]
        )
        tab, cell, value = cell_rng.choices([None, "", "A1", "A1", "a1", "B2"], k=3)
        cells = [random_timestamp(), editor, tab, cell, "", "", value, event_type]
        return cells[: rng.choice([0, 1, 2, 7, 8, 8, 8])]

    return [{"cells": make_cells()} for _ in range(300)]


def _generate_snapshots() -> list[dict]:
    latest_valid_payload = {
        "kpis": {"rating": 4.5, "dauLatest": 11},
        "github": {"perRepo": [["app", 1], ["retired", 9]]},
        "stores": {"play": {"ratingAllTime": 0, "reviewsAllTime": 12}},
        "reachoutHistory": {
            "byDay": {"2024-01-01": 900, "2026-03-07": 500, "2026-03-08": 1}
        },
    }
    payloads = [
        (False, '{"kpis": {"rating": 1, "reviews": 1}}'),
        (False, json.dumps(latest_valid_payload)),
        (False, "[]"),
        (False, '{"kpis": {"rating": 2}'),
        (True, '{"iv": "AAAA", "ct": "AAAA"}'),
    ]
    return [
        {"written_at": AS_OF, "sealed": is_encrypted, "payload": text}
        for is_encrypted, text in payloads
    ]
