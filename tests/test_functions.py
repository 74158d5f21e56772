"""Tests for rounding, date and JSON column expressions."""

import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from habitlens.functions import dates, json_text
from habitlens.functions.dates import Days
from habitlens.functions.ratios import percent, ratio
from tests.support import AS_OF, at, day, make_df


def evaluate(spark, expression, texts):
    return [
        row[0]
        for row in make_df(spark, "text string", zip(texts))
        .select(expression)
        .collect()
    ]


def assert_maps(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases), strict=True)) == cases


def test_percent_rounds_half_up(spark):
    pairs = [(971906, 1877120), (44, 774), (23, 80), (1, 0), (None, 3), (-23, 80)]
    actual = (
        make_df(spark, "n bigint, d bigint", pairs).select(percent("n", "d")).collect()
    )
    assert [row[0] for row in actual] == [51.8, 5.7, 28.8, None, None, -28.8]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 10**13), st.integers(1, 10**13)), min_size=20))
def test_ratio_matches_decimal_arithmetic(spark, pairs):
    actual = (
        make_df(spark, "n bigint, d bigint", pairs).select(ratio("n", "d", 3)).collect()
    )
    expected = [
        (Decimal(n) / d).quantize(Decimal("0.001"), ROUND_HALF_UP) for n, d in pairs
    ]
    assert [row[0] for row in actual] == list(map(float, expected))


def test_date_range_counts_back_from_run_time():
    assert Days.before(AS_OF, 30) == Days(day("2026-05-10"), day("2026-06-08"))
    assert Days.complete_weeks(AS_OF, 10) == Days(
        day("2026-03-30"), day("2026-06-01"), 7
    )
    assert Days.complete_weeks(at("2026-06-07 23:59"), 1).last == day("2026-05-25")
    assert len(Days.before(AS_OF, 8, step=7).with_lookback(30)) == 79


@pytest.mark.parametrize(
    "last, step", [("2025-12-31", 1), ("2026-01-09", 7), ("2026-01-09", 0)]
)
def test_date_range_rejects_unreachable_end_date(last, step):
    with pytest.raises(ValueError, match="do not lead"):
        Days(day("2026-01-01"), day(last), step)


def test_parse_date_prefix_returns_date_without_timezone_conversion(spark):
    cases = {
        "2026-06-09T23:59:59-11:00": date(2026, 6, 9),
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(["2026-02-29", "2026-6-9 1", " 2026-06-09", "0000-01-01"]),
        **dict.fromkeys(["2026", "", None]),
    }
    assert_maps(spark, dates.parse_date_prefix("text"), cases)


def test_parse_iso_converts_to_utc(spark):
    cases = {
        "2026-03-07T19:30:00-07:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-11-01T09:30:00.000001Z": datetime(2026, 11, 1, 9, 30, 0, 1),
        "2026-01-01T00:00:00+0530": datetime(2025, 12, 31, 18, 30),
        **dict.fromkeys(["2026-02-30T00:00:00Z", "12:00:00", "now", "2026", "", None]),
    }
    assert_maps(spark, dates.parse_iso(F.col("text")), cases)


def test_epoch_seconds_out_of_range_are_null(spark):
    cases = {
        "-1": at("1969-12-31 23:59:59"),
        **dict.fromkeys(["9" * 18, "9" * 30, "1.5", ""]),
    }
    assert_maps(spark, dates.parse_epoch_seconds(F.col("text")), cases)


def test_is_object_accepts_only_a_single_well_formed_object(spark):
    valid = [
        "{}",
        ' {"a": 1}\n',
        '{"a": 1, "a": 2}',
        '{"closed": false, "rejected": "x"}',
    ]
    invalid = [
        '{"a": 1',
        '{"a": 1}}',
        "{} {}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['{"a": 1,}', '{"a": "\t"}', "[{}]", "null", '"{}"', '""', "7", "", None]
    # Injection attempts crafted to close the parser's JSON wrapper early.
    invalid += [
        '{"a": 1}],"x":[1',
        '{}],"items":[{}',
        '{}]},"frame":{"items":[{}',
        "{}]}} x",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(spark, json_text.is_object("text"), cases)


@pytest.mark.parametrize(
    "schema, text",
    [
        ("array<struct<a: string>>", '[{"a": "x"}, [1], {"a": [2]}]'),
        (
            "struct<a: array<string>>",
            '{"a": ["x", 1], "items": [{"closed": true}], "b": {}}',
        ),
    ],
)
def test_truncated_json_parses_to_null(spark, schema, text):
    cases = {text[:length]: False for length in range(len(text))} | {text: True}
    assert_maps(spark, json_text.parse("text", schema).isNotNull(), cases)


def test_object_to_map_keeps_last_value_for_duplicate_key(spark):
    assert evaluate(spark, json_text.object_to_map("text"), ['{"a": 1, "a": "2"}']) == [
        {"a": '"2"'}
    ]


def test_schema_mismatch_does_not_affect_other_array_elements(spark):
    parsed = json_text.parse("text", "array<struct<a: struct<b: string>>>")
    text = '[{"a": {"b": 1}}, 7, {"a": []}, {"A": {"b": 2}}, {"a": {"b": "\\u00e9"}}]'
    assert evaluate(spark, parsed["a"]["b"], [text]) == [["1", None, None, None, "é"]]


def test_object_round_trip_preserves_json_types(spark):
    document = {
        "text": "12",
        "number": 12,
        "none": None,
        'odd "name"': [0.10, {"é": None}],
    }
    (members,) = evaluate(
        spark, json_text.object_to_map("text"), [json.dumps(document)]
    )
    assert {name: json.loads(text) for name, text in members.items()} == document

    members_df = make_df(spark, "name string, text string", members.items())
    (rebuilt,) = members_df.agg(json_text.json_object_agg("name", "text")).first()
    assert json.loads(rebuilt) == document


def test_entry_count_includes_nulls_and_skips_scalars(spark):
    cases = {
        "[null, [1, 2]]": 2,
        '{"a": null}': 1,
        "[]": 0,
        "{}": 0,
        '"[1]"': None,
        "null": None,
    }
    assert_maps(spark, json_text.entry_count("text"), cases)
