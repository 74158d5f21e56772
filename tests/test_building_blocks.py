"""Tests for the general-purpose operators used to build reports."""

from datetime import timedelta
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from habitlens.functions.dates import Days
from habitlens.operators import filters, joins, merging, ordering, presence, shaping
from tests.support import TODAY, day, make_df, rows

counts_by_day = st.dictionaries(st.integers(0, 5), st.integers(0, 9))


def test_status_filters_drop_null_status(spark):
    statuses = make_df(
        spark, "status string", [("free",), ("active",), ("trial",), (None,)]
    )
    assert rows(filters.filter_by_status(statuses, exclude=["free"])) == [
        ("active",),
        ("trial",),
    ]
    assert rows(filters.filter_by_status(statuses, ["free", "trial"], ["trial"])) == [
        ("free",)
    ]


def test_densify_returns_exactly_the_grid_keys(spark):
    counts = make_df(
        spark, "k string, n bigint, mean double", [("a", 2, 0.5), ("z", 1, 1.0)]
    )
    dense = joins.densify(
        counts, joins.create_key_grid(spark, k=["a", "b"]), zeros=["n"]
    )
    assert rows(dense) == [("a", 2, 0.5), ("b", 0, None)]


@pytest.mark.parametrize("step, window", [(1, 1), (1, 30), (7, 30), (7, 3)])
def test_join_trailing_anchors_matches_range_join(spark, step, window):
    dates = [TODAY + timedelta(days=offset) for offset in range(-70, 5)]
    anchors = [TODAY - timedelta(days=i * step) for i in range(5)]
    dates_df = make_df(spark, "d date", zip([*dates, None]))
    result = joins.join_trailing_anchors(
        dates_df, "d", Days.ending(TODAY, 5, step), window
    )
    expected = [(d, a) for d in dates for a in anchors if 0 <= (a - d).days < window]
    assert rows(result) == sorted(expected)


def test_salted_join_matches_left_join(spark):
    keys = [1] * 400 + [2] * 200 + [None] * 100 + list(range(3, 300))
    facts = make_df(spark, "id bigint, k bigint", enumerate(keys))
    lookup = make_df(
        spark, "k bigint, v string", zip([1, 1, 5, None, 0], "abcde", strict=True)
    )
    joined = joins.salted_join(facts, lookup, "k", "id")
    assert rows(joined) == rows(facts.join(lookup, "k", "left"))


def test_bitmaps_and_bitmap_blocks_match_python_sets(spark):
    rng = Random(1)
    boundary_slots = [-65, -64, -1, 0, 1, 62, 63, 64, 65, 127, 128, 129, 130, 200]
    slots_by_user = {user: set(rng.sample(boundary_slots, 4)) for user in range(12)}
    pairs = [
        (user, slot)
        for user, slots in slots_by_user.items()
        for slot in [*slots, *slots, None]
    ]
    activity = make_df(spark, "user_id bigint, slot int", pairs)
    low, high = F.col("low"), F.col("high")

    def with_ranges(df):
        with_low = df.withColumn("low", F.explode(F.lit(boundary_slots)))
        return with_low.withColumn("high", F.explode(F.lit(boundary_slots)))

    def get_slots_in_range(user, first, last):
        return [slot for slot in slots_by_user[user] if first <= slot <= last]

    bitmap = presence.Bitmap("seen", 130)
    bitmaps = with_ranges(activity.groupBy("user_id").agg(*bitmap.of(F.col("slot"))))
    range_counts = bitmaps.select("user_id", low, high, bitmap.count_between(low, high))
    for user, first, last, count in range_counts.collect():
        assert count == len(get_slots_in_range(user, max(first, 0), min(last, 129)))

    blocks = presence.build_bitmap_blocks(activity, F.col("slot"))
    grouped = with_ranges(blocks).groupBy("user_id", low, high)
    for user, first, last, has_slot in grouped.agg(
        presence.any_slot_between(low, high)
    ).collect():
        assert has_slot == bool(get_slots_in_range(user, first, last))
    assert rows(presence.explode_set_slots(blocks)) == sorted(
        {p for p in pairs if p[1] is not None}
    )


def test_bucket_labels_match_boundaries(spark):
    assert list(shaping.build_bucket_conditions("n", [0, 1, 3, 10])) == [
        "0",
        "1-2",
        "3-9",
        "10+",
    ]


def test_ranks_break_ties_and_put_nulls_last(spark):
    values = [(None, 2), ("b", 2), ("a", 2), ("c", 3), ("d", None)]
    counts = make_df(spark, "k string, n bigint", values)
    assert rows(ordering.top_k(counts, "n", 3, ["k"]), "ord", "k") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]
    ordered = rows(ordering.order_by_list(counts, "k", ["d", "x", "b"]), "ord", "k")
    assert [k for _, k in ordered] == ["d", "b", "a", "c", None]


def test_peak_point_prefers_earliest_tie_and_latest_point_defaults_when_empty(spark):
    values = [("2026-01-03", 5), ("2026-01-02", 5), ("2026-01-09", 0)]
    series = make_df(spark, "day date, n bigint", values)
    assert rows(ordering.get_peak_point(series, "n")) == [(day("2026-01-02"), 5)]
    assert rows(ordering.get_latest_point(series, "n", F.lit(7))) == [
        (day("2026-01-09"), 0)
    ]
    assert rows(ordering.get_latest_point(series.limit(0), "n", F.lit(7))) == [
        (None, 7)
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(counts_by_day, counts_by_day)
def test_merge_max_is_commutative_and_idempotent(spark, history, live):
    a, b = (
        make_df(spark, "day int, n bigint", counts.items())
        for counts in (history, live)
    )
    expected = sorted(
        (k, max(history.get(k, 0), live.get(k, 0))) for k in history | live
    )
    assert rows(merging.merge_max(a, b)) == expected
    assert rows(merging.merge_max(b, merging.merge_max(a, b))) == expected


def test_carry_forward_replaces_all_rows_for_updated_keys(spark):
    previous = make_df(
        spark, "k string, n bigint", [("a", 1), ("a", 2), ("b", 3), ("b", 4)]
    )
    updates = make_df(spark, "k string, n bigint", [("a", 0), ("c", 5)])
    merged = merging.carry_forward(previous, updates, ["k"])
    assert rows(merged) == [("a", 0), ("b", 3), ("b", 4), ("c", 5)]


def test_carry_forward_fields_uses_default_for_null_and_zero(spark):
    previous = make_df(
        spark, "k string, kept bigint", [("a", 3), ("b", 0), ("c", None)]
    )
    updates = make_df(spark, "k string", zip("abcd"))
    merged = merging.carry_forward_fields(previous, updates, ["k"], {"kept": 9})
    assert rows(merged) == [("a", 3), ("b", 9), ("c", 9), ("d", None)]
