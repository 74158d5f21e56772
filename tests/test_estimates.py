"""Tests that approximate metrics stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from habitlens.functions.dates import Days
from habitlens.jobs import incremental
from habitlens.operators import sketches
from habitlens.plans import engagement, estimates
from habitlens.plans.sql_parts import PROVIDERS
from habitlens.sources.tables import scan_table
from tests.support import AS_OF, TODAY, rows, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rolling_estimates_are_within_tolerance_and_exact_for_zero(spark, data_dir):
    _, exact = run_sql(data_dir, engagement.ROLLING_ACTIVE_USERS_SQL)
    estimated = rows(estimates.approx_rolling_mau(spark, data_dir))
    for estimated_row, (day, dau, _, mau, _) in zip(estimated, exact, strict=True):
        assert estimated_row[0] == day
        assert estimated_row[1:] == pytest.approx((dau, mau), rel=0.02, abs=0)


def test_weekly_overlap_estimates_are_within_tolerance(spark, data_dir):
    _, user_weeks = run_sql(
        data_dir,
        """SELECT DISTINCT date_trunc('week', activity_date)::DATE, user_id
           FROM activity WHERE user_id IS NOT NULL""",
    )
    users_by_week = defaultdict(set)
    for week, user in user_weeks:
        users_by_week[week].add(user)

    estimated = rows(estimates.approx_weekly_overlap(spark, data_dir))
    assert len({row[:2] for row in estimated}) == len(estimated) == 45
    for week_a, week_b, union_size, intersection_size in estimated:
        exact = len(users_by_week[week_a] | users_by_week[week_b]), len(
            users_by_week[week_a] & users_by_week[week_b]
        )
        assert week_a < week_b
        assert 0 <= intersection_size <= union_size
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.02 * exact[0]
        )


def test_delay_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""SELECT coalesce(provider, 'anonymous'), list_sort(list(delay))
            FROM (SELECT id, greatest(min(epoch_us(a.created_at) - epoch_us(u.created_at)), 0)
                                 // 1000000 AS delay
                  FROM app_users u JOIN activity a ON user_id = id
                  WHERE a.created_at IS NOT NULL AND u.created_at IS NOT NULL GROUP BY id)
            JOIN {PROVIDERS} USING (id) GROUP BY 1""",
    )
    estimated = rows(estimates.approx_activation_delay(spark, data_dir))
    assert [row[:2] for row in estimated] == [
        (provider, len(delays)) for provider, delays in exact
    ]
    for (_, user_count, *percentiles), (_, delays) in zip(
        estimated, exact, strict=True
    ):
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in delays
            assert bisect_left(delays, value) <= (quantile + 0.005) * user_count
            assert bisect_right(delays, value) >= (quantile - 0.005) * user_count


def test_estimates_are_invariant_to_duplicates_and_row_order(spark):
    days = Days.ending(TODAY, 3)
    activity = spark.range(90_000, numPartitions=1).select(
        (F.col("id") % 40_000).alias("user_id"),
        F.date_sub(F.lit(TODAY), (F.col("id") % 3).cast("int")).alias("activity_date"),
    )
    duplicated = activity.union(activity).orderBy(F.hash("user_id")).repartition(5)
    a, b = (
        sketches.build_daily_user_sketches(df, days) for df in (activity, duplicated)
    )
    assert rows(sketches.approx_rolling_mau(a, days)) == rows(
        sketches.approx_rolling_mau(b, days)
    )


def test_incremental_sketches_match_batch_estimates(spark, store, sample_dir):
    merged = incremental.merge_new_rows(
        store, "user_sketches", scan_table(spark, sample_dir, "activity")
    )
    result = sketches.approx_rolling_mau(merged, Days.before(AS_OF, 90))
    assert rows(result) == rows(estimates.approx_rolling_mau(spark, sample_dir))
