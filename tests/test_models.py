"""Tests that evaluate models on held-out outcomes and check for target leakage."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from habitlens.functions.dates import Days, timestamp_literal
from habitlens.models import projections, segments, user_scores
from habitlens.plans.sql_parts import LATEST_REVIEWS
from habitlens.sources.tables import scan_table, scan_tables
from tests.support import AS_OF, at, make_checkin, day, rows, run_sql, table

USER_TABLES = ("app_users", "identities", "activity")


def area_under_roc(predictions: pd.DataFrame) -> float:
    labelled = predictions.dropna(subset="label")
    is_positive = labelled.label.astype(bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (labelled.score.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def keys_and_labels(predictions: pd.DataFrame) -> list[tuple]:
    return sorted(predictions.drop(columns="score").itertuples(index=False, name=None))


def assert_same_scores(expected_df, actual_df):
    expected = dict(rows(expected_df, "user_id", "score"))
    assert expected
    assert dict(rows(actual_df, "user_id", "score")) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    "predict, visible",
    [
        (user_scores.predict_activation, None),
        (user_scores.predict_d7_return, timedelta(hours=72)),
    ],
)
def test_signup_scores_ignore_later_activity(
    spark, sample_dir, tmp_path, predict, visible
):
    users, identities, activity = scan_tables(spark, sample_dir, *USER_TABLES)
    scoring_range = Days(day("2026-05-01"), day("2026-05-30"))
    scored_users = users.where(scoring_range.spans(F.to_date("created_at"))).toDF(
        "id", "signed_up_at", "lang"
    )
    censor_condition = F.col("user_id") == F.col("id")
    if visible:
        censor_condition &= F.col("created_at") >= F.col("signed_up_at") + F.lit(
            visible
        )
    censored = activity.join(scored_users, censor_condition, "left_anti")
    assert_same_scores(
        predict(users, identities, activity, scoring_range, str(tmp_path / "full")),
        predict(users, identities, censored, scoring_range, str(tmp_path / "censored")),
    )
    assert PipelineModel.load(str(tmp_path / "full")).stages


def test_churn_scores_ignore_activity_on_or_after_cutoff(spark, sample_dir, tmp_path):
    users, identities, activity = scan_tables(spark, sample_dir, *USER_TABLES)
    cutoff = at("2026-05-26")
    censored = activity.where(F.col("created_at") < timestamp_literal(cutoff))
    assert_same_scores(
        user_scores.predict_churn(
            users, identities, activity, cutoff.date(), str(tmp_path / "a")
        ),
        user_scores.predict_churn(
            users, identities, censored, cutoff.date(), str(tmp_path / "b")
        ),
    )


def test_scoring_month_is_latest_with_mature_signups():
    assert user_scores.get_last_month_days(AS_OF, 9) == Days(
        day("2026-05-01"), day("2026-05-30")
    )
    assert user_scores.get_last_month_days(at("2026-03-20"), 7) == Days(
        day("2026-02-01"), day("2026-02-28")
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_segments_form_compact_clusters(spark, request, store, folder):
    data_dir = request.getfixturevalue(folder)
    actual = segments.build_segments(
        store, scan_table(spark, data_dir, "activity"), AS_OF
    )
    _, expected_features = run_sql(
        data_dir,
        """SELECT user_id, count(DISTINCT activity_date) / 30,
                  count(*) FILTER (status = 'on_time') / count(*),
                  least(count(*) / (5 * count(DISTINCT activity_date)), 1)
           FROM activity WHERE activity_date BETWEEN '2026-05-10' AND '2026-06-08'
           GROUP BY 1 HAVING user_id IS NOT NULL""",
    )
    assert rows(actual.drop("segment")) == expected_features

    users = actual.toPandas()
    features = users[segments.FEATURE_COLS].to_numpy()
    centroids = users.groupby("segment")[segments.FEATURE_COLS].mean()
    sq_distances = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(users)), users.segment]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.regularity.is_monotonic_increasing
    assert (sq_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((features - features.mean(axis=0)) ** 2).sum()
    )

    stored = store.read("segment_centres").toPandas().set_index("segment").sort_index()
    assert np.allclose(stored[segments.FEATURE_COLS], centroids)
    assert list(stored.users) == list(users.groupby("segment").size())


@pytest.mark.parametrize(
    "statuses", [[], ["late", "late"], ["late", "on_time", "late"]]
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    spark, store, statuses
):
    checkins = [
        make_checkin(user, "2026-06-01", status) for user, status in enumerate(statuses)
    ]
    actual = rows(
        segments.build_segments(store, table(spark, "activity", checkins), AS_OF),
        "segment",
    )
    assert sorted(Counter(actual).values()) == sorted(Counter(statuses).values())


def test_retention_fit_has_zero_slope_when_flat_and_is_null_for_single_point(spark):
    users = table(
        spark, "app_users", [{"created_at": f"2026-0{month}-01"} for month in "11123"]
    )
    checkins = [make_checkin(1, f"2026-01-{n}") for n in ("02", "04", "20")] + [
        make_checkin(4, "2026-02-02")
    ]
    fits = projections.fit_retention_curve(
        users, table(spark, "activity", checkins), AS_OF
    )
    assert rows(fits, "points", "a", "b") == [
        (0, None, None),
        (1, None, None),
        (3, pytest.approx(1 / 3), 0.0),
    ]
