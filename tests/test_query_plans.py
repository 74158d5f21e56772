"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from habitlens.operators.joins import salted_join
from habitlens.plans import charts, engagement, engineering, growth, retention
from habitlens.plans.catalog import PLANS
from tests.support import physical_plan

REPORT_NAMES = [
    name
    for name, plan in PLANS.items()
    if plan.__module__
    in {module.__name__ for module in (charts, engagement, growth, retention)}
]


@pytest.fixture
def plan_of(spark, sample_dir):
    """Yield a function that returns a query's physical plan with auto-broadcast joins disabled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield lambda name: physical_plan(PLANS[name](spark, sample_dir))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_reports_avoid_python_udfs_cross_joins_and_forced_broadcasts(plan_of, name):
    assert not re.search("Python|Pandas|Cartesian|Broadcast", plan_of(name))


@pytest.mark.parametrize(
    "name, pushed, columns",
    [
        ("daily_activity", "GreaterThanOrEqual(created_at,2026-03-11T12:00)", 2),
        ("stickiness_series", "GreaterThanOrEqual(activity_date,2026-03-22)", 2),
        ("rolling_active_users", "GreaterThanOrEqual(activity_date,2026-02-10)", 2),
        ("cohort_retention", "GreaterThanOrEqual(activity_date,2026-03-31)", 3),
        ("compute_streaks", "In(status, [late,on_time])", 3),
        ("growth_accounting", "LessThan(created_at,2026-06-08T00:00)", 2),
        ("kpi_totals", "", 2),
        ("kpi_rates", "", 2),
        ("reconcile_clocks", "GreaterThanOrEqual(activity_date,2026-03-11)", 3),
        ("retention_by_first_checkin", "IsNotNull(user_id)", 6),
    ],
)
def test_activity_is_scanned_once_with_pushdown_and_column_pruning(
    plan_of, name, pushed, columns
):
    (scan,) = (
        line for line in plan_of(name).splitlines() if "activity.parquet" in line
    )
    filters, schema = scan.split("PushedFilters:")[1].split("ReadSchema:")
    assert pushed in filters
    assert schema.count(":") == columns


@pytest.mark.parametrize("name", ["stickiness", "compute_streaks", "edit_sessions"])
def test_plan_has_at_most_two_shuffles(plan_of, name):
    assert plan_of(name).count("Exchange") <= 2


def test_reviews_are_partially_deduplicated_before_shuffle(plan_of):
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", plan_of("recent_reviews"))) == 2
    )


@pytest.mark.parametrize(
    "name", ["commits_daily", "threshold_breaches", "non_blank_field"]
)
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_page_scan_prunes_unused_columns(spark, sample_dir):
    assert (
        "ReadSchema: struct<repo:string,http_status:int,body:string>"
        in physical_plan(engineering.commits_daily(spark, sample_dir))
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_spreads_skewed_key_across_partitions(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    facts = session.range(48_000).withColumn("k", join_key)
    joined = salted_join(facts, session.range(48_000).toDF("k"), "k", "id")
    partition_sizes = joined.groupBy(F.spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 2 * 48_000 / 16
