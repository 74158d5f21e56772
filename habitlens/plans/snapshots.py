"""Refreshing, publishing and reading the dashboard's snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.json_text import entry_count
from habitlens.jobs import product, publish
from habitlens.jobs.refresh import refresh
from habitlens.plans import audience, engagement, growth, retention
from habitlens.settings import get_optional_key, get_required_key, get_as_of_time
from habitlens.snapshot import reading
from habitlens.snapshot.history import decrypt_snapshots, get_previous_document
from habitlens.sources.tables import scan_table
from habitlens.storage.workspace import new_temp_path, create_temp_store


def refresh_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every section, publish the encrypted snapshot, and list its sections."""
    key = get_required_key()
    store = refresh(
        spark, data_dir, new_temp_path(spark, "snapshot"), get_as_of_time(), key
    )
    return publish.describe_published(store, key)


def refresh_degraded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outage: refresh with no encryption key, database, iOS feed or vitals directory."""
    source_overrides = {
        "database": None,
        "ios": None,
        "vitals": new_temp_path(spark, "missing-vitals"),
    }
    store = refresh(
        spark,
        data_dir,
        new_temp_path(spark, "snapshot"),
        get_as_of_time(),
        sources=source_overrides,
    )
    return publish.describe_published(store, by_member=["stores"])


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot, encrypted if a key is set, and return the full published document."""
    key = get_optional_key()
    store = refresh(
        spark, data_dir, new_temp_path(spark, "snapshot"), get_as_of_time(), key
    )
    return publish.read_published_document(store, key).select(
        "sealed",
        entry_count("document").alias("sections"),
        F.octet_length("document").alias("bytes"),
        "document",
    )


def refresh_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eleven product sections and return their metrics in long format."""
    store = create_temp_store(spark, "product-metrics")
    previous = get_previous_document(scan_table(spark, data_dir, "snapshots"))
    store.commit(
        *product.stage_product_metrics(
            store, data_dir, previous, get_as_of_time()
        ).tables
    )
    return product.product_metrics(store)


REFRESH_PRODUCT_METRICS_SQL = " UNION ALL ".join(
    f"""
SELECT '{section}' AS section, '{result}' AS result, item, measure, value
FROM (SELECT {key}::VARCHAR AS item, COLUMNS('{measures}')::DOUBLE FROM ({statement}))
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (item))))
"""
    for section, result, key, measures, statement in (
        ("kpis", "kpi_totals", "''", ".", growth.KPI_TOTALS_SQL),
        ("kpis", "kpi_rates", "''", ".", growth.KPI_RATES_SQL),
        (
            "signups",
            "signups_by_provider",
            "day",
            "anonymous|google|apple",
            growth.SIGNUPS_BY_PROVIDER_SQL,
        ),
        ("dau", "daily_activity", "day", "dau|checkins", engagement.DAILY_ACTIVITY_SQL),
        (
            "outcomes",
            "outcome_distribution",
            "ord",
            "^n$|pct",
            engagement.OUTCOME_DISTRIBUTION_SQL,
        ),
        (
            "activationByType",
            "activation_by_provider",
            "provider",
            "^n$|pct",
            growth.ACTIVATION_BY_PROVIDER_SQL,
        ),
        (
            "cohort",
            "activation_by_month",
            "month",
            "users|pct",
            growth.ACTIVATION_BY_MONTH_SQL,
        ),
        (
            "retention",
            "cohort_retention",
            "cohort_week",
            "size|^d",
            retention.COHORT_RETENTION_SQL,
        ),
        ("geo", "top_countries", "ord", "cnt|pct", audience.TOP_COUNTRIES_SQL),
        (
            "streaks",
            "streak_distribution",
            "ord",
            "users|streak|pct",
            engagement.STREAK_DISTRIBUTION_SQL,
        ),
        ("stickiness", "stickiness", "''", ".", engagement.STICKINESS_SQL),
        (
            "stickiness",
            "stickiness_series",
            "week_end",
            "au",
            engagement.STICKINESS_SERIES_SQL,
        ),
        (
            "engagement",
            "category_quality",
            "ord",
            "total|pct",
            engagement.CATEGORY_QUALITY_SQL,
        ),
    )
)


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack stored snapshots into a table per section, and return their daily series."""
    store = create_temp_store(spark, "snapshot-sections")
    publish.unpack_snapshots(
        store, scan_table(spark, data_dir, "snapshots"), get_optional_key()
    )
    return reading.extract_daily_series(store.read)


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's KPI cards for each stored snapshot."""
    decrypted = decrypt_snapshots(
        scan_table(spark, data_dir, "snapshots"), get_optional_key()
    )
    return reading.build_dashboard_cards(reading.parse_documents(decrypted))
