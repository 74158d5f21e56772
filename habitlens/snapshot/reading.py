"""Parse decrypted snapshots into tables and dashboard KPI cards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.functions import json_text
from habitlens.functions.ratios import percent
from habitlens.operators.joins import union_by_name
from habitlens.snapshot.layout import SECTIONS, build_string_schema, cast_to_shape

# Sections with one row per day, mapped to their time series columns.
_DATED_SECTIONS = {
    "signups": ("anonymous", "google", "apple"),
    "dau": ("dau", "checkins"),
}
# Daily series nested in other sections, as (section, array field, value field).
_DATED_LISTS = (
    ("stickiness", "series", "ratio"),
    ("vitals", "crash", "rate"),
    ("vitals", "anr", "rate"),
    ("github", "daily", "n"),
    ("reachoutHistory", "byDay", "n"),
)


def parse_documents(decrypted_df: DataFrame) -> DataFrame:
    """Replace the JSON ``document`` column with ``content``, a struct of its declared sections."""
    content = json_text.parse("document", build_string_schema(SECTIONS))
    return decrypted_df.withColumn("content", content).drop("document")


def extract_section(parsed_df: DataFrame, section: str) -> DataFrame:
    """Extract a section as typed rows from every snapshot that contains it.

    Arrays are exploded to one row per element with its ``pos``. Other sections produce one row
    per snapshot.
    """
    shape = SECTIONS[section]
    raw_value = F.col("content")[section]
    section_df = parsed_df.filter(raw_value.isNotNull()).select(
        "snapshot_id", cast_to_shape(raw_value, shape).alias("value")
    )
    if isinstance(shape, list):
        exploded_df = section_df.select(
            "snapshot_id", F.posexplode("value").alias("pos", "element")
        )
        return exploded_df.select("snapshot_id", "pos", "element.*")
    return (
        section_df.select("snapshot_id", "value.*")
        if isinstance(shape, dict)
        else section_df
    )


def extract_daily_series(get_section: Callable[[str], DataFrame]) -> DataFrame:
    """Union the section tables' daily series into ``snapshot_id, series, day, value`` rows.

    Drops entries without a valid day and deduplicates days by keeping the last entry.
    """
    series_dfs = [
        get_section(name)
        .unpivot(["snapshot_id", "pos", "day"], list(columns), "series", "value")
        .withColumn("series", F.concat(F.lit(f"{name}."), "series"))
        for name, columns in _DATED_SECTIONS.items()
    ]
    series_dfs += [
        get_section(name)
        .select("snapshot_id", F.posexplode(array_field).alias("pos", "entry"))
        .select(
            "snapshot_id",
            "pos",
            "entry.day",
            F.col("entry")[value_field].alias("value"),
        )
        .withColumn("series", F.lit(f"{name}.{array_field}"))
        for name, array_field, value_field in _DATED_LISTS
    ]
    entries = union_by_name(*series_dfs).dropna(subset="day")
    return entries.groupBy("snapshot_id", "series", "day").agg(
        F.max_by("value", "pos").alias("value")
    )


def build_dashboard_cards(parsed_df: DataFrame) -> DataFrame:
    """Build each snapshot's KPI cards. Unreadable snapshots have null values and ``ok`` false."""
    content = F.col("content")

    def get_kpi(name: str) -> Column:
        return cast_to_shape(content["kpis"][name], SECTIONS["kpis"][name])

    stores = content["stores"]
    store_rating = F.when(
        stores.isNotNull(), cast_to_shape(stores["ios"]["rating"], "double")
    )
    return parsed_df.select(
        "snapshot_id",
        content.isNotNull().alias("ok"),
        content["generatedAt"].alias("generated_at"),
        get_kpi("appOpens").alias("app_opens"),
        get_kpi("accounts").alias("accounts"),
        get_kpi("activationPct").alias("activation_pct"),
        get_kpi("mau30").alias("mau30"),
        percent(get_kpi("mau30"), get_kpi("appOpens")).alias("mau_pct"),
        get_kpi("dauLatest").alias("dau_latest"),
        get_kpi("paying").alias("paying"),
        F.array_size(content["dau"]).alias("days_tracked"),
        store_rating.otherwise(get_kpi("rating")).alias("store_rating"),
    )
