"""Parse the vitals feed of daily reliability rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.functions.dates import parse_date_parts
from habitlens.sources.pages import FeedSchema

VITALS_FEED = FeedSchema(
    """struct<
        startTime: struct<year: string, month: string, day: string>,
        metrics: array<struct<metric: string, decimalValue: struct<value: string>, value: string>>>
    """,
    member="rows",
)

# Spark's casts alone would also accept NaN, Infinity and Java suffixes such as 1d.
_DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _timeline_rows(pages: DataFrame) -> DataFrame:
    """Explode pages into rows with ``day`` and ``number``, the page's metric value as a string."""
    page_cols = ["page_id", "metric", "pulled_at"]
    df = pages.select(
        *page_cols, F.posexplode(VITALS_FEED.elements(pages)).alias("pos", "row")
    )

    metric_position = F.array_position("row.metrics.metric", F.col("metric")).cast(
        "int"
    )
    entry = F.get("row.metrics", metric_position - 1)
    decimal = entry["decimalValue"]
    start_time = F.col("row.startTime")
    raw_values_df = df.select(
        *page_cols,
        "pos",
        parse_date_parts(
            start_time["year"], start_time["month"], start_time["day"]
        ).alias("day"),
        F.when(decimal.isNotNull(), decimal["value"])
        .otherwise(entry["value"])
        .alias("text"),
    )
    raw_value = F.col("text")
    return raw_values_df.withColumn(
        "number", F.when(raw_value.rlike(_DECIMAL_NUMBER), raw_value)
    )


def read_metric_timeline(pages: DataFrame) -> DataFrame:
    """Return all rows from valid pages with unrounded values, keeping every pull's version."""
    value = F.col("number").try_cast("double")
    return _timeline_rows(pages).select(
        "page_id", "pos", "metric", "day", value.alias("value")
    )


def read_readings(pages: DataFrame) -> DataFrame:
    """Return rows with a valid day. ``rate`` is the exact value rounded half-up to 4 decimals."""
    rate = F.col("number").try_cast("decimal(38,4)").cast("double")
    valid_df = _timeline_rows(pages).filter(F.col("day").isNotNull())
    return valid_df.select(
        "metric", "day", "pulled_at", "page_id", "pos", rate.alias("rate")
    )
