"""Geographic distribution of the audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from habitlens.operators import geography
from habitlens.plans import sql_parts as sql
from habitlens.sources.tables import scan_table


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by geocoded location count, with their share of the total."""
    return geography.top_countries(scan_table(spark, data_dir, "locations"))


TOP_COUNTRIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY cnt DESC, country, country_code NULLS LAST))::INT AS ord,
       country, country_code, cnt, {sql.percent("cnt", "sum(cnt) OVER ()", 2)} AS pct
FROM (SELECT country, country_code, count(*) AS cnt FROM {sql.GEOCODED_LOCATIONS}
      WHERE trim(country, ' ') <> '' GROUP BY 1, 2)
QUALIFY ord <= 15
"""


def audience_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of geocoded locations to guide localisation below country level."""
    return geography.find_audience_regions(scan_table(spark, data_dir, "locations"))
