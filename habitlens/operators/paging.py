"""Trace pagination through the ``next`` links in each pull of the iOS review feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.domain import IOS
from habitlens.functions.columns import null_if_empty, or_default
from habitlens.functions.json_text import ANY_OBJECT_SCHEMA
from habitlens.sources.pages import parse_valid_body
from habitlens.storage.workspace import materialize

PAGE_LIMIT = 8

# Salt the join key to avoid skew when many links point to the same page.
_SALT_BUCKETS = 1024


def extract_page_links(review_pages: DataFrame) -> DataFrame:
    """Return each iOS page's ``address``, next ``link``, salt, counts and termination reason."""
    schema = f"struct<data: array<{ANY_OBJECT_SCHEMA}>, links: struct<next: string>>"
    parsed_pages = review_pages.filter(F.col("store") == IOS).withColumn(
        "body", parse_valid_body(schema)
    )
    body = F.col("body")
    next_url = null_if_empty("body.links.next")
    return parsed_pages.select(
        "page_id",
        "page",
        F.struct("pulled_at", "url").alias("address"),
        F.struct("pulled_at", next_url.alias("url")).alias("link"),
        F.pmod(F.xxhash64("page_id"), _SALT_BUCKETS).alias("lane"),
        body.isNotNull().cast("int").alias("pages"),
        or_default(F.array_size("body.data"), 0).cast("long").alias("reviews"),
        F.when(body.isNull(), "bad_page")
        .when(next_url.isNull(), "complete")
        .alias("ending"),
    )


def _with_incoming_salts(links: DataFrame) -> DataFrame:
    """Add the salts of incoming links, only to the lowest ``page_id`` at each address."""
    incoming_salts = links.groupBy(F.col("link").alias("address")).agg(
        F.collect_set("lane").alias("incoming_lanes")
    )
    first_pages = links.groupBy("address").agg(F.min("page_id").alias("page_id"))
    return links.join(
        first_pages.join(incoming_salts, "address").drop("address"), "page_id", "left"
    )


def trace_pagination(review_pages: DataFrame, max_pages: int = PAGE_LIMIT) -> DataFrame:
    """Return the page count, review count and termination reason of each first page's chain.

    A page's chain is that page followed by its successor's chain, so each self-join extends all
    chains by one page.
    """
    page_links = materialize(extract_page_links(review_pages), "page-links")
    salted_links = materialize(_with_incoming_salts(page_links), "page-lanes")
    chain_updates = {
        "pages": F.col("pages") + F.zeroifnull("rest.pages"),
        "reviews": F.col("reviews") + F.zeroifnull("rest.reviews"),
        "ending": F.coalesce(
            "ending", F.when(F.col("rest").isNull(), "missing"), "rest.ending"
        ),
    }
    chains = salted_links
    for _ in range(max_pages - 1):
        successors = chains.select(
            "address", F.explode("incoming_lanes"), F.struct(*chain_updates)
        )
        joined = salted_links.join(
            successors.toDF("link", "lane", "rest"), ["link", "lane"], "left"
        )
        chains = joined.withColumns(chain_updates)
    termination_reason = or_default("ending", "limit").alias("ending")
    return chains.filter(F.col("page") == 1).select(
        "page_id", "pages", "reviews", termination_reason
    )
