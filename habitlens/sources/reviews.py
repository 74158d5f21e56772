"""Parse review feeds from the App Store and Google Play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.domain import IOS, PLAY
from habitlens.functions import json_text
from habitlens.functions.dates import parse_epoch_seconds, parse_iso
from habitlens.sources.pages import FeedSchema

IOS_FEED = FeedSchema(
    """struct<
        id: string,
        attributes: struct<
            rating: string, title: string, body: string, createdDate: string, territory: string>>
    """,
    member="data",
)
PLAY_FEED = FeedSchema(
    """struct<
        reviewId: string,
        authorName: string,
        comments: array<struct<
            userComment: struct<
                text: string,
                starRating: string,
                lastModified: struct<seconds: string>,
                deviceMetadata: struct<productName: string>>,
            developerComment: string>>>
    """,
    member="reviews",
)
STORE_FEEDS = {IOS: IOS_FEED, PLAY: PLAY_FEED}
# Both stores return a JSON object, so they share the same page validation.
REVIEW_PAGES = FeedSchema(json_text.ANY_OBJECT_SCHEMA, member="data")


def read_reviews(pages: DataFrame) -> DataFrame:
    """Parse reviews from both stores' valid pages in a single pass, without deduplicating.

    Columns that a store does not provide are null. For Android, the rating, text, timestamp and
    device come from the first comment only, so they are null if it is a developer reply.
    """

    def get_store_reviews(store: str, feed: FeedSchema) -> Column:
        store_reviews = F.when(F.col("store") == store, feed.elements(pages))
        return F.coalesce(store_reviews, F.array()).alias(store)

    # One of the two arrays is empty, so each zipped pair has one store's review and a null.
    entries = F.arrays_zip(*(get_store_reviews(*item) for item in STORE_FEEDS.items()))
    page_cols = ["store", "pulled_at", "page", "page_id"]
    exploded_df = pages.select(*page_cols, F.posexplode(entries).alias("pos", "entry"))

    reviews_df = exploded_df.select(
        "*",
        F.col("entry.ios.attributes").alias("ios"),
        F.get("entry.play.comments.userComment", 0).alias("play"),
    )
    created_at = parse_iso(F.col("ios.createdDate"))
    modified_at = parse_epoch_seconds(F.col("play.lastModified.seconds"))
    return reviews_df.select(
        *page_cols,
        "pos",
        F.coalesce("entry.ios.id", "entry.play.reviewId").alias("review_id"),
        F.coalesce("ios.rating", "play.starRating").try_cast("int").alias("rating"),
        "ios.title",
        F.coalesce("ios.body", "play.text").alias("body"),
        "ios.territory",
        F.col("play.deviceMetadata.productName").alias("device"),
        F.col("entry.play.authorName").alias("author"),
        F.coalesce(created_at, modified_at).alias("written_at"),
        F.array_max("entry.play.comments.developerComment")
        .isNotNull()
        .alias("replied"),
    )


def read_ios_reviews(pages: DataFrame) -> DataFrame:
    """Return iOS reviews with their feed positions, including duplicates."""
    return read_reviews(pages.filter(F.col("store") == IOS)).select(
        "page_id",
        "pos",
        "page",
        "review_id",
        "rating",
        "title",
        "body",
        "territory",
        "written_at",
    )


def read_play_reviews(pages: DataFrame) -> DataFrame:
    """Return Android reviews parsed from their first comment, including duplicates."""
    return read_reviews(pages.filter(F.col("store") == PLAY)).select(
        "page_id",
        "pos",
        "review_id",
        "author",
        "rating",
        "body",
        "device",
        "written_at",
    )
