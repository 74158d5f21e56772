"""Rating metrics and review cards.

Pulls overlap, so the feed contains multiple *snapshots* of a review. *Feed order* sorts by latest
pull first, then page, page id and position; a review's first snapshot in that order is its
current state.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.domain import COMPLAINT_MAX_STARS, PLAY, STARS, STORES
from habitlens.functions.columns import null_if_empty, or_default
from habitlens.functions.dates import (
    EPOCH,
    day_of,
    timestamp_literal,
    seconds_between,
    week_of,
)
from habitlens.functions.ratios import percent, ratio
from habitlens.operators.joins import densify, create_key_grid
from habitlens.operators.ordering import compute_exact_percentiles, top_k_per_group
from habitlens.storage.workspace import materialize

REVIEW_KEY = ["store", "review_id"]
CARD_COUNT = 6
CARD_WIDTH = 120
PLAY_WINDOW_DAYS = 7


def _feed_order() -> list[Column | str]:
    return [F.desc("pulled_at"), "page", "page_id", "pos"]


def feed_rank() -> Column:
    """Encode feed order as a storable sort key whose minimum identifies the latest snapshot."""
    return F.struct(
        (timestamp_literal(EPOCH) - F.col("pulled_at")).alias("age"),
        "page",
        "page_id",
        "pos",
    )


def deduplicate_reviews(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per store and review id, dropping rows with a null id."""
    valid_snapshots = snapshots.filter(F.col("review_id").isNotNull())
    return top_k_per_group(valid_snapshots, REVIEW_KEY, _feed_order()).drop("ord")


def filter_rated_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews rated one to five stars."""
    return reviews.filter(F.col("rating").isin(*STARS))


def _rating_aggregates() -> list[Column]:
    valid_rating = F.when(F.col("rating").isin(*STARS), F.col("rating"))
    return [
        F.count(valid_rating).alias("reviews"),
        ratio(F.sum(valid_rating), F.count(valid_rating), 2).alias("rating"),
    ]


def summarize_ratings(reviews: DataFrame, by: Column | str = "store") -> DataFrame:
    """Return each group's rated review count and mean rating (null if none are rated)."""
    return reviews.groupBy(by).agg(*_rating_aggregates())


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Count reviews by store and star rating, including combinations with no reviews."""
    counts = reviews.groupBy("store", F.col("rating").alias("stars")).agg(
        F.count("*").alias("n")
    )
    return densify(
        counts, create_key_grid(reviews.sparkSession, store=STORES, stars=STARS)
    )


def build_review_cards(
    reviews: DataFrame, excerpt_length: int = CARD_WIDTH
) -> DataFrame:
    """Add non-null ``subtitle``, ``title`` and ``excerpt`` columns for display cards."""
    subtitle = F.coalesce("territory", null_if_empty("device"), "author", F.lit(""))
    card_cols = {
        "subtitle": subtitle,
        "title": or_default("title", ""),
        "excerpt": _excerpt(excerpt_length),
    }
    return reviews.withColumns(card_cols)


def _excerpt(max_length: int = CARD_WIDTH) -> Column:
    return F.substring(or_default("body", ""), 1, max_length)


def recent_reviews(reviews: DataFrame, k: int = CARD_COUNT) -> DataFrame:
    """Return cards for each store's first ``k`` reviews in feed order, including unrated ones."""
    cards = build_review_cards(top_k_per_group(reviews, ["store"], _feed_order(), k))
    return cards.select(
        "store", "ord", "review_id", "rating", "subtitle", "title", "excerpt"
    )


def select_display_reviews(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Select deduplicated reviews for the store section: all for iOS, the last week for Android.

    The section only shows excerpts, so the full review body is dropped before the shuffle.
    """
    latest_reviews = deduplicate_reviews(
        snapshots.withColumn("excerpt", _excerpt()).drop("body")
    )
    cutoff = timestamp_literal(as_of - timedelta(days=PLAY_WINDOW_DAYS))
    return latest_reviews.filter(
        (F.col("store") != PLAY) | (F.col("written_at") >= cutoff)
    )


def build_store_summary(reviews: DataFrame, k: int = CARD_COUNT) -> DataFrame:
    """Return one row with the rated review count, mean rating, ``dist`` and ``recent``.

    Expects the output of ``select_display_reviews`` for a single store.
    """
    card = F.struct(
        "review_id", "rating", "title", "excerpt", "territory", "device", "author"
    )
    recent_reviews = reviews.orderBy(*_feed_order()).limit(k)
    ranked_cards = F.collect_list(F.struct(feed_rank(), card.alias("card")))
    recent_cards = recent_reviews.agg(F.sort_array(ranked_cards)["card"]).scalar()
    histogram = F.array(*(F.count_if(F.col("rating") == stars) for stars in STARS))
    return reviews.agg(*_rating_aggregates(), histogram.alias("dist")).withColumn(
        "recent", recent_cards
    )


def compute_reply_coverage(reviews: DataFrame) -> DataFrame:
    """Compute the review count, developer reply count and reply rate per star rating."""
    counts = reviews.groupBy(F.col("rating").alias("stars")).agg(
        F.count("*").alias("n"), F.count_if("replied").alias("replied")
    )
    dense_counts = densify(counts, create_key_grid(reviews.sparkSession, stars=STARS))
    return dense_counts.withColumn("replied_pct", percent("replied", "n"))


def compute_rating_trend(reviews: DataFrame, days: int = 7) -> DataFrame:
    """Compute each store's daily mean rating and review-weighted rolling mean over ``days``."""
    daily_totals = (
        filter_rated_reviews(reviews)
        .filter(F.col("written_at").isNotNull())
        .groupBy("store", day_of("written_at").alias("day"))
        .agg(F.count("*").alias("reviews"), F.sum("rating").alias("stars"))
    )
    rolling_window = (
        Window.partitionBy("store")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    rolling_count = F.sum("reviews").over(rolling_window)
    return daily_totals.select(
        "store",
        "day",
        "reviews",
        ratio("stars", "reviews", 2).alias("rating"),
        rolling_count.alias(f"reviews_{days}d"),
        ratio(F.sum("stars").over(rolling_window), rolling_count, 2).alias(
            f"rating_{days}d"
        ),
    )


def summarize_ratings_by_segment(reviews: DataFrame) -> DataFrame:
    """Summarize ratings by iOS territory and Android device.

    Includes each segment's share of its store's five-star reviews.
    """
    segment = null_if_empty(F.coalesce("territory", "device")).alias("segment")
    five_star_count = F.count_if(F.col("rating") == max(STARS)).alias("five_star")
    segments = (
        filter_rated_reviews(reviews)
        .groupBy("store", segment)
        .agg(*_rating_aggregates(), five_star_count)
    )
    segments = materialize(segments, "segments")
    totals = segments.groupBy("store").agg(F.sum("five_star").alias("total"))
    totals_by_store = totals.agg(
        F.map_from_entries(F.collect_list(F.struct("store", "total")))
    ).scalar()
    share = percent("five_star", F.try_element_at(totals_by_store, F.col("store")), 2)
    return segments.withColumn("five_star_share_pct", share)


def get_reply_backlog(reviews: DataFrame, as_of: datetime) -> DataFrame:
    """Return low-rated reviews that have no reply, with their age in days."""
    unanswered = filter_rated_reviews(reviews).filter(
        (F.col("rating") <= COMPLAINT_MAX_STARS) & ~F.col("replied")
    )
    days_waiting = F.datediff(F.lit(as_of.date()), day_of("written_at")).alias(
        "days_waiting"
    )
    return unanswered.select(
        "review_id", "rating", "written_at", days_waiting, "device", "body"
    )


def compute_reply_latency(reviews: DataFrame) -> DataFrame:
    """Compute review counts, reply counts and median and p90 reply latency by week and rating.

    A reply can predate its review if the review was edited later. Such replies are excluded from
    ``timed`` and the percentiles.
    """
    group_keys = ["week_start", "stars"]
    written_at = F.col("written_at")
    replied_at = F.col("replied_at")
    latencies = filter_rated_reviews(reviews.dropna(subset="written_at")).select(
        week_of(written_at).alias("week_start"),
        F.col("rating").alias("stars"),
        replied_at,
        F.when(replied_at >= written_at, seconds_between(written_at, replied_at)).alias(
            "wait"
        ),
    )
    counts = latencies.groupBy(*group_keys).agg(
        F.count("*").alias("reviews"),
        F.count(replied_at).alias("replied"),
        F.count("wait").alias("timed"),
    )
    percentiles = compute_exact_percentiles(
        latencies, group_keys, "wait", {"median_seconds": 50, "p90_seconds": 90}
    )
    return counts.join(percentiles, group_keys, "left")


def summarize_rating_changes(snapshots: DataFrame) -> DataFrame:
    """Summarize rating changes by store and reply status.

    Compares the earliest and latest snapshots of reviews that appear in multiple pulls and have
    a valid rating in both snapshots.
    """
    histories = (
        snapshots.filter(F.col("review_id").isNotNull())
        .withColumn("rank", feed_rank())
        .groupBy(*REVIEW_KEY)
        .agg(
            F.min(F.struct("rank", "pulled_at", "rating", "replied")).alias("now"),
            F.max(F.struct("rank", "pulled_at", "rating")).alias("then"),
        )
    )
    latest, earliest = F.col("now"), F.col("then")
    comparable_reviews = histories.filter(
        (latest["pulled_at"] > earliest["pulled_at"])
        & latest["rating"].isin(*STARS)
        & earliest["rating"].isin(*STARS)
    )
    rating_delta = latest["rating"] - earliest["rating"]
    return comparable_reviews.groupBy("store", latest["replied"].alias("replied")).agg(
        F.count("*").alias("reviews"),
        F.count_if(rating_delta > 0).alias("raised"),
        F.count_if(rating_delta < 0).alias("lowered"),
        F.sum(rating_delta).alias("stars_gained"),
    )
