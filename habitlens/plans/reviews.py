"""App store reviews."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.domain import IOS, PLAY, STORES
from habitlens.execution import run_concurrently
from habitlens.jobs import feeds
from habitlens.jobs.outcome import StagingResult
from habitlens.operators import paging, reviews
from habitlens.plans import sql_parts as sql
from habitlens.settings import get_as_of_time
from habitlens.snapshot.history import get_previous_document
from habitlens.sources import reviews as review_feeds
from habitlens.sources.tables import scan_table, scan_tables
from habitlens.storage.workspace import create_temp_store


def _load_store_pages(spark: SparkSession, data_dir: str, app_store: str) -> DataFrame:
    return scan_table(spark, data_dir, "review_pages").filter(
        F.col("store") == app_store
    )


def _load_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = scan_table(spark, data_dir, "review_pages")
    return reviews.deduplicate_reviews(review_feeds.read_reviews(pages))


def read_ios_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw iOS pages into typed rows with their feed position; quarantine bad pages."""
    pages = _load_store_pages(spark, data_dir, IOS)
    create_temp_store(spark, "ios-reviews").save(
        "bad_pages", review_feeds.IOS_FEED.bad_pages(pages)
    )
    return review_feeds.read_ios_reviews(pages)


READ_IOS_REVIEWS_SQL = f"""
SELECT page_id, pos, page, review_id, rating, title, body, territory, written_at
FROM {sql.RAW_REVIEWS} WHERE store = 'ios'
"""


def read_play_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw Android pages using each review's first comment; quarantine bad pages."""
    pages = _load_store_pages(spark, data_dir, PLAY)
    create_temp_store(spark, "play-reviews").save(
        "bad_pages", review_feeds.PLAY_FEED.bad_pages(pages)
    )
    return review_feeds.read_play_reviews(pages)


READ_PLAY_REVIEWS_SQL = f"""
SELECT page_id, pos, review_id, author, rating, body, device, written_at
FROM {sql.RAW_REVIEWS} WHERE store = 'play'
"""


def refresh_store_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each app store's mean rating, rating histogram, latest reviews and all-time metrics."""
    pages, snapshots = scan_tables(spark, data_dir, "review_pages", "snapshots")
    store = create_temp_store(spark, "stores")
    previous = get_previous_document(snapshots)
    as_of = get_as_of_time()
    stage_reviews = partial(
        feeds.stage_store_reviews, store, pages=pages, previous=previous, as_of=as_of
    )
    tasks = (partial(stage_reviews, app_store) for app_store in STORES)
    store.commit(*sum(run_concurrently(spark, *tasks), StagingResult()).tables)
    return feeds.read_store_reviews(store)


REFRESH_STORE_REVIEWS_SQL = f"""
WITH shown AS (
    SELECT *, if(rating BETWEEN 1 AND 5, rating, NULL) AS stars FROM {sql.LATEST_REVIEWS}
    WHERE store = 'ios' OR written_at >= '2026-06-02 12:00'),
     landed AS (
    SELECT DISTINCT store, {sql.LATEST_PLAINTEXT_SNAPSHOT} -> '$.stores.play' AS kept
    FROM {sql.good_pages("review_pages")} WHERE store IN ('ios', 'play'))
SELECT store, count(stars) AS reviews, {sql.ratio("sum(stars)", "count(stars)", 2)} AS rating,
       [{", ".join(f"count(*) FILTER (stars = {stars})" for stars in range(1, 6))}] AS dist,
       coalesce((list(review_id ORDER BY {sql.FEED_ORDER}) FILTER (review_id IS NOT NULL))[:6], [])
           AS recent_ids,
       if(store = 'play', coalesce(nullif((kept ->> 'ratingAllTime')::DOUBLE, 0), 4.82), NULL)
           AS rating_all_time,
       if(store = 'play', coalesce(nullif((kept ->> 'reviewsAllTime')::BIGINT, 0), 94261), NULL)
           AS reviews_all_time
FROM landed LEFT JOIN shown USING (store) GROUP BY store, kept
"""


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's all-time count of rated reviews and mean rating."""
    return reviews.summarize_ratings(_load_current_reviews(spark, data_dir))


RATING_SUMMARY_SQL = f"""
SELECT store, count(stars) AS reviews, {sql.ratio("sum(stars)", "count(stars)", 2)} AS rating
FROM (SELECT store, if(rating BETWEEN 1 AND 5, rating, NULL) AS stars FROM {sql.LATEST_REVIEWS})
GROUP BY 1
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all-time reviews by store and star rating."""
    return reviews.rating_histogram(_load_current_reviews(spark, data_dir))


RATING_HISTOGRAM_SQL = f"""
SELECT cells.store, stars, count(review_id) AS n
FROM (SELECT store, unnest([1, 2, 3, 4, 5]) AS stars FROM (VALUES ('ios'), ('play')) s(store)) cells
LEFT JOIN {sql.LATEST_REVIEWS} r ON r.store = cells.store AND rating = stars GROUP BY 1, 2
"""

_CARD_COLUMNS = """rating,
       coalesce(if(store = 'ios', territory, coalesce(nullif(device, ''), author)), '') AS subtitle,
       coalesce(title, '') AS title, left(coalesce(body, ''), 120) AS excerpt"""


def review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a display card for the latest version of each review."""
    cards = reviews.build_review_cards(_load_current_reviews(spark, data_dir))
    return cards.select("store", "review_id", "rating", "subtitle", "title", "excerpt")


REVIEW_FEED_SQL = f"SELECT store, review_id, {_CARD_COLUMNS} FROM {sql.LATEST_REVIEWS}"


def recent_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's six most recent reviews as display cards."""
    return reviews.recent_reviews(_load_current_reviews(spark, data_dir))


RECENT_REVIEWS_SQL = f"""
SELECT store, (row_number() OVER (PARTITION BY store ORDER BY {sql.FEED_ORDER}))::INT AS ord,
       review_id, {_CARD_COLUMNS}
FROM {sql.LATEST_REVIEWS} QUALIFY ord <= 6
"""


def review_reply_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time Android review counts and reply coverage per star rating."""
    review_versions = review_feeds.read_reviews(
        _load_store_pages(spark, data_dir, PLAY)
    )
    return reviews.compute_reply_coverage(reviews.deduplicate_reviews(review_versions))


REVIEW_REPLY_COVERAGE_SQL = f"""
SELECT stars::INT AS stars, count(review_id) AS n, count(*) FILTER (replied) AS replied,
       {sql.percent("count(*) FILTER (replied)", "n")} AS replied_pct
FROM range(1, 6) scale(stars)
LEFT JOIN {sql.LATEST_REVIEWS} ON rating = stars AND store = 'play' GROUP BY 1
"""


def reply_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one- and two-star Android reviews that have no reply."""
    review_versions = review_feeds.read_reviews(
        _load_store_pages(spark, data_dir, PLAY)
    )
    return reviews.get_reply_backlog(
        reviews.deduplicate_reviews(review_versions), get_as_of_time()
    )


REPLY_BACKLOG_SQL = f"""
SELECT review_id, rating, written_at, (DATE '2026-06-09' - written_at::DATE)::INT AS days_waiting,
       device, body
FROM {sql.LATEST_REVIEWS} WHERE store = 'play' AND rating IN (1, 2) AND replied IS NOT TRUE
"""


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews whose rating was later raised or lowered, by store and reply status."""
    pages = scan_table(spark, data_dir, "review_pages")
    return reviews.summarize_rating_changes(review_feeds.read_reviews(pages))


RATING_CHANGES_SQL = f"""
WITH oldest AS (
    SELECT store, review_id, rating AS first_rating, pulled_at AS first_pulled_at
    FROM {sql.RAW_REVIEWS}
    QUALIFY lead(pos) OVER (PARTITION BY store, review_id ORDER BY {sql.FEED_ORDER}) IS NULL)
SELECT store, replied IS TRUE AS replied, count(*) AS reviews,
       count(*) FILTER (rating > first_rating) AS raised,
       count(*) FILTER (rating < first_rating) AS lowered,
       sum(rating - first_rating)::BIGINT AS stars_gained
FROM {sql.RATED_REVIEWS} JOIN oldest USING (store, review_id)
WHERE pulled_at > first_pulled_at AND first_rating BETWEEN 1 AND 5 GROUP BY 1, 2
"""


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily and trailing seven-day mean rating."""
    return reviews.compute_rating_trend(_load_current_reviews(spark, data_dir))


RATING_TREND_SQL = f"""
WITH dated AS (SELECT store, written_at::DATE AS written, rating AS stars FROM {sql.RATED_REVIEWS})
SELECT store, day, count(*) FILTER (written = day) AS reviews,
       {sql.ratio("sum(stars) FILTER (written = day)", "reviews", 2)} AS rating,
       count(*) AS reviews_7d, {sql.ratio("sum(stars)", "count(*)", 2)} AS rating_7d
FROM (SELECT DISTINCT store, written AS day FROM dated) JOIN dated USING (store)
WHERE written BETWEEN day - 6 AND day GROUP BY 1, 2
"""


def ratings_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings and the share of five-star reviews by iOS territory and Android device."""
    return reviews.summarize_ratings_by_segment(_load_current_reviews(spark, data_dir))


RATINGS_BY_SEGMENT_SQL = f"""
SELECT *, {sql.percent("five_star", "sum(five_star) OVER (PARTITION BY store)", 2)}
           AS five_star_share_pct
FROM (SELECT store, nullif(if(store = 'ios', territory, device), '') AS segment,
             count(*) AS reviews, {sql.ratio("sum(rating)", "count(*)", 2)} AS rating,
             count(*) FILTER (rating = 5) AS five_star
      FROM {sql.RATED_REVIEWS} GROUP BY 1, 2)
"""


def trace_review_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each iOS fetch's pagination links and report its page count and stop reason."""
    return paging.trace_pagination(scan_table(spark, data_dir, "review_pages"))


TRACE_REVIEW_PAGINATION_SQL = f"""
WITH RECURSIVE landed AS (
    SELECT page_id, page, pulled_at, url, if(http_status = 200, {sql.try_parse_json("body")}, NULL) AS doc,
           coalesce(json_array_length(doc, '$.data'), 0)::BIGINT AS listed,
           nullif(doc ->> '$.links.next', '') AS next
    FROM review_pages WHERE store = 'ios'),
     targets AS (
    FROM landed QUALIFY row_number() OVER (PARTITION BY pulled_at, url ORDER BY page_id) = 1),
     visits AS (
    SELECT page_id AS start, 1 AS step, pulled_at, doc IS NOT NULL AS good, listed, next
    FROM landed WHERE page = 1
    UNION ALL
    SELECT start, step + 1, t.pulled_at, t.doc IS NOT NULL, t.listed, t.next
    FROM visits v JOIN targets t ON t.pulled_at = v.pulled_at AND t.url = v.next WHERE step < 8)
SELECT start AS page_id, (count(*) FILTER (good))::INT AS pages, sum(listed)::BIGINT AS reviews,
       arg_max(CASE WHEN NOT good THEN 'bad_page' WHEN next IS NULL THEN 'complete'
                    WHEN step = 8 THEN 'limit' ELSE 'missing' END, step) AS ending
FROM visits GROUP BY 1
"""


def reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reply counts and latency for exported reviews, by week and star rating."""
    return reviews.compute_reply_latency(scan_table(spark, data_dir, "review_export"))


REPLY_LATENCY_SQL = """
SELECT * EXCLUDE (waits), waits[(timed + 1) // 2] AS median_seconds,
       waits[(9 * timed + 9) // 10] AS p90_seconds
FROM (SELECT date_trunc('week', written_at)::DATE AS week_start, rating AS stars,
             count(*) AS reviews, count(replied_at) AS replied,
             count(*) FILTER (replied_at >= written_at) AS timed,
             list_sort(list((epoch_us(replied_at) - epoch_us(written_at)) // 1000000)
                       FILTER (replied_at >= written_at)) AS waits
      FROM review_export WHERE rating BETWEEN 1 AND 5 AND written_at IS NOT NULL GROUP BY 1, 2)
"""
