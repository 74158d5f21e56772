"""SQL fragments shared by the plans' DuckDB queries.

The queries hard-code their dates so that they validate the library's date arithmetic instead of
duplicating it. They are valid for a run at ``FIXED_AS_OF``.
"""

FIXED_AS_OF = "2026-06-09T12:00:00"


def ratio(numerator: str, denominator: str, decimals: int, scale: int = 1) -> str:
    """Build SQL for ``scale * numerator / denominator``, rounded half-up with integer arithmetic.

    The result is null if ``denominator`` is 0.
    """
    factor = 10**decimals
    return f"((({numerator}) * {2 * scale * factor} + ({denominator})) // nullif(2 * ({denominator}), 0) / {factor}e0)"


def percent(numerator: str, denominator: str, decimals: int = 1) -> str:
    """Build SQL for a percentage rounded half-up; null if ``denominator`` is 0."""
    return ratio(numerator, denominator, decimals, scale=100)


def date_spine(start_date: str, end_date: str, step_days: int = 1) -> str:
    """Build a subquery with one ``day`` row every ``step_days`` days in the inclusive range."""
    series = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL {step_days} DAY)"
    return f"(SELECT unnest({series})::DATE AS day)"


def try_parse_json(expr: str, json_type: str = "OBJECT") -> str:
    """Build SQL that parses ``expr`` as JSON; null if it is malformed or not of ``json_type``."""
    return f"(CASE WHEN json_type(try_cast({expr} AS JSON)) = '{json_type}' THEN {expr}::JSON END)"


def parse_date_prefix(expr: str) -> str:
    """Build SQL that parses the leading ``YYYY-MM-DD`` of ``expr`` as a date."""
    return (
        f"try_cast(regexp_extract({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AS DATE)"
    )


def good_pages(table: str, json_type: str = "OBJECT") -> str:
    """Build a subquery that selects a table's valid pages, with the parsed body as ``doc``."""
    parsed = f"SELECT * EXCLUDE (body), {try_parse_json('body', json_type)} AS doc FROM {table}"
    return f"(SELECT * FROM ({parsed}) WHERE http_status = 200 AND doc IS NOT NULL)"


def elements(pages: str, path: str) -> str:
    """Build a subquery that explodes each page's array into element ``e`` and index ``pos``."""
    items_query = (
        f"SELECT * EXCLUDE (doc), json_extract(doc, '{path}[*]') AS items FROM {pages}"
    )
    position = "generate_subscripts(items, 1)::INT - 1 AS pos"
    return f"(SELECT * EXCLUDE (items), unnest(items) AS e, {position} FROM ({items_query}))"


LAST_90_DAYS = date_spine("2026-03-11", "2026-06-08")

PROVIDERS = f"(SELECT id, ({try_parse_json('meta')} ->> 'provider') AS provider FROM identities)"

ACTIVE_USERS = "(SELECT DISTINCT user_id FROM activity WHERE user_id IS NOT NULL)"

COMPLETED_DATES = """(
    SELECT DISTINCT user_id, activity_date FROM activity
    WHERE status IN ('on_time', 'late') AND activity_date <= '2026-06-09'
      AND user_id IS NOT NULL)"""

STREAK_RUNS = f"""(
    SELECT user_id, min(activity_date) AS first_date, max(activity_date) AS last_date,
           count(*) AS length
    FROM (SELECT *, activity_date
                    - (row_number() OVER (PARTITION BY user_id ORDER BY activity_date))::INT AS run
          FROM {COMPLETED_DATES})
    GROUP BY user_id, run)"""

DAILY_ACTIVITY = """(
    SELECT created_at::DATE AS day, count(DISTINCT user_id) AS dau, count(*) AS checkins
    FROM activity WHERE created_at >= '2026-03-11 12:00' AND created_at < '2026-06-09'
    GROUP BY 1)"""

RECENT_SIGNUPS = """(
    SELECT * FROM app_users WHERE created_at >= '2026-01-20 12:00' AND created_at < '2026-06-09')"""

PROVIDER_COUNTS = """
    count(*) FILTER (provider IS NULL) AS anonymous,
    count(*) FILTER (provider = 'google') AS google,
    count(*) FILTER (provider = 'apple') AS apple"""

OUTCOME_LABEL = """CASE status
    WHEN 'on_time' THEN 'On time' WHEN 'late' THEN 'Late' WHEN 'missed' THEN 'Missed'
    WHEN 'menstruation' THEN 'Menstruation' ELSE status END"""

STREAK_BUCKETS = """(VALUES
    (1, '0', 0, 0), (2, '1-2', 1, 2), (3, '3-6', 3, 6), (4, '7-13', 7, 13), (5, '14-29', 14, 29),
    (6, '30-59', 30, 59), (7, '60+', 60, 9223372036854775807)) buckets(ord, label, low, high)"""

GEOCODED_LOCATIONS = f"""(
    SELECT cell, ({try_parse_json("response")} ->> 'country') AS country,
           ({try_parse_json("response")} ->> 'country_code') AS country_code
    FROM locations)"""

COMMITS = f"""(
    SELECT page_id, pos, repo, (e ->> 'sha') AS sha, (e ->> '$.commit.author.date') AS author_date
    FROM {elements(good_pages("commit_pages", "ARRAY"), "$")})"""

DATED_COMMITS = f"""(
    SELECT repo, {parse_date_prefix("author_date")} AS day FROM {COMMITS} WHERE day IS NOT NULL)"""

RAW_REVIEWS = f"""(
    SELECT store, pulled_at, page, page_id, pos, (e ->> 'id') AS review_id,
           try_cast(e ->> '$.attributes.rating' AS INT) AS rating,
           (e ->> '$.attributes.title') AS title, (e ->> '$.attributes.body') AS body,
           (e ->> '$.attributes.territory') AS territory,
           make_timestamp(epoch_us(try_cast(e ->> '$.attributes.createdDate' AS TIMESTAMPTZ)))
               AS written_at
    FROM {elements(good_pages("review_pages"), "$.data")} WHERE store = 'ios'
    UNION ALL BY NAME
    SELECT store, pulled_at, page, page_id, pos, (e ->> 'reviewId') AS review_id,
           try_cast(e ->> '$.comments[0].userComment.starRating' AS INT) AS rating,
           (e ->> '$.comments[0].userComment.text') AS body, (e ->> 'authorName') AS author,
           (e ->> '$.comments[0].userComment.deviceMetadata.productName') AS device,
           make_timestamp(1000000 * try_cast(
               e ->> '$.comments[0].userComment.lastModified.seconds' AS BIGINT)) AS written_at,
           list_count(json_extract_string(e, '$.comments[*].developerComment')) > 0 AS replied
    FROM {elements(good_pages("review_pages"), "$.reviews")} WHERE store = 'play')"""

FEED_ORDER = "pulled_at DESC, page, page_id, pos"

LATEST_REVIEWS = f"""(
    SELECT * FROM {RAW_REVIEWS} WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, review_id ORDER BY {FEED_ORDER}) = 1)"""

RATED_REVIEWS = f"(SELECT * FROM {LATEST_REVIEWS} WHERE rating BETWEEN 1 AND 5)"

METRIC_TIMELINE = f"""(
    SELECT page_id, pos, metric, pulled_at,
           try(make_date((e ->> '$.startTime.year')::INT, (e ->> '$.startTime.month')::INT,
                         (e ->> '$.startTime.day')::INT)) AS day,
           [m FOR m IN json_extract(e, '$.metrics[*]') IF (m ->> 'metric') = metric][1] AS entry,
           CASE WHEN (entry ->> 'decimalValue') IS NULL THEN entry ->> 'value'
                ELSE entry ->> '$.decimalValue.value' END AS number
    FROM {elements(good_pages("vitals_pages"), "$.rows")})"""

VITALS_READINGS = f"""(
    SELECT *, round(try_cast(number AS DECIMAL(38, 20)), 4)::DOUBLE AS rate,
           CASE metric WHEN 'crashRate' THEN 0.0109 ELSE 0.0047 END::DOUBLE AS threshold,
           row_number() OVER (PARTITION BY metric, day ORDER BY pulled_at DESC, page_id DESC, pos)
               = 1 AS is_current
    FROM {METRIC_TIMELINE} WHERE day IS NOT NULL AND metric IN ('crashRate', 'anrRate'))"""

SHEET_LOG = f"""(
    SELECT row_no, cells[1] AS ts, cells[2] AS editor, cells[8] AS change_type,
           {parse_date_prefix("cells[1]")} AS day,
           CASE WHEN coalesce(ts, '') = '' THEN 'no_time'
                WHEN change_type IN ('system', 'error') THEN 'noise'
                WHEN day IS NULL THEN 'bad_day' ELSE 'kept' END AS verdict
    FROM edit_log)"""

LATEST_PLAINTEXT_SNAPSHOT = f"""(
    SELECT arg_max({try_parse_json("payload")}, snapshot_id)::JSON FROM snapshots WHERE NOT sealed)"""

OUTREACH_HISTORY = f"""(
    SELECT day, history_n, live_n, greatest(history_n, live_n) AS n
    FROM (SELECT key::DATE AS day, value::BIGINT AS history_n
          FROM json_each({LATEST_PLAINTEXT_SNAPSHOT}, '$.reachoutHistory.byDay'))
    FULL JOIN (SELECT day, count(*) AS live_n FROM {SHEET_LOG} WHERE verdict = 'kept' GROUP BY 1)
    USING (day))"""
