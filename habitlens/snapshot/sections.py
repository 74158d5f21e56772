"""Serialize result tables to JSON for each snapshot section.

Each renderer takes final results, typically a few hundred rows, and returns a single row with one
JSON string column. Arrays are sorted explicitly and nulls are included in the output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.domain import IOS, PLAY, PROVIDERS, STARS
from habitlens.functions.columns import ColumnOrName, to_column, position_in
from habitlens.functions.json_text import mixed_type_array, json_struct, to_json_text
from habitlens.operators.joins import combine_scalars

ResultLookup = Callable[[str], DataFrame]


def _collect_sorted(
    order_by: ColumnOrName, item: Column, only: Column | None = None
) -> Column:
    """Collect ``item`` into an array sorted by ``order_by``, optionally filtered by ``only``."""
    keyed_item = F.struct(to_column(order_by).alias("key"), item.alias("item"))
    return F.sort_array(
        F.collect_list(keyed_item if only is None else F.when(only, keyed_item))
    )["item"]


def _collect_tuples(
    order_by: ColumnOrName, *values: ColumnOrName, only: Column | None = None
) -> Column:
    """Aggregate rows into a sorted array of JSON tuples."""
    fields = {f"at_{position}": value for position, value in enumerate(values)}
    rows = _collect_sorted(order_by, json_struct(**fields), only)
    return F.transform(
        rows, lambda row: mixed_type_array(*(row[name] for name in fields))
    )


def _collect_count_map(key: str, only: Column | None = None) -> Column:
    """Aggregate rows into a map from ``key`` to ``n``."""
    return F.map_from_entries(
        _collect_sorted(key, F.struct(F.col(key).cast("string"), "n"), only)
    )


def _render_kpis(get_result: ResultLookup) -> DataFrame:
    kpis = json_struct(
        appOpens="app_opens",
        accounts="accounts",
        activationPct="activation_pct",
        mau30="mau30",
        checkins24="checkins24",
        rating="rating",
        reviews="reviews",
        paying="paying",
        dauLatest="dau_latest",
        prayedEver="activated",
        leaked="leaked",
        active30="active30_pct",
    )
    return combine_scalars(get_result("kpi_totals"), get_result("kpi_rates")).select(
        to_json_text(kpis)
    )


def _render_signups(get_result: ResultLookup) -> DataFrame:
    return get_result("signups_by_provider").agg(
        to_json_text(_collect_tuples("day", "day", *PROVIDERS))
    )


def _render_dau(get_result: ResultLookup) -> DataFrame:
    return get_result("daily_activity").agg(
        to_json_text(_collect_tuples("day", "day", "dau", "checkins"))
    )


def _render_outcomes(get_result: ResultLookup) -> DataFrame:
    return get_result("outcome_distribution").agg(
        to_json_text(_collect_tuples("ord", "label", "n"))
    )


def _render_activation_by_type(get_result: ResultLookup) -> DataFrame:
    rows = _collect_tuples(
        position_in("provider", PROVIDERS), F.initcap("provider"), "pct", "n"
    )
    return get_result("activation_by_provider").agg(to_json_text(rows))


def _render_cohort(get_result: ResultLookup) -> DataFrame:
    return get_result("activation_by_month").agg(
        to_json_text(_collect_tuples("month", "label", "pct"))
    )


def _render_retention(get_result: ResultLookup) -> DataFrame:
    cohort = F.struct(
        F.col("cohort_week").alias("cohortWeek"), "size", "d1", "d7", "d30"
    )
    return get_result("cohort_retention").agg(
        to_json_text(_collect_sorted("cohort_week", cohort))
    )


def _render_geo(get_result: ResultLookup) -> DataFrame:
    geo = json_struct(
        countries=_collect_tuples("ord", "country", "cnt"),
        countries_pct=_collect_tuples("ord", "country", "pct"),
        languages=F.array().cast("array<string>"),
    )
    return get_result("top_countries").agg(to_json_text(geo))


def _render_streaks(get_result: ResultLookup) -> DataFrame:
    streaks = json_struct(
        buckets=_collect_sorted("ord", F.struct("label", "users")),
        total_users=F.max("total_users"),
        streak_ge7=json_struct(users=F.max("streak_ge7"), pct=F.max("pct_ge7")),
        streak_ge30=json_struct(users=F.max("streak_ge30"), pct=F.max("pct_ge30")),
        max_longest_streak=F.max("max_longest_streak"),
    )
    return get_result("streak_distribution").agg(to_json_text(streaks))


def _render_stickiness(get_result: ResultLookup) -> DataFrame:
    stickiness = json_struct(
        dauMau=F.max_by("dau_mau", "week_end"),
        dau=F.max_by("dau", "week_end"),
        mau=F.max_by("mau", "week_end"),
        series=_collect_tuples("week_end", "week_end", "dau_mau"),
    )
    return get_result("stickiness_series").agg(to_json_text(stickiness))


def _render_engagement(get_result: ResultLookup) -> DataFrame:
    rows = _collect_tuples(
        "ord", "category", "total", "on_time_pct", "late_pct", "missed_pct"
    )
    return get_result("category_quality").agg(to_json_text(json_struct(byPrayer=rows)))


def _render_github(get_result: ResultLookup) -> DataFrame:
    activity = get_result("commit_activity")
    kind = F.col("kind")
    n = F.col("n")
    repo_sort_key = "ord" if "ord" in activity.columns else "item"
    github = json_struct(
        daily=_collect_count_map("item", only=kind == "day"),
        perRepo=_collect_tuples(repo_sort_key, "label", "n", only=kind == "repo"),
        total=F.max(F.when(kind == "total", n)),
        activeDays=F.max(F.when(kind == "active_days", n)),
    )
    return activity.agg(to_json_text(github))


def _build_star_count_map() -> Column:
    return F.map_from_arrays(F.lit([str(stars) for stars in STARS]), "dist")


def _build_review_cards(**field_mapping: str) -> Column:
    return F.transform(
        "recent",
        lambda review: json_struct(**{k: review[v] for k, v in field_mapping.items()}),
    )


def _render_ios(get_result: ResultLookup) -> DataFrame:
    recent_reviews = _build_review_cards(
        rating="rating", title="title", body="excerpt", territory="territory"
    )
    summary = json_struct(
        rating="rating",
        reviews="reviews",
        dist=_build_star_count_map(),
        recent=recent_reviews,
    )
    return get_result(f"store_{IOS}").select(to_json_text(summary))


def _render_play(get_result: ResultLookup) -> DataFrame:
    summary = json_struct(
        ratingAllTime="rating_all_time",
        reviewsAllTime="reviews_all_time",
        ratingLast7d="rating",
        distLast7d=_build_star_count_map(),
        recent=_build_review_cards(
            rating="rating", text="excerpt", device="device", author="author"
        ),
    )
    return get_result(f"store_{PLAY}").select(to_json_text(summary))


def _render_edits_by_day(get_result: ResultLookup) -> DataFrame:
    return get_result("outreach_history").agg(to_json_text(_collect_count_map("day")))


def _make_rate_renderer(metric: str) -> Callable[[ResultLookup], DataFrame]:
    def render_rates(get_result: ResultLookup) -> DataFrame:
        series = get_result("vitals").filter(F.col("metric") == metric)
        return series.agg(to_json_text(_collect_tuples("day", "day", "rate")))

    return render_rates


# Renderers for the paths a refresh can replace: whole sections, or fields of multi-source sections.
RENDERERS: dict[str, Callable[[ResultLookup], DataFrame]] = {
    "kpis": _render_kpis,
    "signups": _render_signups,
    "dau": _render_dau,
    "outcomes": _render_outcomes,
    "activationByType": _render_activation_by_type,
    "cohort": _render_cohort,
    "retention": _render_retention,
    "geo": _render_geo,
    "streaks": _render_streaks,
    "stickiness": _render_stickiness,
    "engagement": _render_engagement,
    "github": _render_github,
    "stores.ios": _render_ios,
    "stores.play": _render_play,
    "reachoutHistory.byDay": _render_edits_by_day,
    "vitals.crash": _make_rate_renderer("crashRate"),
    "vitals.anr": _make_rate_renderer("anrRate"),
}
