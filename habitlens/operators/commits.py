"""Commit activity metrics. Commits are neither deduplicated nor filtered by date range."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.dates import parse_date_prefix
from habitlens.operators.joins import create_single_row_df, union_by_name


def count_commits(commits: DataFrame) -> DataFrame:
    """Count commits per ``repo`` and ``day`` in the author's time zone, dropping undated ones."""
    dated_commits = commits.select(
        "repo", parse_date_prefix("author_date").alias("day")
    ).dropna(subset="day")
    return dated_commits.groupBy("repo", "day").agg(F.count("*").alias("n"))


def commits_daily(counts: DataFrame) -> DataFrame:
    """Sum the output of ``count_commits`` per day across all repos."""
    return counts.groupBy("day").agg(F.sum("n").alias("n"))


def create_repos_df(spark: SparkSession, repos: Sequence[str]) -> DataFrame:
    """Create a DataFrame of the configured repos, with columns ``ord`` and ``repo``."""
    repo_array = F.from_json(F.lit(json.dumps(list(repos))), "array<string>")
    return create_single_row_df(spark).select(
        F.posexplode(repo_array).alias("ord", "repo")
    )


def count_commits_per_repo(counts: DataFrame, repos: DataFrame) -> DataFrame:
    """Count commits for each repo in ``repos``, including repos with none.

    ``name`` omits the owner prefix. The ``ord`` column from ``create_repos_df`` is kept if present.
    """
    totals = counts.groupBy("repo").agg(F.sum("n").alias("n"))
    name = F.get(F.split("repo", "/"), 1).alias("name")
    order_cols = ["ord"] if "ord" in repos.columns else []
    distinct_repos = repos.select("repo", name, *order_cols).distinct()
    return distinct_repos.join(totals, "repo", "left").fillna({"n": 0})


def summarize_commits(daily: DataFrame) -> DataFrame:
    """Aggregate a daily series into one row with its ``total`` and number of ``active_days``."""
    return daily.agg(
        F.zeroifnull(F.sum("n")).alias("total"), F.count("*").alias("active_days")
    )


def commit_activity(counts: DataFrame, repos: DataFrame) -> DataFrame:
    """Union the daily counts, per-repo counts and both totals into ``kind, item, label, n`` rows."""
    daily = commits_daily(counts)
    totals = summarize_commits(daily).unpivot([], ["total", "active_days"], "kind", "n")
    per_repo = count_commits_per_repo(counts, repos).withColumnsRenamed(
        {"repo": "item", "name": "label"}
    )
    return union_by_name(
        per_repo.select(F.lit("repo").alias("kind"), "*"),
        daily.select(
            F.lit("day").alias("kind"), F.col("day").cast("string").alias("item"), "n"
        ),
        totals.withColumn("item", F.lit("")),
    )
