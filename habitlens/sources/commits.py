"""Reader for the commit history feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.sources.pages import FeedSchema

COMMIT_FEED = FeedSchema(
    "struct<sha: string, commit: struct<author: struct<date: string>>>"
)


def read_commits(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per commit, keeping duplicates and the raw author date."""
    exploded_df = pages.select(
        "page_id",
        "repo",
        F.posexplode(COMMIT_FEED.elements(pages)).alias("pos", "entry"),
    )
    return exploded_df.select(
        "page_id",
        "pos",
        "repo",
        "entry.sha",
        F.col("entry.commit.author.date").alias("author_date"),
    )
