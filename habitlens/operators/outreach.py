"""Creator outreach metrics from the leads sheet and its edit log.

The sheet is maintained manually, so leads may be duplicated and values may have inconsistent
casing or surrounding whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitlens.domain import LEAD_STATUSES, RESTRICTED_MARKETS
from habitlens.functions.columns import or_default, position_in
from habitlens.functions.crypto import DataKey, try_decrypt_text
from habitlens.functions.dates import (
    parse_date_prefix,
    parse_timestamp_prefix,
    period_number,
    seconds_between,
)
from habitlens.functions.json_text import extract_string_fields
from habitlens.functions.ratios import percent, ratio
from habitlens.operators.filters import drop_log_noise
from habitlens.operators.merging import merge_max
from habitlens.operators.shaping import unpivot_buckets

POOL = "pool"
QUARANTINED = "quarantined"


def _normalize_text(col: str) -> Column:
    return F.lower(F.trim(col))


def count_funnel_stages(leads: DataFrame, num_stages: int = 5) -> DataFrame:
    """Count leads at or beyond each stage, with the conversion rate from the previous stage."""
    staged_leads = leads.filter(F.col("stage").between(1, num_stages))
    max_stages = staged_leads.groupBy("lead_id").agg(F.max("stage").alias("stage"))
    stage_counts = F.array(
        *(F.count_if(F.col("stage") >= stage) for stage in range(1, num_stages + 1))
    )
    funnel = max_stages.agg(stage_counts.alias("reached")).select(
        "reached", F.posexplode("reached").alias("pos", "n")
    )
    pos = F.col("pos")
    step_pct = percent("n", F.get("reached", pos - 1))
    return funnel.select((pos + 1).alias("stage"), "n", step_pct.alias("step_pct"))


def summarize_outreach_status(leads: DataFrame) -> DataFrame:
    """Count leads by their most advanced status, with the reply rate among contacted leads."""
    status_rank = or_default(position_in(_normalize_text("status"), LEAD_STATUSES), 1)
    max_ranks = leads.groupBy("lead_id").agg(F.max(status_rank).alias("rank"))
    wide_df = max_ranks.agg(
        *(
            F.count_if(F.col("rank") == position).alias(status)
            for position, status in enumerate(LEAD_STATUSES, start=1)
        )
    )
    reply_pct = percent("replied", F.col("contacted") + F.col("replied"))
    long_df = unpivot_buckets(
        wide_df.withColumn("reply_pct", reply_pct), LEAD_STATUSES, value="n"
    )
    return long_df.select(F.col("label").alias("status"), "n", "reply_pct")


def classify_leads(
    leads: DataFrame,
    key: DataKey,
    restricted_markets: Sequence[str] = RESTRICTED_MARKETS,
) -> DataFrame:
    """Return one row per lead with its ``group`` and the encrypted contact that determined it.

    A lead is ``quarantined`` if any of its rows is in a restricted market. Otherwise it is in the
    ``pool`` if all its rows are queued and one of them has an email. Contacts are decrypted only
    to check for that email; the plaintext is never included in the output.
    """
    is_restricted = or_default(
        _normalize_text("market").isin(
            *(market.lower() for market in restricted_markets)
        ),
        False,
    )
    is_queued = _normalize_text("status").eqNullSafe("queued")
    decrypted = try_decrypt_text("iv", "ct", key.as_column(leads.sparkSession))
    has_email = extract_string_fields("opened", "email")["email"] != ""
    contact = F.struct("iv", "ct", "market", "followers")
    per_lead = (
        leads.withColumn("opened", F.when(is_queued & ~is_restricted, decrypted))
        .select(
            "lead_id",
            is_queued.alias("queued"),
            F.when(is_restricted, contact).alias("barred"),
            F.when(has_email, contact).alias("writable"),
        )
        .groupBy("lead_id")
        .agg(
            F.bool_and("queued").alias("queued"),
            F.max("barred").alias("barred"),
            F.max("writable").alias("writable"),
        )
    )
    group = F.when(F.col("barred").isNotNull(), QUARANTINED).when(
        F.col("queued") & F.col("writable").isNotNull(), POOL
    )
    selected_contact = F.coalesce("barred", "writable").alias("contact")
    return per_lead.select("lead_id", group.alias("group"), selected_contact).select(
        "lead_id", "group", "contact.*"
    )


def summarize_lead_pool(
    classified_leads: DataFrame, messages_per_day: int = 100
) -> DataFrame:
    """Return one row with the size of each group and the days until the pool is exhausted."""
    group_sizes = (
        F.count_if(F.col("group") == group).alias(group)
        for group in (QUARANTINED, POOL)
    )
    counts = classified_leads.agg(F.count("*").alias("leads"), *group_sizes)
    return counts.withColumn("days_left", ratio(POOL, F.lit(messages_per_day), 1))


def count_daily_edits(edits: DataFrame) -> DataFrame:
    """Count edits per day as ``day, n``, excluding log noise. Supports streaming input."""
    edit_dates = (
        drop_log_noise(edits).select(parse_date_prefix("ts").alias("day")).dropna()
    )
    return edit_dates.groupBy("day").agg(F.count("*").alias("n"))


def compare_with_history(history: DataFrame, live: DataFrame) -> DataFrame:
    """Return the historical and live counts for each day, with their maximum as ``n``."""
    n, null_count = F.col("n"), F.lit(None)
    return merge_max(
        history.select("day", n.alias("history_n"), null_count.alias("live_n"), n),
        live.select("day", null_count.alias("history_n"), n.alias("live_n"), n),
    )


def edit_sessions(edits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each editor's edits into sessions, splitting on gaps longer than ``gap_minutes``.

    Edits in the same ``gap_minutes`` time bucket always share a session, so they are
    pre-aggregated before the shuffle. Each editor's window partition then holds one row per
    bucket, regardless of edit volume.
    """
    edit_times = (
        drop_log_noise(edits)
        .filter(F.col("editor") != "")
        .select("editor", parse_timestamp_prefix("ts").alias("at"))
    )
    time_buckets = (
        edit_times.groupBy("editor", period_number("at", gap_minutes))
        .agg(
            F.min("at").alias("start"),
            F.max("at").alias("end"),
            F.count("*").alias("edits"),
        )
        .filter(F.col("start").isNotNull())
    )
    editor_window = Window.partitionBy("editor").orderBy("start")
    is_new_session = (
        seconds_between(F.lag("end").over(editor_window), "start") > gap_minutes * 60
    )
    return (
        time_buckets.withColumn("after_pause", is_new_session)
        .withColumn("session", F.count_if("after_pause").over(editor_window))
        .groupBy("editor", "session")
        .agg(
            F.min("start").alias("started_at"),
            F.max("end").alias("ended_at"),
            F.sum("edits").alias("edits"),
        )
        .drop("session")
    )


def build_cell_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each cell, with version numbers and validity intervals.

    Changes within the same second are deduplicated to the last one logged. Versions are numbered
    within each day, then offset by the cell's version count from earlier days, which limits a
    window partition to one day of versions even for heavily edited cells.
    """
    cell_key = ["tab", "cell"]
    latest_change = F.max_by(
        F.struct(or_default("value", "").alias("value"), "editor"), "row_no"
    )
    versions = (
        drop_log_noise(changes)
        .filter((F.col("tab") != "") & (F.col("cell") != ""))
        .groupBy(*cell_key, parse_timestamp_prefix("ts").alias("valid_from"))
        .agg(latest_change.alias("last"), F.count("*").alias("edits"))
        .dropna(subset="valid_from")
        .withColumn("day", F.col("valid_from").cast("date"))
    )
    cell_window = Window.partitionBy(*cell_key).orderBy("day")
    daily_offsets = versions.groupBy(*cell_key, "day").agg(
        (F.sum(F.count("*")).over(cell_window) - F.count("*")).alias("earlier"),
        F.lead(F.min("valid_from")).over(cell_window).alias("resumed_at"),
    )
    cell_day_window = Window.partitionBy(*cell_key, "day").orderBy("valid_from")
    return versions.join(daily_offsets, [*cell_key, "day"]).select(
        *cell_key,
        (F.col("earlier") + F.row_number().over(cell_day_window))
        .cast("int")
        .alias("version"),
        "last.*",
        "valid_from",
        F.coalesce(F.lead("valid_from").over(cell_day_window), "resumed_at").alias(
            "valid_to"
        ),
        "edits",
    )
