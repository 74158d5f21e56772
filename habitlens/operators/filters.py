"""Row filters that compare columns with literals to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.domain import NOISE_TYPES
from habitlens.functions.columns import ColumnOrName, null_if_empty
from habitlens.functions.dates import Days, timestamp_literal
from habitlens.functions.json_text import extract_string_fields

# Partition column of loaded tables, holding the date of ``created_at``.
CREATED_DAY = "created_day"


def filter_time_window(
    df: DataFrame, col: str, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Keep rows with a timestamp in ``[start, end)``. Both bounds are optional.

    On a loaded table, bounds on ``created_at`` also prune date partitions.
    """
    can_prune = col == "created_at" and CREATED_DAY in df.columns
    predicate = F.col(col).isNotNull()
    if start is not None:
        predicate &= F.col(col) >= timestamp_literal(start)
        if can_prune:
            predicate &= F.col(CREATED_DAY) >= start.date()
    if end is not None:
        predicate &= F.col(col) < timestamp_literal(end)
        if can_prune:
            predicate &= F.col(CREATED_DAY) <= (end - timedelta.resolution).date()
    return df.filter(predicate)


def filter_date_window(
    df: DataFrame, col: str, as_of: datetime, days: int, lag: int = 0
) -> DataFrame:
    """Keep rows dated within the ``days``-day window ending ``lag`` days before ``as_of``."""
    return df.filter(Days.ending(as_of.date() - timedelta(days=lag), days).spans(col))


def filter_by_status(
    df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = ()
) -> DataFrame:
    """Keep rows with a non-null status that is in ``include`` (if given) and not in ``exclude``."""
    status = F.col("status")
    predicate = status.isNotNull() if include is None else status.isin(*include)
    return df.filter(predicate & ~status.isin(*exclude) if exclude else predicate)


def drop_null_users(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id``, which count as check-ins but never as active users."""
    return df.filter(F.col("user_id").isNotNull())


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is null, empty or only spaces. Other whitespace is not blank."""
    return null_if_empty(F.trim(text)).isNull()


def non_blank_field(
    df: DataFrame, col: str, field: str, also: Sequence[str] = ()
) -> DataFrame:
    """Extract JSON fields ``field`` and ``also`` as columns; drop rows with a blank ``field``."""
    # The generator blocks filter pushdown, which would otherwise parse every row twice.
    parsed = df.select("*", F.inline(F.array(extract_string_fields(col, field, *also))))
    return parsed.filter(~is_blank(field))


def drop_log_noise(
    edits: DataFrame, noise_types: Sequence[str] = NOISE_TYPES
) -> DataFrame:
    """Drop log rows with no timestamp or a change type in ``noise_types``. Null types are kept."""
    change_type = F.col("change_type")
    return edits.filter(
        (F.col("ts") != "") & (change_type.isNull() | ~change_type.isin(*noise_types))
    )
