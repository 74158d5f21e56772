"""Merge refreshed sections into the previous snapshot document."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.domain import VITALS
from habitlens.execution import run_concurrently
from habitlens.functions import json_text
from habitlens.functions.columns import map_literal
from habitlens.functions.crypto import DataKey, encrypt_rows
from habitlens.functions.dates import format_iso_timestamp
from habitlens.operators.joins import create_single_row_df, union_by_name
from habitlens.snapshot.sections import RENDERERS, ResultLookup

# Source description published with the outreach history.
HISTORY_SOURCE = "Earlier snapshots and the spreadsheet's change log"

# Merge precedence: when a field has several candidate values, the highest rank is published.
_PLACEHOLDER, _PREVIOUS, _FRESH = range(3)


def section_of(part: str) -> str:
    """Return the top-level section of a path such as ``kpis`` or ``stores.ios``."""
    return part.partition(".")[0]


def build_refresh_metadata(
    refreshed_parts: Sequence[str], as_of: datetime
) -> dict[str, str]:
    """Build the timestamp and source metadata for the refreshed parts, keyed by path."""
    timestamp = format_iso_timestamp(as_of)
    section_metadata = {
        "stores.pulledAt": timestamp,
        "vitals.pulledAt": timestamp,
        "reachoutHistory.liveUpdatedAt": timestamp,
        "reachoutHistory.source": HISTORY_SOURCE,
    }
    refreshed_sections = set(map(section_of, refreshed_parts))
    return {"generatedAt": timestamp} | {
        part: value
        for part, value in section_metadata.items()
        if section_of(part) in refreshed_sections
    }


def split_document(
    documents: DataFrame, sections_to_explode: Sequence[str] = ()
) -> DataFrame:
    """Split a ``document`` into ``section, member, doc`` rows, where ``doc`` is a JSON string.

    Sections in ``sections_to_explode`` produce one row per field. For the others, ``member`` is
    null and ``doc`` is the whole section.
    """
    sections = documents.select(
        F.explode(json_text.object_to_map("document")).alias("section", "doc")
    )
    whole_section = F.array(
        F.struct(F.lit(None).cast("string").alias("key"), F.col("doc").alias("value"))
    )
    field_entries = F.when(
        F.col("section").isin(list(sections_to_explode)),
        F.map_entries(json_text.object_to_map("doc")),
    )
    return sections.select(
        "section",
        F.inline(field_entries.otherwise(whole_section)).alias("member", "doc"),
    )


def merge_sections(
    previous: DataFrame,
    get_result: ResultLookup,
    refreshed_parts: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Upsert refreshed parts into the previous document and return ``section, doc`` rows.

    ``refreshed_parts`` are rendered from the tables returned by ``get_result``. Everything else in
    the ``previous`` document is preserved, including fields this library does not declare.
    """
    spark = previous.sparkSession
    sections_to_explode = sorted(
        {section_of(part) for part in refreshed_parts if "." in part}
    )

    def render_part(part: str) -> DataFrame:
        return RENDERERS[part](get_result).toDF("doc").withColumn("part", F.lit(part))

    rendered_dfs = run_concurrently(
        spark, *(partial(render_part, part) for part in refreshed_parts)
    )
    candidates = [
        split_document(previous, sections_to_explode).withColumn(
            "rank", F.lit(_PREVIOUS)
        ),
        _with_merge_rank(
            union_by_name(
                _create_constant_parts(
                    spark, build_refresh_metadata(refreshed_parts, as_of)
                ),
                *rendered_dfs,
            ),
            _FRESH,
        ),
    ]
    if "vitals" in sections_to_explode:
        # The dashboard expects both series whenever the section is present.
        empty_series = {f"vitals.{name}": [] for name in VITALS.values()}
        candidates.append(
            _with_merge_rank(_create_constant_parts(spark, empty_series), _PLACEHOLDER)
        )

    top_ranked_doc = F.max_by("doc", "rank").alias("doc")
    merged_df = (
        union_by_name(*candidates).groupBy("section", "member").agg(top_ranked_doc)
    )
    whole_section = F.max(F.when(F.col("member").isNull(), F.col("doc")))
    doc = F.coalesce(whole_section, json_text.json_object_agg("member", "doc"))
    return merged_df.groupBy("section").agg(doc.alias("doc"))


def _create_constant_parts(
    spark: SparkSession, values: Mapping[str, object]
) -> DataFrame:
    json_by_part = map_literal(
        {part: json.dumps(value) for part, value in values.items()}
    )
    return create_single_row_df(spark).select(
        F.explode(json_by_part).alias("part", "doc")
    )


def _with_merge_rank(parts: DataFrame, rank: int) -> DataFrame:
    field_names = F.split("part", r"\.")
    return parts.select(
        field_names[0].alias("section"),
        F.get(field_names, 1).alias("member"),
        "doc",
        F.lit(rank).alias("rank"),
    )


def assemble_document(sections: DataFrame) -> DataFrame:
    """Aggregate ``section, doc`` rows into a single row containing the JSON ``document``."""
    return sections.agg(json_text.json_object_agg("section", "doc").alias("document"))


def build_payload(document: DataFrame, key: DataKey | None) -> DataFrame:
    """Build the payload to publish for a ``document``.

    Returns an encrypted ``{iv, ct}`` envelope if ``key`` is given, otherwise the plaintext.
    """
    if key is None:
        return document.select("document")
    return encrypt_rows(document, F.col("document"), key).select(
        json_text.to_json_text(F.struct("iv", "ct"))
    )
