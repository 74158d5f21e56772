"""Publish snapshots to a store and read them back."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.execution import cached, run_concurrently
from habitlens.functions import json_text
from habitlens.functions.crypto import DataKey
from habitlens.functions.dates import format_iso_timestamp
from habitlens.jobs.outcome import StagingResult
from habitlens.operators.joins import create_single_row_df, union_by_name
from habitlens.snapshot import reading, writing
from habitlens.snapshot.history import decrypt_snapshots, get_previous_snapshot
from habitlens.snapshot.layout import SECTIONS
from habitlens.storage.store import Store, TableVersion

# Encrypted (sealed) documents are stored separately so a run without a key never overwrites one.
_SEALED = "sealed_snapshot"
_PLAIN = "plain_snapshot"
_FILE_NAMES = {_SEALED: "snapshot.enc.json", _PLAIN: "snapshot.json"}
# Sentinel snapshot IDs that sort these origins before or after the archive's own IDs.
_OLDEST = -(2**63)
_BARE = 2**63 - 2
_NEWEST = 2**63 - 1
_ORIGINS = {_BARE: "file", _NEWEST: "published snapshot"}


class UnreadableSnapshotError(RuntimeError):
    """The published snapshot cannot be read, so replacing it would lose its history."""


def _snapshot_kind(key: DataKey | None) -> str:
    return _PLAIN if key is None else _SEALED


def _as_snapshot(payloads_df: DataFrame, snapshot_id: int, sealed: bool) -> DataFrame:
    metadata_columns = {"snapshot_id": F.lit(snapshot_id), "sealed": F.lit(sealed)}
    return payloads_df.toDF("payload").withColumns(metadata_columns)


def _read_published(store: Store, kind: str) -> DataFrame:
    return _as_snapshot(store.read(kind), _NEWEST, sealed=kind == _SEALED)


def published_path(store: Store, key: DataKey | None = None) -> str:
    """Return the path of the document to serve: encrypted if a key is given, else plaintext."""
    (path,) = store.tables[_snapshot_kind(key)].paths
    return store.folder.path(path)


def read_published_document(store: Store, key: DataKey | None = None) -> DataFrame:
    """Read the current snapshot as one row with its plaintext ``document`` or error ``reason``."""
    return decrypt_snapshots(_read_published(store, _snapshot_kind(key)), key)


def _require_readable(store: Store, key: DataKey | None) -> None:
    (reason,) = read_published_document(store, key).select("reason").first() or [
        "empty_file"
    ]
    if reason:
        raise UnreadableSnapshotError(
            f"cannot read {published_path(store, key)}: {reason}"
        )


def load_previous_snapshot(
    store: Store,
    archive_df: DataFrame | None,
    key: DataKey | None,
    sealed_file: str | None = None,
    plain_file: str | None = None,
) -> DataFrame:
    """Load the store's published snapshot, falling back to a standalone file, then the archive.

    An encrypted snapshot that can be decrypted takes precedence over any plaintext one. The
    standalone files are never modified.

    Raises ``UnreadableSnapshotError`` so that a run with the wrong key does not supersede a
    snapshot whose manually maintained sections it cannot carry forward.
    """
    if _snapshot_kind(key) in store.tables:
        _require_readable(store, key)
    candidates = [
        _as_snapshot(
            create_single_row_df(store.spark).select(F.lit("{}")), _OLDEST, sealed=False
        )
    ]
    candidates += [
        _read_published(store, kind) for kind in _FILE_NAMES if kind in store.tables
    ]
    if archive_df is not None:
        candidates.append(archive_df)
    for path, sealed in ((sealed_file, True), (plain_file, False)):
        if path is not None:
            payload_df = store.spark.read.text(path, wholetext=True)
            candidates.append(_as_snapshot(payload_df, _BARE, sealed))
    return get_previous_snapshot(union_by_name(*candidates), key)


def _describe_origin(previous: DataFrame) -> str:
    """Describe where the previous snapshot was loaded from, e.g. ``sealed file``."""
    snapshot_id, sealed = previous.select("snapshot_id", "sealed").first()
    if snapshot_id == _OLDEST:
        return "empty"
    return f"{'sealed' if sealed else 'plain'} {_ORIGINS.get(snapshot_id, f'snapshot {snapshot_id}')}"


def write_snapshot(
    store: Store,
    staging_result: StagingResult,
    previous: DataFrame,
    as_of: datetime,
    key: DataKey | None = None,
) -> None:
    """Merge staged results into the previous snapshot and publish it, encrypted if a key is given.

    ``previous`` comes from ``load_previous_snapshot``. The result tables, the ``sections`` table,
    the document and the state of each section are committed atomically.
    """
    staged = {table.name: table for table in staging_result.tables}

    def read_result(table_name: str) -> DataFrame:
        # Each section is aggregated into one row, so coalesce to one partition to avoid a shuffle.
        return store.read(staged[table_name]).coalesce(1)

    fresh_parts = [
        *staging_result.fresh,
        *writing.build_refresh_metadata(staging_result.fresh, as_of),
    ]
    fresh_sections = sorted(set(map(writing.section_of, fresh_parts)))
    state = F.when(F.col("section").isin(fresh_sections), "fresh").otherwise("carried")
    merged_df = writing.merge_sections(
        previous, read_result, staging_result.fresh, as_of
    )
    # Partition by a copy of the section column: directory names cannot represent every JSON key.
    labelled_df = merged_df.withColumns({"state": state, "name": F.col("section")})
    staged_sections = store.stage("sections", labelled_df, partition_by="name")

    sections_df = store.read(staged_sections).coalesce(1)
    staged_document, states, origin = run_concurrently(
        store.spark,
        partial(_stage_document, store, writing.assemble_document(sections_df), key),
        sections_df.select("section", "state").collect,
        partial(_describe_origin, previous),
    )
    notes = {
        "as_of": format_iso_timestamp(as_of),
        "started_from": origin,
        "states": dict(sorted(states)),
        "fresh_parts": sorted(fresh_parts),
        "reasons": dict(staging_result.reasons),
    }
    store.commit(*staging_result.tables, staged_sections, staged_document, notes=notes)


def reencrypt_snapshot(store: Store, old_key: DataKey, new_key: DataKey) -> None:
    """Republish the current encrypted document under a new key, for later refreshes to use."""
    _require_readable(store, old_key)
    store.commit(
        _stage_document(store, read_published_document(store, old_key), new_key)
    )


def _stage_document(
    store: Store, document: DataFrame, key: DataKey | None
) -> TableVersion:
    kind = _snapshot_kind(key)
    return store.stage_file(
        kind, writing.build_payload(document, key), _FILE_NAMES[kind]
    )


def describe_published(
    store: Store, key: DataKey | None = None, by_member: Sequence[str] = ()
) -> DataFrame:
    """Return the current document as ``section, state, entries, doc`` rows.

    Sections in ``by_member`` get one row per member, with names like ``stores.ios``.
    """
    fresh_parts = store.notes["fresh_parts"]
    fresh_names = sorted({*fresh_parts, *map(writing.section_of, fresh_parts)})
    qualified_name = F.concat_ws(".", "section", "member")
    return writing.split_document(
        read_published_document(store, key), by_member
    ).select(
        qualified_name.alias("section"),
        F.when(qualified_name.isin(fresh_names), "fresh")
        .otherwise("carried")
        .alias("state"),
        json_text.entry_count("doc").alias("entries"),
        "doc",
    )


def unpack_snapshots(
    store: Store, snapshots_df: DataFrame, key: DataKey | None = None
) -> None:
    """Write a typed table for each section, plus ``unreadable_snapshots`` with failure reasons."""
    with cached(
        reading.parse_documents(decrypt_snapshots(snapshots_df, key)), eager=True
    ) as parsed_df:
        tables = {
            section: reading.extract_section(parsed_df, section) for section in SECTIONS
        }
        unreadable_df = parsed_df.dropna(subset="reason").select(
            "snapshot_id", "sealed", "reason"
        )
        store.commit(*store.stage_all(unreadable_snapshots=unreadable_df, **tables))
