"""Declared schemas for all input tables. The first column of each table is its primary key."""

from __future__ import annotations

from pyspark.sql import DataFrame

APP_TABLES = {
    "app_users": {"id": "bigint", "created_at": "timestamp_ntz", "lang": "string"},
    "identities": {"id": "bigint", "meta": "string"},
    "activity": {
        "log_id": "bigint",
        "user_id": "bigint",
        "created_at": "timestamp_ntz",
        "activity_date": "date",
        "status": "string",
        "category": "string",
    },
    "subscriptions": {
        "subscription_id": "bigint",
        "user_id": "bigint",
        "status": "string",
        "created_at": "timestamp_ntz",
    },
    "streaks": {
        "user_id": "bigint",
        "current_streak": "bigint",
        "longest_streak": "bigint",
    },
    "locations": {"cell": "string", "response": "string"},
}

PAGE_TABLES = {
    "commit_pages": {
        "page_id": "bigint",
        "repo": "string",
        "page": "int",
        "http_status": "int",
        "body": "string",
    },
    "review_pages": {
        "page_id": "bigint",
        "store": "string",
        "pulled_at": "timestamp_ntz",
        "page": "int",
        "url": "string",
        "http_status": "int",
        "body": "string",
    },
    "vitals_pages": {
        "page_id": "bigint",
        "metric": "string",
        "pulled_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
}

TEAM_TABLES = {
    "edit_log": {"row_no": "bigint", "cells": "array<string>"},
    "leads": {
        "lead_id": "bigint",
        "stage": "int",
        "status": "string",
        "market": "string",
        "followers": "bigint",
        "iv": "string",
        "ct": "string",
    },
    "snapshots": {
        "snapshot_id": "bigint",
        "written_at": "timestamp_ntz",
        "sealed": "boolean",
        "payload": "string",
    },
}

EXPORT_TABLES = {
    "review_export": {
        "export_id": "bigint",
        "written_at": "timestamp_ntz",
        "rating": "int",
        "lang": "string",
        "body": "string",
        "translation": "string",
        "replied_at": "timestamp_ntz",
    },
}

COLUMNS = APP_TABLES | PAGE_TABLES | TEAM_TABLES | EXPORT_TABLES

# Maps each user-scoped table to its user ID column.
USER_COLUMNS = {
    "app_users": "id",
    "identities": "id",
    "activity": "user_id",
    "subscriptions": "user_id",
    "streaks": "user_id",
}


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def get_column_types(table: str, text_ids: bool = False) -> dict[str, str]:
    """Return a table's column types, using string user IDs if ``text_ids`` is set."""
    use_string_id = text_ids and table in USER_COLUMNS
    return COLUMNS[table] | ({USER_COLUMNS[table]: "string"} if use_string_id else {})


def check_schema(table: str, df: DataFrame, text_ids: bool = False) -> None:
    """Raise ``SchemaMismatchError`` listing any missing, extra or incorrectly typed columns."""
    expected = get_column_types(table, text_ids)
    actual = dict(df.dtypes)
    mismatches = [
        f"{name}: expected {expected.get(name, 'no such column')}, found {actual.get(name, 'none')}"
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{table} differs from its declared schema ({'; '.join(mismatches)})"
        )
