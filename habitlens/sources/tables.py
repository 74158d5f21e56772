"""Common interface for reading input tables from any supported source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions import json_text
from habitlens.sources.database import Database
from habitlens.sources.schemas import (
    COLUMNS,
    PAGE_TABLES,
    check_schema,
    get_column_types,
    to_ddl,
)
from habitlens.storage.files import Folder
from habitlens.storage.store import Store


@dataclass(frozen=True)
class Extracts:
    """A folder of Parquet extracts. ``tables`` maps logical table names to file base names."""

    folder: str
    tables: Mapping[str, str] = field(default_factory=dict)
    text_ids: bool = False

    def path(self, table: str) -> str:
        """Return the path to a table's Parquet file or directory."""
        return extract_path(self.folder, self.tables.get(table, table))


Source = str | Extracts | Database | Store


def scan_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a table with its declared schema from a folder, a database or a loaded store.

    A folder contains ``<table>.parquet``. API responses may instead be stored one per file in a
    ``<table>`` subfolder; see ``scan_page_files`` and ``scan_sheet_files``.
    """
    if isinstance(source, Database):
        return source.scan(spark, table)
    if isinstance(source, Store):
        return source.read(table)
    extracts = _as_extracts(source)
    if not _is_raw_file_table(spark, extracts, table):
        column_types = get_column_types(table, extracts.text_ids)
        return spark.read.schema(to_ddl(column_types)).parquet(extracts.path(table))
    if table in PAGE_TABLES:
        return scan_page_files(spark, f"{extracts.folder}/{table}", table)
    return scan_sheet_files(spark, f"{extracts.folder}/{table}")


def scan_tables(spark: SparkSession, source: Source, *tables: str) -> list[DataFrame]:
    """Read multiple tables from the same source."""
    return [scan_table(spark, source, table) for table in tables]


def scan_checked(
    spark: SparkSession, source: Source, table: str, extra_columns: bool = False
) -> DataFrame:
    """Like ``scan_table``, but validate Parquet extracts against the declared schema first.

    Without validation, a column missing from an extract would be read as all nulls. Set
    ``extra_columns`` to allow undeclared columns in the extract.
    """
    if isinstance(source, Database | Store):
        return scan_table(spark, source, table)
    extracts = _as_extracts(source)
    if not _is_raw_file_table(spark, extracts, table):
        extract_df = spark.read.parquet(extracts.path(table))
        ignored_cols = (
            set(extract_df.columns) - COLUMNS[table].keys() if extra_columns else ()
        )
        check_schema(table, extract_df.drop(*ignored_cols), extracts.text_ids)
    return scan_table(spark, extracts, table)


def extract_path(folder: str, table: str) -> str:
    """Return the path to a table's Parquet file or directory in ``folder``."""
    return f"{folder}/{table}.parquet"


def has_extract(spark: SparkSession, folder: str, table: str) -> bool:
    """Return whether ``folder`` contains a Parquet extract of the table."""
    return Folder(spark, folder).exists(f"{table}.parquet")


def scan_page_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a page table stored as one file per API response.

    Each file is named by its page ID and contains the response body. Request metadata comes from
    percent-encoded partition folders: ``repo=acme%2Fapp/page=1/http_status=200/17.json``.
    """
    request_cols = {
        name: dtype
        for name, dtype in PAGE_TABLES[table].items()
        if name not in ("page_id", "body")
    }
    df = spark.read.schema(to_ddl({"value": "string"} | request_cols)).text(
        folder, wholetext=True
    )
    pages_df = df.withColumns({"page_id": _file_number(), "body": F.col("value")})
    return pages_df.select(*PAGE_TABLES[table])


def scan_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the edit log from spreadsheet responses, ``{"values": [[cell, ...], ...]}``.

    Each file is named by its first row number, e.g. ``2.json``. A truncated file fails the read,
    because counts from a partial log would be mistaken for complete ones.
    """
    response = json_text.parse("value", "struct<values: array<array<string>>>")
    parse_error = F.raise_error(
        F.concat(F.lit("malformed sheet response "), "_metadata.file_name")
    )
    df = spark.read.text(folder, wholetext=True).select(
        _file_number().alias("first_row"),
        F.posexplode(F.coalesce(response, parse_error)["values"]).alias("pos", "cells"),
    )
    return df.select((F.col("first_row") + F.col("pos")).alias("row_no"), "cells")


def _as_extracts(source: str | Extracts) -> Extracts:
    return source if isinstance(source, Extracts) else Extracts(source)


def _is_raw_file_table(spark: SparkSession, extracts: Extracts, table: str) -> bool:
    if table in extracts.tables or table not in (*PAGE_TABLES, "edit_log"):
        return False
    folder = extracts.folder
    return not has_extract(spark, folder, table) and Folder(spark, folder).exists(table)


def _file_number() -> Column:
    return F.substring_index("_metadata.file_name", ".", 1).cast("long")
