"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import base64
import hashlib
import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.crypto import DataKey
from habitlens.plans.sql_parts import FIXED_AS_OF
from habitlens.sources.schemas import COLUMNS, to_ddl
from habitlens.storage.store import Store

AS_OF = datetime.fromisoformat(FIXED_AS_OF)
TODAY = AS_OF.date()

# Test-only keys. The sample tables are encrypted with KEY.
KEY = DataKey(hashlib.sha256(b"fixture key one").digest())
OTHER_KEY = DataKey(hashlib.sha256(b"fixture key two").digest())

Rows = Iterable[Mapping[str, Any]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _records_to_arrow(
    columns: Mapping[str, str], records: Sequence[Mapping[str, Any]]
) -> pa.Table:
    def coerce_value(value: Any, dtype: str) -> Any:
        parse = {"date": day, "timestamp_ntz": at}.get(dtype)
        return parse(value) if parse and isinstance(value, str) else value

    return pa.table(
        {
            name: pa.array(
                [coerce_value(row.get(name), dtype) for row in records],
                _ARROW_TYPES[dtype],
            )
            for name, dtype in columns.items()
        }
    )


def make_input_table(name: str, records: Rows) -> pa.Table:
    """Build an Arrow input table. The key defaults to the 1-based row number, other columns to null."""
    key = next(iter(COLUMNS[name]))
    key_type = str if COLUMNS[name][key] == "string" else int
    return _records_to_arrow(
        COLUMNS[name], [{key: key_type(n), **row} for n, row in enumerate(records, 1)]
    )


def table(spark: SparkSession, name: str, records: Rows) -> DataFrame:
    return spark.createDataFrame(make_input_table(name, records), to_ddl(COLUMNS[name]))


def make_df(
    spark: SparkSession, schema: str, values: Iterable[Sequence[Any]]
) -> DataFrame:
    """Any small table, from a schema like ``day date, n bigint`` and tuples."""
    columns = dict(column.split() for column in schema.split(", "))
    records = [dict(zip(columns, row, strict=True)) for row in values]
    return spark.createDataFrame(_records_to_arrow(columns, records), schema)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(make_input_table(name, records), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_checkin(
    user: int | None, timestamp: str, status: str | None = "on_time", **overrides: Any
) -> dict:
    """Build a check-in record created at ``timestamp``, with the same day as its activity date."""
    defaults = {
        "created_at": timestamp,
        "activity_date": timestamp[:10],
        "category": "fajr",
    }
    return {"user_id": user, "status": status, **defaults, **overrides}


def make_page(body: Any, **overrides: Any) -> dict:
    """Build a successful raw API response page. JSON-encode ``body`` unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    defaults = {
        "http_status": 200,
        "page": 1,
        "pulled_at": "2026-06-09",
        "url": "first",
    }
    return {**defaults, "body": text, **overrides}


def commit(timestamp: str | None) -> dict:
    return {"sha": "0f", "commit": {"author": {"date": timestamp}}}


def make_ios_review(review_id: str | None, rating: Any, **attributes: Any) -> dict:
    return {"id": review_id, "attributes": {"rating": rating, **attributes}}


def make_vitals_reading(start_date: str, metric: str, value: str | None) -> dict:
    year, month, day_of_month = map(int, start_date.split("-"))
    return {
        "startTime": {"year": year, "month": month, "day": day_of_month},
        "metrics": [{"metric": metric, "decimalValue": {"value": value}}],
    }


def _sort_key(row: Sequence[Any]) -> list[tuple]:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_sort_key)


def reopen_store(store: Store) -> Store:
    """Reopen the store from its path, as a new process would."""
    return Store(store.spark, store.folder.path(""))


def rows_written(store: Store) -> int:
    """Count the rows written by the store's latest commit across all tables."""
    files = Path(store.folder.path("")).glob(f"*/write=v{store.version}-*/**/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(query)
        return result.columns, sorted(result.fetchall(), key=_sort_key)


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, exact: bool = True
) -> None:
    columns, expected = run_sql(data_dir, query)
    actual = rows(df)
    assert df.columns == columns
    if exact:
        assert actual == expected
        return
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for a, b in zip(actual_row, expected_row, strict=True):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), actual_row


def _run_aes_gcm(
    spark: SparkSession, mode: str, key: DataKey, iv: bytes, data: bytes
) -> bytes:
    crypto = spark._jvm.javax.crypto
    cipher = crypto.Cipher.getInstance("AES/GCM/NoPadding")
    key_spec = crypto.spec.SecretKeySpec(key.material, "AES")
    cipher.init(
        getattr(crypto.Cipher, mode), key_spec, crypto.spec.GCMParameterSpec(128, iv)
    )
    return bytes(cipher.doFinal(data))


def reference_encrypt(
    spark: SparkSession, plaintext: str | bytes, key: DataKey = KEY
) -> dict[str, str]:
    """Encrypt ``plaintext`` into an envelope with the JVM's cipher, independently of habitlens."""
    iv = os.urandom(12)
    data = plaintext.encode() if isinstance(plaintext, str) else plaintext
    ciphertext = _run_aes_gcm(spark, "ENCRYPT_MODE", key, iv, data)
    return {
        "iv": base64.b64encode(iv).decode(),
        "ct": base64.b64encode(ciphertext).decode(),
    }


def reference_decrypt(
    spark: SparkSession, envelope: Mapping, key: DataKey = KEY
) -> bytes | None:
    """Decrypt an envelope with the JVM's cipher, returning None if decryption fails."""
    try:
        iv, ciphertext = (
            base64.b64decode(envelope[field], validate=True) for field in ("iv", "ct")
        )
        return _run_aes_gcm(spark, "DECRYPT_MODE", key, iv, ciphertext)
    except (TypeError, ValueError, Py4JJavaError):
        return None


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``counter`` each time a row is read."""
    count_read = F.udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()
    return df.filter(count_read())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def load_reference_documents(
    spark: SparkSession, data_dir: str
) -> dict[int, dict | None]:
    """Load snapshots by ID, decoding them independently of habitlens. Unreadable ones map to None."""
    documents: dict[int, dict | None] = {}
    for snapshot in read_records(data_dir, "snapshots"):
        try:
            content = json.loads(snapshot["payload"])
            if snapshot["sealed"]:
                content = json.loads(reference_decrypt(spark, content) or "")
        except ValueError:
            content = None
        documents[snapshot["snapshot_id"]] = content
    return documents
