"""Column expressions for parsing and serializing JSON."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from habitlens.functions.columns import ColumnOrName, to_column

# Any JSON object matches this schema, and the parser skips its fields.
ANY_OBJECT_SCHEMA = "struct<_: string>"

# Session config that keeps the last value of a duplicate key, as browsers do.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_KEEP_NULLS = {"ignoreNullFields": "false"}

# Spark's parsers stop after the first value, so the input is wrapped to expose trailing content.
# Input that closed the wrapper itself would have to add a key or guess these two random keys.
_FIRST, _LAST = (f"{prefix}-{secrets.token_hex(8)}" for prefix in ("first", "last"))
_WRAP_SQL = """concat('{{"frame":{{"{first}":[', {col}, '],"{last}":[]}}}}')"""
_UNWRAP_SQL = f"""if(
    map_keys(f.frame) = array('{_FIRST}', '{_LAST}') AND size(f.frame['{_FIRST}']) = 1,
    f.frame['{_FIRST}'][0], NULL)"""
# from_json is faster, but drops an entire array if one element does not match the schema, so
# input that it rejects falls back to the variant parser, which keeps the other elements.
_PARSE_SQL = """coalesce(
    transform(
        array(from_json({framed}, 'frame map<string, array<{schema}>>, rejected string', map(
            'allowSingleQuotes', 'false',
            'allowNonNumericNumbers', 'false',
            'columnNameOfCorruptRecord', 'rejected'))),
        f -> if(f.rejected IS NULL, {content}, NULL))[0],
    transform(
        array(try_variant_get(
            try_parse_json({framed}), '$', 'struct<frame: map<string, array<{schema}>>>')),
        f -> {content})[0])"""


def parse(col: str, schema: str) -> Column:
    """Parse a JSON column with a schema, rejecting invalid syntax but tolerating type mismatches.

    The result is null unless the input is exactly one well-formed value of the schema's top-level
    type (object or array), so truncated input yields null rather than a partial result. Nested
    fields that do not match the schema become null without affecting the other fields.
    """
    wrapped_sql = _WRAP_SQL.format(col=f"`{col}`", first=_FIRST, last=_LAST)
    return F.expr(
        _PARSE_SQL.format(framed=wrapped_sql, schema=schema, content=_UNWRAP_SQL)
    )


def extract_string_fields(col: str, *names: str) -> Column:
    """Extract the named top-level fields of a JSON object into a struct of strings."""
    fields = ", ".join(f"`{name}`: string" for name in names)
    return parse(col, f"struct<{fields}>")


def is_object(col: str) -> Column:
    """Check whether a column contains exactly one well-formed JSON object. Never returns null."""
    return parse(col, ANY_OBJECT_SCHEMA).isNotNull()


def entry_count(json_col: ColumnOrName) -> Column:
    """Count the elements of a JSON array or the keys of an object; return null for a scalar."""
    return F.coalesce(
        F.json_array_length(json_col), F.array_size(F.json_object_keys(json_col))
    )


def object_to_map(json_col: ColumnOrName) -> Column:
    """Convert a JSON object to a map of key to JSON string; return null for any other value.

    Duplicate keys raise an error unless the session uses ``ALLOW_DUPLICATE_KEYS_CONF``.
    """
    variant_map = F.try_variant_get(F.parse_json(json_col), "$", "map<string, variant>")
    return F.transform_values(variant_map, lambda _, value: F.to_json(value))


def json_object_agg(key: ColumnOrName, json_col: ColumnOrName) -> Column:
    """Aggregate (key, JSON string) rows into a single JSON object, sorted by key."""
    entry = F.concat(to_json_text(to_column(key).cast("variant")), F.lit(":"), json_col)
    return F.concat(
        F.lit("{"), F.array_join(F.sort_array(F.collect_list(entry)), ","), F.lit("}")
    )


def json_struct(**fields: ColumnOrName) -> Column:
    """Build a struct that serializes to a JSON object with the given fields."""
    return F.struct(*(to_column(value).alias(name) for name, value in fields.items()))


def mixed_type_array(*values: ColumnOrName) -> Column:
    """Build an array that serializes to a mixed-type JSON array, e.g. ``["2026-06-08", 17]``."""
    return F.array(*(to_column(value).cast("variant") for value in values))


def to_json_text(value: Column) -> Column:
    """Serialize a struct, array, map or variant to a JSON string, keeping null fields."""
    return F.to_json(value, _KEEP_NULLS)
