"""Small helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it.

    Spark does not eliminate common subexpressions across conditional branches, so an expensive
    value that is first tested and then returned would otherwise be computed twice.
    """
    return F.transform(F.array(value), body)[0]


def map_literal(mapping: Mapping[Any, Any]) -> Column:
    """Build a map literal from a small mapping."""
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))


def lookup(key: ColumnOrName, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return F.try_element_at(map_literal(mapping), to_column(key))


def position_in(col: ColumnOrName, ordered_values: Sequence[Any]) -> Column:
    """Return the 1-based position of ``col`` in ``ordered_values``, or null if it is not listed."""
    return lookup(
        col, {item: position for position, item in enumerate(ordered_values, start=1)}
    )


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def or_default(col: ColumnOrName, default: Any) -> Column:
    """Replace nulls with the literal ``default``."""
    return F.coalesce(col, F.lit(default))
