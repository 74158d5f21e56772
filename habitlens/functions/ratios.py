"""Ratios of counts, rounded half-up in decimal arithmetic.

Binary floats round ties the wrong way: 23 of 80 is 28.8%, but ``round(23 / 80 * 100, 1)`` is 28.7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from habitlens.functions.columns import ColumnOrName, to_column

# Fits any bigint and leaves 19 decimal places for the quotient.
_COUNT_TYPE = "decimal(19,0)"


def _rounded_quotient(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    return F.round(
        F.try_divide(
            to_column(numerator).cast(_COUNT_TYPE),
            to_column(denominator).cast(_COUNT_TYPE),
        ),
        scale,
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int) -> Column:
    """Return the ratio as a double with ``scale`` decimals, or null if ``denominator`` is 0."""
    return _rounded_quotient(numerator, denominator, scale).cast("double")


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 1
) -> Column:
    """Return a percentage as a double with ``scale`` decimals, or null if ``denominator`` is 0."""
    return (_rounded_quotient(numerator, denominator, scale + 2) * 100).cast("double")
