"""Schema definition and typed accessors for the snapshot document.

A shape describes a JSON value: a Spark type name for a scalar, a dict for an object, a one-element
list for an array, ``TupleShape`` for a positional array and ``CountsShape`` for an object with
dynamic keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from habitlens.functions import json_text
from habitlens.functions.dates import parse_date


class TupleShape:
    """A JSON array whose positions have names and scalar types, like ``["2026-06-08", 17]``."""

    def __init__(self, **positions: str) -> None:
        self.positions = positions


@dataclass(frozen=True)
class CountsShape:
    """A JSON object like ``{"2026-06-08": 17}``, parsed as an array of ``key, n`` structs."""

    key: str
    kind: str


Shape = str | dict | list | TupleShape | CountsShape

_LABELLED_COUNTS = [TupleShape(label="string", n="bigint")]
_USER_SHARE = {"users": "bigint", "pct": "double"}
_DAILY_RATES = [TupleShape(day="date", rate="double")]

SECTIONS: dict[str, Shape] = {
    "generatedAt": "string",
    "kpis": {
        "appOpens": "bigint",
        "accounts": "bigint",
        "activationPct": "double",
        "mau30": "bigint",
        "checkins24": "bigint",
        "rating": "double",
        "reviews": "bigint",
        "paying": "bigint",
        "dauLatest": "bigint",
        "prayedEver": "bigint",
        "leaked": "bigint",
        "active30": "double",
    },
    "signups": [
        TupleShape(day="date", anonymous="double", google="double", apple="double")
    ],
    "dau": [TupleShape(day="date", dau="double", checkins="double")],
    "outcomes": _LABELLED_COUNTS,
    "activationByType": [TupleShape(label="string", pct="double", n="bigint")],
    "cohort": [TupleShape(label="string", pct="double")],
    "retention": [
        {
            "cohortWeek": "date",
            "size": "bigint",
            "d1": "double",
            "d7": "double",
            "d30": "double",
        }
    ],
    "geo": {
        "countries": [TupleShape(name="string", n="bigint")],
        "countries_pct": [TupleShape(name="string", pct="double")],
        "languages": ["string"],
    },
    "streaks": {
        "buckets": [{"label": "string", "users": "bigint"}],
        "total_users": "bigint",
        "streak_ge7": _USER_SHARE,
        "streak_ge30": _USER_SHARE,
        "max_longest_streak": "bigint",
    },
    "stickiness": {
        "dauMau": "double",
        "dau": "bigint",
        "mau": "bigint",
        "series": [TupleShape(day="date", ratio="double")],
    },
    "engagement": {
        "byPrayer": [
            TupleShape(
                category="string",
                total="bigint",
                on_time_pct="double",
                late_pct="double",
                missed_pct="double",
            )
        ]
    },
    "github": {
        "daily": CountsShape("day", "date"),
        "perRepo": [TupleShape(name="string", n="bigint")],
        "total": "bigint",
        "activeDays": "bigint",
    },
    "stores": {
        "ios": {
            "rating": "double",
            "reviews": "bigint",
            "dist": CountsShape("stars", "int"),
            "recent": [
                {
                    "rating": "int",
                    "title": "string",
                    "body": "string",
                    "territory": "string",
                }
            ],
        },
        "play": {
            "ratingAllTime": "double",
            "reviewsAllTime": "bigint",
            "ratingLast7d": "double",
            "distLast7d": CountsShape("stars", "int"),
            "recent": [
                {
                    "rating": "int",
                    "text": "string",
                    "device": "string",
                    "author": "string",
                }
            ],
        },
        "pulledAt": "string",
    },
    "reachoutHistory": {
        "byDay": CountsShape("day", "date"),
        "liveUpdatedAt": "string",
        "source": "string",
    },
    "vitals": {"crash": _DAILY_RATES, "anr": _DAILY_RATES, "pulledAt": "string"},
    # Manually maintained: a refresh always carries these forward unchanged.
    "reviews": _LABELLED_COUNTS,
    "funnel": _LABELLED_COUNTS,
    "reachout": _LABELLED_COUNTS,
    "activityLogUrl": "string",
}


def build_string_schema(shape: Shape) -> str:
    """Build the DDL schema used to parse a shape.

    Scalars are read as strings so that one invalid value does not affect other fields.
    """
    if isinstance(shape, dict):
        fields = ", ".join(
            f"{name}: {build_string_schema(field_shape)}"
            for name, field_shape in shape.items()
        )
        return f"struct<{fields}>"
    if isinstance(shape, list):
        return f"array<{build_string_schema(shape[0])}>"
    if isinstance(shape, TupleShape):
        return "array<string>"
    return "map<string, string>" if isinstance(shape, CountsShape) else "string"


def cast_to_shape(value: Column, shape: Shape) -> Column:
    """Cast a value parsed with ``build_string_schema`` to its declared types.

    Tuples are converted to structs with named fields.
    """
    if isinstance(shape, dict):
        fields = (
            cast_to_shape(value[name], field_shape).alias(name)
            for name, field_shape in shape.items()
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(shape, list):
        return F.transform(value, lambda element: cast_to_shape(element, shape[0]))
    if isinstance(shape, TupleShape):
        positions = enumerate(shape.positions.items())
        fields = (
            cast_to_shape(F.get(value, index), dtype).alias(name)
            for index, (name, dtype) in positions
        )
        return F.struct(*fields)
    if isinstance(shape, CountsShape):
        return F.transform(
            F.map_entries(value),
            lambda entry: F.struct(
                cast_to_shape(entry["key"], shape.kind).alias(shape.key),
                cast_to_shape(entry["value"], "double").alias("n"),
            ),
        )
    if shape == "date":
        return parse_date(value)
    if shape in ("int", "bigint"):
        # Cast via decimal: JSON treats 12 and 12.0 as equal, but a string-to-int cast does not.
        value = value.try_cast("decimal(38,9)")
    return value.try_cast(shape)


def member(path: str) -> Column:
    """Extract the typed field at a dotted path in ``document``; null if missing or malformed."""
    field_names = path.split(".")
    shape: Shape = SECTIONS
    for name in field_names:
        shape = shape[name]
    pruned_shape = shape
    for name in reversed(field_names):
        pruned_shape = {name: pruned_shape}
    value = json_text.parse("document", build_string_schema(pruned_shape))
    for name in field_names:
        value = value[name]
    return cast_to_shape(value, shape)
