"""Registry of all plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from habitlens.plans import (
    audience,
    charts,
    engagement,
    engineering,
    estimates,
    extracts,
    growth,
    outreach,
    predictions,
    retention,
    reviews,
    snapshots,
    streams,
    warehouse,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    snapshots,
    growth,
    engagement,
    retention,
    audience,
    reviews,
    engineering,
    outreach,
    charts,
    warehouse,
    streams,
    estimates,
    predictions,
    extracts,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
