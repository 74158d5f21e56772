"""SparkSession builder with defaults tuned for this library. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from habitlens.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **ALLOW_DUPLICATE_KEYS_CONF,
    # JSON compresses so well that even a file of a few megabytes is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share the codegen cache across streaming micro-batches and refresh steps.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("habitlens").config(
        map={**DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
