"""Parse the change log of the outreach spreadsheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitlens.domain import NOISE_TYPES
from habitlens.functions.columns import null_if_empty
from habitlens.functions.dates import parse_date_prefix

# Positions of the cells to extract. Rows vary in length, so any cell may be missing.
_CELL_POSITIONS = {"ts": 0, "editor": 1, "change_type": 7}
_CHANGE_CELL_POSITIONS = {"tab": 2, "cell": 3, "value": 6}


def read_edits(edit_log: DataFrame) -> DataFrame:
    """Return the raw timestamp string, editor and change type of each log row."""
    return _read_cells(edit_log, _CELL_POSITIONS)


def read_changes(edit_log: DataFrame) -> DataFrame:
    """Return the ``read_edits`` columns plus the edited ``tab``, ``cell`` and new ``value``."""
    return _read_cells(edit_log, _CELL_POSITIONS | _CHANGE_CELL_POSITIONS)


def _read_cells(edit_log: DataFrame, positions: dict[str, int]) -> DataFrame:
    cell_cols = (
        F.get("cells", position).alias(name) for name, position in positions.items()
    )
    return edit_log.select("row_no", *cell_cols)


def read_sheet_log(edit_log: DataFrame) -> DataFrame:
    """Return each log row with its ``day`` and ``verdict`` (``kept`` or an exclusion reason)."""
    verdict = (
        F.when(null_if_empty("ts").isNull(), "no_time")
        .when(F.col("change_type").isin(*NOISE_TYPES), "noise")
        .when(F.col("day").isNull(), "bad_day")
        .otherwise("kept")
    )
    edits_df = (
        read_edits(edit_log).drop("editor").withColumn("day", parse_date_prefix("ts"))
    )
    return edits_df.withColumn("verdict", verdict)
