"""Audience geography. Each row of the geocoder cache represents a place, not a user."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitlens.operators.filters import non_blank_field
from habitlens.operators.ordering import top_k
from habitlens.operators.shaping import with_pct_of_total
from habitlens.storage.workspace import materialize

_NUMBER_REGEX = r"[+-]?(\d+(\.\d*)?|\.\d+)"
_CELL_REGEX = rf"^{_NUMBER_REGEX},{_NUMBER_REGEX}\z"

# Each adjacent pair is generated once, from the cell that sorts first by (y, x).
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))
# Tiles are 2^6 cells wide at the first level and 2^5 times wider at each subsequent level.
_TILE_BITS = (6, 11, 16, 21, 26, 31, 36)
# Makes every coordinate positive and fits the whole globe into one second-level tile.
_GRID_OFFSET = 2**31 + 2**10


def top_countries(locations: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` countries by place count, with names as spelled in the cache.

    Percentages are relative to all places with a country, including those outside the top ``k``.
    """
    with_country = non_blank_field(
        locations, "response", "country", also=["country_code"]
    )
    counts = with_country.groupBy("country", "country_code").agg(
        F.count("*").alias("cnt")
    )
    return top_k(
        with_pct_of_total(counts, "cnt"), "cnt", k, ties=["country", "country_code"]
    )


def count_places_per_grid_cell(
    locations: DataFrame, cells_per_degree: int = 4
) -> DataFrame:
    """Count ``places`` per grid cell ``(y, x)``, dropping rows with malformed coordinates."""
    coordinates = F.split("cell", ",")
    y, x = (
        F.floor(
            F.get(coordinates, axis).try_cast("decimal(30,20)") * cells_per_degree
        ).try_cast("int")
        for axis in (0, 1)
    )
    cells = locations.where(F.col("cell").rlike(_CELL_REGEX)).select(
        y.alias("y"), x.alias("x")
    )
    place_count = F.count_if(F.col("y").isNotNull() & F.col("x").isNotNull())
    return (
        cells.groupBy("y", "x")
        .agg(place_count.alias("places"))
        .where(F.col("places") > 0)
    )


def find_audience_regions(locations: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Find connected components of occupied cells, each identified by its smallest ``(y, x)``.

    Components are merged hierarchically: first within small tiles, then within larger tiles for
    the few edges that cross tile boundaries. A task processes one tile's edges, bounded by the
    tile size. The number of passes is independent of component diameter: two cover the globe.
    """
    occupied = count_places_per_grid_cell(locations, cells_per_degree)
    cells = materialize(
        occupied.withColumn("square", _encode_grid_cell_id("y", "x")), "squares"
    )
    edges = _find_adjacent_cells(cells)
    labelled = cells.withColumn("area", F.col("square"))
    for level, bits in enumerate(_get_tile_levels(cells)):
        if level:
            labelled = materialize(labelled, "areas")
        labelled = _merge_connected_components(
            labelled, edges.where(F.col("tile.bits") == bits)
        )
    return (
        labelled.groupBy("area")
        .agg(
            F.min_by("y", "square").alias("y"),
            F.min_by("x", "square").alias("x"),
            F.count("*").alias("squares"),
            F.sum("places").alias("places"),
        )
        .drop("area")
    )


def _encode_grid_cell_id(y: str, x: str) -> Column:
    """Pack two 32-bit coordinates into a long that preserves ``(y, x)`` sort order."""
    return F.shiftleft(F.col(y).cast("long"), 32) + (F.col(x).cast("long") + 2**31)


def _get_tile_levels(cells: DataFrame) -> tuple[int, ...]:
    """Return the tile sizes in bits, up to the first at which one tile contains every cell."""
    bounds = cells.agg(F.min("y"), F.max("y"), F.min("x"), F.max("x")).first()
    min_y, max_y, min_x, max_x = ((bound or 0) + _GRID_OFFSET for bound in bounds)
    required_bits = ((min_y ^ max_y) | (min_x ^ max_x)).bit_length()
    return _TILE_BITS[: 1 + sum(bits < required_bits for bits in _TILE_BITS)]


def _find_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Return adjacent cell pairs ``(a, b)`` with the smallest ``tile`` that contains both."""
    y, x = (F.col(axis).cast("long") + _GRID_OFFSET for axis in ("y", "x"))
    neighbours = F.array(
        *(
            F.struct((y + dy).alias("to_y"), (x + dx).alias("to_x"))
            for dy, dx in _FORWARD_NEIGHBOURS
        )
    )
    sources = cells.select(F.col("square").alias("a"), "y", "x", F.inline(neighbours))
    targets = cells.select(F.col("square").alias("b"), y.alias("to_y"), x.alias("to_x"))
    diff_mask = y.bitwiseXOR(F.col("to_y")).bitwiseOR(x.bitwiseXOR(F.col("to_x")))
    bits = F.coalesce(*(F.when(diff_mask < 2**size, size) for size in _TILE_BITS))
    row, col = (F.call_function("shiftright", axis, bits) for axis in (y, x))
    tile = F.struct(bits.alias("bits"), row.alias("row"), col.alias("col"))
    return sources.join(targets, ["to_y", "to_x"]).select(tile.alias("tile"), "a", "b")


def _merge_connected_components(labelled: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` using union-find, keeping the smallest label."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def merge_within_tile(tile_edges: pd.DataFrame) -> pd.DataFrame:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(
            tile_edges["area_a"].tolist(), tile_edges["area_b"].tolist(), strict=True
        ):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
        return pd.DataFrame(
            {"area": list(parent), "merged": [find_root(node) for node in parent]}
        )

    component_edges = (
        edges.join(labelled.select("square", "area").toDF("a", "area_a"), "a")
        .join(labelled.select("square", "area").toDF("b", "area_b"), "b")
        .select("tile.row", "tile.col", "area_a", "area_b")
    )
    label_mapping = component_edges.groupBy("row", "col").applyInPandas(
        merge_within_tile, "area long, merged long"
    )
    relabelled = labelled.join(label_mapping, "area", "left")
    return relabelled.withColumn("area", F.coalesce("merged", "area")).drop("merged")
