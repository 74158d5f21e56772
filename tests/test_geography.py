"""Tests comparing audience regions with a flood-fill reference implementation."""

import math
import re
from collections import Counter
from decimal import Decimal
from itertools import product
from random import Random

import pytest

from habitlens.operators.geography import find_audience_regions
from habitlens.plans import audience
from tests.support import read_records, rows, table


def reference_connected_areas(cells):
    valid_cells = (
        cell for cell in cells if re.fullmatch(r"-?\d+(\.\d+)?,-?\d+(\.\d+)?", cell)
    )
    location_counts = Counter(
        tuple(math.floor(Decimal(coord) * 4) for coord in cell.split(","))
        for cell in valid_cells
    )
    unvisited, areas = set(location_counts), []
    while unvisited:
        area = [unvisited.pop()]
        for y, x in area:
            neighbours = unvisited.intersection(
                product((y - 1, y, y + 1), (x - 1, x, x + 1))
            )
            unvisited -= neighbours
            area.extend(neighbours)
        areas.append(
            (*min(area), len(area), sum(location_counts[square] for square in area))
        )
    return sorted(areas)


def to_cell_keys(squares):
    return [f"{y / 4:.3f},{x / 4:.3f}" for y, x in squares]


def serpent():
    """Return cell keys for a single connected component that zigzags across many tiles."""
    grid_rows = [(y, x) for y in range(-70, 70, 2) for x in range(-70, 71)]
    connectors = [(y + 1, 70 if y % 4 else -70) for y in range(-70, 68, 2)]
    return to_cell_keys(grid_rows + connectors)


def scatter():
    rng = Random(3)
    return to_cell_keys(
        pair for pair in product(range(-80, 80), repeat=2) if rng.random() < 0.38
    )


def oddities():
    boundary_cells = [
        "0.000,179.999",
        "0.000,-180.000",
        "-0.001,-0.001",
        "0.249,0.249",
        "0,0",
    ]
    out_of_range_cells = to_cell_keys(
        [(1023, 5), (1024, 6), (-(2**21) - 1025, 0), (-(2**21) - 1024, 1)]
    )
    malformed_cells = ["", "1.0", "1.0,2.0,3.0", "NaN,1", "1e2,1", "a,b", "1.0,"]
    return boundary_cells + out_of_range_cells + malformed_cells


@pytest.mark.parametrize("make_cells", [serpent, scatter, oddities, list])
def test_audience_regions_match_flood_fill(spark, make_cells):
    cells = make_cells()
    locations = table(spark, "locations", [{"cell": cell} for cell in cells])
    assert rows(find_audience_regions(locations)) == reference_connected_areas(cells)


def test_audience_regions_match_flood_fill_on_sample_data(spark, large_dir):
    cells = [location["cell"] for location in read_records(large_dir, "locations")]
    assert rows(
        audience.audience_regions(spark, large_dir)
    ) == reference_connected_areas(cells)
