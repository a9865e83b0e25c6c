"""Test connected components and shortest paths against BFS, using small tiles so paths cross many boundaries."""

import random

import pytest
from pyspark.sql.functions import col

from clearlane.operators import grid_graph
from clearlane.operators.grid_graph import find_nearest_goals, with_connected_components
from clearlane.sources.scratch import create_small_df
from tests.helpers import collect_sorted_rows

RNG = random.Random(2)
MAZE = {(x, y) for x in range(-15, 15) for y in range(-15, 15) if RNG.random() < 0.42}
SERPENTINE_PATH = {
    (x, y)
    for x in range(21)
    for y in range(21)
    if x % 2 == 0 or y == (0 if x % 4 == 1 else 20)
}
LONG_DIAGONAL_PATH = {(step, -step) for step in range(-700, 700)}
INT32_BOUNDARY_CELLS = {
    (-(2**31), -(2**31)),
    (1 - 2**31, -(2**31)),
    (2**31 - 1, 2**31 - 1),
    (2**31 - 1, -(2**31)),
}


def bfs_distances(cells, start):
    distances, queue = {start: 0}, [start]
    for x, y in queue:
        for neighbor in {
            (x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
        } & cells:
            if neighbor not in distances:
                distances[neighbor] = distances[x, y] + 1
                queue.append(neighbor)
    return distances


@pytest.mark.parametrize(("tile_bits", "cells_per_task"), [(2, 8), (8, 100_000)])
def test_components_are_labeled_by_their_minimum_cell(spark, tile_bits, cells_per_task):
    shapes, expected = {
        "maze": MAZE,
        "": SERPENTINE_PATH,
        "highway": LONG_DIAGONAL_PATH,
        "far": INT32_BOUNDARY_CELLS,
    }, {}
    for name, cells in shapes.items():
        for root in sorted(cells):
            if (name, *root) not in expected:
                expected |= {(name, *cell): root for cell in bfs_distances(cells, root)}
    cells = create_small_df(
        spark, expected, "name string, cell_x bigint, cell_y bigint"
    )
    components_df = with_connected_components(
        cells, ["name"], tile_bits, cells_per_task
    )
    assert collect_sorted_rows(components_df) == sorted(
        (*cell, *root) for cell, root in expected.items()
    )


@pytest.mark.parametrize("tile_bits", [3, 8])
def test_finds_nearest_goal_and_breaks_ties_by_smallest_coordinates(spark, tile_bits):
    cells = MAZE | INT32_BOUNDARY_CELLS
    goals = random.Random(4).sample(sorted(MAZE), 7)
    distances_by_goal = {goal: bfs_distances(cells, goal) for goal in goals}
    expected = {
        cell: min(
            (
                (distances[cell], *goal)
                for goal, distances in distances_by_goal.items()
                if cell in distances
            ),
            default=(None,) * 3,
        )
        for cell in cells
    }
    grid_df = create_small_df(
        spark,
        [(*cell, cell in goals) for cell in cells],
        "cell_x bigint, cell_y bigint, goal boolean",
    )
    actual = collect_sorted_rows(find_nearest_goals(grid_df, col("goal"), tile_bits))
    assert len(actual) == len(cells)
    assert {row[:2]: row[2:] for row in actual} == expected


def test_converged_tiles_are_not_searched_again(spark, monkeypatch):
    search_count = spark.sparkContext.accumulator(0)
    original_search = grid_graph._search_tile
    monkeypatch.setattr(
        grid_graph,
        "_search_tile",
        lambda tile_df: search_count.add(1) or original_search(tile_df),
    )
    road_df = spark.range(-2, 62).selectExpr("id AS cell_x", "1L AS cell_y")
    result_df = find_nearest_goals(road_df, col("cell_x") == -2, tile_bits=3)
    assert collect_sorted_rows(result_df.select("cell_x", "steps")) == [
        (x, x + 2) for x in range(-2, 62)
    ]
    # Over eight iterations, the road's eight tiles and the two at its ends are each searched once initially and once per neighbor.
    assert search_count.value <= 3 * 10
