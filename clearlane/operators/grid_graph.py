"""Connected components and shortest paths on the 8-connected map grid.

Cell-by-cell label propagation would need one Spark job per step of the longest path. Instead, the grid
is partitioned into tiles of bounded size that each task solves locally. Only updates that cross a tile
boundary require another iteration.
"""

import heapq
import sys
from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, struct, when

from clearlane.operators.joins import join_group_aggregates
from clearlane.sources.folders import literal_path
from clearlane.sources.scratch import (
    materialize,
    materialize_measuring,
    create_scratch_folder,
)

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_BITS = 8
CELLS_PER_TASK = 100_000

_TILE_GROWTH_BITS = 6
# Makes every cell index positive. The alternating bits keep the boundaries of large tiles off the axes.
_TILE_OFFSET = 0xAAAAAAAA

# Paths are compared lexicographically on these columns; lower is better.
_PATH_COLUMNS = ["steps", "goal_x", "goal_y"]
_UNREACHABLE_DISTANCE = 2**62


def _tile_index_sql(coord: str, tile_bits: int) -> str:
    return f"shiftright({coord} + {_TILE_OFFSET}L, {tile_bits})"


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `num_nodes` - 1 with the minimum node id in their component, given edges (`left`, `right`)."""
    labels = np.arange(num_nodes)
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _merge_components_in_tiles(
    edges: DataFrame, keys: list[str], tile_bits: int, num_partitions: int
) -> DataFrame:
    """Add (root_x, root_y): the minimum cell reachable from each edge's cell via shared corners in its partition."""

    def merge_partition(frame: pd.DataFrame) -> pd.DataFrame:
        cell_ids = (
            frame.groupby([*keys, "least_x", "least_y"], dropna=False)
            .ngroup()
            .to_numpy()
        )
        corner_ids = (
            frame.groupby([*keys, "corner_x", "corner_y"], dropna=False)
            .ngroup()
            .to_numpy()
            + cell_ids.max()
            + 1
        )
        root_ids = _label_components(corner_ids.max() + 1, cell_ids, corner_ids)[
            cell_ids
        ]
        root_rows = np.unique(cell_ids, return_index=True)[1][root_ids]
        return frame.assign(
            root_x=frame.least_x.to_numpy()[root_rows],
            root_y=frame.least_y.to_numpy()[root_rows],
        )

    tile_key = ", ".join(
        [
            *keys,
            _tile_index_sql("least_x", tile_bits),
            _tile_index_sql("least_y", tile_bits),
        ]
    )
    with_partition_id = edges.withColumn(
        "task", expr(f"int(pmod(xxhash64({tile_key}), {num_partitions}))")
    )
    schema = f"{with_partition_id.schema.toDDL()}, root_x bigint, root_y bigint"
    return (
        with_partition_id.repartitionById(num_partitions, "task")
        .groupBy("task")
        .applyInPandas(merge_partition, schema)
    )


def with_connected_components(
    cells: DataFrame,
    keys: Sequence[str] = (),
    tile_bits: int = TILE_BITS,
    cells_per_task: int = CELLS_PER_TASK,
) -> DataFrame:
    """Label each cell with (least_x, least_y), the minimum cell in its connected component.

    `cells` must have one row per cell and combination of `keys`; only cells with equal keys are connected.
    Cells are adjacent if and only if they share a corner, so linking each cell to its four corners avoids
    generating cell pairs. Each iteration contracts every component within a partition to its minimum cell.
    Corners that are still shared carry over to tiles 64 times as wide, which cover the globe by the third
    iteration.
    """
    keys = list(keys)
    label_cols = ["least_x", "least_y"]
    corner_cols = ["corner_x", "corner_y"]
    labelled, metrics = materialize_measuring(
        cells.selectExpr("*", "cell_x AS least_x", "cell_y AS least_y"),
        size=F.count("*"),
    )
    corners = ", ".join(
        f"struct(cell_x + {dx} AS corner_x, cell_y + {dy} AS corner_y)"
        for dx in (0, 1)
        for dy in (0, 1)
    )
    edges = labelled.selectExpr(*keys, *label_cols, f"inline(array({corners}))")
    on_boundary = " OR ".join(
        f"{_tile_index_sql(coord, tile_bits)} != {_tile_index_sql(f'{coord} - 1', tile_bits)}"
        for coord in corner_cols
    )
    corner_degree = F.count("*").over(Window.partitionBy(*keys, *corner_cols))
    label_updates = {
        "least_x": coalesce("root_x", "least_x"),
        "least_y": coalesce("root_y", "least_y"),
    }

    while metrics["size"]:
        num_partitions = (
            cells.sparkSession.sparkContext.defaultParallelism
            + metrics["size"] // cells_per_task
        )
        merged = materialize(
            _merge_components_in_tiles(edges, keys, tile_bits, num_partitions)
        )
        roots = merged.select(*keys, *label_cols, "root_x", "root_y").distinct()
        labelled = (
            join_group_aggregates(labelled, roots, [*keys, *label_cols])
            .withColumns(label_updates)
            .drop("root_x", "root_y")
        )
        boundary_edges = (
            merged.where(on_boundary)
            .withColumns(label_updates)
            .select(*keys, *label_cols, *corner_cols)
            .distinct()
        )
        edges, metrics = materialize_measuring(
            boundary_edges.withColumn("sharers", corner_degree)
            .where("sharers > 1")
            .drop("sharers"),
            size=F.count("*"),
        )
        tile_bits += _TILE_GROWTH_BITS
    return labelled.select(*cells.columns, *label_cols)


def _search_tile(frame: pd.DataFrame) -> pd.DataFrame:
    """Run multi-source Dijkstra on a tile and its one-cell halo, and return the improved paths inside the tile."""
    frame = frame.sort_values(_PATH_COLUMNS).drop_duplicates(["cell_x", "cell_y"])
    unvisited = {cell: row for row, cell in enumerate(zip(frame.cell_x, frame.cell_y))}
    initial_paths = frame[_PATH_COLUMNS].to_numpy(copy=True)
    queue = list(
        frame.loc[
            frame.steps < _UNREACHABLE_DISTANCE, [*_PATH_COLUMNS, "cell_x", "cell_y"]
        ].itertuples(False, None)
    )
    heapq.heapify(queue)
    best_paths = initial_paths.copy()
    while queue:
        steps, goal_x, goal_y, x, y = heapq.heappop(queue)
        if (x, y) in unvisited:
            best_paths[unvisited.pop((x, y))] = steps, goal_x, goal_y
            for neighbour in (
                (x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            ):
                if neighbour in unvisited:
                    heapq.heappush(queue, (steps + 1, goal_x, goal_y, *neighbour))
    frame[_PATH_COLUMNS] = best_paths
    return frame.loc[
        frame.inside & (best_paths != initial_paths).any(axis=1),
        ["cell_x", "cell_y", *_PATH_COLUMNS],
    ]


def find_nearest_goals(
    cells: DataFrame, is_goal: Column, tile_bits: int = TILE_BITS
) -> DataFrame:
    """Return each cell's nearest goal (goal_x, goal_y) and the shortest-path length through `cells` as `steps`.

    Ties resolve to the goal with the lowest coordinates. All three columns are null if no goal is reachable.
    Each iteration appends improved paths to a log, and the next searches only tiles whose halo was updated.
    """
    spark = cells.sparkSession
    tile_cols = ["tile_x", "tile_y"]
    log_dir = create_scratch_folder(spark, "ways")

    def append_to_log(paths: DataFrame, iteration: int) -> DataFrame:
        """Write each path once for its cell's tile and once for every tile whose halo contains the cell."""
        for coord, tile_col in zip(("cell_x", "cell_y"), tile_cols):
            tile_indices = ", ".join(
                _tile_index_sql(f"{coord} + {offset}", tile_bits)
                for offset in (-1, 0, 1)
            )
            paths = paths.selectExpr(
                "*", f"explode(array_distinct(array({tile_indices}))) AS {tile_col}"
            )
        inside_expr = f"tile_x = {_tile_index_sql('cell_x', tile_bits)} AND tile_y = {_tile_index_sql('cell_y', tile_bits)} AS inside"
        paths.selectExpr("*", inside_expr).write.parquet(f"{log_dir}/{iteration}")
        return spark.read.parquet(literal_path(f"{log_dir}/{iteration}"))

    initial_paths = cells.withColumn(
        "steps", when(is_goal, 0).otherwise(_UNREACHABLE_DISTANCE)
    )
    initial_paths = initial_paths.selectExpr(
        "cell_x", "cell_y", "steps", "cell_x AS goal_x", "cell_y AS goal_y"
    )
    frontier = path_log = append_to_log(initial_paths, 0)
    for iteration in count(1):
        active_tiles, metrics = materialize_measuring(
            frontier.select(*tile_cols).distinct(), tiles=F.count("*")
        )
        if not metrics["tiles"]:
            break
        improved = (
            path_log.join(active_tiles, tile_cols, "left_semi")
            .groupBy(*tile_cols)
            .applyInPandas(_search_tile, initial_paths.schema)
        )
        frontier = append_to_log(improved, iteration).where("NOT inside")
        path_log = spark.read.schema(path_log.schema).parquet(
            literal_path(log_dir), recursiveFileLookup=True
        )
    best_paths = (
        path_log.where("inside")
        .groupBy("cell_x", "cell_y")
        .agg(F.min(struct(*_PATH_COLUMNS)).alias("way"))
    )
    path_exprs = (
        f"if(way.steps < {_UNREACHABLE_DISTANCE}, way.{name}, NULL) AS {name}"
        for name in _PATH_COLUMNS
    )
    return best_paths.selectExpr("cell_x", "cell_y", *path_exprs)
