"""Spatial analysis of the report archive: heatmaps, congestion zones, street segments and nearest LOW cells."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from clearlane.functions.loads import training_load
from clearlane.model import HIGH, LOW, Model
from clearlane.operators.features import aggregate_loads
from clearlane.operators.grid_graph import find_nearest_goals, with_connected_components
from clearlane.operators.joins import join_group_aggregates, shared
from clearlane.operators.spatial import locate_reports
from clearlane.sources.scratch import materialize

CELL_COLUMNS = ("cell_x", "cell_y")


def compute_cell_levels(reports: DataFrame, model: Model) -> DataFrame:
    """Compute the long-term load and congestion level of each grid cell that has reports."""
    return aggregate_loads(locate_reports(reports), *CELL_COLUMNS).withColumn(
        "level", model.level("traffic_load")
    )


def build_heatmap(
    reports: DataFrame, tile_sizes: Sequence[int] = (1, 5, 25)
) -> DataFrame:
    """Compute report count, street count, mean severity and top street per square tile. Tile sizes are in cells."""
    tile_keys = "tile_cells", "tile_x", "tile_y"
    return (
        aggregate_loads(locate_reports(reports), *CELL_COLUMNS, "street")
        .withColumn("tile_cells", explode(lit(list(tile_sizes))))
        .selectExpr(
            "*", "cell_x div tile_cells AS tile_x", "cell_y div tile_cells AS tile_y"
        )
        .groupBy(*tile_keys, "street")
        .agg(
            F.sum("vehicle_count").alias("street_reports"),
            F.sum("severity_sum").alias("severity_sum"),
        )
        .groupBy(*tile_keys)
        .agg(
            F.sum("street_reports").alias("reports"),
            count("*").alias("streets"),
            expr("sum(severity_sum) / sum(street_reports) AS avg_severity"),
            expr("min(struct(-severity_sum, street)).street AS top_street"),
        )
    )


def find_congestion_zones(reports: DataFrame, model: Model) -> DataFrame:
    """Label each HIGH cell with its zone: a connected component of HIGH cells, identified by its minimum cell."""
    congested_cells = (
        compute_cell_levels(reports, model)
        .filter(col("level") == HIGH)
        .select(*CELL_COLUMNS, "traffic_load", "vehicle_count")
    )
    labeled_cells = with_connected_components(congested_cells).withColumnsRenamed(
        {"least_x": "zone_x", "least_y": "zone_y", "traffic_load": "load"}
    )
    zone_keys = "zone_x", "zone_y"
    zone_sizes = labeled_cells.groupBy(*zone_keys).agg(
        count("*").alias("zone_cells"), F.sum("vehicle_count").alias("zone_reports")
    )
    return join_group_aggregates(labeled_cells, zone_sizes, zone_keys).select(
        *CELL_COLUMNS, "load", *zone_keys, "zone_cells", "zone_reports"
    )


def find_street_segments(reports: DataFrame) -> DataFrame:
    """Split each street into connected segments, identified by their minimum cell, and compute the load of each."""
    cells = aggregate_loads(locate_reports(reports), "street", *CELL_COLUMNS).select(
        "street", *CELL_COLUMNS, "vehicle_count", "severity_sum"
    )
    segments = (
        with_connected_components(cells, ["street"])
        .withColumnsRenamed({"least_x": "stretch_x", "least_y": "stretch_y"})
        .groupBy("street", "stretch_x", "stretch_y")
        .agg(
            count("*").alias("cells"),
            F.sum("vehicle_count").alias("reports"),
            training_load("sum(severity_sum)", "sum(vehicle_count)").alias(
                "traffic_load"
            ),
        )
    )
    segments = shared(segments, "cells", "reports", "traffic_load")
    return join_group_aggregates(
        segments,
        segments.groupBy("street").agg(count("*").alias("street_stretches")),
        ["street"],
    )


def find_nearest_low_cells(reports: DataFrame, model: Model) -> DataFrame:
    """For each non-LOW cell, find the nearest LOW cell reachable through cells that have reports."""
    cells = materialize(
        compute_cell_levels(reports, model).select(*CELL_COLUMNS, "level")
    )
    is_low = col("level") == LOW
    congested_cells = cells.filter(~is_low).join(
        find_nearest_goals(cells, is_low), list(CELL_COLUMNS)
    )
    return congested_cells.selectExpr(
        *CELL_COLUMNS,
        "level",
        "int(steps) AS steps",
        "goal_x AS clear_x",
        "goal_y AS clear_y"
    )
