"""Reports on spatial and temporal congestion patterns in the archive."""

from pyspark.sql import DataFrame, SparkSession

from clearlane.operators import maps, patterns
from clearlane.sources.models import load_production_model
from clearlane.sources.tables import REPORTS


def cell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion map tiles at three zoom levels of the grid."""
    return maps.build_heatmap(REPORTS.read(spark, data_dir))


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent, chronically congested cells into zones that traffic should be routed around."""
    return maps.find_congestion_zones(
        REPORTS.read(spark, data_dir), load_production_model(spark, data_dir)
    )


def street_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute separate loads for distinct road segments that share a name, which training treats as one street."""
    return maps.find_street_segments(REPORTS.read(spark, data_dir))


def steps_to_clear_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path from each congested cell to a low-congestion cell, using only cells with roads."""
    return maps.find_nearest_low_cells(
        REPORTS.read(spark, data_dir), load_production_model(spark, data_dir)
    )


def street_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each street's typical load by weekday and hour, as a baseline for planning detours."""
    return patterns.compute_weekly_profile(REPORTS.read(spark, data_dir))


def visibility_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether poor visibility, which scoring ignores, correlates with higher severity on the same streets."""
    return patterns.compute_severity_by_visibility(REPORTS.read(spark, data_dir))
