"""Assign spatial keys: grid cells and the hash buckets that group cells into areas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, inline, when

from clearlane.functions.geo import (
    GRID_SIZE,
    grid_index,
    neighbour_offsets,
    is_within_grid,
)
from clearlane.operators.cleaning import is_mappable, filter_scorable_events
from clearlane.rules import DEFAULT_RULES, ScoringRules

# Constants from CPython's 64-bit tuple hash for a pair of integers, which determines a cell's bucket.
_SEED = 2870177450012600261
_LANE_FACTOR = 14029467366897019727
_MIX_FACTOR = 11400714785074694791
_FINAL_ADDEND = 2870177450013471924
_MINUS_ONE_HASH_REPLACEMENT = 1546275796


def with_cells(
    df: DataFrame,
    grid_size: float = GRID_SIZE,
    lat_col: str = "lat",
    lon_col: str = "lon",
) -> DataFrame:
    return df.withColumns(
        {
            "cell_x": grid_index(lat_col, grid_size),
            "cell_y": grid_index(lon_col, grid_size),
        }
    )


def _multiply_add(value: str, factor: int, addend: str) -> str:
    """Build SQL for `value * factor + addend` modulo 2**64.

    ANSI mode raises on overflow, so this works on 32-bit halves, whose products fit in a long.
    """
    factor_low = (factor + 2**31) % 2**32 - 2**31
    factor_high = (((factor - factor_low) >> 32) + 2**31) % 2**32 - 2**31
    mask = f"{2**32 - 1}L"
    low_term = f"(({value} & {mask}) * {factor_low}L + ({addend} & {mask}))"
    cross_terms = f"((({value} & {mask}) * {factor_high}L) & {mask}) + ((({value} >> 32) * {factor_low}L) & {mask})"
    return f"((({low_term} >> 32) + ({addend} >> 32) + {cross_terms}) << 32) | ({low_term} & {mask})"


def with_bucket(
    df: DataFrame, num_buckets: int | str = DEFAULT_RULES.buckets
) -> DataFrame:
    """Add `bucket`, which equals Python's `abs(hash((cell_x, cell_y))) % num_buckets`.

    Buckets determine which streets are compared, so Spark's built-in hash functions would change the results.
    Each step is a separate projection, which keeps the generated code to a few integer operations.
    """
    rotate_sql = "(cell_hash << 31) | (cell_hash >>> 33)"
    lane_x, lane_y = (
        f"if({name} = -1, -2L, coalesce({name}, 0L))" for name in ("cell_x", "cell_y")
    )
    hash_steps = (
        _multiply_add(lane_x, _LANE_FACTOR, f"{_SEED}L"),
        _multiply_add(f"({rotate_sql})", _MIX_FACTOR, "0L"),
        _multiply_add(lane_y, _LANE_FACTOR, "cell_hash"),
        _multiply_add(f"({rotate_sql})", _MIX_FACTOR, f"{_FINAL_ADDEND}L"),
    )
    for step in hash_steps:
        df = df.withColumn("cell_hash", expr(step))
    bucket_sql = f"int(abs(if(cell_hash = -1, {_MINUS_ONE_HASH_REPLACEMENT}L, cell_hash) % {num_buckets}))"
    # The generator stops Catalyst from inlining the hash steps as one huge expression in filters and joins on bucket.
    return df.withColumn("bucket", expr(f"explode_outer(array({bucket_sql}))")).drop(
        "cell_hash"
    )


def with_area(events: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add each event's grid cell and, if bucketing is enabled, its bucket."""
    cells = with_cells(events, rules.grid_size)
    return with_bucket(cells, rules.buckets) if rules.buckets else cells


def locate_events(events: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Filter to scorable events within the grid bounds and add their area columns."""
    return with_area(
        filter_scorable_events(events).filter(
            is_within_grid("lat", "lon", rules.grid_size)
        ),
        rules,
    )


def reject_off_grid(decoded_df: DataFrame, grid_size: float = GRID_SIZE) -> DataFrame:
    """Mark decoded messages as invalid if their coordinates are outside the grid."""
    is_valid = col("valid") & is_within_grid("lat", "lon", grid_size)
    reason = coalesce("reason", when(~is_valid, "the position is off the grid"))
    return decoded_df.withColumns({"valid": is_valid, "reason": reason})


def locate_reports(reports: DataFrame, grid_size: float = GRID_SIZE) -> DataFrame:
    """Filter to reports with a street, a severity and coordinates within the grid, and add their cell."""
    coord_cols = "start_lat", "start_lng"
    return with_cells(
        reports.filter(is_mappable() & is_within_grid(*coord_cols, grid_size)),
        grid_size,
        *coord_cols,
    )


def explode_to_neighbours(df: DataFrame) -> DataFrame:
    """Replicate each row to its own cell and the eight adjacent cells, turning a proximity join into an equi-join."""
    shifted_cols = {
        "cell_x": expr("cell_x + step_x"),
        "cell_y": expr("cell_y + step_y"),
    }
    return (
        df.select("*", inline(neighbour_offsets()))
        .withColumns(shifted_cols)
        .drop("step_x", "step_y")
    )
