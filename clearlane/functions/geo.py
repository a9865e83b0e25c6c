"""Spatial grid indexing and great-circle distances."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from clearlane.functions.numbers import sql_double_literal

GRID_SIZE = 0.02
EARTH_RADIUS_KM = 6371


def grid_index(degrees: str, grid_size: float = GRID_SIZE) -> Column:
    """Return a coordinate's grid cell index. Truncates toward zero, so cell 0 is twice as wide as the others."""
    return expr(f"try_cast({degrees} / {sql_double_literal(grid_size)} AS bigint)")


def is_within_grid(lat: str, lon: str, grid_size: float = GRID_SIZE) -> Column:
    """Return true if both cell indices of a position fit in a signed 32-bit integer."""
    quotients = (
        f"{degrees} / {sql_double_literal(grid_size)}" for degrees in (lat, lon)
    )
    return expr(
        " AND ".join(
            f"{quotient} > {-(2**31) - 1} AND {quotient} < {2**31}"
            for quotient in quotients
        )
    )


def neighbour_offsets() -> Column:
    """Return the nine (step_x, step_y) offsets of a cell's 3x3 neighbourhood, including the cell itself."""
    offsets = (
        f"named_struct('step_x', {x}, 'step_y', {y})"
        for x in (-1, 0, 1)
        for y in (-1, 0, 1)
    )
    return expr(f"array({', '.join(offsets)})")


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in km. It is exactly 0 for equal positions and defined for all finite inputs."""
    lat_term = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
    lon_term = f"pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({lat_a})) * cos(radians({lat_b})) * {lon_term}"
    )
    return expr(
        f"{2 * EARTH_RADIUS_KM} * asin(sqrt(greatest(0, least(1, {haversine}))))"
    )
