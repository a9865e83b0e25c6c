"""Spatial nearest-neighbour and as-of joins that match recipients to donors without a join explosion.

Donor rows have a `donor` struct column, whose sort order breaks ties.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    explode,
    expr,
    floor,
    radians,
    sequence,
    shiftright,
    sin,
    sqrt,
    struct,
    unix_micros,
    unix_seconds,
)

from clearlane.functions.clock import MICROS_PER_SECOND
from clearlane.functions.geo import EARTH_RADIUS_KM, great_circle_km
from clearlane.sources.scratch import materialize, materialize_measuring

_AXES = "xyz"
# Distances that differ by less than this may round to the same millimetre.
_TIE_TOLERANCE_METRES = 0.002
# Each step subdivides a box into 2**3 parts per axis, until no candidate box has more than _FEW_SITES sites.
_BITS_PER_STEP, _MAX_STEPS, _FEW_SITES = 3, 6, 32


def find_nearest_donors(
    recipients: DataFrame, donors: DataFrame, max_metres: float
) -> DataFrame:
    """Find the nearest `donor` within `max_metres` of each distinct recipient `lat` and `lon`, to the millimetre.

    Positions are converted to 3D Cartesian coordinates, so the poles and the antimeridian need no special handling.
    The boxes around each recipient are subdivided iteratively, and a box is pruned once its minimum distance
    exceeds another box's maximum. A recipient in a dense area is therefore joined only to the closest sites.
    """
    search_radius = max_metres + _TIE_TOLERANCE_METRES
    max_shift = _BITS_PER_STEP * _MAX_STEPS

    def to_grid_index(coordinate: Column, shift: int) -> Column:
        return shiftright(floor(coordinate / (2 * search_radius / 2**max_shift)), shift)

    def build_box_key(shift: int) -> Column:
        return struct(*(to_grid_index(col(axis), shift).alias(axis) for axis in _AXES))

    sites = materialize(
        _with_cartesian_coordinates(
            donors.groupBy("lat", "lon").agg(F.min("donor").alias("donor"))
        )
    )
    candidates = _with_cartesian_coordinates(recipients.select("lat", "lon").distinct())
    for axis in _AXES:
        index_range = sequence(
            to_grid_index(col(axis) - search_radius, max_shift),
            to_grid_index(col(axis) + search_radius, max_shift),
        )
        candidates = candidates.withColumn(f"box_{axis}", explode(index_range))
    candidates = candidates.withColumn(
        "box", struct(*(col(f"box_{axis}").alias(axis) for axis in _AXES))
    )

    bounds = [
        expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
        for axis in _AXES
        for agg_func in ("min", "max")
    ]
    min_distance = _euclidean_norm("greatest(min_{0} - {0}, {0} - max_{0}, 0)")
    max_distance = _euclidean_norm("greatest({0} - min_{0}, max_{0} - {0})")
    for shift in range(max_shift - _BITS_PER_STEP, -1, -_BITS_PER_STEP):
        child_boxes = sites.groupBy(
            build_box_key(shift + _BITS_PER_STEP).alias("box"),
            build_box_key(shift).alias("part"),
        )
        child_boxes = child_boxes.agg(count("*").alias("sites"), *bounds)
        nearby_boxes = (
            candidates.drop("sites")
            .join(child_boxes, "box")
            .filter(min_distance <= search_radius)
        )
        nearby_boxes = nearby_boxes.withColumn(
            "to_beat",
            F.min(max_distance).over(Window.partitionBy("lat", "lon"))
            + _TIE_TOLERANCE_METRES,
        )
        nearby_boxes = nearby_boxes.filter(min_distance <= col("to_beat")).selectExpr(
            "lat", "lon", *_AXES, "part AS box", "sites"
        )
        candidates, metrics = materialize_measuring(nearby_boxes, crowd=F.max("sites"))
        if (metrics["crowd"] or 0) <= _FEW_SITES:
            break

    pairs = candidates.join(
        sites.select(
            build_box_key(shift).alias("box"),
            struct("lat", "lon").alias("site"),
            "donor",
        ),
        "box",
    )
    pairs = pairs.withColumn(
        "millimetres",
        F.round(great_circle_km("lat", "lon", "site.lat", "site.lon") * 1e6),
    )
    pairs_in_range = pairs.filter(col("millimetres") <= round(max_metres * 1000))
    return pairs_in_range.groupBy("lat", "lon").agg(
        F.min(struct("millimetres", "donor"))["donor"].alias("donor")
    )


def find_latest_donors(
    recipients: DataFrame, donors: DataFrame, key: str, time: str, max_seconds: int
) -> DataFrame:
    """For each distinct recipient key and time, find the key's latest `donor` that is 0 to `max_seconds` older.

    Time is bucketed into periods of that length, and only each period's last donor is carried into the next. This
    spreads the sort for a skewed key across tasks and avoids joining each recipient to every earlier donor.
    """
    period = floor(unix_seconds(time) / max(max_seconds, 1))
    readings = (
        donors.groupBy(key, time)
        .agg(F.min("donor").alias("donor"))
        .withColumn("period", period)
    )
    readings = readings.select(
        key, "period", time, struct(time, "donor").alias("reading")
    )
    carryover = readings.groupBy(key, (col("period") + 1).alias("period"))
    carryover = carryover.agg(
        F.max(time).alias(time), F.max("reading").alias("reading")
    )
    lookup_keys = recipients.select(key, time).distinct().withColumn("period", period)

    running_window = Window.partitionBy(key, "period").orderBy(time)
    combined_df = (
        readings.union(carryover)
        .unionByName(lookup_keys, allowMissingColumns=True)
        .dropna(subset=[key, time])
    )
    filled_df = combined_df.withColumn(
        "latest", F.max("reading").over(running_window)
    ).filter("reading IS NULL")
    is_recent = (
        unix_micros(time) - unix_micros(f"latest.{time}")
        <= max_seconds * MICROS_PER_SECOND
    )
    return filled_df.filter(is_recent).select(key, time, "latest.donor")


def _with_cartesian_coordinates(positions: DataFrame) -> DataFrame:
    lat, lon = radians("lat"), radians("lon")
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return positions.withColumns(
        {
            axis: component * EARTH_RADIUS_KM * 1000
            for axis, component in zip(_AXES, unit_vector)
        }
    )


def _euclidean_norm(component_template: str) -> Column:
    return sqrt(sum(F.pow(expr(component_template.format(axis)), 2) for axis in _AXES))
