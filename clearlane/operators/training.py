"""Training of congestion-level models from street loads."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, map_from_arrays, struct

from clearlane.functions.loads import LoadFormula, training_load
from clearlane.model import ACTIVE_MODEL_NAME, LEVELS, Model, Scaler
from clearlane.operators.features import aggregate_loads, scaler_aggregates, standardize
from clearlane.operators.kmeans import Fit, fit_centroids, fit_centroids_by, refine_fit
from clearlane.sources.scratch import (
    materialize,
    materialize_measuring,
    create_small_df,
)


class TooFewLoadsError(ValueError):
    """Raised when there are fewer distinct street loads than congestion levels."""


@dataclass(frozen=True)
class StreetPoints:
    """Materialized street features with `scaled_load`, the fitted scaler, and street and report counts."""

    features: DataFrame
    scaler: Scaler
    streets: int
    reports: int


@dataclass(frozen=True)
class Training:
    model: Model
    fit: Fit
    points: StreetPoints


def standardize_features(features: DataFrame) -> StreetPoints:
    """Materialize street features, fit the scaler in the same pass, and add a `scaled_load` column."""
    features, metrics = materialize_measuring(
        features,
        scaler=struct(*scaler_aggregates()),
        streets=count("*"),
        reports=F.sum("vehicle_count"),
    )
    scaler = Scaler.or_identity(*metrics["scaler"])
    return StreetPoints(
        standardize(features, scaler),
        scaler,
        metrics["streets"],
        metrics["reports"] or 0,
    )


def build_street_points(
    reports: DataFrame, load_formula: LoadFormula = training_load
) -> StreetPoints:
    """Aggregate reports to one standardized load per street. This is the only scan of the reports during training."""
    return standardize_features(aggregate_loads(reports, "street", load=load_formula))


def train(
    reports: DataFrame,
    name: str = ACTIVE_MODEL_NAME,
    load_formula: LoadFormula = training_load,
) -> Training:
    """Fit a scaler and three labelled centroids, with one unweighted point per street."""
    points = build_street_points(reports, load_formula)
    fit = fit_centroids(points.features, [len(LEVELS)]).get(len(LEVELS))
    if fit is None:
        raise TooFewLoadsError(
            f"{points.streets} streets have fewer than {len(LEVELS)} distinct loads"
        )
    return Training(Model.labelled(points.scaler, fit.centroids, name), fit, points)


def retrain(reports: DataFrame, model: Model, name: str) -> tuple[Model, Fit]:
    """Warm-start k-means from a model's centroids, preserving its cluster ids, labels and scaler."""
    points = aggregate_loads(reports, "street").select(
        model.scaler.transform("traffic_load").alias("scaled_load")
    )
    fit = refine_fit(materialize(points), model.centroids)
    return model.moved_to(fit.centroids, name), fit


def compare_cluster_counts(
    reports: DataFrame, cluster_counts: Sequence[int] = range(2, 7)
) -> DataFrame:
    """Return one row per feasible cluster count, with its centroids and explained variance ratio."""
    points = build_street_points(reports)
    rows = [
        (
            k,
            points.streets,
            fit.centroids,
            fit.cost,
            1 - fit.cost / points.streets,
            int(fit.assignment.sizes.min()),
        )
        for k, fit in fit_centroids(points.features, cluster_counts).items()
    ]
    schema = "k int, streets bigint, centroids array<double>, cost double, explained double, smallest_cluster bigint"
    return create_small_df(reports.sparkSession, rows, schema)


def train_per_city(reports: DataFrame) -> DataFrame:
    """Fit a scaler and labelled centroids for each city, returning one row per city and level."""
    loads = materialize(
        aggregate_loads(reports.filter("city IS NOT NULL"), "city", "street").select(
            "city", "traffic_load"
        )
    )
    scalers = materialize(
        loads.groupBy("city").agg(count("*").alias("streets"), *scaler_aggregates())
    )
    scaled_load = expr("(traffic_load - scaler_mean) / scaler_scale")
    points = loads.join(scalers, "city").select(
        "city", scaled_load.alias("scaled_load")
    )
    fits = fit_centroids_by(points, "city", len(LEVELS))

    distances = ", ".join(
        f"abs(scaled_load - centroids[{rank}])" for rank in range(len(LEVELS))
    )
    cost = expr(f"sum(pow(least({distances}), 2))")
    costs = (
        points.join(fits, "city").groupBy("city", "centroids").agg(cost.alias("cost"))
    )
    labelled_centroids = explode(map_from_arrays(lit(list(LEVELS)), "centroids")).alias(
        "label", "centroid"
    )
    return costs.join(scalers, "city").select(
        "city", labelled_centroids, "streets", "scaler_mean", "scaler_scale", "cost"
    )
