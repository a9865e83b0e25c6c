"""Retraining on scoring-time window loads, releasing the new model only if it has a lower holdout error."""

import logging
import math
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    unix_seconds,
    xxhash64,
)

from clearlane.model import ACTIVE_MODEL_NAME, LEVELS, Model, Scaler
from clearlane.operators.features import scaler_aggregates
from clearlane.operators.kmeans import fit_centroids
from clearlane.operators.ranking import get_distinct_values_at
from clearlane.operators.scoring import compute_street_totals, score_with_each_model
from clearlane.operators.training import TooFewLoadsError
from clearlane.rules import DEFAULT_RULES, ScoringRules
from clearlane.sources.models import load_model, load_models, save_model
from clearlane.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_small_df,
)
from clearlane.sources.store import read_table, replace_table
from clearlane.sources.tables import EVENTS, MODELS, RELEASES

log = logging.getLogger(__name__)

REFIT = "refit"

_COMPARISON_SCHEMA = (
    "model string, cluster_id bigint, level string, centroid double, scaler_mean double, scaler_scale double, "
    "test_loads bigint, test_error double, chosen boolean, stored_as string"
)


def run_refit(
    events: DataFrame,
    model_table: str,
    release_table: str,
    comparison_table: str,
    rules: ScoringRules = DEFAULT_RULES,
    current_model_name: str = ACTIVE_MODEL_NAME,
    train_fraction: float = 0.8,
) -> DataFrame:
    """Fit a candidate on earlier windows, evaluate it against the current model on later ones, and write the comparison.

    The candidate is saved under a name derived from a checksum of the training loads, and is added to the release log if
    it has the lower error. Each write is atomic, and reruns on the same events never duplicate a model or release.
    """
    spark = events.sparkSession
    current = load_model(spark, model_table, current_model_name)
    loads = materialize(
        compute_street_totals(events, rules).select(
            unix_seconds("window_start").alias("second"), "load"
        )
    )
    (cutoff,) = get_distinct_values_at(
        loads, "second", lambda num_windows: [math.floor(train_fraction * num_windows)]
    )
    is_training = col("second") < lit(cutoff)

    candidate = _fit_model(loads.filter(is_training))
    if not load_models(spark, model_table, [candidate.name]):
        save_model(spark, candidate, model_table)
    candidate = load_model(spark, model_table, candidate.name)

    cluster_sizes, errors = _evaluate_models(
        loads.filter(~is_training), [current, candidate]
    )
    best_model = candidate if errors[candidate.name] < errors[current.name] else current
    rows = (
        (
            role,
            cluster.cluster_id,
            cluster.level,
            cluster.centroid,
            model.scaler.mean,
            model.scaler.scale,
        )
        + (
            cluster_sizes.get((model.name, cluster.cluster_id), 0),
            errors[model.name],
            model is best_model,
            model.name,
        )
        for role, model in ((ACTIVE_MODEL_NAME, current), (REFIT, candidate))
        for cluster in model.clusters
    )
    comparison = replace_table(
        create_small_df(spark, rows, _COMPARISON_SCHEMA), comparison_table
    )
    if best_model is candidate:
        _record_release(spark, release_table, candidate.name)
    return comparison


def _fit_model(loads: DataFrame) -> Model:
    checksum = F.sum(xxhash64("second", F.round("load", 6)).cast("decimal(20)"))
    mean, scale, checksum = loads.agg(*scaler_aggregates("load"), checksum).first()
    scaler = Scaler.or_identity(mean, scale)
    fit = fit_centroids(
        loads.select(scaler.transform("load").alias("scaled_load")), [len(LEVELS)]
    ).get(len(LEVELS))
    if fit is None:
        raise TooFewLoadsError(
            f"the training windows have fewer than {len(LEVELS)} distinct loads"
        )
    return Model.labelled(
        scaler, fit.centroids, f"{REFIT}-{int(checksum) % 2**64:016x}"
    )


def _evaluate_models(
    loads: DataFrame, models: Collection[Model]
) -> tuple[dict[tuple[str, int], int], dict[str, float]]:
    """Return each model's cluster sizes and its mean squared distance from load to centroid, in unscaled units."""
    sum_squared_error = F.sum(F.pow(col("scaled_load") - col("centroid"), 2)).alias(
        "squares"
    )
    by_cluster = score_with_each_model(loads, models).groupBy(
        "model_name", "cluster_id"
    )
    cluster_stats = by_cluster.agg(
        count("*").alias("loads"), sum_squared_error
    ).collect()
    errors = {}
    for model in models:
        model_stats = [row for row in cluster_stats if row.model_name == model.name]
        errors[model.name] = (
            sum(row.squares for row in model_stats)
            * model.scaler.scale**2
            / sum(row.loads for row in model_stats)
        )
    return {
        (row.model_name, row.cluster_id): row.loads for row in cluster_stats
    }, errors


def _record_release(spark: SparkSession, table: str, name: str) -> None:
    releases = read_table(spark, table, RELEASES.schema)
    if releases.filter(col("model_name") == name).isEmpty():
        replace_table(
            releases.union(
                spark.range(1).select(current_timestamp(), lit(name))
            ).coalesce(1),
            table,
        )
        log.info("released %s", name)


def retrain_and_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the feed's earlier window loads and compare the result with the production model on later ones."""
    output = create_scratch_folder(spark, "refit")
    for table in (MODELS, RELEASES):
        replace_table(table.read(spark, data_dir), table.path(output))
    table_paths = MODELS.path(output), RELEASES.path(output), f"{output}/comparison"
    return run_refit(EVENTS.read(spark, data_dir), *table_paths).drop("stored_as")
