"""Training jobs: sampling, building the street feature table, and fitting and saving congestion models."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from clearlane.functions.loads import LoadFormula, training_load
from clearlane.model import ACTIVE_MODEL_NAME, Model
from clearlane.operators import sampling, training
from clearlane.operators.cleaning import training_reports
from clearlane.operators.features import (
    FEATURE_COLUMNS,
    aggregate_loads,
    merge_features,
)
from clearlane.sources.exports import parse_exports, read_exports
from clearlane.sources.models import (
    load_model,
    load_models,
    load_production_model,
    models_to_df,
    save_model,
)
from clearlane.sources.scratch import (
    materialize,
    materialize_measuring,
    create_scratch_folder,
    create_small_df,
)
from clearlane.sources.store import has_version_tagged, read_table, replace_table
from clearlane.sources.tables import CSV_LINES, REPORTS

log = logging.getLogger(__name__)

_RETRAINED_SCHEMA = "cluster_id bigint, cluster_label string, old_centroid double, centroid double, streets bigint, cost double"


def run_training(
    reports: DataFrame,
    model_table: str,
    name: str = ACTIVE_MODEL_NAME,
    load: LoadFormula = training_load,
) -> training.Training:
    """Fit a model on all the given reports and save it. If fitting fails, the stored model is left unchanged."""
    trained = training.train(reports, name, load)
    save_model(reports.sparkSession, trained.model, model_table)
    labels = {cluster.cluster_id: cluster.label for cluster in trained.model.clusters}
    log.info(
        "trained on %d reports of %d streets; labels: %s",
        trained.points.reports,
        trained.points.streets,
        labels,
    )
    return trained


def run_sampled_training(
    spark: SparkSession,
    folder: str,
    model_table: str,
    name: str = ACTIVE_MODEL_NAME,
    fraction: float = sampling.FRACTION,
    cap: int = sampling.CAP,
    seed: int = sampling.SEED,
    load: LoadFormula = training_load,
    multiline: bool = False,
) -> DataFrame:
    """Train on a sample of the CSV records under `folder` and return a summary of the saved model."""
    exports = read_exports(spark, folder, multiline)
    records = training_reports(exports.records).select(
        "report_ref", "street", "severity"
    )
    sampled = sampling.sample_by_hash(records, "report_ref", fraction, seed).drop(
        "report_ref"
    )
    capped_sample = sampling.limit_by_hash(
        materialize(sampled), cap, ties=["street", "severity"]
    )
    trained = run_training(capped_sample, model_table, name, load)
    return models_to_df(spark, [load_model(spark, model_table, name)]).select(
        col("cluster_label").alias("label"),
        "cluster_id",
        "centroid",
        "scaler_mean",
        "scaler_scale",
        lit(trained.fit.cost).alias("cost"),
        lit(trained.points.reports).cast("long").alias("sample_rows"),
        lit(trained.points.streets).cast("long").alias("streets"),
    )


def run_retraining(
    reports: DataFrame, model_table: str, name: str, initial_model: Model | None = None
) -> DataFrame:
    """Retrain from `initial_model` (default: the production model) and save the result under an unused name."""
    spark = reports.sparkSession
    if load_models(spark, model_table, [name]):
        raise ValueError(f"a model named {name!r} is already stored in {model_table}")
    old_model = initial_model or load_model(spark, model_table)
    new_model, fit = training.retrain(reports, old_model, name)
    save_model(spark, new_model, model_table)
    cluster_stats = zip(
        old_model.clusters,
        new_model.centroids,
        fit.assignment.sizes.tolist(),
        fit.assignment.costs.tolist(),
    )
    rows = (
        (cluster.cluster_id, cluster.label, cluster.centroid, *stats)
        for cluster, *stats in cluster_stats
    )
    return create_small_df(spark, rows, _RETRAINED_SCHEMA)


def run_city_training(reports: DataFrame, table: str) -> DataFrame:
    """Fit a model for each city with enough distinct street loads, and store them all in one table."""
    return replace_table(training.train_per_city(reports), table)


def run_feature_build(reports: DataFrame, table: str) -> DataFrame:
    """Write the street feature table, including each street's severity sum to support incremental merges."""
    return replace_table(training.build_street_points(reports).features, table)


def run_feature_merge(
    delivery: DataFrame, table: str, delivery_id: str | None = None
) -> DataFrame:
    """Idempotently merge a delivery (a batch of new reports) into the stored feature table.

    A delivery is identified by its id or, if none is given, by a checksum of all its rows. The id is
    committed atomically with the merged table, so an interrupted job can safely be rerun.
    """
    spark = delivery.sparkSession
    if delivery_id is not None and not re.fullmatch(r"[\w.-]+", delivery_id):
        raise ValueError(
            f"a delivery id may hold only letters, digits, '_', '.' and '-': {delivery_id!r}"
        )
    # Exclude line_order from the checksum because it depends on how the files were split into tasks.
    checksum = F.sum(
        xxhash64(*delivery.drop("line_order").columns).cast("decimal(20)")
    ).alias("checksum")
    new_features, metrics = materialize_measuring(
        aggregate_loads(delivery, "street", extra=[checksum]), sum=F.sum("checksum")
    )
    tag = delivery_id or f"{int(metrics['sum'] or 0) % 2**64:016x}"
    existing_features = read_table(spark, table)
    if has_version_tagged(spark, table, tag):
        log.info("delivery %s is already in %s", tag, table)
        return existing_features
    return replace_table(
        training.standardize_features(
            merge_features(existing_features, new_features)
        ).features,
        table,
        tag=tag,
    )


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the archive's training rows, without replacement."""
    rows = training_reports(REPORTS.read(spark, data_dir))
    return sampling.sample_by_hash(rows, "report_id").select(
        "report_id", "street", "severity"
    )


def sample_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of exactly 50,000 training rows, or all of them if there are fewer."""
    rows = training_reports(REPORTS.read(spark, data_dir)).select(
        "report_id", "street", "severity"
    )
    return sampling.limit_by_hash(
        sampling.with_sample_hash(rows, "report_id"), ties=["report_id"]
    )


def union_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union training samples from the typed archive and the CSV exports, which have different schemas."""

    def sample_reports(reports: DataFrame) -> DataFrame:
        sampled = sampling.sample_by_hash(training_reports(reports), "report_ref")
        return sampled.select("report_ref", "street", "severity")

    archive = REPORTS.read(spark, data_dir).selectExpr(
        "*", "string(report_id) AS report_ref"
    )
    exports = parse_exports(CSV_LINES.read(spark, data_dir))
    return sampling.union_by_origin(
        archive=sample_reports(archive), csv=sample_reports(exports.records)
    )


def street_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each street's report count, mean severity, training load and standardized load over the full archive."""
    features = run_feature_build(
        REPORTS.read(spark, data_dir), create_scratch_folder(spark, "features")
    )
    return features.select(
        *FEATURE_COLUMNS, "scaler_mean", "scaler_scale", "scaled_load"
    )


def street_features_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive's feature table, then merge in the CSV delivery without rescanning the archive."""
    table = create_scratch_folder(spark, "features")
    replace_table(aggregate_loads(REPORTS.read(spark, data_dir), "street"), table)
    delivery = parse_exports(CSV_LINES.read(spark, data_dir)).records
    return run_feature_merge(delivery, table).select(
        *FEATURE_COLUMNS, "new_reports", "change"
    )


def train_on_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the full, unsampled archive, and return each street's historical congestion level."""
    trained = run_training(
        REPORTS.read(spark, data_dir), create_scratch_folder(spark, "models")
    )
    centroid = trained.model.nearest_centroid("traffic_load")
    label = trained.model.level("traffic_load")
    return trained.points.features.select(
        "street",
        "traffic_load",
        "scaled_load",
        centroid.alias("centroid"),
        label.alias("label"),
    )


def refine_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain from the production model, preserving its cluster ids, labels and scaler."""
    reports = REPORTS.read(spark, data_dir)
    initial_model = load_production_model(spark, data_dir)
    return run_retraining(
        reports, create_scratch_folder(spark, "models"), "refined", initial_model
    )


def cluster_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fits with two to six clusters to check whether three congestion levels suit the archive."""
    return training.compare_cluster_counts(REPORTS.read(spark, data_dir))


def city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one model per city, since what counts as a heavy load depends on city size."""
    return run_city_training(
        REPORTS.read(spark, data_dir), create_scratch_folder(spark, "city-models")
    )
