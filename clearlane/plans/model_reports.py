"""Reports on the stored models: model comparison, goodness of fit, and drift that calls for retraining."""

from pyspark.sql import DataFrame, SparkSession

from clearlane.operators import model_checks
from clearlane.operators.features import aggregate_loads
from clearlane.operators.scoring import compute_street_totals, score_with_each_model
from clearlane.sources.models import load_models, load_production_model, require_model
from clearlane.sources.tables import EVENTS, MODELS, REPORTS


def classify_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each street's long-term load with every stored model, including those without a scaler or labels."""
    models = load_models(spark, MODELS.path(data_dir))
    scored = score_with_each_model(
        aggregate_loads(REPORTS.read(spark, data_dir), "street"),
        models.values(),
        "traffic_load",
    )
    return scored.select(
        "model_name", "street", "traffic_load", "scaled_load", "cluster_id", "level"
    )


def sampling_error_by_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error from training on a 10% sample: dropped streets and shifts in standardized load."""
    return model_checks.compute_sampling_error(REPORTS.read(spark, data_dir))


def monthly_load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in street loads and levels against the production model."""
    return model_checks.compute_monthly_drift(
        REPORTS.read(spark, data_dir), load_production_model(spark, data_dir)
    )


def model_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model's clusters on live traffic: assigned loads, goodness of fit, and empty clusters."""
    models = load_models(spark, MODELS.path(data_dir))
    return model_checks.profile_clusters(
        compute_street_totals(EVENTS.read(spark, data_dir)), models.values()
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the decisions each stored candidate model would change if promoted to production."""
    models = load_models(spark, MODELS.path(data_dir))
    current = require_model(models)
    candidates = [model for model in models.values() if model is not current]
    return model_checks.compare_model_levels(
        compute_street_totals(EVENTS.read(spark, data_dir)), current, candidates
    )
