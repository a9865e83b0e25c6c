"""Predictive models: next-window congestion forecasting, severity estimation, and daily profile clustering."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from clearlane.functions.numbers import is_finite
from clearlane.model import Model
from clearlane.operators import forecast, rhythms
from clearlane.operators.scoring import compute_street_levels
from clearlane.operators.severity import SeverityModel
from clearlane.rules import DEFAULT_RULES, ScoringRules
from clearlane.sources.models import load_production_model
from clearlane.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_small_df,
)
from clearlane.sources.store import replace_table
from clearlane.sources.tables import EVENTS, REPORTS

log = logging.getLogger(__name__)

SEVERITY_TRAINING_END = datetime(2023, 11, 1, tzinfo=UTC)

_ERRORS_SCHEMA = (
    "checked_rows bigint, squared_error double, baseline_squared_error double"
)


def _write_predictions(
    df: DataFrame,
    output: str,
    actual: Column,
    prediction_col: str,
    baseline: float | None,
) -> DataFrame:
    """Write the `predictions` table, and an `errors` table comparing the model's MSE with a constant baseline's."""
    observation = Observation()
    observed = df.observe(
        observation,
        count(actual).alias("checked"),
        avg((actual - col(prediction_col)) ** 2).alias("model"),
        avg((actual - lit(baseline)) ** 2).alias("baseline"),
    )
    predictions = replace_table(observed, f"{output}/predictions")
    metrics = [observation.get[name] for name in ("checked", "model", "baseline")]
    replace_table(
        create_small_df(df.sparkSession, [metrics], _ERRORS_SCHEMA), f"{output}/errors"
    )
    log.info("mean squared error on %d held-out rows: %s; baseline: %s", *metrics)
    return predictions


def run_forecast(
    events: DataFrame, model: Model, output: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Fit the next-window forecast on earlier windows, save it to the `model` table, and predict on later windows."""
    examples = materialize(
        forecast.with_history_features(
            compute_street_levels(events, model, rules), rules
        )
    )
    training, held_out = forecast.split_by_time(examples)
    coefficients, base_rate = forecast.fit_forecast(training)
    replace_table(coefficients.to_rows(events.sparkSession), f"{output}/model")
    predictions = held_out.select(
        *rules.pane,
        "street",
        "went_high",
        forecast.predict_high_probability(coefficients).alias("p_high"),
    )
    return _write_predictions(
        predictions, output, col("went_high").cast("double"), "p_high", base_rate
    )


def run_severity_model(
    reports: DataFrame, output: str, training_end: datetime = SEVERITY_TRAINING_END
) -> DataFrame:
    """Fit on labelled reports before `training_end`, write the `model` table, and predict severity for the rest."""
    severity = when(is_finite("severity"), col("severity"))
    eligible = reports.filter(
        "street IS NOT NULL AND start_time IS NOT NULL"
    ).withColumn("severity", severity)
    is_training = col("severity").isNotNull() & (col("start_time") < lit(training_end))
    model = SeverityModel.fit(eligible.filter(is_training))
    if model is None:
        log.warning("no report before %s has a severity to learn from", training_end)
        scored = eligible.withColumn("expected_severity", lit(None).cast("double"))
        mean = None
    else:
        saved_model = SeverityModel.from_rows(
            replace_table(model.to_rows(), f"{output}/model")
        )
        scored = saved_model.predict(eligible.filter(~is_training))
        mean = saved_model.limits["mean"]
    predictions = scored.select("report_id", "severity", "expected_severity")
    return _write_predictions(
        predictions, output, col("severity"), "expected_severity", mean
    )


def run_rhythm_clustering(reports: DataFrame, output: str) -> DataFrame:
    """Cluster streets by daily profile, and write the `mean_profiles` and `streets` tables."""
    clustered = rhythms.with_profile_cluster(rhythms.compute_daily_profiles(reports))
    centroids = replace_table(
        rhythms.mean_profiles(clustered), f"{output}/mean_profiles"
    )
    return replace_table(
        rhythms.with_centroid_distance(clustered, centroids), f"{output}/streets"
    )


def next_window_high_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each street's probability of congestion in the next window, so traffic can be rerouted in advance."""
    events = EVENTS.read(spark, data_dir)
    model = load_production_model(spark, data_dir)
    return run_forecast(events, model, create_scratch_folder(spark, "forecast"))


def expected_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity for recent reports and for earlier reports where it is missing."""
    return run_severity_model(
        REPORTS.read(spark, data_dir), create_scratch_folder(spark, "severity")
    )


def street_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster streets by daily congestion profile, so detours can favour streets that peak at other times."""
    return run_rhythm_clustering(
        REPORTS.read(spark, data_dir), create_scratch_folder(spark, "rhythms")
    )
