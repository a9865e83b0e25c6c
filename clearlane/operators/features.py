"""Compute and standardize long-term load features for streets and cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from clearlane.functions.loads import LoadFormula, training_load
from clearlane.model import Scaler
from clearlane.operators.cleaning import training_reports

FEATURE_COLUMNS = ("street", "vehicle_count", "avg_severity", "traffic_load")


def with_features(totals: DataFrame, load: LoadFormula = training_load) -> DataFrame:
    """Derive `avg_severity` and `traffic_load` from `severity_sum` and `vehicle_count`."""
    return totals.withColumns(
        {
            "avg_severity": expr("severity_sum / vehicle_count"),
            "traffic_load": load("severity_sum", "vehicle_count"),
        }
    )


def aggregate_loads(
    reports: DataFrame,
    *keys: Column | str,
    load: LoadFormula = training_load,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute features and `extra` aggregates per group of trainable reports. `vehicle_count` is the report count."""
    agg_exprs = (
        expr("count(*) AS vehicle_count"),
        expr("sum(severity) AS severity_sum"),
        *extra,
    )
    return with_features(training_reports(reports).groupBy(*keys).agg(*agg_exprs), load)


def scaler_aggregates(load: str = "traffic_load") -> list[Column]:
    """Return aggregate expressions for the mean and scale (population standard deviation, or 1 for constant loads)."""
    return [
        expr(f"avg({load}) AS scaler_mean"),
        expr(f"if(min({load}) = max({load}), 1, stddev_pop({load})) AS scaler_scale"),
    ]


def standardize(features: DataFrame, scaler: Scaler) -> DataFrame:
    """Add the `scaler_mean`, `scaler_scale` and `scaled_load` columns."""
    return features.withColumns(
        {
            "scaler_mean": lit(scaler.mean),
            "scaler_scale": lit(scaler.scale),
            "scaled_load": scaler.transform("traffic_load"),
        }
    )


def merge_features(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming street features into existing ones. Sums and counts are additive, so no raw reports are needed."""
    total_cols = "street", "vehicle_count", "severity_sum"
    combined = existing.selectExpr(*total_cols, "0L AS new_reports").union(
        incoming.select(*total_cols, "vehicle_count")
    )
    merged = combined.groupBy("street").agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )
    change_type = "CASE new_reports WHEN 0 THEN 'unchanged' WHEN vehicle_count THEN 'inserted' ELSE 'updated' END"
    return with_features(merged).withColumn("change", expr(change_type))
