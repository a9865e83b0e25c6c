"""Model diagnostics: sampling error, drift, cluster usage and disagreement between models."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    stddev_pop,
    struct,
    trunc,
    when,
)

from clearlane.functions.clock import utc_date
from clearlane.functions.loads import training_load
from clearlane.model import HIGH, Model, Scaler
from clearlane.operators.cleaning import training_reports
from clearlane.operators.features import aggregate_loads, scaler_aggregates
from clearlane.operators.sampling import FRACTION, SEED, is_sampled, with_sample_hash
from clearlane.operators.scoring import score_with_each_model
from clearlane.sources.scratch import materialize_measuring, create_small_df


def compute_sampling_error(
    reports: DataFrame, fraction: float = FRACTION, seed: int = SEED
) -> DataFrame:
    """Compare each street's standardized load over all reports and over a sample, which may omit the street."""
    hashed_reports = with_sample_hash(training_reports(reports), "report_id", seed)
    loads = (
        hashed_reports.withColumn(
            "sampled", when(is_sampled(fraction), col("severity"))
        )
        .groupBy("street")
        .agg(
            count("*").alias("reports"),
            count("sampled").alias("sampled_reports"),
            training_load("sum(severity)", "count(*)").alias("full_load"),
            training_load("sum(sampled)", "nullif(count(sampled), 0)").alias(
                "sample_load"
            ),
        )
    )
    scaler_exprs = {
        load_col: struct(*scaler_aggregates(load_col))
        for load_col in ("full_load", "sample_load")
    }
    loads, scaler_stats = materialize_measuring(loads, **scaler_exprs)
    full_scaled, sample_scaled = (
        Scaler.or_identity(*scaler_stats[load_col]).transform(load_col)
        for load_col in scaler_exprs
    )
    scaled_cols = (
        full_scaled.alias("full_scaled"),
        sample_scaled.alias("sample_scaled"),
        (sample_scaled - full_scaled).alias("shift"),
    )
    return loads.select("street", "reports", "sampled_reports", *scaled_cols)


def compute_monthly_drift(reports: DataFrame, model: Model) -> DataFrame:
    """Summarize scaled street loads per UTC month and count streets whose level changed from the previous month."""
    month = trunc(utc_date("start_time"), "month").alias("month")
    loads = aggregate_loads(reports.filter("start_time IS NOT NULL"), month, "street")
    scored_loads = loads.withColumns(
        {
            "scaled": model.scaler.transform("traffic_load"),
            "level": model.level("traffic_load"),
        }
    )

    # Window partitions stay small: each street has one row per month, regardless of its report count.
    street_window = Window.partitionBy("street").orderBy("month")
    prev_level = when(
        lag("month").over(street_window) == add_months("month", -1),
        lag("level").over(street_window),
    )
    return (
        scored_loads.withColumn("level_before", prev_level)
        .groupBy("month")
        .agg(
            count("*").alias("streets"),
            avg("scaled").alias("mean_scaled"),
            stddev_pop("scaled").alias("sd_scaled"),
            count_if(col("level") == HIGH).alias("high_streets"),
            count("level_before").alias("returning_streets"),
            expr("count_if(level != level_before) AS changed_streets"),
        )
    )


def profile_clusters(totals: DataFrame, models: Collection[Model]) -> DataFrame:
    """Summarize the window loads assigned to each cluster of each model, including empty clusters."""
    distinct_loads = totals.groupBy("load").agg(count("*").alias("repeats"))
    cluster_stats = (
        score_with_each_model(distinct_loads, models)
        .groupBy("model_name", "cluster_id")
        .agg(
            F.sum("repeats").alias("decisions"),
            F.min("load").alias("min_load"),
            F.max("load").alias("max_load"),
            expr(
                "sum(repeats * pow(scaled_load - centroid, 2)) / sum(repeats) AS mean_squared_distance"
            ),
        )
    )
    cluster_rows = (
        (model.name, cluster.cluster_id, rank, cluster.level)
        for model in models
        for rank, cluster in enumerate(
            sorted(model.clusters, key=lambda cluster: cluster.centroid), start=1
        )
    )
    schema = "model_name string, cluster_id bigint, centroid_rank int, level string"
    clusters = create_small_df(totals.sparkSession, cluster_rows, schema)
    return clusters.join(cluster_stats, ["model_name", "cluster_id"], "left").fillna(
        {"decisions": 0}
    )


def compare_model_levels(
    totals: DataFrame, current_model: Model, other_models: Collection[Model]
) -> DataFrame:
    """Cross-tabulate the levels that the current model and each other model assign to the window loads."""
    loads = totals.groupBy("street", "load").agg(count("*").alias("repeats"))
    crosstab = (
        score_with_each_model(
            loads.withColumn("current_level", current_model.level("load")), other_models
        )
        .groupBy("model_name", "current_level", col("level").alias("other_level"))
        .agg(
            F.sum("repeats").alias("decisions"),
            count_distinct("street").alias("streets"),
        )
    )
    return crosstab.withColumn(
        "share",
        col("decisions") / F.sum("decisions").over(Window.partitionBy("model_name")),
    )
