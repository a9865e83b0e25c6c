"""Cluster streets by the hourly distribution of their reports."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from clearlane.functions.clock import utc_hour
from clearlane.operators.sampling import SEED
from clearlane.sources.scratch import cached, materialize

HOURS = range(24)

_PROFILES_PER_TASK = 50_000
# K-means runs to convergence. This limit only stops runs that oscillate due to floating-point noise.
_MAX_ITERATIONS = 10_000


def compute_daily_profiles(reports: DataFrame, min_reports: int = 20) -> DataFrame:
    """Compute the share of reports per UTC hour for each street with at least `min_reports` reports.

    Also returns peak_hour, with ties resolved to the earliest hour.
    """
    valid_df = reports.filter(
        "street IS NOT NULL AND start_time IS NOT NULL"
    ).withColumn("hour", utc_hour("start_time"))
    counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in HOURS)
    counts_df = valid_df.groupBy("street").agg(
        F.count("*").alias("reports"), expr(f"array({counts_sql}) AS hourly")
    )
    return counts_df.filter(col("reports") >= min_reports).selectExpr(
        "street",
        "reports",
        "int(array_position(hourly, array_max(hourly))) - 1 AS peak_hour",
        "transform(hourly, count -> count / reports) AS profile",
    )


def with_profile_cluster(
    profiles: DataFrame, k: int = 4, restarts: int = 10, seed: int = SEED
) -> DataFrame:
    """Add cluster_id from the lowest-cost k-means run that produces `k` non-empty clusters.

    If there are at most `k` distinct profiles, each gets its own cluster.
    """
    profiles = materialize(profiles)
    distinct_df = profiles.groupBy("profile").agg(F.count("*").alias("weight"))
    count = distinct_df.count()
    if count <= k:
        ids_df = distinct_df.select(
            "profile",
            (row_number().over(Window.orderBy("profile")) - 1).alias("cluster_id"),
        )
        return profiles.join(ids_df, "profile")

    # MLlib picks initial centroids by row position, so reproducible runs need deterministic partitioning and order.
    sorted_df = distinct_df.repartition(
        count // _PROFILES_PER_TASK + 1, "profile"
    ).sortWithinPartitions("profile")
    features = array_to_vector(col("profile")).alias("features")
    with cached(sorted_df.select(features, "weight")) as train_df:

        @inheritable_thread_target(profiles.sparkSession)
        def fit_kmeans(restart: int) -> KMeansModel:
            column_params = {"weightCol": "weight", "predictionCol": "cluster_id"}
            return KMeans(
                k=k,
                seed=seed + restart,
                maxIter=_MAX_ITERATIONS,
                tol=1e-9,
                **column_params,
            ).fit(train_df)

        with ThreadPoolExecutor(restarts) as pool:
            models = sorted(
                pool.map(fit_kmeans, range(restarts)),
                key=lambda model: round(model.summary.trainingCost, 9),
            )
        best_model = next(
            (
                model
                for model in models
                if sum(map(bool, model.summary.clusterSizes)) == k
            ),
            None,
        )
    if best_model is None:
        raise RuntimeError(f"none of {restarts} runs found {k} non-empty clusters")
    return best_model.transform(profiles.select("*", features)).drop("features")


def mean_profiles(clustered_df: DataFrame) -> DataFrame:
    avg_sql = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    return clustered_df.groupBy("cluster_id").agg(
        F.count("*").alias("streets"), expr(f"array({avg_sql}) AS mean_profile")
    )


def with_centroid_distance(
    clustered_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Replace each street's profile with its Euclidean distance from the cluster centroid."""
    squared_distance_sql = " + ".join(
        f"pow(profile[{hour}] - mean_profile[{hour}], 2)" for hour in HOURS
    )
    return clustered_df.join(centroids_df, "cluster_id").selectExpr(
        "street",
        "reports",
        "peak_hour",
        "cluster_id",
        f"sqrt({squared_distance_sql}) AS distance",
    )
