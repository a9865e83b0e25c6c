"""Streaming k-means: update centroids from the live feed with exponential decay instead of retraining offline."""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from clearlane.functions.clock import period_end
from clearlane.model import Model
from clearlane.operators.kmeans import (
    FIXED_BIN_EXPR,
    Assignment,
    Histogram,
    assign_points,
    bin_points,
)
from clearlane.rules import DEFAULT_RULES, ScoringRules
from clearlane.sources.models import (
    load_production_model,
    models_from_rows,
    require_model,
)
from clearlane.sources.scratch import create_small_df
from clearlane.sources.store import (
    append_batch,
    last_batch,
    read_appended,
    read_last_batch,
)
from clearlane.sources.tables import EVENTS, MODELS
from clearlane.streaming.replay import replay
from clearlane.streaming.runner import Arrivals, Run
from clearlane.streaming.scoring import finalized_street_totals

MODEL_NAME = "online"
# A full model snapshot after each period, with each cluster's point count for that period and its weight.
HISTORY_SCHEMA = (
    f"period_start timestamp, {MODELS.schema}, points bigint, weight double"
)

# Each period's histogram has fewer than 100,000 bins.
_PERIODS_PER_FETCH = 10


@dataclass(frozen=True)
class FadingCentroids:
    """Centroids and the exponentially decayed weight of the points assigned to each."""

    centroids: np.ndarray
    weights: np.ndarray

    def after(self, assignment: Assignment, decay: float) -> "FadingCentroids":
        decayed_weights = self.weights * decay
        weights = decayed_weights + assignment.sizes
        new_centroids = (self.centroids * decayed_weights + assignment.sums) / np.where(
            assignment.sizes, weights, 1
        )
        return FadingCentroids(
            np.where(assignment.sizes, new_centroids, self.centroids), weights
        )


def _read_latest_period(
    spark: SparkSession, run: Run, before: int | None = None
) -> DataFrame:
    history_df = read_last_batch(spark, run.table("history"), HISTORY_SCHEMA, before)
    return history_df.filter(
        col("period_start") == history_df.select(F.max("period_start")).scalar()
    )


def load_online_model(spark: SparkSession, run: Run) -> Model:
    """Load the latest period's model snapshot for scoring."""
    return require_model(models_from_rows(_read_latest_period(spark, run)), MODEL_NAME)


def start_online_learning(
    events: DataFrame,
    run: Run,
    model: Model,
    rules: ScoringRules = DEFAULT_RULES,
    period_seconds: int = 900,
    decay: float = 0.5,
) -> StreamingQuery:
    """After each period, update the centroids from its window loads and append a model snapshot to `history`.

    Periods are processed in order because each starts from the previous period's centroids. Histograms are
    computed for several periods at once, so a batch that spans many periods does not need one Spark job per period.
    """
    if period_seconds % rules.window_seconds:
        raise ValueError("a period must be a whole number of windows")
    totals_df = finalized_street_totals(events, run, rules)
    load_counts_df = totals_df.groupBy(
        window("window", f"{period_seconds} seconds").alias("period"), "load"
    ).count()
    points_df = load_counts_df.select(
        unix_micros("period.start").alias("period"),
        model.scaler.transform("load").alias("scaled_load"),
        "count",
    )

    def update_model(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        state = FadingCentroids(np.array(model.centroids), np.ones(len(model.clusters)))
        if last_batch(spark, run.table("history"), before=batch_id):
            state_df = (
                _read_latest_period(spark, run, batch_id)
                .orderBy("cluster_id")
                .select("centroid", "weight")
            )
            state = FadingCentroids(*np.array(state_df.take(len(model.clusters))).T)

        history_rows = []
        for period, histogram in _iter_period_histograms(batch_df):
            assignment = histogram.assign(state.centroids)
            if assignment is None:
                assignment = assign_points(
                    batch_df.filter(col("period") == period),
                    state.centroids,
                    weight="count",
                )
            state = state.after(assignment, decay)
            cluster_stats = zip(
                model.clusters,
                state.centroids.tolist(),
                assignment.sizes.tolist(),
                state.weights.tolist(),
            )
            history_rows += [
                (
                    period,
                    MODEL_NAME,
                    cluster.cluster_id,
                    centroid,
                    cluster.label,
                    *astuple(model.scaler),
                    size,
                    weight,
                )
                for cluster, centroid, size, weight in cluster_stats
            ]
        append_batch(
            create_small_df(spark, history_rows, HISTORY_SCHEMA),
            run.table("history"),
            batch_id,
        )

    end_times = (
        period_end("arrived_at", seconds)
        for seconds in (rules.window_seconds, period_seconds)
    )
    return run.start_on_closed(
        points_df,
        Arrivals(events, *end_times, idle_seconds=period_seconds),
        update_model,
    )


def _iter_period_histograms(points_df: DataFrame) -> Iterator[tuple[int, Histogram]]:
    """Yield (period, histogram) pairs in chronological order."""
    remaining_df = points_df
    while (
        period_rows := remaining_df.select("period")
        .distinct()
        .orderBy("period")
        .take(_PERIODS_PER_FETCH)
    ):
        periods = [row.period for row in period_rows]
        chunk_df = remaining_df.filter(col("period") <= periods[-1])
        bins = bin_points(
            chunk_df, "period", expr(FIXED_BIN_EXPR), weight="count"
        ).toArrow()
        yield from (
            (period, Histogram(bins.filter(pc.equal(bins["period"], period))))
            for period in periods
        )
        remaining_df = points_df.filter(col("period") > periods[-1])


def online_model_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed starting from the production model and return the centroids after each 15-minute period."""
    model = load_production_model(spark, data_dir)
    run = replay(
        spark,
        EVENTS,
        data_dir,
        lambda events, run: start_online_learning(events, run, model),
    )
    history_df = read_appended(spark, run.table("history"), HISTORY_SCHEMA)
    return history_df.select(
        "period_start", "cluster_id", "points", "centroid", "weight"
    )
