"""Tests for the predictive models: held-out accuracy, data leakage, and reproducibility."""

import math
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from clearlane.operators.forecast import FEATURES
from clearlane.operators.regression import LinearTerms
from clearlane.plans import prediction
from clearlane.sources.models import load_production_model
from clearlane.sources.store import read_table
from clearlane.sources.tables import EVENTS, REPORTS
from tests.helpers import (
    MODEL,
    assert_matches_sql_definition,
    assert_same_rows,
    query_duckdb,
    event,
    create_dataframe,
    report,
    collect_sorted_rows,
)

SPRING = datetime(2023, 4, 1, tzinfo=UTC)
WINTER = datetime(2023, 12, 1, tzinfo=UTC)


def test_forecast_beats_base_rate_on_held_out_windows(spark, sample_data, tmp_path):
    events_df = EVENTS.read(spark, sample_data)
    model = load_production_model(spark, sample_data)
    predictions_df = prediction.run_forecast(events_df, model, str(tmp_path))
    assert_matches_sql_definition(
        predictions_df.drop("p_high"), "held_out_outcomes", sample_data
    )
    labels, probabilities = np.array(
        collect_sorted_rows(predictions_df.select("went_high", "p_high"))
    ).T
    ((row_count, brier_score, baseline_score),) = collect_sorted_rows(
        read_table(spark, f"{tmp_path}/errors")
    )
    assert (row_count, brier_score) == (
        len(labels),
        pytest.approx(np.mean((probabilities - labels) ** 2)),
    )
    assert brier_score < 0.9 * labels.var() <= 0.9 * baseline_score
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    assert LinearTerms.from_rows(
        read_table(spark, f"{tmp_path}/model")
    ).weights.keys() > set(FEATURES)
    assert collect_sorted_rows(
        prediction.next_window_high_forecast(spark, sample_data)
    ) == collect_sorted_rows(predictions_df)


def test_forecast_does_not_use_future_windows(spark, awkward_data, tmp_path):
    events_df = EVENTS.read(spark, awkward_data)
    cutoff = lit(datetime(2024, 1, 1, 0, 3, tzinfo=UTC))
    altered_df = events_df.withColumn(
        "severity", when(col("arrived_at") >= cutoff, 9).otherwise(1) * col("severity")
    )
    forecasts = (
        prediction.run_forecast(input_df, MODEL, str(tmp_path))
        for input_df in (events_df, altered_df)
    )
    original_rows, altered_rows = (
        collect_sorted_rows(df.where(col("window_start") < cutoff).drop("went_high"))
        for df in forecasts
    )
    assert original_rows and original_rows == altered_rows


@pytest.mark.parametrize(
    ("severities", "chances"),
    [
        ([9], []),
        ([9, 9], [0]),
        ([1] * 6, [0]),
        ([9] * 6, [1]),
        ([1, 9] * 5 + [1], [1, 0]),
    ],
)
def test_forecast_handles_small_training_sets(spark, tmp_path, severities, chances):
    events_df = create_dataframe(
        spark,
        EVENTS,
        [event(i, 10 * i, "A", severity) for i, severity in enumerate(severities)],
    )
    predictions_df = prediction.run_forecast(events_df, MODEL, str(tmp_path))
    assert [row[-1] for row in collect_sorted_rows(predictions_df)] == pytest.approx(
        chances, abs=0.2 if len(severities) > 6 else 0
    )


def test_expected_severity_beats_mean_baseline_without_label_leakage(
    spark, sample_data, tmp_path
):
    result_df = prediction.expected_severity_model(spark, sample_data)
    source_sql = (
        "FROM congestion_reports WHERE street IS NOT NULL AND start_time IS NOT NULL"
    )
    train_filter = (
        "(start_time < TIMESTAMPTZ '2023-11-01 00:00:00+00' AND isfinite(severity))"
    )
    expected_sql = f"SELECT report_id, if(isfinite(severity), severity, NULL) {source_sql} AND {train_filter} IS NOT TRUE"
    assert_same_rows(
        result_df.drop("expected_severity"), query_duckdb(sample_data, expected_sql)
    )

    ((train_mean, train_min, train_max),) = collect_sorted_rows(
        query_duckdb(
            sample_data,
            f"SELECT avg(severity), min(severity), max(severity) {source_sql} AND {train_filter}",
        )
    )
    result_pdf = result_df.toPandas()
    assert result_pdf.expected_severity.between(train_min, train_max).all()
    rmse, baseline_rmse = (
        math.sqrt(((result_pdf.severity - predicted) ** 2).mean())
        for predicted in (result_pdf.expected_severity, train_mean)
    )
    assert rmse < 0.95 * baseline_rmse

    is_held_out = col("start_time") >= lit(prediction.SEVERITY_TRAINING_END)
    altered_df = REPORTS.read(spark, sample_data).withColumn(
        "severity", when(is_held_out, 0).otherwise(col("severity"))
    )
    rerun_df = prediction.run_severity_model(altered_df, str(tmp_path))
    assert_same_rows(rerun_df.drop("severity"), result_df.drop("severity"))


@pytest.mark.parametrize(
    "severities", [[], [2], [2, 2, 2], [1, 3], [0, 4, 4, 1, 2, 0.5]]
)
def test_expected_severity_for_unseen_inputs_stays_in_training_range(
    spark, tmp_path, severities
):
    rows = [
        report(i, "A", severity, time=SPRING + timedelta(hours=13 * i))
        for i, severity in enumerate(severities)
    ]
    rows += [
        report(100, "New", 4, None, math.nan, math.inf, WINTER),
        report(101, "A", math.nan, 1e300, 0, -1, SPRING),
        report(102, None, 1, time=WINTER),
        report(103, "A", 1),
    ]
    result = collect_sorted_rows(
        prediction.run_severity_model(
            create_dataframe(spark, REPORTS, rows), str(tmp_path)
        )
    )
    assert [row[:2] for row in result] == [(100, 4), (101, None)]
    for *_, predicted in result:
        assert (
            min(severities) <= predicted <= max(severities)
            if severities
            else predicted is None
        )


def best_of_ten_cost(profiles, k=4):
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = profiles[[rng.integers(len(profiles))]]
        while len(centroids) < k:
            sq_distances = (
                ((profiles[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    profiles[
                        rng.choice(len(profiles), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        for _ in range(100):
            assignments = (
                ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            centroids = np.array(
                [
                    profiles[assignments == cluster_id].mean(axis=0)
                    for cluster_id in np.unique(assignments)
                ]
            )
        costs.append(
            ((profiles[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()
        )
    return min(costs)


def test_rhythm_clustering_cost_is_close_to_best_of_ten_kmeans_runs(
    spark, data_dir, tmp_path
):
    hours_sql = "SELECT street, hour(timezone('UTC', start_time)) AS hour FROM congestion_reports"
    counts = (
        query_duckdb(data_dir, hours_sql)
        .to_pandas()
        .dropna()
        .value_counts()
        .unstack(fill_value=0)
    )
    counts = counts.reindex(columns=range(24), fill_value=0)[
        counts.sum(axis=1) >= 20
    ].sort_index()
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result_df = prediction.street_rhythm_clusters(spark, data_dir)
    result_pdf = result_df.toPandas().set_index("street").sort_index()
    assert list(result_pdf.index) == list(counts.index)
    assert list(result_pdf.reports) == list(counts.sum(axis=1))
    assert list(result_pdf.peak_hour) == list(counts.idxmax(axis=1))
    assert set(result_pdf.cluster_id) == {0, 1, 2, 3}
    residuals = profiles - profiles.groupby(result_pdf.cluster_id).transform("mean")
    assert list(result_pdf.distance) == pytest.approx(np.linalg.norm(residuals, axis=1))
    assert (result_pdf.distance**2).sum() <= 1.1 * best_of_ten_cost(profiles.to_numpy())

    repartitioned_df = REPORTS.read(spark, data_dir).repartition(5)
    assert_same_rows(
        prediction.run_rhythm_clustering(repartitioned_df, str(tmp_path)), result_df
    )
    stored_profiles = [
        profile
        for *_, profile in collect_sorted_rows(
            read_table(spark, f"{tmp_path}/mean_profiles")
        )
    ]
    assert np.array(stored_profiles) == pytest.approx(
        profiles.groupby(result_pdf.cluster_id).mean().to_numpy()
    )


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_identical_profiles_share_a_cluster_and_no_cluster_is_empty(
    spark, tmp_path, distinct
):
    streets = [
        (f"{hour}-{copy}", hour)
        for hour in range(distinct)
        for copy in range(30 if hour == 0 else 2)
    ]
    rows = [
        report(i, street, 1, time=SPRING + timedelta(hours=hour))
        for i, (street, hour) in enumerate(streets * 20)
    ]
    result_df = prediction.run_rhythm_clustering(
        create_dataframe(spark, REPORTS, rows), str(tmp_path)
    )
    clusters = collect_sorted_rows(
        result_df.select("peak_hour", "cluster_id").distinct()
    )
    assert len(clusters) == distinct
    assert {cluster_id for _, cluster_id in clusters} == set(range(min(distinct, 4)))
