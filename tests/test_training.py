"""Tests for sampling, features and model fitting against brute-force reference implementations."""

import hashlib
import logging
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException

from clearlane.definitions import read_sql_definition
from clearlane.operators import kmeans, sampling
from clearlane.operators.training import TooFewLoadsError, build_street_points, train
from clearlane.plans import steps, training
from clearlane.plans.scoring import train_then_reroute
from clearlane.sources.models import (
    load_model,
    load_models,
    load_production_model,
    models_from_rows,
    save_model,
)
from clearlane.sources.scratch import create_small_df
from clearlane.sources.store import read_table
from clearlane.sources.tables import REPORTS
from tests.helpers import (
    MODEL,
    assert_same_rows,
    query_duckdb,
    read_export_files,
    create_dataframe,
    report,
    collect_sorted_rows,
    write_files,
    write_table,
)

RNG = np.random.default_rng(5)
DISTRIBUTIONS = {
    "bell": RNG.normal(size=900),
    "long tail": RNG.lognormal(sigma=2, size=900),
    "few values": RNG.integers(0, 5, 900).astype(float),
    "one far outlier": np.append(RNG.uniform(size=500), 1e9),
    "two tight clumps": np.append(RNG.normal(0, 1e-6, 300), RNG.normal(1, 1e-7, 300)),
    "three points": np.array([1, 1 + 1e-9, 2]),
    "two values": np.array([1.0, 1, 2, 2]),
}
STANDARDIZED_POINTS = {
    name: (values - values.mean()) / values.std()
    for name, values in DISTRIBUTIONS.items()
}


def optimal_clustering_cost(points, k):
    """Return the optimal 1-D k-means cost by dynamic programming over all splits of the sorted points."""
    points = np.sort(points)
    min_costs = np.full((k + 1, len(points) + 1), np.inf)
    min_costs[0, 0] = 0
    for end in range(1, len(points) + 1):
        offsets = points[end - 1 :: -1] - points[end - 1]
        segment_costs = np.cumsum(offsets**2) - np.cumsum(offsets) ** 2 / np.arange(
            1, end + 1
        )
        min_costs[1:, end] = (min_costs[:-1, :end] + segment_costs[::-1]).min(axis=1)
    return min_costs[k, -1]


def assert_good_fit(points, centroids, cost=None):
    centroids = np.array(centroids)
    assignments = np.abs(points[:, None] - centroids).argmin(axis=1)
    true_cost = ((points - centroids[assignments]) ** 2).sum()
    assert (np.diff(centroids) > 0).all()
    assert true_cost <= 1.021 * optimal_clustering_cost(points, len(centroids)) + 1e-24
    assert [
        points[assignments == index].mean() for index in range(len(centroids))
    ] == pytest.approx(centroids, abs=0.02)
    assert cost is None or cost == pytest.approx(true_cost, rel=1e-6, abs=1e-24)


def reference_lloyd_kmeans(points, centroids, max_iterations=300):
    centroids, previous_assignments = np.array(centroids), None
    for _ in range(max_iterations):
        assignments = np.abs(points[:, None] - centroids).argmin(axis=1)
        clusters = [points[assignments == index] for index in range(len(centroids))]
        centroids = np.array(
            [
                cluster.mean() if len(cluster) else centroid
                for cluster, centroid in zip(clusters, centroids)
            ]
        )
        if np.array_equal(assignments, previous_assignments):
            break
        previous_assignments = assignments
    return np.array(
        [
            (centroid, len(cluster), ((cluster - centroid) ** 2).sum())
            for cluster, centroid in zip(clusters, centroids)
        ]
    )


def make_points_df(spark, points):
    return create_small_df(
        spark, zip(points.tolist()), "scaled_load double"
    ).repartition(3)


def make_reports_df(spark, **severities):
    rows = [
        (street, severity)
        for street, values in severities.items()
        for severity in values
    ]
    return create_dataframe(
        spark, REPORTS, [report(report_id, *row) for report_id, row in enumerate(rows)]
    )


def load_archive_points(data_dir):
    return query_duckdb(data_dir, read_sql_definition("street_features"))[
        "scaled_load"
    ].to_numpy()


@pytest.fixture
def reports(spark):
    return make_reports_df(
        spark, A=[1], B=[1, 1], C=[2, 2, 2], D=[2, 3], E=[4, 4], F=[4, 4, 4, None]
    )


def test_trained_model_matches_worked_example(reports):
    trained = train(reports)
    assert (trained.model.scaler.mean, trained.model.scaler.scale) == pytest.approx(
        (8.993628, 8.116173)
    )
    assert trained.model.centroids == pytest.approx(
        [-0.997730, -0.343496, 1.341226], abs=1e-6
    )
    assert [cluster.label for cluster in trained.model.clusters] == [
        "LOW",
        "MEDIUM",
        "HIGH",
    ]
    assert trained.fit.cost == pytest.approx(0.175314, abs=1e-6)


def test_zero_variance_loads_use_unit_scale(spark):
    assert (
        build_street_points(
            make_reports_df(spark, **{f"s{index}": [3, 0.1] for index in range(50)})
        ).scaler.scale
        == 1
    )


def test_too_few_distinct_loads_leave_stored_model_unchanged(spark, tmp_path):
    save_model(spark, MODEL, str(tmp_path))
    with pytest.raises(TooFewLoadsError):
        training.run_training(
            make_reports_df(spark, A=[1], B=[1], C=[2], D=[2]), str(tmp_path)
        )
    assert load_model(spark, str(tmp_path)) == MODEL


def test_saving_overwrites_only_model_with_same_name(spark, reports, tmp_path):
    other_model = replace(MODEL, name="other")
    for model in (MODEL, other_model):
        save_model(spark, model, str(tmp_path))
    trained = training.run_training(reports, str(tmp_path))
    assert load_models(spark, str(tmp_path)) == {
        "current": trained.model,
        "other": other_model,
    }


def test_retraining_adds_model_and_rejects_overwrite(spark, reports, tmp_path):
    save_model(spark, MODEL, str(tmp_path))
    training.run_retraining(reports, str(tmp_path), "next")
    with pytest.raises(ValueError, match="already stored"):
        training.run_retraining(reports, str(tmp_path), "current")
    models = load_models(spark, str(tmp_path))
    assert (
        models["current"]
        == MODEL
        == models["next"].moved_to(MODEL.centroids, "current")
    )
    assert models["next"].centroids != MODEL.centroids


@pytest.mark.parametrize("shape", STANDARDIZED_POINTS)
def test_fits_are_near_optimal_across_load_distributions(spark, shape):
    points = STANDARDIZED_POINTS[shape]
    fits = kmeans.fit_centroids(make_points_df(spark, points), range(1, 7))
    assert list(fits) == [k for k in range(1, 7) if k <= len(set(points))]
    for fit in fits.values():
        assert_good_fit(points, fit.centroids, fit.cost)


def test_grouped_fits_are_near_optimal_per_group(spark):
    rows = [
        (shape, point)
        for shape, points in STANDARDIZED_POINTS.items()
        for point in points.tolist()
    ]
    points_df = create_small_df(spark, rows, "shape string, scaled_load double")
    fits = dict(collect_sorted_rows(kmeans.fit_centroids_by(points_df, "shape", 3)))
    assert fits.keys() == STANDARDIZED_POINTS.keys() - {"two values"}
    for shape, centroids in fits.items():
        assert_good_fit(STANDARDIZED_POINTS[shape], centroids)


@pytest.mark.parametrize("max_iterations", [2, 300])
def test_refine_fit_matches_lloyd_when_cluster_boundaries_split_bins(
    spark, max_iterations
):
    points = STANDARDIZED_POINTS["bell"] / 1_000
    initial_centroids = [0.002, -50.0, 0.001, -0.0001]
    fit = kmeans.refine_fit(
        make_points_df(spark, points), initial_centroids, max_iterations
    )
    actual = np.column_stack(
        [fit.centroids, fit.assignment.sizes, fit.assignment.costs]
    )
    assert actual == pytest.approx(
        reference_lloyd_kmeans(points, initial_centroids, max_iterations)
    )


def test_refine_centroids(spark, data_dir):
    points = query_duckdb(data_dir, read_sql_definition("scaler_transform"))[
        "scaled_load"
    ].to_numpy()
    model = load_production_model(spark, data_dir)
    rows = collect_sorted_rows(training.refine_centroids(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (c.cluster_id, c.label, c.centroid) for c in model.clusters
    ]
    assert np.array([row[3:] for row in rows]) == pytest.approx(
        reference_lloyd_kmeans(points, model.centroids)
    )


def test_train_on_full_history(spark, data_dir):
    result = training.train_on_full_history(spark, data_dir).toArrow()
    columns = ["street", "traffic_load", "scaled_load"]
    assert_same_rows(
        result.select(columns),
        query_duckdb(data_dir, read_sql_definition("street_features")).select(columns),
    )
    centroids, labels = zip(
        *sorted(set(collect_sorted_rows(result.select(["centroid", "label"]))))
    )
    assert labels == ("LOW", "MEDIUM", "HIGH")
    points = result["scaled_load"].to_numpy()
    assert_good_fit(
        points, centroids, ((points - result["centroid"].to_numpy()) ** 2).sum()
    )


def test_fit_save_and_label_steps_are_consistent(spark, awkward_data):
    centroids, sizes, costs = zip(
        *sorted(collect_sorted_rows(steps.kmeans_fit(spark, awkward_data)))
    )
    assert_good_fit(load_archive_points(awkward_data), centroids, sum(costs))
    assert sum(sizes) == len(load_archive_points(awkward_data))
    assert models_from_rows(steps.model_save(spark, awkward_data))[
        "current"
    ].centroids == pytest.approx(centroids)
    low, medium, high = collect_sorted_rows(steps.label_clusters(spark, awkward_data))
    assert (low[1], medium[1], high[1]) == ("LOW", "MEDIUM", "HIGH")
    assert low[3] < medium[2] <= medium[3] < high[2]


def test_cluster_count_selection(spark, data_dir):
    points = load_archive_points(data_dir)
    rows = collect_sorted_rows(training.cluster_count_selection(spark, data_dir))
    assert [row[0] for row in rows] == [2, 3, 4, 5, 6]
    for k, street_count, centroids, cost, explained_variance, min_cluster_size in rows:
        assert_good_fit(points, centroids, cost)
        assert (k, street_count, explained_variance) == (
            len(centroids),
            len(points),
            pytest.approx(1 - cost / street_count),
        )
        assert (
            min_cluster_size
            == np.bincount(np.abs(points[:, None] - centroids).argmin(axis=1)).min()
        )


def test_city_models(spark, data_dir):
    loads_by_city = defaultdict(list)
    models = defaultdict(dict)
    city_loads_sql = f"SELECT city, {read_sql_definition('long_run_load')} FROM ({read_sql_definition('training_reports')})"
    for city, load in collect_sorted_rows(
        query_duckdb(
            data_dir, f"{city_loads_sql} WHERE city IS NOT NULL GROUP BY city, street"
        )
    ):
        loads_by_city[city].append(load)
    for row in training.city_models(spark, data_dir).collect():
        models[row.city][row.label] = row
    assert models.keys() == {
        city for city, loads in loads_by_city.items() if len(set(loads)) >= 3
    }
    for city, model in models.items():
        loads, low = np.array(loads_by_city[city]), model["LOW"]
        assert (low.streets, low.scaler_mean, low.scaler_scale) == pytest.approx(
            (len(loads), loads.mean(), loads.std())
        )
        centroids = [model[label].centroid for label in ("LOW", "MEDIUM", "HIGH")]
        assert_good_fit((loads - loads.mean()) / loads.std(), centroids, low.cost)


@pytest.mark.parametrize("cap", [40, 50_000])
def test_sampled_training_fits_expected_sample(spark, data_dir, tmp_path, caplog, cap):
    input_dir = write_files(tmp_path / "in", read_export_files(data_dir))
    with caplog.at_level(logging.INFO, "clearlane"):
        rows = training.run_sampled_training(
            spark, input_dir, f"{tmp_path}/models", cap=cap
        ).collect()
    sample_sql = f"FROM ({read_sql_definition('union_samples')}) WHERE origin = 'csv'"
    capped_sql = f"{sample_sql} ORDER BY md5(concat('42:', report_ref)), street, severity LIMIT {cap}"
    streets = query_duckdb(
        data_dir,
        f"WITH kept AS ({capped_sql}) FROM ({read_sql_definition('standardized_loads')})",
    ).to_pandas()
    assert [row.label for row in rows] == ["LOW", "MEDIUM", "HIGH"]
    assert rows[0][-2:] == (streets.vehicle_count.sum(), len(streets))
    assert rows[0][3:5] == pytest.approx(
        (streets.scaler_mean[0], streets.scaler_scale[0])
    )
    assert_good_fit(
        streets.scaled_load.to_numpy(), [row.centroid for row in rows], rows[0].cost
    )
    assert f"trained on {rows[0].sample_rows} reports" in caplog.text


@pytest.mark.parametrize("cap", [0, 1, 700, 5_000, 9_000])
def test_limit_by_hash_keeps_rows_with_smallest_hashes(spark, cap):
    sample_df = sampling.limit_by_hash(
        sampling.with_sample_hash(spark.range(0, 5_000, 1, 7), "id", seed=7), cap
    )
    expected_ids = sorted(
        range(5_000), key=lambda row_id: hashlib.md5(f"7:{row_id}".encode()).hexdigest()
    )[:cap]
    assert [row_id for row_id, _ in collect_sorted_rows(sample_df)] == sorted(
        expected_ids
    )


@pytest.mark.parametrize(("fraction", "size"), [(0, 0), (0.1, 984), (1, 10_000)])
def test_sample_by_hash_returns_expected_row_count(spark, fraction, size):
    assert sampling.sample_by_hash(spark.range(10_000), "id", fraction).count() == size


def test_feature_merge_is_idempotent_and_atomic(spark, reports, tmp_path):
    table_path = str(tmp_path)
    first_df = make_reports_df(spark, A=[3], G=[2, 2])
    second_df = make_reports_df(spark, A=[4])
    training.run_feature_build(reports, table_path)
    for batch_df in (first_df, second_df, first_df.repartition(3)):
        training.run_feature_merge(batch_df, table_path)
    with pytest.raises(PySparkException):
        training.run_feature_merge(
            second_df.where("raise_error(street) IS NULL"), table_path
        )
    for _ in range(2):
        training.run_feature_merge(second_df, table_path, "sent-again.2")

    expected_df = build_street_points(
        reports.union(first_df).union(second_df).union(second_df)
    ).features
    assert_same_rows(
        read_table(spark, table_path).select(expected_df.columns), expected_df
    )
