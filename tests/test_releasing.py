"""Tests for retraining on window loads, comparing against the production model, and releasing."""

import numpy as np
import pytest

from clearlane.cli import main
from clearlane.model import Cluster, Model, Scaler
from clearlane.operators.training import TooFewLoadsError
from clearlane.plans.releasing import retrain_and_release
from clearlane.sources.models import load_models, save_model
from clearlane.sources.store import read_table, replace_table
from clearlane.sources.tables import EVENTS, RELEASES
from clearlane.streaming.releases import read_releases
from tests.helpers import (
    MODEL,
    at,
    event,
    create_dataframe,
    collect_sorted_rows,
    write_table,
)


def optimal_clustering_cost(points):
    values, counts = np.unique(points, return_counts=True)
    cum_count, cum_sum, cum_sum_sq = (
        np.append(0, np.cumsum(counts * values**power)) for power in range(3)
    )

    def compute_sse(start, end):
        return (
            cum_sum_sq[end]
            - cum_sum_sq[start]
            - (cum_sum[end] - cum_sum[start]) ** 2 / (cum_count[end] - cum_count[start])
        )

    low_split, high_split = np.array(np.triu_indices(len(values) - 1, 1)) + 1
    return (
        compute_sse(0, low_split)
        + compute_sse(low_split, high_split)
        + compute_sse(high_split, len(values))
    ).min()


@pytest.fixture
def refit(spark, tmp_path):
    """Provide a function that retrains on one event per window and returns the stored and released model names."""
    models_path = f"{tmp_path}/models"
    releases_path = f"{tmp_path}/releases"
    replace_table(
        create_dataframe(spark, RELEASES, [(at(0), "current")]), releases_path
    )

    def run_retraining(model, severities):
        save_model(spark, model, models_path)
        write_table(
            tmp_path,
            EVENTS,
            [event(i, 10 * i, "A", severity) for i, severity in enumerate(severities)],
        )
        main(
            [
                "retrain-and-release",
                EVENTS.path(str(tmp_path)),
                models_path,
                releases_path,
                f"{tmp_path}/comparison",
            ],
            spark,
        )
        return list(load_models(spark, models_path)), [
            name for _, name in read_releases(spark, releases_path)
        ]

    return run_retraining


def test_better_retrained_model_is_released_once(refit):
    stored, released = refit(MODEL, [1, 20, 40] * 5)
    assert stored == released and len(stored) == 2
    assert refit(MODEL, [1, 20, 40] * 5) == (stored, released)


def test_worse_retrained_model_is_stored_but_not_released(spark, refit, tmp_path):
    stored, released = refit(
        Model(Scaler(), (Cluster(0, 100.0, "LOW"),)), [1, 2, 3, 4, 100]
    )
    assert len(stored) == 2 and released == ["current"]
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/comparison").filter("chosen").select("model")
    ) == [("current",)]


def test_too_few_distinct_loads_raises_without_storing_model(spark, refit, tmp_path):
    with pytest.raises(TooFewLoadsError):
        refit(MODEL, [1, 2, 1, 2, 9])
    assert list(load_models(spark, f"{tmp_path}/models")) == ["current"]
