"""Tests for the safeguards that keep near-duplicate groups intact when a task is retried."""

import random

import numpy as np
import pytest

from clearlane.llm import components
from clearlane.llm.minhash import minhash_groups
from clearlane.llm.simhash import near_duplicate_groups
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, generate_text


def test_star_contraction_depends_on_edge_batching():
    def build_forest(*batches):
        return {
            edge
            for batch in batches
            for edge in zip(*components.contract_to_stars(*np.array(batch).T))
        }

    assert build_forest([(2, 1), (3, 2)]) == {(2, 1), (3, 1)}
    assert build_forest([(2, 1)], [(3, 2)]) == {(2, 1), (3, 2)}


@pytest.mark.parametrize("find_groups", [near_duplicate_groups, minhash_groups])
def test_forest_is_materialized_before_shuffle(spark, monkeypatch, find_groups):
    original_store_step = components.store_step
    plans = []

    def record_plan_and_store(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store_step(df)

    monkeypatch.setattr(components, "store_step", record_plan_and_store)
    text = generate_text(random.Random(1), 4_000)
    groups = find_groups(documents(spark, [(1, text), (2, f"{text} more")]))
    assert collect_sorted_rows(groups.select("doc_id", "component_id")) == [
        (1, 1),
        (2, 1),
    ]
    post_contraction_plans = [
        plan.partition("MapInArrow")[0] for plan in plans if "MapInArrow" in plan
    ]
    assert post_contraction_plans and not any(
        "Exchange" in fragment for fragment in post_contraction_plans
    )
