"""Scalability checks on query plans: single scans, pruning, no Python on the hot path, and skew handling."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number

from clearlane.catalog import all_queries
from clearlane.operators import sensitivity
from clearlane.operators.ranking import with_row_index
from clearlane.operators.scoring import build_decisions, score_events
from clearlane.session import configured
from clearlane.sources.tables import EVENTS
from clearlane.streaming.runner import Arrivals, Run, await_termination
from clearlane.streaming.scoring import finalized_street_totals
from tests.feeds import FileFeed
from tests.helpers import MODEL, assert_same_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
}
LAZY_QUERIES = [
    "approx_load_quantiles",
    "bucket_balance",
    "cell_heatmap",
    "classify_streets",
    "conflicting_decisions",
    "congestion_episodes",
    "hourly_worst_streets",
    "local_reroute_decisions",
    "model_cluster_profile",
    "model_comparison",
    "monthly_load_drift",
    "normalize_events",
    "offset_gap_audit",
    "redelivery_impact",
    "reroute_advice_audit",
    "reroute_with_training_load",
    "street_name_variants",
    "street_weekly_profile",
    "visibility_severity",
    "window_length_sweep",
    "nearby_clear_alternatives",
]


def final_plan(df, capsys):
    df.toArrow()
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_input_is_scanned_once_and_stays_in_jvm(spark, awkward_data, capsys, name):
    with configured(spark, NO_BROADCAST_CONF):
        plan = final_plan(all_queries()[name](spark, awkward_data), capsys)
    assert plan.count("FileScan") == 1
    assert plan.count("from_json") <= 1
    assert not re.search("Python|Pandas|Cartesian|Broadcast|SinglePartition", plan)


def test_scoring_pushes_down_filters_and_applies_top_k_before_shuffle(
    spark, awkward_data, capsys
):
    plan = final_plan(score_events(EVENTS.read(spark, awkward_data), MODEL), capsys)
    assert re.search(r"PushedFilters: \[IsNotNull\(street\), IsNotNull\(lat\)", plan)
    assert "sent_at" not in plan
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)
    assert "partial_sum(severity" in plan and plan.count("FileScan") == 1


@pytest.fixture
def lopsided_events(spark):
    """Return skewed events, each with a distinct street, where one pane holds a third of the rows."""
    return spark.range(0, 150_000, 1, 8).selectExpr(
        "id AS event_id",
        "timestamp_seconds(if(id % 3 = 0, 0, id % 20000)) AS arrived_at",
        "md5(string(id)) AS street",
        "0D AS lat",
        "0D AS lon",
        "double(id % 11) AS severity",
    )


def test_skewed_pane_is_split_across_tasks(spark, lopsided_events, capsys):
    with configured(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        assert "Join(skew=true)" in final_plan(
            score_events(lopsided_events, MODEL), capsys
        )


def test_skewed_streaming_pane_is_split_across_tasks(
    spark, lopsided_events, tmp_path, capsys
):
    feed = FileFeed(spark, tmp_path)
    run = Run(f"{tmp_path}/job", settings=NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    plans = []
    feed.deliver(lopsided_events.toArrow())
    run.end_feed(spark)
    totals_df = finalized_street_totals(feed.stream(), run)

    def capture_plan(finalized_df, _):
        plans.append(final_plan(build_decisions(finalized_df, MODEL), capsys))

    await_termination(
        run.start_on_closed(
            totals_df, Arrivals.in_windows(feed.stream(), 10), capture_plan
        )
    )
    assert ["Join(skew=true)" in plan for plan in plans] == [True]


def test_sweep_parallelism_scales_with_input_without_changing_counts(
    lopsided_events, monkeypatch, capsys
):
    expected = sensitivity.count_levels_by_window_length(
        lopsided_events, MODEL
    ).toArrow()
    num_tasks = 3 * lopsided_events.sparkSession.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sensitivity,
        "_TOTALS_PER_TASK",
        5 * lopsided_events.count() // num_tasks,
        raising=False,
    )
    sweep_df = sensitivity.count_levels_by_window_length(lopsided_events, MODEL)
    assert (
        int(
            re.search(r"partitioning\(span.*?, (\d+)\)", final_plan(sweep_df, capsys))[
                1
            ]
        )
        >= num_tasks
    )
    assert_same_rows(sweep_df, expected)


@pytest.mark.parametrize("keys", [[], ["pane"]])
def test_row_index_is_correct_when_group_spans_many_partitions(spark, keys):
    df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, 50, id % 100) AS pane", "id % 2 AS load", "xxhash64(id) AS tie"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_conf):
        indexed_df = with_row_index(df, ["load", "tie"], "position", keys)
    expected_index = (
        row_number().over(Window.partitionBy(*keys).orderBy("load", "tie")) - 1
    )
    assert_same_rows(indexed_df, df.withColumn("position", expected_index))
