"""Check that approximate results match the exact results within their error bounds."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from clearlane.definitions import read_sql_definition
from clearlane.operators import sketches
from clearlane.plans.feed_reports import approx_load_quantiles, approx_unique_roads
from clearlane.sources.scratch import materialize, create_small_df
from clearlane.streaming.monitoring import approx_busiest_streets, feed_health_stream
from tests.helpers import (
    assert_matches_sql_definition,
    query_duckdb,
    collect_sorted_rows,
)

VALID_EVENTS_SQL = (
    f"(WITH feed AS (FROM traffic_events) {read_sql_definition('usable_feed')})"
)


def assert_near_quantile(value, values, quantile, tolerance):
    values = np.array(values)
    assert value in values
    assert (values <= value).mean() >= quantile - tolerance and (
        values < value
    ).mean() <= quantile + tolerance


def assert_heavy_hitters_match(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    estimates = {street: estimate for street, estimate, _ in heavy_hitters}
    assert {row[2] for row in heavy_hitters} == {total}
    assert estimates.keys() >= {
        street for street, count in exact_counts.items() if count >= 0.005 * total
    }
    for street, estimate in estimates.items():
        assert (
            exact_counts[street] >= 0.004 * total
            and abs(estimate - exact_counts[street]) <= 0.001 * total
        )


def test_unique_roads(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        f"""SELECT grain, time_bucket(('1 ' || grain)::INTERVAL, timezone('UTC', arrived_at)) AT TIME ZONE 'UTC',
                   count(*), count(DISTINCT street)
            FROM {VALID_EVENTS_SQL}, (VALUES ('minute'), ('hour'), ('day')) grains(grain) GROUP BY ALL""",
    )
    for actual, expected in zip(
        collect_sorted_rows(approx_unique_roads(spark, data_dir)),
        collect_sorted_rows(exact),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= 0.03 * expected[3]


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    events = spark.range(300_000).selectExpr(
        "timestamp_seconds(id % 120) AS arrived_at",
        "string(id) AS street",
        "0D AS lat",
        "0D AS lon",
        "1D AS severity",
    )
    sketches_df = sketches.build_minute_sketches(events)
    assert sketches_df.agg(F.max(length("streets_sketch"))).first()[0] < 17_000
    assert all(
        abs(estimate / count - 1) < 0.05
        for *_, count, estimate in collect_sorted_rows(
            sketches.roll_up_sketches(sketches_df)
        )
    )


def test_feed_health(spark, data_dir):
    health_df = feed_health_stream(spark, data_dir)
    assert_matches_sql_definition(
        health_df.drop("p95_delay"), "exact_feed_health", data_dir
    )
    exact = query_duckdb(
        data_dir,
        """SELECT time_bucket(INTERVAL 1 MINUTE, arrived_at), topic_shard,
                  list((epoch_us(arrived_at) - epoch_us(sent_at)) / 1e6)
           FROM traffic_messages WHERE sent_at IS NOT NULL GROUP BY ALL""",
    )
    actual = collect_sorted_rows(
        health_df.filter("p95_delay IS NOT NULL").select(
            "minute_start", "topic_shard", "p95_delay"
        )
    )
    for (*_, p95_delay), (*_, delays) in zip(
        actual, collect_sorted_rows(exact), strict=True
    ):
        assert_near_quantile(p95_delay, delays, 0.95, 0.01)


def test_busiest_streets(spark, data_dir):
    exact_counts = dict(
        collect_sorted_rows(
            query_duckdb(
                data_dir,
                f"SELECT street, count(*) FROM {VALID_EVENTS_SQL} GROUP BY street",
            )
        )
    )
    assert_heavy_hitters_match(
        collect_sorted_rows(approx_busiest_streets(spark, data_dir)), exact_counts
    )


def test_counters_stay_bounded_and_accurate_when_most_streets_are_evicted(spark):
    streets = [f"rare {i}" for i in range(30_000)] * 2
    streets += [
        f"busy {frequency}"
        for frequency in range(200, 420, 10)
        for _ in range(frequency)
    ]
    random.Random(1).shuffle(streets)
    counters_df = create_small_df(spark, [], sketches.COUNTERS_SCHEMA)
    for start in range(0, len(streets), 9_000):
        batch_df = create_small_df(
            spark, zip(streets[start : start + 9_000]), "street string"
        )
        counters_df = materialize(sketches.update_counters(counters_df, batch_df))
        assert counters_df.count() <= sketches.MAX_COUNTERS + 1
    assert_heavy_hitters_match(
        collect_sorted_rows(sketches.find_heavy_hitters(counters_df)), Counter(streets)
    )
