"""Mergeable, bounded-size sketches for distinct street counts, load quantiles and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from clearlane.functions.clock import DAY, HOUR, MINUTE, floor_time
from clearlane.operators.cleaning import filter_scorable_events
from clearlane.rules import DEFAULT_RULES, ScoringRules

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# 2**14 HyperLogLog registers: at most 16 KiB, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Number of heavy hitter counters. Counts are underestimated by at most total / (MAX_COUNTERS + 1).
MAX_COUNTERS = 2_000
COUNTERS_SCHEMA = "street string, est_events bigint"


def build_minute_sketches(events: DataFrame) -> DataFrame:
    """Count scorable events per UTC minute and build a HyperLogLog sketch of their streets."""
    # Hash street names first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("street"), _SKETCH_BITS)
    by_minute = filter_scorable_events(events).groupBy(
        floor_time("arrived_at", MINUTE).alias("minute_start")
    )
    return by_minute.agg(count("*").alias("events"), sketch.alias("streets_sketch"))


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up minute sketches into event counts and approximate distinct street counts per minute, hour and day."""
    grains = explode(
        map_from_arrays(lit(list(GRAINS)), lit(list(GRAINS.values())))
    ).alias("grain", "seconds")
    return (
        sketches.select("*", grains)
        .groupBy("grain", floor_time("minute_start", "seconds").alias("period_start"))
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("streets_sketch")).alias("unique_roads"),
        )
    )


def compute_load_quantiles(
    totals: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of window loads per UTC hour and area."""
    hourly_stats = totals.groupBy(
        floor_time("window_start", HOUR).alias("hour_start"), *rules.area
    ).agg(
        count("*").alias("loads"),
        percentile_approx("load", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
        F.max("load").alias("max_load"),
    )
    quantile_exprs = "quantiles[0] AS p50", "quantiles[1] AS p90", "quantiles[2] AS p99"
    return hourly_stats.selectExpr(
        "hour_start", *rules.area, "loads", *quantile_exprs, "max_load"
    )


def update_counters(
    counters: DataFrame, events: DataFrame, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Merge scorable events into a Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012).

    The summary has at most `max_counters` streets, plus one row with a null street that holds the exact total.
    Streets outside the top `max_counters` are evicted, and the largest evicted count is subtracted from the rest.
    """
    increments = events.selectExpr(
        "explode(array(street, NULL)) AS street", "1L AS est_events"
    )
    merged_df = (
        counters.unionByName(increments)
        .groupBy("street")
        .agg(F.sum("est_events").alias("est_events"))
    )
    top_counters = merged_df.orderBy(desc("est_events"), "street").limit(
        max_counters + 2
    )
    ranked_df = top_counters.agg(
        expr("sort_array(collect_list(struct(est_events, street)), false) AS ranked")
    )
    return (
        ranked_df.selectExpr(
            f"coalesce(get(ranked, {max_counters + 1}).est_events, 0) AS cut",
            "inline(ranked)",
        )
        .selectExpr(
            "street", "if(street IS NULL, est_events, est_events - cut) AS est_events"
        )
        .filter("est_events > 0")
    )


def find_heavy_hitters(
    counters: DataFrame, min_share: float = 0.005, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return the streets that may account for at least `min_share` of all events, with no false negatives."""
    if min_share <= 1 / (max_counters + 1):
        raise ValueError(
            f"{max_counters} counters cannot tell apart shares as small as {min_share}"
        )
    total_events = counters.filter("street IS NULL").select("est_events").scalar()
    street_counts = counters.filter("street IS NOT NULL").withColumn(
        "total_events", total_events
    )
    return street_counts.filter(
        col("est_events") >= col("total_events") * (min_share - 1 / (max_counters + 1))
    )
