"""Sensitivity analysis: how bucketing, window length and duplicate events affect decisions."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from clearlane.functions.clock import floor_time
from clearlane.functions.geo import grid_index, is_within_grid
from clearlane.model import HIGH, LEVELS, Model
from clearlane.operators.cleaning import filter_scorable_events
from clearlane.operators.joins import join_group_aggregates, shared
from clearlane.operators.scoring import (
    alternatives,
    assign_panes,
    build_shortlists,
    compute_street_totals,
)
from clearlane.operators.spatial import with_bucket
from clearlane.rules import DEFAULT_RULES, ScoringRules

# Approximate maximum number of street totals per task in a window length sweep.
_TOTALS_PER_TASK = 1_000_000


def compute_bucket_skew(
    events: DataFrame,
    grids_millidegrees: Sequence[int] = (10, 20, 50),
    bucket_counts: Sequence[int] = (3, 12, 48),
) -> DataFrame:
    """Compute per-bucket counts and skew for each grid size and bucket count. A `skew` of 1 is an even share.

    All configurations are compared on the same events: those within the bounds of the finest grid.
    """
    cell_structs = [
        struct(
            lit(grid).alias("grid_millidegrees"),
            grid_index("lat", grid / 1000).alias("cell_x"),
            grid_index("lon", grid / 1000).alias("cell_y"),
        )
        for grid in grids_millidegrees
    ]
    street_cells = (
        filter_scorable_events(events)
        .filter(is_within_grid("lat", "lon", min(grids_millidegrees) / 1000))
        .groupBy("street", array(*cell_structs).alias("cells"))
        .count()
        .select("street", "count", inline("cells"))
        .withColumn("bucket_count", explode(lit(list(bucket_counts))))
    )
    config_cols = "grid_millidegrees", "bucket_count"
    bucket_stats = (
        with_bucket(street_cells, "bucket_count")
        .groupBy(*config_cols, "bucket")
        .agg(
            F.sum("count").alias("events"),
            count_distinct("cell_x", "cell_y").alias("cells"),
            count_distinct("street").alias("streets"),
        )
    )
    total_events = F.sum("events").over(Window.partitionBy(*config_cols))
    return bucket_stats.withColumn(
        "skew", col("events") * col("bucket_count") / total_events
    )


def count_levels_by_window_length(
    events: DataFrame,
    model: Model,
    lengths: Sequence[int] = (5, 10, 30, 60, 120),
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Count decisions by level for each window length.

    Events are aggregated once, into windows sized to the GCD of `lengths`. The totals are then repartitioned by
    time span (the LCM of `lengths`), area and street, so longer windows can be rolled up without another shuffle.

    Rows are exploded after that shuffle, so shuffle size is a poor estimate of memory use and the partition count
    is derived from the event count instead. Range partitioning by time keeps the number of panes per task low.
    """
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(events.count() * len(lengths) / _TOTALS_PER_TASK), parallelism
    )
    base_totals = compute_street_totals(
        events, replace(rules, window_seconds=math.gcd(*lengths))
    )
    levels = (
        base_totals.withColumn("span", floor_time("window_start", math.lcm(*lengths)))
        .repartitionByRange(num_partitions, "span", *rules.area, "street")
        .withColumn("window_seconds", explode(lit(list(lengths))))
        .withColumn("window_start", floor_time("window_start", "window_seconds"))
        .groupBy("span", "window_seconds", *rules.pane, "street")
        .agg(rules.load("sum(severity_sum)", "sum(event_count)").alias("load"))
        .withColumn("level", model.level("load"))
    )
    # Pre-aggregate, keeping only HIGH street names, to reduce the input to the two distinct counts.
    high_street = when(col("level") == HIGH, col("street")).alias("high_street")
    level_counts = levels.groupBy(
        "window_seconds", *rules.pane, "level", high_street
    ).count()
    return level_counts.groupBy("window_seconds", *rules.area).agg(
        count_distinct("window_start").alias("panes"),
        F.sum("count").alias("decisions"),
        *(
            expr(f"sum(if(level = '{level}', count, 0)) AS {level.lower()}_decisions")
            for level in LEVELS
        ),
        count_distinct("high_street").alias("high_streets"),
    )


def find_bucket_level_mismatches(levels: DataFrame, model: Model) -> DataFrame:
    """Find streets whose level in any bucket differs from the level of their total load in that window."""
    levels_sql = f"array{LEVELS}"
    merged_df = levels.groupBy("window_start", "street").agg(
        count("*").cast("int").alias("buckets"),
        F.sum("load").alias("total_load"),
        expr(
            f"element_at({levels_sql}, int(min(array_position({levels_sql}, level)))) AS lowest_level"
        ),
        expr(
            f"element_at({levels_sql}, int(max(array_position({levels_sql}, level)))) AS highest_level"
        ),
    )
    scored_df = merged_df.filter("buckets > 1").withColumn(
        "merged_level", model.level("total_load")
    )
    return scored_df.filter(
        "lowest_level != merged_level OR highest_level != merged_level"
    )


def compute_redelivery_impact(
    events: DataFrame, model: Model, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return decisions that include a redelivered event or whose alternatives would change after deduplication."""
    delivery_counts = (
        assign_panes(events, rules)
        .groupBy(*rules.pane, "street", "event_id", "severity")
        .count()
    )
    totals = delivery_counts.groupBy(*rules.pane, "street").agg(
        expr("sum(count - 1) AS extra_rows"),
        rules.load("sum(severity * count)", "sum(count)").alias("load"),
        rules.load("sum(severity)", "count(*)").alias("clean_load"),
        F.min("event_id").alias("first_event_id"),
    )
    totals = shared(totals, "extra_rows", "load", "clean_load", "first_event_id")
    deduped_shortlists = build_shortlists(
        totals.withColumn("load", col("clean_load")), rules
    )
    shortlists = build_shortlists(totals, rules).join(
        deduped_shortlists.withColumnRenamed("shortlist", "clean_shortlist"),
        rules.pane,
        "full",
    )

    levels = totals.withColumns(
        {"level": model.level("load"), "clean_level": model.level("clean_load")}
    )
    candidates = levels.filter(f"extra_rows > 0 OR level = '{HIGH}'")
    raw_alternatives = array(*alternatives(rules).values())
    deduped_alternatives = array(
        *alternatives(rules, "clean_shortlist", "clean_level").values()
    )
    return (
        join_group_aggregates(candidates, shortlists, rules.pane)
        .withColumn("advice_changed", raw_alternatives != deduped_alternatives)
        .filter("extra_rows > 0 OR advice_changed")
        .select(
            *rules.pane,
            "street",
            "extra_rows",
            "load",
            "clean_load",
            "level",
            "clean_level",
            "advice_changed",
        )
    )
