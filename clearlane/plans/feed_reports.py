"""Reports on the scored feed: recommendation quality, congestion over time, and parameter sensitivity."""

from pyspark.sql import DataFrame, SparkSession

from clearlane.operators import advice, scoring, sensitivity, sketches, timeline
from clearlane.rules import PER_CELL_RULES, DEFAULT_RULES, ScoringRules
from clearlane.sources.models import load_production_model
from clearlane.sources.scratch import create_scratch_folder
from clearlane.sources.store import replace_table
from clearlane.sources.tables import EVENTS


def run_road_sketching(events: DataFrame, table: str) -> DataFrame:
    """Write per-minute street sketches and roll them up into approximate distinct counts."""
    return sketches.roll_up_sketches(
        replace_table(sketches.build_minute_sketches(events), table)
    )


def _read_street_levels(
    spark: SparkSession, data_dir: str, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    return scoring.compute_street_levels(
        EVENTS.read(spark, data_dir), load_production_model(spark, data_dir), rules
    )


def reroute_advice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each recommended alternative's distance and whether it was congested in the same or next window."""
    totals = scoring.aggregate_by_street(
        scoring.assign_panes(EVENTS.read(spark, data_dir)),
        DEFAULT_RULES,
        *advice.first_position_aggregates()
    )
    return advice.audit_recommendations(
        scoring.with_level(totals, load_production_model(spark, data_dir))
    )


def alternative_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recommendations per target street, since a pane's congested streets all share the same few alternatives."""
    return advice.count_recommendations_by_street(_read_street_levels(spark, data_dir))


def spread_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign alternatives round-robin within each pane, pairing the most congested street with the least congested."""
    return advice.assign_alternatives_round_robin(_read_street_levels(spark, data_dir))


def nearby_clear_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearby uncongested alternatives, searching across cell boundaries."""
    model = load_production_model(spark, data_dir)
    return advice.find_nearby_alternatives(
        scoring.compute_street_levels(
            EVENTS.read(spark, data_dir), model, PER_CELL_RULES
        ),
        model,
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize per-window HIGH decisions into episodes with a start, end and peak."""
    return timeline.find_episodes(_read_street_levels(spark, data_dir))


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure level stability by counting transitions between a street's consecutive windows."""
    return timeline.transitions(_read_street_levels(spark, data_dir))


def hourly_worst_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most congested streets per hour."""
    return timeline.top_congested_per_hour(_read_street_levels(spark, data_dir))


def congestion_spillover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearby street pairs where one becomes congested after the other, making it a poor alternative."""
    return timeline.spillover(_read_street_levels(spark, data_dir, PER_CELL_RULES))


def bucket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data skew in the feed for alternative grid sizes and bucket counts."""
    return sensitivity.compute_bucket_skew(EVENTS.read(spark, data_dir))


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare congestion alert counts across window lengths."""
    return sensitivity.count_levels_by_window_length(
        EVENTS.read(spark, data_dir), load_production_model(spark, data_dir)
    )


def conflicting_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets whose load is split across buckets, causing conflicting levels or undetected congestion."""
    model = load_production_model(spark, data_dir)
    return sensitivity.find_bucket_level_mismatches(
        scoring.compute_street_levels(EVENTS.read(spark, data_dir), model), model
    )


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decisions affected by double-counting redelivered events."""
    return sensitivity.compute_redelivery_impact(
        EVENTS.read(spark, data_dir), load_production_model(spark, data_dir)
    )


def approx_unique_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct roads per minute, hour and day by merging stored sketches, as distinct counts are not additive."""
    return run_road_sketching(
        EVENTS.read(spark, data_dir), create_scratch_folder(spark, "road-sketches")
    )


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate window load quantiles per hour and bucket, to check that the level thresholds still fit the traffic."""
    return sketches.compute_load_quantiles(
        scoring.compute_street_totals(EVENTS.read(spark, data_dir))
    )
