"""Evaluation of rerouting recommendations, plus improved round-robin and proximity-based strategies.

Each transformation takes `levels`: one row per pane and street, as returned by `scoring.compute_street_levels`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from clearlane.functions.geo import great_circle_km
from clearlane.model import HIGH, Model
from clearlane.operators.joins import join_group_aggregates, shared
from clearlane.operators.ranking import with_row_index
from clearlane.operators.scoring import (
    TOTAL_AGGREGATES,
    alternatives,
    group_into_shortlists,
    select_least_loaded,
    merge_agg_exprs,
    alternative_sql,
    build_shortlists,
    with_load,
)
from clearlane.operators.spatial import explode_to_neighbours
from clearlane.operators.timeline import with_next_level
from clearlane.rules import PER_CELL_RULES, DEFAULT_RULES, ScoringRules
from clearlane.sources.scratch import materialize

_IS_HIGH = f"level = '{HIGH}'"


def first_position_aggregates() -> list[Column]:
    """Return aggregate expressions for the coordinates of a street's first event in a pane."""
    return [
        expr(f"min_by({coordinate}, event_id) AS {coordinate}")
        for coordinate in ("lat", "lon")
    ]


def _build_recommendations(
    levels: DataFrame, shortlists: DataFrame, rules: ScoringRules
) -> DataFrame:
    """Return one row per HIGH street and alternative, with its rank in `choice` and its shortlist entry in `offer`."""
    return (
        join_group_aggregates(levels.filter(_IS_HIGH), shortlists, rules.pane)
        .selectExpr("*", f"explode(sequence(1, {rules.alternatives})) AS choice")
        .selectExpr("*", f"{alternative_sql('choice')} AS offer")
        .filter("offer IS NOT NULL")
    )


def audit_recommendations(
    levels: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distance, current level and next-window level of each recommended alternative.

    `levels` must also include the columns from `first_position_aggregates`.
    """
    levels = shared(levels, *TOTAL_AGGREGATES, "lat", "lon")
    least_loaded = with_next_level(select_least_loaded(levels, rules), levels, rules)
    shortlists = group_into_shortlists(
        least_loaded, rules, carry=["level", "next_level", "lat", "lon"]
    )
    return _build_recommendations(levels, shortlists, rules).select(
        *rules.pane,
        "street",
        "choice",
        col("offer.street").alias("alternative"),
        col("offer.level").alias("alternative_level"),
        col("offer.next_level").alias("alternative_next_level"),
        great_circle_km("lat", "lon", "offer.lat", "offer.lon").alias("distance_km"),
    )


def count_recommendations_by_street(
    levels: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return recommendation counts, distinct source streets and the per-pane peak for each recommended street."""
    levels = shared(levels, *TOTAL_AGGREGATES)
    recommendations = _build_recommendations(
        levels, build_shortlists(levels, rules, carry=["level"]), rules
    )
    recommendations = materialize(
        recommendations.selectExpr(
            *rules.pane, "street AS source", "choice", "offer.street", "offer.level"
        )
    )
    pane_counts = recommendations.groupBy("street", *rules.pane).agg(
        count("*").alias("made"),
        expr("count_if(choice = 1) AS first"),
        expr(f"count_if({_IS_HIGH}) AS high"),
    )
    totals = pane_counts.groupBy("street").agg(
        F.sum("made").alias("offers"),
        F.sum("first").alias("first_choice_offers"),
        count("*").alias("panes"),
        F.max("made").alias("peak_offers"),
        F.sum("high").alias("offers_while_high"),
    )
    source_counts = recommendations.groupBy("street").agg(
        count_distinct("source").alias("source_streets")
    )
    return totals.join(source_counts, "street").select(
        "street",
        "offers",
        "first_choice_offers",
        "source_streets",
        "panes",
        "peak_offers",
        "offers_while_high",
    )


def assign_alternatives_round_robin(
    levels: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each pane's non-HIGH streets to its HIGH streets round-robin, pairing least loaded with most loaded."""
    streets = levels.selectExpr(
        *rules.pane,
        "street",
        "load",
        "first_event_id",
        f"{_IS_HIGH} AS high",
        f"if({_IS_HIGH}, -load, load) AS merit",
    )
    ranked = with_row_index(
        streets, ["merit", "first_event_id", "street"], "turn", [*rules.pane, "high"]
    )
    candidates = ranked.filter("NOT high").selectExpr(
        *rules.pane, "turn", "street AS alternative", "load AS alternative_load"
    )
    candidate_counts = candidates.groupBy(*rules.pane).agg(count("*").alias("stock"))
    congested = join_group_aggregates(
        ranked.filter("high"), candidate_counts, rules.pane
    ).withColumn("turn", expr("coalesce(turn % stock, turn)"))
    assignments = congested.join(candidates, [*rules.pane, "turn"], "left")
    return assignments.select(
        *rules.pane, "street", "load", "alternative", "alternative_load"
    )


def find_nearby_alternatives(
    levels: DataFrame, model: Model, rules: ScoringRules = PER_CELL_RULES
) -> DataFrame:
    """For each HIGH street, recommend the least loaded non-HIGH streets in its cell's 3x3 neighbourhood.

    Candidates are ranked once per congested cell, not once per congested street.
    """
    if rules.buckets:
        raise ValueError("nearby alternatives need levels per cell, not per bucket")
    levels = shared(levels, *TOTAL_AGGREGATES)
    congested = levels.filter(_IS_HIGH).select(*rules.pane, "street", "load", "level")

    centres = congested.selectExpr(
        *rules.pane, "cell_x AS centre_x", "cell_y AS centre_y"
    ).distinct()
    nearby_totals = (
        join_group_aggregates(
            levels, explode_to_neighbours(centres), rules.pane, "inner"
        )
        .groupBy("window_start", "centre_x", "centre_y", "street")
        .agg(
            *merge_agg_exprs(),
            expr(
                f"any({_IS_HIGH} AND cell_x = centre_x AND cell_y = centre_y) AS high_here"
            ),
        )
        .withColumnsRenamed({"centre_x": "cell_x", "centre_y": "cell_y"})
    )
    candidates = shared(
        with_load(nearby_totals, rules), *TOTAL_AGGREGATES, "high_here"
    ).filter(model.level("load") != HIGH)
    candidate_counts = candidates.groupBy(*rules.pane).agg(
        count("*").alias("clear_streets")
    )
    # With negative severities in adjacent cells, a street can be HIGH in its own cell but not across the neighbourhood.
    self_matches = candidates.filter("high_here").select(
        *rules.pane, "street", lit(1).alias("itself")
    )

    with_shortlists = join_group_aggregates(
        congested,
        candidate_counts.join(build_shortlists(candidates, rules), rules.pane, "full"),
        rules.pane,
    )
    return (
        join_group_aggregates(with_shortlists, self_matches, [*rules.pane, "street"])
        .withColumns(
            {
                "candidates": expr("coalesce(clear_streets, 0) - coalesce(itself, 0)"),
                **alternatives(rules),
            }
        )
        .select(*rules.pane, "street", "load", "candidates", *rules.alternative_columns)
    )
