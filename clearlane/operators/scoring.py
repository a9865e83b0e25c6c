"""Score events: aggregate severity by pane and street, classify the load and recommend alternative streets."""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_json,
    inline_outer,
    lit,
    nth_value,
    struct,
)

from clearlane.functions.clock import floor_time, plus_seconds
from clearlane.functions.numbers import choose_nearest
from clearlane.model import HIGH, Model
from clearlane.operators.joins import join_group_aggregates, shared
from clearlane.operators.ranking import top_n_per_group, with_row_index
from clearlane.operators.spatial import locate_events
from clearlane.rules import DEFAULT_RULES, ScoringRules

# Event aggregates computed per pane and street.
TOTAL_AGGREGATES = {
    "event_count": "count(*)",
    "severity_sum": "sum(severity)",
    "first_event_id": "min(event_id)",
}

# Sort by ascending load, breaking ties in favour of the street that was reported first.
LOAD_ORDER = ("load", "first_event_id", "street")

_CATALOG_SCHEMA = (
    "map<string, struct<mean double, scale double, "
    "clusters array<struct<cluster_id bigint, centroid double, level string>>>>"
)


def total_agg_exprs() -> list[Column]:
    return [expr(f"{agg_sql} AS {name}") for name, agg_sql in TOTAL_AGGREGATES.items()]


def merge_agg_exprs() -> list[Column]:
    """Return aggregate expressions that merge partial totals."""
    merge_funcs = {"event_count": "sum", "severity_sum": "sum", "first_event_id": "min"}
    return [expr(f"{func}({name}) AS {name}") for name, func in merge_funcs.items()]


def assign_panes(
    events: DataFrame, rules: ScoringRules = DEFAULT_RULES, time_col: str = "arrived_at"
) -> DataFrame:
    """Filter to scorable events on the grid and add the pane key columns (window start and area)."""
    return locate_events(events, rules).withColumn(
        "window_start", floor_time(time_col, rules.window_seconds)
    )


def with_load(totals: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    return totals.withColumn("load", rules.load("severity_sum", "event_count"))


def aggregate_by_street(
    pane_events: DataFrame, rules: ScoringRules = DEFAULT_RULES, *extra_aggs: Column
) -> DataFrame:
    """Return one row per pane and street, with event_count, severity_sum, first_event_id and load.

    Map-side partial aggregation keeps high-volume streets from skewing the shuffle.
    """
    return with_load(
        pane_events.groupBy(*rules.pane, "street").agg(*total_agg_exprs(), *extra_aggs),
        rules,
    )


def compute_street_totals(
    events: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate raw events by pane and street, windowed on arrival time."""
    return aggregate_by_street(assign_panes(events, rules), rules)


def with_level(loads: DataFrame, model: Model, load_col: str = "load") -> DataFrame:
    """Add scaled_load, the cluster_id of the nearest centroid and that cluster's level."""
    return loads.withColumns(
        {
            "scaled_load": model.scaler.transform(load_col),
            "cluster_id": model.nearest_id(load_col),
            "level": model.level(load_col),
        }
    )


def with_level_by_model(
    loads: DataFrame, models: Collection[Model], load_col: str = "load"
) -> DataFrame:
    """Like `with_level`, but score each row with the model named in model_name. Also adds the centroid."""
    catalog = {
        model.name: {
            "mean": model.scaler.mean,
            "scale": model.scaler.scale,
            "clusters": [
                {**asdict(cluster), "level": cluster.level}
                for cluster in model.clusters
            ],
        }
        for model in models
    }
    max_clusters = max((len(model.clusters) for model in models), default=1)
    cluster_exprs = [f"get(model.clusters, {index})" for index in range(max_clusters)]
    nearest_cluster = choose_nearest(
        "scaled_load",
        [f"{cluster}.centroid" for cluster in cluster_exprs],
        cluster_exprs,
    )
    return (
        loads.withColumn(
            "model",
            from_json(lit(json.dumps(catalog)), _CATALOG_SCHEMA)[col("model_name")],
        ).withColumn("scaled_load", expr(f"({load_col} - model.mean) / model.scale"))
        # The generator blocks predicate pushdown, so a filter on level does not repeat the whole lookup.
        .select(*loads.columns, "scaled_load", inline_outer(array(nearest_cluster)))
    )


def score_with_each_model(
    loads: DataFrame, models: Collection[Model], load_col: str = "load"
) -> DataFrame:
    """Score every row once per model in a single pass."""
    model_names = lit([model.name for model in models]).cast("array<string>")
    return with_level_by_model(
        loads.withColumn("model_name", explode(model_names)), models, load_col
    )


def compute_street_levels(
    events: DataFrame, model: Model, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the load and level per pane and street, without alternatives. Requires one shuffle."""
    return with_level(compute_street_totals(events, rules), model)


def select_least_loaded(
    totals: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return the least loaded streets in each pane, with their rank in `place`.

    Keeps `rules.alternatives + 1` streets because a street cannot be its own alternative.
    """
    return top_n_per_group(totals, rules.pane, LOAD_ORDER, rules.alternatives + 1)


def group_into_shortlists(
    ranked_df: DataFrame, rules: ScoringRules = DEFAULT_RULES, carry: Sequence[str] = ()
) -> DataFrame:
    """Group `select_least_loaded` rows into one ordered `shortlist` array per pane, including the `carry` columns."""
    entry_sql = f"struct({', '.join(['street', *carry])})"
    window_sql = (
        f"PARTITION BY {', '.join(rules.pane)} ORDER BY {', '.join(LOAD_ORDER)}"
    )
    lead_exprs = (
        f"lead({entry_sql}, {offset}) OVER ({window_sql})"
        for offset in range(1, rules.alternatives + 1)
    )
    shortlists = ranked_df.selectExpr(
        *rules.pane,
        "place",
        f"array({entry_sql}, {', '.join(lead_exprs)}) AS shortlist",
    )
    return shortlists.filter("place = 1").drop("place")


def build_shortlists(
    totals: DataFrame, rules: ScoringRules = DEFAULT_RULES, carry: Sequence[str] = ()
) -> DataFrame:
    return group_into_shortlists(select_least_loaded(totals, rules), rules, carry)


def alternative_sql(rank: int | str, shortlist_col: str = "shortlist") -> str:
    """Build SQL for the shortlist entry at 1-based `rank`, skipping the row's own street; null if there is none."""
    skip_self_sql = (
        f"array_position({shortlist_col}.street, street) BETWEEN 1 AND {rank}"
    )
    return f"get({shortlist_col}, if({skip_self_sql}, {rank}, {rank} - 1))"


def alternatives(
    rules: ScoringRules, shortlist_col: str = "shortlist", level_col: str = "level"
) -> dict[str, Column]:
    """Return the alternative street expressions by column name. Only HIGH streets get alternatives."""
    return {
        name: expr(
            f"CASE WHEN {level_col} = '{HIGH}' THEN {alternative_sql(rank, shortlist_col)}.street END"
        )
        for rank, name in enumerate(rules.alternative_columns, start=1)
    }


def with_alternatives(
    levels: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add alternatives for each HIGH street: the least loaded other streets in its pane, regardless of their level.

    Only the HIGH rows and the shortlists are shuffled. Most rows are not HIGH and skip the shuffle.
    """
    levels = shared(levels, *TOTAL_AGGREGATES)
    is_high = col("level") == HIGH
    high_df = join_group_aggregates(
        levels.filter(is_high), build_shortlists(levels, rules), rules.pane
    ).withColumns(alternatives(rules))
    return high_df.drop("shortlist").unionByName(
        levels.filter(~is_high), allowMissingColumns=True
    )


def with_alternatives_in_small_panes(
    levels: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Like `with_alternatives`, but with one shuffle. Pane size must be bounded, as each pane goes to a single task."""
    pane_window = Window.partitionBy(*rules.pane).orderBy(*LOAD_ORDER)
    full_window = pane_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entries = (
        nth_value(struct("street"), index + 1).over(full_window)
        for index in range(rules.alternatives + 1)
    )
    return (
        levels.withColumn("shortlist", array(*entries))
        .withColumns(alternatives(rules))
        .drop("shortlist")
    )


def build_decisions(
    totals: DataFrame,
    model: Model,
    rules: ScoringRules = DEFAULT_RULES,
    small_panes: bool = False,
) -> DataFrame:
    """Add window_end, level and alternatives to street totals. The input must contain complete panes."""
    add_alternatives = (
        with_alternatives_in_small_panes if small_panes else with_alternatives
    )
    decisions = add_alternatives(with_level(totals, model), rules)
    return decisions.withColumn(
        "window_end", plus_seconds("window_start", rules.window_seconds)
    )


def decision_schema(rules: ScoringRules = DEFAULT_RULES) -> str:
    score_ddl = "load double, scaled_load double, cluster_id bigint, level string"
    alternative_ddl = ", ".join(f"{name} string" for name in rules.alternative_columns)
    return f"window_start timestamp, window_end timestamp, {rules.area_schema}, street string, {score_ddl}, {alternative_ddl}"


def decision_columns(rules: ScoringRules = DEFAULT_RULES) -> list[str]:
    return [column.split()[0] for column in decision_schema(rules).split(",")]


def score_events(
    events: DataFrame, model: Model, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return one decision per pane and street. Scoring is stateless across windows."""
    return build_decisions(compute_street_totals(events, rules), model, rules).select(
        decision_columns(rules)
    )


def with_load_rank(totals: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add load_rank, each street's 1-based rank within its pane by ascending load."""
    ranked_df = with_row_index(totals, LOAD_ORDER, "load_rank", rules.pane)
    return ranked_df.withColumn("load_rank", (col("load_rank") + 1).cast("int"))


def throughput(rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Return an expression for a pane's throughput in events per second."""
    return col("events") / rules.window_seconds


def pane_metrics(totals: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Compute the event count, distinct street count and throughput of each non-empty pane."""
    panes = totals.groupBy(*rules.pane).agg(
        F.sum("event_count").alias("events"), count("*").alias("unique_roads")
    )
    return panes.select(
        "window_start",
        plus_seconds("window_start", rules.window_seconds).alias("window_end"),
        *rules.area,
        "events",
        "unique_roads",
        throughput(rules).alias("throughput"),
    )
