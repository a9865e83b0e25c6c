"""Track congestion across time windows: level transitions, episodes, onsets and spillover.

The `levels` input has one row per pane and street, as returned by `scoring.compute_street_levels`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    unix_seconds,
    when,
)

from clearlane.functions.clock import DAY, HOUR, floor_time, plus_seconds
from clearlane.model import HIGH
from clearlane.operators.joins import join_group_aggregates, shared
from clearlane.operators.ranking import top_n_per_group
from clearlane.operators.spatial import explode_to_neighbours
from clearlane.rules import PER_CELL_RULES, DEFAULT_RULES, ScoringRules
from clearlane.sources.scratch import materialize

ABSENT = "ABSENT"

_ONSETS_PER_SALT = 100


def filter_high_rows(levels: DataFrame) -> DataFrame:
    return levels.filter(f"level = '{HIGH}'")


def shift_windows(
    levels: DataFrame, num_windows: int, rules: ScoringRules, *value_exprs: str
) -> DataFrame:
    """Select the join keys (pane and street) and `value_exprs`, with window_start shifted forward by `num_windows`."""
    shifted_start = plus_seconds(
        "window_start", num_windows * rules.window_seconds
    ).alias("window_start")
    return levels.select(shifted_start, *rules.area, "street", *map(expr, value_exprs))


def with_next_level(
    df: DataFrame, levels: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add next_level, the street's level in the same area one window later; null if it has none."""
    return join_group_aggregates(
        df,
        shift_windows(levels, -1, rules, "level AS next_level"),
        [*rules.pane, "street"],
    )


def transitions(levels: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Count level transitions from each window to the next, skipping the latest window as it has no successor."""
    levels = shared(levels, "load")
    level_pairs = with_next_level(levels, levels, rules).selectExpr(
        *rules.pane,
        "level AS from_level",
        f"coalesce(next_level, '{ABSENT}') AS to_level",
    )
    from_keys = [*rules.area, "from_level"]
    window_counts = materialize(
        level_pairs.groupBy("window_start", *from_keys, "to_level").count()
    )
    counts = (
        window_counts.filter(
            col("window_start") < window_counts.select(F.max("window_start")).scalar()
        )
        .groupBy(*from_keys, "to_level")
        .agg(F.sum("count").alias("transitions"))
    )
    return counts.withColumn(
        "share",
        col("transitions") / F.sum("transitions").over(Window.partitionBy(from_keys)),
    )


def to_single_window_episodes(
    levels: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Convert each HIGH row to a single-window episode."""
    return filter_high_rows(levels).select(
        *rules.area,
        "street",
        col("window_start").alias("episode_start"),
        plus_seconds("window_start", rules.window_seconds).alias("episode_end"),
        *map(
            expr,
            (
                "1L AS windows",
                "load AS total_load",
                "load AS peak_load",
                "window_start AS peak_at",
            ),
        ),
    )


def episode_agg_exprs() -> list[Column]:
    """Return aggregate expressions that merge several episodes into one."""
    return [
        F.min("episode_start").alias("episode_start"),
        F.max("episode_end").alias("episode_end"),
        F.sum("windows").alias("windows"),
        F.sum("total_load").alias("total_load"),
        F.max("peak_load").alias("peak_load"),
        expr("min(struct(-peak_load, peak_at)).peak_at AS peak_at"),
    ]


def with_session_id(
    episodes: DataFrame, keys: Sequence[str], max_pause_seconds: int = 0
) -> DataFrame:
    """Add `chain`, a session ID within each group. A gap longer than `max_pause_seconds` starts a new session."""
    window_spec = Window.partitionBy(*keys).orderBy("episode_start")
    gap_seconds = unix_seconds("episode_start") - unix_seconds(
        lag("episode_end").over(window_spec)
    )
    flagged_df = episodes.withColumn("chain", gap_seconds > max_pause_seconds)
    return flagged_df.withColumn("chain", count_if("chain").over(window_spec))


def merge_adjacent_episodes(
    episodes: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Merge each street's contiguous episodes.

    The first pass merges within each day, where a street has at most one row per window. The second merges
    only episodes that touch a day boundary, so no task sorts a street's full history.
    """

    def merge_within(df: DataFrame, partition_col: str) -> DataFrame:
        keys = [*rules.area, "street", partition_col]
        return (
            with_session_id(df, keys)
            .groupBy(*keys, "chain")
            .agg(*episode_agg_exprs())
            .drop("chain")
        )

    daily_episodes = merge_within(
        episodes.withColumn("day", floor_time("episode_start", DAY)), "day"
    )
    at_day_start = col("episode_start") < plus_seconds("day", rules.window_seconds)
    at_day_end = col("episode_end") >= plus_seconds("day", DAY)
    # Episodes that touch neither day boundary are complete. Key them by start time so each forms its own group.
    partition_key = when(~at_day_start & ~at_day_end, col("episode_start"))
    return merge_within(
        daily_episodes.withColumn("apart", partition_key), "apart"
    ).drop("apart")


def find_episodes(levels: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Find the maximal runs of consecutive HIGH windows per area and street, with their peak load."""
    return merge_adjacent_episodes(to_single_window_episodes(levels, rules), rules)


def top_congested_per_hour(levels: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` streets per UTC hour by HIGH window count. A window HIGH in several areas counts once."""
    hourly_df = (
        filter_high_rows(levels)
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"), "street")
        .agg(
            count_distinct("window_start").alias("high_windows"),
            F.sum("load").alias("high_load"),
            F.max("load").alias("peak_load"),
        )
    )
    top_streets = top_n_per_group(
        hourly_df,
        ["hour_start"],
        [desc("high_windows"), desc("high_load"), "street"],
        n,
    )
    return top_streets.select(
        "hour_start", "place", "street", "high_windows", "high_load", "peak_load"
    )


def find_onsets(levels: DataFrame, rules: ScoringRules) -> DataFrame:
    """Return the (pane, street) keys that are HIGH but were not HIGH in the previous window."""
    high_df = filter_high_rows(levels).select(*rules.pane, "street")
    return join_group_aggregates(
        high_df, shift_windows(high_df, 1, rules), high_df.columns, "left_anti"
    )


def spillover(
    levels: DataFrame, max_lag_windows: int = 6, rules: ScoringRules = PER_CELL_RULES
) -> DataFrame:
    """Find street pairs where an onset on one is followed by an onset on the other in the same or an adjacent cell.

    Onsets are first matched to preceding panes, keeping each street's earliest onset per pane. Joining the result
    to those panes' own onsets then yields the matches to count without generating excess candidate pairs.
    To mitigate skew, the join key is salted in proportion to each pane's onset count.
    """
    if rules.buckets:
        raise ValueError("spillover needs levels per cell, not per bucket")
    onsets = materialize(find_onsets(levels, rules))
    salt_counts = onsets.groupBy(*rules.pane).agg(
        expr(f"int(ceil(count(*) / {_ONSETS_PER_SALT})) AS salts")
    )
    source_onsets = join_group_aggregates(
        onsets, salt_counts, rules.pane, "inner"
    ).selectExpr(
        *rules.pane, "pmod(hash(street), salts) AS salt", "street AS from_street"
    )

    step = rules.window_seconds
    lags = salt_counts.selectExpr(
        "*", f"explode(sequence({step}, {max_lag_windows * step}, {step})) AS lag"
    )
    shifted_panes = lags.withColumn("window_start", plus_seconds("window_start", "lag"))
    target_onsets = (
        join_group_aggregates(
            explode_to_neighbours(onsets), shifted_panes, rules.pane, "inner"
        )
        .withColumn("window_start", plus_seconds("window_start", "-lag"))
        .groupBy(*rules.pane, "salts", "street")
        .agg(F.min("lag").alias("lag"))
        .selectExpr(
            *rules.pane,
            "explode(sequence(0, salts - 1)) AS salt",
            "street AS to_street",
            "lag",
        )
    )
    # Force a sort-merge join: a broadcast join would skip the shuffle, so salting would have no effect.
    street_pairs = (
        source_onsets.join(target_onsets.hint("merge"), [*rules.pane, "salt"])
        .filter("from_street != to_street")
        .groupBy("from_street", "to_street")
        .agg(count("*").alias("followed"), avg("lag").alias("mean_lag_seconds"))
    )
    onset_counts = onsets.groupBy(col("street").alias("from_street")).agg(
        count("*").alias("from_onsets")
    )
    return join_group_aggregates(street_pairs, onset_counts, ["from_street"]).select(
        "from_street", "to_street", "from_onsets", "followed", "mean_lag_seconds"
    )
