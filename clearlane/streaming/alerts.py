"""Raise one alert for sustained congestion on a street, rather than one per window, and clear it after recovery.

Each batch of closed windows is merged with the open episodes from the previous batch. The current time
is the end of the latest closed window across all streets, so alerts also clear on streets with no new events.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from clearlane.functions.clock import plus_seconds, utc_date
from clearlane.model import Model
from clearlane.operators import timeline
from clearlane.operators.scoring import with_level
from clearlane.rules import DEFAULT_RULES, ScoringRules
from clearlane.sources.daily import DAY, append_by_day
from clearlane.sources.models import load_production_model
from clearlane.sources.store import (
    append_batch,
    list_batch_ids,
    read_batches,
    read_last_batch,
)
from clearlane.sources.tables import EVENTS
from clearlane.streaming.replay import replay
from clearlane.streaming.runner import Arrivals, Run
from clearlane.streaming.scoring import finalized_street_totals

RAISE_AFTER = CLEAR_AFTER = 3


def _alert_state_schema(rules: ScoringRules) -> str:
    return (
        f"{rules.area_schema}, street string, episode_start timestamp, episode_end timestamp, windows bigint, "
        "total_load double, peak_load double, peak_at timestamp, raised_at timestamp, cleared_at timestamp"
    )


def _state_to_alerts(state_df: DataFrame, rules: ScoringRules) -> DataFrame:
    columns = (
        *rules.area,
        "street",
        "raised_at",
        "cleared_at",
        "windows AS high_windows",
        "peak_load",
    )
    return state_df.filter("raised_at IS NOT NULL").selectExpr(*columns)


def update_alert_state(
    episodes_df: DataFrame,
    now_seconds: int,
    rules: ScoringRules = DEFAULT_RULES,
    raise_after: int = RAISE_AFTER,
    clear_after: int = CLEAR_AFTER,
) -> DataFrame:
    """Aggregate episodes into alerts, retaining short episodes still open at `now_seconds` as pending alerts.

    An alert starts with an episode of at least `raise_after` windows and includes later episodes separated by
    gaps of fewer than `clear_after` windows. The result keeps the episode columns, so it can be passed in again.
    """
    keys = [*rules.area, "street"]
    window_seconds = rules.window_seconds
    now = timestamp_seconds(lit(now_seconds))
    running_max_windows = F.max("windows").over(
        Window.partitionBy(*keys, "chain").orderBy("episode_start")
    )
    clears_at = plus_seconds("episode_end", clear_after * window_seconds)
    return (
        timeline.with_session_id(
            episodes_df, keys, max_pause_seconds=(clear_after - 1) * window_seconds
        )
        .withColumn("raised", running_max_windows >= raise_after)
        .filter(col("raised") | (col("episode_end") == now))
        .groupBy(*keys, "chain", "raised")
        .agg(*timeline.episode_agg_exprs())
        .withColumns(
            {
                "raised_at": when(
                    col("raised"),
                    plus_seconds("episode_start", raise_after * window_seconds),
                ),
                "cleared_at": when(clears_at <= now, clears_at),
            }
        )
        .drop("chain", "raised")
    )


def start_alerts(
    events: DataFrame,
    run: Run,
    model: Model,
    rules: ScoringRules = DEFAULT_RULES,
    raise_after: int = RAISE_AFTER,
    clear_after: int = CLEAR_AFTER,
) -> StreamingQuery:
    """Append a 'raised' and later a 'cleared' row per alert to the `notices` table, partitioned by notice date."""
    state_table = run.table("spells")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        start_seconds = unix_seconds("window_start")
        batch_start, now = batch_df.agg(
            F.min(start_seconds), F.max(start_seconds) + rules.window_seconds
        ).first()
        new_df = timeline.to_single_window_episodes(with_level(batch_df, model), rules)
        previous_df = read_last_batch(
            batch_df.sparkSession,
            state_table,
            _alert_state_schema(rules),
            before=batch_id,
        )
        episodes_df = timeline.merge_adjacent_episodes(
            new_df.union(
                previous_df.filter("cleared_at IS NULL").select(new_df.columns)
            ),
            rules,
        )
        state_df = append_batch(
            update_alert_state(episodes_df, now, rules, raise_after, clear_after),
            state_table,
            batch_id,
        )

        notice_types = f"if(unix_seconds(raised_at) > {batch_start}, 'raised', NULL), if(cleared_at IS NULL, NULL, 'cleared')"
        notices_df = _state_to_alerts(state_df, rules).selectExpr(
            f"explode(array_compact(array({notice_types}))) AS notice", "*"
        )
        notice_date = when(col("notice") == "raised", utc_date("raised_at")).otherwise(
            utc_date("cleared_at")
        )
        append_by_day(
            notices_df.withColumn(DAY, notice_date),
            run.table("notices"),
            batch_id,
            None,
        )

    loads_df = finalized_street_totals(events, run, rules).select(
        *rules.pane, "street", "load"
    )
    return run.start_on_closed(
        loads_df, Arrivals.in_windows(events, rules.window_seconds), process_batch
    )


def read_alerts(
    spark: SparkSession, run: Run, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Read all alerts raised so far. Open alerts have a null `cleared_at`."""
    state_table = run.table("spells")
    schema = _alert_state_schema(rules)
    batch_ids = list_batch_ids(spark, state_table)
    cleared_df = read_batches(spark, state_table, batch_ids[:-1], schema).filter(
        "cleared_at IS NOT NULL"
    )
    return _state_to_alerts(
        cleared_df.union(read_batches(spark, state_table, batch_ids[-1:], schema)),
        rules,
    )


def sustained_high_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts, raised after three consecutive HIGH windows and cleared after three consecutive non-HIGH ones."""
    model = load_production_model(spark, data_dir)
    return read_alerts(
        spark,
        replay(
            spark,
            EVENTS,
            data_dir,
            lambda events, run: start_alerts(events, run, model),
        ),
    )
