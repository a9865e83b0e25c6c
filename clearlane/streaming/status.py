"""A live table of each street's latest level and alternatives, for a routing service to look up.

The table is merge-on-read, because rewriting every street on every batch would cost far more than the
batch itself. Each batch writes a delta of the streets it changes, readers merge the deltas into the latest
snapshot, and the result is periodically written as a new snapshot. Delta and snapshot writes are both atomic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from clearlane.model import HIGH, Model
from clearlane.operators.joins import join_group_aggregates
from clearlane.operators.scoring import alternatives, build_shortlists, with_level
from clearlane.rules import DEFAULT_RULES, ScoringRules
from clearlane.sources.models import load_production_model
from clearlane.sources.store import (
    append_batch,
    iter_batches_before,
    last_batch,
    read_batches,
)
from clearlane.sources.tables import EVENTS
from clearlane.streaming.replay import replay
from clearlane.streaming.runner import Arrivals, Run
from clearlane.streaming.scoring import finalized_street_totals

_CHANGES = "status/changes"
_SNAPSHOTS = "status/snapshots"


def _latest_columns(rules: ScoringRules) -> list[str]:
    return ["window_start", "load", "level", *rules.alternative_columns]


def _merge_statuses(statuses: DataFrame, rules: ScoringRules) -> DataFrame:
    """Merge to one row per area and street, keeping the latest window's decision regardless of row order."""
    merged = statuses.groupBy(*rules.area, "street").agg(
        max_by(struct(*_latest_columns(rules)), "window_start").alias("latest"),
        F.max("last_high_at").alias("last_high_at"),
        F.sum("windows_seen").alias("windows_seen"),
    )
    return merged.select(
        *rules.area, "street", "latest.*", "last_high_at", "windows_seen"
    )


def _get_snapshot_and_delta_batches(
    spark: SparkSession, run: Run, before: int | None
) -> tuple[list[int], list[int]]:
    """Return the batch ID of the latest snapshot, if any, and the batch IDs of the deltas written after it."""
    snapshot_ids = last_batch(spark, run.table(_SNAPSHOTS), before)
    return snapshot_ids, list(
        iter_batches_before(
            spark, run.table(_CHANGES), before, after=max(snapshot_ids, default=-1)
        )
    )


def read_status(
    spark: SparkSession,
    run: Run,
    rules: ScoringRules = DEFAULT_RULES,
    before: int | None = None,
) -> DataFrame:
    """Return each street's latest decision, the time it was last HIGH, and its decision count.

    If `before` is given, return the state of the table before that batch ID.
    """
    alternatives_schema = ", ".join(
        f"{name} string" for name in rules.alternative_columns
    )
    schema = (
        f"{rules.area_schema}, street string, window_start timestamp, load double, level string, {alternatives_schema}, "
        "last_high_at timestamp, windows_seen bigint"
    )
    snapshot_ids, delta_ids = _get_snapshot_and_delta_batches(spark, run, before)
    statuses = read_batches(spark, run.table(_SNAPSHOTS), snapshot_ids, schema)
    statuses = statuses.union(
        read_batches(spark, run.table(_CHANGES), delta_ids, schema)
    )
    return (
        _merge_statuses(statuses, rules)
        if len(snapshot_ids + delta_ids) > 1
        else statuses
    )


def _compute_status_delta(
    totals: DataFrame, model: Model, rules: ScoringRules
) -> DataFrame:
    """Compute each street's status from a single batch. Only a street's latest window needs alternatives."""
    latest = totals.groupBy(*rules.area, "street").agg(
        F.max("window_start").alias("window_start"),
        max_by("load", "window_start").alias("load"),
        F.max(when(model.level("load") == HIGH, col("window_start"))).alias(
            "last_high_at"
        ),
        count("*").alias("windows_seen"),
    )
    decisions = join_group_aggregates(
        with_level(latest, model), build_shortlists(totals, rules), rules.pane
    ).withColumns(alternatives(rules))
    return decisions.select(
        *rules.area, "street", *_latest_columns(rules), "last_high_at", "windows_seen"
    )


def start_street_status(
    events: DataFrame,
    run: Run,
    model: Model,
    rules: ScoringRules = DEFAULT_RULES,
    snapshot_every: int = 20,
) -> StreamingQuery:
    """Upsert each closed window's decisions into the table that `read_status` reads."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        append_batch(
            _compute_status_delta(batch_df, model, rules), run.table(_CHANGES), batch_id
        )
        if (
            len(_get_snapshot_and_delta_batches(spark, run, batch_id + 1)[1])
            >= snapshot_every
        ):
            append_batch(
                read_status(spark, run, rules, batch_id + 1),
                run.table(_SNAPSHOTS),
                batch_id,
            )

    totals = finalized_street_totals(events, run, rules).drop("window")
    return run.start_on_closed(
        totals, Arrivals.in_windows(events, rules.window_seconds), upsert_batch
    )


def street_status_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole feed and return the final status table."""
    model = load_production_model(spark, data_dir)
    run = replay(
        spark,
        EVENTS,
        data_dir,
        lambda events, run: start_street_status(events, run, model),
    )
    return read_status(spark, run)
