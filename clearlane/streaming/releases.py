"""Scoring that hot-reloads newly released models and records which model produced each decision."""

import logging
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from clearlane.functions.clock import MICROS_PER_SECOND
from clearlane.model import ACTIVE_MODEL_NAME
from clearlane.operators.scoring import with_alternatives, with_level_by_model
from clearlane.rules import DEFAULT_RULES, ScoringRules
from clearlane.sources.models import load_models, require_model
from clearlane.sources.store import read_appended, read_table
from clearlane.sources.tables import EVENTS, MODELS, RELEASES
from clearlane.streaming.replay import replay
from clearlane.streaming.runner import Arrivals, Run
from clearlane.streaming.scoring import finalized_street_totals

log = logging.getLogger(__name__)

DECISIONS_SCHEMA = (
    "window_start timestamp, bucket int, street string, model_name string, load double, scaled_load double, "
    "level string, alternative_1 string, alternative_2 string"
)

# The release log is inlined into the query plan, so exceeding this size is treated as an error.
MAX_RELEASES = 100_000

# (release time in epoch microseconds, name of the model active from that time)
Release = tuple[int, str]


def read_releases(spark: SparkSession, table: str) -> list[Release]:
    releases_df = read_table(spark, table, RELEASES.schema).select(
        unix_micros("released_at"), "model_name"
    )
    rows = releases_df.coalesce(1).take(MAX_RELEASES + 1)
    if len(rows) > MAX_RELEASES:
        raise ValueError(f"{table} holds more than {MAX_RELEASES} releases")
    return sorted(map(tuple, rows))


def get_active_releases(
    releases: list[Release], stored_models: Collection[str], since: int, until: int
) -> list[Release]:
    """Return the schedule of stored models active from `since` to `until`, starting with the one at `since`."""
    valid_releases = [
        (released_at, name) for released_at, name in releases if name in stored_models
    ]
    initial_model = next(
        (
            name
            for released_at, name in reversed(valid_releases)
            if released_at <= since
        ),
        ACTIVE_MODEL_NAME,
    )
    return [
        (since, initial_model),
        *(
            (released_at, name)
            for released_at, name in valid_releases
            if since < released_at <= until
        ),
    ]


def _active_model_column(schedule: list[Release]) -> Column:
    """Build a column expression that binary-searches the schedule for the model active at `window_start`."""
    if len(schedule) == 1:
        return lit(schedule[0][1])
    middle = len(schedule) // 2
    is_before = unix_micros("window_start") < schedule[middle][0]
    return when(is_before, _active_model_column(schedule[:middle])).otherwise(
        _active_model_column(schedule[middle:])
    )


def start_scoring_by_release(
    events: DataFrame,
    run: Run,
    model_table: str,
    release_table: str,
    rules: ScoringRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Score each window with the latest model released at or before its start, and write to `decisions`.

    The model and release tables are reloaded for every batch. Releases of missing models are logged and ignored.
    """
    warned_releases: set[Release] = set()

    def write_batch(finalized_df: DataFrame, batch_id: int) -> None:
        releases = read_releases(finalized_df.sparkSession, release_table)
        models = load_models(finalized_df.sparkSession, model_table)
        for released_at, name in releases:
            if name not in models and (released_at, name) not in warned_releases:
                warned_releases.add((released_at, name))
                release_datetime = datetime.fromtimestamp(
                    released_at / MICROS_PER_SECOND, UTC
                )
                log.warning(
                    "ignoring the release of %r at %s: no such model is stored",
                    name,
                    release_datetime,
                )

        start_micros = unix_micros("window_start")
        schedule = get_active_releases(
            releases,
            models,
            *finalized_df.agg(F.min(start_micros), F.max(start_micros)).first(),
        )
        required_models = {require_model(models, name) for _, name in schedule}
        scored_df = with_level_by_model(
            finalized_df.withColumn("model_name", _active_model_column(schedule)),
            required_models,
        )
        columns = (
            *rules.pane,
            "street",
            "model_name",
            "load",
            "scaled_load",
            "level",
            *rules.alternative_columns,
        )
        run.append_to("decisions", "window_start")(
            with_alternatives(scored_df, rules).select(*columns), batch_id
        )

    totals_df = finalized_street_totals(events, run, rules).drop("window")
    return run.start_on_closed(
        totals_df, Arrivals.in_windows(events, rules.window_seconds), write_batch
    )


def model_release_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed and return its decisions, using the release log to select each window's model."""
    table_paths = MODELS.path(data_dir), RELEASES.path(data_dir)
    run = replay(
        spark,
        EVENTS,
        data_dir,
        lambda events, run: start_scoring_by_release(events, run, *table_paths),
    )
    return read_appended(spark, run.table("decisions"), DECISIONS_SCHEMA)
