"""Alternative windowing strategies for the feed: processing-time, event-time, sliding and session windows."""

from contextlib import closing
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    session_window,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from clearlane.functions.clock import period_end, plus_seconds
from clearlane.model import HIGH, Model
from clearlane.operators import scoring
from clearlane.operators.lateness import GRACE_SECONDS, assign_event_time_panes, is_late
from clearlane.operators.spatial import locate_events
from clearlane.rules import PER_CELL_RULES, DEFAULT_RULES, ScoringRules
from clearlane.sources.channels import stream_parquet
from clearlane.sources.models import load_production_model
from clearlane.sources.scratch import create_scratch_folder
from clearlane.sources.store import read_appended
from clearlane.sources.tables import EVENTS
from clearlane.streaming.replay import replay
from clearlane.streaming.runner import Arrivals, Run, watch
from clearlane.streaming.scoring import windowed_totals

SENDER_WINDOWS_SCHEMA = "window_start timestamp, bucket int, street string, event_count bigint, severity_sum double, first_event_id bigint"
SLIDING_SCHEMA = (
    "window_start timestamp, window_end timestamp, bucket int, street string, event_count bigint, "
    "mean_load double, level string"
)
SESSIONS_SCHEMA = (
    "street string, cell_x bigint, cell_y bigint, first_at timestamp, last_at timestamp, event_count bigint, "
    "severity_sum double, max_severity double"
)

_WALL_CLOCK_BATCH_BYTES = 64 << 30


def start_wall_clock_scoring(
    events: DataFrame, run: Run, model: Model, rules: ScoringRules = DEFAULT_RULES
) -> StreamingQuery:
    """Score events in processing-time windows and write `decisions` with the per-street totals."""
    timestamped = run.on_wall_clock(locate_events(events, rules))
    totals = windowed_totals(timestamped, "processed_at", rules).filter(
        "first_event_id IS NOT NULL"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        columns = *scoring.decision_columns(rules), "event_count", "severity_sum"
        run.append_to("decisions", "window_start")(
            scoring.build_decisions(batch_df, model, rules).select(*columns), batch_id
        )

    return run.start_on_closed(totals.drop("window"), None, write_batch)


def stop_when_idle(query: StreamingQuery, rules: ScoringRules = DEFAULT_RULES) -> None:
    """Stop wall-clock scoring once its source is exhausted and the last window with events is written."""

    def get_window_end(progress: StreamingQueryProgress) -> float:
        epoch_seconds = datetime.fromisoformat(
            progress.eventTime.get("max", progress.timestamp)
        ).timestamp()
        return (epoch_seconds // rules.window_seconds + 1) * rules.window_seconds

    last_window_end = None
    with closing(watch(query, poll_seconds=0.1)) as progress_updates:
        for progress in chain.from_iterable(progress_updates):
            feed_sources = (
                source
                for source in progress.sources
                if not source.description.startswith("RateStream")
            )
            # Treat the first batch as having data, since a previous run may have left events in open windows.
            if last_window_end is None or any(
                source.startOffset != source.endOffset for source in feed_sources
            ):
                last_window_end = get_window_end(progress)
            elif (
                datetime.fromisoformat(progress.eventTime["watermark"]).timestamp()
                >= last_window_end
            ):
                return


def start_sender_windows(
    events: DataFrame,
    run: Run,
    rules: ScoringRules = DEFAULT_RULES,
    grace_seconds: int = GRACE_SECONDS,
) -> StreamingQuery:
    """Aggregate events by the sender's event time into `windows`, and route late events to `late_events`.

    The query has one watermark on event time and one on arrival time, and Spark uses the minimum.
    A sender whose clock runs ahead therefore cannot close a window before its grace period is over.
    """
    windowed_events = assign_event_time_panes(events, rules)
    late_condition = is_late(rules, grace_seconds)
    on_time = run.watermarked(
        windowed_events.filter(~late_condition), "event_time", grace_seconds
    )
    totals = windowed_totals(on_time, "event_time", rules).select(
        *rules.pane, "street", *scoring.TOTAL_AGGREGATES
    )
    # Every arrival must advance this watermark. Spark does not push a filter on the watermark column
    # below it, and the coalesce stops Spark from inferring null checks that it could push down.
    arrival_watermarked = run.watermarked(windowed_events, "arrived_at", grace_seconds)
    late = arrival_watermarked.filter(coalesce(late_condition, lit(False))).select(
        struct(*events.columns).alias("late_event")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_events = batch_df.filter("late_event IS NOT NULL").select("late_event.*")
        run.append_to("late_events", "arrived_at")(late_events, batch_id)
        run.append_to("windows", "window_start")(
            batch_df.filter("late_event IS NULL").drop("late_event"), batch_id
        )

    arrivals = Arrivals(
        windowed_events,
        due=when(~late_condition, period_end("event_time", rules.window_seconds)),
        settled=period_end("arrived_at", rules.window_seconds),
        idle_seconds=rules.window_seconds + grace_seconds,
    )
    return run.start_on_closed(
        totals.unionByName(late, allowMissingColumns=True), arrivals, write_batch
    )


def start_sliding_loads(
    events: DataFrame,
    run: Run,
    model: Model,
    rules: ScoringRules = DEFAULT_RULES,
    windows: int = 6,
) -> StreamingQuery:
    """Classify each street's moving average load over the last `windows` windows and write it to `sliding_loads`."""
    slide_seconds = rules.window_seconds
    duration_seconds = windows * rules.window_seconds
    sliding_window = window(
        "arrived_at", f"{duration_seconds} seconds", f"{slide_seconds} seconds"
    )
    mean_load = rules.load(f"sum(severity) / {windows}", f"count(*) / {windows}")
    loads = (
        run.watermarked(locate_events(events, rules))
        .groupBy(sliding_window, *rules.area, "street")
        .agg(count("*").alias("event_count"), mean_load.alias("mean_load"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )
    first_window_end = period_end("arrived_at", slide_seconds)
    arrivals = Arrivals(
        events,
        first_window_end,
        timestamp_seconds(
            unix_seconds(first_window_end) + duration_seconds - slide_seconds
        ),
        duration_seconds,
    )
    levels = loads.withColumn("level", model.level("mean_load"))
    return run.start_on_closed(
        levels, arrivals, run.append_to("sliding_loads", "window_start")
    )


def start_jam_sessions(
    events: DataFrame,
    run: Run,
    rules: ScoringRules = PER_CELL_RULES,
    gap_seconds: int = 30,
) -> StreamingQuery:
    """Sessionize events by street and cell into `sessions`. A gap longer than `gap_seconds` ends a session."""
    # The extra second keeps a session open for an event that arrives exactly at the end of the gap.
    located = run.watermarked(locate_events(events, rules), extra_seconds=1)
    sessions = located.groupBy(
        "street", *rules.area, session_window("arrived_at", f"{gap_seconds} seconds")
    ).agg(
        F.min("arrived_at").alias("first_at"),
        F.max("arrived_at").alias("last_at"),
        count("*").alias("event_count"),
        F.sum("severity").alias("severity_sum"),
        F.max("severity").alias("max_severity"),
    )
    end_times = (
        plus_seconds("arrived_at", seconds)
        for seconds in (gap_seconds, gap_seconds + 1)
    )
    arrivals = Arrivals(events, *end_times, idle_seconds=gap_seconds + 1)
    return run.start_on_closed(
        sessions.drop("session_window"), arrivals, run.append_to("sessions", "first_at")
    )


def processing_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed by processing time, ignoring its timestamps, and aggregate each street's decisions."""
    path = EVENTS.path(data_dir)
    model = load_production_model(spark, data_dir)
    run = Run(create_scratch_folder(spark, "wall-clock"), interval_seconds=0)
    events = stream_parquet(
        spark, path, EVENTS.schema, max_bytes=_WALL_CLOCK_BATCH_BYTES
    )
    stop_when_idle(start_wall_clock_scoring(events, run, model))
    schema = f"{scoring.decision_schema()}, event_count bigint, severity_sum double"
    return (
        read_appended(spark, run.table("decisions"), schema)
        .groupBy("bucket", "street")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("severity_sum").alias("severity_sum"),
            count("*").alias("windows"),
            count_if(col("level") == HIGH).alias("high_windows"),
        )
    )


def event_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return street totals by event time. Events that miss the 30-second grace period go to `late_events`."""
    run = replay(spark, EVENTS, data_dir, start_sender_windows)
    return read_appended(spark, run.table("windows"), SENDER_WINDOWS_SCHEMA)


def sliding_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed levels: each street's mean load over the last minute, classified every 10 seconds."""
    model = load_production_model(spark, data_dir)
    run = replay(
        spark,
        EVENTS,
        data_dir,
        lambda events, run: start_sliding_loads(events, run, model),
    )
    return read_appended(spark, run.table("sliding_loads"), SLIDING_SCHEMA)


def jam_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session windows per street and cell, so that fixed window boundaries don't split a traffic jam."""
    run = replay(spark, EVENTS, data_dir, start_jam_sessions)
    return read_appended(spark, run.table("sessions"), SESSIONS_SCHEMA)
