"""Streaming scoring job: consume messages and write decisions, metrics and a text report as each window closes."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit, split, when, window
from pyspark.sql.streaming import StreamingQuery

from clearlane.functions.clock import floor_time
from clearlane.model import Model
from clearlane.operators import codec, scoring
from clearlane.operators.joins import join_group_aggregates, compute_once
from clearlane.operators.report import (
    sort_for_report,
    build_report_entries,
    extract_latency,
)
from clearlane.operators.spatial import locate_events, reject_off_grid
from clearlane.rules import DEFAULT_RULES, ScoringRules
from clearlane.session import run_concurrently
from clearlane.sources.daily import list_active_segments
from clearlane.sources.models import load_production_model
from clearlane.sources.report_files import append_report, read_entries
from clearlane.sources.scratch import cached, materialize
from clearlane.sources.store import read_appended
from clearlane.sources.tables import MESSAGES
from clearlane.streaming.replay import replay
from clearlane.streaming.runner import Arrivals, Run

METRICS_SCHEMA = "window_start timestamp, window_end timestamp, bucket int, events bigint, unique_roads bigint, throughput double"


def windowed_totals(df: DataFrame, time_column: str, rules: ScoringRules) -> DataFrame:
    """Aggregate watermarked rows into street totals, emitted as windows close. State is one row per open total."""
    grouped_events = df.groupBy(
        window(time_column, f"{rules.window_seconds} seconds"), *rules.area, "street"
    )
    totals_df = grouped_events.agg(*scoring.total_agg_exprs()).withColumn(
        "window_start", col("window.start")
    )
    return scoring.with_load(totals_df, rules)


def finalized_street_totals(
    events: DataFrame, run: Run, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Streaming equivalent of `scoring.compute_street_totals`. All rows of a window are emitted in the same batch."""
    return windowed_totals(
        run.watermarked(locate_events(events, rules)), "arrived_at", rules
    )


def start_rerouting(
    messages: DataFrame,
    run: Run,
    model: Model,
    rules: ScoringRules = DEFAULT_RULES,
    on_invalid: codec.OnInvalid = "quarantine",
    console_lines: int = 0,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Write the `decisions`, `metrics`, `late` and `quarantine` tables, and the text files in `report`.

    Windows use the messages' arrival time, or processing time if `wall_clock` is set.
    Invalid or off-grid messages are quarantined in the batch that reads them, even if they are late.
    Other messages whose window has closed go to `late`. The topic is read and parsed once for all five
    outputs. The first `console_lines` entries of each batch's report are also printed.
    """

    def decode_and_validate(raw_df: DataFrame) -> DataFrame:
        validated_df = reject_off_grid(
            codec.decode(raw_df, on_invalid), rules.grid_size
        )
        return validated_df.withColumn("payload", expr("if(valid, NULL, payload)"))

    decoded_df = compute_once(messages, decode_and_validate)
    located_df = locate_events(codec.select_valid_events(decoded_df), rules)
    reject_expr = expr(
        "if(valid, NULL, struct(message_id, arrived_at, payload, reason))"
    )
    arrivals = replace(
        Arrivals.in_windows(decoded_df, rules.window_seconds), reject=reject_expr
    )
    if wall_clock:
        totals_df = windowed_totals(
            run.on_wall_clock(located_df), "processed_at", rules
        ).filter("first_event_id IS NOT NULL")
        arrivals = replace(arrivals, due=lit(None), settled=lit(None))
    else:
        totals_df = windowed_totals(run.watermarked(located_df), "arrived_at", rules)
        arrivals = replace(arrivals, settled=when(col("valid"), arrivals.settled))

    write_decisions, write_metrics = (
        run.append_to(table, "window_start") for table in ("decisions", "metrics")
    )

    def write_report(entries_df: DataFrame, batch_id: int) -> None:
        run.own.add(append_report(entries_df, run.table("report"), batch_id, rules))
        for entry in (
            entries_df.orderBy(*rules.pane, "position").take(console_lines)
            if console_lines
            else ()
        ):
            print(entry.text)

    def write_batch(finalized_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with cached(
            sort_for_report(scoring.build_decisions(finalized_df, model, rules), rules)
        ) as decisions_df:
            decisions_df.count()
            entries_df = build_report_entries(
                decisions_df, time.monotonic() - start_time, rules
            )
            run_concurrently(
                finalized_df.sparkSession,
                lambda: write_report(entries_df, batch_id),
                lambda: write_decisions(
                    decisions_df.select(scoring.decision_columns(rules)), batch_id
                ),
                lambda: write_metrics(
                    scoring.pane_metrics(decisions_df, rules), batch_id
                ),
            )

    return run.start_on_closed(totals_df.drop("window"), arrivals, write_batch)


def start_pane_metrics(
    messages: DataFrame, run: Run, rules: ScoringRules = DEFAULT_RULES
) -> StreamingQuery:
    """Write only the `metrics` table, which does not require a model."""
    totals_df = finalized_street_totals(
        codec.select_valid_events(codec.decode(messages)), run, rules
    )

    def write_batch(finalized_df: DataFrame, batch_id: int) -> None:
        run.append_to("metrics", "window_start")(
            scoring.pane_metrics(finalized_df, rules), batch_id
        )

    arrivals = Arrivals.in_windows(messages, rules.window_seconds)
    return run.start_on_closed(
        totals_df.select(*rules.pane, "event_count"), arrivals, write_batch
    )


def read_report(
    spark: SparkSession, run: Run, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Read a run's text report entries, each with its pane and its position within that pane."""
    table = run.table("report")
    return extract_latency(
        read_entries(spark, table, list_active_segments(spark, table), rules)
    )


def reconcile_messages(
    messages: DataFrame, run: Run, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return the outcome of each input message id in a run: 'quarantined', 'late' or 'scored'.

    Late and scored messages include their pane. Scored messages also include their street's load and level in it.
    """
    spark = messages.sparkSession
    join_keys = [*rules.pane, "street"]
    grouped_messages = codec.decode(messages).groupBy(
        "message_id", "arrived_at", "street", "lat", "lon", "severity"
    )
    audit_df = materialize(grouped_messages.agg(count("*").alias("copies")))
    audit_df = audit_df.join(
        locate_events(audit_df, rules).select("message_id", *rules.area),
        "message_id",
        "left",
    )
    for table in ("quarantine", "late"):
        ids_df = read_appended(
            spark, run.table(table), messages.select("message_id").schema
        ).distinct()
        audit_df = audit_df.join(
            ids_df.withColumn(f"in_{table}", lit(True)), "message_id", "left"
        )
    audit_df = audit_df.withColumns(
        {
            "outcome": expr(
                "CASE WHEN in_quarantine THEN 'quarantined' WHEN in_late THEN 'late' ELSE 'scored' END"
            ),
            "window_start": when(
                col("in_quarantine").isNull(),
                floor_time("arrived_at", rules.window_seconds),
            ),
        }
    )
    decisions_df = read_appended(
        spark, run.table("decisions"), scoring.decision_schema(rules)
    )
    joined_df = join_group_aggregates(
        audit_df, decisions_df.select(*join_keys, "load", "level"), join_keys
    )
    score_exprs = (
        f"if(outcome = 'scored', {name}, NULL) AS {name}" for name in ("load", "level")
    )
    return joined_df.selectExpr(
        "message_id", "copies", "outcome", *rules.pane, *score_exprs
    )


def _replay_rerouting(spark: SparkSession, data_dir: str) -> Run:
    model = load_production_model(spark, data_dir)
    return replay(
        spark,
        MESSAGES,
        data_dir,
        lambda messages, run: start_rerouting(messages, run, model),
    )


def reroute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages as a stream, classify every street every 10 seconds and reroute the congested ones."""
    return read_appended(
        spark,
        _replay_rerouting(spark, data_dir).table("decisions"),
        scoring.decision_schema(),
    )


def window_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, distinct road count and throughput per window and bucket of the message stream."""
    run = replay(spark, MESSAGES, data_dir, start_pane_metrics)
    return read_appended(spark, run.table("metrics"), METRICS_SCHEMA)


def pane_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream and return the report: each pane's decisions, then its metrics and latency."""
    return read_report(spark, _replay_rerouting(spark, data_dir))


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line of the pane report's entries, with the measured latency masked as '#'."""
    return pane_report_stream(spark, data_dir).select(
        explode(split("entry", "\n")).alias("line")
    )
