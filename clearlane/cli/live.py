"""Commands that run a streaming job. Rerunning with the same output folder resumes from the checkpoint."""

from argparse import Namespace
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clearlane.cli.options import (
    RETENTION_ARGS,
    RULE_ARGS,
    WINDOWED_INTERVAL_SECONDS,
    CommandRegistry,
    load_model_from_args,
    build_retention_policy,
    build_scoring_rules,
)
from clearlane.operators.codec import decode, select_valid_events
from clearlane.operators.joins import compute_once
from clearlane.operators.pacing import LIVE_PACE
from clearlane.sources.channels import open_channel, stream_parquet
from clearlane.sources.folders import OutputFolderTracker
from clearlane.sources.store import get_current_folder, read_table
from clearlane.sources.tables import EVENTS, MESSAGES, REPORTS
from clearlane.streaming import (
    alerts,
    archive,
    ingest,
    learning,
    monitoring,
    releases,
    scoring,
    status,
    windows,
)
from clearlane.streaming.replay import replay_stored
from clearlane.streaming.retention import tidying
from clearlane.streaming.runner import Job, Run, await_termination, run_to_completion

commands = CommandRegistry()

TRIGGER_ARGS = ("--interval", "--until")
MESSAGE_STREAM_ARGS = (
    *TRIGGER_ARGS,
    "--start",
    "--limit",
    "--disorder",
    "--idle",
    "--stored",
    "--batch-bytes",
)
EVENT_STREAM_ARGS = (*MESSAGE_STREAM_ARGS, "--decoded")
SCORING_ARGS = ("source", "models", "output", "--model-name", *RULE_ARGS)


def _get_trigger_interval(args: Namespace, default: float) -> float:
    return default if args.interval is None else args.interval


def _build_run_config(
    args: Namespace, default_interval: float = LIVE_PACE.interval_seconds
) -> Run:
    return Run(
        args.output,
        (
            _get_trigger_interval(args, default_interval)
            if args.until == "stopped"
            else None
        ),
    )


def _subscribe_to_source(spark: SparkSession, args: Namespace) -> DataFrame:
    if getattr(args, "decoded", False):
        return stream_parquet(spark, args.source, EVENTS.schema, max_files=args.limit)
    return open_channel(args.source).subscribe(
        spark, args.output, args.start, args.limit
    )


def _with_event_decoding(args: Namespace, start_job: Job) -> Job:
    """Wrap a job that expects events so it decodes raw messages first, unless the source is already decoded."""
    if args.decoded:
        return start_job
    return lambda stream, run_config: start_job(
        compute_once(stream, lambda messages: select_valid_events(decode(messages))),
        run_config,
    )


def _run_streaming_job(
    spark: SparkSession,
    args: Namespace,
    start_job: Job,
    own: OutputFolderTracker = Run.own,
) -> None:
    """Run a streaming job until the stop condition in `args` is met, recording the latency of each micro-batch."""
    default_disorder_seconds = getattr(args, "window_seconds", Run.disorder_seconds)
    record_latency = partial(monitoring.record_latency, spark)
    disorder_seconds = (
        default_disorder_seconds if args.disorder is None else args.disorder
    )
    run_config = replace(
        _build_run_config(args, WINDOWED_INTERVAL_SECONDS),
        disorder_seconds=disorder_seconds,
        idle_seconds=args.idle,
        own=own,
    )
    if args.stored:
        schema = (EVENTS if getattr(args, "decoded", False) else MESSAGES).schema
        replay_stored(
            spark,
            get_current_folder(spark, args.source),
            schema,
            run_config,
            start_job,
            record_latency,
            args.batch_bytes,
        )
    elif args.until == "end":
        run_to_completion(
            _subscribe_to_source(spark, args), run_config, start_job, record_latency
        )
    else:
        record_latency(
            start_job(_subscribe_to_source(spark, args), run_config), run_config
        )


def _run_processing_time_job(
    spark: SparkSession,
    args: Namespace,
    start_job: Job,
    own: OutputFolderTracker = Run.own,
) -> None:
    stream = _subscribe_to_source(spark, args)
    run_config = Run(
        args.output, _get_trigger_interval(args, WINDOWED_INTERVAL_SECONDS), own=own
    )
    if args.until == "stopped":
        monitoring.record_latency(spark, start_job(stream, run_config), run_config)
    else:
        windows.stop_when_idle(start_job(stream, run_config), build_scoring_rules(args))


def _bind_model(
    spark: SparkSession, args: Namespace, start_job: Callable[..., StreamingQuery]
) -> Job:
    return partial(
        start_job,
        model=load_model_from_args(spark, args),
        rules=build_scoring_rules(args),
    )


@commands.taking("folder", "destination", "output", *TRIGGER_ARGS, "--multiline")
def watch_exports(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder and publish each incoming CSV export once."""
    channel = open_channel(args.destination)
    await_termination(
        ingest.start_export_watch(
            spark,
            args.folder,
            _build_run_config(args),
            channel,
            multiline=args.multiline,
        )
    )


@commands.taking("reports", "destination", "output", *TRIGGER_ARGS, "--rows", "--lots")
def publish_archive(spark: SparkSession, args: Namespace) -> None:
    """Publish a report table with rate limiting."""
    reports = read_table(spark, args.reports, REPORTS.schema)
    channel = open_channel(args.destination)
    await_termination(
        ingest.start_paced_publishing(
            reports, _build_run_config(args), channel, args.rows, args.lots
        )
    )


@commands.taking("source", "output", *TRIGGER_ARGS, "--start")
def capture(spark: SparkSession, args: Namespace) -> None:
    """Copy raw messages to a table."""
    await_termination(
        ingest.start_capture(
            spark, open_channel(args.source), _build_run_config(args), args.start
        )
    )


@commands.taking(
    *SCORING_ARGS,
    *MESSAGE_STREAM_ARGS,
    "--wall-clock",
    "--on-invalid",
    "--console-lines",
    *RETENTION_ARGS
)
def reroute(spark: SparkSession, args: Namespace) -> None:
    """Score live messages and write decisions, pane metrics and a text report."""
    if args.stored and args.wall_clock:
        raise SystemExit(
            "a stored folder is replayed by its arrival times, so --wall-clock does not apply"
        )
    job_options = {
        name: getattr(args, name)
        for name in ("wall_clock", "on_invalid", "console_lines")
    }
    job = _bind_model(spark, args, partial(scoring.start_rerouting, **job_options))
    run_job = _run_processing_time_job if args.wall_clock else _run_streaming_job
    folder_tracker = OutputFolderTracker(will_remove=args.keep_days is not None)
    retention_context = tidying(
        spark,
        Run(args.output, own=folder_tracker),
        build_retention_policy(args),
        build_scoring_rules(args),
    )
    with nullcontext() if args.keep_days is None else retention_context:
        run_job(spark, args, job, folder_tracker)


@commands.taking(*SCORING_ARGS, *TRIGGER_ARGS, "--start", "--limit", "--decoded")
def wall_clock_windows(spark: SparkSession, args: Namespace) -> None:
    """Aggregate and score events in processing-time windows."""
    job = _bind_model(spark, args, windows.start_wall_clock_scoring)
    _run_processing_time_job(spark, args, _with_event_decoding(args, job))


@commands.taking(
    "source", "models", "releases", "output", *RULE_ARGS, *EVENT_STREAM_ARGS
)
def reroute_by_release(spark: SparkSession, args: Namespace) -> None:
    """Score live traffic with the latest released model."""
    tables = {"model_table": args.models, "release_table": args.releases}
    _run_streaming_job(
        spark,
        args,
        _with_event_decoding(
            args,
            partial(
                releases.start_scoring_by_release,
                rules=build_scoring_rules(args),
                **tables
            ),
        ),
    )


@commands.taking("source", "output", *RULE_ARGS, *MESSAGE_STREAM_ARGS)
def pane_metrics(spark: SparkSession, args: Namespace) -> None:
    """Count events and distinct roads per window and bucket."""
    _run_streaming_job(
        spark,
        args,
        partial(scoring.start_pane_metrics, rules=build_scoring_rules(args)),
    )


@commands.taking("source", "output", *RULE_ARGS, *EVENT_STREAM_ARGS)
def sender_windows(spark: SparkSession, args: Namespace) -> None:
    """Aggregate events in event-time windows using the sender's timestamp, and write late events separately."""
    _run_streaming_job(
        spark,
        args,
        _with_event_decoding(
            args, partial(windows.start_sender_windows, rules=build_scoring_rules(args))
        ),
    )


@commands.taking(*SCORING_ARGS, *EVENT_STREAM_ARGS)
def sliding_loads(spark: SparkSession, args: Namespace) -> None:
    """Classify each street's mean load over the last six windows."""
    _run_streaming_job(
        spark,
        args,
        _with_event_decoding(
            args, _bind_model(spark, args, windows.start_sliding_loads)
        ),
    )


@commands.taking("source", "output", *EVENT_STREAM_ARGS)
def jam_sessions(spark: SparkSession, args: Namespace) -> None:
    """Group events into session windows per street and cell."""
    _run_streaming_job(
        spark, args, _with_event_decoding(args, windows.start_jam_sessions)
    )


@commands.taking(*SCORING_ARGS, *EVENT_STREAM_ARGS)
def street_status(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of the latest decision for each street."""
    _run_streaming_job(
        spark,
        args,
        _with_event_decoding(
            args, _bind_model(spark, args, status.start_street_status)
        ),
    )


@commands.taking(*SCORING_ARGS, *EVENT_STREAM_ARGS)
def raise_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise and clear alerts for sustained congestion."""
    _run_streaming_job(
        spark,
        args,
        _with_event_decoding(args, _bind_model(spark, args, alerts.start_alerts)),
    )


@commands.taking(*SCORING_ARGS, *EVENT_STREAM_ARGS)
def learn_online(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a model's centroids from the live feed."""
    _run_streaming_job(
        spark,
        args,
        _with_event_decoding(
            args, _bind_model(spark, args, learning.start_online_learning)
        ),
    )


@commands.taking("source", "output", *MESSAGE_STREAM_ARGS)
def archive_messages(spark: SparkSession, args: Namespace) -> None:
    """Archive reports, deduplicating redeliveries and retries."""
    _run_streaming_job(spark, args, archive.start_archiving)


@commands.taking("source", "output", *MESSAGE_STREAM_ARGS)
def feed_health(spark: SparkSession, args: Namespace) -> None:
    """Track volume, redeliveries, invalid messages and delay per shard and minute."""
    _run_streaming_job(spark, args, monitoring.start_feed_health)


@commands.taking("source", "reports", "output", *EVENT_STREAM_ARGS)
def watch_deviations(spark: SparkSession, args: Namespace) -> None:
    """Compare each street's live severity with its historical baseline."""
    reports = read_table(spark, args.reports, REPORTS.schema)
    _run_streaming_job(
        spark,
        args,
        _with_event_decoding(
            args, partial(monitoring.start_deviation_watch, reports=reports)
        ),
    )


@commands.taking("source", "output", *EVENT_STREAM_ARGS)
def busiest_streets(spark: SparkSession, args: Namespace) -> None:
    """Maintain running counts for the most reported streets."""
    _run_streaming_job(
        spark, args, _with_event_decoding(args, monitoring.start_busiest_streets)
    )
