"""Streaming monitoring: scoring latency, topic health, severity anomalies and the busiest streets."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, percentile_approx, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from clearlane.functions.clock import MINUTE, seconds_between
from clearlane.operators import codec, sketches
from clearlane.operators.cleaning import training_reports, filter_scorable_events
from clearlane.sources.models import load_production_model
from clearlane.sources.scratch import create_small_df
from clearlane.sources.store import append_batch, read_appended, read_last_batch
from clearlane.sources.tables import EVENTS, MESSAGES, REPORTS
from clearlane.streaming.replay import default_batch_bytes, replay
from clearlane.streaming.runner import ARRIVALS, Arrivals, Run, watch
from clearlane.streaming.scoring import start_rerouting

LATENCY_SCHEMA = (
    "batch_id bigint, started_at timestamp, input_rows bigint, compute_seconds double, total_seconds double, "
    "rows_per_second double"
)
HEALTH_SCHEMA = (
    "minute_start timestamp, topic_shard int, messages bigint, redelivered bigint, invalid bigint, "
    "max_delay double, p95_delay double"
)
DEVIATIONS_SCHEMA = (
    "minute_start timestamp, street string, event_count bigint, live_severity double, past_reports bigint, "
    "usual_severity double, deviation double"
)

# The first batch includes startup overhead, so even a small replay is split into several batches when timed.
_TIMED_BATCHES, _LEAST_TIMED_BYTES = 3, 16 << 10


def _batch_latency_row(batch: StreamingQueryProgress) -> tuple:
    input_rows = (
        batch.observedMetrics[ARRIVALS]["rows"]
        if ARRIVALS in batch.observedMetrics
        else batch.numInputRows
    )
    compute_secs, total_secs = (
        max(batch.durationMs[phase], 1) / 1000
        for phase in ("addBatch", "triggerExecution")
    )
    return (
        batch.batchId,
        datetime.fromisoformat(batch.timestamp),
        input_rows,
        compute_secs,
        total_secs,
        input_rows / total_secs,
    )


def record_latency(spark: SparkSession, query: StreamingQuery, run: Run) -> None:
    """Append each batch's row count, compute time and throughput to `latency` until the query terminates."""
    for batches in watch(query, poll_seconds=5):
        latency_df = create_small_df(
            spark, map(_batch_latency_row, batches), LATENCY_SCHEMA
        )
        run.append_to("latency", "started_at")(latency_df, batches[-1].batchId)


def start_feed_health(messages: DataFrame, run: Run) -> StreamingQuery:
    """Write each shard's volume, redeliveries, invalid messages and delays per minute to `health`.

    Streaming aggregations do not support distinct counts, so a second aggregation tracks message ids in
    open windows. Both emit a given window in the same batch, and the sink merges their results.
    """
    minute_window = window("arrived_at", "1 minute")
    delays_df = run.watermarked(
        codec.decode(messages).withColumn(
            "delay", seconds_between("sent_at", "arrived_at")
        )
    )
    shard_stats_df = delays_df.groupBy(minute_window, "topic_shard").agg(
        count("*").alias("messages"),
        expr("count_if(NOT valid) AS invalid"),
        F.max("delay").alias("max_delay"),
        percentile_approx("delay", 0.95, sketches.QUANTILE_ACCURACY).alias("p95_delay"),
    )
    id_counts_df = (
        run.watermarked(messages)
        .groupBy(minute_window, "topic_shard", "message_id")
        .count()
    )

    def write_batch(finalized_df: DataFrame, batch_id: int) -> None:
        health_df = finalized_df.groupBy(
            col("window.start").alias("minute_start"), "topic_shard"
        ).agg(
            F.max("messages").alias("messages"),
            expr("sum(count - 1) AS redelivered"),
            *(
                F.max(name).alias(name)
                for name in ("invalid", "max_delay", "p95_delay")
            ),
        )
        run.append_to("health", "minute_start")(health_df, batch_id)

    combined_df = shard_stats_df.unionByName(id_counts_df, allowMissingColumns=True)
    return run.start_on_closed(
        combined_df, Arrivals.in_windows(messages, MINUTE), write_batch
    )


def start_deviation_watch(
    events: DataFrame, run: Run, reports: DataFrame
) -> StreamingQuery:
    """Write the z-score of each street's per-minute mean severity against its past reports to `deviations`."""
    reports_by_street = training_reports(reports).groupBy("street")
    baseline_df = reports_by_street.agg(
        count("*").alias("past_reports"),
        avg("severity").alias("usual_severity"),
        expr("if(min(severity) < max(severity), stddev_pop(severity), NULL) AS spread"),
    )
    grouped_events = run.watermarked(filter_scorable_events(events)).groupBy(
        window("arrived_at", "1 minute"), "street"
    )
    live_stats_df = grouped_events.agg(
        count("*").alias("event_count"), avg("severity").alias("live_severity")
    )
    # Materialize the baseline when the run first starts to avoid rescanning the archive in every batch.
    deviations_df = live_stats_df.join(
        append_batch(baseline_df, run.table("usual"), 0), "street", "left"
    ).selectExpr(
        "window.start AS minute_start",
        "street",
        "event_count",
        "live_severity",
        "coalesce(past_reports, 0) AS past_reports",
        "usual_severity",
        "try_divide(live_severity - usual_severity, spread) AS deviation",
    )
    arrivals = Arrivals.in_windows(events, MINUTE)
    return run.start_on_closed(
        deviations_df, arrivals, run.append_to("deviations", "minute_start")
    )


def start_busiest_streets(
    events: DataFrame, run: Run, counters: int = sketches.MAX_COUNTERS
) -> StreamingQuery:
    """Maintain running counts for at most `counters` streets, writing an updated snapshot for each batch."""
    table = run.table("counters")

    def write_counters(batch: DataFrame, batch_id: int) -> None:
        previous_df = read_last_batch(
            batch.sparkSession, table, sketches.COUNTERS_SCHEMA, before=batch_id
        )
        append_batch(
            sketches.update_counters(previous_df, batch, counters), table, batch_id
        )

    return run.start(filter_scorable_events(events).select("street"), write_counters)


def read_busiest_streets(
    spark: SparkSession,
    run: Run,
    min_share: float = 0.005,
    counters: int = sketches.MAX_COUNTERS,
) -> DataFrame:
    """Return the streets that account for approximately `min_share` or more of the events so far."""
    return sketches.find_heavy_hitters(
        read_last_batch(spark, run.table("counters"), sketches.COUNTERS_SCHEMA),
        min_share,
        counters,
    )


def stream_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages through the scoring job and return each batch's row count, compute time and throughput."""
    job = partial(start_rerouting, model=load_production_model(spark, data_dir))
    batch_bytes = max(
        MESSAGES.stored_bytes(spark, data_dir) // _TIMED_BATCHES, _LEAST_TIMED_BYTES
    )
    run = replay(
        spark,
        MESSAGES,
        data_dir,
        job,
        partial(record_latency, spark),
        min(batch_bytes, default_batch_bytes(spark)),
    )
    return read_appended(spark, run.table("latency"), LATENCY_SCHEMA)


def feed_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute volume, redeliveries, invalid message counts and delivery delay for each topic shard."""
    run = replay(spark, MESSAGES, data_dir, start_feed_health)
    return read_appended(spark, run.table("health"), HEALTH_SCHEMA)


def live_versus_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each street's per-minute severity with its historical baseline to detect unusual congestion."""
    reports = REPORTS.read(spark, data_dir)
    run = replay(
        spark,
        EVENTS,
        data_dir,
        lambda events, run: start_deviation_watch(events, run, reports),
    )
    return read_appended(spark, run.table("deviations"), DEVIATIONS_SCHEMA)


def approx_busiest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's most reported streets with a bounded-memory heavy-hitters sketch."""
    return read_busiest_streets(
        spark, replay(spark, EVENTS, data_dir, start_busiest_streets)
    )
