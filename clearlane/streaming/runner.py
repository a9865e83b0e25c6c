"""Start, monitor and stop streaming jobs.

Windows close on an arrival-time watermark that lags the latest row by `disorder_seconds`, or when the
source goes idle. Spark drops rows whose window has already closed, so alongside its aggregation, a windowed
job filters its input for exactly those rows and writes them to the `late` table in the same batch.
On-time rows are discarded by that filter and reach the job's sink only as aggregates.
"""

import json
import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from clearlane.functions.clock import MICROS_PER_SECOND, period_end
from clearlane.session import configured
from clearlane.sources.daily import append_by_day
from clearlane.sources.folders import Location, OutputFolderTracker
from clearlane.sources.scratch import cached, scratch_scope
from clearlane.streaming.closing import END_OF_TIME, ControlFolder, IdleTimer
from clearlane.streaming.settings import REQUIRED_SETTINGS, get_default_settings

log = logging.getLogger(__name__)

Sink = Callable[[DataFrame, int], None]

# Name of the observation in a windowed job's query progress whose `rows` metric is the batch's input row count.
ARRIVALS = "arrivals"

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_AQE_CACHED_PLAN_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Arrivals:
    """A windowed job's input rows, which must have `arrived_at`, and the rules for routing late or rejected ones.

    A row is late once the watermark has reached `due`, and all its windows close when it reaches
    `settled`. If `reject` is not null, that struct is written to the `quarantine` table instead.
    `idle_seconds` is the idle timeout after which every open window must have ended in wall-clock time.
    """

    rows: DataFrame
    due: Column
    settled: Column
    idle_seconds: float
    reject: Column | None = None

    @classmethod
    def in_windows(cls, rows: DataFrame, seconds: int) -> "Arrivals":
        window_end = period_end("arrived_at", seconds)
        return cls(rows, due=window_end, settled=window_end, idle_seconds=seconds)

    def as_columns(self) -> DataFrame:
        return self.rows.observe(ARRIVALS, count("*").alias("rows")).select(
            struct("*").alias("arrival"),
            unix_micros(self.due.cast("timestamp")).alias("due"),
            unix_micros(self.settled.cast("timestamp")).alias("settled"),
            (lit(None).cast("int") if self.reject is None else self.reject).alias(
                "reject"
            ),
        )


@dataclass(frozen=True)
class Run:
    """Output, checkpoint and trigger configuration for a job. Reuse the same config to resume the job.

    If `interval_seconds` is set, the job runs until stopped; otherwise it stops once it has caught up.
    A running job closes its open windows after `idle_seconds` without input, by default one window length.
    `settings` are Spark SQL overrides for this job only. A batch with any row from the `last_rows` stream is
    the final batch, after which all windows close. `own` tracks every segment that the job writes.
    """

    folder: str
    interval_seconds: float | None = None
    disorder_seconds: int = 10
    idle_seconds: float | None = None
    settings: Mapping[str, str] = field(default_factory=dict)
    last_rows: DataFrame | None = None
    own: OutputFolderTracker = OutputFolderTracker(will_remove=False)

    def table(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def control(self, spark: SparkSession) -> ControlFolder:
        return ControlFolder(spark, self.table("control"))

    def watermarked(
        self, rows: DataFrame, time: str = "arrived_at", extra_seconds: int = 0
    ) -> DataFrame:
        """Add a watermark on `time`, delayed by `disorder_seconds + extra_seconds` unless a marker advances it."""
        delay_seconds = self.disorder_seconds + extra_seconds
        if self.last_rows is None:
            markers_df = self.control(rows.sparkSession).markers()
        else:
            markers_df = self.last_rows.select(lit(END_OF_TIME).alias("closed_until"))
        markers_df = markers_df.select(
            timestamp_micros(
                col("closed_until") + delay_seconds * MICROS_PER_SECOND
            ).alias("marked")
        )
        # The filter must reference the time column, or Spark would push it down below the watermark.
        return (
            rows.unionByName(
                markers_df.withColumn(time, col("marked")), allowMissingColumns=True
            )
            .withWatermark(time, f"{delay_seconds} seconds")
            .filter(f"NOT {time} <=> marked")
            .drop("marked")
        )

    def on_wall_clock(self, rows: DataFrame) -> DataFrame:
        """Add the batch's processing time as `processed_at` and set the watermark on it.

        An all-null heartbeat row is added every second so that windows close on time without further input.
        Drop heartbeats by filtering on an aggregated value: a filter on a key would be pushed below the watermark.
        """
        if self.interval_seconds is None:
            raise ValueError("windows on the wall clock need a run with an interval")
        heartbeats_df = rows.sparkSession.readStream.load(
            format="rate", rowsPerSecond=1, numPartitions=1
        ).select()
        timestamped_df = rows.unionByName(
            heartbeats_df, allowMissingColumns=True
        ).withColumn("processed_at", current_timestamp())
        return timestamped_df.withWatermark("processed_at", "0 seconds")

    def end_feed(self, spark: SparkSession) -> None:
        """Mark the job's next batch as final, after which all windows close; see `run_to_completion`."""
        self.control(spark).close_until(END_OF_TIME)

    def start(self, rows: DataFrame, sink: Sink) -> StreamingQuery:
        """Start a query that passes each batch to `sink`. An interrupted batch is retried with the same id on restart.

        Scratch data written by the sink is removed at the end of each batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                sink(batch_df, batch_id)

        return self._start(
            rows.sparkSession, rows.writeStream.foreachBatch(process_batch)
        )

    def start_on_closed(
        self, windows: DataFrame, arrivals: Arrivals | None, sink: Sink
    ) -> StreamingQuery:
        """Start a windowed aggregation like `start`, but pass `sink` only cached batches that close windows.

        `arrivals` can be None only for processing-time windows, where no row is late. Spark disables adaptive query
        execution for stateful streams. It is restored for the sink, to split skewed panes and size output files.
        """
        spark = windows.sparkSession
        aqe_settings = {
            _AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY),
            _AQE_CACHED_PLAN_KEY: "true",
        }
        control = self.control(spark)

        def process_windows(finalized_df: DataFrame, batch_id: int) -> None:
            # count() also evaluates the whole batch, which the state store requires even if the sink skips it.
            with cached(finalized_df), configured(
                finalized_df.sparkSession, aqe_settings
            ):
                if finalized_df.count():
                    sink(finalized_df, batch_id)

        if arrivals is None:
            return self.start(windows, process_windows)
        idle_timer = IdleTimer(
            control,
            arrivals.idle_seconds if self.idle_seconds is None else self.idle_seconds,
        )

        def process_windows_and_arrivals(batch_df: DataFrame, batch_id: int) -> None:
            filtered_df, observation = _filter_and_observe_batch(
                batch_df, self._watermark_before(spark, batch_id)
            )
            with idle_timer.paused(), cached(filtered_df) as rows:
                finalized_count, late_count, rejected_count = rows.agg(
                    count_if("is_closed"), count("late"), count("reject")
                ).first()
                with configured(rows.sparkSession, aqe_settings):
                    if rejected_count:
                        self._set_aside(rows, "reject", "quarantine", batch_id)
                    if late_count:
                        self._set_aside(rows, "late", "late", batch_id)
                        log.warning(
                            "%d rows came after their window was written; see %s",
                            late_count,
                            self.table("late"),
                        )
                    if finalized_count:
                        sink(rows.filter("is_closed").select(windows.columns), batch_id)
                if (open_until := observation.get["open_until"]) is not None:
                    control.note_open_until(open_until)
                    idle_timer.restart()

        combined_df = windows.unionByName(
            arrivals.as_columns(), allowMissingColumns=True
        )
        query = self.start(combined_df, process_windows_and_arrivals)
        if self.interval_seconds is not None:
            idle_timer.watch(query)
        return query

    def append_to(self, table: str, time: str) -> Sink:
        """Return a sink that appends each batch to one of the run's tables, partitioned by the date of `time`."""
        return lambda rows, batch_id: self.own.add(
            append_by_day(rows, self.table(table), batch_id, time)
        )

    def _set_aside(
        self, rows: DataFrame, struct_column: str, table: str, batch_id: int
    ) -> None:
        side_output_df = rows.filter(col(struct_column).isNotNull()).select(
            f"{struct_column}.*"
        )
        self.append_to(table, "arrived_at")(side_output_df.hint("rebalance"), batch_id)

    def _watermark_before(self, spark: SparkSession, batch_id: int) -> int:
        """Read the previous batch's watermark from the checkpoint, in epoch microseconds."""
        if not batch_id:
            return 0
        _, metadata, *_ = (
            Location(spark, self.table(f"checkpoint/offsets/{batch_id - 1}"))
            .read_text()
            .split("\n")
        )
        return json.loads(metadata)["batchWatermarkMs"] * 1000

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        if self.interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(self.interval_seconds * 1000)} milliseconds"
            )
        # A query copies the session's settings at startup, so they are overridden only while it starts.
        with _QUERY_START_LOCK, configured(
            spark, {**get_default_settings(spark), **self.settings, **REQUIRED_SETTINGS}
        ):
            return writer.option("checkpointLocation", self.table("checkpoint")).start()


def _filter_and_observe_batch(
    batch_df: DataFrame, watermark: int
) -> tuple[DataFrame, Observation]:
    """Return a batch's closed windows, late rows and rejects, plus an observation of its input's latest window end."""
    observation = Observation()
    is_late = col("reject").isNull() & (col("due") <= watermark)
    classified_df = batch_df.observe(
        observation, F.max("settled").alias("open_until")
    ).withColumns(
        {"is_closed": col("arrival").isNull(), "late": when(is_late, col("arrival"))}
    )
    return (
        classified_df.filter(
            "is_closed OR late IS NOT NULL OR reject IS NOT NULL"
        ).drop("arrival", "due", "settled"),
        observation,
    )


Job = Callable[[DataFrame, Run], StreamingQuery]
Wait = Callable[[StreamingQuery, Run], None]


def watch(
    query: StreamingQuery, poll_seconds: float = 1.0
) -> Iterator[list[StreamingQueryProgress]]:
    """Yield progress for newly completed batches until the query terminates. Closing the generator stops the query.

    A failure or interrupt is re-raised only after the batches completed before it have been yielded.
    """
    last_batch_id, terminated, failure = -1, False, None
    try:
        while not terminated:
            try:
                terminated = query.awaitTermination(poll_seconds)
            except (StreamingQueryException, KeyboardInterrupt) as error:
                query.stop()
                terminated, failure = True, error
            batches = [
                batch for batch in query.recentProgress if batch.batchId > last_batch_id
            ]
            if batches := [
                batch for batch in batches if "addBatch" in batch.durationMs
            ]:
                last_batch_id = batches[-1].batchId
                yield batches
    finally:
        query.stop()
    if failure is not None:
        raise failure


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates."""
    try:
        while not query.awaitTermination(1):
            pass
    finally:
        query.stop()


def drain_and_stop(spark: SparkSession, query: StreamingQuery, run: Run) -> None:
    """Stop a running job once its source has been idle long enough for all windows to be written."""
    try:
        query.processAllAvailable()
        while run.control(
            spark
        ).open_until() is not None and not query.awaitTermination(0.1):
            pass
        query.processAllAvailable()
    finally:
        query.stop()


def job_key(spark: SparkSession, number: int) -> str:
    """Prefix `number` with the query id to form a job-specific key that is stable across restarts. Call from a sink."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{number}"


def run_to_completion(
    stream_df: DataFrame,
    run: Run,
    start_job: Job,
    wait: Wait = lambda query, run: await_termination(query),
) -> None:
    """Process all remaining input from a bounded stream, then close all of the job's windows."""
    run = replace(run, interval_seconds=None)
    wait(start_job(stream_df, run), run)
    run.end_feed(stream_df.sparkSession)
    wait(start_job(stream_df, run), run)
