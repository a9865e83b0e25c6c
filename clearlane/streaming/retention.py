"""Retention for the long-running scoring job: expire old daily partitions and compact the rest.

Expired and superseded segments are hidden from readers immediately. After a grace period for in-flight
reads, those written by the current run are deleted. Segments from earlier runs are never deleted, only
moved to their partition's `_retired` folder for the storage owner to remove.
"""

import logging
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from clearlane.functions.clock import HOUR, utc_date
from clearlane.rules import DEFAULT_RULES, ScoringRules
from clearlane.session import run_concurrently
from clearlane.sources import daily
from clearlane.sources.folders import list_tree
from clearlane.sources.report_files import merge_report, read_entries
from clearlane.sources.scratch import materialize, create_small_df
from clearlane.sources.store import (
    append_batch,
    list_batch_ids,
    read_appended,
    read_days,
)
from clearlane.streaming.runner import Run

log = logging.getLogger(__name__)

# Maps each scoring output to the timestamp column that determines its daily partition.
OUTPUT_TIME_COLUMNS = {
    "decisions": "window_start",
    "metrics": "window_start",
    "report": "window_start",
    "late": "arrived_at",
    "quarantine": "arrived_at",
    "latency": "started_at",
}

_EXPIRY_LOG_SCHEMA = "output string, day date, last_batch bigint, pieces bigint"


@dataclass(frozen=True)
class Retention:
    """Retain `days` days ending on the latest decision date, plus any later days. If `days` is None, retain all."""

    days: int | None = None
    grace_seconds: float = daily.READER_GRACE_SECONDS
    file_bytes: int = daily.TARGET_FILE_BYTES

    def __post_init__(self) -> None:
        if self.days is not None and self.days < 1:
            raise ValueError("at least one day must be kept")

    def first_kept_day(self, spark: SparkSession, run: Run) -> date:
        decision_days = daily.list_non_empty_days(spark, run.table("decisions"))
        return (
            decision_days[-1] - timedelta(self.days - 1)
            if decision_days and self.days
            else date.min
        )


def expire_and_compact_outputs(
    spark: SparkSession,
    run: Run,
    retention: Retention,
    rules: ScoringRules = DEFAULT_RULES,
) -> None:
    """Expire and compact all outputs of a scoring job. Idempotent, and safe to call while the job is running."""
    cutoff_day = retention.first_kept_day(spark, run)
    expired_partitions = {
        (output, day): daily.get_day_summary(spark, run.table(output), day)
        for output in OUTPUT_TIME_COLUMNS
        for day in daily.list_non_empty_days(spark, run.table(output))
        if day < cutoff_day
    }
    if expired_partitions:
        log_entries = [(*key, *summary) for key, summary in expired_partitions.items()]
        log_table = run.table("expired")
        append_batch(
            create_small_df(spark, log_entries, _EXPIRY_LOG_SCHEMA),
            log_table,
            len(list_batch_ids(spark, log_table)),
        )
    for (output, day), summary in expired_partitions.items():
        daily.expire_day(spark, run.table(output), day, summary)
        log.info("%s of %s has expired", day, output)
    run_concurrently(
        spark,
        *(
            partial(_compact_and_vacuum, spark, run, output, retention, rules)
            for output in OUTPUT_TIME_COLUMNS
        ),
    )


@contextmanager
def tidying(
    spark: SparkSession,
    run: Run,
    retention: Retention,
    rules: ScoringRules = DEFAULT_RULES,
    every_seconds: float = HOUR,
) -> Iterator[None]:
    """Expire and compact outputs periodically in a background thread, and once more when the block exits normally."""
    stop_event = threading.Event()

    def run_maintenance_loop() -> None:
        while not stop_event.wait(every_seconds):
            try:
                expire_and_compact_outputs(spark, run, retention, rules)
            except Exception:
                log.exception(
                    "could not tidy %s; scoring goes on, and tidying will be tried again",
                    run.folder,
                )

    with ThreadPoolExecutor(1) as pool:
        pool.submit(run_maintenance_loop)
        try:
            yield
        finally:
            stop_event.set()
    expire_and_compact_outputs(spark, run, retention, rules)


def read_expiry_log(spark: SparkSession, run: Run) -> DataFrame:
    """Return each expired output and day with its segment count at expiry. Late rows can make a day expire again."""
    return read_appended(spark, run.table("expired"), _EXPIRY_LOG_SCHEMA).distinct()


def run_expiry(
    spark: SparkSession,
    run: Run,
    retention: Retention,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Expire and compact outputs, returning before/after item counts and current storage use per output and day."""
    cutoff_day = retention.first_kept_day(spark, run)
    counts_before_df = _count_items(spark, run, rules, "items_before")
    expire_and_compact_outputs(spark, run, retention, rules)
    storage_stats = [
        (output, day, day < cutoff_day, *_get_data_file_stats(spark, folder))
        for output in OUTPUT_TIME_COLUMNS
        for day, folder in daily.get_folders_by_day(spark, run.table(output)).items()
    ]
    storage_stats = create_small_df(
        spark,
        storage_stats,
        "output string, day date, expired boolean, files bigint, bytes bigint",
    )
    counts_df = counts_before_df.join(
        _count_items(spark, run, rules, "items_after"), ["output", "day"], "left"
    ).fillna(0)
    columns = (
        "output",
        "day",
        "expired",
        "items_before",
        "items_after",
        "files",
        "bytes",
    )
    return counts_df.join(storage_stats, ["output", "day"]).select(*columns)


def _compact_and_vacuum(
    spark: SparkSession,
    run: Run,
    output: str,
    retention: Retention,
    rules: ScoringRules,
) -> None:
    table = run.table(output)
    if output == "report":
        rewrite = partial(merge_report, spark, table, rules, retention.file_bytes)
    else:
        sort_columns = {
            "decisions": [*rules.pane, "street"],
            "metrics": rules.pane,
        }.get(output, [OUTPUT_TIME_COLUMNS[output]])
        rewrite = partial(daily.merge_sorted, spark, sort_columns, retention.file_bytes)
    run.own.add(daily.merge_days(spark, table, rewrite))
    for segment in daily.find_superseded_segments(
        spark, table, retention.grace_seconds
    ):
        if segment in run.own:
            run.own.remove(spark, segment)
        else:
            daily.retire_segment(spark, segment)


def _count_items(
    spark: SparkSession, run: Run, rules: ScoringRules, count_column: str
) -> DataFrame:
    def read_item_dates(output: str) -> DataFrame:
        table = run.table(output)
        time_column = OUTPUT_TIME_COLUMNS[output]
        if output == "report":
            items_df = read_entries(
                spark, table, daily.list_active_segments(spark, table), rules
            )
        else:
            items_df = read_days(spark, table, f"{time_column} timestamp")
        return items_df.select(
            lit(output).alias("output"), utc_date(time_column).alias("day")
        )

    items_df = reduce(DataFrame.union, map(read_item_dates, OUTPUT_TIME_COLUMNS))
    return materialize(
        items_df.groupBy("output", "day").agg(count("*").alias(count_column))
    )


def _get_data_file_stats(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the count and total bytes of the data files (`part-*`) under a folder, recursively."""
    files = list_tree(spark, folder).sizes.items()
    sizes = [
        size for path, size in files if path.rpartition("/")[2].startswith("part-")
    ]
    return len(sizes), sum(sizes)
