"""An event archive that deduplicates reports across redeliveries and sender retries.

A retry can arrive arbitrarily late, so a state store could never safely evict a report. Deduplication keys
are stored in a table instead. That table is partitioned by send date, which all duplicates of a report
share, so a batch lists and reads only the partitions for its own dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from clearlane.functions.clock import utc_date
from clearlane.operators import codec
from clearlane.sources.daily import (
    DAY,
    append_by_day,
    compact,
    list_day_folders,
    with_day,
)
from clearlane.sources.scratch import cached
from clearlane.sources.store import read_days
from clearlane.sources.tables import MESSAGES
from clearlane.streaming.replay import replay
from clearlane.streaming.runner import Run

_VALUE_COLUMNS = (
    "message_id",
    "arrived_at",
    "sent_at",
    "street",
    "lat",
    "lon",
    "severity",
)
_EMPTY_ARCHIVE_SCHEMA = (
    "message_id bigint, arrived_at timestamp, sent_at timestamp, street string, lat double, lon double, "
    "severity double, supersedes bigint"
)


def _deduplicate_reports(df: DataFrame) -> DataFrame:
    deduped_df = (
        df.filter("valid")
        .groupBy("report_key")
        .agg(min_by(struct(*_VALUE_COLUMNS), "message_id").alias("first"))
    )
    return with_day(
        deduped_df.select("first.*", "report_key"), "coalesce(sent_at, arrived_at)"
    )


def _select_reports_to_upsert(reports: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Select new reports, and reports that supersede an archived duplicate by having a lower message ID."""
    matched_keys_df = keys_df.join(
        reports.select("report_key"), "report_key", "left_semi"
    )
    archived_ids_df = matched_keys_df.groupBy("report_key").agg(
        F.min("message_id").alias("supersedes")
    )
    return reports.join(archived_ids_df, "report_key", "left").filter(
        "supersedes IS NULL OR message_id < supersedes"
    )


def start_archiving(
    messages: DataFrame, run: Run, compact_every: int = 100
) -> StreamingQuery:
    """Write each report's first message to the `archive` table and invalid messages to `quarantine`.

    Messages are duplicates if they have the same ID, or the same payload and the same non-null `sent_at`.
    Every `compact_every` batches, the batch's key partitions are compacted so that lookups open few files.
    """
    dedup_key_expr = "if(sent_at IS NULL, string(message_id), concat(unix_micros(sent_at), ' ', payload))"
    report_key = f"unhex(sha2({dedup_key_expr}, 256)) AS report_key"
    decoded_df = codec.decode(messages).selectExpr(
        *_VALUE_COLUMNS,
        "valid",
        "reason",
        report_key,
        "if(valid, NULL, payload) AS payload",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        keys_table = run.table("keys")
        key_columns = (
            "report_key",
            "message_id",
            lit(batch_id).cast("long").alias("batch_id"),
        )
        with cached(batch_df), cached(_deduplicate_reports(batch_df)) as reports:
            run.append_to("quarantine", "arrived_at")(
                codec.select_invalid_messages(batch_df), batch_id
            )
            days = [
                day
                for (day,) in reports.select(col(DAY).cast("string"))
                .distinct()
                .collect()
            ]
            # A retried batch must ignore the keys written by its earlier attempt.
            keys_df = read_days(
                spark, keys_table, reports.select(*key_columns).schema, days
            ).filter(f"batch_id < {batch_id}")
            with cached(_select_reports_to_upsert(reports, keys_df)) as upserts_df:
                run.append_to("archive", "arrived_at")(
                    upserts_df.select(*_VALUE_COLUMNS, "supersedes"), batch_id
                )
                append_by_day(
                    upserts_df.select(*key_columns, DAY), keys_table, batch_id, None
                )
        if (batch_id + 1) % compact_every == 0:
            compact(spark, keys_table, ["report_key"], days, grace_seconds=0)

    return run.start(decoded_df, write_batch)


def read_archive(spark: SparkSession, run: Run) -> DataFrame:
    """Read the deduplicated archive, keeping the row with the lowest message ID for each report."""
    table = run.table("archive")
    archive_df = read_days(
        spark, table, None if list_day_folders(spark, table) else _EMPTY_ARCHIVE_SCHEMA
    )
    superseded_df = archive_df.filter("supersedes IS NOT NULL").select(
        col("supersedes").alias("message_id")
    )
    current_df = archive_df.join(superseded_df, "message_id", "left_anti")
    return current_df.select(
        "message_id", utc_date("arrived_at").alias("arrival_date"), *_VALUE_COLUMNS[1:]
    )


def message_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all stored messages through the archiving job and return the resulting archive."""
    return read_archive(spark, replay(spark, MESSAGES, data_dir, start_archiving))
