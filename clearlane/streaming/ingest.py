"""Streaming ingestion: rate-limited report publishing, watching for new exports, and topic capture."""

import logging
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clearlane.operators.cleaning import (
    REPORT_COLUMNS,
    filter_complete_reports,
    select_report_columns,
)
from clearlane.operators.codec import encode_reports, decode_reports
from clearlane.operators.quality import count_records_by_file
from clearlane.plans.ingest import publish_exports
from clearlane.sources.channels import (
    PUBLICATION,
    Channel,
    MessageFolder,
    StartPosition,
    stream_parquet,
)
from clearlane.sources.exports import SUFFIX, Exports, read_exports
from clearlane.sources.folders import FileTree, chunk_files, walk_tree
from clearlane.sources.ledger import MAX_LOOKUP, Ledger
from clearlane.sources.scratch import cached, create_scratch_folder, create_small_df
from clearlane.sources.store import append_batch, read_appended
from clearlane.sources.tables import MESSAGES, REPORTS
from clearlane.streaming.runner import Run, await_termination, job_key

log = logging.getLogger(__name__)

# Maximum number of reports per batch when publishing the archive.
ARCHIVE_ROWS_PER_TRIGGER = 8_000

# Approximate number of spool files encoded per pass when there is no trigger interval.
_FILES_PER_PASS = 256

_CLAIMS_SCHEMA = "file_path string, size bigint"


def start_paced_publishing(
    reports: DataFrame,
    run: Run,
    channel: Channel,
    rows_per_file: int,
    files_per_instalment: int = 1,
) -> StreamingQuery:
    """Publish stored reports in batches of at most `rows_per_file * files_per_instalment`, one per trigger interval.

    Spark rate-limits file streams by whole files, so on the first start the complete reports are spooled
    into files of bounded size. A restart resumes from the same spool.

    The overhead of one Spark job per batch would far exceed the cost of its rows. So if the run has no trigger
    interval and the channel is a message folder, many batches are encoded in one pass and published file by file.
    """
    if rows_per_file < 1 or files_per_instalment < 1:
        raise ValueError("an instalment must hold at least one row")
    spark = reports.sparkSession
    complete_df = filter_complete_reports(select_report_columns(reports))
    append_batch(complete_df, run.table("spool"), 0, maxRecordsPerFile=rows_per_file)
    is_folder = isinstance(channel, MessageFolder)
    batches_per_pass = (
        max(_FILES_PER_PASS // files_per_instalment, 1)
        if is_folder and run.interval_seconds is None
        else 1
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        sent_count = channel.publish(
            encode_reports(batch_df, PUBLICATION), key := job_key(spark, batch_id)
        )
        row_counts = channel.parcel_sizes(spark, key) if is_folder else [sent_count]
        for number, offset in enumerate(
            range(0, len(row_counts), files_per_instalment),
            batch_id * batches_per_pass + 1,
        ):
            log.info(
                "instalment %d: sent %d records",
                number,
                sum(row_counts[offset : offset + files_per_instalment]),
            )

    spool_df = stream_parquet(
        spark,
        run.table("spool"),
        complete_df.schema,
        max_files=batches_per_pass * files_per_instalment,
    )
    return run.start(
        spool_df.selectExpr("*", f"_metadata.file_name AS {PUBLICATION}"), publish_batch
    )


def start_export_watch(
    spark: SparkSession,
    folder: str,
    run: Run,
    channel: Channel,
    files_per_batch: int = 1_000,
    multiline: bool = False,
) -> StreamingQuery:
    """Publish each new CSV file under a folder once and record it in the `ledger` table.

    Files must be fully written when they appear. Spark's file source skips hidden files, so the directory tree
    is listed on every trigger instead. The watcher keeps one hash per folder and only looks up files in changed
    folders, in chunks of bounded size. Each batch of new files is recorded in `claims` before it is published,
    so after a crash the same batch is retried with the same idempotency key.
    """
    ledger, processed_digests = Ledger(spark, run.table("ledger")), set()

    def publish_file_batch(session: SparkSession, batch_files: FileTree) -> None:
        exports = read_exports(session, batch_files, multiline)
        with cached(exports.records.select("file_path", *REPORT_COLUMNS)) as records_df:
            exports = Exports(exports.files, records_df)
            publish_exports(exports, channel, job_key(spark, ledger.lots))
            ledger.add_lot(
                count_records_by_file(exports).selectExpr(
                    "file_path", "records", "complete_records AS published"
                )
            )

    def publish_pending_files(session: SparkSession, files: FileTree) -> None:
        processed_paths = ledger.finished_among(files.sizes)
        while pending_files := [
            (path, size)
            for path, size in files.sizes.items()
            if path not in processed_paths
        ]:
            candidates_df = create_small_df(
                session, pending_files[:files_per_batch], _CLAIMS_SCHEMA
            )
            claimed_files = dict(
                append_batch(candidates_df, run.table("claims"), ledger.lots).collect()
            )
            publish_file_batch(session, FileTree(files.root, claimed_files))
            processed_paths.update(claimed_files)

    def publish_new_files(trigger_df: DataFrame, _: int) -> None:
        nonlocal processed_digests
        current_digests = set()

        def has_changed(files: FileTree) -> bool:
            current_digests.add(
                digest := sha256("\0".join(files.sizes).encode()).digest()
            )
            return digest not in processed_digests

        for chunk in chunk_files(
            filter(has_changed, walk_tree(spark, folder, SUFFIX)), MAX_LOOKUP
        ):
            publish_pending_files(trigger_df.sparkSession, chunk)
        processed_digests = current_digests

    trigger_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return run.start(trigger_stream, publish_new_files)


def read_ledger(spark: SparkSession, run: Run) -> DataFrame:
    """Read the ledger of files that the export watcher has processed."""
    return Ledger(spark, run.table("ledger")).read()


def start_capture(
    spark: SparkSession, channel: Channel, run: Run, start: StartPosition = "latest"
) -> StreamingQuery:
    """Copy a channel's raw messages to the `messages` table, starting from the latest or earliest position."""
    return run.start(
        channel.subscribe(spark, run.folder, start),
        run.append_to("messages", "arrived_at"),
    )


def read_captured(spark: SparkSession, run: Run) -> DataFrame:
    return read_appended(spark, run.table("messages"), MESSAGES.schema)


def rate_limited_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive, at most 8,000 messages at a time to avoid overloading consumers, and return them decoded."""
    reports = REPORTS.read(spark, data_dir)
    run = Run(create_scratch_folder(spark, "publishing"))
    channel = MessageFolder(run.table("messages"))
    await_termination(
        start_paced_publishing(reports, run, channel, ARCHIVE_ROWS_PER_TRIGGER)
    )
    return decode_reports(channel.read(spark))


def message_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored messages, unparsed, as received by a subscriber starting from the earliest position."""
    run = Run(create_scratch_folder(spark, "capture"))
    await_termination(
        start_capture(spark, MessageFolder(MESSAGES.path(data_dir)), run, "earliest")
    )
    return read_captured(spark, run).select("message_id", "payload")
