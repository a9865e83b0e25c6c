"""Ingestion: publishing or loading CSV exports, decoding messages into events, and data quality checks."""

import logging

from pyspark.sql import DataFrame, SparkSession

from clearlane.operators import codec, pacing, quality
from clearlane.operators.cleaning import REPORT_COLUMNS, filter_complete_reports
from clearlane.operators.ranking import with_row_index
from clearlane.sources.channels import Channel
from clearlane.sources.exports import Exports, list_files, parse_exports, read_exports
from clearlane.sources.scratch import cached, create_scratch_folder
from clearlane.sources.store import replace_table
from clearlane.sources.tables import CSV_LINES, MESSAGES, REPORTS

log = logging.getLogger(__name__)


def report_missing_columns(exports: Exports, table: str | None = None) -> None:
    """Log each file that is missing required columns, and write the list to `table` if provided."""
    invalid_files = exports.files.filter("missing_columns IS NOT NULL")
    for path, columns in (
        replace_table(invalid_files, table) if table else invalid_files
    ).toLocalIterator():
        log.warning("%s lacks %s, so none of its records is complete", path, columns)


def publish_exports(
    exports: Exports,
    channel: Channel,
    key: str | None = None,
    bad_files: str | None = None,
) -> int:
    """Publish each complete record as a JSON message and return the number published."""
    report_missing_columns(exports, bad_files)
    num_published = channel.publish(
        codec.encode_reports(filter_complete_reports(exports.records)), key
    )
    log.info("sent %d records", num_published)
    return num_published


def run_ingest(
    spark: SparkSession,
    folder: str,
    channel: Channel,
    multiline: bool = False,
    bad_files: str | None = None,
) -> int:
    """Publish the complete records from all CSV files under `folder`."""
    return publish_exports(
        read_exports(spark, folder, multiline), channel, bad_files=bad_files
    )


def run_export_load(
    spark: SparkSession, folder: str, table: str, multiline: bool = False
) -> DataFrame:
    """Load all CSV files under `folder` into one typed table, regardless of each file's column order.

    With `multiline`, quoted fields can span lines, and the table includes the free-text `note` column.
    """
    exports = read_exports(spark, folder, multiline, with_note=multiline)
    return replace_table(exports.records.drop("line_order"), table)


def run_export_audit(
    spark: SparkSession, folder: str, table: str, multiline: bool = False
) -> DataFrame:
    """Audit the files under `folder` as in `csv_file_audit` and write the result to `table`."""
    return replace_table(
        quality.audit_files(
            list_files(spark, folder), read_exports(spark, folder, multiline)
        ),
        table,
    )


def run_decoding(
    messages: DataFrame, output: str, on_invalid: codec.OnInvalid = "quarantine"
) -> tuple[DataFrame, DataFrame]:
    """Write valid messages to the `events` table and invalid ones to `quarantine`, and return both."""
    decoded = codec.decode(messages, on_invalid)
    with cached(
        decoded.selectExpr("* EXCEPT (payload)", "if(valid, NULL, payload) AS payload")
    ) as decoded:
        events = replace_table(codec.select_valid_events(decoded), f"{output}/events")
        return events, replace_table(
            codec.select_invalid_messages(decoded), f"{output}/quarantine"
        )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw message, with either its typed event fields or its quarantine reason."""
    events, quarantine = run_decoding(
        MESSAGES.read(spark, data_dir), create_scratch_folder(spark, "decoding")
    )
    accepted = events.selectExpr(
        "event_id AS message_id", "true AS valid", "street", "lat", "lon", "severity"
    )
    rejected = quarantine.selectExpr("message_id", "false AS valid", "reason")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit CSV exports before ingestion: which files are read, their missing columns, and the records retained."""
    lines = CSV_LINES.read(spark, data_dir)
    return quality.audit_files(
        lines.select("file_path").distinct(), parse_exports(lines)
    )


def ingest_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that pass cleaning in each ingest batch of 20 archived reports."""
    return pacing.build_batch_ledger(REPORTS.read(spark, data_dir))


def backfill_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archived reports with their ingest batch's arrival time so they can be windowed like a stream."""
    reports = REPORTS.read(spark, data_dir).select("report_id", *REPORT_COLUMNS)
    return pacing.with_arrival_times(
        with_row_index(reports, ["report_id"], "seq")
    ).selectExpr(
        "report_id",
        "seq",
        "arrived_at",
        "street",
        "start_lat AS lat",
        "start_lng AS lon",
        "severity",
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topic offset ranges that were never captured, e.g. because a job restarted from the latest offset."""
    return quality.find_offset_gaps(MESSAGES.read(spark, data_dir))


def report_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city, count missing values and the reports retained by ingestion and by training."""
    return quality.count_missing_values_by_city(REPORTS.read(spark, data_dir))


def street_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a street's load, and map each to the most common spelling."""
    return quality.find_name_variants(REPORTS.read(spark, data_dir))
