"""Simulated ingest of stored reports in fixed-size batches, one batch per interval.

Batches are assigned before cleaning, so incomplete reports still count toward the batch size.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from clearlane.operators.cleaning import filter_complete_reports, is_complete
from clearlane.operators.ranking import with_row_index


@dataclass(frozen=True)
class Pace:
    batch_rows: int = 20
    interval_seconds: int = 5
    origin: datetime = datetime(2024, 1, 1, tzinfo=UTC)

    def __post_init__(self) -> None:
        if (
            self.batch_rows < 1
            or self.interval_seconds < 0
            or self.origin.tzinfo is None
        ):
            raise ValueError(
                f"a pace needs a positive batch size, an interval of 0 or more and a time zone: {self}"
            )


LIVE_PACE = Pace()


def with_arrival_times(indexed_reports: DataFrame, pace: Pace = LIVE_PACE) -> DataFrame:
    """Filter to complete reports and derive `arrived_at` from `seq`, the row index among all reports."""
    epoch_seconds_sql = f"{int(pace.origin.timestamp())}L + (seq div {pace.batch_rows}) * {pace.interval_seconds}"
    return filter_complete_reports(indexed_reports).withColumn(
        "arrived_at", expr(f"timestamp_seconds({epoch_seconds_sql})")
    )


def build_batch_ledger(reports: DataFrame, pace: Pace = LIVE_PACE) -> DataFrame:
    """Return one row per batch, numbered from 1, with its first report ID and row counts before and after cleaning."""
    indexed_reports = with_row_index(
        reports.select("report_id", is_complete().alias("complete")),
        ["report_id"],
        "seq",
    )
    return indexed_reports.groupBy(
        expr(f"seq div {pace.batch_rows} + 1").alias("batch")
    ).agg(
        F.min("report_id").alias("first_report_id"),
        count("*").alias("rows_read"),
        count_if("complete").alias("records"),
    )
