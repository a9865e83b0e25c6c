"""Row filters for each job. Numbers count as missing if null, NaN or infinite; streets only if null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from clearlane.functions.numbers import is_finite

REPORT_COLUMNS = ("street", "severity", "start_lat", "start_lng", "visibility_mi")


def is_trainable() -> Column:
    """Check for a street and a severity, the only fields required for training."""
    return col("street").isNotNull() & is_finite("severity")


def is_mappable() -> Column:
    return is_trainable() & is_finite("start_lat", "start_lng")


def is_complete() -> Column:
    """Check for all five fields required for ingestion, including visibility, which scoring does not use."""
    return is_mappable() & is_finite("visibility_mi")


def select_report_columns(reports: DataFrame) -> DataFrame:
    """Select the five columns sent by the ingest job."""
    return reports.select(*REPORT_COLUMNS)


def filter_complete_reports(reports: DataFrame) -> DataFrame:
    return reports.filter(is_complete())


def training_reports(reports: DataFrame) -> DataFrame:
    return reports.filter(is_trainable())


def filter_scorable_events(events: DataFrame) -> DataFrame:
    """Keep events that have the street, coordinates and severity required for scoring."""
    return events.filter(
        col("street").isNotNull() & is_finite("lat", "lon", "severity")
    )
