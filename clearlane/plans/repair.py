"""Imputation for reports that ingestion would drop, using the nearest report's street and the city's latest visibility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from clearlane.functions.clock import HOUR
from clearlane.functions.numbers import is_finite
from clearlane.operators.cleaning import REPORT_COLUMNS, is_complete
from clearlane.operators.nearest import find_latest_donors, find_nearest_donors
from clearlane.sources.scratch import materialize, create_scratch_folder
from clearlane.sources.store import replace_table
from clearlane.sources.tables import REPORTS

MAX_METRES = 100.0
MAX_AGE_SECONDS = HOUR


def impute_missing_values(
    reports: DataFrame,
    max_metres: float = MAX_METRES,
    max_age_seconds: int = MAX_AGE_SECONDS,
) -> DataFrame:
    """Return the incomplete reports with imputed values, and the donor ids in `street_from` and `visibility_from`.

    Street is imputed from the nearest report that has one, and visibility from the city's latest reading at or
    before the report's start time. Ties are broken by lowest report id. Imputed values are never propagated,
    and existing values are never overwritten. A missing visibility that cannot be imputed is set to null.
    """
    if max_metres < 0 or max_age_seconds < 0:
        raise ValueError("the greatest distance and age must not be negative")
    has_street = col("street").isNotNull()
    has_visibility = is_finite("visibility_mi")
    locations = reports.selectExpr(
        "report_id", "street", "start_lat AS lat", "start_lng AS lon"
    )
    locations = locations.filter("abs(lat) <= 90 AND abs(lon) <= 180").withColumn(
        "donor", struct("report_id", "street")
    )
    street_donors = find_nearest_donors(
        locations.filter(~has_street), locations.filter(has_street), max_metres
    )

    readings = reports.withColumn("donor", struct("report_id", "visibility_mi"))
    join_keys = ["city", "start_time"]
    visibility_donors = find_latest_donors(
        readings.filter(~has_visibility),
        readings.filter(has_visibility),
        *join_keys,
        max_age_seconds,
    )

    incomplete = reports.filter(~is_complete()).join(
        visibility_donors.withColumnRenamed("donor", "reading"), join_keys, "left"
    )
    incomplete = incomplete.join(
        street_donors.toDF("start_lat", "start_lng", "neighbour"),
        ["start_lat", "start_lng"],
        "left",
    )
    imputed_columns = {
        "street": coalesce("street", "neighbour.street"),
        "visibility_mi": when(has_visibility, col("visibility_mi")).otherwise(
            col("reading.visibility_mi")
        ),
        "street_from": when(~has_street, col("neighbour.report_id")),
        "visibility_from": when(~has_visibility, col("reading.report_id")),
    }
    return incomplete.withColumns(imputed_columns).select(
        *reports.columns, "street_from", "visibility_from"
    )


def run_repair(
    reports: DataFrame,
    output: str,
    max_metres: float = MAX_METRES,
    max_age_seconds: int = MAX_AGE_SECONDS,
) -> tuple[DataFrame, DataFrame]:
    """Write and return the `reports` table, which can be published like the archive, and the `incomplete` table.

    Each row has a `status`: 'complete', 'repaired' or 'incomplete'. Incomplete rows list their missing fields in `lacks`.
    """
    status = when(is_complete(), "repaired").otherwise("incomplete")
    imputed = materialize(
        impute_missing_values(reports, max_metres, max_age_seconds).withColumn(
            "status", status
        )
    )
    complete = reports.filter(is_complete()).withColumn("status", lit("complete"))
    valid = imputed.filter("status = 'repaired'").unionByName(
        complete, allowMissingColumns=True
    )

    presence_checks = {
        name: col(name).isNotNull() if name == "street" else is_finite(name)
        for name in REPORT_COLUMNS
    }
    missing_fields = concat_ws(
        ",", *(when(~is_present, name) for name, is_present in presence_checks.items())
    )
    incomplete = imputed.filter("status = 'incomplete'").withColumn(
        "lacks", missing_fields
    )
    return replace_table(valid, f"{output}/reports"), replace_table(
        incomplete, f"{output}/incomplete"
    )


def repair_incomplete_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's street and visibility after imputation, with the donor report ids and repair status."""
    valid, incomplete = run_repair(
        REPORTS.read(spark, data_dir), create_scratch_folder(spark, "repair")
    )
    columns = (
        "report_id",
        "street",
        "visibility_mi",
        "street_from",
        "visibility_from",
        "status",
    )
    return valid.select(*columns).union(incomplete.select(*columns))
