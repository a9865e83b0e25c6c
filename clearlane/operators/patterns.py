"""Traffic patterns in the report archive, by time of week and by visibility."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, weekday, when

from clearlane.functions.clock import utc_date, utc_hour
from clearlane.functions.loads import training_load
from clearlane.functions.numbers import is_finite
from clearlane.operators.cleaning import training_reports
from clearlane.operators.features import aggregate_loads

# Exclusive upper bound of each visibility band, in miles. Values at or above the last bound are '10_plus'.
VISIBILITY_BANDS = {"unknown": 0, "under_1": 1, "1_to_3": 3, "3_to_10": 10}


def compute_weekly_profile(reports: DataFrame) -> DataFrame:
    """Compute each street's typical load and share of its reports by UTC weekday (1 is Monday) and hour."""
    dated_reports = (
        training_reports(reports)
        .filter("start_time IS NOT NULL")
        .withColumn("day", utc_date("start_time"))
    )
    hourly_stats = dated_reports.groupBy(
        "street",
        (weekday("day") + 1).alias("weekday"),
        utc_hour("start_time").alias("hour"),
    ).agg(
        count("*").alias("reports"),
        count_distinct("day").alias("active_days"),
        avg("severity").alias("avg_severity"),
        training_load("sum(severity)", "count(*)").alias("traffic_load"),
    )
    # Window partitions stay small: each street has at most 168 rows, regardless of its report count.
    return hourly_stats.withColumn(
        "report_share",
        col("reports") / F.sum("reports").over(Window.partitionBy("street")),
    )


def visibility_band() -> Column:
    band = when(~is_finite("visibility_mi"), "unknown")
    for name, upper_bound in VISIBILITY_BANDS.items():
        band = band.when(col("visibility_mi") < upper_bound, name)
    return band.otherwise("10_plus")


def compute_severity_by_visibility(reports: DataFrame) -> DataFrame:
    """Compute the mean severity per visibility band and its excess over the same streets' overall means."""
    street_band_loads = aggregate_loads(
        reports, "street", visibility_band().alias("band")
    )

    # Window partitions stay small: each street has at most five rows, one per band.
    street_window = Window.partitionBy("street")
    baseline_severity = F.sum("severity_sum").over(street_window) / F.sum(
        "vehicle_count"
    ).over(street_window)
    return (
        street_band_loads.withColumn("usual", baseline_severity)
        .groupBy("band")
        .agg(
            F.sum("vehicle_count").alias("reports"),
            count("*").alias("streets"),
            expr("sum(severity_sum) / sum(vehicle_count) AS avg_severity"),
            expr(
                "sum(severity_sum - usual * vehicle_count) / sum(vehicle_count) AS avg_excess"
            ),
        )
    )
