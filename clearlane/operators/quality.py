"""Data quality checks for missing columns, missing values, topic offset gaps and street name variants."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    max_by,
    min_by,
    struct,
)

from clearlane.functions.numbers import is_finite
from clearlane.functions.text import normalize_name
from clearlane.operators.cleaning import is_complete, is_mappable, is_trainable
from clearlane.operators.joins import join_group_aggregates, shared
from clearlane.sources.exports import Exports

# Gap detection levels: blocks of 2**20 offsets, then blocks of 2**42 offsets, then whole shards.
_OFFSET_BLOCKS = ("first_offset >> 20", "first_offset >> 42", "topic_shard")


def count_records_by_file(exports: Exports) -> DataFrame:
    """Return each file's missing columns, total record count, and counts of records valid for training and ingest."""
    counts = exports.records.groupBy("file_path").agg(
        count("*").alias("records"),
        count_if(is_trainable()).alias("training_records"),
        count_if(is_complete()).alias("complete_records"),
    )
    return exports.files.join(counts, "file_path", "left").fillna(0)


def audit_files(paths: DataFrame, exports: Exports) -> DataFrame:
    """Return the status ('ok', 'bad_header' or 'ignored') and record counts of each delivered `file_path`."""
    file_stats = count_records_by_file(exports).selectExpr(
        "*", "if(missing_columns IS NULL, 'ok', 'bad_header') AS status"
    )
    audit_df = (
        paths.join(file_stats, "file_path", "left")
        .fillna(0)
        .fillna({"status": "ignored"})
    )
    return audit_df.select(
        "file_path",
        "status",
        "missing_columns",
        "records",
        "training_records",
        "complete_records",
    )


def count_missing_values_by_city(reports: DataFrame) -> DataFrame:
    """Count missing values per city, along with the rows that pass the ingest and training cleaning rules."""
    return reports.groupBy("city").agg(
        count("*").alias("reports"),
        count_if(col("street").isNull()).alias("no_street"),
        count_if(~is_finite("severity")).alias("no_severity"),
        count_if(~is_finite("start_lat", "start_lng")).alias("no_position"),
        count_if(~is_finite("visibility_mi")).alias("no_visibility"),
        count_if(is_trainable()).alias("training_rows"),
        count_if(is_complete()).alias("ingest_rows"),
        count_if(is_mappable() & ~is_finite("visibility_mi")).alias(
            "lost_to_visibility"
        ),
    )


def find_name_variants(reports: DataFrame) -> DataFrame:
    """List the variants of street names with multiple spellings, using the most frequent one as `canonical`."""
    spellings = (
        reports.filter("street IS NOT NULL")
        .groupBy("street")
        .agg(count("*").alias("reports"))
    )
    spellings = spellings.withColumn("folded", normalize_name(col("street")))
    groups = spellings.groupBy("folded").agg(
        expr("min(struct(-reports, street)).street AS canonical"),
        F.sum("reports").alias("group_reports"),
        count("*").alias("spellings"),
    )
    variants = join_group_aggregates(
        spellings, groups.filter("spellings > 1"), ["folded"], "inner"
    )
    return variants.select("street", "folded", "canonical", "reports", "group_reports")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between captured messages in each shard.

    Topics have few shards, so this avoids sorting a whole shard in one task. Gaps are detected within blocks of
    offsets, then each block is collapsed to its first-to-last offset range and detection repeats on those ranges.
    """
    offset_ranges = messages.groupBy(
        "topic_shard", col("topic_offset").alias("first_offset")
    ).agg(F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at"))
    offset_ranges = offset_ranges.withColumn("last_offset", col("first_offset"))
    gap_candidates = []
    for block_expr in _OFFSET_BLOCKS:
        offset_ranges = offset_ranges.withColumn("block", expr(block_expr))
        block_window = Window.partitionBy("topic_shard", "block").orderBy(
            "first_offset"
        )
        prev_range = lag(struct("last_offset", "last_at")).over(block_window)
        gap_candidates.append(
            offset_ranges.select(
                "topic_shard", "first_offset", "first_at", prev_range.alias("before")
            )
        )
        offset_ranges = (
            shared(offset_ranges, "first_at", "last_at")
            .groupBy("topic_shard", "block")
            .agg(
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
                min_by("first_at", "first_offset").alias("first_at"),
                max_by("last_at", "last_offset").alias("last_at"),
            )
        )
    return (
        reduce(DataFrame.union, gap_candidates)
        .filter("before.last_offset + 1 < first_offset")
        .selectExpr(
            "topic_shard",
            "before.last_offset + 1 AS first_missing",
            "first_offset - 1 AS last_missing",
            "first_offset - 1 - before.last_offset AS missing",
            "before.last_at AS last_seen_at",
            "first_at AS resumed_at",
        )
    )
