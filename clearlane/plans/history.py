"""Compaction of the streaming scoring job's small output files into daily partitions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from clearlane.functions.clock import utc_date
from clearlane.model import HIGH
from clearlane.operators.scoring import decision_schema
from clearlane.rules import DEFAULT_RULES, ScoringRules
from clearlane.sources.daily import (
    TARGET_FILE_BYTES,
    READER_GRACE_SECONDS,
    compact,
    count_merged_segments,
)
from clearlane.sources.scratch import create_small_df
from clearlane.sources.store import read_days

log = logging.getLogger(__name__)


def run_decision_compaction(
    spark: SparkSession,
    table: str,
    rules: ScoringRules = DEFAULT_RULES,
    file_bytes: int = TARGET_FILE_BYTES,
    grace_seconds: float = READER_GRACE_SECONDS,
) -> DataFrame:
    """Compact a stream's decision table in place and return post-compaction statistics for each date."""
    num_dates = compact(
        spark,
        table,
        [*rules.pane, "street"],
        file_bytes=file_bytes,
        grace_seconds=grace_seconds,
    )
    log.info("rewrote %d dates of %s", num_dates, table)

    decisions = read_days(spark, table, decision_schema(rules))
    decision_date = utc_date("window_start").alias("decision_date")
    decision_stats = decisions.groupBy(decision_date).agg(
        count("*").alias("decisions"),
        count_distinct(*rules.pane).alias("panes"),
        count_distinct("street").alias("streets"),
        count_if(col("level") == HIGH).alias("high_decisions"),
        sum(count(name) for name in rules.alternative_columns).alias("offers"),
        F.sum("load").alias("total_load"),
    )
    files = decisions.select(
        decision_date, "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    file_stats = files.groupBy("decision_date").agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )
    segment_counts = create_small_df(
        spark,
        count_merged_segments(spark, table).items(),
        "decision_date date, pieces bigint",
    )
    return segment_counts.join(decision_stats, "decision_date").join(
        file_stats, "decision_date"
    )
