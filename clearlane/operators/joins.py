"""Helpers for joining aggregates back to their source rows while avoiding repeated scans and data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline_outer, spark_partition_id, struct


def join_group_aggregates(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join an aggregate with one or a few rows per group back to the source rows.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle, but an
    aggregate is already partitioned by its keys. Packing the join keys into a struct forces that
    shuffle, and leading with their hash keeps the sort fast. Spark decides from the aggregate's size
    whether to use a broadcast join instead.
    """
    keys_sql = ", ".join(keys)
    join_keys = {
        "group_hash": expr(f"xxhash64({keys_sql})"),
        "group_key": expr(f"struct({keys_sql})"),
    }
    return (
        df.withColumns(join_keys)
        .join(agg_df.withColumns(join_keys).drop(*keys), list(join_keys), how)
        .drop(*join_keys)
    )


def shared(agg_df: DataFrame, *measure_cols: str) -> DataFrame:
    """Enable exchange reuse for an aggregate that feeds several branches of a query plan.

    Spark reuses a shuffle only if all branches read the same columns from it. This always-true filter
    references the measure columns, so no branch can prune one and trigger another scan of the input.
    """
    return agg_df.filter(f"hash({', '.join(measure_cols)}) >= {-(2**31)}")


def compute_once(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Evaluate `transform(df)` once for all branches of a streaming plan. Use when recomputing costs more than spilling.

    Streaming DataFrames cannot be cached, so branches can only share an exchange. This one preserves partitions:
    each task writes one shuffle block, which Spark reads locally when possible. Rows stay colocated, so they
    are partially aggregated before any shuffle by key. Exchange reuse requires identical child plans, so
    each row is packed into a single value to block predicate and projection pushdown.
    """
    packed_row = array(struct("*")).alias("packed")
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    transformed_df = transform(df.select(packed_row).select(inline_outer("packed")))
    shuffled_df = transformed_df.select(
        spark_partition_id().alias("task"), packed_row
    ).repartitionById(num_partitions, "task")
    return shuffled_df.select(inline_outer("packed"))
