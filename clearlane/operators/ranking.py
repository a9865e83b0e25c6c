"""Row numbering and ranking without shuffling a whole table or group into a single partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from clearlane.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so even a large group shuffles only a few rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row index, either globally or within each group of `keys`.

    Range partitioning distributes the sorted rows evenly, splitting large groups across partitions.
    Rows are numbered within each partition and offset by a running sum of partition sizes. The partitions
    are materialized because their boundaries are sampled and must not change if a task is retried.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_sizes = partitioned_df.groupBy(*keys, "slice").agg(
        count("*").alias("size"), F.min("serial").alias("first_serial")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("slice")
    ) - col("size")
    offsets = partition_sizes.select(
        *keys, "slice", (preceding_count - col("first_serial")).alias("shift")
    )
    # Without keys there is one offset per shuffle partition regardless of table size, so broadcasting is safe.
    joined_df = partitioned_df.join(
        offsets if keys else broadcast(offsets), [*keys, "slice"]
    )
    return joined_df.select(
        *df.columns, (col("serial") + col("shift")).alias(output_col)
    )


def with_prefix_sum(
    df: DataFrame,
    bucket_col: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of `value_col`, ordered by bucket and then `order_by` (must be unique per bucket)."""
    bucket_totals = df.groupBy(bucket_col).agg(F.sum(value_col).alias("total"))
    offsets = bucket_totals.select(
        bucket_col,
        (F.sum("total").over(Window.orderBy(bucket_col)) - col("total")).alias("shift"),
    )
    local_prefix_sum = F.sum(value_col).over(
        Window.partitionBy(bucket_col).orderBy(*order_by)
    ) - col(value_col)
    return df.join(offsets, bucket_col).select(
        *df.columns, (local_prefix_sum + col("shift")).alias(output_col)
    )


def get_distinct_values_at(
    df: DataFrame, column: str, get_positions: Callable[[int], Sequence[int]]
) -> list:
    """Return the sorted distinct values at `get_positions(distinct_count)`, with None for out-of-range positions."""
    indexed_df = with_row_index(df.select(column).distinct(), [column], "position")
    positions = get_positions(indexed_df.count())
    values_by_position = dict(
        indexed_df.filter(col("position").isin(positions))
        .select("position", column)
        .collect()
    )
    return [values_by_position.get(position) for position in positions]
