"""Deterministic sampling based on a seeded hash of each row's key, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, regexp_extract

SEED = 42
FRACTION = 0.1
CAP = 50_000


def with_sample_hash(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add the sample hash `draw`, the hexadecimal MD5 of the seed and key. Null keys hash as empty strings."""
    return df.withColumn(
        "draw", expr(f"md5(concat('{seed:d}:', coalesce(string({key}), '')))")
    )


def is_sampled(fraction: float = FRACTION) -> Column:
    """Return a predicate that is true when `draw` falls in the lowest `fraction` of the hash range."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    threshold = round(fraction * 16**8)
    return lit(True) if threshold == 16**8 else expr(f"draw < '{threshold:08x}'")


def sample_by_hash(
    df: DataFrame, key: str, fraction: float = FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample about `fraction` of the rows and add `draw`. Adding input rows never removes a sampled row."""
    return with_sample_hash(df, key, seed).filter(is_sampled(fraction))


def limit_by_hash(
    hashed_df: DataFrame, max_rows: int = CAP, ties: Sequence[str] = ()
) -> DataFrame:
    """Return the `max_rows` rows with the smallest sample hashes, or all rows if there are fewer.

    A plain limit would send `max_rows` rows from every partition to a single task. To avoid that, pre-filter
    using a histogram of hash prefixes (at most 481 bins) to find the lowest threshold that keeps enough rows.
    """
    prefix_counts = hashed_df.groupBy(
        regexp_extract("draw", "^0*.", 0).alias("magnitude")
    ).count()
    cumulative_count = 0
    for prefix, count in sorted(prefix_counts.collect()):
        if cumulative_count >= max_rows:
            hashed_df = hashed_df.filter(f"draw < '{prefix}'")
            break
        cumulative_count += count
    return hashed_df.orderBy("draw", *ties).limit(max_rows)


def union_by_origin(**samples: DataFrame) -> DataFrame:
    """Union samples by column name, setting `origin` to each sample's keyword. Does not deduplicate."""
    union_df, *remaining_dfs = (
        df.select(lit(origin).alias("origin"), "*") for origin, df in samples.items()
    )
    for sample_df in remaining_dfs:
        union_df = union_df.unionByName(sample_df)
    return union_df
