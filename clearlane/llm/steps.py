"""Materialize intermediate results and free the disk space used to compute them."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from clearlane.session import configured
from clearlane.sources.scratch import (
    materialize,
    materialize_measuring,
    create_scratch_folder,
    scratch_scope,
)

# Shuffle files are not read after a step is materialized, but by default they remain until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store_step(rows: DataFrame) -> DataFrame:
    """Write rows to the shared scratch folder so they survive executor loss, and return the stored DataFrame."""
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and compute aggregate metrics in the same pass."""
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_measuring(rows, **metrics)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate results it stored."""
    output_path = create_scratch_folder(spark, "outcome")
    with scratch_scope(), configured(spark, _SHUFFLE_CLEANUP_CONF):
        result_df = compute()
        result_df.write.mode("append").parquet(output_path)
    return spark.read.schema(result_df.schema).parquet(output_path)
