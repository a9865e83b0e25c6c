"""Spark settings for streaming jobs, applied to the session only while a query starts."""

from pyspark.sql import SparkSession

# Required for correctness: the global watermark is the minimum across inputs, no-data batches can close
# windows, and late rows are identified using the previous batch's watermark.
REQUIRED_SETTINGS = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.sql.streaming.statefulOperator.allowMultiple": "true",
}

_DEFAULTS = {
    # RocksDB keeps state off the heap and can spill it to disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle to reduce skew, so one task does not get all events for a busy street.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # An isolated class loader would force all generated code to be recompiled every time a job starts.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_default_settings(spark: SparkSession) -> dict[str, str]:
    """Return the job defaults not already set on the session. State uses one shuffle partition per core."""
    settings = _DEFAULTS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
