"""Ledger for continuous ingestion that records published export files in numbered batches (lots).

The table is partitioned by publish date, and each partition is periodically compacted into files sorted by
path. A lookup therefore opens about one segment per day the job has run, and skips data outside its path range.
"""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from clearlane.sources import daily
from clearlane.sources.scratch import create_local_df
from clearlane.sources.store import read_days

SCHEMA = "file_path string, records bigint, published bigint"

# Maximum number of paths per lookup.
MAX_LOOKUP = 50_000

_LOTS_PER_MERGE = 64


class Ledger:
    """A single-writer ledger table. `lots` is both the number of committed batches and the next batch ID."""

    def __init__(self, spark: SparkSession, table: str):
        self._spark, self._table = spark, table
        summaries = (
            daily.get_day_summary(spark, table, day)
            for day in daily.list_non_empty_days(spark, table)
        )
        self.lots = max((summary.last_batch + 1 for summary in summaries), default=0)

    def read(self) -> DataFrame:
        return read_days(self._spark, self._table, SCHEMA)

    def finished_among(self, paths: Collection[str]) -> set[str]:
        """Return the subset of `paths` already recorded. The paths are broadcast to avoid shuffling the ledger."""
        if not 0 < len(paths) <= MAX_LOOKUP:
            raise ValueError(f"a lookup takes from 1 to {MAX_LOOKUP} paths")
        in_range_df = (
            self.read()
            .select("file_path")
            .filter(col("file_path").between(min(paths), max(paths)))
        )
        lookup_df = broadcast(
            create_local_df(self._spark, zip(paths), "file_path string")
        )
        return {
            path
            for (path,) in in_range_df.join(
                lookup_df, "file_path", "left_semi"
            ).collect()
        }

    def add_lot(self, entries: DataFrame) -> None:
        """Atomically append the file entries of the next batch."""
        dated_df = entries.withColumn(daily.DAY, lit(datetime.now(UTC).date()))
        daily.append_by_day(dated_df, self._table, self.lots, time=None)
        self.lots += 1
        if self.lots % _LOTS_PER_MERGE == 0:
            daily.compact(self._spark, self._table, ["file_path"])
