"""Replay a stored table through a streaming job in arrival order, so no row is late and every window closes.

The table is sorted into a spool directory of small files. A single query reads them oldest first, and
Spark's admission control caps the bytes per batch regardless of the feed's event rate.
"""

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from clearlane.sources.channels import stream_parquet
from clearlane.sources.folders import Location, commit_folder, list_tree, literal_path
from clearlane.sources.scratch import create_scratch_folder, scratch_scope
from clearlane.sources.tables import Table
from clearlane.streaming.runner import Job, Run, Wait, await_termination

# Default batch size, in bytes of Parquet per core.
BATCH_BYTES_PER_CORE = 16 << 20

# Files are split further than the batch size requires in order to use all cores, down to this size.
_MIN_BYTES_PER_TASK = 256 << 10
_MAX_FILE_BYTES = 512 << 20
# Write one file per range partition. Small row groups let all cores read a batch that has only a few files.
_PARQUET_WRITE_OPTIONS = {
    "maxRecordsPerFile": 0,
    "parquet.block.size": BATCH_BYTES_PER_CORE // 2,
}


def default_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


@dataclass(frozen=True)
class Spool:
    """A folder of files ordered by `arrived_at`. No batch exceeds `batch_bytes` unless a single row does."""

    spark: SparkSession
    folder: str
    schema: str
    batch_bytes: int

    def add(self, df: DataFrame, expected_bytes: int) -> None:
        """Append rows as files in arrival order. `expected_bytes` is a size hint that only affects performance."""
        spool_dir = Location(self.spark, self.folder)
        now = int(time.time())
        spool_dir.make_folder()
        with scratch_scope():
            for file_index, file in enumerate(
                self._sorted_files(df, expected_bytes), len(spool_dir.children())
            ):
                # The file source orders files by modification time and breaks ties arbitrarily.
                file.set_changed_at(now + file_index)
                file.rename(spool_dir.child(f"{file_index:012d}.parquet"))

    def stream(self) -> DataFrame:
        return stream_parquet(
            self.spark, self.folder, self.schema, max_bytes=self.batch_bytes
        )

    def last_rows(self, stream_df: DataFrame) -> DataFrame:
        """Filter `stream_df` to rows from the spool's current last file. All other files are pruned."""
        return stream_df.filter(
            col("_metadata.file_name").isin(
                Location(self.spark, self.folder).children()[-1:]
            )
        )

    def _sorted_files(self, df: DataFrame, expected_bytes: int) -> Iterator[Location]:
        """Write and yield files in arrival order, recursively splitting any that exceed the batch size."""
        partitions_by_size = math.ceil(
            2 * expected_bytes / min(self.batch_bytes, _MAX_FILE_BYTES)
        )
        partitions_by_cores = min(
            self.spark.sparkContext.defaultParallelism,
            expected_bytes // _MIN_BYTES_PER_TASK + 1,
        )
        # `serial` is a tiebreaker that lets range partitioning split rows with the same arrival time.
        indexed_df = df.withColumn("serial", monotonically_increasing_id())
        partitioned_df = indexed_df.repartitionByRange(
            max(partitions_by_size, partitions_by_cores), "arrived_at", "serial"
        ).drop("serial")
        partitioned_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
            staging_dir := create_scratch_folder(self.spark, "spooling"), "append"
        )

        files = list_tree(self.spark, staging_dir, ".parquet")
        for name, size in sorted(
            files.sizes.items(), key=lambda file: int(file[0].split("-")[1])
        ):
            if size > self.batch_bytes:
                oversized_df = self.spark.read.schema(df.schema).parquet(
                    literal_path(f"{staging_dir}/{name}")
                )
                if oversized_df.count() > 1:
                    yield from self._sorted_files(oversized_df, size)
                    continue
            yield files.root.child(name)


def replay_stored(
    spark: SparkSession,
    path: str,
    schema: str,
    run: Run,
    start_job: Job,
    wait: Wait = lambda query, run: await_termination(query),
    batch_bytes: int | None = None,
) -> None:
    """Replay the Parquet files under `path` through a job that is started once. Reuse the same run to resume.

    Each batch closes the previous batch's windows, so the job's state holds about two batches of aggregates.
    """
    spool = Spool(
        spark, run.table("inbox"), schema, batch_bytes or default_batch_bytes(spark)
    )

    def populate_spool(staging_dir: str) -> str:
        source_df = spark.read.schema(schema).parquet(
            literal_path(path), recursiveFileLookup=True
        )
        replace(spool, folder=staging_dir).add(source_df, Location(spark, path).size())
        return "inbox"

    if not Location(spark, spool.folder).exists():
        commit_folder(spark, run.folder, populate_spool)
    stream_df = spool.stream()
    wait(
        start_job(
            stream_df,
            replace(
                run,
                interval_seconds=None,
                disorder_seconds=0,
                last_rows=spool.last_rows(stream_df),
            ),
        ),
        run,
    )


def replay(
    spark: SparkSession,
    table: Table,
    data_dir: str,
    start_job: Job,
    wait: Wait = lambda query, run: await_termination(query),
    batch_bytes: int | None = None,
) -> Run:
    """Replay a table from `data_dir` and return the run whose scratch folder holds the output."""
    run = Run(create_scratch_folder(spark, "replay"))
    replay_stored(
        spark, table.path(data_dir), table.schema, run, start_job, wait, batch_bytes
    )
    return run
