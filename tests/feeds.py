"""Helpers for feeding rows to a streaming job in micro-batches."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from clearlane.sources.channels import stream_parquet
from clearlane.sources.tables import EVENTS
from clearlane.streaming.runner import Run
from tests.helpers import arrow_table


class FileFeed:
    """A streaming source directory that a test writes rows to, one Parquet file at a time."""

    def __init__(self, spark, folder, table=EVENTS):
        self.spark = spark
        self.table = table
        self.folder = Path(table.path(str(folder)))
        self.folder.mkdir()

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        path = self.folder / f"{file_index}.parquet"
        pq.write_table(
            arrow_table(self.table, rows) if isinstance(rows, list) else rows, path
        )
        os.utime(path, (1_700_000_000 + file_index,) * 2)

    def stream(self):
        return stream_parquet(
            self.spark, str(self.folder), self.table.schema, max_files=1
        )


def split_into_batches(table, data_dir, num_batches, jitter_seconds):
    """Sort a stored table by arrival time plus random jitter, and split it into evenly sized batches."""
    rows = pq.read_table(table.path(data_dir))
    jitter = np.random.default_rng(0).uniform(0, jitter_seconds * 1e6, len(rows))
    sorted_indices = np.argsort(rows["arrived_at"].cast("int64").to_numpy() + jitter)
    return [
        rows.take(indices) for indices in np.array_split(sorted_indices, num_batches)
    ]


def delete_last_commit(run):
    """Delete the last checkpoint commit to simulate a crash just after that batch's output was written."""
    commits_dir = Path(run.table("checkpoint/commits"))
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def make_small_run(folder, disorder_seconds=0):
    return Run(
        f"{folder}/job",
        disorder_seconds=disorder_seconds,
        settings={"spark.sql.shuffle.partitions": "2"},
    )
