"""Streaming tables partitioned by UTC date, with small-file compaction.

Each batch appends a segment `day=D/batch=N` to every partition it has rows for. Compaction rewrites a partition
as one segment `day=D/merged=N-P`, which supersedes its P segments up to batch N. A partition's active segments
are its latest merged segment and those after it, so readers see each row exactly once, even during compaction.
A partition is expired in the same way, by an empty tombstone folder `day=D/expired=N-P`.
"""

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clearlane.functions.clock import utc_date
from clearlane.session import run_concurrently
from clearlane.sources.folders import Location, commit_folder, literal_path
from clearlane.sources.scratch import create_scratch_folder, scratch_scope

DAY = "day"
TARGET_FILE_BYTES = 128 << 20
READER_GRACE_SECONDS = 3_600

# Approximate input per sort task during compaction: a row count, or bytes on disk if rows are wide.
_SLICE_ROWS, _SLICE_BYTES = 1_000_000, 32 << 20

_SEGMENT_NAME_PATTERN = re.compile(r"(?:batch|merged|expired)=(-?\d+)(?:-(\d+))?")

Days = Iterable[date | str] | None
# Rewrites the data in the source folders into a single new folder.
Rewrite = Callable[[Sequence[str], str], None]


class DaySummary(NamedTuple):
    last_batch: int
    pieces: int


def with_day(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumn(DAY, utc_date(time))


def append_by_day(
    rows: DataFrame, table: str, batch_id: int, time: str | None
) -> list[str]:
    """Append a batch via `append_segments`, partitioned by the date of `time` if given, else by its `day` column."""
    df = with_day(rows, time) if time else rows
    return append_segments(
        rows.sparkSession,
        table,
        batch_id,
        lambda path: df.write.parquet(path, "append", DAY),
    )


def append_segments(
    spark: SparkSession, table: str, batch_id: int, write: Callable[[str], None]
) -> list[str]:
    """Commit the partitions staged by `write` and return the new segment paths. Existing segments are unchanged."""
    staging_dir, added_paths = (
        Location(spark, staging_path := f"{table}/_attempt-{uuid.uuid4().hex}"),
        [],
    )
    staging_dir.make_temporary_folder()
    try:
        write(staging_path)
        for day in staging_dir.children():
            segment = Location(spark, segment_path := f"{table}/{day}/batch={batch_id}")
            if not segment.exists():
                Location(spark, f"{table}/{day}").make_folder()
                staging_dir.child(day).rename(segment)
                added_paths.append(segment_path)
    finally:
        staging_dir.discard()
    return added_paths


def list_day_folders(spark: SparkSession, table: str, days: Days = None) -> list[str]:
    """Return partition paths, oldest first. If `days` is given, build their paths without listing the table."""
    names = (
        Location(spark, table).children()
        if days is None
        else (f"{DAY}={day}" for day in sorted(days))
    )
    return [f"{table}/{name}" for name in names if name.startswith(f"{DAY}=")]


def get_folders_by_day(spark: SparkSession, table: str) -> dict[date, str]:
    return {
        date.fromisoformat(folder.rpartition("=")[2]): folder
        for folder in list_day_folders(spark, table)
    }


def list_active_segments(
    spark: SparkSession, table: str, days: Days = None
) -> list[str]:
    """Return the segment paths that together contain each row of the given days exactly once, in arrival order."""
    active_per_day = (
        _Piece.in_day(spark, folder)[0]
        for folder in list_day_folders(spark, table, days)
    )
    return [
        segment.folder
        for segments in active_per_day
        for segment in segments
        if not segment.is_expiry
    ]


def list_non_empty_days(spark: SparkSession, table: str) -> list[date]:
    return [
        day
        for day in get_folders_by_day(spark, table)
        if list_active_segments(spark, table, [day])
    ]


def get_day_summary(spark: SparkSession, table: str, day: date) -> DaySummary:
    """Return a partition's latest batch ID and the number of batches appended to it."""
    return _summarize_segments(_Piece.in_day(spark, f"{table}/{DAY}={day}")[0])


def expire_day(spark: SparkSession, table: str, day: date, up_to: DaySummary) -> None:
    """Write a tombstone that hides a partition's segments from readers, including any a replayed batch rewrites."""
    Location(
        spark, f"{table}/{DAY}={day}/expired={up_to.last_batch}-{up_to.pieces}"
    ).make_folder()


def compact(
    spark: SparkSession,
    table: str,
    order: Sequence[str],
    days: Days = None,
    file_bytes: int = TARGET_FILE_BYTES,
    grace_seconds: float = READER_GRACE_SECONDS,
) -> int:
    """Compact partitions with new segments into sorted files of about `file_bytes`, and return the partition count.

    Safe to run alongside the stream that writes the table. Superseded segments are moved to the partition's hidden
    `_retired` folder by the first run after `grace_seconds`, so that in-flight readers can finish.
    """
    merged_paths = merge_days(
        spark, table, partial(merge_sorted, spark, order, file_bytes), days
    )
    for segment in find_superseded_segments(spark, table, grace_seconds, days):
        retire_segment(spark, segment)
    return len(merged_paths)


def merge_days(
    spark: SparkSession, table: str, rewrite: Rewrite, days: Days = None
) -> list[str]:
    """Rewrite each partition that has new segments as a single segment, and return the paths written."""

    def write_merged(segments: list[_Piece], target: str) -> str:
        rewrite(
            [segment.folder for segment in segments if not segment.is_expiry], target
        )
        return "merged={}-{}".format(*_summarize_segments(segments))

    active_by_folder = {
        folder: _Piece.in_day(spark, folder)[0]
        for folder in list_day_folders(spark, table, days)
    }
    return [
        commit_folder(spark, folder, partial(write_merged, segments))
        for folder, segments in active_by_folder.items()
        if not all(segment.is_merged for segment in segments)
    ]


def merge_sorted(
    spark: SparkSession,
    order: Sequence[str],
    file_bytes: int,
    pieces: Sequence[str],
    target: str,
) -> None:
    """Merge Parquet segments into one sorted segment with files of about `file_bytes`.

    Sorting takes many times the rows' size on disk, so they are sorted in range partitions (slices) of bounded
    size. An output file larger than one slice is built by streaming consecutive slices into it.
    """
    with scratch_scope():
        # Small files are mostly Parquet footer, so stage the merged data to estimate the output file count.
        staging_path = create_scratch_folder(spark, "merging")
        df = spark.read.parquet(*map(literal_path, pieces))
        _range_partition_and_sort(df, _slice_count(df), order).write.parquet(
            staging_path, "append"
        )
        _, sizes = Location(spark, staging_path).entries(".parquet")
        num_files = math.ceil(sum(sizes.values()) / file_bytes)
        if num_files >= len(sizes):
            merged_df = spark.read.schema(df.schema).parquet(literal_path(staging_path))
            _range_partition_and_sort(merged_df, num_files, order).write.parquet(target)
            return

        def write_file(number: int, names: list[str]) -> None:
            # Read the slices separately: a single scan would order them by size and lose the sort order.
            slices = (
                spark.read.schema(df.schema).parquet(
                    literal_path(f"{staging_path}/{name}")
                )
                for name in names
            )
            _write_single_file(reduce(DataFrame.union, slices), target, number)

        writes = (
            partial(write_file, *args)
            for args in enumerate(_group_files_by_size(sizes, num_files))
        )
        run_concurrently(spark, *writes, at_once=spark.sparkContext.defaultParallelism)


def _range_partition_and_sort(
    rows: DataFrame, count: int, order: Sequence[str]
) -> DataFrame:
    return rows.repartitionByRange(count, *order).sortWithinPartitions(*order)


def _slice_count(stored: DataFrame) -> int:
    file_stats_df = stored.groupBy("_metadata.file_path", "_metadata.file_size").count()
    slice_count_sql = f"greatest(ceil(sum(count) / {_SLICE_ROWS}), ceil(sum(file_size) / {_SLICE_BYTES}), 1)"
    return file_stats_df.selectExpr(slice_count_sql).first()[0]


def _group_files_by_size(sizes: dict[str, int], count: int) -> list[list[str]]:
    """Split one write's part files, in task order, into at most `count` contiguous groups of similar total size."""
    groups = defaultdict(list)
    byte_offset = 0
    total_bytes = sum(sizes.values())
    for name in sorted(sizes, key=lambda name: (int(name.split("-")[1]), name)):
        groups[(byte_offset + sizes[name] // 2) * count // total_bytes].append(name)
        byte_offset += sizes[name]
    return list(groups.values())


def _write_single_file(rows: DataFrame, folder: str, number: int) -> None:
    """Stream rows in partition order into one Parquet file, in a folder shared with concurrent jobs."""
    staging_dir = Location(
        rows.sparkSession, staging_path := f"{folder}/_attempt-{uuid.uuid4().hex}"
    )
    staging_dir.make_temporary_folder()
    try:
        rows.coalesce(1).write.parquet(staging_path, "append")
        for name in staging_dir.children():
            target_name = name.replace("part-00000", f"part-{number:05d}")
            staging_dir.child(name).rename(
                Location(rows.sparkSession, f"{folder}/{target_name}")
            )
    finally:
        staging_dir.discard()


def find_superseded_segments(
    spark: SparkSession, table: str, grace_seconds: float, days: Days = None
) -> Iterator[str]:
    """Yield the paths of segments superseded by compaction or expiry at least `grace_seconds` ago."""
    for folder in list_day_folders(spark, table, days):
        active, superseded = _Piece.in_day(spark, folder)
        merges = (segment for segment in active + superseded if segment.is_merged)
        past_grace = [
            merge
            for merge in merges
            if Location(spark, merge.folder).age_seconds() >= grace_seconds
        ]
        yield from (
            segment.folder
            for segment in superseded
            if any(segment < merge for merge in past_grace)
        )


def retire_segment(spark: SparkSession, piece: str) -> None:
    """Move a superseded segment to its partition's `_retired` folder, which no reader lists and no job deletes."""
    day_folder, _, name = piece.rpartition("/")
    Location(spark, f"{day_folder}/_retired").make_folder()
    Location(spark, piece).rename(
        Location(spark, f"{day_folder}/_retired/{name}-{uuid.uuid4().hex}")
    )


def count_merged_segments(spark: SparkSession, table: str) -> dict[date, int]:
    """Return the number of segments that have been merged in each partition."""
    return {
        day: segment.count
        for day, folder in get_folders_by_day(spark, table).items()
        for segment in _Piece.in_day(spark, folder)[0]
        if segment.is_merged
    }


@dataclass(frozen=True, order=True)
class _Piece:
    last_batch: int
    is_merged: bool
    is_expiry: bool
    count: int
    folder: str

    @classmethod
    def in_day(
        cls, spark: SparkSession, folder: str
    ) -> tuple[list["_Piece"], list["_Piece"]]:
        """Return a partition's active segments and those superseded by its latest compaction or expiry."""
        matches = filter(
            None,
            map(_SEGMENT_NAME_PATTERN.fullmatch, Location(spark, folder).children()),
        )
        segments = sorted(
            cls(
                int(m[1]),
                bool(m[2]),
                m[0].startswith("expired"),
                int(m[2] or 1),
                f"{folder}/{m[0]}",
            )
            for m in matches
        )
        latest_merge_idx = max(
            (idx for idx, segment in enumerate(segments) if segment.is_merged),
            default=0,
        )
        return segments[latest_merge_idx:], segments[:latest_merge_idx]


def _summarize_segments(segments: list[_Piece]) -> DaySummary:
    return DaySummary(
        segments[-1].last_batch, sum(segment.count for segment in segments)
    )
