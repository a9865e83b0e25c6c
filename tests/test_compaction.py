"""Test date-partitioned tables and their compaction, interleaved with reads and writes."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from clearlane.sources import daily
from clearlane.sources.daily import append_by_day, compact, count_merged_segments
from clearlane.sources.folders import Location
from clearlane.sources.store import read_days, read_table
from tests.helpers import collect_sorted_rows

FIRST, SECOND = date(1970, 1, 1), date(1970, 1, 2)


@pytest.fixture
def table(spark, tmp_path):
    """Write four batches of ten hourly rows and return the table path. The third batch spans midnight."""
    for batch_id in range(4):
        append(spark, str(tmp_path), batch_id)
    return str(tmp_path)


def append(spark, table_path, batch_id):
    df = spark.range(10 * batch_id, 10 * batch_id + 10).selectExpr(
        "id", "timestamp_seconds(id * 3600) AS at"
    )
    append_by_day(df, table_path, batch_id, "at")


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df.select("id"))]


def list_visible_paths(table_path):
    return sorted(
        str(path.relative_to(table_path)) for path in Path(table_path).glob("*/[!_]*")
    )


def test_append_partitions_by_date_and_is_idempotent(spark, table):
    append(spark, table, 2)
    assert list_visible_paths(table) == [
        f"day={day}/batch={n}"
        for day, batch_ids in {FIRST: "012", SECOND: "23"}.items()
        for n in batch_ids
    ]
    assert ids(read_table(spark, table)) == list(range(40))
    assert ids(read_days(spark, table, days=[SECOND])) == list(range(24, 40))


def test_compaction_rewrites_only_partitions_with_new_segments(spark, table):
    assert compact(spark, table, ["id"], grace_seconds=0) == 2
    paths_before = sorted(Path(table).rglob("*"))
    assert (
        compact(spark, table, ["id"], grace_seconds=0) == 0
        and sorted(Path(table).rglob("*")) == paths_before
    )
    for batch_id in (3, 4):
        append(spark, table, batch_id)
    assert ids(read_table(spark, table)) == list(range(50))
    assert compact(spark, table, ["id"], grace_seconds=0) == 2
    assert list_visible_paths(table) == [
        f"day={FIRST}/merged=2-3",
        f"day={SECOND}/merged=4-3",
        "day=1970-01-03/merged=4-1",
    ]
    assert ids(read_table(spark, table)) == list(range(50))


def test_existing_readers_stay_valid_and_new_readers_use_compacted_files(spark, table):
    pre_compaction_df = read_table(spark, table)
    compact(spark, table, ["id"])
    assert ids(pre_compaction_df) == ids(read_table(spark, table)) == list(range(40))
    assert len(read_table(spark, table).inputFiles()) == 2 and count_merged_segments(
        spark, table
    ) == {FIRST: 3, SECOND: 2}


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch
):
    def fail_rename(*_):
        raise OSError("cut off")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(Location, "rename", fail_rename)
        compact(spark, table, ["id"], grace_seconds=0)
    assert ids(read_table(spark, table)) == list(range(40))
    assert compact(spark, table, ["id"]) == 2


def test_compacted_files_are_close_to_target_size(spark, tmp_path):
    df = spark.range(0, 40_000, 1, 20).selectExpr(
        "md5(string(id)) AS key", "timestamp_seconds(id) AS at"
    )
    append_by_day(df, str(tmp_path), 0, "at")
    compact(spark, str(tmp_path), ["key"], file_bytes=300_000)
    sizes = [file.stat().st_size for file in tmp_path.glob("*/merged=*/*.parquet")]
    assert len(sizes) > 2 and all(150_000 < size < 450_000 for size in sizes)


@pytest.mark.parametrize(
    ("file_bytes", "file_count"), [(daily.TARGET_FILE_BYTES, 1), (600_000, 3)]
)
def test_compacted_files_are_globally_sorted_with_bounded_rows_per_sort_task(
    spark, tmp_path, monkeypatch, file_bytes, file_count
):
    df = spark.range(0, 40_000, 1, 4).selectExpr(
        "md5(string(id)) AS key", "timestamp_seconds(id) AS at"
    )
    append_by_day(df, str(tmp_path), 0, "at")
    original_sort = type(df).sortWithinPartitions
    rows_per_task = []

    def spy_on_sort(unsorted_df, *sort_cols):
        rows_per_task.extend(
            count
            for _, count in unsorted_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_sort(unsorted_df, *sort_cols)

    monkeypatch.setattr(type(df), "sortWithinPartitions", spy_on_sort)
    monkeypatch.setattr(daily, "_SLICE_ROWS", 3_000, raising=False)
    compact(spark, str(tmp_path), ["key"], file_bytes=file_bytes)
    files = sorted(tmp_path.glob("*/merged=*/*.parquet"))
    assert max(rows_per_task) < 6_000 and len(files) == file_count
    written_rows = [
        (row["key"], row["at"].second)
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert written_rows == [
        (key, timestamp.second) for key, timestamp in collect_sorted_rows(df)
    ]
