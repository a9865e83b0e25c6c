"""Tests for rate-limited publishing, the export watcher, and stream start positions."""

import logging
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clearlane.operators.codec import decode_reports
from clearlane.sources import ledger
from clearlane.sources.channels import MessageFolder
from clearlane.sources.daily import list_active_segments
from clearlane.sources.folders import Location
from clearlane.sources.tables import REPORTS
from clearlane.streaming import ingest
from clearlane.streaming.runner import Run, await_termination
from tests.helpers import (
    assert_matches_sql_definition,
    read_export_files,
    create_dataframe,
    report,
    collect_sorted_rows,
    write_files,
)

ONE_REPORT = "Street,Severity,Start_Lat,Start_Lng,Visibility(mi)\nElm St,2,34,-118,10\n"


class CrashingFolder(MessageFolder):
    """A message folder that fails after publishing, before the job can commit its progress."""

    def publish(self, messages, key=None):
        super().publish(messages, key)
        raise ConnectionError("cut off")


@pytest.fixture
def run(tmp_path):
    return Run(f"{tmp_path}/job")


@pytest.fixture
def channel(tmp_path):
    return MessageFolder(f"{tmp_path}/messages")


def make_numbered_reports(spark, count):
    return create_dataframe(
        spark, REPORTS, [report(i, f"St {i}", 1) for i in range(count)]
    ).coalesce(1)


def test_publish_batches_are_bounded_and_not_duplicated_after_crash(
    spark, run, channel, caplog
):
    reports_df = make_numbered_reports(spark, 50)
    with pytest.raises(StreamingQueryException, match="cut off"):
        await_termination(
            ingest.start_paced_publishing(
                reports_df, run, CrashingFolder(channel.path), 20
            )
        )
    with caplog.at_level(logging.INFO, "clearlane"):
        await_termination(ingest.start_paced_publishing(reports_df, run, channel, 20))
    assert sorted(
        record.args[1] for record in caplog.records if record.name == ingest.__name__
    ) == [10, 20, 20]
    assert collect_sorted_rows(
        decode_reports(channel.read(spark)).select("street")
    ) == collect_sorted_rows(reports_df.select("street"))


def test_publish_batches_without_interval_share_one_micro_batch_and_stay_bounded(
    spark, run, channel, caplog
):
    reports_df = make_numbered_reports(spark, 110)
    with caplog.at_level(logging.INFO, "clearlane"):
        await_termination(
            query := ingest.start_paced_publishing(reports_df, run, channel, 20)
        )
    logged_batches = [
        record.args for record in caplog.records if record.name == ingest.__name__
    ]
    batch_paths = sorted(Path(channel.path).glob("shelf-*/parcel-*"))
    assert logged_batches == [
        (i, spark.read.parquet(str(path)).count())
        for i, path in enumerate(batch_paths, 1)
    ]
    assert sorted(row_count for _, row_count in logged_batches) == [
        10,
        20,
        20,
        20,
        20,
        20,
    ]
    assert collect_sorted_rows(
        decode_reports(channel.read(spark)).select("street")
    ) == collect_sorted_rows(reports_df.select("street"))
    assert query.lastProgress.batchId == 0


def test_restart_mid_micro_batch_with_different_limit_publishes_exactly_once(
    spark, run, channel, monkeypatch
):
    reports_df = make_numbered_reports(spark, 110)
    original_rename = Location.rename

    def fail_on_third_batch(source, target):
        if f"/parcel-{2:012d}-" in target.address:
            raise OSError("cut off")
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cut off"
    ):
        patch.setattr(Location, "rename", fail_on_third_batch)
        await_termination(ingest.start_paced_publishing(reports_df, run, channel, 20))
    assert len(channel.read(spark).inputFiles()) == 2
    await_termination(
        ingest.start_paced_publishing(
            reports_df, run, channel, 20, files_per_instalment=3
        )
    )
    assert collect_sorted_rows(
        decode_reports(channel.read(spark)).select("street")
    ) == collect_sorted_rows(reports_df.select("street"))
    assert channel.read(spark).select("message_id").distinct().count() == 110


def test_two_jobs_can_publish_to_same_folder_sequentially(spark, tmp_path, channel):
    for job in ("first", "second"):
        await_termination(
            ingest.start_paced_publishing(
                make_numbered_reports(spark, 3), Run(f"{tmp_path}/{job}"), channel, 20
            )
        )
    assert channel.read(spark).count() == 6


def test_trigger_interval_throttles_publishing(spark, run, channel):
    throttled_run = replace(run, interval_seconds=10**6)
    query = ingest.start_paced_publishing(
        make_numbered_reports(spark, 60), throttled_run, channel, 20
    )
    while not query.lastProgress:
        assert not query.awaitTermination(0.1)
    time.sleep(1)
    query.stop()
    assert channel.read(spark).count() == 20


def test_watcher_publishes_each_file_once_across_deliveries_and_crash(
    spark, awkward_data, tmp_path, run, channel
):
    files = sorted(read_export_files(awkward_data).items())
    folder = tmp_path / "in"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    write_files(folder, dict(files[::2]))
    with pytest.raises(StreamingQueryException, match="cut off"):
        await_termination(
            ingest.start_export_watch(
                spark, str(folder), run, CrashingFolder(channel.path), files_per_batch=3
            )
        )
    for delivery in ([], files[1::2], files):
        write_files(folder, dict(delivery))
        await_termination(
            ingest.start_export_watch(
                spark, str(folder), run, channel, files_per_batch=3
            )
        )
    assert_matches_sql_definition(
        ingest.read_ledger(spark, run), "export_ledger", awkward_data
    )
    assert_matches_sql_definition(
        decode_reports(channel.read(spark)).drop("payload"),
        "complete_csv_values",
        awkward_data,
    )
    assert set(checkpoint_dir.iterdir()) == checkpoints_before


@pytest.fixture
def lookups(monkeypatch):
    """Record the paths passed to each ledger lookup."""
    calls = []
    original_lookup = ledger.Ledger.finished_among
    monkeypatch.setattr(
        ledger.Ledger,
        "finished_among",
        lambda *args: calls.append([*args[1]]) or original_lookup(*args),
    )
    return calls


def test_watcher_chunks_lookups_and_compacts_ledger(
    spark, tmp_path, run, channel, lookups, monkeypatch
):
    monkeypatch.setattr(ingest, "MAX_LOOKUP", 2)
    monkeypatch.setattr(ledger, "_LOTS_PER_MERGE", 2)
    folder = write_files(tmp_path / "in", {"z/1.csv": ONE_REPORT})
    with pytest.raises(StreamingQueryException, match="cut off"):
        await_termination(
            ingest.start_export_watch(spark, folder, run, CrashingFolder(channel.path))
        )
    # The interrupted batch is retried while an earlier chunk of paths is being processed.
    for delivery in (["a/1.csv", "a/2.csv"], ["a/3.csv"]):
        write_files(folder, dict.fromkeys(delivery, ONE_REPORT))
        await_termination(ingest.start_export_watch(spark, folder, run, channel))
    paths = ["a/1.csv", "a/2.csv", "a/3.csv", "z/1.csv"]
    assert collect_sorted_rows(ingest.read_ledger(spark, run)) == [
        (path, 1, 1) for path in paths
    ]
    assert channel.read(spark).count() == len(paths) and max(map(len, lookups)) == 2
    assert [
        Path(segment).name
        for segment in list_active_segments(spark, run.table("ledger"))
    ] == ["merged=1-2", "batch=2"]


def test_running_watcher_looks_up_only_changed_folders(
    spark, tmp_path, run, channel, lookups
):
    def wait_for_two_triggers():
        initial_count = len(query.recentProgress)
        while len(query.recentProgress) < initial_count + 2:
            assert not query.awaitTermination(0.1)

    folder = write_files(
        tmp_path / "in",
        dict.fromkeys(["new/1.csv", "new/2.part", "old/1.csv"], ONE_REPORT),
    )
    query = ingest.start_export_watch(
        spark, folder, replace(run, interval_seconds=0.2), channel
    )
    try:
        wait_for_two_triggers()
        Path(folder, "new/2.part").rename(Path(folder, "new/2.csv"))
        wait_for_two_triggers()
    finally:
        query.stop()
    assert lookups == [["new/1.csv", "old/1.csv"], ["new/1.csv", "new/2.csv"]]
    assert channel.read(spark).count() == 3


@pytest.mark.parametrize(("start", "first"), [("latest", 1), ("earliest", 0)])
def test_start_position_applies_only_to_first_run(spark, run, channel, start, first):
    for i in range(3):
        channel.publish(spark.range(1).selectExpr(f"'{i}' AS payload"))
        await_termination(ingest.start_capture(spark, channel, run, start))
    assert collect_sorted_rows(ingest.read_captured(spark, run).select("payload")) == [
        (str(n),) for n in range(first, 3)
    ]


def test_capture_skips_backlog_without_reading_it(spark, run, channel):
    write_files(
        Path(channel.path), {"old one.parquet": "not Parquet, so reading it would fail"}
    )
    await_termination(ingest.start_capture(spark, channel, run))
    assert ingest.read_captured(spark, run).isEmpty()
