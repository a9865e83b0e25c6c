"""Tests for the scoring job's stored outputs: round trips, compaction, expiry and deletion.

The adversarial street names are synthetic test data.
"""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from clearlane.sources import daily
from clearlane.sources.folders import OutputFolderTracker
from clearlane.sources.models import load_production_model
from clearlane.sources.store import read_table
from clearlane.sources.tables import MESSAGES
from clearlane.streaming import scoring
from clearlane.streaming.retention import (
    Retention,
    read_expiry_log,
    run_expiry,
    expire_and_compact_outputs,
)
from clearlane.streaming.runner import Run, await_termination
from tests.awkward_tables import write_empty_tables
from tests.feeds import FileFeed, delete_last_commit, make_small_run
from tests.helpers import (
    MODEL,
    assert_matches_sql_definition,
    at,
    message,
    payload,
    collect_sorted_rows,
    write_table,
)

OLD, NEW = date(2023, 12, 31), date(2024, 1, 1)
EDGE_CASE_STREETS = [
    "A\n[Bucket-1] B",
    "A events/sec\n\nB",
    "\n",
    "\r",
    "\r\n\r\n",
    "﻿￿\x00",
    "",
    "x\n\n📊 METRICS | Bucket-0 | Window=never → ever\n   Processing Latency : 1.5 sec\n\n",
]


def list_output_files(run, pattern="*"):
    return sorted(str(path) for path in Path(run.folder).glob(f"*/day=*/**/{pattern}"))


def read_report_text(spark, run):
    segments = map(Path, daily.list_active_segments(spark, run.table("report")))
    return [
        file.read_bytes().decode()
        for segment in segments
        for file in sorted(segment.glob("*.txt"))
    ]


def test_report_round_trips_street_names_before_and_after_compaction(spark, tmp_path):
    data_dir = write_empty_tables(tmp_path)
    run = make_small_run(tmp_path)
    feed = FileFeed(spark, tmp_path, replace(MESSAGES, name="deliveries"))
    observations = [
        (second, street) for second in range(0, 80, 10) for street in EDGE_CASE_STREETS
    ]
    rows = [
        message(n, second, payload(name, n % 11, 34 + n % 3 / 50))
        for n, (second, name) in enumerate(observations)
    ]
    write_table(data_dir, MESSAGES, rows)
    for batch in (rows[:30], [*rows[30:], message(99, 500, payload())]):
        feed.deliver(batch)
    await_termination(
        scoring.start_rerouting(
            feed.stream(), run, load_production_model(spark, data_dir)
        )
    )
    assert_matches_sql_definition(
        scoring.read_report(spark, run).drop("latency_seconds"),
        "pane_report_entries",
        data_dir,
    )
    original_texts = read_report_text(spark, run)
    assert len(original_texts) == 2 and all(
        f" | {street} | Load=" in original_texts[0] for street in EDGE_CASE_STREETS
    )

    expire_and_compact_outputs(spark, run, Retention(file_bytes=3_000))
    compacted_texts = read_report_text(spark, run)
    assert len(compacted_texts) > 2 and "".join(compacted_texts) == "".join(
        original_texts
    )
    assert all(
        text.startswith("[Bucket-") and text.endswith("0 events/sec\n\n")
        for text in compacted_texts
    )
    assert_matches_sql_definition(
        scoring.read_report(spark, run).drop("latency_seconds"),
        "pane_report_entries",
        data_dir,
    )


@pytest.fixture
def scored(spark, tmp_path):
    """Return a feed and a run with two days of rows in all five outputs and one window still open."""
    feed = FileFeed(spark, tmp_path, MESSAGES)
    run = replace(make_small_run(tmp_path), own=OutputFolderTracker())
    feed.deliver(
        [
            message(1, -5, payload()),
            message(2, 5, payload()),
            message(3, 15, payload()),
            message(4, 1, ""),
        ]
    )
    feed.deliver([message(5, 25, payload()), message(6, 2, "")])
    feed.deliver(
        [message(7, -4, payload()), message(8, 6, payload()), message(9, -3, "")]
    )
    await_termination(scoring.start_rerouting(feed.stream(), run, MODEL))
    return feed, run


def test_job_resumes_after_partition_expiry_and_compaction(spark, scored):
    (feed, run), retention = scored, Retention(days=1, grace_seconds=0)
    record_counts = {
        "decisions": (1, 2),
        "late": (1, 1),
        "metrics": (1, 2),
        "quarantine": (1, 2),
        "report": (2, 4),
    }
    assert collect_sorted_rows(run_expiry(spark, run, retention).drop("bytes")) == [
        row
        for output, (old_count, new_count) in record_counts.items()
        for row in [
            (output, OLD, True, old_count, 0, 0),
            (output, NEW, False, new_count, new_count, 1),
        ]
    ]
    files_before = list_output_files(run)
    expire_and_compact_outputs(spark, run, retention)
    assert list_output_files(run) == files_before
    assert collect_sorted_rows(read_expiry_log(spark, run).select("output", "day")) == [
        (output, OLD) for output in record_counts
    ]

    delete_last_commit(run)
    run.end_feed(spark)
    await_termination(scoring.start_rerouting(feed.stream(), run, MODEL))
    assert collect_sorted_rows(
        read_table(spark, run.table("decisions")).select("window_start")
    ) == [(at(0),), (at(10),), (at(20),)]
    assert collect_sorted_rows(
        read_table(spark, run.table("late")).select("message_id")
    ) == [(8,)]


def test_expiry_respects_grace_period_and_file_ownership(spark, scored):
    _, run = scored
    pre_expiry_df = read_table(spark, run.table("decisions"))
    original_files = list_output_files(run, "part-*")
    expire_and_compact_outputs(spark, run, Retention(days=1))
    assert (
        pre_expiry_df.count(),
        read_table(spark, run.table("decisions")).count(),
    ) == (3, 2)

    other_run = Run(run.folder, own=OutputFolderTracker())
    expire_and_compact_outputs(spark, other_run, Retention(days=1, grace_seconds=0))
    assert sum(
        "/_retired/" in path for path in list_output_files(run, "part-*")
    ) == len(original_files)
    with pytest.raises(PermissionError):
        other_run.own.remove(spark, run.table("decisions"))
