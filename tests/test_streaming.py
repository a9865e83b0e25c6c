"""Tests for streaming jobs: output timing, recovery, model releases, and handling of late or invalid messages."""

import logging
import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clearlane.definitions import read_sql_definition
from clearlane.model import Cluster, Model, Scaler
from clearlane.rules import ScoringRules
from clearlane.sources.daily import list_active_segments
from clearlane.sources.models import save_model
from clearlane.sources.store import read_appended, read_table
from clearlane.sources.tables import MESSAGES, RELEASES
from clearlane.streaming import alerts, archive, monitoring, releases, scoring, windows
from clearlane.streaming.runner import Run, await_termination, drain_and_stop
from tests.feeds import FileFeed, delete_last_commit, split_into_batches, make_small_run
from tests.helpers import (
    MODEL,
    assert_matches_sql_definition,
    assert_same_rows,
    at,
    query_duckdb,
    event,
    message,
    payload,
    collect_sorted_rows,
    write_table,
)


@pytest.fixture
def run(tmp_path):
    return make_small_run(tmp_path)


@pytest.mark.parametrize("compact_every", [1, 100])
def test_archive_deduplicates_out_of_order_reports_keeping_first(
    spark, awkward_data, tmp_path, run, compact_every
):
    feed = FileFeed(spark, tmp_path, MESSAGES)
    for rows in split_into_batches(MESSAGES, awkward_data, 3, jitter_seconds=10_000):
        feed.deliver(rows)
        await_termination(
            archive.start_archiving(feed.stream(), run, compact_every=compact_every)
        )
    delete_last_commit(run)
    await_termination(
        archive.start_archiving(feed.stream(), run, compact_every=compact_every)
    )
    assert_matches_sql_definition(
        archive.read_archive(spark, run), "message_archive_stream", awkward_data
    )
    partitions = {folder.name for folder in Path(run.table("archive")).iterdir()}
    assert partitions == {"day=2023-12-31", "day=2024-01-01"}
    invalid = query_duckdb(
        awkward_data,
        f"SELECT message_id FROM ({read_sql_definition('message_verdicts')}) WHERE NOT valid",
    )
    assert_same_rows(
        read_table(spark, run.table("quarantine")).select("message_id"), invalid
    )


def test_archive_prunes_key_partitions_to_batch_dates(spark, tmp_path, run):
    feed = FileFeed(spark, tmp_path, MESSAGES)
    for message_id, second in enumerate([0, 90_000, 90_000]):
        feed.deliver([message(message_id, second, payload(), sent=second)])
        await_termination(archive.start_archiving(feed.stream(), run))
        for file in Path(run.table("keys/day=2024-01-01")).rglob("*.parquet"):
            file.write_text("spoilt for the test, so that reading it would fail")
    assert collect_sorted_rows(
        archive.read_archive(spark, run).select("message_id")
    ) == [(0,), (1,)]


def test_late_valid_and_invalid_messages_survive_crash_recovery(spark, tmp_path, run):
    feed = FileFeed(spark, tmp_path, MESSAGES)
    start_query = partial(scoring.start_rerouting, feed.stream(), run, MODEL)
    feed.deliver([message(1, 5, payload()), message(2, 100, payload())])
    await_termination(start_query())
    feed.deliver(
        [
            message(3, 6, payload("Late St")),
            message(4, 7, "ping"),
            message(5, 101, payload()),
        ]
    )
    await_termination(start_query())
    delete_last_commit(run)
    run.end_feed(spark)
    await_termination(start_query())
    metrics_df = read_table(spark, run.table("metrics"))
    assert collect_sorted_rows(metrics_df.select("window_start", "events")) == [
        (at(0), 1),
        (at(100), 2),
    ]
    assert collect_sorted_rows(
        read_table(spark, run.table("late")).select("message_id", "street")
    ) == [(3, "Late St")]
    assert collect_sorted_rows(read_table(spark, run.table("quarantine"))) == [
        (4, at(7), "ping", "not one whole JSON object")
    ]
    state_df = spark.read.format("statestore").load(run.table("checkpoint"))
    assert state_df.schema["key"].dataType.names == ["window", "bucket", "street"]


def test_default_watermark_delay_is_one_window_and_messages_are_read_once(
    spark, tmp_path, run
):
    feed = FileFeed(spark, tmp_path, MESSAGES)
    run = Run(run.folder, settings=run.settings)
    feed.deliver([message(second, second, payload()) for second in (0, 10, 20, 29)])
    await_termination(query := scoring.start_rerouting(feed.stream(), run, MODEL))
    assert collect_sorted_rows(
        read_table(spark, run.table("decisions")).select("window_start")
    ) == [(at(0),)]
    assert sum(batch.numInputRows for batch in query.recentProgress) == 4


def test_idle_timeout_closes_only_open_windows(spark, tmp_path, run):
    feed = FileFeed(spark, tmp_path, MESSAGES)
    run = replace(run, disorder_seconds=10)
    start_query = partial(scoring.start_rerouting, feed.stream(), model=MODEL)
    live_run = replace(run, interval_seconds=0)
    feed.deliver([message(1, 5, payload())])
    await_termination(start_query(run))
    for batch in ([], [], [message(2, 9, payload()), message(3, 10, payload())]):
        if batch:
            feed.deliver(batch)
        drain_and_stop(spark, start_query(replace(live_run, idle_seconds=0.2)), run)
    outcomes_df = scoring.reconcile_messages(
        MESSAGES.read(spark, str(tmp_path)), run
    ).select("message_id", "outcome", "load")
    assert collect_sorted_rows(outcomes_df) == [
        (1, "scored", 2),
        (3, "scored", 2),
        (2, "late", None),
    ]


def test_report_is_grouped_by_window_and_bucket(spark, tmp_path, run):
    feed = FileFeed(spark, tmp_path, MESSAGES)
    events = [
        (11, "Later St", 1),
        (1, "Oak Ave", 8),
        (2, "Elm St", 1),
        (3, "Oak Ave", 1),
    ]
    feed.deliver(
        [
            message(message_id, second, payload(*fields))
            for message_id, (second, *fields) in enumerate(events)
        ]
    )
    run.end_feed(spark)
    await_termination(scoring.start_rerouting(feed.stream(), run, MODEL))
    report_text = "".join(
        file.read_text() for file in sorted(Path(run.table("report")).rglob("part-*"))
    )
    (latency,) = {
        row.latency_seconds for row in scoring.read_report(spark, run).collect()
    } - {None}
    assert latency > 0 and report_text.split("\n") == [
        "[Bucket-2] 🚨 HIGH | Oak Ave | Load=2.50 | Reroute → Elm St",
        "[Bucket-2] 🟢 LOW | Elm St | Load=-1.50",
        "",
        "📊 METRICS | Bucket-2 | Window=2024-01-01 00:00:00 → 2024-01-01 00:00:10",
        "   Events Processed   : 3",
        "   Unique Roads       : 2",
        f"   Processing Latency : {latency:.3f} sec",
        "   Throughput         : 0.30 events/sec",
        "",
        "[Bucket-2] 🟢 LOW | Later St | Load=-1.50",
        "",
        "📊 METRICS | Bucket-2 | Window=2024-01-01 00:00:10 → 2024-01-01 00:00:20",
        "   Events Processed   : 1",
        "   Unique Roads       : 1",
        f"   Processing Latency : {latency:.3f} sec",
        "   Throughput         : 0.10 events/sec",
        "",
        "",
    ]


def test_alerts_are_emitted_incrementally_and_cleared_after_inactivity(
    spark, tmp_path, run
):
    feed = FileFeed(spark, tmp_path)

    def process_and_collect_notices(*events):
        feed.deliver([event(second, second, street, 9) for second, street in events])
        await_termination(alerts.start_alerts(feed.stream(), run, MODEL))
        schema = "notice string, raised_at timestamp, cleared_at timestamp, high_windows bigint"
        return collect_sorted_rows(read_appended(spark, run.table("notices"), schema))

    raised = ("raised", at(30), None, 3)
    assert process_and_collect_notices((0, "Jam"), (10, "Jam"), (20, "Jam")) == []
    assert process_and_collect_notices((50, "Jam")) == [raised]
    assert process_and_collect_notices((70, "Other"), (80, "Another")) == [raised]
    assert process_and_collect_notices((90, "Other")) == [
        ("cleared", at(30), at(90), 4),
        raised,
    ]


def test_running_query_picks_up_new_model_release(spark, tmp_path, run, caplog):
    feed = FileFeed(spark, tmp_path)
    models_dir = f"{tmp_path}/models"
    save_model(spark, MODEL, models_dir)
    write_table(tmp_path, RELEASES, [(at(-5), "gone")])
    live_run = replace(run, interval_seconds=0)
    with caplog.at_level(logging.WARNING, "clearlane"):
        query = releases.start_scoring_by_release(
            feed.stream(), live_run, models_dir, RELEASES.path(str(tmp_path))
        )
        feed.deliver([event(1, 0, "A", 1), event(2, 10, "A", 1)])
        query.processAllAvailable()
        save_model(
            spark, Model(Scaler(), (Cluster(0, 0.0, "HIGH"),), "strict"), models_dir
        )
        write_table(tmp_path, RELEASES, [(at(-5), "gone"), (at(10.5), "strict")])
        feed.deliver([event(3, 20, "A", 1), event(4, 30, "A", 1)])
        query.processAllAvailable()
        query.stop()
    assert collect_sorted_rows(
        read_table(spark, run.table("decisions")).select(
            "window_start", "model_name", "level"
        )
    ) == [
        (at(0), "current", "LOW"),
        (at(10), "current", "LOW"),
        (at(20), "strict", "HIGH"),
    ]
    assert caplog.text.count("ignoring the release of 'gone'") == 1


def test_wall_clock_windows_close_without_further_input(spark, tmp_path, run):
    feed = FileFeed(spark, tmp_path)
    table_path = run.table("decisions")
    query = windows.start_wall_clock_scoring(
        feed.stream(), replace(run, interval_seconds=0), MODEL, ScoringRules(2)
    )
    try:
        for segment_count, severity in enumerate([9, 1]):
            delivered_at = time.time()
            feed.deliver([event(1, 0, "A", severity), event(2, 5_000, "A", severity)])
            while len(list_active_segments(spark, table_path)) == segment_count:
                assert time.time() < delivered_at + 60 and not query.awaitTermination(
                    0.2
                )
    finally:
        query.stop()
    first, second = collect_sorted_rows(
        read_table(spark, table_path).selectExpr(
            "unix_seconds(window_start)", "load", "level"
        )
    )
    assert (first[1:], second[1:]) == ((18, "HIGH"), (2, "LOW"))
    assert first[0] % 2 == 0 and first[0] < second[0] > delivered_at - 3


def test_rerouting_supports_fail_on_invalid_and_console_output(
    spark, tmp_path, run, capsys
):
    feed = FileFeed(spark, tmp_path, MESSAGES)
    feed.deliver(
        [message(1, 0, payload()), message(2, 30, "ping"), message(3, 30, payload())]
    )
    start_query = partial(
        scoring.start_rerouting, feed.stream(), run, MODEL, console_lines=1
    )
    with pytest.raises(StreamingQueryException, match="invalid message 2"):
        await_termination(start_query(on_invalid="fail"))
    await_termination(start_query())
    assert capsys.readouterr().out == "[Bucket-2] 🟢 LOW | Main St | Load=-1.00\n"


def test_latency_metrics_cover_every_batch_and_message(spark, awkward_data):
    batches = (
        monitoring.stream_latency(spark, awkward_data).orderBy("batch_id").collect()
    )
    assert [batch.batch_id for batch in batches] == list(range(len(batches)))
    assert sum(batch.input_rows > 0 for batch in batches) >= 3
    assert (
        sum(batch.input_rows for batch in batches)
        == MESSAGES.read(spark, awkward_data).count()
    )
    for batch in batches:
        assert 0 < batch.compute_seconds <= batch.total_seconds
        assert batch.rows_per_second == pytest.approx(
            batch.input_rows / batch.total_seconds
        )
