"""Tests for replaying stored tables as streams: one query, bounded micro-batches, and only aggregates retained."""

import json
import random
from collections import Counter
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from clearlane.sources.daily import list_active_segments
from clearlane.sources.store import read_table
from clearlane.sources.tables import EVENTS, MESSAGES
from clearlane.streaming import monitoring, runner, scoring, windows
from clearlane.streaming.replay import Spool, replay, replay_stored
from clearlane.streaming.runner import await_termination
from tests.feeds import FileFeed, make_small_run
from tests.helpers import (
    MODEL,
    assert_matches_sql_definition,
    create_dataframe,
    message,
    payload,
    collect_sorted_rows,
    write_table,
)

BATCH_BYTES = 16_000


def random_hex_string(rng, length):
    return rng.randbytes(length // 2).hex()


def bytes_per_batch(run):
    """Return the input size in bytes of each micro-batch, based on the checkpoint's file source log."""
    logs = Path(run.table("checkpoint/sources/0")).glob("[0-9]*")
    entries = (
        json.loads(line) for log in logs for line in log.read_text().splitlines()[1:]
    )
    batch_sizes = Counter()
    for path, batch_id in {(entry["path"], entry["batchId"]) for entry in entries}:
        batch_sizes[batch_id] += Path(urlsplit(path).path).stat().st_size
    return list(batch_sizes.values())


@pytest.mark.parametrize(
    ("seconds", "batches"),
    [
        ([9.999] * 400 + [i * 9 for i in range(400)], range(3, 9)),
        (range(0, 30 * 86_400, 250_000), [1]),
    ],
    ids=["a dense hour with a burst", "a sparse month"],
)
def test_single_query_reads_bounded_batches_regardless_of_time_span(
    spark, tmp_path, seconds, batches
):
    rng, queries = random.Random(8), []
    rows = [
        message(i, second, payload(f"St {i % 7}", Note=random_hex_string(rng, 30)))
        for i, second in enumerate(seconds)
    ]
    write_table(tmp_path, MESSAGES, rng.sample(rows, len(rows)))

    def start_query(stream_df, run):
        queries.append(scoring.start_pane_metrics(stream_df, run))
        return queries[-1]

    run = replay(spark, MESSAGES, str(tmp_path), start_query, batch_bytes=BATCH_BYTES)
    batch_sizes = bytes_per_batch(run)
    assert (
        len(queries) == 1
        and len(batch_sizes) in batches
        and max(batch_sizes) <= BATCH_BYTES
    )
    assert not list_active_segments(spark, run.table("late"))
    assert_matches_sql_definition(
        read_table(spark, run.table("metrics")), "window_metrics_stream", str(tmp_path)
    )


def test_interrupted_replay_recovers_open_windows(
    spark, awkward_data, tmp_path, monkeypatch
):
    def append_and_fail(*args):
        original_append(*args)
        raise ConnectionError("cut off")

    run = make_small_run(tmp_path)
    original_append = runner.append_by_day
    source = (EVENTS.path(awkward_data), EVENTS.schema)
    resume = partial(
        replay_stored,
        spark,
        *source,
        run,
        windows.start_sender_windows,
        batch_bytes=24_000,
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cut off"
    ):
        patch.setattr(runner, "append_by_day", append_and_fail)
        resume()
    resume()
    assert len(bytes_per_batch(run)) > 1
    assert_matches_sql_definition(
        read_table(spark, run.table("windows")), "event_time_window", awkward_data
    )


def test_latency_table_includes_batches_completed_just_before_failure(spark, tmp_path):
    rng = random.Random(10)
    run = make_small_run(tmp_path)
    failures = [ConnectionError("cut off")]
    write_table(
        tmp_path,
        MESSAGES,
        [message(i, i, random_hex_string(rng, 300)) for i in range(150)],
    )

    def fail_once(batch_df, batch_id):
        if batch_df.count() and batch_id == 2 and failures:
            raise failures.pop()

    def resume():
        start_query = lambda stream_df, run: run.start(stream_df, fail_once)
        await_query = partial(monitoring.record_latency, spark)
        replay_stored(
            spark,
            MESSAGES.path(str(tmp_path)),
            MESSAGES.schema,
            run,
            start_query,
            await_query,
            BATCH_BYTES,
        )

    with pytest.raises(StreamingQueryException, match="cut off"):
        resume()
    resume()
    batch_ids, row_counts = zip(
        *collect_sorted_rows(
            read_table(spark, run.table("latency")).select("batch_id", "input_rows")
        )
    )
    assert batch_ids == tuple(range(len(batch_ids))) and sum(row_counts) == 150


def test_only_single_row_spool_files_exceed_batch_size(spark, tmp_path):
    rng = random.Random(9)
    spool = Spool(spark, str(tmp_path), MESSAGES.schema, BATCH_BYTES)
    rows = [
        message(i, i, random_hex_string(rng, 30_000 if i == 40 else 300))
        for i in range(100)
    ]
    spool.add(create_dataframe(spark, MESSAGES, rows[:90][::-1]), expected_bytes=0)
    spool.add(create_dataframe(spark, MESSAGES, rows[90:]), expected_bytes=0)
    files = spark.read.parquet(str(tmp_path)).groupBy(
        "_metadata.file_modification_time", "_metadata.file_size"
    )
    files = sorted(files.agg({"message_id": "collect_list"}).collect())
    assert [message_id for _, _, ids in files for message_id in sorted(ids)] == list(
        range(100)
    )
    assert [ids for _, size, ids in files if size > BATCH_BYTES] == [[40]]


@pytest.mark.parametrize(
    ("job", "kept"),
    [
        (partial(scoring.start_rerouting, model=MODEL), 2),
        (scoring.start_pane_metrics, 1),
    ],
)
def test_on_time_messages_are_cached_only_as_aggregates(
    spark, tmp_path, monkeypatch, job, kept
):
    feed = FileFeed(spark, tmp_path, MESSAGES)
    run = make_small_run(tmp_path)
    original_cached = runner.cached
    row_counts = []
    monkeypatch.setattr(
        runner,
        "cached",
        lambda df: row_counts.append(df.persist().count()) or original_cached(df),
    )
    feed.deliver([message(i, 1, payload() if i else "ping") for i in range(2_000)])
    run.end_feed(spark)
    await_termination(job(feed.stream(), run))
    assert sum(row_counts) == kept
