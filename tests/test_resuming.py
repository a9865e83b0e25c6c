"""Windowed jobs produce the same output across restarts and crashes on a jittered feed, and when an unordered
multi-file table is replayed in several batches. No late-arriving rows are lost.
"""

from collections import defaultdict
from functools import partial
from pathlib import Path

import pytest

from clearlane.definitions import read_sql_definition
from clearlane.sources.daily import append_by_day, list_active_segments
from clearlane.sources.models import load_production_model
from clearlane.sources.store import list_batch_ids, read_table
from clearlane.sources.tables import EVENTS, MESSAGES, MODELS, RELEASES, REPORTS
from clearlane.streaming import (
    alerts,
    archive,
    learning,
    monitoring,
    releases,
    runner,
    scoring,
    status,
    windows,
)
from clearlane.streaming.replay import replay
from clearlane.streaming.runner import await_termination
from tests.feeds import FileFeed, delete_last_commit, split_into_batches, make_small_run
from tests.helpers import (
    assert_matches_sql_definition,
    assert_same_rows,
    query_duckdb,
    event,
    message,
    payload,
    collect_sorted_rows,
)


def run_with_stops(spark, data_dir, folder, table, start_job):
    """Run a job over four input batches, stopping after each and simulating a crash after the second."""
    feed = FileFeed(spark, folder, table)
    run = make_small_run(folder, disorder_seconds=15)
    for batch_index, rows in enumerate(
        split_into_batches(table, data_dir, 4, jitter_seconds=15)
    ):
        feed.deliver(rows)
        if batch_index == 3:
            run.end_feed(spark)
        await_termination(start_job(feed.stream(), run))
        if batch_index == 1:
            delete_last_commit(run)
    return run


def replay_from_many_files(spark, data_dir, folder, table, start_job):
    feed = FileFeed(spark, folder, table)
    for rows in reversed(split_into_batches(table, data_dir, 5, jitter_seconds=600)):
        feed.deliver(rows)
    run = replay(
        spark,
        table,
        str(folder),
        start_job,
        batch_bytes=table.stored_bytes(spark, data_dir) * 2 // 3,
    )
    assert len(
        list(Path(run.table("inbox")).glob("[!_]*"))
    ) > 1 and not list_active_segments(spark, run.table("late"))
    return run


@pytest.fixture(scope="module")
def model(spark, awkward_data):
    return load_production_model(spark, awkward_data)


@pytest.fixture(scope="module", params=[run_with_stops, replay_from_many_files])
def resumed(request, spark, awkward_data, model, pool, tmp_path_factory):
    """Start all jobs concurrently and return a function that waits for a given job's completed run."""
    table_paths = {
        "model_table": MODELS.path(awkward_data),
        "release_table": RELEASES.path(awkward_data),
    }
    snapshot_interval = 3 if request.param is run_with_stops else 2
    jobs = {
        scoring.start_rerouting: (MESSAGES, {"model": model}),
        scoring.start_pane_metrics: (MESSAGES, {}),
        archive.start_archiving: (MESSAGES, {}),
        windows.start_sender_windows: (EVENTS, {}),
        windows.start_sliding_loads: (EVENTS, {"model": model}),
        windows.start_jam_sessions: (EVENTS, {}),
        status.start_street_status: (
            EVENTS,
            {"model": model, "snapshot_every": snapshot_interval},
        ),
        alerts.start_alerts: (EVENTS, {"model": model}),
        monitoring.start_feed_health: (MESSAGES, {}),
        monitoring.start_deviation_watch: (
            EVENTS,
            {"reports": REPORTS.read(spark, awkward_data)},
        ),
        monitoring.start_busiest_streets: (EVENTS, {}),
        releases.start_scoring_by_release: (EVENTS, table_paths),
        learning.start_online_learning: (
            EVENTS,
            {"model": model, "period_seconds": 60},
        ),
    }
    submit = partial(pool.submit, request.param, spark, awkward_data)
    futures = {
        job: submit(
            tmp_path_factory.mktemp(job.__name__), table, partial(job, **kwargs)
        )
        for job, (table, kwargs) in jobs.items()
    }
    return lambda job: futures[job].result()


def assert_rerouting_complete(spark, run, data_dir):
    assert_matches_sql_definition(
        read_table(spark, run.table("decisions")), "reroute_stream", data_dir
    )
    assert_matches_sql_definition(
        read_table(spark, run.table("metrics")), "window_metrics_stream", data_dir
    )
    assert_matches_sql_definition(
        scoring.read_report(spark, run).drop("latency_seconds"),
        "pane_report_entries",
        data_dir,
    )
    decoded_sql = read_sql_definition("decoded_messages")
    on_grid_sql = read_sql_definition("is_on_grid")
    invalid_sql = f"SELECT message_id, payload, count(*) FROM ({decoded_sql}) WHERE NOT (valid AND {on_grid_sql}) GROUP BY ALL"
    quarantine_df = read_table(spark, run.table("quarantine")).filter("reason != ''")
    assert_same_rows(
        quarantine_df.groupBy("message_id", "payload").count(),
        query_duckdb(data_dir, invalid_sql),
    )


def test_rerouting(spark, awkward_data, resumed):
    assert_rerouting_complete(spark, resumed(scoring.start_rerouting), awkward_data)


@pytest.mark.parametrize("table", ["decisions", "metrics", "report", "quarantine"])
def test_small_batch_writes_one_file_per_date_partition(spark, resumed, table):
    segments = list_active_segments(
        spark, resumed(scoring.start_rerouting).table(table)
    )
    assert {len(list(Path(segment).glob("part-*"))) for segment in segments} == {1}


def test_archive(spark, awkward_data, resumed):
    archived_df = archive.read_archive(spark, resumed(archive.start_archiving))
    assert_matches_sql_definition(archived_df, "message_archive_stream", awkward_data)


def test_all_late_events_are_written_to_late_table(spark, awkward_data, resumed):
    late_cte = (
        f"WITH feed AS (FROM ({read_sql_definition('sender_timed_events')}) WHERE late)"
    )
    expected = query_duckdb(
        awkward_data,
        f"{late_cte} SELECT event_id, street FROM ({read_sql_definition('located_feed')})",
    )
    late_df = read_table(
        spark, resumed(windows.start_sender_windows).table("late_events")
    )
    assert_same_rows(late_df.select("event_id", "street"), expected)


def test_status_is_correct_across_snapshot(spark, awkward_data, resumed):
    run = resumed(status.start_street_status)
    assert len(list_batch_ids(spark, run.table("status/snapshots"))) == 1
    assert_matches_sql_definition(
        status.read_status(spark, run), "street_status_upsert_stream", awkward_data
    )


def test_each_alert_is_raised_and_cleared_once(spark, awkward_data, resumed):
    run = resumed(alerts.start_alerts)
    alerts_df = alerts.read_alerts(spark, run)
    notices_df = read_table(spark, run.table("notices"))
    assert_matches_sql_definition(
        alerts_df, "sustained_high_alerts_stream", awkward_data
    )
    key_columns = "bucket", "street", "raised_at"
    assert_same_rows(
        notices_df.filter("notice = 'raised'").select(*key_columns),
        alerts_df.select(*key_columns),
    )
    assert_same_rows(
        notices_df.filter("notice = 'cleared'").drop("notice"),
        alerts_df.filter("cleared_at IS NOT NULL"),
    )


def test_feed_health(spark, awkward_data, resumed):
    health_df = read_table(spark, resumed(monitoring.start_feed_health).table("health"))
    assert_matches_sql_definition(
        health_df.drop("p95_delay"), "exact_feed_health", awkward_data
    )


def test_busiest_streets(spark, awkward_data, resumed):
    busiest_df = monitoring.read_busiest_streets(
        spark, resumed(monitoring.start_busiest_streets)
    )
    assert_same_rows(busiest_df, monitoring.approx_busiest_streets(spark, awkward_data))


def reference_online_updates(data_dir, model, period_seconds):
    points_by_period = defaultdict(list)
    points = f"SELECT epoch(window_start)::BIGINT, scaled_load FROM ({read_sql_definition('kmeans_predict')})"
    for second, point in collect_sorted_rows(query_duckdb(data_dir, points)):
        points_by_period[second - second % period_seconds].append(point)
    state = {cluster.cluster_id: (cluster.centroid, 1) for cluster in model.clusters}
    for period_start, points in sorted(points_by_period.items()):
        assignments = [
            min(state, key=lambda cluster: (abs(point - state[cluster][0]), cluster))
            for point in points
        ]
        for cluster, (centroid, weight) in state.items():
            members = [
                point
                for point, assigned in zip(points, assignments)
                if assigned == cluster
            ]
            new_centroid = (
                (centroid * weight / 2 + sum(members)) / (weight / 2 + len(members))
                if members
                else centroid
            )
            state[cluster] = new_centroid, weight / 2 + len(members)
            yield period_start, cluster, len(members), *map(
                pytest.approx, state[cluster]
            )


def collect_centroid_history(history_df):
    return collect_sorted_rows(
        history_df.selectExpr(
            "unix_seconds(period_start)", "cluster_id", "points", "centroid", "weight"
        )
    )


def test_online_learning_follows_update_rule(spark, data_dir):
    expected = list(
        reference_online_updates(data_dir, load_production_model(spark, data_dir), 900)
    )
    assert (
        collect_centroid_history(learning.online_model_update_stream(spark, data_dir))
        == expected
    )


def test_online_learning_processes_each_period_once(
    spark, awkward_data, resumed, model
):
    run = resumed(learning.start_online_learning)
    expected = list(reference_online_updates(awkward_data, model, 60))
    assert collect_centroid_history(read_table(spark, run.table("history"))) == expected
    latest_model = learning.load_online_model(spark, run)
    assert (latest_model.centroids, latest_model.scaler) == (
        [row[3] for row in expected[-3:]],
        model.scaler,
    )


def test_online_learning_with_multiple_fetches_per_batch(
    spark, awkward_data, model, tmp_path, monkeypatch
):
    monkeypatch.setattr(learning, "_PERIODS_PER_FETCH", 1)
    job = partial(learning.start_online_learning, model=model, period_seconds=60)
    run = run_with_stops(spark, awkward_data, tmp_path, EVENTS, job)
    assert collect_centroid_history(read_table(spark, run.table("history"))) == list(
        reference_online_updates(awkward_data, model, 60)
    )


def test_rerouting_tolerates_cache_eviction_between_writes(
    spark, awkward_data, model, tmp_path, monkeypatch
):
    def append_and_clear_cache(*args):
        append_by_day(*args)
        spark.catalog.clearCache()

    monkeypatch.setattr(runner, "append_by_day", append_and_clear_cache)
    run = run_with_stops(
        spark,
        awkward_data,
        tmp_path,
        MESSAGES,
        partial(scoring.start_rerouting, model=model),
    )
    assert_rerouting_complete(spark, run, awkward_data)


# Maps each job to (input table, output table, column holding the row count per window).
COUNTING_JOBS = {
    scoring.start_pane_metrics: (MESSAGES, "metrics", "events"),
    monitoring.start_feed_health: (MESSAGES, "health", "messages"),
    windows.start_sender_windows: (EVENTS, "windows", "event_count"),
    windows.start_jam_sessions: (EVENTS, "sessions", "event_count"),
}


@pytest.fixture(scope="module")
def run_out_of_order(spark, side_by_side, tmp_path_factory):
    folders = {job: tmp_path_factory.mktemp("late") for job in COUNTING_JOBS}

    def run_job(job):
        feed = FileFeed(spark, folders[job], COUNTING_JOBS[job][0])
        run = make_small_run(folders[job])
        for seconds in ([100, 240], [1, 239.5], [2, 210, 239.9, 240, 241]):
            make_row = (
                partial(message, text=payload())
                if feed.table is MESSAGES
                else partial(event, severity=1)
            )
            row_kwargs = (
                {} if feed.table is MESSAGES else {"street": str(second)}
                for second in seconds
            )
            feed.deliver(
                [
                    make_row(int(10 * second), second, **kwargs)
                    for second, kwargs in zip(seconds, row_kwargs)
                ]
            )
        await_termination(job(feed.stream(), run))
        run.end_feed(spark)
        await_termination(job(feed.stream(), run))
        return run

    return side_by_side(test_every_row_is_in_a_window_or_in_the_late_table, run_job)


@pytest.mark.parametrize("job", COUNTING_JOBS)
def test_every_row_is_in_a_window_or_in_the_late_table(spark, run_out_of_order, job):
    run, (_, table, column) = run_out_of_order(job=job), COUNTING_JOBS[job]
    ((windowed_count,),) = collect_sorted_rows(
        read_table(spark, run.table(table)).selectExpr(f"sum({column})")
    )
    late_count = read_table(spark, run.table("late")).count()
    assert late_count > 0 and windowed_count + late_count == 9
