"""Test CLI commands end to end, from argument parsing to output tables."""

import re
from functools import partial

import pytest

from clearlane.cli import main
from clearlane.sources.channels import MessageFolder
from clearlane.sources.models import MissingModelError, load_models
from clearlane.sources.store import read_table
from clearlane.sources.tables import EVENTS, MESSAGES, MODELS, RELEASES, REPORTS
from tests.helpers import (
    assert_matches_sql_definition,
    assert_same_rows,
    read_export_files,
    collect_sorted_rows,
    write_files,
)


@pytest.fixture(scope="module")
def command_line(spark, awkward_data, tmp_path_factory):
    tables = {
        "EVENTS": EVENTS,
        "MESSAGES": MESSAGES,
        "MODELS": MODELS,
        "RELEASES": RELEASES,
        "REPORTS": REPORTS,
    }
    input_paths = {name: table.path(awkward_data) for name, table in tables.items()}
    input_paths |= {
        "DATA": awkward_data,
        "EXPORTS": write_files(
            tmp_path_factory.mktemp("in"), read_export_files(awkward_data)
        ),
    }

    def run_commands(output_dir, commands):
        for command in commands.split(";"):
            main(
                [
                    input_paths.get(arg, arg.replace("OUT", str(output_dir)))
                    for arg in command.split()
                ],
                spark,
            )
        return output_dir

    return run_commands


@pytest.fixture
def clearlane(command_line, tmp_path):
    return partial(command_line, tmp_path)


def test_ingest_train_and_reroute_end_to_end(spark, clearlane, tmp_path):
    clearlane("ingest EXPORTS OUT/topic")
    clearlane("train EXPORTS OUT/models --fraction 1")
    clearlane(
        "reroute OUT/topic OUT/models OUT/live --start earliest --until end --buckets 0 --alternatives 3"
    )
    clearlane("decode OUT/topic OUT --on-invalid fail")
    clearlane(
        "score OUT/events OUT/models OUT/batch --buckets 0 --alternatives 3 --report"
    )

    live_df, batch_df = (
        read_table(spark, f"{tmp_path}/{job}/decisions") for job in ("live", "batch")
    )
    assert not live_df.filter("alternative_3 IS NOT NULL").isEmpty()
    assert_same_rows(live_df, batch_df)
    input_count_df = read_table(spark, f"{tmp_path}/live/latency").selectExpr(
        "sum(input_rows)"
    )
    assert collect_sorted_rows(input_count_df) == [
        (MessageFolder(f"{tmp_path}/topic").read(spark).count(),)
    ]


def test_reroute_fails_fast_without_a_model(clearlane, tmp_path):
    with pytest.raises(MissingModelError):
        clearlane("reroute MESSAGES OUT/models OUT/live --until end")
    assert not (tmp_path / "live").exists()


def test_training_commands(spark, clearlane, awkward_data, tmp_path):
    clearlane("train-on-archive REPORTS OUT/models --model-name first --load sum")
    clearlane("retrain REPORTS OUT/models second --model-name first")
    assert list(load_models(spark, f"{tmp_path}/models")) == ["first", "second"]

    clearlane("build-features REPORTS OUT/features")
    clearlane("merge-features EXPORTS OUT/features")
    columns = (
        "street",
        "vehicle_count",
        "avg_severity",
        "traffic_load",
        "new_reports",
        "change",
    )
    merged_df = read_table(spark, f"{tmp_path}/features").select(*columns)
    assert_matches_sql_definition(merged_df, "street_features_merge", awkward_data)


def test_queries_are_listed_printed_and_stored(
    spark, clearlane, awkward_data, tmp_path, capsys
):
    clearlane("list-queries")
    clearlane("query visibility_severity DATA")
    clearlane("query cell_heatmap DATA --to OUT/tiles")
    stdout = capsys.readouterr().out
    assert (
        "cell_heatmap: Congestion map tiles" in stdout
        and "10_plus" in stdout
        and ": None" not in stdout
    )
    assert_matches_sql_definition(
        read_table(spark, f"{tmp_path}/tiles"), "cell_heatmap", awkward_data
    )
    with pytest.raises(SystemExit, match="no query named"):
        clearlane("query nonsense DATA")


TO_END = "--start earliest --until end"
LOCATED_EVENTS_SQL = "FROM (WITH feed AS ($normalize_events) FROM ($located_feed))"
CELL_DECISION_COUNT_SQL = "count(DISTINCT (window_start, cell_x, cell_y, street))"

# Maps each command to (output table, aggregate expressions, reference SQL for the expected values).
COMMAND_OUTPUTS = {
    "load-exports EXPORTS OUT/records --multiline": (
        "records",
        "count(*), sum(severity)",
        "FROM ($csv_records)",
    ),
    "audit-exports EXPORTS OUT/audit": (
        "audit",
        "count(*), sum(complete_records)",
        "FROM ($csv_file_audit)",
    ),
    "replay EXPORTS MODELS OUT --window-seconds 30": (
        "decisions",
        "sum(load), max(unix_seconds(window_start) % 30)",
        "SELECT sum(load), 0 FROM ($replayed_csv_decisions)",
    ),
    "train-and-score REPORTS EVENTS OUT --load training": (
        "decisions",
        "count(*), sum(load)",
        "FROM ($reroute_with_training_load)",
    ),
    "score-on-time EVENTS MODELS OUT; restate EVENTS MODELS OUT": (
        "revisions/*/*/applied",
        "sum(copies), count(*)",
        "SELECT count(*), count(DISTINCT event_id) "
        "FROM (WITH feed AS (FROM ($sender_timed_events) WHERE late) FROM ($located_feed))",
    ),
    "forecast EVENTS MODELS OUT --grid-size 0.05": (
        "predictions",
        "max(window_start)",
        "FROM ($key_by_bucket) WHERE window_start < (SELECT max(window_start) FROM ($key_by_bucket))",
    ),
    "estimate-severity REPORTS OUT": (
        "predictions",
        "count(*) - count(DISTINCT report_id)",
        "SELECT 0",
    ),
    "cluster-rhythms REPORTS OUT": (
        "streets",
        "count(*), sum(reports)",
        "FROM (SELECT count(start_time) AS reports FROM congestion_reports WHERE street NOT NULL GROUP BY street) "
        "WHERE reports >= 20",
    ),
    "train-per-city REPORTS OUT/models": (
        "models",
        "count(*), sum(streets)",
        "FROM (SELECT count(DISTINCT street) AS streets FROM ($training_reports) WHERE city NOT NULL GROUP BY city), "
        "range(3) WHERE streets >= 3",
    ),
    "sketch-roads EVENTS OUT/sketches": (
        "sketches",
        "count(*)",
        "FROM (WITH feed AS (FROM traffic_events) "
        "SELECT DISTINCT date_trunc('minute', arrived_at) FROM ($usable_feed))",
    ),
    "watch-exports EXPORTS OUT/topic OUT --until caught-up": (
        "ledger",
        "count(*), sum(records), sum(published)",
        "FROM ($export_ledger)",
    ),
    "publish-archive REPORTS OUT/topic OUT --rows 500 --lots 9 --until end": (
        "topic",
        "count(*)",
        "FROM ($complete_report_values)",
    ),
    f"capture MESSAGES OUT {TO_END}": (
        "messages",
        "count(*), sum(message_id)",
        "FROM traffic_messages",
    ),
    f"reroute MESSAGES MODELS OUT --wall-clock --window-seconds 1 --interval 0 {TO_END}": (
        "metrics",
        "sum(events)",
        f"SELECT count(*) {LOCATED_EVENTS_SQL}",
    ),
    f"reroute MESSAGES MODELS OUT {TO_END}; compact-decisions OUT/decisions --grace 0": (
        "decisions",
        "count(*), sum(load), count(alternative_2)",
        "FROM ($reroute_stream)",
    ),
    f"reroute MESSAGES MODELS OUT {TO_END} --keep-days 1 --grace 0; tidy-outputs OUT --keep-days 1": (
        "decisions",
        "count(*), sum(load)",
        "FROM ($reroute_stream) WHERE window_start >= '2024-01-01 00:00:00Z'",
    ),
    "sender-windows MESSAGES OUT --stored --batch-bytes 40000": (
        "latency",
        "max(batch_id) > 1, sum(input_rows)",
        f"SELECT true, count(*) {LOCATED_EVENTS_SQL}",
    ),
    "repair-reports REPORTS OUT": (
        "reports",
        "count(*), count(street_from), count(visibility_from)",
        "FROM ($repair_incomplete_reports) WHERE status != 'incomplete'",
    ),
    f"wall-clock-windows EVENTS MODELS OUT --decoded --window-seconds 1 --interval 0 {TO_END}": (
        "decisions",
        "sum(event_count), sum(severity_sum)",
        "FROM ($window_street_stats)",
    ),
    f"reroute-by-release MESSAGES MODELS RELEASES OUT --buckets 0 {TO_END}": (
        "decisions",
        "count(*), sum(load)",
        f"SELECT {CELL_DECISION_COUNT_SQL}, sum(severity) {LOCATED_EVENTS_SQL}",
    ),
    f"pane-metrics MESSAGES OUT --buckets 0 {TO_END}": (
        "metrics",
        "sum(events), sum(unique_roads)",
        f"SELECT count(*), {CELL_DECISION_COUNT_SQL} {LOCATED_EVENTS_SQL}",
    ),
    f"sender-windows MESSAGES OUT --buckets 0 {TO_END}": (
        "late_events",
        "count(*), sum(event_id)",
        f"{LOCATED_EVENTS_SQL} WHERE arrived_at >= time_bucket(INTERVAL 10 SECOND, sent_at) + INTERVAL 40 SECOND",
    ),
    f"sliding-loads MESSAGES MODELS OUT --buckets 0 {TO_END}": (
        "sliding_loads",
        "sum(event_count), sum(mean_load)",
        f"SELECT 6 * count(*), sum(severity) {LOCATED_EVENTS_SQL}",
    ),
    f"jam-sessions EVENTS OUT --decoded {TO_END}": (
        "sessions",
        "count(*), sum(event_count)",
        "FROM ($jam_sessions_stream)",
    ),
    f"street-status MESSAGES MODELS OUT --buckets 0 {TO_END}": (
        "status",
        "sum(windows_seen)",
        f"SELECT {CELL_DECISION_COUNT_SQL} {LOCATED_EVENTS_SQL}",
    ),
    f"raise-alerts EVENTS MODELS OUT --decoded {TO_END}": (
        "notices",
        "count(*), max(raised_at)",
        "SELECT count(*) + count(cleared_at), max(raised_at) FROM ($sustained_high_alerts_stream)",
    ),
    f"raise-alerts EVENTS MODELS OUT --decoded --buckets 0 --grid-size 1 {TO_END}": (
        "notices",
        "min(high_windows) >= 3, count(*) - count(cell_x)",
        "SELECT true, 0",
    ),
    f"learn-online MESSAGES MODELS OUT {TO_END}": (
        "history",
        "sum(points)",
        "SELECT count(*) FROM ($reroute_stream)",
    ),
    f"archive-messages MESSAGES OUT {TO_END}": (
        "archive",
        "count(*), sum(message_id)",
        "FROM ($message_archive_stream)",
    ),
    f"feed-health MESSAGES OUT {TO_END}": (
        "health",
        "sum(redelivered), sum(invalid)",
        "FROM ($exact_feed_health)",
    ),
    f"watch-deviations MESSAGES REPORTS OUT {TO_END}": (
        "deviations",
        "sum(event_count), sum(event_count * live_severity)",
        "SELECT count(*), sum(severity) FROM ($normalize_events)",
    ),
    f"busiest-streets MESSAGES OUT {TO_END}": (
        "counters",
        "count(DISTINCT street)",
        "FROM ($normalize_events)",
    ),
}
