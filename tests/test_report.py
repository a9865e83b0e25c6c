"""Tests for the operator report of a batch with many partitions. Street names with line breaks are synthetic."""

from pathlib import Path

from clearlane.operators.report import sort_for_report, build_report_entries
from clearlane.operators.scoring import build_decisions, with_load
from clearlane.rules import DEFAULT_RULES
from clearlane.session import configured
from clearlane.sources.report_files import append_report, read_entries
from clearlane.sources.scratch import cached, materialize
from tests.helpers import MODEL, collect_sorted_rows

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def decisions(spark):
    """Build decisions for panes on both sides of midnight, skewed so that one pane has a third of all streets."""
    totals_df = spark.range(3_000, numPartitions=5).selectExpr(
        "timestamp_seconds(86300 + if(id % 3 = 0, 0, id % 20 * 10)) AS window_start",
        "int(id % 3) AS bucket",
        r"concat('St ', id, repeat('\n', id % 7 div 5)) AS street",
        "1 + id % 4 AS event_count",
        "double(id % 11) AS severity_sum",
        "id * 7919 % 3001 AS first_event_id",
    )
    return materialize(build_decisions(with_load(totals_df), MODEL))


def test_report_entries_and_metrics_blocks_use_one_shuffle_and_one_sort(spark, capsys):
    build_report_entries(sort_for_report(decisions(spark)), 0.5).explain()
    plan = capsys.readouterr().out
    assert [plan.count(node) for node in ("Exchange", "Sort ", "FileScan")] == [1, 1, 1]


def test_panes_round_trip_in_order_across_files_and_days(spark, tmp_path):
    decisions_df, rows_by_pane = decisions(spark), {}
    with configured(spark, MANY_PARTITIONS_CONF), cached(
        sort_for_report(decisions_df)
    ) as sorted_df:
        segments = append_report(
            build_report_entries(sorted_df, 0.5), str(tmp_path), 0, DEFAULT_RULES
        )
    file_contents = [
        file.read_text() for segment in segments for file in Path(segment).glob("*.txt")
    ]
    assert len(segments) == 2 and len(file_contents) > 6
    assert all(
        text.startswith("[Bucket-") and text.endswith(" events/sec\n\n")
        for text in file_contents
    )

    for row in sorted(
        decisions_df.collect(),
        key=lambda row: (row.window_start, row.bucket, row.first_event_id),
    ):
        rows_by_pane.setdefault((row.window_start, row.bucket), []).append(row)
    entries = iter(
        collect_sorted_rows(read_entries(spark, str(tmp_path), segments, DEFAULT_RULES))
    )
    for pane_rows in rows_by_pane.values():
        for expected_position, (row, (*_, position, kind, text)) in enumerate(
            zip(pane_rows, entries), 1
        ):
            assert (position, kind) == (
                expected_position,
                "decision",
            ) and f" | {row.street} | " in text
        *_, position, kind, text = next(entries)
        assert (position, kind) == (len(pane_rows) + 1, "metrics")
        event_count = sum(row.event_count for row in pane_rows)
        metric_values = [line.partition(" : ")[2] for line in text.split("\n")[2:-1]]
        assert metric_values == [
            f"{event_count}",
            f"{len(pane_rows)}",
            "0.500 sec",
            f"{event_count / 10:.2f} events/sec",
        ]
    assert not list(entries)
