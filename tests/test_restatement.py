"""Tests for restating a stored decision table with late events."""

from clearlane.plans.restatement import DecisionTable
from clearlane.sources.tables import EVENTS
from tests.helpers import (
    MODEL,
    assert_same_rows,
    at,
    event,
    create_dataframe,
    collect_sorted_rows,
)

DECISION_COLUMNS = [
    "window_start",
    "bucket",
    "street",
    "load",
    "level",
    "alternative_1",
    "alternative_2",
]


def test_merge_is_idempotent_and_restates_only_panes_with_late_events(spark, tmp_path):
    on_time_events = [
        event(1, 1, "Jam", 9, sent=1),
        event(2, 39.9, "Calm", 2, sent=2),
        event(3, 15, "Other", 1),
    ]
    events_df = create_dataframe(
        spark,
        EVENTS,
        [
            *on_time_events,
            event(4, 40, "Calmer", 0.5, sent=3),
            event(4, 40, "Calmer", 0.5, sent=3),
        ],
    )
    table = DecisionTable(spark, str(tmp_path))
    table.write_on_time(events_df, MODEL)
    assert [table.merge_late(events_df, MODEL) for _ in range(2)] == [2, 0]

    assert set(
        collect_sorted_rows(
            table.read().select(
                "street", "load", "alternative_1", "earlier_level", "change"
            )
        )
    ) == {
        ("Jam", 9, "Calmer", "HIGH", "updated"),
        ("Calm", 2, None, "LOW", "unchanged"),
        ("Calmer", 1, None, None, "inserted"),
        ("Other", 1, None, "LOW", "unchanged"),
    }
    assert collect_sorted_rows(
        table.read().select("window_start", "revision").distinct()
    ) == [(at(0), 1), (at(10), 0)]


def test_overlapping_incremental_merges_match_single_merge(
    spark, awkward_data, tmp_path
):
    events_df = EVENTS.read(spark, awkward_data)
    table = DecisionTable(spark, str(tmp_path))
    table.write_on_time(events_df, MODEL)
    expected_count = table.merge_late(events_df, MODEL)
    expected_df = table.read().select(DECISION_COLUMNS)

    table.write_on_time(events_df, MODEL)
    assert (
        sum(
            table.merge_late(events_df.filter(f"event_id % {step} = 0"), MODEL)
            for step in (3, 2, 1)
        )
        == expected_count
    )
    assert_same_rows(table.read().select(DECISION_COLUMNS), expected_df)
