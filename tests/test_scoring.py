"""Test cells, buckets, decisions and the text report against hand-computed cases and a Python reference."""

import math
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clearlane.functions.numbers import format_fixed_point
from clearlane.functions.text import format_decision, metrics_block
from clearlane.model import Cluster, Model, Scaler
from clearlane.operators.scoring import (
    pane_metrics,
    score_events,
    compute_street_levels,
    compute_street_totals,
)
from clearlane.operators.spatial import locate_events, with_bucket
from clearlane.operators.timeline import find_episodes
from clearlane.plans.scoring import run_decision_report, run_metrics_report, run_scoring
from clearlane.rules import PER_CELL_RULES, ScoringRules
from clearlane.sources.models import MissingModelError, save_model
from clearlane.sources.scratch import create_small_df
from clearlane.sources.store import read_table
from clearlane.sources.tables import EVENTS
from tests.helpers import MODEL, at, event, create_dataframe, collect_sorted_rows

WORKED_EXAMPLE = [
    event(0, 0, "Main St", 4),
    event(1, 1, "Oak Ave", 1),
    event(2, 2, "Main St", 4),
    event(3, 3, "Elm St", 1, lon=-118.035),
    event(4, 4, "Pine Rd", 3),
    event(5, 5, "Pine Rd", 2),
    event(6, 5, "I-5 N", 4, lat=34.045),
    event(7, 6, "I-5 N", 3, lat=34.045),
    event(8, 7, "Main St", 4, lat=34.025),
    event(9, 7, "Main St", 3, lat=34.025),
    event(10, 8, "Broadway", 4, 40.705, -74.015),
    event(11, 9.999, "Broadway", 4, 40.705, -74.015),
    event(12, 10, "Main St", 2),
]


@pytest.fixture
def events(spark):
    return create_dataframe(spark, EVENTS, WORKED_EXAMPLE)


def test_worked_example_decisions(events):
    assert collect_sorted_rows(
        score_events(events, MODEL).drop("window_end", "cluster_id")
    ) == [
        (at(0), 2, "Main St", 8, 2.0, "HIGH", "Oak Ave", "Elm St"),
        (at(0), 1, "Broadway", 8, 2.0, "HIGH", "Main St", None),
        (at(0), 1, "Main St", 7, 1.5, "HIGH", "Broadway", None),
        (at(0), 0, "I-5 N", 7, 1.5, "HIGH", None, None),
        (at(0), 2, "Elm St", 1, -1.5, "LOW", None, None),
        (at(0), 2, "Oak Ave", 1, -1.5, "LOW", None, None),
        (at(0), 2, "Pine Rd", 5, 0.5, "MEDIUM", None, None),
        (at(10), 2, "Main St", 2, -1.0, "LOW", None, None),
    ]


def test_worked_example_metrics(events):
    assert collect_sorted_rows(pane_metrics(compute_street_totals(events))) == [
        (at(0), at(10), 0, 2, 1, 0.2),
        (at(0), at(10), 1, 4, 2, 0.4),
        (at(0), at(10), 2, 6, 4, 0.6),
        (at(10), at(20), 2, 1, 1, 0.1),
    ]


def test_text_reports_contain_complete_lines_and_blocks(events, tmp_path):
    run_decision_report(score_events(events, MODEL), str(tmp_path))
    run_metrics_report(events, str(tmp_path))
    lines, blocks = (
        "".join(
            part.read_text(encoding="utf-8")
            for part in tmp_path.glob(f"{folder}/version=*/part-*")
        )
        for folder in ("decision_lines", "metrics_blocks")
    )
    assert len(lines.splitlines()) == 8
    assert set(lines.splitlines()) > {
        "[Bucket-2] 🚨 HIGH | Main St | Load=2.00 | Reroute → Oak Ave, Elm St",
        "[Bucket-0] 🚨 HIGH | I-5 N | Load=1.50 | Reroute → ",
        "[Bucket-2] ⚠️ MEDIUM | Pine Rd | Load=0.50",
        "[Bucket-2] 🟢 LOW | Oak Ave | Load=-1.50",
    }
    assert (
        "📊 METRICS | Bucket-2 | Window=2024-01-01 00:00:00 → 2024-01-01 00:00:10\n"
        "   Events Processed   : 6\n"
        "   Unique Roads       : 4\n"
        "   Throughput         : 0.60 events/sec\n"
    ) in blocks


def test_text_includes_cell_and_latency_when_applicable(events):
    last_event_df = events.filter("event_id = 12")
    (line,) = (
        score_events(last_event_df, MODEL, PER_CELL_RULES)
        .select(format_decision(PER_CELL_RULES))
        .first()
    )
    (block,) = (
        pane_metrics(compute_street_totals(last_event_df))
        .select(metrics_block(latency_seconds="0.0421D"))
        .first()
    )
    assert line == "[Cell-1700/-5900] 🟢 LOW | Main St | Load=-1.00"
    assert block.splitlines()[3] == "   Processing Latency : 0.042 sec"


def test_fixed_point_formatting_matches_python(spark):
    values = [
        0.125,
        0.375,
        -0.001,
        -0.0,
        0.005,
        2.675,
        1234567.891,
        *(eighths / 8 for eighths in range(-50, 50)),
    ]
    formatted = (
        create_small_df(spark, zip(values), "x double")
        .select(format_fixed_point("x", 2))
        .collect()
    )
    assert [text for (text,) in formatted] == [f"{value:.2f}" for value in values]


def test_cell_indices_truncate_and_off_grid_positions_are_dropped(spark):
    positions = [
        (34.005, -118.015),
        (-0.019, 0.019),
        (-0.03, 0.11),
        (42949672.95, 0),
        (42949672.97, 0),
        (0, -1e300),
    ]
    events = create_dataframe(
        spark,
        EVENTS,
        [
            event(event_id, 0, "A", 1, *position)
            for event_id, position in enumerate(positions)
        ],
    )
    assert collect_sorted_rows(
        locate_events(events).select("event_id", "cell_x", "cell_y")
    ) == [
        (0, 1700, -5900),
        (1, 0, 0),
        (2, -1, 5),
        (3, 2**31 - 1, 0),
    ]


@pytest.mark.parametrize("buckets", [3, 48, 2**31 - 1])
def test_bucket_matches_python_hash_of_cell(spark, buckets):
    rng = random.Random(1)
    boundary_values = [-(2**31), -2, -1, 0, 1, 2**31 - 1]
    cells = [(x, y) for x in boundary_values for y in boundary_values]
    cells += [
        (rng.randrange(-(2**31), 2**31), rng.randrange(-9_000, 9_000))
        for _ in range(5_000)
    ]
    bucketed_df = with_bucket(
        create_small_df(spark, cells, "cell_x bigint, cell_y bigint"), buckets
    )
    assert collect_sorted_rows(bucketed_df) == sorted(
        (*cell, abs(hash(cell)) % buckets) for cell in cells
    )


def reference_decisions(rows, rules):
    panes = defaultdict(lambda: defaultdict(float))
    for _, arrived_at, _, street, lat, lon, severity in rows:
        if street is not None and severity is not None and math.isfinite(severity):
            cell = math.trunc(lat / rules.grid_size), math.trunc(lon / rules.grid_size)
            area = (abs(hash(cell)) % rules.buckets,) if rules.buckets else cell
            panes[int(arrived_at.timestamp() // rules.window_seconds), *area][
                street
            ] += severity
    for pane, loads in panes.items():
        for street, load in loads.items():
            level = "HIGH" if load > 6.5 else "MEDIUM" if load >= 3.5 else "LOW"
            candidates = sorted(
                loads.keys() - {street},
                key=lambda other: (loads[other], list(loads).index(other)),
            )
            padded = (candidates if level == "HIGH" else []) + [
                None
            ] * rules.alternatives
            yield *pane, street, load, level, *padded[: rules.alternatives]


observation_strategy = st.tuples(
    st.integers(-15, 15),
    st.sampled_from(["A", "a", "B", "C", "D", "", None]),
    st.sampled_from([0, 0.5, 1, 3, 4, 7, -1, None, math.nan]),
    st.sampled_from([-0.03, 0.01, 0.05]),
)
rules_strategy = st.builds(
    ScoringRules,
    window_seconds=st.sampled_from([7, 10]),
    grid_size=st.sampled_from([0.02, 1.0]),
    buckets=st.sampled_from([1, 3, None]),
    alternatives=st.integers(1, 4),
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(observation_strategy, min_size=20, max_size=80), rules_strategy)
def test_decisions_match_python_reference_for_any_rules(spark, observations, rules):
    rows = [
        event(event_id, *observation)
        for event_id, observation in enumerate(observations)
    ]
    decisions_df = score_events(
        create_dataframe(spark, EVENTS, rows[::-1]), MODEL, rules
    ).selectExpr(
        f"unix_seconds(window_start) div {rules.window_seconds}",
        *rules.area,
        "street",
        "load",
        "level",
        *rules.alternative_columns,
    )
    assert sorted(collect_sorted_rows(decisions_df), key=repr) == sorted(
        reference_decisions(rows, rules), key=repr
    )


def test_model_without_scaler_or_labels_scores_raw_loads_as_low(events):
    decisions_df = score_events(
        events, Model(Scaler(), (Cluster(0, 1.0), Cluster(1, 8.0, "high")))
    )
    assert collect_sorted_rows(
        decisions_df.selectExpr("scaled_load = load", "level").distinct()
    ) == [(True, "LOW")]


@pytest.mark.parametrize("window_seconds", [3_600, 7_000])
def test_episodes_span_multiple_day_boundaries(spark, window_seconds):
    rules = ScoringRules(window_seconds)
    windows = [*range(-30, 40), 41, *range(43, 47)]
    events = create_dataframe(
        spark,
        EVENTS,
        [event(n, n * window_seconds, "A", 9 if n in (5, 30) else 8) for n in windows],
    )
    episodes_df = find_episodes(compute_street_levels(events, MODEL, rules), rules)
    peak_offset_expr = (
        f"(unix_seconds(peak_at) - unix_seconds(episode_start)) div {window_seconds}"
    )
    assert collect_sorted_rows(
        episodes_df.selectExpr("windows", peak_offset_expr, "total_load")
    ) == [(1, 0, 8), (4, 0, 32), (70, 35, 562)]


def test_rerun_overwrites_decisions(spark, events, tmp_path):
    save_model(spark, MODEL, f"{tmp_path}/models")
    run_scoring(events, f"{tmp_path}/models", str(tmp_path))
    run_scoring(events.filter("event_id = 12"), f"{tmp_path}/models", str(tmp_path))
    assert read_table(spark, f"{tmp_path}/decisions").count() == 1


def test_scoring_fails_when_model_is_missing(spark, events, tmp_path):
    with pytest.raises(MissingModelError):
        run_scoring(events, f"{tmp_path}/models", str(tmp_path))
    save_model(spark, MODEL, f"{tmp_path}/models")
    with pytest.raises(MissingModelError, match="other"):
        run_scoring(events, f"{tmp_path}/models", str(tmp_path), model_name="other")


@pytest.mark.parametrize(
    "setting", ["window_seconds", "grid_size", "buckets", "alternatives"]
)
def test_rules_reject_zero_values(setting):
    with pytest.raises(ValueError, match=setting):
        ScoringRules(**{setting: 0})
