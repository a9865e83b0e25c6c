"""Tests for imputing missing report values: distance and age limits, dense clusters, the pole and the date line."""

import math
import random

from clearlane.operators import nearest
from clearlane.plans.repair import repair_incomplete_reports, run_repair
from clearlane.sources.store import read_table
from clearlane.sources.tables import REPORTS
from tests.helpers import (
    assert_matches_sql_definition,
    at,
    create_dataframe,
    report,
    collect_sorted_rows,
    write_table,
)

DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def test_limits_are_inclusive_and_imputed_values_do_not_propagate(spark, tmp_path):
    def make_report(
        report_id, street, metres_north, visibility=10.0, seconds=None, severity=1
    ):
        start_time = None if seconds is None else at(seconds)
        return report(
            report_id,
            street,
            severity,
            metres_north * DEGREES_PER_METRE,
            0,
            visibility,
            start_time,
            "Ashby",
        )

    rows = [
        make_report(2, "Tied", 0, 4.0, 30),
        make_report(1, " Elm ", 0, 3.0, 30),
        make_report(3, None, 20.0004, None, 90),
        make_report(4, None, 20.0006, math.nan, 90.000001),
        make_report(5, None, -1, math.inf, 30, severity=None),
        make_report(6, "", 500, None, 29),
    ]
    usable_df, incomplete_df = run_repair(
        create_dataframe(spark, REPORTS, rows),
        str(tmp_path),
        max_metres=20,
        max_age_seconds=60,
    )
    columns = "report_id", "street", "visibility_mi", "street_from", "visibility_from"
    assert sorted(collect_sorted_rows(usable_df.select(*columns, "status"))) == [
        (1, " Elm ", 3, None, None, "complete"),
        (2, "Tied", 4, None, None, "complete"),
        (3, " Elm ", 3, 1, 1, "repaired"),
    ]
    assert sorted(collect_sorted_rows(incomplete_df.select(*columns, "lacks"))) == [
        (4, None, None, None, None, "street,visibility_mi"),
        (5, " Elm ", 3, 1, 1, "severity"),
        (6, "", None, None, None, "visibility_mi"),
    ]
    assert (
        read_table(spark, f"{tmp_path}/reports", REPORTS.schema)
        .filter("city = 'Ashby'")
        .count()
        == 3
    )


def test_dense_clusters_pole_and_date_line_match_brute_force_with_fewer_comparisons(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(5)
    rows = []
    step_results = []
    original_materialize = nearest.materialize_measuring
    for i in range(6_000):
        stddev = rng.choice([1e-8, 1e-6, 1e-3])
        lat_offset = rng.gauss(0, stddev)
        lon_offset = rng.gauss(0, stddev)
        near_date_line = lat_offset, math.copysign(180, lon_offset) - lon_offset
        lat, lon = rng.choice(
            [
                (34 + lat_offset, lon_offset - 118),
                (90 - abs(lat_offset), rng.uniform(-180, 180)),
                near_date_line,
            ]
        )
        street = rng.choice([None, f"St {i}", f"St {i}"])
        visibility = rng.choice([None] * 99 + [i])
        rows.append(
            report(
                i,
                street,
                1,
                lat,
                lon,
                visibility,
                at(600 * rng.randrange(300)),
                "Ashby",
            )
        )
    write_table(tmp_path, REPORTS, rows)

    def record_step(candidates_df, **metrics):
        step_results.append(original_materialize(candidates_df, **metrics))
        return step_results[-1]

    monkeypatch.setattr(nearest, "materialize_measuring", record_step)
    assert_matches_sql_definition(
        repair_incomplete_reports(spark, str(tmp_path)),
        "repair_incomplete_reports",
        str(tmp_path),
    )
    ((comparison_count,),) = collect_sorted_rows(
        step_results[-1][0].selectExpr("sum(sites)")
    )
    assert len(step_results) > 2 and comparison_count < 2_000 * 4_000 / 3 / 5
