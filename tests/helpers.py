"""Helpers for building small test tables and comparing results against DuckDB."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clearlane.definitions import read_sql_definition
from clearlane.model import Cluster, Model, Scaler
from clearlane.sources.tables import (
    CSV_LINES,
    EVENTS,
    MESSAGES,
    MODELS,
    RELEASES,
    REPORTS,
)

TABLES = (EVENTS, MESSAGES, REPORTS, CSV_LINES, MODELS, RELEASES)

# Loads below 3.5 are LOW and loads above 6.5 are HIGH. The cluster IDs are not in centroid order.
MODEL = Model(
    Scaler(4.0, 2.0),
    (Cluster(0, 0.5, "MEDIUM"), Cluster(1, 2.0, "HIGH"), Cluster(2, -1.0, "LOW")),
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def event(event_id, seconds, street, severity, lat=34.005, lon=-118.015, sent=None):
    return (
        event_id,
        at(seconds),
        None if sent is None else at(sent),
        street,
        lat,
        lon,
        severity,
    )


def report(
    report_id,
    street,
    severity,
    lat=34.005,
    lon=-118.015,
    visibility=10.0,
    time=None,
    city=None,
):
    return report_id, street, severity, lat, lon, visibility, time, city, None


def payload(street="Main St", severity=2, lat=34.005, lon=-118.015, **extra_fields):
    return json.dumps(
        {
            "Severity": severity,
            "Start_Lat": lat,
            "Start_Lng": lon,
            "Street": street,
            **extra_fields,
        }
    )


def message(message_id, seconds, text, sent=None, shard=0, offset=None):
    offset = message_id if offset is None else offset
    return (
        message_id,
        shard,
        offset,
        at(seconds),
        None if sent is None else at(sent),
        text,
    )


def arrow_table(table, rows):
    columns = (column.split() for column in table.schema.split(","))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_dataframe(spark, table, rows):
    return spark.createDataFrame(arrow_table(table, rows))


def write_table(folder, table, rows):
    pq.write_table(arrow_table(table, rows), table.path(str(folder)))


def write_files(folder, files):
    for name, text in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def read_export_files(data_dir):
    """Return each file's text by path, reassembled from the CSV lines table in `data_dir`."""
    sql = "SELECT file_path, string_agg(line_text || chr(10), '' ORDER BY line_no) FROM report_csv_lines GROUP BY 1"
    return dict(collect_sorted_rows(query_duckdb(data_dir, sql)))


def query_duckdb(data_dir, sql):
    with duckdb.connect() as connection:
        for table in TABLES:
            if Path(table.path(data_dir)).exists():
                connection.read_parquet(table.path(data_dir)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as tuples, sorted by null mask, then non-float values, then floats."""

    def sort_key(row):
        exact_values = [value for value in row if not isinstance(value, float | None)]
        rounded_floats = [
            f"{value + 0:.6f}" for value in row if isinstance(value, float)
        ]
        return [value is None for value in row], exact_values, rounded_floats

    return sorted(
        zip(*(column.to_pylist() for column in as_arrow(result).columns)), key=sort_key
    )


def assert_same_rows(actual, expected):
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(v, rel=1e-9, abs=1e-9, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)


def assert_matches_sql_definition(result, name, data_dir):
    actual = as_arrow(result)
    expected = query_duckdb(data_dir, read_sql_definition(name))
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)
