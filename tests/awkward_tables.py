"""Small synthetic test tables with many ties, boundary values and malformed records."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta

from clearlane.sources.tables import (
    CSV_LINES,
    EVENTS,
    MESSAGES,
    MODELS,
    RELEASES,
    REPORTS,
)
from tests.helpers import TABLES, at, event, message, payload, report, write_table

STREET_NAMES = [
    "Main St",
    "main st",
    " Main  St",
    "Main\u00a0St",
    "",
    "Peña Blvd",
    "Pen\u0303a Blvd",
    'Route "9", North',
    "大道",
    "🚧 Lane",
    "～ Way",
    "100% Rd\\",
    "none",
    "x" * 300,
    *(f"Side St {number}" for number in range(12)),
]
SEVERITIES = [0, 1, 1, 2, 2, 3, 3, 4, 4, 4, 5, 0.5, -1]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]

MODEL_ROWS = [
    ("current", 7, 0.25, "MEDIUM", 9.0, 9.0),
    ("current", 3, 1.5, "HIGH", 5.0, 4.0),
    ("current", 11, -0.75, "LOW", None, None),
    ("it's unscaled", 0, 1.0, "LOW", None, 0.0),
    ("it's unscaled", 1, 5.0, "HIGH", None, 0.0),
    ("lone", 2**40, 0.0, "HIGH", 1.0, 2.0),
    ("wide", 0, -9.0, None, 5.0, 4.0),
    ("wide", 1, 0.125, "Medium", 5.0, 4.0),
    ("wide", 2, 1.25, "HIGH", 5.0, 4.0),
    ("wide", 3, 1.25, "MEDIUM", 5.0, 4.0),
]
RELEASE_ROWS = [
    (at(-50), "wide"),
    (at(1), "lone"),
    (at(7), "it's unscaled"),
    (at(31), "withdrawn"),
    (at(90), "lone"),
    (at(110.5), "current"),
    (at(9_999), "wide"),
]


def _random_observation(rng):
    """Return a random street, severity, latitude and longitude, occasionally invalid or far out of range."""
    street = STREET_NAMES[min(int(rng.expovariate(0.22)), len(STREET_NAMES) - 1)]
    base_lat, base_lon = rng.choice([(0, 0), (0, 0), (34, -118)])
    lat, lon = (
        round(centre + rng.randint(-5, 5) * 0.01, 2) for centre in (base_lat, base_lon)
    )
    values = [street, rng.choice(SEVERITIES), lat, lon]
    if rng.random() < 0.06:
        invalid_index = rng.randrange(4)
        values[invalid_index] = rng.choice(NON_FINITE_VALUES) if invalid_index else None
    elif rng.random() < 0.01:
        values[rng.choice([2, 3])] = rng.choice([1e300, -5e7, 3e7])
    elif rng.random() < 0.08:
        values[1] = rng.choice([9, 12, -8])
    return values


def _generate_arrivals(rng, count):
    """Yield IDs with arrival and send times around midnight, with an idle gap and many exact window boundaries."""
    arrival_seconds = sorted(
        rng.choice([rng.randint(-150, 40), rng.randint(90, 200)]) for _ in range(count)
    )
    delays = [None, 0, 0, 0.25, 1, 2, 29, 30, 35, 40, 41, 4_000, -25, -90_000]
    for index, arrived in enumerate(arrival_seconds):
        delay = rng.choice(delays)
        yield 2**33 + 7 * index, arrived, None if delay is None else arrived - delay


def _add_duplicates_and_shuffle(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[len(rows) // 2]] * 40
    rng.shuffle(rows)
    return rows


def _generate_events(rng):
    rows = [
        event(event_id, arrived, *_random_observation(rng), sent)
        for event_id, arrived, sent in _generate_arrivals(rng, 2_500)
    ]
    return _add_duplicates_and_shuffle(rng, rows)


def _generate_messages(rng):
    rows = []
    offsets = {0: -3, 1: 2**20 - 40, 2: 2**42 - 40}
    for message_id, arrived, sent in _generate_arrivals(rng, 1_500):
        text = payload(*_random_observation(rng))
        invalid_payloads = [
            None,
            "",
            "null",
            f"[{text}]",
            text[:-1],
            f"{text} x",
            text.lower(),
        ]
        invalid_payloads += [payload(7), payload(severity=True)]
        edge_case_payloads = [
            f" {text}\n",
            payload(severity=" 2.5e0 "),
            payload(Relay={"Street": 1}),
            payload(Visibility=None),
        ]
        if rng.random() < 0.15:
            text = rng.choice(invalid_payloads + edge_case_payloads)
        shard = rng.choice([0, 0, 1, 2])
        offsets[shard] += rng.choice([1] * 20 + [0, 2, 50, 2**21, 2**43])
        row = message(message_id, arrived, text, sent, shard, offsets[shard])
        is_retry = rows and rng.random() < 0.05
        rows.append(row[:4] + rng.choice(rows)[4:] if is_retry else row)
    return _add_duplicates_and_shuffle(rng, rows)


def _generate_reports(rng):
    rows = []
    for index in range(1_500):
        month = datetime(2023, rng.choice([1, 2, 3, 5, 10, 11, 12]), 1, tzinfo=UTC)
        time = (
            None
            if rng.random() < 0.03
            else month + timedelta(hours=rng.choice([0, -0.01, rng.uniform(0, 600)]))
        )
        visibility = rng.choice([*NON_FINITE_VALUES, -1, 0, 0.5, 1, 3, *[10] * 12])
        street, severity, lat, lon = _random_observation(rng)
        if index % 3 == 0:
            lat = 40.01 + 0.02 * rng.randrange(16)
            lon = -80.01 - 0.02 * rng.randrange(40)
        city = (
            rng.choice([None, "", "Ashby", "Ashby", "ashby"])
            if index > 2
            else "Two Streets"
        )
        rows.append(
            report(11 * index - 500, street, severity, lat, lon, visibility, time, city)
        )
    rng.shuffle(rows)
    return rows


def _format_csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_csv_lines(rng):
    default_header = [
        "ID",
        "Severity",
        "Start_Lat",
        "Start_Lng",
        "Note",
        "Street",
        "Visibility(mi)",
    ]
    headers = {
        "a.csv": default_header,
        "B.csv": default_header[::-1],
        "deep/er/50% + [more] é.csv": ["Note, long", *default_header, "Street"],
        "deep/day=1/quoted.csv": default_header,
        "deep-no-visibility.csv": default_header[:-1],
        "no id.csv": default_header[1:],
        "lower.csv": [name.lower() for name in default_header],
        "old.csv.bak": default_header,
        "LOUD.CSV": default_header,
        **dict.fromkeys(["_b.csv", "_in/c.csv", ".d.csv", ".x/e.csv"], default_header),
    }
    edge_case_values = ["", "N/A", "null", "#N/A N/A", " NA"]
    edge_case_values += [
        " 2",
        "3 ",
        "+.5e1",
        "2.",
        "1e999",
        "1d",
        "0x1p1",
        "inf",
        "2,5",
        "?",
    ]
    rows = [("header only.csv", 5, _format_csv_line(default_header))]
    for path, header in headers.items():
        quoting = csv.QUOTE_ALL if "quoted" in path else csv.QUOTE_MINIMAL
        lines = [_format_csv_line(header, quoting)]
        for _ in range(rng.randint(80, 220)):
            record = dict(
                zip(
                    ["Street", "Severity", "Start_Lat", "Start_Lng"],
                    _random_observation(rng),
                )
            )
            record |= {"ID": f"R{rng.randrange(900)}", "Visibility(mi)": 10}
            fields = [record.pop(name, 'said "no", twice') for name in header]
            if rng.random() < 0.25:
                fields[rng.randrange(len(fields))] = rng.choice(edge_case_values)
            malformed_lines = [
                "",
                "  ",
                " \t",
                ",",
                lines[0],
                lines[-1],
                _format_csv_line(fields[:3]),
                _format_csv_line([*fields, 1, 2]),
            ]
            malformed_lines.append(
                _format_csv_line(
                    ["Old\rRoad" if name == "Street" else 1 for name in header],
                    csv.QUOTE_ALL,
                )
            )
            lines.append(
                rng.choice(malformed_lines)
                if rng.random() < 0.12
                else _format_csv_line(fields, quoting)
            )
        leading_blank_lines = ["", "\t "] if "/" in path else []
        rows += [
            (path, 3 * index - 4, line)
            for index, line in enumerate(leading_blank_lines + lines)
        ]
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)
    write_empty_tables(folder)
    for table, generate_rows in {
        EVENTS: _generate_events,
        MESSAGES: _generate_messages,
        REPORTS: _generate_reports,
        CSV_LINES: _generate_csv_lines,
    }.items():
        write_table(folder, table, generate_rows(rng))
    return str(folder)


def write_empty_tables(folder):
    """Write populated model and release tables, and empty traffic tables."""
    for table in TABLES:
        write_table(
            folder, table, {MODELS: MODEL_ROWS, RELEASES: RELEASE_ROWS}.get(table, [])
        )
    return str(folder)
