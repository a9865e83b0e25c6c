"""Test JVM-only scans of export directories with arbitrary text, file names and Hadoop file systems.

The edge-case file names and field values are synthetic.
"""

import csv
import io
import random
import re
import uuid
from hashlib import md5

import pytest
from pyspark.errors import PySparkException

from clearlane.plans.ingest import run_ingest
from clearlane.plans.training import run_sampled_training
from clearlane.session import configured
from clearlane.sources import csv_records
from clearlane.sources.channels import MessageFolder
from clearlane.sources.exports import (
    NULL_TOKENS,
    with_sequence_number,
    parse_exports,
    read_exports,
)
from clearlane.sources.folders import Location
from clearlane.sources.tables import CSV_LINES
from tests.helpers import create_dataframe, collect_sorted_rows, write_files

HEADER = "ID,Street,Severity,Start_Lat,Start_Lng,Visibility(mi)\n"
EDGE_CASE_FILE_NAMES = [
    "a.csv",
    "_b.csv",
    ".c.csv",
    "_in/.d.csv",
    ".x/e.csv",
    "[g]*{h}? 5% +é${x}.csv",
    "_[i]*%41.csv",
]
SPECIAL_CHARACTERS = '￿￾﻿\x00\x0b\x0c\x1a\x85 \r\t "",,\\\'#aé🚧'


def as_csv(rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    return buffer.getvalue()


@pytest.fixture
def through_hadoop(spark, tmp_path):
    """Yield a function that writes files and returns their directory as a ViewFS URI, which only Hadoop can open."""
    mount_table = uuid.uuid4().hex
    with configured(
        spark,
        {
            f"fs.viewfs.mounttable.{mount_table}.link./exports": (
                tmp_path / "in"
            ).as_uri()
        },
    ):
        yield lambda files: write_files(
            tmp_path / "in", files
        ) and f"viewfs://{mount_table}/exports"


@pytest.mark.parametrize(
    "reader", ["folder", "hidden file", "multiline", "table of lines"]
)
def test_all_characters_round_trip_without_corrupting_adjacent_records(
    spark, tmp_path, reader
):
    rng = random.Random(6)
    all_chars = "".join(
        chr(code)
        for code in range(0x110000)
        if code != 10 and not 0xD800 <= code < 0xE000
    )
    streets = [
        all_chars[start : start + 500] for start in range(0, len(all_chars), 500)
    ]
    streets += [
        "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randrange(6)))
        for _ in range(3_000)
    ]
    text = as_csv(
        [
            ("Street", "ID", "Severity"),
            *((street, street[::-1], n) for n, street in enumerate(streets)),
        ]
    )
    text += "\x0c\n"
    if reader == "table of lines":
        exports = parse_exports(
            create_dataframe(
                spark,
                CSV_LINES,
                [("a.csv", *line) for line in enumerate(text.split("\n"))],
            )
        )
    else:
        export_dir = write_files(
            tmp_path, {"_a.csv" if reader == "hidden file" else "a.csv": text}
        )
        exports = read_exports(spark, export_dir, multiline=reader == "multiline")
    actual = {
        index: fields
        for index, *fields in collect_sorted_rows(
            exports.records.select("severity", "street", "report_ref")
        )
    }
    assert actual == {
        n: [name or None, name[::-1] or None] for n, name in enumerate(streets)
    } | {None: ["\x0c", None]}


@pytest.mark.parametrize("multiline", [False, True])
def test_files_with_edge_case_names_are_read_in_order_via_hadoop(
    spark, through_hadoop, multiline
):
    refs_by_file = {
        name: [f"{name}#{index}" for index in range(40)] + ["ID"]
        for name in EDGE_CASE_FILE_NAMES
    }
    refs_by_file |= {f"small/{index}.csv": [f"only {index}"] for index in range(40)}
    files = {
        name: "﻿\n \r\nID,Note\r\n" + "\n\t\n".join(refs)
        for name, refs in refs_by_file.items()
    }
    records_df = read_exports(
        spark, through_hadoop(files), multiline, split_bytes=500
    ).records
    expected = [
        (name, ref) for name in sorted(refs_by_file) for ref in refs_by_file[name]
    ]
    assert collect_sorted_rows(
        with_sequence_number(records_df).select("seq", "file_path", "report_ref")
    ) == [(seq, *record) for seq, record in enumerate(expected)]


@pytest.mark.parametrize(
    ("multiline", "broadcast_bytes"), [(False, "10m"), (False, "-1"), (True, "10m")]
)
def test_file_scan_count_is_bounded_when_column_order_varies_by_file(
    spark, tmp_path, multiline, broadcast_bytes
):
    rng, files, expected = random.Random(12), {}, []
    for index in range(120):
        name, columns = f"{index:03d}/{'_' * (index % 7 == 0)}a.csv", rng.sample(
            [*HEADER[:-1].split(","), "Note"], 7
        )
        rows = [
            {"ID": f"{index}-{n}", "Street": f"St, {n}", "Severity": n}
            for n in range(rng.randrange(1, 40))
        ]
        note = {"Note": "two\nlines" if multiline else "one line"}
        files[name] = "\n" * (index % 11) + as_csv(
            [columns, *(map((row | note).get, columns) for row in rows)]
        )
        expected += [(name, *row.values()) for row in rows]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        records_df = read_exports(
            spark, write_files(tmp_path, files), multiline, split_bytes=1_000
        ).records
        actual = collect_sorted_rows(
            with_sequence_number(records_df).select(
                "seq", "file_path", "report_ref", "street", "severity"
            )
        )
    assert actual == [(seq, *record) for seq, record in enumerate(expected)]
    assert (
        records_df._jdf.queryExecution().executedPlan().toString().count("FileScan")
        <= 10
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_line_endings_are_detected_per_file(spark, tmp_path, multiline):
    rng, files, expected = random.Random(13), {}, []
    line_endings = {
        "_mac.csv": "\r",
        "dos.csv": "\r\n",
        "doubled.csv": "\r\r\n",
        "mac.csv": "\r",
        "unix.csv": "\n",
    }
    for name, line_ending in line_endings.items():
        embedded_newlines = (
            ["\r", "\n", "\r\n", "\r\r"]
            if multiline
            else ["\n" if line_ending == "\r" else "\r"]
        )
        rows = [
            (f"Elm{rng.choice(embedded_newlines) * rng.randrange(3)}St", index)
            for index in range(150)
        ]
        lines = [
            "",
            " ",
            'Street,"odd\rname",Severity',
            "",
            *(f'"{street}",,{index}' for street, index in rows),
        ]
        files[name] = line_ending.join(lines) + line_ending
        expected += [(name, *row) for row in rows]
    exports = read_exports(
        spark, write_files(tmp_path, files), multiline, split_bytes=300
    )
    actual = collect_sorted_rows(
        with_sequence_number(exports.records).select(
            "seq", "file_path", "street", "severity"
        )
    )
    assert actual == [(seq, *record) for seq, record in enumerate(expected)]


@pytest.mark.parametrize("end", ["\r", "\r\n", "\n"])
def test_header_is_parsed_across_read_buffer_boundary(spark, tmp_path, end):
    for width in range(1_015, 1_025):
        header_line = f"{'x' * width},ID{end}"
        (tmp_path / "a.csv").write_bytes((header_line + f"1,2{end}" * 5_000).encode())
        header = csv_records.read_header(
            Location(spark, f"{tmp_path}/a.csv").first_lines(max_bytes=4_096), False
        )
        assert header == (["x" * width, "ID"], end[-1], 1, len(header_line))


@pytest.mark.parametrize("multiline", [False, True])
def test_invalid_utf8_bytes_are_replaced_without_corrupting_adjacent_text(
    spark, tmp_path, multiline
):
    lines = ["ID,Severity,Street", "é,1,Café", '"é",2,"Café"', "a,3,Elm St", ""]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode("latin-1"))
    records_df = read_exports(spark, str(tmp_path), multiline).records.select(
        "severity", "report_ref", "street"
    )
    assert sorted(collect_sorted_rows(records_df)) == [
        (1, "�", "Caf�"),
        (2, "�", "Caf�"),
        (3, "a", "Elm St"),
    ]


def test_local_paths_can_contain_colons(spark, tmp_path):
    file_names = ["10:30/a.csv", "b:1.csv", "c [1].csv"]
    records_df = read_exports(
        spark, write_files(tmp_path, {name: f"ID\n{name}" for name in file_names})
    ).records
    assert collect_sorted_rows(records_df.select("file_path", "report_ref")) == [
        (name, name) for name in file_names
    ]


def test_ingest_plan_is_single_pass_without_python_or_shuffle(
    spark, through_hadoop, tmp_path
):
    plans = []

    class PlanCapturingFolder(MessageFolder):
        def publish(self, messages, key=None):
            plans.append(messages._jdf.queryExecution().executedPlan().toString())
            return super().publish(messages, key)

    export_uri = through_hadoop(
        dict.fromkeys(
            EDGE_CASE_FILE_NAMES, HEADER + "1,Elm St,2,34,-118,10\n2,,2,34,-118,10\n"
        )
    )
    assert run_ingest(
        spark, export_uri, PlanCapturingFolder(f"{tmp_path}/messages")
    ) == len(EDGE_CASE_FILE_NAMES)
    assert re.search("(?s)(to_json|StructsToJson).*Filter.*FileScan text", plans[0])
    assert not re.search("Python|Arrow|Pandas|Exchange|Join", plans[0])


def test_sampled_training_handles_special_characters_on_viewfs(
    spark, through_hadoop, tmp_path
):
    rng = random.Random(7)
    streets = ["".join(rng.choices(SPECIAL_CHARACTERS, k=3)) for _ in range(40)] + [
        "N/A",
        "",
    ]
    rows = [
        (
            f"{index}{rng.choice(SPECIAL_CHARACTERS)}",
            rng.choice(streets),
            rng.choice("01234?"),
        )
        for index in range(4_000)
    ]
    files = {
        name: HEADER + as_csv(rows[file_index :: len(EDGE_CASE_FILE_NAMES)])
        for file_index, name in enumerate(EDGE_CASE_FILE_NAMES)
    }
    sampled_streets = [
        street
        for ref, street, severity in rows
        if street not in NULL_TOKENS
        and severity != "?"
        and md5(f"42:{ref}".encode()).hexdigest() < "1999999a"
    ]
    model_df = run_sampled_training(spark, through_hadoop(files), f"{tmp_path}/models")
    assert set(collect_sorted_rows(model_df.select("sample_rows", "streets"))) == {
        (len(sampled_streets), len(set(sampled_streets)))
    }


def test_multiline_field_can_span_arrow_batches_up_to_max_record_size(
    spark, tmp_path, monkeypatch
):
    notes = ["line\n" * line_count for line_count in (1, 100, 2, 0, 7) * 5]
    export_dir = write_files(
        tmp_path, {"a.csv": as_csv([("ID", "Note"), *enumerate(notes)])}
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        records_df = read_exports(
            spark, export_dir, multiline=True, with_note=True
        ).records
    assert dict(
        collect_sorted_rows(with_sequence_number(records_df).select("seq", "note"))
    ) == dict(enumerate(note or None for note in notes))
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 400)
    with pytest.raises(PySparkException, match="a quote in a.csv is still open"):
        read_exports(spark, export_dir, multiline=True).records.collect()
