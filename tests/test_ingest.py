"""Tests for CSV export and JSON message ingestion. Malformed files and payloads are synthetic test data."""

import csv
import io
import json
import logging
import random
from functools import partial

import pytest
from pyspark.errors import PySparkException

from clearlane.operators import codec
from clearlane.plans import ingest, scoring, steps
from clearlane.sources.channels import MessageFolder
from clearlane.sources.exports import NULL_TOKENS, parse_exports, read_exports
from clearlane.sources.store import read_table
from clearlane.sources.tables import CSV_LINES, MESSAGES, MODELS
from clearlane.streaming.ingest import rate_limited_ingest
from tests.helpers import (
    assert_matches_sql_definition,
    read_export_files,
    create_dataframe,
    message,
    payload,
    collect_sorted_rows,
    write_files,
)

DIRTY_EXPORT = """ID,Severity,Start_Lat,Start_Lng,Street,Visibility(mi),Note
1,2,34.005,-118.015,Main St,10.0,
2,3,34.005,-118.015,,10.0,no street
3,,34.005,-118.015,Oak Ave,10.0,no severity
4,1,34.005,-118.015,Oak Ave,,no visibility
5,4,,-118.015,Elm St,2.5,no latitude
6,2,34.005,-118.015,N/A,10.0,null token
7,0,34.005,-118.015,"Route ""9"", North",0.5,quoting
8,1,34.005,-118.015, Peña Blvd,7.0,leading space is kept
"""


@pytest.fixture
def export_folder(data_dir, tmp_path, monkeypatch):
    """Write the dataset's CSV exports to a folder and patch the jobs to read them in small splits."""
    for module in (ingest, scoring):
        monkeypatch.setattr(
            module, "read_exports", partial(read_exports, split_bytes=5_000)
        )
    return write_files(tmp_path / "in [1] 50%", read_export_files(data_dir))


@pytest.fixture(params=["folder", "table of lines"])
def parse(request, spark, tmp_path):
    def parse_text(text):
        if request.param == "folder":
            return read_exports(spark, write_files(tmp_path, {"a.csv": text})).records
        lines = [
            ("a.csv", line_number, line)
            for line_number, line in enumerate(text.split("\n"))
        ]
        return parse_exports(create_dataframe(spark, CSV_LINES, lines)).records

    return parse_text


def test_ingest_publishes_complete_records_and_logs_summary(spark, tmp_path, caplog):
    files = {
        "x/y/good.csv": DIRTY_EXPORT,
        "bad.csv": "street,Severity\nA,1\n",
        "good.csv.bak": DIRTY_EXPORT,
    }
    channel = MessageFolder(f"{tmp_path}/messages")
    with caplog.at_level(logging.INFO, "clearlane"):
        assert (
            ingest.run_ingest(spark, write_files(tmp_path / "in", files), channel) == 3
        )
    coordinates = {"Start_Lat": 34.005, "Start_Lng": -118.015}
    assert [
        json.loads(row.payload)
        for row in channel.read(spark).orderBy("message_id").collect()
    ] == [
        {"Street": "Main St", "Severity": 2, "Visibility": 10, **coordinates},
        {"Street": 'Route "9", North', "Severity": 0, "Visibility": 0.5, **coordinates},
        {"Street": " Peña Blvd", "Severity": 1, "Visibility": 7, **coordinates},
    ]
    assert "bad.csv lacks Street,Start_Lat,Start_Lng,Visibility(mi)" in caplog.text
    assert "sent 3 records" in caplog.text


def test_folder_jobs_match_sql_definitions_when_files_are_split(
    spark, data_dir, export_folder, tmp_path
):
    channel = MessageFolder(f"{tmp_path}/messages")
    records_df = ingest.run_export_load(spark, export_folder, f"{tmp_path}/records")
    audit_df = ingest.run_export_audit(spark, export_folder, f"{tmp_path}/audit")
    ingest.run_ingest(spark, export_folder, channel)
    assert_matches_sql_definition(records_df, "csv_records", data_dir)
    assert_matches_sql_definition(audit_df, "csv_file_audit", data_dir)
    assert_matches_sql_definition(
        codec.decode_reports(channel.read(spark)).drop("payload"),
        "complete_csv_values",
        data_dir,
    )


def test_replay_preserves_record_order_when_files_are_split(
    spark, data_dir, export_folder, tmp_path
):
    decisions_df = scoring.run_replay(
        spark, export_folder, MODELS.path(data_dir), f"{tmp_path}/out"
    )
    assert_matches_sql_definition(decisions_df, "replayed_csv_decisions", data_dir)
    metrics_df = read_table(spark, f"{tmp_path}/out/metrics")
    assert collect_sorted_rows(metrics_df.selectExpr("sum(unique_roads)")) == [
        (decisions_df.count(),)
    ]


def test_random_street_names_round_trip_through_csv(parse):
    rng, buffer = random.Random(3), io.StringIO()
    names = [
        "".join(rng.choices('"",, \t\\\'#aN/Aé🚧', k=rng.randrange(7)))
        for _ in range(3_000)
    ]
    for i, row in enumerate(
        [("Street", "ID", "Note"), *((name, n, name) for n, name in enumerate(names))]
    ):
        csv.writer(buffer, lineterminator="\n", quoting=i % 2).writerow(row)
    parsed = dict(
        collect_sorted_rows(parse(buffer.getvalue()).select("report_ref", "street"))
    )
    assert parsed == {
        str(i): None if name in NULL_TOKENS else name for i, name in enumerate(names)
    }


def test_skips_blank_lines_and_preserves_quoted_carriage_returns(parse):
    records_df = parse('\n \t\nID,Street\n\t\n1,"Old\rRoad"\n')
    assert collect_sorted_rows(records_df.select("report_ref", "street")) == [
        ("1", "Old\rRoad")
    ]


def test_reports_every_file_with_missing_columns(spark, tmp_path, caplog):
    folder = write_files(
        tmp_path / "in", {f"{i}.csv": "Street,Severity\n" for i in range(620)}
    )
    with caplog.at_level(logging.WARNING, "clearlane"):
        ingest.run_ingest(
            spark,
            folder,
            MessageFolder(f"{tmp_path}/messages"),
            bad_files=f"{tmp_path}/bad",
        )
    assert (
        caplog.text.count("lacks Start_Lat")
        == read_table(spark, f"{tmp_path}/bad").distinct().count()
        == 620
    )


@pytest.mark.parametrize(("split_bytes", "ending"), [(700, "\n"), (1 << 20, "\r\n")])
def test_fields_can_span_lines_and_splits(spark, tmp_path, split_bytes, ending):
    rng, buffer = random.Random(4), io.StringIO()
    fragments = ["\n", "\n\n", "\r\n", '"', ",", " ", "\\", "é", "7,Main St,34\n"]
    notes = [
        "".join(rng.choices(fragments, k=rng.choice([1, 3, 8, 8, 8, 8, 8, 8, 8, 600])))
        for _ in range(90)
    ]
    rows = [
        ("Two\nlines", "ID", "Note", "Street"),
        *(("", i, note, note[::-1]) for i, note in enumerate(notes)),
    ]
    csv.writer(buffer, lineterminator=ending).writerows(rows)
    folder = write_files(
        tmp_path,
        {
            "a.csv": buffer.getvalue()
            + 'a 5" nail,stray,no quoting,Elm St\n,last,"x\ny",Oak'
        },
    )
    records_df = read_exports(
        spark, folder, multiline=True, with_note=True, split_bytes=split_bytes
    ).records
    expected = [(str(i), note, note[::-1]) for i, note in enumerate(notes)]
    expected += [("stray", "no quoting", "Elm St"), ("last", "x\ny", "Oak")]
    assert collect_sorted_rows(
        records_df.select("report_ref", "note", "street")
    ) == sorted(expected)


def test_malformed_quoting_does_not_affect_other_records(parse):
    records_df = parse('ID,Street,Severity\n1,"never closed,2\n2,Elm St,3\n3,"a"b,4\n')
    assert records_df.count() == 3
    assert collect_sorted_rows(
        records_df.filter("report_ref = '2'").select("street", "severity")
    ) == [("Elm St", 3)]


def test_only_finite_decimals_parse_as_numbers(parse):
    cases = {" 2 ": 2, "+.5": 0.5, "-3.": -3, "1E2": 100, "1e-999": 0, "007": 7}
    cases |= dict.fromkeys(["1e999", "inf", "Infinity", "NaN", "1d", "2f", "0x10"])
    cases |= dict.fromkeys(["1_0", ".", "e1", "\t2", "\u0662", "1 2"])
    records_df = parse(
        "ID,Severity\n" + "".join(f"{i},{text}\n" for i, text in enumerate(cases))
    )
    assert dict(
        collect_sorted_rows(records_df.selectExpr("int(report_ref)", "severity"))
    ) == dict(enumerate(cases.values()))


def test_reads_single_file_with_crlf_and_bom(spark, tmp_path):
    write_files(tmp_path, {"a.csv": "\ufeffStreet,Severity\r\nElm St,2\r\n"})
    records_df = read_exports(spark, f"{tmp_path}/a.csv").records
    assert collect_sorted_rows(
        records_df.select("file_path", "street", "severity")
    ) == [("a.csv", "Elm St", 2)]


def test_folder_without_exports_publishes_nothing(spark, tmp_path):
    channel = MessageFolder(f"{tmp_path}/messages")
    assert (
        ingest.run_ingest(
            spark,
            write_files(tmp_path / "in", {"notes.txt": "x", "void.csv": ""}),
            channel,
        )
        == 0
    )
    assert channel.read(spark).count() == 0


@pytest.mark.parametrize(
    "query", [steps.json_encode, steps.message_sink, rate_limited_ingest]
)
def test_published_payloads_match_complete_reports(spark, data_dir, query):
    published_df = query(spark, data_dir)
    assert_matches_sql_definition(
        published_df.drop("payload"), "complete_report_values", data_dir
    )
    for text, *values in collect_sorted_rows(published_df):
        assert json.loads(text) == dict(
            zip(["Street", "Severity", "Start_Lat", "Start_Lng", "Visibility"], values)
        )


@pytest.mark.parametrize("query", [steps.json_decode, ingest.decode_messages])
def test_every_message_is_decoded_or_has_rejection_reason(spark, data_dir, query):
    decoded_df = query(spark, data_dir)
    assert_matches_sql_definition(
        decoded_df.drop("reason"), "message_verdicts", data_dir
    )
    assert all(
        valid != bool(reason)
        for valid, reason in collect_sorted_rows(decoded_df.select("valid", "reason"))
    )


def test_decode_accepts_only_valid_payloads(spark):
    base = payload()
    valid_cases = {
        base: ("Main St", 2),
        f"\t{base}\r\n": ("Main St", 2),
        payload("", " 2.50 "): ("", 2.5),
        payload('é "x"\n🚧', 1e-3): ('é "x"\n🚧', 0.001),
        payload("12", 10**30): ("12", 1e30),
        payload("true"): ("true", 2),
        payload("{}"): ("{}", 2),
        payload("NaN"): ("NaN", 2),
        payload(Visibility=float("nan"), Relay={"Street": None}, seal="x"): (
            "Main St",
            2,
        ),
        base.replace("{", '{"Street": 1, "Severity": null, '): ("Main St", 2),
        base.replace("Street", "Str\\u0065et"): ("Main St", 2),
    }
    invalid_cases = [
        *(None, "", " ", "null", "12", '"text"', f"[{base}]"),
        *(base[:-1], base[1:], base.lower(), base.replace('"', "'")),
        *(
            base + suffix
            for suffix in (
                "x",
                ",",
                "]",
                "}",
                base,
                f",{base}",
                f",{base}]",
                " // note",
            )
        ),
        *(
            payload(street)
            for street in (None, 12, -1.5, True, float("nan"), ["A"], {"name": "A"})
        ),
        *(
            payload(severity=value)
            for value in (
                None,
                True,
                "high",
                "",
                "Infinity",
                "1d",
                float("nan"),
                [2],
                {"v": 2},
            )
        ),
        *(
            base.replace(": 2,", f": {number},")
            for number in ("1e999", "02", "+2", "-Infinity")
        ),
        base.replace("}", ', "Street": null}'),
        base.replace("}", ",}"),
    ]
    messages_df = create_dataframe(
        spark,
        MESSAGES,
        [message(i, 0, text) for i, text in enumerate([*valid_cases, *invalid_cases])],
    )
    decoded = {
        row.payload: (row.street, row.severity)
        for row in codec.decode(messages_df).collect()
    }
    assert decoded == valid_cases | dict.fromkeys(invalid_cases, (None, None))


def test_invalid_messages_are_quarantined_or_fail_the_job(spark, tmp_path):
    messages_df = create_dataframe(
        spark,
        MESSAGES,
        [message(1, 0, payload()), message(2, 0, payload(severity="high"))],
    )
    events_df, quarantine_df = ingest.run_decoding(messages_df, str(tmp_path))
    assert collect_sorted_rows(events_df.select("event_id", "street")) == [
        (1, "Main St")
    ]
    assert collect_sorted_rows(quarantine_df.select("payload", "reason")) == [
        (payload(severity="high"), "Severity is missing or not a finite number")
    ]
    with pytest.raises(PySparkException, match="invalid message 2: Severity"):
        ingest.run_decoding(messages_df, str(tmp_path), "fail")
    assert read_table(spark, f"{tmp_path}/events").count() == 1
