"""Test WARC write/read round trips. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from clearlane.llm import queries
from clearlane.llm.warc import archive_pages, summarize_archived_pages, read_archives
from clearlane.llm.warc_format import WARC_FIELDS, read_chunks, write_record
from tests.helpers import collect_sorted_rows, write_files
from tests.llm.corpora import (
    assert_columns_match_sql,
    edge_case_texts,
    generate_text,
    add_conflicting_columns,
)

PLAIN_RECORD = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: a\r\n b\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def digest(payload):
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def pages(spark, rows):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(add_conflicting_columns(table)).repartition(3)


def test_web_archive_records_match_sql_definition(spark, corpus_dir):
    assert_columns_match_sql(
        queries.web_archive_records(spark, corpus_dir).toArrow(),
        "web_archive_records",
        corpus_dir,
    )


def test_payloads_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    payloads = [
        "",
        "x" * 100,
        "é" * 151,
        warc_like_payload,
        generate_text(random.Random(0), 5_000),
    ]
    archive_dir = tmp_path / "in [1] 50% é"
    warc_date = datetime(2024, 1, 1, 12, tzinfo=UTC)
    pages_df = pages(
        spark,
        [
            (page_id, "http://example.org/\r\nWARC-Type: x", html)
            for page_id, html in enumerate(payloads)
        ],
    )
    files = archive_pages(
        pages_df, str(archive_dir), warc_date, chunk_bytes=37
    ).collect()
    assert sum(file.records for file in files) == len(payloads)
    assert all((archive_dir / file.file).stat().st_size == file.bytes for file in files)

    reassembled = defaultdict(bytes)
    for chunk in (
        read_archives(spark, str(archive_dir), chunk_bytes=100)
        .orderBy("chunk")
        .collect()
    ):
        prefix = reassembled[int(chunk.page_id)] = (
            reassembled[int(chunk.page_id)] + chunk.data
        )
        assert len(chunk.data) <= 100 and (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(prefix),
            digest(prefix),
        )
        assert chunk.is_last == (chunk.digest_so_far == chunk.payload_digest)
        assert (chunk.url, chunk.date) == (
            "http://example.org/%0D%0AWARC-Type: x",
            "2024-01-01T12:00:00Z",
        )
    assert reassembled == {
        page_id: html.encode() for page_id, html in enumerate(payloads)
    }


def test_duplicate_payloads_become_empty_revisit_records_regardless_of_page_id(
    spark, tmp_path
):
    rows = [(5, "u", "same"), (5, "u", "same"), (None, None, "same"), (2, "v", "same")]
    rows += [(None, "w", None), (2, "v", "own")]
    archive_pages(pages(spark, rows), str(tmp_path))
    records_df = summarize_archived_pages(read_archives(spark, str(tmp_path)))
    assert Counter(
        collect_sorted_rows(
            records_df.select("page_id", "record_type", "refers_to", "payload_bytes")
        )
    ) == Counter(
        [
            (5, "response", None, 4),
            (None, "response", None, 0),
            (2, "response", None, 3),
        ]
        + [(page_id, "revisit", 5, 4) for page_id in (5, None, 2)]
    )
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert (
        warc_bytes.count(b"same") == 1
        and warc_bytes.count(b"identical-payload-digest") == 3
    )
    assert len(
        set(re.findall(rb"WARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>", warc_bytes))
    ) == len(rows)
    with pytest.raises(FileExistsError):
        archive_pages(pages(spark, rows), str(tmp_path))


def reference_parse_records(archive_path):
    """Yield each record's header fields and HTTP body, parsed independently of the reader under test."""
    remaining = gzip.decompress(archive_path.read_bytes())
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        content_length = int(fields["Content-Length"])
        yield fields, remaining[:content_length].partition(b"\r\n\r\n")[2]
        remaining = remaining[content_length:].removeprefix(b"\r\n\r\n")


def test_files_and_records_match_python_reference(spark, tmp_path):
    rng = random.Random(18)
    texts = [*edge_case_texts(), *(generate_text(rng, 50) for _ in range(40))]
    html_by_id = {
        page_id: rng.choice(texts) for page_id in rng.sample(range(-500, 500), 150)
    }
    payloads = {page_id: (text or "").encode() for page_id, text in html_by_id.items()}
    response_id_by_payload = {
        payloads[page_id]: page_id for page_id in sorted(payloads)
    }
    archive_pages(
        pages(spark, [(page_id, "u", text) for page_id, text in html_by_id.items()]),
        str(tmp_path),
    )

    records = [
        record
        for archive_path in tmp_path.glob("*.warc.gz")
        for record in reference_parse_records(archive_path)
    ]
    records_by_id = {
        int(fields["Clearlane-Page-ID"]): (fields, body) for fields, body in records
    }
    expected = []
    for page_id, payload in sorted(payloads.items()):
        (fields, body), response_id = (
            records_by_id[page_id],
            response_id_by_payload[payload],
        )
        revisit = (
            "revisit",
            records_by_id[response_id][0]["WARC-Record-ID"],
            b"",
            response_id,
        )
        record_type, refers_to, expected_body, referenced_page_id = (
            ("response", None, payload, None) if response_id == page_id else revisit
        )
        assert (fields["WARC-Type"], fields.get("WARC-Refers-To"), body) == (
            record_type,
            refers_to,
            expected_body,
        )
        assert fields["WARC-Payload-Digest"] == digest(payload)
        expected.append(
            (
                page_id,
                len(payload),
                digest(payload).removeprefix("sha1:"),
                record_type,
                referenced_page_id,
                "u",
                True,
            )
        )
    assert (
        sorted(
            collect_sorted_rows(
                summarize_archived_pages(read_archives(spark, str(tmp_path)))
            )
        )
        == expected
        and len(records) == 150
    )


def test_reads_hidden_archives_and_skips_uncommitted_files(spark, tmp_path):
    file_names = ["a.warc", "_b.warc", ".c.warc", "_in/d.warc", "_attempt-1"]
    assert (
        read_archives(
            spark,
            write_files(tmp_path, dict.fromkeys(file_names, PLAIN_RECORD.decode())),
        ).count()
        == 4
    )


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    record = dict.fromkeys(WARC_FIELDS) | {
        "record_type": "response",
        "content_type": "a/b",
        "payload_bytes": 1 << 26,
    }
    tracemalloc.start()
    with open(tmp_path / "large", "wb") as file:
        write_record(file, record, (bytes(1 << 16) for _ in range(1 << 10)), 1)
    with gzip.open(tmp_path / "large") as file:
        assert (
            sum(len(chunk["data"]) for chunk in read_chunks(file, 1 << 16)) == 1 << 26
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 1 << 22


def test_reads_uncompressed_third_party_archive(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(PLAIN_RECORD * 2)
    chunks_df = read_archives(spark, str(tmp_path)).select("record_type", "url", "data")
    assert collect_sorted_rows(chunks_df) == [("resource", "a b", b"hello")] * 2


@pytest.mark.parametrize(
    "damaged",
    [
        PLAIN_RECORD[:-6],
        PLAIN_RECORD.replace(b": 5", b": 4"),
        PLAIN_RECORD.replace(b": 5", b": -5"),
        b"junk",
    ],
)
def test_corrupt_archive_raises_value_error(damaged):
    with pytest.raises(ValueError):
        list(read_chunks(io.BytesIO(damaged), 3))
