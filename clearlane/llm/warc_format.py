"""Streaming WARC 1.1 reader and writer that process payloads in bounded chunks."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

# Maps record columns to WARC header fields. Clearlane-Page-ID is a custom extension.
WARC_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "page_id": "Clearlane-Page-ID",
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {payload_bytes}\r\n\r\n"
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_CONTROL_CHAR_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x20), 0x7F)}
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def write_record(
    file: BinaryIO, record: Mapping, chunks: Iterable[bytes], compression_level: int
) -> None:
    """Append a record as a separate gzip member so that readers can seek directly to its offset."""
    is_revisit = record["record_type"] == "revisit"
    http_headers = _HTTP_HEADER_TEMPLATE.format_map(record).encode()
    remaining_bytes = 0 if is_revisit else record["payload_bytes"]
    headers = {field: record[column] for column, field in WARC_FIELDS.items()} | {
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + remaining_bytes,
    }
    lines = (
        f"{field}: {value}".translate(_CONTROL_CHAR_ESCAPES)
        for field, value in headers.items()
        if value is not None
    )
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    file.write(
        compressor.compress(
            "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + http_headers
        )
    )
    for chunk in chunks:
        file.write(compressor.compress(chunk))
        remaining_bytes -= len(chunk)
    if remaining_bytes:
        raise ValueError(
            f"the chunks of {record['record_id']} don't add up to its payload_bytes"
        )
    file.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_chunks(file: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of each record in an uncompressed stream, at least one per record.

    For HTTP messages, the payload excludes the HTTP headers. Raises ValueError on a malformed or truncated stream.
    """
    while version := file.readline(_MAX_HEADER_BYTES):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers, _ = _read_headers(file, _MAX_HEADER_BYTES)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        record = {
            column: headers.get(field.lower()) for column, field in WARC_FIELDS.items()
        }
        payload_bytes = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            payload_bytes -= _read_headers(file, min(payload_bytes, _MAX_HEADER_BYTES))[
                1
            ]

        digest = hashlib.sha1()
        for chunk_index, start in enumerate(
            range(0, max(payload_bytes, 1), chunk_bytes)
        ):
            end = min(start + chunk_bytes, payload_bytes)
            data = file.read(end - start)
            if (
                len(data) < end - start
                or end == payload_bytes
                and file.read(len(_RECORD_END)) != _RECORD_END
            ):
                raise ValueError(
                    f"record {record['record_id']} does not end where its length says"
                )
            digest.update(data)
            yield record | {
                "chunk": chunk_index,
                "is_last": end == payload_bytes,
                "bytes_so_far": end,
                "digest_so_far": f"sha1:{base64.b32encode(digest.digest()).decode()}",
                "data": data,
            }


def _read_headers(file: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read up to the next blank line and return the headers, keyed by lowercase name, and the number of bytes read."""
    headers, name, bytes_read = {}, "", 0
    while line := file.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t":
            headers[name] = f"{headers.get(name, '')} {text.strip()}"
        else:
            name, _, value = text.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    return headers, bytes_read
