"""Parser for the export CSV dialect: comma-delimited, optionally double-quoted fields, with quotes escaped by doubling.

Each record is tokenized independently in Spark SQL. `from_csv` would terminate a record at U+FFFF and let the
remainder corrupt the next one, and Spark's CSV source drops lines that contain only control characters.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    sort_array,
    struct,
    when,
)

from clearlane.sources.scratch import materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_RECORD_BYTES = 64 << 20

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# Matches zero or more complete fields followed by an unclosed quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+(?!")'
)
_WHITESPACE_CHARS = " \t"


def split_fields(record: str) -> Column:
    """Split a record into fields, preserving quotes. Most records have no quotes and use a plain split."""
    regex_split_sql = f"regexp_extract_all({record} || ',', r'{_FIELD_PATTERN}')"
    return expr(
        f"""if(contains({record}, '"'), {regex_split_sql}, split({record}, ','))"""
    )


def unquote_sql(field: str) -> str:
    """Return a SQL expression that unquotes and unescapes a field."""
    inner_sql = f"substr({field}, 2, length({field}) - 2)"
    return f"""if({field} LIKE '"%"', replace({inner_sql}, '""', '"'), {field})"""


def has_text() -> Column:
    return btrim("line_text", lit(_WHITESPACE_CHARS)) != ""


class Header(NamedTuple):
    """A file's column names, its line terminator, and the number of lines and bytes before its data records."""

    names: list[str]
    line_end: str
    lines: int
    size: int


def read_header(lines: Iterable[bytes], multiline: bool) -> Header:
    """Parse the first non-blank record as the header and stop reading. Its line terminator applies to all lines."""
    consumed = bytearray()
    parts = []
    in_quotes = False
    for line in lines:
        text = line.decode("utf-8" if consumed else "utf-8-sig", errors="replace")
        consumed += line
        if in_quotes or text.rstrip("\r\n").strip(_WHITESPACE_CHARS):
            parts.append(text)
            can_continue = multiline or text.endswith("\r")
            if not (
                in_quotes := can_continue
                and re.match(_UNCLOSED_QUOTE_PATTERN, f'"{text}' if in_quotes else text)
            ):
                break
    fields = re.findall(_FIELD_PATTERN, "".join(parts).rstrip("\r\n") + ",")
    names = [re.sub(r'(?s)\A"(.*)"\Z', r"\1", field) for field in fields]
    line_end = "\r" if consumed.endswith(b"\r") else "\n"
    return Header(names, line_end, consumed.count(line_end.encode()), len(consumed))


def one_line_records(lines: DataFrame) -> DataFrame:
    """Strip trailing carriage returns, drop blank lines, and renumber `row` consecutively within each split."""
    records_df = lines.withColumn("line_text", _strip_carriage_returns()).filter(
        has_text()
    )
    return records_df.withColumn("row", monotonically_increasing_id())


def multiline_records(lines: DataFrame) -> DataFrame:
    """Like `one_line_records`, but a line that ends inside a quoted field is concatenated with the next.

    Files stay split across tasks. The first pass finds the splits that start inside a quoted field. In the second,
    each task concatenates its own lines, so only records that span a split or Arrow batch boundary are shuffled.
    """
    has_quote = col("line_text").contains('"')
    text = col("line_text")
    flags = {
        "opens": has_quote & text.rlike(_UNCLOSED_QUOTE_PATTERN),
        "stays_open": ~has_quote
        | concat(lit('"'), text).rlike(_UNCLOSED_QUOTE_PATTERN),
        "is_blank": btrim(_strip_carriage_returns(), lit(_WHITESPACE_CHARS)) == "",
    }
    flagged_df = lines.withColumns(flags | {"line_text": text.cast("binary")})
    splits_starting_in_quotes = _find_splits_starting_in_quotes(flagged_df)

    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split = None
        in_quotes = False
        record_count = 0
        for split, batch in _group_by_split(batches):
            if split != current_split:
                current_split = split
                in_quotes = split in splits_starting_in_quotes
                record_count = 0
            if len(
                fragments := _join_lines_into_records(batch, in_quotes, record_count)
            ):
                in_quotes = fragments["is_open"][-1].as_py()
                record_count = fragments["record"][-1].as_py()
                yield fragments

    schema = (
        f"{flagged_df.schema.toDDL()}, record long, continues boolean, is_open boolean"
    )
    df = materialize(flagged_df.mapInArrow(assemble_records, schema).drop(*flags))
    df = df.withColumn("line_text", text.cast("string"))
    is_partial = col("continues") | col("is_open")
    merged_df = df.filter(~is_partial).unionByName(
        _merge_record_fragments(df.filter(is_partial))
    )
    return merged_df.withColumns(
        {"line_text": _strip_carriage_returns(), "row": col("record")}
    ).select(lines.columns)


def _strip_carriage_returns() -> Column:
    """Strip trailing carriage returns, first repairing invalid UTF-8 bytes, which would otherwise absorb them."""
    return expr(
        r"if(endswith(line_text, '\r'), trim(TRAILING '\r' FROM make_valid_utf8(line_text)), line_text)"
    )


def _find_splits_starting_in_quotes(flagged_df: DataFrame) -> set[tuple[str, int]]:
    """Return the (file_path, split) pairs that start inside a quoted field.

    Each line sets, toggles or preserves the quote state. So does a whole split, which is aggregated to one row.
    """
    splits_df = flagged_df.groupBy("file_path", "split").agg(
        expr("max(if(opens = stays_open, struct(row, opens), NULL)) AS settled"),
        expr("collect_list(if(opens AND NOT stays_open, row, NULL)) AS reversals"),
    )
    is_toggled_sql = (
        "size(filter(reversals, row -> row > coalesce(settled.row, -1))) % 2 = 1"
    )
    quoted_splits = set()
    current_path = None
    in_quotes = False
    for path, split, known_state, is_toggled in sorted(
        splits_df.selectExpr(
            "file_path", "split", "settled.opens", is_toggled_sql
        ).collect()
    ):
        if in_quotes := in_quotes and path == current_path:
            quoted_splits.add((path, split))
        current_path = path
        in_quotes = (in_quotes if known_state is None else known_state) != is_toggled
    return quoted_splits


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        paths, splits = batch["file_path"], batch["split"]
        is_boundary = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(splits[1:], splits[:-1])
        )
        for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(batch)]):
            yield (paths[start].as_py(), splits[start].as_py()), batch[start:end]


def _join_lines_into_records(
    lines: pa.RecordBatch, in_quotes: bool, record_offset: int
) -> pa.RecordBatch:
    """Concatenate consecutive lines into numbered records.

    Only the first record can have `continues` set, and only the last can have `is_open` set.
    """
    opens, stays_open, is_blank = (
        lines[name].to_numpy(False) for name in ("opens", "stays_open", "is_blank")
    )
    last_known_idx = np.maximum.accumulate(
        np.append(False, opens == stays_open) * np.arange(len(lines) + 1)
    )
    toggle_counts = np.cumsum(np.append(False, opens & ~stays_open))
    is_open = np.append(in_quotes, opens)[last_known_idx] != (
        (toggle_counts - toggle_counts[last_known_idx]) % 2 == 1
    )

    boundaries = np.union1d(np.flatnonzero(~is_open), [0, len(lines)])
    starts = boundaries[:-1]
    continues = is_open[boundaries[:-1]]
    is_new_record = ~continues & ~is_blank[starts]
    line_end = lines["line_end"][0].as_py().encode()
    columns = {name: lines[name].take(starts) for name in lines.column_names} | {
        "line_text": pc.binary_join(
            pa.ListArray.from_arrays(boundaries, lines["line_text"]), line_end
        ),
        "record": record_offset + np.cumsum(is_new_record),
        "continues": continues,
        "is_open": is_open[boundaries[1:]],
    }
    return pa.record_batch(columns).filter(is_new_record | continues)


def _merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that span a split or Arrow batch boundary."""
    file_window = Window.partitionBy("file_path").orderBy("split", "row")
    fragments_df = fragments_df.withColumn(
        "whole", count_if(~col("continues")).over(file_window)
    )
    size = F.sum(octet_length("line_text")).over(
        Window.partitionBy("file_path", "whole").orderBy("split", "row")
    )
    error_message = format_string(
        f"a quote in %s is still open after {MAX_RECORD_BYTES} bytes", "file_path"
    )
    validated_text = when(
        size > MAX_RECORD_BYTES, raise_error(error_message)
    ).otherwise(col("line_text"))
    fragment = struct(
        "split", "row", *fragments_df.drop("split", "row", "whole").columns
    )
    records = fragments_df.withColumn("line_text", validated_text).groupBy(
        "file_path", "whole"
    )
    records = records.agg(sort_array(collect_list(fragment)).alias("pieces"))
    merged = col("pieces")[0].withField(
        "line_text", expr("array_join(pieces.line_text, pieces[0].line_end)")
    )
    return records.select(merged.alias("first")).select("first.*")
