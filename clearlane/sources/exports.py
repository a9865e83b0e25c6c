"""Reader for CSV exports of congestion reports that resolves columns from each file's header.

Spark's CSV reader applies one schema by position to every file, but column order varies between exports.
Instead, the folder is listed through Hadoop and a short read of each file determines its layout (its column
positions). Spark's text source then scans the files of each layout, and fields are selected by position.
Folders and tables of lines share the same parser.

The query plan does not grow with the number of layouts. The largest layouts by bytes each get their own scan,
and their records are never shuffled. The rest share one scan, which is joined to a file-to-layout lookup table.
"""

import json
from collections import defaultdict
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode_outer,
    expr,
    from_json,
    inline_outer,
    lit,
    min_by,
    struct,
    try_element_at,
    when,
)

from clearlane.functions.numbers import parse_decimal
from clearlane.operators.ranking import with_prefix_sum
from clearlane.sources import csv_records
from clearlane.sources.csv_records import Header, split_fields, has_text, unquote_sql
from clearlane.sources.folders import FileTree, map_paths_concurrently, list_tree
from clearlane.sources.scratch import create_local_df, materialize
from clearlane.sources.text_files import SPLIT_BYTES, LineScanner

SUFFIX = ".csv"

# Mappings from export header names to output column names.
TEXT_COLUMNS = {"ID": "report_ref", "Note": "note", "Street": "street"}
NUMBER_COLUMNS = {
    "Severity": "severity",
    "Start_Lat": "start_lat",
    "Start_Lng": "start_lng",
    "Visibility(mi)": "visibility_mi",
}
COLUMNS = TEXT_COLUMNS | NUMBER_COLUMNS
REQUIRED_HEADERS = ("Street", *NUMBER_COLUMNS)

# Field values parsed as null, matching the pandas defaults.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MAX_SEPARATE_LAYOUT_SCANS = 4


@dataclass(frozen=True)
class Exports:
    """A set of parsed CSV files.

    `files` has file_path and missing_columns, the required headers absent from the file (null if
    none). `records` has file_path, line_order (a sort key for the original order within a file), and
    the typed columns. Columns missing from a file are null.
    """

    files: DataFrame
    records: DataFrame


def read_exports(
    spark: SparkSession,
    folder: str | FileTree,
    multiline: bool = False,
    with_note: bool = False,
    split_bytes: int = SPLIT_BYTES,
) -> Exports:
    """Recursively read a folder's .csv files, including hidden ones, or read the files in a `FileTree`.

    Blank lines (only spaces and tabs) are skipped, and the first non-blank line is the header. Each record is one
    line, so an unbalanced quote cannot corrupt other records; with `multiline`, quoted fields can span lines.
    The line terminator is LF, with or without preceding CRs, unless the file's header ends in a bare CR.
    """
    tree = list_tree(spark, folder, SUFFIX) if isinstance(folder, str) else folder
    headers = _read_headers(tree, multiline)
    layouts = _group_by_layout(tree, headers) or [((-1,) * len(COLUMNS), [])]
    is_past_header = _is_past_header(headers)
    to_records = (
        csv_records.multiline_records if multiline else csv_records.one_line_records
    )

    # Aim for at least one split per core, while keeping every header within its file's first split.
    core_bytes = sum(tree.sizes.values()) // spark.sparkContext.defaultParallelism + 1
    scanner = LineScanner(
        spark,
        tree,
        max([min(split_bytes, core_bytes), *(h.size for h in headers.values())]),
    )
    scan = partial(scanner.scan, line_end_of=lambda path: headers[path].line_end)

    common_layouts = layouts[:_MAX_SEPARATE_LAYOUT_SCANS]
    rare_layouts = layouts[_MAX_SEPARATE_LAYOUT_SCANS:]
    scans = (
        scan(paths).withColumn("places", expr(f"array{positions}"))
        for positions, paths in common_layouts
    )
    lines_df = to_records(reduce(DataFrame.union, scans).where(is_past_header))
    if positions_by_file := {
        path: positions for positions, paths in rare_layouts for path in paths
    }:
        layouts_df = create_local_df(
            spark, positions_by_file.items(), "file_path string, places array<int>"
        )
        rare_lines_df = to_records(scan(positions_by_file).where(is_past_header))
        lines_df = lines_df.unionByName(
            rare_lines_df.join(layouts_df, "file_path", "left")
        )

    records_df = _parse_typed_columns(
        lines_df.withColumn("line_order", struct("split", "row")), with_note
    )
    missing_columns = (
        ",".join(name for name in REQUIRED_HEADERS if name not in h.names)
        for h in headers.values()
    )
    file_rows = ((path, names or None) for path, names in zip(headers, missing_columns))
    return Exports(
        create_local_df(spark, file_rows, "file_path string, missing_columns string"),
        records_df,
    )


def parse_exports(lines_df: DataFrame) -> Exports:
    """Parse the .csv files in a table of file_path, line_no and line_text, as `read_exports` would."""
    lines_df = lines_df.where(F.col("file_path").endswith(SUFFIX))
    line_no = when(has_text(), F.col("line_no"))
    headers_df = lines_df.groupBy("file_path").agg(
        F.min(line_no).alias("header_line"),
        coalesce(min_by("line_text", line_no), lit("")).alias("header"),
    )
    names_df = headers_df.withColumn("fields", split_fields("header"))
    names_df = names_df.withColumn(
        "names", expr(f"transform(fields, field -> {unquote_sql('field')})")
    )
    positions_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in COLUMNS
    )
    missing_sql = ", ".join(
        f"if(array_contains(names, '{name}'), NULL, '{name}')"
        for name in REQUIRED_HEADERS
    )
    layout_exprs = (
        f"array({positions_sql}) AS places",
        f"nullif(concat_ws(',', {missing_sql}), '') AS missing_columns",
    )
    layouts_df = materialize(
        names_df.selectExpr("file_path", "header_line", *layout_exprs)
    )
    data_df = (
        lines_df.where(has_text())
        .join(layouts_df, "file_path")
        .where(F.col("line_no") > F.col("header_line"))
    )
    records_df = _parse_typed_columns(
        data_df.withColumnRenamed("line_no", "line_order"), with_note=False
    )
    return Exports(layouts_df.select("file_path", "missing_columns"), records_df)


def with_sequence_number(records_df: DataFrame) -> DataFrame:
    """Add a zero-based `seq` column, ordered by file_path and then line, to records from `read_exports`.

    Whole files may have been filtered out, but not individual records. Each file split is already ordered, so
    only the per-split row counts are sorted. The records are materialized first to avoid parsing them twice.
    """
    df = materialize(records_df).select("*", "line_order.*")
    splits_df = df.groupBy("file_path", "split").agg(
        count("*").alias("size"), F.min("row").alias("first_row")
    )
    offsets_df = with_prefix_sum(
        materialize(splits_df), "file_path", ["split"], "size", "rows_before"
    )
    joined_df = df.join(materialize(offsets_df), ["file_path", "split"], "left")
    return joined_df.selectExpr(
        *records_df.columns, "rows_before + row - first_row AS seq"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file_path of every file under a folder, CSV or not, without reading any content."""
    return create_local_df(
        spark, zip(list_tree(spark, folder).sizes), "file_path string"
    )


def _read_headers(tree: FileTree, multiline: bool) -> Mapping[str, Header]:
    def read_file_header(path: str) -> Header:
        with closing(
            tree.root.child(path).first_lines(csv_records.MAX_RECORD_BYTES)
        ) as lines:
            return csv_records.read_header(lines, multiline)

    return dict(
        zip(tree.sizes, map_paths_concurrently(list(tree.sizes), read_file_header))
    )


def _group_by_layout(
    tree: FileTree, headers: Mapping[str, Header]
) -> list[tuple[tuple[int, ...], list[str]]]:
    """Group files by their positions of `COLUMNS`, largest total size first. Skip empty and header-only files."""
    layouts = defaultdict(list)
    for path, header in headers.items():
        if header.size < tree.sizes[path]:
            layouts[
                tuple(
                    header.names.index(name) if name in header.names else -1
                    for name in COLUMNS
                )
            ].append(path)
    return sorted(
        layouts.items(), key=lambda layout: -sum(map(tree.sizes.get, layout[1]))
    )


def _is_past_header(headers: Mapping[str, Header]) -> Column:
    """Return a predicate that matches the lines after each file's header.

    The lookup map holds only files whose header ends after the first line, and is consulted only for leading lines.
    """
    line_counts = {
        path: header.lines for path, header in headers.items() if header.lines > 1
    }
    header_lines = try_element_at(
        from_json(lit(json.dumps(line_counts)), "map<string, bigint>"), "file_path"
    )
    is_past_longest_header = expr(
        f"split > 0 OR row >= {max(line_counts.values(), default=1)}"
    )
    return is_past_longest_header | (F.col("row") >= coalesce(header_lines, lit(1)))


def _parse_typed_columns(lines_df: DataFrame, with_note: bool) -> DataFrame:
    """Parse `line_text` using `places`, which holds the zero-based field index of each of `COLUMNS` (-1 if absent)."""
    keys = "file_path", "line_order"
    indices = {
        column: idx
        for idx, column in enumerate(COLUMNS.values())
        if with_note or column != "note"
    }
    # Generator expressions block projection and filter pushdown, which would parse each line repeatedly.
    fields_df = lines_df.select(
        *keys, "places", explode_outer(array(split_fields("line_text"))).alias("fields")
    )
    raw_df = fields_df.selectExpr(
        *keys, *(f"get(fields, places[{idx}]) AS {col}" for col, idx in indices.items())
    )
    unquoted_df = raw_df.selectExpr(
        *keys, *(f"{unquote_sql(col)} AS {col}" for col in indices)
    )

    text_sql = (
        f"if({col} IN {NULL_TOKENS}, NULL, {col}) AS {col}"
        for col in TEXT_COLUMNS.values()
        if col in indices
    )
    numeric_cols = (parse_decimal(col).alias(col) for col in NUMBER_COLUMNS.values())
    records_df = unquoted_df.select(
        *keys, array(struct(*map(expr, text_sql), *numeric_cols)).alias("record")
    )
    return records_df.select(*keys, inline_outer("record"))
