"""Read and write the operator report as plain text files with an index of entry offsets.

Street names can contain arbitrary text, including line breaks and text that resembles another entry, so
entries cannot be parsed from the text alone. Each report segment therefore has a hidden `_index` table with
every entry's line offset within its pane and its line count. A segment's files are sorted by pane.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    length,
    sequence,
    sort_array,
    struct,
    substring_index,
)

from clearlane.functions.text import line_count
from clearlane.operators.joins import join_group_aggregates
from clearlane.rules import ScoringRules
from clearlane.session import run_concurrently
from clearlane.sources.daily import DAY, append_segments, with_day
from clearlane.sources.folders import (
    FileTree,
    Location,
    list_tree,
    literal_path,
    relative_path,
)
from clearlane.sources.scratch import cached
from clearlane.sources.text_files import LineScanner

INDEX = "_index"


def append_report(
    entries_df: DataFrame, table: str, batch_id: int, rules: ScoringRules
) -> list[str]:
    """Append a batch of `build_report_entries` output to a report and return the new segments.

    Text and index are committed together. The entries are read twice, so cache the upstream decisions.
    """

    def write(folder: str) -> None:
        _write_entries(with_day(entries_df, "window_start"), folder, rules, [DAY])

    return append_segments(entries_df.sparkSession, table, batch_id, write)


def merge_report(
    spark: SparkSession,
    table: str,
    rules: ScoringRules,
    file_bytes: int,
    pieces: Sequence[str],
    target: str,
) -> None:
    """Compact the given segments into one, with files of about `file_bytes`. Panes stay sorted and are never split."""
    num_files = math.ceil(
        sum(_list_text_files(spark, table, pieces).sizes.values()) / file_bytes
    )
    entries_df = read_entries(spark, table, pieces, rules).repartitionByRange(
        num_files, *rules.pane
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy(*rules.pane).orderBy("position")
    ) - col("lines")
    with cached(
        entries_df.withColumn("lines", line_count("text")).withColumn(
            "first_line", line_offset
        )
    ) as indexed_df:
        _write_entries(indexed_df, target, rules, [])


def read_entries(
    spark: SparkSession, table: str, pieces: Sequence[str], rules: ScoringRules
) -> DataFrame:
    """Read the entries of the given report segments exactly as they were written, one entry per row."""
    files = _list_text_files(spark, table, pieces)
    lines_df = (
        LineScanner(spark, files)
        .scan(files.sizes)
        .withColumn("piece", _segment_path(col("file_path")))
    )
    split_keys = {
        "name_length": length("file_path"),
        "file_path": col("file_path"),
        "split": col("split"),
    }
    lines_df = _with_line_offset(
        lines_df.withColumns(split_keys), list(split_keys), count("*")
    )
    lines_df = lines_df.selectExpr("piece", "lines_before + row AS line", "line_text")

    schema = f"window_start timestamp, {rules.area_schema}, position int, kind string, first_line bigint, lines int"
    index_df = spark.read.schema(schema).parquet(
        *(f"{literal_path(segment)}/{INDEX}/*.parquet" for segment in pieces)
    )
    index_df = index_df.withColumn(
        "piece", _segment_path(relative_path(col("_metadata.file_path"), files.root))
    )
    start_line = col("lines_before") + col("first_line")
    line_index_df = _with_line_offset(index_df, rules.pane, F.sum("lines"))
    line_index_df = line_index_df.withColumn(
        "line", explode(sequence(start_line, start_line + col("lines") - 1))
    )

    sorted_lines = sort_array(collect_list(struct("line", "line_text")))["line_text"]
    lines_by_entry = line_index_df.join(lines_df, ["piece", "line"]).groupBy(
        "piece", *rules.pane, "position", "kind"
    )
    return lines_by_entry.agg(array_join(sorted_lines, "\n").alias("text")).drop(
        "piece"
    )


def _write_entries(
    df: DataFrame, folder: str, rules: ScoringRules, partition_by: list[str]
) -> None:
    spark = df.sparkSession
    sorted_df = df.sortWithinPartitions(*partition_by, *rules.pane, "position")
    run_concurrently(
        spark,
        lambda: sorted_df.select("text", *partition_by).write.save(
            folder, "text", "append", partition_by, maxRecordsPerFile=0
        ),
        lambda: df.drop("text").write.parquet(
            f"{folder}/{INDEX}", partitionBy=partition_by
        ),
    )

    staged_files = list_tree(spark, f"{folder}/{INDEX}", ".parquet")
    for file_number, path in enumerate(staged_files.sizes):
        index_folder = Location(spark, f"{folder}/{path.rpartition('/')[0]}/{INDEX}")
        index_folder.make_folder()
        staged_files.root.child(path).rename(
            index_folder.child(f"{file_number}.parquet")
        )


def _list_text_files(
    spark: SparkSession, table: str, pieces: Sequence[str]
) -> FileTree:
    sizes = {
        f"{segment.removeprefix(f'{table}/')}/{name}": size
        for segment in pieces
        for name, size in Location(spark, segment).entries(".txt")[1].items()
    }
    return FileTree(Location(spark, table), sizes)


def _segment_path(path: Column) -> Column:
    return substring_index(path, "/", 2)


def _with_line_offset(
    df: DataFrame, keys: list[str], line_count_expr: Column
) -> DataFrame:
    """Add `lines_before`, the line offset of each row's group within its segment.

    Rows are grouped and ordered by `keys`. `line_count_expr` is the aggregate that counts a group's lines.
    """
    sizes_df = df.groupBy("piece", *keys).agg(line_count_expr.alias("size"))
    offset = F.sum("size").over(Window.partitionBy("piece").orderBy(*keys)) - col(
        "size"
    )
    return join_group_aggregates(
        df,
        sizes_df.select("piece", *keys, offset.alias("lines_before")),
        ["piece", *keys],
        "inner",
    )
