"""Read lines from a list of files with Spark's text source, including hidden files and names with special characters."""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unhex

from clearlane.functions.numbers import row_index_in_partition
from clearlane.sources.folders import FileTree, literal_path, relative_path

SPLIT_BYTES = 128 << 20

_SMALL_FILES_PER_TASK = 16
_EMPTY_LINES_SQL = "SELECT '' AS file_path, 0L AS split, 0L AS row, '' AS line_text, '' AS line_end LIMIT 0"
# Spark skips files whose names start with "_" or ".". Hadoop fails on paths that contain a colon, and
# lists the entire folder to resolve a name that contains glob characters.
_NEEDS_ALIAS_PATTERN = re.compile(r"(\A|/)[_.][^/]*\Z|[:\\*?\[\]{}]")


class LineScanner:
    """Reads files from a directory tree in splits of `split_bytes`, on any file system the session can access."""

    def __init__(
        self, spark: SparkSession, tree: FileTree, split_bytes: int = SPLIT_BYTES
    ):
        self._spark = spark
        self._tree = tree
        self._split_bytes = split_bytes
        self._hadoop_settings = {
            key: value
            for key, value in spark.conf.getAll.items()
            if not key.startswith("spark.")
        }
        # Files are split according to the config of the session that opened them. These settings give one
        # partition per split, so a row's index in its partition equals the line's index in its split.
        self._opener = spark.newSession()
        for setting in ("maxPartitionBytes", "openCostInBytes"):
            self._opener.conf.set(f"spark.sql.files.{setting}", split_bytes)
        self._opener.conf.unset("spark.sql.files.maxPartitionNum")

    def scan(
        self,
        paths: Iterable[str],
        line_end_of: Callable[[str], str] = lambda path: "\n",
    ) -> DataFrame:
        """Return each `line_text` with its `file_path`, `split` byte offset and zero-based `row` within the split.

        A file's `line_end` is its only line separator. The lines of a split stay contiguous and in order.
        """
        path_groups = defaultdict(list)
        for path in paths:
            is_small = (
                self._tree.sizes[path] * _SMALL_FILES_PER_TASK < self._split_bytes
            )
            read_fn = (
                self._by_alias if _NEEDS_ALIAS_PATTERN.search(path) else self._by_name
            )
            path_groups[read_fn, is_small, line_end_of(path)].append(path)

        dfs = [self._spark.sql(_EMPTY_LINES_SQL)]
        for (read_fn, is_small, line_sep), group_paths in path_groups.items():
            text_df, file_path = read_fn(group_paths, line_sep)
            lines_df = text_df.select(
                file_path,
                "_metadata.file_block_start",
                row_index_in_partition(),
                "value",
                lit(line_sep),
            )
            dfs.append(
                lines_df.coalesce(len(group_paths) // _SMALL_FILES_PER_TASK + 1)
                if is_small
                else lines_df
            )
        return reduce(DataFrame.union, dfs)

    def _by_name(self, paths: list[str], line_sep: str) -> tuple[DataFrame, Column]:
        reader = self._opener.read.options(**self._hadoop_settings)
        root = self._tree.root
        text_df = reader.text(
            [literal_path(f"{root.address}/{path}") for path in paths], lineSep=line_sep
        )
        return text_df, relative_path(col("_metadata.file_path"), root)

    def _by_alias(self, paths: list[str], line_sep: str) -> tuple[DataFrame, Column]:
        """Read files through a Hadoop ViewFs mount table, using each file's hex-encoded path as its alias."""
        mount_table = f"files-{uuid.uuid4().hex}"
        aliases = {path.encode().hex(): path for path in paths}
        settings = self._hadoop_settings | {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem"
        }
        for alias, path in aliases.items():
            settings[f"fs.viewfs.mounttable.{mount_table}.link./{alias}"] = (
                self._tree.root.child(path).resolved_uri
            )
        reader = self._opener.read.options(**settings)
        text_df = reader.text(
            [f"viewfs://{mount_table}/{name}" for name in aliases], lineSep=line_sep
        )
        return text_df, unhex("_metadata.file_name").cast("string")
