"""Result tables with atomic writes.

Every write is staged in a hidden folder and committed by renaming it. Readers never see a partial
write, a failed job leaves the previous state readable, and nothing is ever deleted.

A *versioned* table has one `version=N` folder per write, and readers use the latest. An *append-only*
table has one `batch=N` folder per write, and readers use all of them. Tables that grow without bound
are partitioned by date first; see `daily`. Each table supports one writer at a time.
"""

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clearlane.sources.daily import DAY, list_active_segments, list_day_folders
from clearlane.sources.folders import Location, commit_folder, literal_path

VERSION_PREFIX = "version="
BATCH_PREFIX = "batch="


def _write_if_absent(
    rows: DataFrame, table: str, name: str, file_format: str, **options: Any
) -> DataFrame:
    def write(folder: str) -> str:
        rows.write.save(folder, file_format, **options)
        return name

    spark = rows.sparkSession
    if not Location(spark, f"{table}/{name}").exists():
        commit_folder(spark, table, write)
    return spark.read.load(literal_path(f"{table}/{name}"), file_format, rows.schema)


def list_versions(spark: SparkSession, table: str) -> list[str]:
    """List the version folder names of a versioned table, oldest first."""
    return [
        name
        for name in Location(spark, table).children()
        if name.startswith(VERSION_PREFIX)
    ]


def get_current_folder(spark: SparkSession, table: str) -> str:
    """Return the path of the table's latest version, or the table root if it has no versions."""
    return "/".join([table, *list_versions(spark, table)[-1:]])


def replace_table(
    rows: DataFrame,
    table: str,
    file_format: str = "parquet",
    tag: str = "",
    **options: Any,
) -> DataFrame:
    """Write `rows` as a new table version and return the stored data. `tag` is appended to the version name."""
    versions = [
        int(name.removeprefix(VERSION_PREFIX).partition("-")[0])
        for name in list_versions(rows.sparkSession, table)
    ]
    name = f"{VERSION_PREFIX}{max(versions, default=0) + 1:08d}" + (
        f"-{tag}" if tag else ""
    )
    return _write_if_absent(rows, table, name, file_format, **options)


def has_version_tagged(spark: SparkSession, table: str, tag: str) -> bool:
    return any(name.partition("-")[2] == tag for name in list_versions(spark, table))


def append_batch(
    rows: DataFrame,
    table: str,
    batch_id: int,
    file_format: str = "parquet",
    **options: Any,
) -> DataFrame:
    """Append a batch idempotently and return the stored data. An existing batch with this ID is left unchanged."""
    return _write_if_absent(
        rows, table, f"{BATCH_PREFIX}{batch_id}", file_format, **options
    )


def list_batch_ids(spark: SparkSession, table: str) -> list[int]:
    """List the batch IDs of an append-only table in ascending order."""
    names = Location(spark, table).children()
    return sorted(
        int(name.removeprefix(BATCH_PREFIX))
        for name in names
        if name.startswith(BATCH_PREFIX)
    )


def iter_batches_before(
    spark: SparkSession, table: str, before: int | None, after: int = -1
) -> Iterator[int]:
    """Iterate over the stored batch IDs strictly between `after` and `before`, newest first.

    If `before` is given, IDs are probed in descending order instead of listing the table. The cost of finding
    a stream's last write then depends on the number of batches since that write, not on the stream's age.
    """
    if before is None:
        return (
            batch_id
            for batch_id in reversed(list_batch_ids(spark, table))
            if batch_id > after
        )
    candidate_ids = range(before - 1, after, -1)
    return (
        batch_id
        for batch_id in candidate_ids
        if Location(spark, f"{table}/{BATCH_PREFIX}{batch_id}").exists()
    )


def last_batch(spark: SparkSession, table: str, before: int | None = None) -> list[int]:
    """Return the latest batch ID (below `before`, if given) as a one-element list, or [] if there is none."""
    return list(islice(iter_batches_before(spark, table, before), 1))


def read_batches(
    spark: SparkSession, table: str, ids: Sequence[int], schema: StructType | str
) -> DataFrame:
    """Read the given batches of a table partitioned only by batch. The result is empty if `ids` is empty."""
    return spark.read.schema(schema).parquet(
        *(f"{literal_path(table)}/{BATCH_PREFIX}{batch_id}" for batch_id in ids)
    )


def read_last_batch(
    spark: SparkSession, table: str, schema: StructType | str, before: int | None = None
) -> DataFrame:
    """Read the batch selected by `last_batch`, or return an empty DataFrame if there is none."""
    return read_batches(spark, table, last_batch(spark, table, before), schema)


def read_days(
    spark: SparkSession,
    table: str,
    schema: StructType | str | None = None,
    days: Iterable[date | str] | None = None,
) -> DataFrame:
    """Read a date-partitioned append-only table, optionally limited to the given dates."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(literal_path, list_active_segments(spark, table, days)))


def read_table(
    spark: SparkSession, table: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a versioned, append-only or plain Parquet table, omitting the storage layout's partition columns."""
    if list_day_folders(spark, table) and list_active_segments(spark, table):
        return read_days(spark, table, schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(literal_path(folder := get_current_folder(spark, table)))
    if schema is not None:
        return df.select(
            (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names
        )
    if list_batch_ids(spark, table):
        return df.drop("batch")
    return df.drop(DAY) if folder != table and list_day_folders(spark, folder) else df


def read_appended(
    spark: SparkSession, table: str, schema: StructType | str
) -> DataFrame:
    """Read an append-only table partitioned by batch or by date. The table may have no batches yet."""
    return (
        read_table(spark, table, schema)
        if list_batch_ids(spark, table)
        else read_days(spark, table, schema)
    )
