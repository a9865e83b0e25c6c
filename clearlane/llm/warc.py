"""Read and write WARC web archives as DataFrames of payload chunks.

Payloads are written and read as (`record_id`, `chunk`, `data`) rows. Neither the writer nor the reader
loads a full record, so a payload can exceed task memory or Spark's size limit for a single value.
Tasks access files through PyArrow, which supports local paths, HDFS, S3, GCS and Azure.
"""

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    greatest,
    length,
    lit,
    lpad,
    md5,
    posexplode_outer,
    regexp_replace,
    sequence,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clearlane.llm.columns import bind_once
from clearlane.llm.steps import store_step
from clearlane.llm.warc_format import WARC_FIELDS, read_chunks, write_record
from clearlane.sources.folders import Location, list_tree
from clearlane.sources.scratch import create_small_df

CHUNK_BYTES = 64 << 10

_CHUNK_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in WARC_FIELDS),
        "chunk long, is_last boolean, bytes_so_far long, digest_so_far string",
    ]
)
_ROWS_PER_BATCH = 256
_BYTES_PER_TASK = 128 << 20
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new directory and return the files written.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Payloads are deduplicated: the row
    with the highest id is stored as a response, and the rest as revisits that reference it. Null ids sort
    lowest, null URLs become `about:blank`, and each duplicate row gets its own revisit record. Other
    columns are ignored, and empty input produces no files.
    """
    payload = coalesce("html", lit("")).cast("binary")
    url = coalesce("url", lit("about:blank"))
    payloads = pages.select(
        col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        payload.alias("payload"),
    )
    payloads = payloads.withColumn("sha1", F.sha1("payload"))
    records = _build_page_records(payloads).withColumns(
        {
            "date": lit(
                f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
            ),
            "content_type": lit("text/html; charset=utf-8"),
        }
    )

    def split_into_chunks(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(chunk_bytes))
        return transform(starts, lambda start: substring(data, start, chunk_bytes))

    chunked = payloads.select(
        _record_id(lit(1)).alias("record_id"),
        bind_once(col("payload"), split_into_chunks).alias("chunks"),
    )
    chunks = chunked.select(
        "record_id", posexplode_outer("chunks").alias("chunk", "data")
    )
    return write_archives(records, chunks, output_dir)


def write_archives(
    records: DataFrame,
    chunks: DataFrame,
    output_dir: str,
    target_file_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write `.warc.gz` files of about `target_file_bytes` and return one (`file`, `records`, `bytes`) row per file.

    `records` must have the `WARC_FIELDS` columns plus `content_type` and `payload_bytes`. A response's
    chunks are deduplicated by chunk index and concatenated in order; revisit chunks are ignored. The output
    directory must be new or empty. Each file is renamed into place once complete, and task retries are idempotent.
    """
    target = Location(records.sparkSession, output_dir)
    if target.has_content():
        raise FileExistsError(f"{output_dir} is not empty")
    target.make_folder()
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = pyarrow.fs.FileSystem.from_uri(uri)
        record_groups = groupby(_iter_rows(batches), lambda row: row["record_id"])
        for file_index, first_group in zip(count(), record_groups):
            file_name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:05d}.warc.gz"
            )
            temp_path = f"{path}/_attempt-{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                for record_count, (_, rows) in enumerate(
                    chain([first_group], record_groups), 1
                ):
                    record = next(rows)
                    unique_chunks = (
                        next(group)
                        for _, group in groupby(
                            chain([record], rows), lambda row: row["chunk"]
                        )
                    )
                    write_record(
                        file,
                        record,
                        (row["data"] or b"" for row in unique_chunks),
                        compression_level,
                    )
                    if (file_size := file.tell()) >= target_file_bytes:
                        break
            fs.move(temp_path, f"{path}/{file_name}")
            yield pa.record_batch(
                {"file": [file_name], "records": [record_count], "bytes": [file_size]}
            )

    # Materialize the revisits so Spark can broadcast them when small enough, which avoids shuffling their chunks.
    revisits = store_step(records.where("record_type = 'revisit'").select("record_id"))
    payloads = chunks.select("record_id", "chunk", "data").join(
        revisits, "record_id", "left_anti"
    )
    joined = records.select(*WARC_FIELDS, "content_type", "payload_bytes").join(
        payloads.hint("merge"), "record_id", "left"
    )
    sorted_chunks = joined.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk"
    )
    return store_step(
        sorted_chunks.mapInArrow(
            write_partition, "file string, records long, bytes long"
        )
    )


def read_archives(
    spark: SparkSession,
    input_dir: str,
    chunk_bytes: int = CHUNK_BYTES,
    with_data: bool = True,
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under a directory, including hidden files, as one row per chunk.

    Each row has its record's `WARC_FIELDS`, the `chunk` index, `is_last`, `data` (if `with_data`), and the
    cumulative payload length and SHA-1 in `bytes_so_far` and `digest_so_far`. An empty payload produces one
    chunk. A corrupt file fails the job.
    """
    schema_ddl = f"{_CHUNK_SCHEMA}, data binary" if with_data else _CHUNK_SCHEMA
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    batch_rows = min(
        max(_ROWS_PER_BATCH * CHUNK_BYTES // chunk_bytes, 1), _ROWS_PER_BATCH
    )
    archives = list_tree(spark, input_dir, (".warc", ".warc.gz"))
    uri = archives.root.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for path in (f"{root}/{row['file_path']}" for row in _iter_rows(batches)):
            with io.BufferedReader(
                fs.open_input_stream(path, compression=None), 1 << 20
            ) as file:
                chunks = read_chunks(
                    gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file,
                    chunk_bytes,
                )
                for _, batch in groupby(
                    enumerate(chunks), lambda item: item[0] // batch_rows
                ):
                    yield pa.RecordBatch.from_pylist(
                        [chunk for _, chunk in batch], arrow_schema
                    )

    num_partitions = max(
        sum(archives.sizes.values()) // _BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    file_paths = create_small_df(spark, zip(archives.sizes), "file_path string")
    return file_paths.repartition(
        min(num_partitions, len(archives.sizes) or 1)
    ).mapInArrow(read_partition, schema_ddl)


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with the payload size and digest computed on read.

    A revisit inherits the size and digest of its response, and `refers_to` holds that response's `page_id`.
    All three are null if the response is missing from `chunks`. `digest_matches` indicates whether the
    computed digest matches the one in the record header.
    """
    records = chunks.where(
        col("is_last") & col("record_type").isin("response", "revisit")
    )
    records = store_step(
        records.drop("data").withColumn("page_id", col("page_id").try_cast("long"))
    )
    is_response = col("record_type") == "response"
    responses = records.where(is_response).withColumn(
        "response_page", lit(None).cast("long")
    )
    response_lookup = responses.select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("response_page"),
        "bytes_so_far",
        "digest_so_far",
    )
    revisits = (
        records.where(~is_response)
        .drop("bytes_so_far", "digest_so_far")
        .join(response_lookup, "refers_to", "left")
    )
    return responses.unionByName(revisits).select(
        "page_id",
        col("bytes_so_far").alias("payload_bytes"),
        substring_index("digest_so_far", ":", -1).alias("payload_digest"),
        "record_type",
        col("response_page").alias("refers_to"),
        "url",
        (col("digest_so_far") == col("payload_digest")).alias("digest_matches"),
    )


def _build_page_records(payloads: DataFrame) -> DataFrame:
    """Classify rows as responses or revisits by digest alone, to avoid shuffling payloads on a skewed key."""
    grouped = payloads.groupBy(
        "page_id", "url", "sha1", length("payload").cast("long").alias("payload_bytes")
    )
    page_counts = store_step(grouped.count())
    response_id = F.max(struct("page_id", _record_id(lit(1)).alias("record_id")))[
        "record_id"
    ]
    responses = store_step(
        page_counts.groupBy("sha1").agg(response_id.alias("response"))
    )
    copies = page_counts.join(responses, "sha1").withColumn(
        "copy", explode(sequence(lit(1), "count"))
    )
    is_revisit = col("record_id") != col("response")
    return copies.withColumn("record_id", _record_id(col("copy"))).withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise("response"),
            "refers_to": when(is_revisit, col("response")),
            "payload_digest": concat(lit("sha1:"), _hex_to_base32(col("sha1"))),
        }
    )


def _record_id(copy_number: Column) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries."""
    digest = md5(
        concat_ws(
            " ",
            "sha1",
            copy_number,
            coalesce(col("page_id").cast("string"), lit("-")),
            "url",
        )
    )
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to Base32, ten digits at a time."""
    parts = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(
        concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_ALPHABET
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()
