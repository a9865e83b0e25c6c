"""Message channels backed by a Kafka topic, or by a folder when no broker is available.

Both expose the `traffic_messages` table's columns to subscribers.
"""

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Literal, NamedTuple, get_args
from urllib.parse import parse_qsl, quote, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    current_timestamp,
    greatest,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    shiftright,
    substring_index,
    unix_millis,
)
from pyspark.sql.types import StructType

from clearlane.functions.numbers import TASK_ROW_BITS
from clearlane.sources.folders import (
    Location,
    commit_folder,
    literal_path,
    relative_path,
)
from clearlane.sources.tables import MESSAGES

StartPosition = Literal["latest", "earliest"]

DEFAULT_TOPIC = "traffic-data"

# Producer settings: wait for all in-sync replicas, retry five times, batch sends for up to 10 ms.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "5", "kafka.linger.ms": "10"}

# By default, the file stream source ignores files more than a week older than the newest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Partition column that splits a single publish to a folder into separately committed subfolders.
PUBLICATION = "lot"

_PARCELS_PER_SHELF = 1_000


def _validate_start_position(start: str) -> None:
    if start not in get_args(StartPosition):
        raise ValueError(f"start must be 'latest' or 'earliest', not {start!r}")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; `options`, such as security settings, are passed to it."""

    brokers: str
    name: str = DEFAULT_TOPIC
    options: dict[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
            **self.options,
        }

    def reader_options(
        self, start: StartPosition = "latest", limit: int | None = None
    ) -> dict[str, str]:
        _validate_start_position(start)
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": start,
        }
        if limit:
            options["maxOffsetsPerTrigger"] = str(limit)
        return {**options, "groupIdPrefix": "clearlane", **self.options}

    def publish(self, messages: DataFrame, key: str | None = None) -> int:
        """Send each payload as a keyless message and return the message count.

        Spark's Kafka sink is at-least-once, so `key` cannot prevent duplicates as it does in `MessageFolder`.
        """
        observation = Observation()
        records = messages.select(col("payload").alias("value")).observe(
            observation, count("*").alias("size")
        )
        records.write.format(self.connector).options(**self.writer_options()).mode(
            "append"
        ).save()
        return observation.get["size"]

    def subscribe(
        self,
        spark: SparkSession,
        job_folder: str,
        start: StartPosition = "latest",
        limit: int | None = None,
    ) -> DataFrame:
        """Stream the topic, at most `limit` messages per micro-batch. The job's checkpoint tracks the offsets."""
        # Topic partitions are few and skewed, so split their offset ranges further to use all cores.
        reader = spark.readStream.format(self.connector).option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(
            reader.options(**self.reader_options(start, limit)).load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the message columns.

    Message ids follow arrival order: by timestamp, then partition, then offset. That needs more than 64 bits,
    so ids are decimals that concatenate these fields as 13, 6 and 19 digits.
    """
    millis = greatest(unix_millis("timestamp"), lit(0))
    digits = concat(millis, lpad("partition", 6, "0"), lpad("offset", 19, "0"))
    return records.select(
        digits.cast("decimal(38, 0)").alias("message_id"),
        col("partition").alias("topic_shard"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("arrived_at"),
        lit(None).cast("timestamp").alias("sent_at"),
        col("value").cast("string").alias("payload"),
    )


class _Parcel(NamedTuple):
    """A subfolder holding the messages of one publish, or of one of its `lot` partitions.

    Parcels are numbered sequentially and grouped into `shelf-*` parent folders of 1,000 each.
    """

    number: int = -1
    logs_so_far: int = 0
    size: int = 0
    tag: str = ""

    @property
    def shelf(self) -> str:
        return f"shelf-{self.number // _PARCELS_PER_SHELF:09d}"

    @property
    def name(self) -> str:
        return f"parcel-{self.number:012d}-{self.logs_so_far}-{self.size}-{self.tag}"

    @property
    def lot(self) -> str:
        """The hash of the parcel's `lot` partition value, or an empty string for an unpartitioned publish."""
        return self.tag.partition("_")[2]

    @classmethod
    def all_in(cls, folder: Location) -> list["_Parcel"]:
        matches = (
            re.fullmatch(r"parcel-(\d+)-(\d+)-(\d+)-(\w+)", name)
            for name in folder.children()
        )
        return [
            cls(int(match[1]), int(match[2]), int(match[3]), match[4])
            for match in matches
            if match
        ]


@dataclass(frozen=True)
class MessageFolder:
    """A folder of Parquet message files. Each publish, or `lot` partition, is committed as one subfolder."""

    path: str

    def publish(self, messages: DataFrame, key: str | None = None) -> int:
        """Append the messages and return their count. Publishing with the same `key` is idempotent.

        Only `payload` is required. Missing message columns get broker-style defaults: increasing ids,
        the current timestamp, and one topic partition with contiguous offsets per write task.

        Messages with a `lot` column (a non-null string) are written in one pass, then committed one partition
        at a time. If interrupted, retrying with the same key commits only the missing partitions.
        """
        spark = messages.sparkSession
        is_partitioned = PUBLICATION in messages.columns
        committed = [] if key is None else self._placed(spark, key)
        committed_row_count = sum(parcel.size for parcel in committed)
        if committed and not (is_partitioned and committed[0].lot):
            return committed_row_count
        if is_partitioned:
            messages = messages.withColumn(PUBLICATION, md5(PUBLICATION)).filter(
                ~col(PUBLICATION).isin([parcel.lot for parcel in committed])
            )

        last_parcel = self._last_parcel(spark)
        parcel = _Parcel(last_parcel.number + 1, tag=uuid.uuid4().hex)
        first_shard = last_parcel.logs_so_far
        row_id = col("serial")
        defaults = {
            "message_id": row_id,
            "topic_shard": shiftright(row_id, TASK_ROW_BITS).cast("int"),
            "topic_offset": row_id.bitwiseAND((1 << TASK_ROW_BITS) - 1),
            "arrived_at": current_timestamp(),
            "sent_at": lit(None).cast("timestamp"),
        }
        observation = Observation()
        enriched_messages = (
            messages.withColumn(
                "serial", monotonically_increasing_id() + (first_shard << TASK_ROW_BITS)
            )
            .observe(
                observation,
                count("*").alias("size"),
                F.max(defaults["topic_shard"] + 1).alias("logs"),
            )
            .withColumns(
                {
                    name: value
                    for name, value in defaults.items()
                    if name not in messages.columns
                }
            )
        )

        def write(folder: str, *partition_columns: str) -> _Parcel:
            enriched_messages.select(
                *defaults, "payload", *partition_columns
            ).write.parquet(folder, partitionBy=list(partition_columns))
            return parcel._replace(
                logs_so_far=observation.get["logs"] or first_shard,
                size=observation.get["size"],
            )

        if is_partitioned:
            self._add_lots(spark, key, lambda folder: write(folder, PUBLICATION))
        else:
            commit_folder(
                spark,
                f"{self.path}/{parcel.shelf}",
                lambda folder: self._noted(spark, key, write(folder)),
            )
        return committed_row_count + observation.get["size"]

    def parcel_sizes(self, spark: SparkSession, key: str) -> list[int]:
        """Return the message count of each parcel committed under `key`, oldest first."""
        return [parcel.size for parcel in self._placed(spark, key)]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(MESSAGES.schema).parquet(
            literal_path(self.path), recursiveFileLookup=True
        )

    def subscribe(
        self,
        spark: SparkSession,
        job_folder: str,
        start: StartPosition = "latest",
        limit: int | None = None,
    ) -> DataFrame:
        """Stream the folder, at most `limit` files per micro-batch.

        As with Kafka, `start` applies only when a job first subscribes. The backlog skipped by "latest" is
        recorded in `job_folder`, so that a restart neither reads that backlog nor skips newer messages.
        """
        _validate_start_position(start)
        if not Location(spark, self.path).exists():
            Location(spark, self.path).make_folder()
        messages = stream_parquet(spark, self.path, MESSAGES.schema, max_files=limit)
        backlog = self._backlog(spark, job_folder, start)
        # Filters on the file path alone prune the file listing, so skipped files are never opened.
        path = relative_path(col("_metadata.file_path"), Location(spark, self.path))
        if backlog["last_parcel"]:
            is_after_backlog = substring_index(path, "/", 2) > backlog["last_parcel"]
            messages = messages.filter(is_after_backlog | ~path.startswith("shelf-"))
        if backlog["others"]:
            messages = messages.filter(
                ~substring_index(path, "/", 1).isin(backlog["others"])
            )
        return messages

    def _add_lots(
        self, spark: SparkSession, key: str | None, write: Callable[[str], _Parcel]
    ) -> None:
        """Stage the output of `write`, then commit each `lot` partition as a parcel, in message id order."""
        attempt_dir = Location(spark, f"{self.path}/_attempt-{uuid.uuid4().hex}")
        attempt_dir.make_temporary_folder()
        try:
            base_parcel = write(staging_path := f"{attempt_dir.address}/lots")
            staged_messages = spark.read.schema(
                f"{MESSAGES.schema}, {PUBLICATION} string"
            ).parquet(literal_path(staging_path))
            partition_stats = (
                staged_messages.groupBy(PUBLICATION)
                .agg(count("*"), F.min("message_id").alias("first_id"))
                .collect()
            )
            for number, (partition_hash, size, _) in enumerate(
                sorted(partition_stats, key=lambda row: row.first_id),
                base_parcel.number,
            ):
                parcel = base_parcel._replace(
                    number=number, size=size, tag=f"{base_parcel.tag}_{partition_hash}"
                )
                parent_dir = Location(spark, f"{self.path}/{parcel.shelf}")
                parent_dir.make_folder()
                Location(
                    spark, f"{staging_path}/{PUBLICATION}={partition_hash}"
                ).rename(parent_dir.child(self._noted(spark, key, parcel)))
        finally:
            attempt_dir.discard()

    def _notes(self, spark: SparkSession, key: str) -> Location:
        return Location(spark, f"{self.path}/_keys/key-{quote(key, safe='')}")

    def _noted(self, spark: SparkSession, key: str | None, parcel: _Parcel) -> str:
        """Write a marker file for the parcel under its idempotency key, if any, and return the parcel name."""
        if key is not None:
            self._notes(spark, key).child(parcel.name).write_text("")
        return parcel.name

    def _placed(self, spark: SparkSession, key: str) -> list[_Parcel]:
        # Markers are written just before the commit, so one may refer to a parcel that was never committed.
        marked_parcels = _Parcel.all_in(self._notes(spark, key))
        return [
            parcel
            for parcel in marked_parcels
            if Location(spark, f"{self.path}/{parcel.shelf}/{parcel.name}").exists()
        ]

    def _last_parcel(self, spark: SparkSession) -> _Parcel:
        parent_dirs = (
            name
            for name in reversed(Location(spark, self.path).children())
            if name.startswith("shelf-")
        )
        listings = (
            _Parcel.all_in(Location(spark, f"{self.path}/{parent_dir}"))
            for parent_dir in parent_dirs
        )
        return next((parcels[-1] for parcels in listings if parcels), _Parcel())

    def _backlog(
        self, spark: SparkSession, job_folder: str, start: StartPosition
    ) -> dict:
        """Return the backlog a job skips: all parcels through `last_parcel`, plus manually added entries (`others`)."""

        def write_backlog(folder: str) -> str:
            skipped = {"last_parcel": None, "others": []}
            if start == "latest":
                last_parcel = self._last_parcel(spark)
                entries = Location(spark, self.path).children()
                skipped["last_parcel"] = (
                    f"{last_parcel.shelf}/{last_parcel.name}"
                    if last_parcel.tag
                    else None
                )
                skipped["others"] = [
                    name for name in entries if not name.startswith("shelf-")
                ]
            Location(spark, f"{folder}/backlog.json").write_text(json.dumps(skipped))
            return "subscription"

        backlog_file = Location(spark, f"{job_folder}/subscription/backlog.json")
        if not backlog_file.exists():
            commit_folder(spark, job_folder, write_backlog)
        return json.loads(backlog_file.read_text())


Channel = KafkaTopic | MessageFolder


def open_channel(address: str) -> Channel:
    """Return a `KafkaTopic` for `kafka://host:port[,host:port]/topic[?option=value&...]`, else a `MessageFolder`."""
    if not address.startswith("kafka://"):
        return MessageFolder(address)
    parts = urlsplit(address)
    return KafkaTopic(
        parts.netloc,
        parts.path.strip("/") or DEFAULT_TOPIC,
        dict(parse_qsl(parts.query)),
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or a growing folder, oldest file first."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(literal_path(path))
