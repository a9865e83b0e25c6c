"""Tests for result tables, scratch folders and message channels."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import udf

from clearlane.operators.codec import decode, select_valid_events
from clearlane.operators.scoring import score_events
from clearlane.sources import channels
from clearlane.sources.channels import (
    MessageFolder,
    KafkaTopic,
    from_kafka_records,
    open_channel,
)
from clearlane.sources.folders import Location, commit_folder
from clearlane.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    create_small_df,
)
from clearlane.sources.store import (
    append_batch,
    iter_batches_before,
    last_batch,
    read_last_batch,
    read_table,
    replace_table,
)
from clearlane.sources.tables import MESSAGES
from tests.helpers import (
    MODEL,
    at,
    create_dataframe,
    payload,
    collect_sorted_rows,
    write_files,
)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = f"{tmp_path}/odd [name]*"
    original_df = replace_table(spark.range(3), table)
    with pytest.raises(PySparkException, match="broken"):
        replace_table(
            spark.range(100).selectExpr("if(id = 99, raise_error('broken'), id) AS id"),
            table,
        )
    assert read_table(spark, table).count() == 3
    replace_table(original_df.filter("id > 0"), table)
    assert (original_df.count(), read_table(spark, table).count()) == (3, 2)


def test_append_batch_is_idempotent(spark, tmp_path):
    for batch_id, size in [(2, 1), (10, 2), (10, 50)]:
        append_batch(spark.range(size), str(tmp_path), batch_id)
    assert collect_sorted_rows(read_table(spark, str(tmp_path))) == [(0,), (0,), (1,)]
    sizes = [
        read_last_batch(spark, str(tmp_path), "id bigint", before).count()
        for before in (None, 10, 2)
    ]
    assert sizes == [2, 1, 0]


def test_stream_finds_latest_batches_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = write_files(
        tmp_path, {f"batch={batch_id}/part": "" for batch_id in range(0, 3_000, 3)}
    )
    assert last_batch(spark, table) == [2_997]
    assert list(iter_batches_before(spark, table, None, after=2_991)) == [2_997, 2_994]

    exists_calls = []
    original_exists = Location.exists
    monkeypatch.delattr(Location, "children")
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    assert (last_batch(spark, table, before=2_997), len(exists_calls)) == ([2_994], 3)
    assert list(iter_batches_before(spark, table, 3_000, after=2_991)) == [2_997, 2_994]
    assert last_batch(spark, table, before=0) == []


def test_conflicting_commit_fails_without_exposing_its_rows(spark, tmp_path):
    def write(folder):
        spark.range(5).write.parquet(folder)
        append_batch(spark.range(1), str(tmp_path), 0)
        return "batch=0"

    with pytest.raises(FileExistsError):
        commit_folder(spark, str(tmp_path), write)
    assert read_table(spark, str(tmp_path)).count() == 1


def test_listing_preserves_special_characters_and_skips_hidden_files(spark, tmp_path):
    names = ["a, b", "c}", "é 50%", "{d"]
    assert Location(
        spark, write_files(tmp_path, dict.fromkeys([*names, "_x", ".y"], ""))
    ).children() == sorted(names)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert {
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(9)).inputFiles()
    } == {True}


def test_scratch_scope_removes_only_folders_created_inside_it(spark, tmp_path):
    unscoped_folder = create_scratch_folder(spark, "kept")
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark, "passing")
    assert Path(unscoped_folder).exists() and not Path(scoped_folder).exists()
    with pytest.raises(PermissionError):
        Location(spark, str(tmp_path)).discard()


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_requires_checkpoint_dir(master):
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "anything")


def test_message_folder_assigns_ids_and_deduplicates_by_publish_key(spark, tmp_path):
    channel = MessageFolder(str(tmp_path))
    for key, start in [("a-1", 0), ("b", 40), ("a-1", 80)]:
        assert (
            channel.publish(
                spark.range(start, start + 40, 1, 3).selectExpr(
                    "string(id) AS payload"
                ),
                key,
            )
            == 40
        )
    messages = channel.read(spark)
    assert [
        int(text)
        for _, text in collect_sorted_rows(messages.select("message_id", "payload"))
    ] == list(range(80))
    assert messages.select("message_id").distinct().count() == 80
    shard_stats_df = messages.groupBy("topic_shard").agg(
        {"topic_offset": "max", "*": "count"}
    )
    assert shard_stats_df.filter("`max(topic_offset)` + 1 != `count(1)`").isEmpty()


def test_publish_lists_only_latest_batch_group(spark, tmp_path, monkeypatch):
    channel = MessageFolder(str(tmp_path))
    original_children = Location.children
    listed_names = []
    monkeypatch.setattr(channels, "_PARCELS_PER_SHELF", 2)
    monkeypatch.setattr(
        Location,
        "children",
        lambda folder: listed_names.extend(original_children(folder))
        or original_children(folder),
    )
    for key in "abcdefga":
        listed_names.clear()
        channel.publish(spark.range(1).selectExpr(f"'{key}' AS payload"), key)
        assert sum(name.startswith("parcel") for name in listed_names) <= 2
    assert (
        "".join(
            text
            for _, text in collect_sorted_rows(
                channel.read(spark).select("message_id", "payload")
            )
        )
        == "abcdefg"
    )


def test_open_channel_resolves_uri_to_topic_or_folder():
    assert open_channel("kafka://a:9092,b:9092/jams") == KafkaTopic(
        "a:9092,b:9092", "jams"
    )
    assert open_channel("kafka://a:9092") == KafkaTopic("a:9092", "traffic-data")
    assert open_channel("kafka://a:9092/jams?kafka.client.id=desk").options == {
        "kafka.client.id": "desk"
    }
    assert open_channel("hdfs://a/jams") == MessageFolder("hdfs://a/jams")


def test_topic_options():
    topic = KafkaTopic("a:9092", "jams", {"kafka.client.id": "desk"})
    common_options = {"kafka.bootstrap.servers": "a:9092", "kafka.client.id": "desk"}
    writer_options = {
        "topic": "jams",
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.linger.ms": "10",
    }
    reader_options = {
        "subscribe": "jams",
        "startingOffsets": "latest",
        "groupIdPrefix": "clearlane",
    }
    assert topic.writer_options() == common_options | writer_options
    assert topic.reader_options() == common_options | reader_options
    rate_limited_options = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "20"}
    assert (
        topic.reader_options("earliest", 20)
        == common_options | reader_options | rate_limited_options
    )
    with pytest.raises(ValueError, match="start"):
        topic.reader_options("newest")


def kafka_messages(spark, records):
    """Build a messages DataFrame from synthetic records in the Kafka connector's schema."""
    schema = "value binary, partition int, offset bigint, timestamp timestamp"
    return from_kafka_records(create_small_df(spark, records, schema))


def test_kafka_records_convert_to_messages_in_arrival_order(spark):
    records = [
        ("é".encode(), 0, 2**63 - 1, at(0)),
        (None, 1, 0, at(0)),
        (b"", 1, 1, at(0)),
        (b"x", 0, 0, at(0.001)),
    ]
    messages = kafka_messages(spark, records[::-1])
    assert messages.dtypes[1:] == create_dataframe(spark, MESSAGES, []).dtypes[1:]
    assert [row[1:] for row in sorted(collect_sorted_rows(messages))] == [
        (partition, offset, timestamp, None, None if value is None else value.decode())
        for value, partition, offset, timestamp in records
    ]


def test_ties_break_by_arrival_order_across_skewed_kafka_partitions(spark):
    arrivals = [
        ("First", 1, 2, 90_000),
        ("Second", 1, 1, 500),
        ("Third", 1, 0, 0),
        ("Jam", 9, 0, 1),
    ]
    records = [
        (payload(*fields).encode(), partition, offset, at(n))
        for n, (*fields, partition, offset) in enumerate(arrivals)
    ]
    decisions_df = score_events(
        select_valid_events(decode(kafka_messages(spark, records))), MODEL
    )
    assert collect_sorted_rows(
        decisions_df.filter("level = 'HIGH'").select("alternative_1", "alternative_2")
    ) == [("First", "Second")]


def test_publish_to_topic_evaluates_messages_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    messages = spark.range(7).select(
        udf(lambda x: udf_calls.add(1) or str(x))("id").alias("payload")
    )
    assert (
        KafkaTopic("nowhere:9092", connector="noop").publish(messages)
        == udf_calls.value
        == 7
    )
