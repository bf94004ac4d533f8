"""Tests for the file topic, Kafka and JDBC connectors."""

import json
import re
from contextlib import nullcontext
from dataclasses import replace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from rowtide.model import RECORD_SCHEMA
from rowtide.sources.relational import range_predicates, read_source_table
from rowtide.sources.topics import FileTopics, KafkaTopics, Messages, open_topics
from tests.builders import at, make_change_record, frame, record
from tests.compare import assert_same_rows, rows_scanned


def make_messages(spark, *rows):
    schema = "topic string, k string, no int, t timestamp"
    df = frame(spark, [(*row, at(0)) for row in rows], schema)
    return Messages(df, F.col("k"), F.col("no").cast("string"), F.col("t"), ["no"])


def test_publish_continues_from_stored_offsets(spark, location):
    topics = FileTopics(spark, location, partitions=1)
    topics.publish(make_messages(spark, ("a", "x", 2), ("a", "y", 1)))
    topics.publish(make_messages(spark, ("a", "x", 3), ("b", "x", 4)))
    assert (
        spark.read.parquet(location).select(*RECORD_SCHEMA.names).schema
        == RECORD_SCHEMA
    )
    stored_df = topics.read().select("topic", "msg_offset", "msg_value")
    assert_same_rows(
        stored_df, [("a", 0, b"1"), ("a", 1, b"2"), ("a", 2, b"3"), ("b", 0, b"4")]
    )


def test_publish_does_not_scan_existing_records(spark, location):
    topics = FileTopics(spark, location, partitions=1)
    small_batch = make_messages(spark, ("a", "x", 1))
    topics.publish(
        replace(
            small_batch,
            rows=small_batch.rows.withColumn(
                "no", F.expr("explode(sequence(1, 5000))")
            ),
        )
    )
    with rows_scanned(spark) as get_scanned_row_count:
        topics.publish(small_batch)
    assert get_scanned_row_count() < 20 and topics.latest_offsets("a") == {0: 5001}


def test_publish_to_plain_file_directory_preserves_existing_records(spark, inbox):
    inbox.deliver(record("k", "v", 4, topic="a"))
    FileTopics(spark, inbox.location, partitions=1).publish(
        make_messages(spark, ("a", "x", 1))
    )
    assert_same_rows(inbox.read().select("msg_offset"), [(4,), (5,)])


def test_read_filters_by_offset_range_and_topic_pattern(inbox):
    inbox.deliver(
        *(
            make_change_record("c", 1, offset, partition=p)
            for offset in (1, 3, 5)
            for p in (0, 1)
        )
    )
    inbox.deliver(record("k", "v", 1, topic="other"))
    filtered_df = inbox.read(re.compile(r"shop\..*"), start={0: 2}, end={0: 5, 1: 2})
    assert_same_rows(
        filtered_df.select("msg_partition", "msg_offset"), [(0, 3), (1, 1)]
    )
    assert inbox.read(re.compile("the")).isEmpty() and inbox.read().count() == 7


def test_kafka_connector_options_and_schemas(spark, monkeypatch):
    """Check only options and schemas, since the Kafka connector is not installed for tests."""
    mock_consumer = MagicMock(**{"partitionsFor.return_value": [0, 1, 2]})
    monkeypatch.setattr(KafkaTopics, "_consumer", lambda _: nullcontext(mock_consumer))
    kafka = open_topics(spark, "kafka://one:9092,two:9092")
    options = kafka.reader_options("t", start={1: 40}, end={0: 7})
    assert (
        options["kafka.bootstrap.servers"] == "one:9092,two:9092"
        and options["subscribe"] == "t"
    )
    assert json.loads(options["startingOffsets"]) == {"t": {"0": -2, "1": 40, "2": -2}}
    assert json.loads(options["endingOffsets"]) == {"t": {"0": 7, "1": -1, "2": -1}}
    assert kafka.reader_options(re.compile("a.*"))["subscribePattern"] == "a.*"
    with pytest.raises(ValueError, match="single topic"):
        kafka.reader_options(None, start={0: 1})

    kafka_columns = "key value topic partition offset timestamp timestampType".split()
    kafka_df = frame(spark, [], RECORD_SCHEMA).toDF(*kafka_columns)
    assert KafkaTopics.as_records(kafka_df).schema == RECORD_SCHEMA
    messages = make_messages(spark, *(("t", "k", seq) for seq in (3, 1, 0, 2)))
    snapshot_df, changes_df = kafka.producer_rows(
        replace(messages, is_opening=F.col("no") == 0)
    )
    assert changes_df.columns == kafka_columns[:4] and [
        row.value for row in changes_df.collect()
    ] == ["1", "2", "3"]
    assert_same_rows(snapshot_df, [("k", "0", "t", changes_df.first().partition)])
    assert "Exchange" not in snapshot_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("cuts", [[], [0], [5, -3, 5, 2**62]])
def test_each_row_matches_exactly_one_range_predicate(spark, cuts):
    ids_df = frame(
        spark, [(n,) for n in (None, -(2**63), -3, 0, 5, 2**63 - 1)], "id bigint"
    )
    match_count = sum(
        F.expr(f"if({predicate}, 1, 0)") for predicate in range_predicates("id", cuts)
    )
    assert ids_df.where(match_count != 1).isEmpty()


def test_jdbc_read_balances_partitions_with_sparse_ids(spark, tmp_path):
    """Use Derby, which ships with Spark and runs embedded and in memory without opening a port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    ids = [-(2**62), *range(400), 2**40, 2**63 - 1]
    rows = [(key, ["", " É\n🌱", None][key % 3], "unwanted") for key in ids]
    jdbc_url = "jdbc:derby:memory:shop;create=true"
    frame(spark, rows, "ID bigint, EMAIL string, NOTE string").write.jdbc(
        jdbc_url, "customers"
    )

    result_df = read_source_table(
        spark, jdbc_url, "customers", ["id", "email"], connections=4
    )
    assert result_df.columns == ["id", "email"]
    assert_same_rows(result_df, [row[:2] for row in rows])
    partition_sizes = [
        size for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 130
    assert (
        read_source_table(spark, jdbc_url, "customers", ["note"], connections=1).count()
        == 403
    )
    with pytest.raises(ValueError, match="integer column"):
        read_source_table(
            spark, jdbc_url, "customers", ["id"], split_by="CAST(id AS DOUBLE)"
        )
