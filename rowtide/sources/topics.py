"""Topics backed by Kafka or by Parquet files. Both return records in ``RECORD_SCHEMA``."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.files import HadoopDirectory, append_parquet
from rowtide.model import RECORD_SCHEMA
from rowtide.operators.skew import lookup_join
from rowtide.operators.timeline import Timeline, rows_before
from rowtide.scratch import create_local_dataframe, staged
from rowtide.session import read_with_settings, using

KAFKA_PREFIX = "kafka://"
EARLIEST = "earliest"
LATEST = "latest"

# A topic name, a pattern that must match the full topic name, or None for all topics.
Subscription = str | re.Pattern | None
# Offsets by partition for a single topic. Unlisted partitions are unbounded.
Offsets = Mapping[int, int]
StartingOffsets = str | Offsets

# The Kafka connector's column names and its sentinel values for unbounded offsets.
_KAFKA_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)
_KAFKA_EARLIEST = -2
_KAFKA_LATEST = -1
_TIMESTAMP_TYPE_CREATE_TIME = 0
_PARTITION_COLUMNS = ["topic", "msg_partition"]
# Spark places partition columns last in the schema.
_STORED_SCHEMA = StructType(
    sorted(RECORD_SCHEMA, key=lambda column: column.name in _PARTITION_COLUMNS)
)
# Default micro-batch size limits.
_BATCH_FILE_BYTES = 2 << 30
_KAFKA_RECORDS_PER_BATCH = 5_000_000
# Records expand to roughly 30x their on-disk size when read.
_TASK_FILE_BYTES = 8 << 20
# Let Spark compute max() per partition directory from Parquet footer statistics.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
# Rows expand roughly 20x when encoded, so even a small shuffle partition justifies its own task.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"
}


@dataclass(frozen=True)
class Messages:
    """Rows to publish, with a ``topic`` column, and the expressions that encode them as records.

    Values are encoded only after sorting by ``order``, so the shuffle moves compact rows rather
    than full envelopes. ``is_opening`` marks initial rows, such as snapshot rows, that precede all
    others. There is at most one initial row per key, so they need no sorting.
    """

    rows: DataFrame
    key: Column
    value: Column
    timestamp: Column
    order: Sequence[str]
    is_opening: Column | None = None

    def in_partitions(self, count: Column | int) -> DataFrame:
        """Return the rows with ``msg_partition`` assigned by hashing the key."""
        return self.rows.withColumn(
            "msg_partition", F.pmod(F.hash(self.key), F.lit(count))
        )


def prefix_subscription(prefix: str) -> Subscription:
    return re.compile(re.escape(prefix) + "(?s:.*)")


def next_offsets(records: DataFrame) -> dict[int, int]:
    """Return the next offset (max + 1) per partition, given records from a single topic."""
    return dict(records.groupBy("msg_partition").agg(F.max("msg_offset") + 1).collect())


def get_small_split_conf(spark: SparkSession) -> dict[str, str]:
    """Return a config that caps the split size so a task's decompressed records fit in memory."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return {
        "spark.sql.files.maxPartitionBytes": str(
            min(max_partition_bytes, _TASK_FILE_BYTES)
        )
    }


class FileTopics:
    """Topics stored in a Parquet file or an append-only directory.

    Published records are partitioned on disk by topic and partition to allow partition pruning.
    """

    def __init__(self, spark: SparkSession, location: str, partitions: int = 3):
        self.spark = spark
        self.location = location.rstrip("/")
        self.partitions = partitions

    @staticmethod
    def _select(
        records: DataFrame, topic: Subscription, start: Offsets, end: Offsets
    ) -> DataFrame:
        partition = F.col("msg_partition")
        offset = F.col("msg_offset")
        if isinstance(topic, re.Pattern):
            records = records.where(F.col("topic").rlike(rf"\A(?:{topic.pattern})\z"))
        elif topic is not None:
            records = records.where(F.col("topic") == topic)
        for partition_id, bound in start.items():
            records = records.where((partition != partition_id) | (offset >= bound))
        for partition_id, bound in end.items():
            records = records.where((partition != partition_id) | (offset < bound))
        return records.select(*RECORD_SCHEMA.names)

    def read(
        self,
        topic: Subscription = None,
        start: Offsets | None = None,
        end: Offsets | None = None,
    ) -> DataFrame:
        """Read records from ``start`` (inclusive) to ``end`` (exclusive), including tombstones."""
        records = self.spark.read.schema(_STORED_SCHEMA).parquet(self.location)
        return self._select(records, topic, start or {}, end or {})

    def stream(
        self,
        topic: Subscription,
        checkpoint: str,
        start: StartingOffsets = EARLIEST,
        batch_limit: int | None = None,
    ) -> DataFrame:
        """Read records as a stream, with at most ``batch_limit`` files per micro-batch.

        ``start`` applies only to the first run; restarts use the offsets saved in the checkpoint.
        Larger batches increase the number of tasks, not their size.
        """
        # Prevent late-arriving files from being skipped as too old.
        options = {"maxFileAge": "36500d"}
        if batch_limit:
            options["maxFilesPerTrigger"] = str(batch_limit)
        else:
            options["maxBytesPerTrigger"] = str(_BATCH_FILE_BYTES)
        path = self.location
        if HadoopDirectory(self.spark, path).is_file():
            # The file stream source accepts a directory or a glob, but not a plain file path.
            path = f"{path[:-1]}[{path[-1]}]"

        def read_stream(spark: SparkSession) -> DataFrame:
            return (
                spark.readStream.schema(_STORED_SCHEMA).options(**options).parquet(path)
            )

        start = pin_starting_offsets(self, topic, checkpoint, start)
        records = read_with_settings(
            self.spark, get_small_split_conf(self.spark), read_stream
        )
        return self._select(records, topic, start, {})

    def _ends(self, topics: Sequence[str]) -> DataFrame:
        """Return the end offset (exclusive) of each topic partition in column ``_next``."""
        with using(self.spark, _AGGREGATE_PUSHDOWN_CONF):
            records = self.read().where(F.col("topic").isin(topics))
            end_offsets_df = records.groupBy(*_PARTITION_COLUMNS).agg(
                (F.max("msg_offset") + 1).alias("_next")
            )
            return create_local_dataframe(
                self.spark, end_offsets_df.collect(), end_offsets_df.schema
            )

    def latest_offsets(self, topic: str) -> Offsets:
        return dict(self._ends([topic]).drop("topic").collect())

    def publish(self, messages: Messages) -> None:
        """Append messages, assigning contiguous offsets from each partition's current end offset."""
        with staged(messages.in_partitions(self.partitions)) as pending_df:
            timeline = Timeline.of(pending_df, _PARTITION_COLUMNS, messages.order)
            rows, offset = timeline.scan(msg_offset=rows_before()).rows, F.col(
                "msg_offset"
            )
            if HadoopDirectory(self.spark, self.location).exists():
                rows = lookup_join(
                    rows, self._ends(_get_topic_names(pending_df)), _PARTITION_COLUMNS
                )
                offset += F.coalesce("_next", F.lit(0))
            key = messages.key.cast("binary")
            value = messages.value.cast("binary")
            timestamp_columns = messages.timestamp, F.lit(_TIMESTAMP_TYPE_CREATE_TIME)
            with using(self.spark, _SMALL_PARTITION_CONF):
                self.store(
                    rows.select(
                        key, value, *_PARTITION_COLUMNS, offset, *timestamp_columns
                    )
                )

    def store(self, records: DataFrame) -> None:
        """Append records with preassigned partitions and offsets, keeping any unpartitioned layout."""
        is_unpartitioned = any(
            name.endswith(".parquet")
            for name in HadoopDirectory(self.spark, self.location).names()
        )
        records = records.toDF(*RECORD_SCHEMA.names)
        partition_by = None if is_unpartitioned else _PARTITION_COLUMNS
        append_parquet(records, self.location, partition_by, compression="zstd")


class KafkaTopics:
    """Topics on Kafka brokers. Requires Spark's Kafka connector, to which ``options`` are passed."""

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": brokers, **(options or {})}

    @contextmanager
    def _consumer(self) -> Iterator:
        """Yield a consumer from the connector's JVM client for querying topic metadata."""
        kafka = self.spark._jvm.org.apache.kafka
        consumer_config = {
            name.removeprefix("kafka."): value
            for name, value in self.options.items()
            if name.startswith("kafka.")
        }
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        consumer = kafka.clients.consumer.KafkaConsumer(
            consumer_config, deserializer, deserializer
        )
        try:
            yield consumer
        finally:
            consumer.close()

    def partition_count(self, topic: str) -> int:
        with self._consumer() as consumer:
            if not (count := len(consumer.partitionsFor(topic))):
                raise ValueError(f"the brokers know no topic {topic}")
            return count

    def latest_offsets(self, topic: str) -> Offsets:
        topic_partition_cls = self.spark._jvm.org.apache.kafka.common.TopicPartition
        partitions = [
            topic_partition_cls(topic, partition_id)
            for partition_id in range(self.partition_count(topic))
        ]
        with self._consumer() as consumer:
            return {
                tp.partition(): end
                for tp, end in consumer.endOffsets(partitions).items()
            }

    def reader_options(
        self,
        topic: Subscription,
        start: StartingOffsets = EARLIEST,
        end: Offsets | None = None,
    ) -> dict[str, str]:
        """Build the connector options for reading an offset range."""
        _validate_starting_offsets(topic, start)

        def serialize_offsets(offsets: Offsets, default_offset: int) -> str:
            defaults = dict.fromkeys(range(self.partition_count(topic)), default_offset)
            return json.dumps({topic: defaults | offsets})

        options = dict(self.options)
        if isinstance(topic, str):
            options["subscribe"] = topic
        else:
            options["subscribePattern"] = ".*" if topic is None else topic.pattern
        is_named_offset = isinstance(start, str)
        options["startingOffsets"] = (
            start if is_named_offset else serialize_offsets(start, _KAFKA_EARLIEST)
        )
        if end:
            options["endingOffsets"] = serialize_offsets(end, _KAFKA_LATEST)
        return options

    @staticmethod
    def as_records(rows: DataFrame) -> DataFrame:
        """Rename the connector's columns to match ``RECORD_SCHEMA``."""
        return rows.select(*_KAFKA_COLUMNS).toDF(*RECORD_SCHEMA.names)

    def read(
        self,
        topic: Subscription = None,
        start: Offsets | None = None,
        end: Offsets | None = None,
    ) -> DataFrame:
        options = self.reader_options(topic, start or EARLIEST, end)
        return self.as_records(self.spark.read.load(format="kafka", **options))

    def stream(
        self,
        topic: Subscription,
        checkpoint: str,
        start: StartingOffsets = EARLIEST,
        batch_limit: int | None = None,
    ) -> DataFrame:
        """Stream up to ``batch_limit`` records per micro-batch. The connector checkpoints ``start``."""
        options = self.reader_options(topic, start or EARLIEST)
        options["maxOffsetsPerTrigger"] = str(batch_limit or _KAFKA_RECORDS_PER_BATCH)
        return self.as_records(self.spark.readStream.load(format="kafka", **options))

    def producer_rows(self, messages: Messages) -> list[DataFrame]:
        """Return the DataFrames for the Kafka sink, which must be written sequentially.

        Initial (``is_opening``) rows are written from all tasks in parallel. The remaining rows need
        a single writer task per topic partition to preserve their order.
        """
        partition_counts = [
            (name, self.partition_count(name))
            for name in _get_topic_names(messages.rows)
        ]
        count = F.create_map(
            *(F.lit(value) for entry in partition_counts for value in entry)
        )[F.col("topic")]
        rows, batches = messages.in_partitions(count.cast("int")), []
        if messages.is_opening is not None:
            rows, batches = rows.where(~messages.is_opening), [
                rows.where(messages.is_opening)
            ]
        batches.append(
            rows.repartition(*_PARTITION_COLUMNS).sortWithinPartitions(
                *_PARTITION_COLUMNS, *messages.order
            )
        )
        key = messages.key.alias("key")
        value = messages.value.alias("value")
        partition = F.col("msg_partition").alias("partition")
        return [batch_df.select(key, value, "topic", partition) for batch_df in batches]

    def publish(self, messages: Messages) -> None:
        """Publish messages. Kafka assigns the offsets and timestamps."""
        for rows in self.producer_rows(messages):
            rows.write.save(format="kafka", **self.options)


Topics = FileTopics | KafkaTopics


def _get_topic_names(rows: DataFrame) -> list[str]:
    return [name for (name,) in rows.select("topic").distinct().collect()]


def _validate_starting_offsets(topic: Subscription, start: StartingOffsets) -> None:
    if isinstance(start, str) and start not in (EARLIEST, LATEST):
        raise ValueError(
            f"a stream starts at {EARLIEST}, {LATEST} or offsets, not at {start!r}"
        )
    if start != EARLIEST and not isinstance(topic, str):
        raise ValueError(
            "only a single topic can start later than at its earliest record"
        )


def fits_one_batch(topics: Topics, batch_limit: int | None) -> bool:
    """Return whether a new stream's backlog is known to fit in one micro-batch (False for Kafka)."""
    if not isinstance(topics, FileTopics):
        return False
    scan = topics.read()._jdf.queryExecution().analyzed().collectLeaves().head()
    file_index = scan.relation().location()
    if batch_limit:
        return len(file_index.inputFiles()) <= batch_limit
    return file_index.sizeInBytes() <= _BATCH_FILE_BYTES


def pin_starting_offsets(
    topics: Topics, topic: Subscription, checkpoint: str, start: StartingOffsets
) -> Offsets:
    """Return the checkpoint's starting offsets, resolving and saving ``start`` on the first run."""
    checkpoint_dir = HadoopDirectory(topics.spark, checkpoint)
    filename = "start.json"
    if not checkpoint_dir.exists(filename):
        _validate_starting_offsets(topic, start)
        if start == LATEST:
            start = topics.latest_offsets(topic)
        checkpoint_dir.write_json(
            filename, [] if start == EARLIEST else list(start.items())
        )
    return dict(checkpoint_dir.read_json(filename))


def open_topics(spark: SparkSession, address: str, partitions: int = 3) -> Topics:
    """Open the topics at ``kafka://host:port[,host:port]`` or at a file system location.

    ``partitions`` applies only when publishing to files. Kafka partition counts come from the brokers.
    """
    if address.startswith(KAFKA_PREFIX):
        return KafkaTopics(spark, address.removeprefix(KAFKA_PREFIX))
    return FileTopics(spark, address, partitions)
