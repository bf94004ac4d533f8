"""Run streaming queries that write each micro-batch to tables exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.files import HadoopDirectory
from rowtide.scratch import cached
from rowtide.session import unset, using
from rowtide.sources.tables import DELTA_PREFIX, LoadId
from rowtide.sources.topics import EARLIEST, StartingOffsets, Subscription, Topics

# There is no watermark, so streaming state never expires and must be kept off the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A stateful query disables AQE in its own session, which would make the rebalance hint a no-op.
_AQE_CONF = {"spark.sql.adaptive.enabled": "true"}


@dataclass(frozen=True)
class Feed:
    """The source topics, trigger interval and batch size of a stream.

    Without an ``interval``, such as ``"10 seconds"``, the stream processes available data and stops.
    A backlog is processed in batches of a few gigabytes, so that a crash loses little progress.
    ``batch_limit`` overrides the batch size, in records for Kafka and in files otherwise.
    """

    topics: Topics
    interval: str | None = None
    batch_limit: int | None = None

    def records(
        self, topic: Subscription, checkpoint: str, start: StartingOffsets = EARLIEST
    ) -> DataFrame:
        return self.topics.stream(topic, checkpoint, start, self.batch_limit)

    def run(
        self,
        stream_df: DataFrame,
        checkpoint: str,
        process_batch: Callable[[DataFrame, LoadId], None],
        aggregated: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its load ID.

        A batch replayed after a crash has the same load ID, so tables skip the duplicate write.
        The batches of an ``aggregated`` stream contain only the updated groups.
        """
        spark = stream_df.sparkSession
        writer_id = _get_writer_id(stream_df, checkpoint)

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not aggregated:
                process_batch(batch_df, LoadId(writer_id, batch_id))
                return
            # Spark commits aggregation state only if the batch is fully evaluated, exactly once.
            with using(batch_df.sparkSession, _AQE_CONF), cached(batch_df):
                if batch_df.count():
                    # Rebalance so that a small batch does not write one file per state partition.
                    process_batch(
                        batch_df.hint("rebalance"), LoadId(writer_id, batch_id)
                    )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        stream_writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger)
        output_mode = "update" if aggregated else "append"
        with using(spark, unset(spark, _ROCKSDB_STATE_STORE_CONF)):
            return stream_writer.start(
                outputMode=output_mode, checkpointLocation=checkpoint
            )


@dataclass(frozen=True)
class StreamingJob:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output."""
        self.query.awaitTermination()
        return self.read()


def get_checkpoint_location(location: str) -> str:
    """Return the checkpoint directory of the job that writes to ``location``."""
    return f"{location.removeprefix(DELTA_PREFIX).rstrip('/')}/_checkpoint"


def _get_writer_id(stream_df: DataFrame, checkpoint: str) -> str:
    """Get or create a writer ID that, like batch IDs, is scoped to the checkpoint's lifetime."""
    checkpoint_dir = HadoopDirectory(stream_df.sparkSession, checkpoint)
    filename = "writer.json"
    if not checkpoint_dir.exists(filename):
        checkpoint_dir.write_json(filename, uuid.uuid4().hex)
    return checkpoint_dir.read_json(filename)
