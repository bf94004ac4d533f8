"""A table of per-batch metrics for monitoring a streaming load and tuning its batch size."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from rowtide.model import LONG, TEXT, TIMESTAMP, struct_of
from rowtide.plans.change_log import PartitionLoadStats
from rowtide.scratch import create_local_dataframe
from rowtide.sources.tables import LoadId, open_table
from rowtide.sources.topics import Offsets, Topics

_SCHEMA = struct_of(
    batch_id=LONG,
    topic=TEXT,
    msg_partition=IntegerType(),
    first_offset=LONG,
    last_offset=LONG,
    log_rows=LONG,
    quarantined=LONG,
    tombstones=LONG,
    record_count=LONG,
    backlog_records=LONG,
    started_at=TIMESTAMP,
    duration_ms=LONG,
)


class ProgressReport:
    """Metrics table with one row per batch and partition that has consumed or pending records.

    ``backlog_records`` is the number of pending records. The backlog is counted once, decremented
    by each batch, and recounted only when it reaches zero. ``started_at`` and ``duration_ms``
    apply to the whole batch.
    """

    def __init__(self, topics: Topics, location: str):
        self._topics = topics
        self._table = open_table(topics.spark, location)
        self._reached: dict[str, dict[int, int]] = {}
        self._waiting: dict[str, Counter[int]] = defaultdict(Counter)
        self._table.create_if_absent(
            _SCHEMA, {"description": "progress of a streaming load"}
        )
        last_offsets = (
            self.read()
            .groupBy("topic", "msg_partition")
            .agg(F.max("last_offset").alias("last"))
        )
        for topic, partition, last_offset in last_offsets.dropna().collect():
            self._reached.setdefault(topic, {})[partition] = last_offset + 1

    def read(self) -> DataFrame:
        return self._table.read()

    def record(
        self,
        topic: str,
        starting_offsets: Offsets,
        load_id: LoadId,
        partition_stats: Sequence[PartitionLoadStats],
        started_at: datetime,
        duration_seconds: float,
    ) -> None:
        """Append one batch's metrics for a stream begun at ``starting_offsets``; replays add no rows."""
        next_offsets = self._reached[topic] = {
            **starting_offsets,
            **self._reached.get(topic, {}),
        }
        stats_by_partition = {stats.msg_partition: stats for stats in partition_stats}
        record_counts = Counter(
            {
                partition: stats.records
                for partition, stats in stats_by_partition.items()
            }
        )
        for partition, stats in stats_by_partition.items():
            next_offsets[partition] = max(
                next_offsets.get(partition, 0), stats.last_offset + 1
            )
        if not (backlog_counts := self._waiting[topic] - record_counts):
            backlog_df = (
                self._topics.read(topic, next_offsets).groupBy("msg_partition").count()
            )
            backlog_counts = Counter(dict(backlog_df.collect()))
        self._waiting[topic] = backlog_counts

        rows = []
        for partition in sorted({*stats_by_partition, *backlog_counts}):
            stats = stats_by_partition.get(
                partition, PartitionLoadStats(partition, None, None, 0, 0, 0)
            )
            counts = record_counts[partition], backlog_counts[partition]
            rows.append(
                (
                    load_id.number,
                    topic,
                    *stats,
                    *counts,
                    started_at,
                    int(duration_seconds * 1000),
                )
            )
        self._table.append(
            create_local_dataframe(self._topics.spark, rows, _SCHEMA).coalesce(1),
            load_id,
        )
