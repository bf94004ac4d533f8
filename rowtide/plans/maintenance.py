"""Maintenance jobs for stored change logs and topics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.files import HadoopDirectory
from rowtide.model import DELETE, POSITION_COLUMNS, TableSpec
from rowtide.operators import cleanup
from rowtide.plans.change_log import align_log_partitioning
from rowtide.scratch import materialize
from rowtide.session import using
from rowtide.sources.tables import DELTA_PREFIX, Table, append_missing, open_table
from rowtide.sources.topics import FileTopics, get_small_split_conf

_SORTED_BYTES_PER_TASK = 128 << 20


class Erasure(NamedTuple):
    log: Table
    erased_keys: Table


def _require_empty(rows: DataFrame, location: str) -> None:
    if HadoopDirectory(rows.sparkSession, location.removeprefix(DELTA_PREFIX)).names():
        raise FileExistsError(f"{location} is not empty")


def rewrite_log(log: DataFrame, spec: TableSpec, location: str) -> Table:
    """Write a deduplicated log, partitioned by date and sorted by key within each file.

    Rebalancing writes a small date partition as one file and splits a large one across tasks. The
    log can be rewritten in place if there are no concurrent loads.
    """
    rebalanced_df = cleanup.with_log_date(log.distinct()).hint("rebalance", "log_date")
    sorted_df = rebalanced_df.sortWithinPartitions("log_date", *spec.keys)
    table = open_table(log.sparkSession, location)
    table.overwrite(sorted_df, partition_by="log_date", properties=spec.log_properties)
    return table


def apply_retention(
    log: DataFrame, spec: TableSpec, cutoff: datetime, location: str
) -> Table:
    """Write only the log rows needed to rebuild every state from ``cutoff`` onward.

    The log can be rewritten in place if there are no concurrent loads.
    """
    table = open_table(log.sparkSession, location)
    _store_log(cleanup.retain_since(log, spec.keys, cutoff), spec, table)
    return table


def erase_deleted(
    log: DataFrame, spec: TableSpec, location: str, columns: Sequence[str] | None = None
) -> Erasure:
    """Write a copy of a log with the values of deleted keys erased, plus a table of those keys.

    ``columns`` limits which columns are erased. The location must be empty, because an overwritten
    table's old files could still contain the values. Deleting the original log is up to its owner.
    """
    _require_empty(log, location)
    erasure = Erasure(
        *(
            open_table(log.sparkSession, location + suffix)
            for suffix in ("", "/_erased")
        )
    )
    erasure.erased_keys.overwrite(cleanup.deleted_keys(log, spec.keys))
    redacted_df = cleanup.erase_columns(
        log, erasure.erased_keys.read(), columns or spec.values
    )
    _store_log(redacted_df, spec, erasure.log)
    return erasure


def _store_log(rows: DataFrame, spec: TableSpec, table: Table) -> None:
    partition_column = "log_date" if "log_date" in rows.columns else None
    table.overwrite(rows, partition_by=partition_column, properties=spec.log_properties)


def sweep_missed_deletes(
    log: DataFrame, records: DataFrame, spec: TableSpec, target: Table
) -> DataFrame:
    """Append a delete to ``target`` for each live key in the log missing from a new snapshot.

    ``target`` is usually the log's own table. Writes are idempotent. Returns each deleted key with
    ``last_seen_at`` and ``deleted_at``.
    """
    missed_deletes = materialize(
        cleanup.find_missed_deletes(log, records, spec).drop(*spec.values)
    )
    # A synthetic delete has no source record, so position it to sort after the key's latest row.
    delete_events = missed_deletes.select(
        "kafka_key",
        (F.col("kafka_offset") + 1).alias("kafka_offset"),
        F.lit(DELETE).alias("op"),
        *spec.keys,
        F.greatest("deleted_at", "created_at").alias("created_at"),
    )
    target.create_if_absent(spec.log_schema, spec.log_properties)
    append_missing(
        target,
        align_log_partitioning(delete_events, target),
        ["op", "created_at", *spec.keys],
    )
    return missed_deletes.select(
        *spec.keys, F.col("created_at").alias("last_seen_at"), "deleted_at"
    )


def _bounded_sort_settings(records: DataFrame) -> dict[str, str]:
    """Return Spark settings that size sort tasks by the records' uncompressed bytes.

    Spark sizes and coalesces partitions by compressed size, which is much smaller.
    """
    spark = records.sparkSession
    byte_sizes = records.agg(
        *(F.sum(F.octet_length(name)) for name in ("msg_key", "msg_value"))
    ).first()
    num_tasks = math.ceil(
        sum(size or 0 for size in byte_sizes) / _SORTED_BYTES_PER_TASK
    )
    return get_small_split_conf(spark) | {
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def write_compacted(records: DataFrame, location: str) -> FileTopics:
    """Write compacted topics to an empty location. Retained records keep their bytes and offset."""
    _require_empty(records, location)
    compacted = FileTopics(records.sparkSession, location)
    with using(records.sparkSession, _bounded_sort_settings(records)):
        compacted.store(
            cleanup.compact_topics(records).sortWithinPartitions(*POSITION_COLUMNS)
        )
    return compacted
