"""Serialize change events as Kafka messages.

Events in this module also carry ``source_schema`` and ``source_table``, plus their position in the
source's commit order: ``change_seq``, ``tx_id`` and ``commit_ts``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.envelopes import serialize_key, serialize_value
from rowtide.model import DELETE, TableSpec


def with_source_metadata(
    changes: DataFrame, spec: TableSpec, position: Column, commit_ts: Column
) -> DataFrame:
    """Add source metadata to a table's events. Events at the same position share a transaction."""
    return changes.select(
        position.cast("bigint").alias("change_seq"),
        position.cast("bigint").alias("tx_id"),
        commit_ts.alias("commit_ts"),
        F.lit(spec.schema).alias("source_schema"),
        F.lit(spec.name).alias("source_table"),
        "op",
        *spec.keys,
        "before_row",
        "after_row",
    )


def route_topics(
    changes: DataFrame, prefix: str, schemas: Collection[str]
) -> DataFrame:
    """Keep events from the given schemas and set ``topic`` to ``<prefix>.<schema>.<table>``."""
    topic = F.concat_ws(".", F.lit(prefix), "source_schema", "source_table")
    return changes.where(F.col("source_schema").isin(*schemas)).withColumn(
        "topic", topic
    )


def with_tombstones(changes: DataFrame) -> DataFrame:
    """Duplicate each delete with ``is_tombstone`` set, so that log compaction can remove the key."""
    tombstone_flags = F.when(F.col("op") == DELETE, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return changes.withColumn("is_tombstone", F.explode(tombstone_flags))


def message_value(spec: TableSpec, database: str | None = None) -> Column:
    """Return the JSON message value for a row from ``with_tombstones``, or null for a tombstone."""
    return F.when(~F.col("is_tombstone"), serialize_value(spec, database))


def encode_envelopes(
    changes: DataFrame, spec: TableSpec, database: str | None = None
) -> DataFrame:
    """Add ``key_json`` and ``value_json`` to each event, and emit a tombstone for each delete."""
    json_columns = {
        "key_json": serialize_key(spec),
        "value_json": message_value(spec, database),
    }
    return with_tombstones(changes).withColumns(json_columns)
