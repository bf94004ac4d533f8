"""Retention, erasure and compaction for change logs and topics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import timestamp_literal, utc_date
from rowtide.model import DELETE, SNAPSHOT, TableSpec
from rowtide.operators.decode import drop_tombstones, parse_records
from rowtide.operators.skew import lookup_join
from rowtide.operators.state import (
    current_state,
    latest_per_key,
    get_latest_rows,
    filter_valid_changes,
)
from rowtide.scratch import materialize


def with_log_date(log: DataFrame) -> DataFrame:
    """Add ``log_date``, the UTC date used to partition a rewritten log."""
    return log.withColumn("log_date", utc_date(F.col("created_at")))


def retain_since(log: DataFrame, keys: Sequence[str], cutoff: datetime) -> DataFrame:
    """Return rows at or after the cutoff, plus earlier rows that are still current at the cutoff.

    This is enough to reconstruct the table's state at any time from the cutoff onward.
    """
    is_before_cutoff = F.col("created_at") < timestamp_literal(cutoff)
    return current_state(log.where(is_before_cutoff), keys).unionByName(
        log.where(~is_before_cutoff)
    )


def deleted_keys(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose latest valid change is a delete."""
    return (
        latest_per_key(filter_valid_changes(log, keys), keys)
        .where(F.col("op") == DELETE)
        .select(*keys)
    )


def erase_columns(
    log: DataFrame, erasure_keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Set ``columns`` to null in all rows matching ``erasure_keys``, which must be unique."""
    flagged = lookup_join(
        log, erasure_keys.withColumn("_erased", F.lit(True)), erasure_keys.columns
    )
    masked_columns = {
        name: F.when(F.col("_erased").isNull(), F.col(name)) for name in columns
    }
    return flagged.withColumns(masked_columns).select(*log.columns)


def find_missed_deletes(
    log: DataFrame, records: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the latest log row for each live key missing from a topic with a fresh snapshot.

    These rows were deleted during a capture gap. ``deleted_at`` is the snapshot's start time.
    Deletes cannot be inferred from a topic without a snapshot, so it produces no rows.
    """
    snapshot_time = F.when(F.col("op") == SNAPSHOT, F.unix_micros("msg_timestamp"))
    parsed = parse_records(records, spec.keeping())
    topic_keys = materialize(
        parsed.groupBy(*spec.keys).agg(F.min(snapshot_time).alias("_began"))
    )
    (snapshot_start,) = topic_keys.agg(F.min("_began")).first()
    return (
        current_state(filter_valid_changes(log, spec.keys), spec.keys)
        .join(topic_keys, list(spec.keys), "left_anti")
        .withColumn(
            "deleted_at", F.timestamp_micros(F.lit(snapshot_start).cast("bigint"))
        )
        .where(F.col("deleted_at").isNotNull())
    )


def compact_topics(records: DataFrame) -> DataFrame:
    """Return each key's latest record by offset, unless it is a tombstone. Null keys are dropped."""
    keyed = records.where(F.col("msg_key").isNotNull())
    return drop_tombstones(
        get_latest_rows(keyed, ["topic", "msg_partition", "msg_key"], ["msg_offset"])
    )
