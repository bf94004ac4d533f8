"""Materialized views of a change log: mergeable current state, weekly snapshots and history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.model import DELETE, RECORD_ORDER, TableSpec
from rowtide.operators.history import version_history
from rowtide.operators.state import (
    latest_per_key,
    log_weeks,
    get_latest_rows,
    filter_valid_changes,
    weekly_states,
)
from rowtide.operators.transactions import ConsistentState, consistent_state
from rowtide.scratch import materialize
from rowtide.sources.keyed import DELETED, KeyedTable
from rowtide.sources.tables import Table, open_table


def store_state(log: DataFrame, spec: TableSpec, location: str) -> KeyedTable:
    """Write the latest log row per key to a state table that ``merge_changes`` can update."""
    latest_df = latest_per_key(filter_valid_changes(log, spec.keys), spec.keys).select(
        *spec.columns,
        "op",
        F.col("created_at").alias("msg_timestamp"),
        F.col("kafka_offset").alias("msg_offset"),
        F.lit(None).cast("int").alias("msg_partition"),
        F.lit("kept").alias("merge_action"),
    )
    state = KeyedTable(
        log.sparkSession, location, latest_df.schema, spec.keys, RECORD_ORDER
    )
    state.merge(latest_df, deleted=F.col("op") == DELETE)
    return state


def merge_changes(state: KeyedTable, changes: DataFrame) -> None:
    """Merge a batch of valid changes into a state table as upserts and deletes.

    Only changes newer than the stored row for their key are applied, so the merge is idempotent.
    ``merge_action`` is ``updated`` if the latest change replaced a live row, else ``inserted``.
    """
    newer_changes = state.newer(
        materialize(get_latest_rows(changes, state.keys, RECORD_ORDER))
    )
    merge_action = F.when(~F.col("_replaced")[DELETED], "updated").otherwise("inserted")
    state.merge(
        newer_changes.withColumn("merge_action", merge_action),
        deleted=F.col("op") == DELETE,
    )


def store_weekly_snapshots(
    log: DataFrame, spec: TableSpec, location: str, weeks: Sequence[date] | None = None
) -> Table:
    """Write a snapshot of the table as of the end of each week, one partition per week.

    ``weeks`` defaults to every week in which the log has rows. Other partitions are unchanged.
    """
    weeks = log_weeks(log) if weeks is None else weeks
    table = open_table(log.sparkSession, location)
    table.replace_partitions(weekly_states(log, spec, weeks), "week_start", weeks)
    return table


def store_version_history(log: DataFrame, spec: TableSpec, location: str) -> Table:
    """Write the SCD Type 2 history of a log, overwriting any existing history."""
    table = open_table(log.sparkSession, location)
    table.overwrite(version_history(log, spec))
    return table


def store_consistent_state(
    changes: DataFrame, markers: DataFrame, spec: TableSpec, location: str
) -> ConsistentState:
    """Write each source table to ``state-<name>``, all as of the same commit (``as_of_lsn``).

    Incomplete transactions are written to the ``incomplete`` table.
    """
    spark = changes.sparkSession
    changes = materialize(changes)
    state = consistent_state(changes, materialize(markers), spec.keys)
    properties = {"as_of_lsn": "" if state.as_of_lsn is None else str(state.as_of_lsn)}
    for (name,) in changes.select("table_name").distinct().collect():
        table_df = state.rows.where(F.col("table_name") == name).select(*spec.columns)
        table = open_table(spark, f"{location}/state-{quote(name, safe='')}")
        table.overwrite(table_df, properties=properties)
    open_table(spark, f"{location}/incomplete").overwrite(
        state.incomplete, properties=properties
    )
    return state
