"""Source-side jobs that load and modify a table and publish its change events."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timezone
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.envelopes import serialize_key
from rowtide.functions.times import timestamp_literal
from rowtide.model import SNAPSHOT, TableSpec
from rowtide.operators import statements
from rowtide.operators.constraints import first_violation
from rowtide.operators.encode import (
    with_source_metadata,
    message_value,
    route_topics,
    with_tombstones,
)
from rowtide.operators.mutations import (
    assign_serial_keys,
    checked_update,
    snapshot_changes,
)
from rowtide.operators.state import current_state
from rowtide.plans.ingest import ingest_batch
from rowtide.scratch import staged
from rowtide.sources.tables import Table, append_missing, open_table
from rowtide.sources.topics import Messages, Topics


class LoadedTable(NamedTuple):
    table: Table
    rejected: Table


class AppliedScript(NamedTuple):
    table: Table
    changes: Table
    refused: Table

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> AppliedScript:
        return cls(*(open_table(spark, f"{location}/{name}") for name in cls._fields))


def load_with_serial_keys(
    df: DataFrame, spec: TableSpec, order_by: str, location: str
) -> LoadedTable:
    """Bulk-load rows and assign them serial keys, creating the table if it does not exist.

    Rows that violate a constraint go to the rejected table with the reason. Valid rows are numbered
    after the table's maximum key, ordered by the unique column ``order_by``, and appended
    atomically. The table retains that column, so reloading the same rows is idempotent.
    """
    (key,) = spec.keys
    table, rejected_table = (
        open_table(df.sparkSession, location + suffix) for suffix in ("", "/_rejected")
    )
    fields = [spec.row[key], df.schema[order_by], *spec.type_of(spec.values)]
    table.create_if_absent(
        StructType(fields), {"description": f"{spec.schema}.{spec.name}"}
    )
    existing_df = table.read()
    checked_df = df.select(
        order_by, *spec.values, first_violation(spec, spec.values).alias("reason")
    )
    append_missing(
        rejected_table, checked_df.where(F.col("reason").isNotNull()), [order_by]
    )
    valid_df = checked_df.where(F.col("reason").isNull()).drop("reason")
    new_df = valid_df.join(existing_df, order_by, "left_anti")
    (max_key,) = existing_df.agg(F.max(key)).first()
    table.append(assign_serial_keys(new_df, key, [order_by], start=(max_key or 0) + 1))
    return LoadedTable(table, rejected_table)


def apply_script(
    table: DataFrame,
    script: DataFrame,
    spec: TableSpec,
    updated_columns: Sequence[str],
    location: str,
) -> AppliedScript:
    """Run a script and write the resulting table, its change events and the rejected statements."""
    outputs = AppliedScript.at(table.sparkSession, location)
    with staged(
        statements.run_script(table, script, spec, updated_columns)
    ) as outcomes:
        changes = statements.script_changes(outcomes, spec)
        outputs.refused.overwrite(statements.refused_statements(outcomes))
        outputs.changes.overwrite(changes)
        outputs.table.overwrite(
            statements.apply_changes(table, changes, spec, "statement_no")
        )
    return outputs


def apply_updates(
    table: DataFrame,
    spec: TableSpec,
    updates: Sequence[tuple[Column, Mapping[str, Column]]],
    location: str,
) -> AppliedScript:
    """Apply one or more set-based updates, given as (condition, assignments), each atomically.

    Writes the new table, plus the change events and rejections with their 1-based ``statement_no``.
    """
    changes, rejections = [], []
    for statement_no, (condition, assignments) in enumerate(updates, start=1):
        result = checked_update(table, spec, condition, assignments)
        changes.append(result.changes.withColumn("statement_no", F.lit(statement_no)))
        rejections.append(
            result.refused.withColumn("statement_no", F.lit(statement_no))
        )
        table = result.table
    outputs = AppliedScript.at(table.sparkSession, location)
    outputs.refused.overwrite(reduce(DataFrame.union, rejections))
    outputs.changes.overwrite(reduce(DataFrame.union, changes))
    outputs.table.overwrite(table)
    return outputs


def publish_changes(
    changes: DataFrame,
    spec: TableSpec,
    topics: Topics,
    prefix: str,
    schemas: Collection[str],
) -> None:
    """Publish the events of the included schemas, in commit order within each partition."""
    messages = Messages(
        rows=with_tombstones(route_topics(changes, prefix, schemas)),
        key=serialize_key(spec),
        value=message_value(spec, database=prefix),
        timestamp=F.col("commit_ts"),
        order=["change_seq", *spec.keys, "is_tombstone"],
        is_opening=F.col("op").eqNullSafe(SNAPSHOT) & F.col("change_seq").isNull(),
    )
    topics.publish(messages)


def publish_table(
    table: DataFrame,
    spec: TableSpec,
    topics: Topics,
    prefix: str,
    changes: DataFrame | None = None,
) -> None:
    """Publish a snapshot of a source table, followed by ``changes`` in ``change_seq`` order."""
    now = timestamp_literal(datetime.now(timezone.utc))
    events = with_source_metadata(
        snapshot_changes(spec.from_source(table), spec), spec, F.lit(None), now
    )
    if changes is not None:
        events = events.unionByName(
            with_source_metadata(changes, spec, F.col("change_seq"), now)
        )
    publish_changes(events, spec, topics, prefix, [spec.schema])


def replicate(
    table: DataFrame,
    spec: TableSpec,
    topics: Topics,
    prefix: str,
    log_location: str,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Publish a table and its changes, ingest them into a log, and rebuild the table from the log.

    Each row has the ``op`` of its latest event; ``spec.to_source`` restores the source schema.
    """
    publish_table(table, spec, topics, prefix, changes)
    log = ingest_batch(topics, spec.topic(prefix), log_location, spec)
    # A key stays in one partition, so offsets give the exact order of its events.
    events = log.read().select("kafka_offset", "op", *spec.columns)
    return current_state(events, spec.keys, order=["kafka_offset"]).drop("kafka_offset")
