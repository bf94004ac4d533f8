"""Materialized views maintained incrementally from a change stream.

Changes are ordered by record timestamp and position rather than arrival, so late records are never
dropped, and results do not depend on arrival order or batch boundaries. Each batch looks up only
its own keys and writes only the rows that it changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.model import DELETE, LONG, RECORD_ORDER, TIMESTAMP, TableSpec, struct_of
from rowtide.operators.decode import parse_valid_changes
from rowtide.operators.skew import lookup_join
from rowtide.operators.state import get_latest_rows
from rowtide.operators.timeline import Timeline, next_non_null
from rowtide.scratch import cached
from rowtide.sources.keyed import DELETED, MERGE_NO, KeyedTable
from rowtide.sources.tables import LoadId
from rowtide.streaming.runner import Feed, StreamingJob, get_checkpoint_location


def _is_delete() -> Column:
    return F.col("op") == DELETE


def maintain_state(
    feed: Feed, topic: str, spec: TableSpec, location: str
) -> StreamingJob:
    """Maintain a table with the latest change for each non-deleted key."""
    checkpoint = get_checkpoint_location(location)
    changes = parse_valid_changes(feed.records(topic, checkpoint), spec)
    state_table = KeyedTable(
        changes.sparkSession, location, changes.schema, spec.keys, RECORD_ORDER
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        state_table.merge(
            get_latest_rows(batch_df, spec.keys, RECORD_ORDER), _is_delete(), load_id
        )

    return StreamingJob(feed.run(changes, checkpoint, process_batch), state_table.read)


def maintain_history(
    feed: Feed, topic: str, spec: TableSpec, location: str
) -> StreamingJob:
    """Maintain an SCD Type 2 table of non-delete changes; ``valid_to`` is the next change's timestamp.

    A batch recomputes only the stored versions that were not closed before its earliest change for
    the same key. A late-arriving change splits the validity interval that contains it.
    """
    checkpoint = get_checkpoint_location(location)
    keys = list(spec.keys)
    changes = parse_valid_changes(feed.records(topic, checkpoint), spec)
    schema = StructType([*changes.schema, *struct_of(valid_to=TIMESTAMP)])
    version_keys = [*keys, *RECORD_ORDER]
    history_table = KeyedTable(
        changes.sparkSession, location, schema, version_keys, found_by=keys
    )
    timestamp = F.col("msg_timestamp")
    valid_to = F.col("valid_to")

    def get_overlapping_versions(batch_df: DataFrame) -> DataFrame:
        start_times = batch_df.groupBy(*keys).agg(F.min(timestamp).alias("_from"))
        # Use the batch's minimum timestamp as a literal so the scan can skip versions closed before it.
        min_timestamp = F.timestamp_micros(
            F.lit(batch_df.agg(F.unix_micros(F.min(timestamp))).first()[0])
        )
        candidates = history_table.versions(start_times).where(
            valid_to.isNull() | (valid_to >= min_timestamp)
        )
        stored_versions = lookup_join(candidates, start_times, keys, "inner")
        # All versions before a key's earliest change form one group, because only the latest matters.
        stored_versions = stored_versions.withColumn(
            "_later", F.when(timestamp >= F.col("_from"), F.struct(*RECORD_ORDER))
        )
        current_versions = get_latest_rows(
            stored_versions, [*keys, "_later"], [*RECORD_ORDER, MERGE_NO]
        )
        return current_versions.select(*schema.names, F.lit(True).alias("_is_stored"))

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if history_table.has(load_id):
            return
        with (
            cached(batch_df),
            cached(
                batch_df.unionByName(
                    get_overlapping_versions(batch_df), allowMissingColumns=True
                )
            ) as versions,
        ):
            intervals = (
                Timeline.of(versions, keys, RECORD_ORDER)
                .scan(_next=next_non_null(timestamp))
                .rows
            )
            is_unchanged = F.col("_is_stored").isNotNull() & valid_to.eqNullSafe(
                F.col("_next")
            )
            updates = intervals.where(~is_unchanged)
            history_table.merge(
                updates.withColumn("valid_to", F.col("_next")), _is_delete(), load_id
            )

    return StreamingJob(
        feed.run(changes, checkpoint, process_batch), history_table.read
    )


def maintain_group_counts(
    feed: Feed, topic: str, spec: TableSpec, group: Column, location: str
) -> StreamingJob:
    """Maintain ``live_rows``, the count of non-deleted keys per non-null value of ``group``.

    Each key's current group is also stored, so that an update or delete can retract the key's
    previous contribution.
    """
    checkpoint = get_checkpoint_location(location)
    keys = list(spec.keys)
    spark = feed.topics.spark
    changes = parse_valid_changes(feed.records(topic, checkpoint), spec)
    changes = changes.select(*keys, *RECORD_ORDER, "op", group.alias("group"))
    membership_table = KeyedTable(
        spark, f"{location}/_members", changes.schema, keys, RECORD_ORDER
    )
    schema = struct_of(group=changes.schema["group"].dataType, live_rows=LONG)
    counts_table = KeyedTable(spark, location, schema, ["group"])

    def sum_by_group(df: DataFrame) -> DataFrame:
        return df.groupBy("group").agg(F.sum("live_rows").alias("live_rows"))

    # Each change decrements the key's old group and increments its new group.
    old_group = F.when(~F.col("_replaced")[DELETED], F.col("_replaced.group"))
    new_group = F.when(~_is_delete(), F.col("group"))
    row_deltas = F.stack(F.lit(2), old_group, F.lit(-1), new_group, F.lit(1)).alias(
        *schema.names
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(get_latest_rows(batch_df, keys, RECORD_ORDER)) as incoming:
            with cached(
                sum_by_group(
                    membership_table.newer(incoming).select(row_deltas).dropna()
                )
            ) as group_deltas:
                previous_counts = counts_table.entries(
                    group_deltas.select("group")
                ).drop(DELETED)
                # Write the counts first: a replay needs the old membership to recompute them.
                counts_table.merge(
                    sum_by_group(group_deltas.union(previous_counts)),
                    F.col("live_rows") == 0,
                    load_id,
                )
            membership_table.merge(incoming, _is_delete(), load_id)

    return StreamingJob(feed.run(changes, checkpoint, process_batch), counts_table.read)


def maintain_joined_view(
    feed: Feed,
    prefix: str,
    child: TableSpec,
    parent: TableSpec,
    foreign_key: Sequence[str],
    location: str,
) -> StreamingJob:
    """Maintain a left join of the current ``child`` rows to their current parent, as ``parent_row``.

    ``parent_row`` is null if the parent is missing or deleted. A batch rewrites the changed children
    and the children of parents whose columns changed; stale records have no effect.
    """
    checkpoint, spark, foreign_key = (
        get_checkpoint_location(location),
        feed.topics.spark,
        list(foreign_key),
    )
    children = parse_valid_changes(feed.records(child.topic(prefix), checkpoint), child)
    parents = parse_valid_changes(
        feed.records(parent.topic(prefix), checkpoint), parent
    )
    parents = parents.select(
        *(
            F.col(key).alias(name)
            for key, name in zip(parent.keys, foreign_key, strict=True)
        ),
        *RECORD_ORDER,
        F.when(~_is_delete(), F.struct(*parent.columns)).alias("parent_row"),
    )
    parent_table = KeyedTable(
        spark, f"{location}/_parents", parents.schema, foreign_key, RECORD_ORDER
    )
    schema = StructType([*children.schema, parents.schema["parent_row"]])
    view = KeyedTable(
        spark, location, schema, child.keys, RECORD_ORDER, found_by=foreign_key
    )
    is_child = F.col("op").isNotNull()

    def refresh_view(
        new_children: DataFrame, parent_updates: DataFrame, load_id: LoadId
    ) -> None:
        changed_parents = parent_updates.where(
            ~F.col("parent_row").eqNullSafe(F.col("_replaced.parent_row"))
        )
        # This may include superseded versions. Rewriting them is redundant, and they stay superseded.
        affected_children = view.versions(changed_parents).select(*children.columns)
        with cached(
            get_latest_rows(
                new_children.union(affected_children), child.keys, RECORD_ORDER
            )
        ) as children_to_join:
            stored_parents = parent_table.entries(
                children_to_join.select(*foreign_key).distinct()
            ).drop(DELETED)
            latest_parents = get_latest_rows(
                stored_parents.unionByName(parent_updates.drop("_replaced")),
                foreign_key,
                RECORD_ORDER,
            )
            lookup_df = latest_parents.select(*foreign_key, "parent_row")
            view.merge(
                lookup_join(children_to_join, lookup_df, foreign_key),
                _is_delete(),
                load_id,
            )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        incoming_parents = get_latest_rows(
            batch_df.where(~is_child).select(*parents.columns),
            foreign_key,
            RECORD_ORDER,
        )
        with (
            cached(batch_df),
            cached(parent_table.newer(incoming_parents)) as parent_updates,
        ):
            # Write the view first: a replay needs the old parent rows to detect what changed.
            refresh_view(
                batch_df.where(is_child).select(*children.columns),
                parent_updates,
                load_id,
            )
            parent_table.merge(parent_updates, load=load_id)

    combined_df = children.unionByName(parents, allowMissingColumns=True)
    return StreamingJob(feed.run(combined_df, checkpoint, process_batch), view.read)
