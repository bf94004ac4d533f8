"""Buffer changes until their source transaction is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from rowtide.model import LONG, TableSpec, struct_of
from rowtide.operators.skew import lookup_join
from rowtide.operators.transactions import (
    LOG_POSITION,
    table_changes,
    transaction_markers,
    transaction_status,
)
from rowtide.scratch import cached, staged
from rowtide.sources.keyed import DELETED, KeyedTable
from rowtide.sources.tables import LoadId, open_table
from rowtide.sources.topics import prefix_subscription
from rowtide.streaming.runner import Feed, StreamingJob, get_checkpoint_location

_COMMIT_KEY = ["commit_lsn"]
_ENDED_TRANSACTIONS_SCHEMA = struct_of(
    commit_lsn=LONG, event_count=LONG, is_whole=BooleanType()
)


def append_complete_transactions(
    feed: Feed, prefix: str, marker_topic: str, spec: TableSpec, location: str
) -> StreamingJob:
    """Append all of a transaction's changes to a table in the batch that completes the transaction.

    Pending changes and ended transactions are stored in separate state tables, and each batch looks
    up only the transactions it references. No transaction, however large, is collected into one task.
    An incomplete transaction never blocks others, and duplicates of written changes are ignored.
    """
    checkpoint = get_checkpoint_location(location)
    spark = feed.topics.spark
    changes = table_changes(
        feed.records(prefix_subscription(prefix), checkpoint), prefix, spec
    )
    changes = changes.select(*LOG_POSITION, "table_name", "op", *spec.columns)
    changes = changes.dropna(subset=LOG_POSITION)
    markers = transaction_markers(feed.records(marker_topic, checkpoint)).dropna()
    target_table = open_table(spark, location)
    target_table.create_if_absent(
        changes.schema, {"description": "changes of whole transactions"}
    )
    pending_table = KeyedTable(
        spark, f"{checkpoint}/waiting", changes.schema, LOG_POSITION, (), _COMMIT_KEY
    )
    ended_table = KeyedTable(
        spark, f"{checkpoint}/ended", _ENDED_TRANSACTIONS_SCHEMA, _COMMIT_KEY
    )

    def get_open_transactions(batch_df: DataFrame) -> DataFrame:
        """Return the batch's transactions that are not yet written, with their expected event counts."""
        batch_txns = batch_df.groupBy(*_COMMIT_KEY).agg(
            F.min("event_count").alias("event_count")
        )
        known_txns = batch_txns.unionByName(
            ended_table.entries(batch_txns), allowMissingColumns=True
        )
        merged_txns = known_txns.groupBy(*_COMMIT_KEY).agg(
            F.min("event_count"), F.max("is_whole")
        )
        return merged_txns.toDF(*_ENDED_TRANSACTIONS_SCHEMA.names).where(
            ~F.col("is_whole").eqNullSafe(True)
        )

    def write_or_buffer_changes(
        batch_df: DataFrame, open_txns: DataFrame, load_id: LoadId
    ) -> None:
        new_changes = batch_df.dropna(subset="total_order").select(*changes.columns)
        new_changes = lookup_join(new_changes, open_txns, _COMMIT_KEY, "left_semi")
        ended_txns = open_txns.dropna(subset="event_count")
        candidates = (
            pending_table.entries(ended_txns)
            .drop(DELETED)
            .unionByName(new_changes)
            .dropDuplicates(LOG_POSITION)
        )
        with staged(candidates) as candidates, staged(
            transaction_status(candidates, ended_txns)
        ) as status:
            complete_txns = status.where("is_whole").select(*_COMMIT_KEY)
            # Write the status last: a replay reproduces it only while the transactions are still open.
            target_table.append(
                lookup_join(candidates, complete_txns, _COMMIT_KEY, "left_semi"),
                load_id,
            )
            pending_table.merge(
                lookup_join(new_changes, complete_txns, _COMMIT_KEY, "left_anti"),
                load=load_id,
            )
            ended_table.merge(status.dropna(subset="event_count"), load=load_id)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df), staged(get_open_transactions(batch_df)) as open_txns:
            write_or_buffer_changes(batch_df, open_txns, load_id)

    combined_df = changes.unionByName(markers, allowMissingColumns=True)
    return StreamingJob(
        feed.run(combined_df, checkpoint, process_batch), target_table.read
    )
