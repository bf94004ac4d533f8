"""Streaming metrics on topic traffic. Late-arriving records are never dropped."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from rowtide.functions.times import to_micros, period_index
from rowtide.model import LONG, TEXT, TIMESTAMP, UPDATE, TableSpec, struct_of
from rowtide.operators.decode import parse_valid_changes
from rowtide.operators.monitoring import hourly_counts
from rowtide.scratch import cached
from rowtide.session import using
from rowtide.sources.keyed import DELETED, KeyedTable
from rowtide.sources.tables import LoadId, open_table
from rowtide.sources.topics import Subscription
from rowtide.streaming.runner import Feed, StreamingJob, get_checkpoint_location

_SUMMARY_SCHEMA = struct_of(
    topic=TEXT, msg_key=BinaryType(), weight=LONG, batch_no=LONG
)


def maintain_hourly_counts(
    feed: Feed, topic: Subscription, location: str
) -> StreamingJob:
    """Maintain record counts per topic, hour and kind."""
    checkpoint = get_checkpoint_location(location)
    counts_df = hourly_counts(feed.records(topic, checkpoint))
    table = KeyedTable(
        feed.topics.spark, location, counts_df.schema, ["topic", "hour_start", "kind"]
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        table.merge(batch_df, load=load_id)

    return StreamingJob(
        feed.run(counts_df, checkpoint, process_batch, aggregated=True), table.read
    )


def maintain_edit_sessions(
    feed: Feed, topic: str, spec: TableSpec, gap: timedelta, location: str
) -> StreamingJob:
    """Sessionize updates per key, grouping consecutive updates that are at most ``gap`` apart.

    Updates in the same ``gap``-sized time bucket always share a session, so they are pre-aggregated
    before sorting. This bounds each window partition by the number of buckets, even for hot keys.
    Spark's session windows would need a watermark, which drops late updates.
    """
    checkpoint = get_checkpoint_location(location)
    keys = list(spec.keys)
    changes_df = parse_valid_changes(feed.records(topic, checkpoint), spec.keeping())
    updates_df = changes_df.where(F.col("op") == UPDATE).select(*keys, "msg_timestamp")
    session_fields = struct_of(first_at=TIMESTAMP, last_at=TIMESTAMP, update_count=LONG)
    schema = StructType([*spec.type_of(keys), *session_fields])
    sessions_table = KeyedTable(
        updates_df.sparkSession, location, schema, [*keys, "first_at"], found_by=keys
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        timestamp = F.col("msg_timestamp")
        buckets = batch_df.groupBy(*keys, period_index(timestamp, gap).alias("_period"))
        bucket_stats_df = buckets.agg(
            F.min(timestamp), F.max(timestamp), F.count("*")
        ).drop("_period")
        with cached(bucket_stats_df.toDF(*schema.names)) as partial_sessions_df:
            (cutoff_micros,) = partial_sessions_df.agg(
                F.unix_micros(F.min("first_at")) - to_micros(gap)
            ).first()
            is_merge_candidate = F.col("last_at") >= F.timestamp_micros(
                F.lit(cutoff_micros)
            )
            existing_df = sessions_table.entries(
                partial_sessions_df.select(*keys).distinct(), is_merge_candidate
            )
            existing_df = existing_df.where(~F.col(DELETED))
            merged_df = _merge_sessions(
                partial_sessions_df, existing_df.drop(DELETED), keys, gap
            )
            sessions_table.merge(merged_df, F.col("update_count") == 0, load_id)

    return StreamingJob(
        feed.run(updates_df, checkpoint, process_batch), sessions_table.read
    )


def _merge_sessions(
    partial_sessions_df: DataFrame,
    existing_df: DataFrame,
    keys: list[str],
    gap: timedelta,
) -> DataFrame:
    """Return new and updated sessions, plus superseded ones with ``update_count`` set to 0."""
    first_at = F.col("first_at")
    session_start = F.col("_start")
    is_new = F.col("_is_new")
    key_window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros(first_at) - F.unix_micros(previous_end)
    start_marker = F.when(
        idle_micros.isNull() | (idle_micros > to_micros(gap)), first_at
    )
    return (
        partial_sessions_df.withColumn("_is_new", F.lit(True))
        .union(existing_df.withColumn("_is_new", F.lit(False)))
        .withColumn("_opening", start_marker)
        .withColumn("_start", F.max("_opening").over(key_window))
        .groupBy(*keys, "_start")
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("update_count").alias("update_count"),
            F.max(is_new).alias("_is_new"),
            F.collect_list(
                F.when(~is_new & (first_at != session_start), first_at)
            ).alias("_swallowed"),
        )
        .where(is_new)
        .withColumn("first_at", F.explode(F.array_append("_swallowed", session_start)))
        .withColumn(
            "update_count",
            F.when(first_at == session_start, F.col("update_count")).otherwise(0),
        )
    )


def maintain_heavy_hitters(
    feed: Feed, topic: Subscription, location: str, resolution: int = 1000
) -> StreamingJob:
    """Maintain a Misra-Gries summary of each topic's keys, with fewer than ``resolution`` counters.

    For a topic with n keyed records, let e = n / resolution. Every key with at least 2e records is
    reported, none with fewer than e, and counts are underestimated by at most e. These bounds hold
    as batches are merged (Agarwal et al., "Mergeable Summaries", 2012). Each batch appends a
    summary tagged with its batch number, and the highest-numbered summary is the current one.
    """
    checkpoint = get_checkpoint_location(location)
    key = F.col("msg_key")
    weight = F.col("weight")
    summary_table = open_table(feed.topics.spark, location)
    summary_table.create_if_absent(
        _SUMMARY_SCHEMA, {"description": "summary of frequent keys"}
    )
    topic_window = Window.partitionBy("topic")
    # Each record is also counted under the null key, which holds the topic total and ranks first.
    max_rank = resolution + 1

    def read_latest_summary() -> DataFrame:
        summaries_df = summary_table.read()
        (latest_batch_no,) = summaries_df.agg(F.max("batch_no")).first()
        return summaries_df.where(F.col("batch_no") == latest_batch_no).drop("batch_no")

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        increments_df = batch_df.select(
            "topic", F.explode(F.array(key, F.lit(None))), F.lit(1).cast(LONG)
        )
        rank = F.row_number().over(topic_window.orderBy(weight.desc(), key))
        decrement = F.max(F.when(F.col("rank") == max_rank, weight).otherwise(0)).over(
            topic_window
        )
        counters_df = (
            read_latest_summary()
            .union(increments_df)
            .groupBy("topic", "msg_key")
            .agg(F.sum(weight).alias("weight"))
            .withColumn("rank", rank)
            .where(F.col("rank") <= max_rank)
            .withColumn(
                "weight", F.when(key.isNull(), weight).otherwise(weight - decrement)
            )
            .where(weight > 0)
            .drop("rank")
            .withColumn("batch_no", F.lit(load_id.number))
        )
        # Rank limits up to this threshold are applied within each task before the shuffle.
        group_limit_conf = {
            "spark.sql.optimizer.windowGroupLimitThreshold": str(max_rank)
        }
        with using(batch_df.sparkSession, group_limit_conf):
            summary_table.append(counters_df, load_id)

    def read_heavy_hitters() -> DataFrame:
        return (
            read_latest_summary()
            .withColumn("total", F.max(weight).over(topic_window))
            .where(key.isNotNull() & (weight * resolution >= F.col("total")))
            .select(
                "topic",
                key.cast("string").alias("key_text"),
                weight.alias("estimated_count"),
            )
        )

    keyed_df = (
        feed.records(topic, checkpoint)
        .where(key.isNotNull())
        .select("topic", "msg_key")
    )
    return StreamingJob(
        feed.run(keyed_df, checkpoint, process_batch), read_heavy_hitters
    )
