"""Streaming ingestion of topics into append-only tables."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.model import RECORD_SCHEMA, TableSpec
from rowtide.operators.decode import (
    apply_table_spec,
    drop_tombstones,
    parse_envelopes,
    parse_records,
    select_with_positions,
    parse_valid_changes,
)
from rowtide.operators.inference import can_infer_spec, infer_row_shape
from rowtide.plans.change_log import ChangeLog, PartitionLoadStats
from rowtide.plans.ingest import finish_backfill
from rowtide.scratch import cached, cached_with_variants
from rowtide.sources.tables import LoadId, open_table
from rowtide.sources.topics import (
    EARLIEST,
    Offsets,
    StartingOffsets,
    fits_one_batch,
    pin_starting_offsets,
)
from rowtide.streaming.progress import ProgressReport
from rowtide.streaming.runner import Feed, StreamingJob, get_checkpoint_location


def ingest_stream(
    feed: Feed,
    topic: str,
    location: str,
    spec: TableSpec | None = None,
    keys: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
    start: StartingOffsets | None = None,
    report: ProgressReport | None = None,
) -> StreamingJob:
    """Stream a topic into its change log.

    If the log does not exist, it is created from ``spec`` or from the schemas inferred from the
    backlog; ``keys`` and ``columns`` select which inferred fields to keep. Inference costs an extra
    pass over the backlog unless it fits in the first batch, so provide a spec for large topics, for
    example from their saved schemas. An existing log keeps its columns; if it does not declare its
    key, ``spec`` or ``keys`` must provide it.

    The first run begins at ``start``, which defaults to where batch loads of this log stopped, or
    else to the earliest offset. Later runs resume from the checkpoint.
    """
    log = ChangeLog(feed.topics.spark, location)
    if log.table.exists():
        log.adopt(spec.keys if spec else keys)
        finish_backfill(feed.topics, topic, log)
    else:
        backlog = parse_envelopes(feed.topics.read(topic))
        if (
            not spec
            and start in (None, EARLIEST)
            and fits_one_batch(feed.topics, feed.batch_limit)
        ):
            # Check first: a stream writes immediately, and failed inference must leave the location untouched.
            if can_infer_spec(backlog, keys):
                return _ingest_with_schema_inference(
                    feed, topic, log, keys, columns, report
                )
        log.create_if_absent(
            spec or infer_row_shape(backlog, topic).describe(keys, columns)
        )

    checkpoint = log.stream_folder
    starting_offsets = pin_starting_offsets(
        feed.topics, topic, checkpoint, log.handover if start is None else start
    )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> list[PartitionLoadStats]:
        with cached(batch_df):
            return log.load(batch_df, load_id)

    envelopes = parse_envelopes(
        feed.records(topic, checkpoint, starting_offsets), log.spec
    )
    return StreamingJob(
        feed.run(
            envelopes,
            checkpoint,
            _with_progress_report(write_batch, report, topic, starting_offsets),
        ),
        log.read,
    )


def _ingest_with_schema_inference(
    feed: Feed,
    topic: str,
    log: ChangeLog,
    keys: Sequence[str] | None,
    columns: Sequence[str] | None,
    report: ProgressReport | None,
) -> StreamingJob:
    """Start a stream whose first batch is the entire backlog, and block until it creates the log.

    A single pass over that batch infers the schema and, if the values are plain, yields the rows too.
    """
    log_id = uuid.uuid4().hex
    log_created = threading.Event()

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> list[PartitionLoadStats]:
        if not log_created.is_set():
            provisional_df = parse_envelopes(batch_df, provisional=True).drop(
                "topic", "lsn"
            )
            with cached_with_variants(provisional_df) as cached_df:
                backlog = cached_df.withColumn("topic", F.lit(topic))
                row_shape = infer_row_shape(backlog, topic)
                log.create_if_absent(row_shape.describe(keys, columns), log_id)
                log_created.set()
                if row_shape.is_plain(log.spec):
                    return log.load(
                        apply_table_spec(backlog, log.spec), load_id, count=bool(report)
                    )
        with cached(parse_envelopes(batch_df, log.spec)) as envelopes:
            return log.load(envelopes, load_id)

    checkpoint = log.stream_folder_for(log_id)
    records = feed.records(topic, checkpoint)
    query = feed.run(
        records, checkpoint, _with_progress_report(write_batch, report, topic, {})
    )
    while query.isActive and not log_created.is_set():
        log_created.wait(timeout=1)
    return StreamingJob(query, log.read)


def _with_progress_report(
    write_batch: Callable[[DataFrame, LoadId], list[PartitionLoadStats]],
    report: ProgressReport | None,
    topic: str,
    starting_offsets: Offsets,
) -> Callable[[DataFrame, LoadId], None]:
    """Wrap ``write_batch`` to record each batch's metrics in ``report``, if one is given."""

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        started_at = datetime.now(timezone.utc)
        timer_start = time.monotonic()
        partition_stats = write_batch(batch_df, load_id)
        if report:
            report.record(
                topic,
                starting_offsets,
                load_id,
                partition_stats,
                started_at,
                time.monotonic() - timer_start,
            )

    return process_batch


def ingest_with_offsets(
    feed: Feed, topic: str, spec: TableSpec, location: str
) -> StreamingJob:
    """Stream a topic with a known spec into a log that keeps each row's partition, offset and ``lsn``.

    The schema is not inferred, and fields missing from ``spec`` are not loaded.
    """
    log = ChangeLog(feed.topics.spark, location)
    checkpoint = get_checkpoint_location(location)
    parsed_df = parse_records(drop_tombstones(feed.records(topic, checkpoint)), spec)
    log.table.create_if_absent(
        select_with_positions(parsed_df, spec).schema, spec.log_properties
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df):
            log.quarantine.append(
                batch_df.where("is_corrupt").select(*RECORD_SCHEMA.names), load_id
            )
            log.table.append(
                select_with_positions(batch_df.where("NOT is_corrupt"), spec), load_id
            )

    return StreamingJob(feed.run(parsed_df, checkpoint, process_batch), log.read)


def append_stream(
    feed: Feed, stream_df: DataFrame, location: str, aggregated: bool = False
) -> StreamingJob:
    """Append a streaming DataFrame to a table, creating the table if it does not exist."""
    table = open_table(stream_df.sparkSession, location)
    table.create_if_absent(stream_df.schema, {})
    return StreamingJob(
        feed.run(
            stream_df, get_checkpoint_location(location), table.append, aggregated
        ),
        table.read,
    )


def deduplicate_stream(
    feed: Feed, topic: str, spec: TableSpec, location: str
) -> StreamingJob:
    """Append each source change to a table exactly once, despite duplicate or late delivery.

    A change is identified by its key, operation and LSN. This uses an aggregation because
    ``dropDuplicates`` would shuffle all duplicates of a change to one task. A change is new if
    every occurrence seen so far arrived in the current batch.
    """
    changes = parse_valid_changes(
        feed.records(topic, get_checkpoint_location(location)), spec
    )
    deduplicated_df = (
        changes.where(F.col("lsn").isNotNull())
        .withColumn("_batch_time", F.current_timestamp())
        .groupBy(*spec.keys, "op", "lsn")
        .agg(
            F.first(F.struct(*spec.values)).alias("_row"),
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        )
        .where("_is_new")
        .select(*spec.keys, "op", "lsn", "_row.*")
    )
    return append_stream(feed, deduplicated_df, location, aggregated=True)
