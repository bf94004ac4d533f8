"""Batch ingestion of a topic into a change log."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.files import HadoopDirectory
from rowtide.model import POSITION_COLUMNS, RECORD_SCHEMA, TableSpec
from rowtide.operators.decode import (
    drop_tombstones,
    flatten_changes,
    log_rows,
    parse_envelopes,
    select_with_positions,
    recover_changes,
    with_table_columns,
)
from rowtide.operators.inference import infer_row_shape, infer_row_shapes
from rowtide.operators.state import filter_valid_changes
from rowtide.plans.change_log import ChangeLog, align_log_partitioning
from rowtide.scratch import materialize, staged
from rowtide.sources.tables import LoadId, Table, append_missing, open_table
from rowtide.sources.topics import Offsets, Topics, next_offsets


def ingest_batch(
    topics: Topics,
    topic: str,
    location: str,
    spec: TableSpec | None = None,
    keys: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
) -> ChangeLog:
    """Load an entire topic into a new log, replacing any existing one.

    Without ``spec``, the key and value schemas are inferred from the topic, and ``keys`` and
    ``columns`` can select which fields to keep. If the load fails, the existing log is unchanged.
    """
    log = ChangeLog(topics.spark, location)
    with staged(parse_envelopes(topics.read(topic), spec)) as envelopes:
        log.create_or_replace(
            spec or infer_row_shape(envelopes, topic).describe(keys, columns), envelopes
        )
    return log


def backfill(
    topics: Topics, topic: str, log: ChangeLog, end: Offsets | None = None
) -> None:
    """Backfill a log from where its last batch load ended. A later stream resumes after this load.

    With ``end``, only the listed partitions are read, each up to its end offset (exclusive).
    """
    if HadoopDirectory(topics.spark, log.stream_folder).exists():
        raise ValueError(
            f"a stream already feeds {log.table.location}; restart it to catch up"
        )
    finish_backfill(topics, topic, log)
    start_offsets = log.handover
    end_offsets = next_offsets(_read_offset_range(topics, topic, start_offsets, end))
    # Record the offset range before writing rows, so crash recovery replays exactly this load.
    log.table.set_properties({"backfill": json.dumps(sorted(end_offsets.items()))})
    finish_backfill(topics, topic, log)


def finish_backfill(topics: Topics, topic: str, log: ChangeLog) -> None:
    """Complete the log's pending backfill, if any, and advance its ``handover`` offsets."""
    if not (
        end_offsets := dict(json.loads(log.table.properties.get("backfill", "[]")))
    ):
        return
    with staged(
        parse_envelopes(
            _read_offset_range(topics, topic, log.handover, end_offsets), log.spec
        )
    ) as envelopes:
        log.load(envelopes, _load_from_content_hash(log.stream_folder, end_offsets))
    handover_json = json.dumps(sorted((log.handover | end_offsets).items()))
    log.table.set_properties({"handover": handover_json, "backfill": "[]"})


def _read_offset_range(
    topics: Topics, topic: str, start: Offsets, end: Offsets | None
) -> DataFrame:
    records = topics.read(topic, start, end)
    return (
        records
        if end is None
        else records.where(F.col("msg_partition").isin(list(end)))
    )


def _load_from_content_hash(*content: object) -> LoadId:
    return LoadId(hashlib.sha256(repr(content).encode()).hexdigest()[:32])


def ingest_evolving(records: DataFrame, spec: TableSpec, location: str) -> Table:
    """Append one topic's valid changes to a table, with schema evolution.

    ``spec`` defines the key and initial columns. Each run adds a column for every new field with a
    non-null value and widens types to avoid data loss. Older rows read as null in newer columns.
    Rerunning on the same records is idempotent.
    """
    table = open_table(records.sparkSession, location)
    if table.exists():
        spec = TableSpec.of_log(table.schema, table.properties)
    with staged(
        parse_envelopes(drop_tombstones(records)).drop("msg_key", "msg_value")
    ) as envelopes:
        for inferred_schema in infer_row_shapes(envelopes).values():
            spec = inferred_schema.extend(spec)
        changes = filter_valid_changes(
            select_with_positions(with_table_columns(envelopes, spec), spec), spec.keys
        )
        checksum_row = envelopes.agg(
            F.sum(F.xxhash64(*POSITION_COLUMNS).cast("decimal(38)"))
        ).first()
        table.append(
            changes,
            _load_from_content_hash(*checksum_row),
            widen=True,
            properties=spec.log_properties,
        )
    return table


def replay_invalid_records(records: DataFrame, log: ChangeLog) -> DataFrame:
    """Recover changes from records that lack the envelope wrapper or a valid key.

    Recovered changes are appended to the log with their original offset and timestamp, replacing
    any rows previously loaded from them without a key or operation. Unrecoverable records stay in
    quarantine. Writes are idempotent. Returns the recovery result for each attempted record.
    """
    spec = log.spec
    is_recovered = F.col("is_recovered")
    results = materialize(recover_changes(records, spec))
    recovered_changes = align_log_partitioning(
        log_rows(results.where(is_recovered), spec), log.table
    )
    append_missing(
        log.table, recovered_changes, ["kafka_offset", "created_at", "op", *spec.keys]
    )
    recovered_records = results.where(is_recovered).select(*RECORD_SCHEMA.names)
    log.table.remove_matching(
        flatten_changes(recovered_records, spec).drop(*spec.values)
    )
    unrecoverable_records = results.where(~is_recovered).select(*RECORD_SCHEMA.names)
    append_missing(log.quarantine, unrecoverable_records, POSITION_COLUMNS)
    return results
