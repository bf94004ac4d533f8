"""The change log table, its quarantine table, and the shared write path that loads them."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.model import RECORD_SCHEMA, TableSpec
from rowtide.operators.cleanup import with_log_date
from rowtide.operators.decode import log_rows, with_table_columns
from rowtide.sources.tables import DELTA_PREFIX, LoadId, Table, open_table
from rowtide.sources.topics import next_offsets

_QUARANTINE_PROPERTIES = {"description": "records that could not be read"}


class PartitionLoadStats(NamedTuple):
    """The offset range and record counts that one load read from a topic partition."""

    msg_partition: int
    first_offset: int | None
    last_offset: int | None
    log_rows: int
    quarantined: int
    tombstones: int

    @property
    def records(self) -> int:
        return self.log_rows + self.quarantined + self.tombstones


def align_log_partitioning(df: DataFrame, table: Table) -> DataFrame:
    """Add ``log_date`` to new log rows if the log has been rewritten with date partitions."""
    return with_log_date(df) if "log_date" in table.schema.names else df


def _new_properties(spec: TableSpec, log_id: str | None = None) -> dict[str, str]:
    return spec.log_properties | {"log_id": log_id or uuid.uuid4().hex}


def _is_valid() -> Column:
    return ~F.col("is_corrupt") & ~F.col("is_tombstone")


def _valid_log_rows(envelopes: DataFrame, spec: TableSpec) -> DataFrame:
    return log_rows(with_table_columns(envelopes.where(_is_valid()), spec), spec)


def _corrupt_records(envelopes: DataFrame) -> DataFrame:
    return envelopes.where("is_corrupt").select(*RECORD_SCHEMA.names)


def _collect_partition_stats(envelopes: DataFrame) -> list[PartitionLoadStats]:
    offset_range = F.min("msg_offset"), F.max("msg_offset")
    counts = map(F.count_if, (_is_valid(), "is_corrupt", "is_tombstone"))
    stats_df = envelopes.groupBy("msg_partition").agg(*offset_range, *counts)
    return sorted(PartitionLoadStats(*row) for row in stats_df.collect())


class ChangeLog:
    """The append-only log of one topic. Records with a corrupt value go to ``quarantine``."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = open_table(spark, location)
        self.quarantine = open_table(spark, f"{self.table.location}/_quarantine")

    def create_if_absent(self, spec: TableSpec, log_id: str | None = None) -> None:
        """Create an empty log for a table if none exists."""
        self.table.create_if_absent(spec.log_schema, _new_properties(spec, log_id))
        self.quarantine.create_if_absent(RECORD_SCHEMA, _QUARANTINE_PROPERTIES)

    def create_or_replace(
        self, spec: TableSpec, envelopes: DataFrame | None = None
    ) -> None:
        """Create a new log, empty or from parsed envelopes, with no streaming checkpoint.

        Any existing log remains in place until the new rows are fully written.
        """
        properties = _new_properties(spec)
        valid_df = None
        corrupt_df = None
        if envelopes is not None:
            properties["handover"] = json.dumps(sorted(next_offsets(envelopes).items()))
            valid_df = _valid_log_rows(envelopes, spec)
            corrupt_df = _corrupt_records(envelopes)
        self.table.create_or_replace(spec.log_schema, properties, valid_df)
        self.quarantine.create_or_replace(
            RECORD_SCHEMA, _QUARANTINE_PROPERTIES, corrupt_df
        )

    def adopt(self, keys: Sequence[str] | None) -> None:
        """Set the ``keys`` table property if missing, as when another tool wrote the table."""
        if "keys" not in (properties := self.table.properties):
            spec = TableSpec.of_log(self.table.schema, properties, keys)
            self.table.set_properties({"keys": " ".join(spec.keys)})
        self.quarantine.create_if_absent(RECORD_SCHEMA, _QUARANTINE_PROPERTIES)

    def read(self) -> DataFrame:
        return self.table.read()

    @property
    def spec(self) -> TableSpec:
        return TableSpec.of_log(self.table.schema, self.table.properties)

    @property
    def stream_folder(self) -> str:
        """The streaming checkpoint directory for this log. A replaced log gets a new one."""
        return self.stream_folder_for(self.table.properties.get("log_id", "first"))

    def stream_folder_for(self, log_id: str) -> str:
        """Return the ``stream_folder`` for ``log_id``, whether or not that log exists yet."""
        return f"{self.table.location.removeprefix(DELTA_PREFIX)}/_streams/{log_id}"

    @property
    def handover(self) -> dict[int, int]:
        """The first offset in each partition that batch loads have not yet ingested."""
        return dict(json.loads(self.table.properties.get("handover", "[]")))

    def load(
        self, envelopes: DataFrame, load_id: LoadId, count: bool = True
    ) -> list[PartitionLoadStats]:
        """Append parsed envelopes to the log or the quarantine table, skipping tombstones.

        The input is read three times, so cache or stage it. Loads are idempotent per ``load_id``.
        With ``count=False`` it is read twice: no stats are collected, and an append may be empty.
        """
        partition_stats = _collect_partition_stats(envelopes) if count else []
        if not count or any(stats.quarantined for stats in partition_stats):
            self.quarantine.append(_corrupt_records(envelopes), load_id)
        if not count or partition_stats:
            self.table.append(
                align_log_partitioning(
                    _valid_log_rows(envelopes, self.spec), self.table
                ),
                load_id,
            )
        return partition_stats
