"""Changes of several tables whose source also sends truncates and transaction markers.

A truncate has no key and empties its table. A change names its transaction by ``commit_lsn``, which
also gives the commit order, and its place in it by ``total_order``, from 1. A transaction's end
marker says how many changes it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.documents import evaluate_once
from rowtide.functions.envelopes import parse_payload, row_columns, wire_type
from rowtide.model import (
    DELETE,
    LONG,
    RECORD_ORDER,
    SNAPSHOT,
    TEXT,
    TRUNCATE,
    TableSpec,
    struct_of,
)
from rowtide.operators.decode import filter_table_topics
from rowtide.operators.skew import lookup_join
from rowtide.operators.state import all_not_null, get_latest_rows
from rowtide.scratch import materialize

LOG_POSITION = ("commit_lsn", "total_order")

_END = "END"


class ConsistentState(NamedTuple):
    """Live ``rows`` as of a commit, or of the snapshot if None, and the broken transactions."""

    rows: DataFrame
    as_of_lsn: int | None
    incomplete: DataFrame


def table_changes(records: DataFrame, prefix: str, spec: TableSpec) -> DataFrame:
    """The truncates and usable changes of the topics ``<prefix><table_name>``."""
    keys = spec.type_of(spec.keys)
    values = spec.type_of(spec.values)
    place = struct_of(**dict.fromkeys(LOG_POSITION, LONG))
    layout = struct_of(
        op=TEXT, source=struct_of(lsn=LONG), transaction=place, after=wire_type(values)
    )
    parsed = F.struct(
        parse_payload(F.col("msg_key"), wire_type(keys)).alias("key"),
        parse_payload(F.col("msg_value"), layout).alias("value"),
    )
    is_truncate = F.col("_parsed.value.op") == TRUNCATE
    changes = filter_table_topics(records, prefix).withColumn(
        "_parsed", evaluate_once(parsed)
    )
    changes = changes.select(
        "table_name",
        *RECORD_ORDER,
        "_parsed.value.op",
        "_parsed.value.source.lsn",
        "_parsed.value.transaction.*",
        *row_columns(F.when(~is_truncate, F.col("_parsed.key")), keys),
        *row_columns(F.col("_parsed.value.after"), values),
    )
    return changes.where((F.col("op") == TRUNCATE) | all_not_null(spec.keys))


def transaction_markers(records: DataFrame) -> DataFrame:
    """``commit_lsn`` of each marker, and the ``event_count`` of those that end a transaction."""
    layout = struct_of(status=TEXT, commit_lsn=LONG, event_count=LONG)
    markers = records.select(
        evaluate_once(parse_payload(F.col("msg_value"), layout)).alias("marker")
    )
    count = F.when(F.col("marker.status") == _END, F.col("marker.event_count"))
    markers = markers.select("marker.commit_lsn", count.alias("event_count"))
    return markers.dropna(subset="commit_lsn")


def live_rows(
    changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Per table and key the last change, unless it is a delete or no later than a truncate.

    Changes are in ``order``, and in that of their records where they tie. Truncates have null keys,
    so the one aggregation finds each table's last truncate too.
    """
    ties = [name for name in RECORD_ORDER if name not in order]
    last = materialize(get_latest_rows(changes, ["table_name", *keys], [*order, *ties]))
    place = F.struct(*order)
    truncates = last.where(F.col("op") == TRUNCATE).select(
        "table_name", place.alias("_emptied")
    )
    rows = lookup_join(
        last.where(F.col("op") != DELETE), materialize(truncates), ["table_name"]
    )
    return rows.where(F.isnull("_emptied") | (place > F.col("_emptied"))).drop(
        "_emptied"
    )


def state_after_truncates(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The live rows by ``lsn``, so that neither a late change nor a repeated truncate does harm."""
    return live_rows(changes.dropna(subset="lsn"), keys, ["lsn"])


def transaction_status(changes: DataFrame, markers: DataFrame) -> DataFrame:
    """Per ``commit_lsn``: its ``event_count``, how many have ``arrived``, and ``is_whole``.

    Copies of a change or a marker count once.
    """
    counts = markers.groupBy("commit_lsn").agg(
        F.min("event_count").alias("event_count")
    )
    places = lookup_join(
        changes.select(*LOG_POSITION).dropna().distinct(), counts, ["commit_lsn"]
    )
    is_expected = F.col("total_order").between(
        1, F.coalesce("event_count", "total_order")
    )
    return (
        places.unionByName(counts, allowMissingColumns=True)
        .groupBy("commit_lsn", "event_count")
        .agg(F.count_if(is_expected).alias("arrived"))
        .withColumn(
            "is_whole", (F.col("arrived") >= F.col("event_count")).eqNullSafe(True)
        )
    )


def consistent_state(
    changes: DataFrame, markers: DataFrame, keys: Sequence[str]
) -> ConsistentState:
    """Apply the snapshot and then whole transactions, stopping before the first that is not whole.

    The changes are read several times, so materialize them.
    """
    status = materialize(transaction_status(changes, markers))
    commit = F.col("commit_lsn")
    incomplete = status.where(~F.col("is_whole")).drop("is_whole")
    (first_gap,) = incomplete.agg(F.min(commit)).first()
    before_gap = status if first_gap is None else status.where(commit < first_gap)
    (as_of_lsn,) = before_gap.agg(F.max(commit)).first()

    placed = changes.withColumn(
        "commit_lsn", F.when(all_not_null(LOG_POSITION), commit)
    )
    applied = placed.where(
        (commit <= as_of_lsn) | commit.isNull() & (F.col("op") == SNAPSHOT)
    )
    rows = live_rows(applied, keys, [*LOG_POSITION, *RECORD_ORDER])
    return ConsistentState(rows, as_of_lsn, incomplete)
