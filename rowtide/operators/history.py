"""Row history derived from consecutive change log rows.

Log rows without a key or an operation are ignored, and duplicate rows are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import utc_date
from rowtide.model import DELETE, INSERT, SNAPSHOT, UPDATE, TableSpec
from rowtide.operators.state import log_order, filter_valid_changes
from rowtide.operators.timeline import (
    Timeline,
    next_non_null,
    previous_non_null,
    sum_before,
)

_COUNTED_OPS = {
    "snapshots": SNAPSHOT,
    "inserts": INSERT,
    "updates": UPDATE,
    "deletes": DELETE,
}


def _with_previous_row(log: DataFrame, keys: Sequence[str]) -> Timeline:
    """Deduplicate the log and add the previous row for the same key as ``_before``.

    Duplicates are adjacent once sorted, so dropping them here avoids the shuffle of a ``distinct``.
    """
    order_columns = log_order(log, keys)
    row = F.struct(*order_columns)
    timeline = Timeline.of(filter_valid_changes(log, keys), keys, order_columns).scan(
        _before=previous_non_null(row)
    )
    return timeline.where(~row.eqNullSafe(F.col("_before")))


def version_history(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Build an SCD Type 2 history: one row per version of a key, valid until the next change.

    No-op changes do not create a version, and a delete leaves a gap between validity intervals.
    """
    is_live = F.col("op") != DELETE
    state = F.struct(is_live.alias("_is_live"), *spec.values)
    return (
        Timeline.of(
            filter_valid_changes(log, spec.keys), spec.keys, log_order(log, spec.keys)
        )
        .scan(_before=previous_non_null(state))
        .where(~state.eqNullSafe(F.col("_before")))
        .scan(
            _earlier=sum_before(is_live.cast("int")),
            _until=next_non_null(F.col("created_at")),
        )
        .rows.where(is_live)
        .select(
            *spec.keys,
            (F.col("_earlier") + 1).alias("version_no"),
            *spec.values,
            F.col("created_at").alias("valid_from"),
            F.col("_until").alias("valid_to"),
            F.col("_until").isNull().alias("is_current"),
        )
    )


def column_change_audit(log: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per column changed by an update, with its old and new values as strings."""
    previous_row = F.col("_before")
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            previous_row[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
            previous_row[name].eqNullSafe(F.col(name)).alias("is_same"),
        )
        for name in spec.values
    ]
    return (
        _with_previous_row(log, spec.keys)
        .rows.where((F.col("op") == UPDATE) & (previous_row["op"] != DELETE))
        .select(
            *spec.keys, "created_at", "kafka_offset", F.inline(F.array(*comparisons))
        )
        .where(~F.col("is_same"))
        .drop("is_same")
    )


def lifecycle_violations(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find invalid transitions between operations, which indicate lost or duplicated events."""
    op, previous_op = F.col("op"), F.col("_before.op")
    row_exists = F.coalesce(previous_op != DELETE, F.lit(False))
    violation = (
        F.when((op == INSERT) & row_exists, "insert_over_row")
        .when((op == UPDATE) & ~row_exists, "update_without_row")
        .when((op == DELETE) & ~row_exists, "delete_without_row")
    )
    violation_columns = [previous_op.alias("previous_op"), violation.alias("violation")]
    changes = _with_previous_row(log, keys).rows
    return changes.select(
        *keys, "created_at", "kafka_offset", *violation_columns
    ).dropna(subset="violation")


def daily_change_summary(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count changes by operation, changed keys and end-of-day live keys for each UTC day.

    Window functions run after aggregation, when each key has at most one row per calendar day.
    """
    op = F.col("op")
    daily_key_stats = (
        filter_valid_changes(log, keys)
        .distinct()
        .groupBy(*keys, utc_date(F.col("created_at")).alias("change_date"))
        .agg(
            *(
                F.count_if(op == code).alias(name)
                for name, code in _COUNTED_OPS.items()
            ),
            (F.max(F.struct(*log_order(log, keys)))["op"] != DELETE)
            .cast("int")
            .alias("_live"),
        )
    )
    was_live = F.lag("_live", 1, 0).over(
        Window.partitionBy(*keys).orderBy("change_date")
    )
    return (
        daily_key_stats.withColumn("_growth", F.col("_live") - was_live)
        .groupBy("change_date")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNTED_OPS),
            F.count("*").alias("changed_ids"),
            F.sum("_growth").alias("_growth"),
        )
        .withColumn("live_ids", F.sum("_growth").over(Window.orderBy("change_date")))
        .drop("_growth")
    )
