"""Reconstruct the state of a source table from its change log.

Each key's versions are ordered by ``created_at``, then ``kafka_offset``, then the remaining
columns, so results do not depend on the log's physical layout or on duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.schemas import is_orderable
from rowtide.functions.times import timestamp_literal, utc_week_start
from rowtide.model import DELETE, INSERT, RECORD_ORDER, UPDATE, TableSpec
from rowtide.operators.timeline import Timeline, rows_after

_LOG_ORDER_COLUMNS = ("created_at", "kafka_offset")


def log_order(log: DataFrame, keys: Sequence[str] = ()) -> list[str]:
    """Return the columns that sort a key's log rows from oldest to newest."""
    excluded_cols = {*_LOG_ORDER_COLUMNS, *keys}
    tie_breakers = [
        f.name
        for f in log.schema
        if f.name not in excluded_cols and is_orderable(f.dataType)
    ]
    return [*_LOG_ORDER_COLUMNS, *tie_breakers]


def all_not_null(columns: Sequence[str]) -> Column:
    """Build a filter requiring all columns to be non-null, in a form that allows pushdown."""
    condition = F.lit(True)
    for name in columns:
        condition &= F.col(name).isNotNull()
    return condition


def filter_valid_changes(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key columns and operation are all non-null."""
    return log.where(all_not_null([*keys, "op"]))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's latest row by ``order`` (nulls sort first), plus per-key ``aggregates``.

    Partial aggregation leaves one row per key in each task before the shuffle, which avoids skew.
    """
    if not keys:
        raise ValueError("rows can only be told apart by a key")
    value_cols = [name for name in df.columns if name not in {*keys, *order}]
    sort_key = F.struct(*order)
    latest_row = (
        F.max_by(F.struct(*order, *value_cols), sort_key)
        if value_cols
        else F.max(sort_key)
    )
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    latest_df = df.groupBy(*keys).agg(latest_row.alias("_newest"), *agg_exprs)
    columns = (name if name in keys else f"_newest.{name}" for name in df.columns)
    return latest_df.select(*columns, *aggregates)


def latest_per_key(
    log: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest log row for each key, including deletes."""
    return get_latest_rows(log, keys, order or log_order(log, keys))


def exclude_deletes(log: DataFrame) -> DataFrame:
    """Drop deletes and rows with a null operation."""
    return log.where(F.col("op") != DELETE)


def current_state(
    log: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
) -> DataFrame:
    """Return live rows. Deletes are dropped after deduplication so old versions cannot reappear."""
    return exclude_deletes(latest_per_key(log, keys, order))


def current_state_with_counts(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return live rows with ``log_rows``, the number of log rows for each key."""
    return exclude_deletes(
        get_latest_rows(log, keys, log_order(log, keys), log_rows=F.count("*"))
    )


def state_as_of(log: DataFrame, keys: Sequence[str], as_of: datetime) -> DataFrame:
    """Return the rows that were live at ``as_of``, including changes made at exactly that time."""
    history_df = log.where(
        all_not_null(keys) & (F.col("created_at") <= timestamp_literal(as_of))
    )
    return current_state(history_df, keys)


def state_in_source_order(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return live rows from a topic's valid changes, applied in source database (``lsn``) order.

    ``time_order_differs`` flags keys whose latest record by timestamp has a different ``lsn``.
    """
    latest_by_lsn = F.max_by(
        F.struct("lsn", "op", *spec.values), F.struct("lsn", *RECORD_ORDER)
    )
    latest_record_lsn = F.max_by("lsn", F.struct(*RECORD_ORDER))
    latest_df = changes.groupBy(*spec.keys).agg(
        latest_by_lsn.alias("_last"),
        (~latest_by_lsn["lsn"].eqNullSafe(latest_record_lsn)).alias(
            "time_order_differs"
        ),
    )
    return exclude_deletes(
        latest_df.select(*spec.keys, "_last.*", "time_order_differs")
    )


def rank_versions(
    log: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
) -> DataFrame:
    """Add ``version_rank``: 1 for each key's latest row, 2 for the one before it, and so on."""
    timeline = Timeline.of(log, keys, order or log_order(log, keys))
    ranked_df = timeline.scan(version_rank=rows_after()).rows
    return ranked_df.withColumn("version_rank", F.col("version_rank") + 1)


def net_changes(
    log: DataFrame, spec: TableSpec, since: datetime, until: datetime
) -> DataFrame:
    """Return the net change per key between the table states at ``since`` and ``until``.

    Values are returned as ``old_<column>`` and ``new_<column>``. Keys with no net change are omitted.
    """
    version = F.struct(*log_order(log, spec.keys))

    def get_values_at(as_of: datetime) -> Column:
        latest = F.max(F.when(F.col("created_at") <= timestamp_literal(as_of), version))
        return F.when(
            latest["op"] != DELETE, F.struct(*(latest[c].alias(c) for c in spec.values))
        )

    old, new = F.col("_old"), F.col("_new")
    return (
        filter_valid_changes(log, spec.keys)
        .where(
            F.col("created_at")
            <= F.greatest(timestamp_literal(since), timestamp_literal(until))
        )
        .groupBy(*spec.keys)
        .agg(get_values_at(since).alias("_old"), get_values_at(until).alias("_new"))
        .where(~old.eqNullSafe(new))
        .select(
            *spec.keys,
            derive_op(old, new).alias("op"),
            *(old[name].alias(f"old_{name}") for name in spec.values),
            *(new[name].alias(f"new_{name}") for name in spec.values),
        )
    )


def derive_op(old: Column, new: Column) -> Column:
    """Derive the operation from before and after images, where null means the row does not exist."""
    return F.when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)


def log_weeks(log: DataFrame) -> list[date]:
    """Return the Monday of each week that has log rows. Only one row per week is collected."""
    weeks_df = log.select(utc_week_start(F.col("created_at"))).distinct().dropna()
    return sorted(week_start for (week_start,) in weeks_df.collect())


def weekly_states(log: DataFrame, spec: TableSpec, weeks: Sequence[date]) -> DataFrame:
    """Return an end-of-week snapshot for each given week, identified by ``week_start`` (Monday).

    The log is scanned once and reduced to one row per key and week, which bounds each key's window
    by the number of weeks. Each row is then forward-filled until the key's next change.
    """
    if invalid_weeks := [week for week in weeks if week.weekday()]:
        raise ValueError(f"weeks start on a Monday, unlike {invalid_weeks}")
    order = log_order(log, spec.keys)
    week = F.col("_week")
    log_with_week = log.where(all_not_null(spec.keys)).withColumn(
        "_week", utc_week_start(F.col("created_at"))
    )
    requested_weeks = F.lit(sorted(set(weeks))).cast("array<date>")
    weekly_df = get_latest_rows(
        log_with_week.where(week <= F.array_max(requested_weeks)),
        [*spec.keys, "_week"],
        order,
    )
    next_change_week = F.lead(week).over(Window.partitionBy(*spec.keys).orderBy(week))
    intervals_df = exclude_deletes(
        weekly_df.withColumn("_replaced_in", next_change_week)
    )
    covered_weeks = F.filter(
        requested_weeks,
        lambda start: (start >= week)
        & F.coalesce(start < F.col("_replaced_in"), F.lit(True)),
    )
    return intervals_df.select(
        F.explode(covered_weeks).alias("week_start"), *spec.columns
    )
