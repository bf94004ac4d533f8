"""Set-based inserts, updates and deletes on a keyed table, and the resulting change events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.model import DELETE, INSERT, SNAPSHOT, UPDATE, TableSpec
from rowtide.operators.constraints import (
    KEY_EXISTS,
    KEY_REPEATED,
    first_violation,
    mark_existing,
    row_violations,
)
from rowtide.operators.skew import lookup_join
from rowtide.operators.timeline import Timeline, rows_before


@dataclass(frozen=True)
class Mutation:
    """The result of applying one operation to a table.

    ``rows`` has one row per existing or new key, with the resulting column values, ``op``
    (null if unaffected) and ``before_row``. Deleted rows have their non-key columns set to null.
    """

    spec: TableSpec
    rows: DataFrame

    @property
    def table(self) -> DataFrame:
        """The table after the operation."""
        return self.rows.where(~F.col("op").eqNullSafe(DELETE)).select(
            *self.spec.columns
        )

    @property
    def changes(self) -> DataFrame:
        """One change event per affected row."""
        after_row = F.when(F.col("op") != DELETE, F.struct(*self.spec.columns)).alias(
            "after_row"
        )
        affected_df = self.rows.where(F.col("op").isNotNull())
        return affected_df.select(*self.spec.keys, "op", "before_row", after_row)


@dataclass(frozen=True)
class CheckedMutation(Mutation):
    """A mutation with constraints enforced. ``refused`` holds the violations and their reasons."""

    refused: DataFrame


def _as_unchanged_rows(df: DataFrame, spec: TableSpec, op: str | None) -> DataFrame:
    null_before_row = F.lit(None).cast(spec.row.toNullable()).alias("before_row")
    return df.select(
        *spec.columns, F.lit(op).cast("string").alias("op"), null_before_row
    )


def snapshot_changes(table: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one snapshot event per row."""
    return Mutation(spec, _as_unchanged_rows(table, spec, SNAPSHOT)).changes


def insert_rows(
    table: DataFrame, batch_df: DataFrame, spec: TableSpec, order_col: str
) -> CheckedMutation:
    """Insert a batch, rejecting rows that violate a constraint. Existing rows are never overwritten.

    Valid rows are deduplicated by key, keeping the first by ``order_col``, which must be unique.
    """
    validated_df = batch_df.withColumn("reason", first_violation(spec, spec.columns))
    first_row = F.min_by(F.struct(order_col, *spec.values), order_col).alias("_first")
    candidates_df = (
        validated_df.where(F.col("reason").isNull()).groupBy(*spec.keys).agg(first_row)
    )
    candidates_df = mark_existing(candidates_df, table, spec.keys)
    accepted_df = candidates_df.where(~F.col("_exists")).select(*spec.keys, "_first.*")

    key_status_df = candidates_df.select(
        *spec.keys, "_exists", F.col("_first")[order_col].alias("_taken")
    )
    key_conflict = F.when(F.col("_exists"), KEY_EXISTS).when(
        F.col(order_col) != F.col("_taken"), KEY_REPEATED
    )
    reason = F.coalesce("reason", key_conflict).alias("reason")
    rejected_df = lookup_join(validated_df, key_status_df, spec.keys).select(
        *batch_df.columns, reason
    )

    result_df = _as_unchanged_rows(table, spec, None).unionByName(
        _as_unchanged_rows(accepted_df, spec, INSERT)
    )
    return CheckedMutation(spec, result_df, rejected_df.dropna(subset="reason"))


def _mutate_matching_rows(
    table: DataFrame,
    spec: TableSpec,
    condition: Column,
    op: str,
    assignments: Mapping[str, Column],
) -> Mutation:
    is_matched = F.col("_matched")
    columns = {name: F.col(name) for name in spec.columns}
    for name, value in assignments.items():
        columns[name] = F.when(
            is_matched, value.cast(spec.row[name].dataType)
        ).otherwise(F.col(name))
    result_df = table.withColumn("_matched", condition).select(
        *(column.alias(name) for name, column in columns.items()),
        F.when(is_matched, op).alias("op"),
        F.when(is_matched, F.struct(*spec.columns)).alias("before_row"),
    )
    return Mutation(spec, result_df)


def update_rows(
    table: DataFrame,
    spec: TableSpec,
    condition: Column,
    assignments: Mapping[str, Column],
) -> Mutation:
    """Apply ``UPDATE ... SET ... WHERE``, evaluating assignments against the original row.

    A null condition does not match. Constraints are not enforced; use ``checked_update`` for that.
    """
    if invalid_cols := [name for name in assignments if name not in spec.values]:
        raise ValueError(
            f"only columns outside the key can be assigned, not {invalid_cols}"
        )
    return _mutate_matching_rows(table, spec, condition, UPDATE, assignments)


def checked_update(
    table: DataFrame,
    spec: TableSpec,
    condition: Column,
    assignments: Mapping[str, Column],
) -> CheckedMutation:
    """Apply an update atomically, rejecting it if any assigned value violates a constraint.

    ``refused`` holds the key and ``column_name`` of each violation.
    """
    update = update_rows(table, spec, condition, assignments)
    violations_df = row_violations(
        update.rows.dropna(subset="op"), spec, list(assignments)
    )
    result_df = (
        update.rows
        if violations_df.isEmpty()
        else _as_unchanged_rows(table, spec, None)
    )
    return CheckedMutation(
        spec, result_df, violations_df.withColumnRenamed("violation", "reason")
    )


def delete_rows(table: DataFrame, spec: TableSpec, condition: Column) -> Mutation:
    """Apply ``DELETE ... WHERE``. Rows where the condition is null are kept."""
    return _mutate_matching_rows(
        table, spec, condition, DELETE, dict.fromkeys(spec.values, F.lit(None))
    )


def assign_serial_keys(
    df: DataFrame, key: str, order: Sequence[str], start: int = 1
) -> DataFrame:
    """Prepend a ``key`` column of consecutive IDs that follow ``order``, computed in parallel."""
    numbered_df = Timeline.of(df, [], order).scan(_earlier=rows_before()).rows
    return numbered_df.select((F.col("_earlier") + start).alias(key), *df.columns)
