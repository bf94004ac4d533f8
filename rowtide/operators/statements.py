"""Run an ordered script of single-row DML statements, in parallel across keys.

A script has a unique ``statement_no``, a ``verb`` and the table's columns. ``insert`` adds a
full row, ``update`` sets some columns of an existing row, and ``delete`` removes a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.model import DELETE, INSERT, UPDATE, TableSpec
from rowtide.operators.constraints import KEY_EXISTS, first_violation
from rowtide.operators.state import get_latest_rows
from rowtide.operators.timeline import Timeline, previous_non_null
from rowtide.scratch import materialize

UNKNOWN_VERB = "unknown_verb"
NO_SUCH_ROW = "no_such_row"


def run_script(
    table: DataFrame, script: DataFrame, spec: TableSpec, update_cols: Sequence[str]
) -> DataFrame:
    """Annotate each statement with ``op``, ``before_row`` and ``after_row``, or a reject ``reason``.

    ``update_cols`` lists the columns that updates set. Each statement sees the effect of all earlier
    ones without running sequentially: a key always exists after a valid insert and never after a
    delete, whether or not the statement was applied. An existing row is the last applied insert
    overlaid with the latest values written since. Both are computed by scanning a key's statements.
    """
    if not update_cols or not set(update_cols) <= set(spec.values):
        raise ValueError(
            f"an update must set columns outside the key, not {list(update_cols)}"
        )
    verb = F.col("verb")
    reason = F.col("reason")
    key_exists = F.col("_exists").eqNullSafe(True)
    is_insert = verb == "insert"
    is_update = verb == "update"
    is_delete = verb == "delete"
    validation_error = (
        F.when(is_insert, first_violation(spec, spec.columns))
        .when(is_update, first_violation(spec, [*spec.keys, *update_cols]))
        .when(is_delete, first_violation(spec, spec.keys))
        .otherwise(UNKNOWN_VERB)
    )
    existence_error = F.when(is_insert & key_exists, KEY_EXISTS).when(
        ~is_insert & ~key_exists, NO_SUCH_ROW
    )

    # Treat existing rows as inserts that precede the script: their null statement_no sorts first.
    affected_df = table.join(
        script.select(*spec.keys).distinct(), list(spec.keys), "left_semi"
    )
    seed_df = affected_df.select(*spec.columns, F.lit("insert").alias("verb"))
    statements_df = script.withColumn("reason", validation_error).unionByName(
        seed_df, allowMissingColumns=True
    )

    row = F.struct(*spec.columns)
    is_accepted = reason.isNull()
    replayed_df = (
        Timeline.of(materialize(statements_df), spec.keys, ["statement_no"])
        .scan(_exists=previous_non_null(F.when(is_accepted & ~is_update, is_insert)))
        .derive(reason=F.coalesce(reason, existence_error))
        .scan(
            _inserted=previous_non_null(F.when(is_accepted & is_insert, row)),
            _written=previous_non_null(
                F.when(is_accepted & ~is_delete, F.struct(*update_cols))
            ),
        )
        .rows.where(F.col("statement_no").isNotNull())
    )
    old_row = new_row = F.col("_inserted")
    for name in update_cols:
        old_row = old_row.withField(name, F.col("_written")[name])
        new_row = new_row.withField(name, F.col(name))
    op = F.when(is_insert, INSERT).when(is_update, UPDATE).otherwise(DELETE)
    return replayed_df.select(
        *script.columns,
        F.when(is_accepted, op).alias("op"),
        F.when(is_accepted & ~is_insert, old_row).alias("before_row"),
        F.when(is_accepted & is_insert, row)
        .when(is_accepted & is_update, new_row)
        .alias("after_row"),
        reason,
    )


def script_changes(results: DataFrame, spec: TableSpec) -> DataFrame:
    """Extract the change events from the results of ``run_script``."""
    return results.where(F.col("reason").isNull()).drop("verb", "reason", *spec.values)


def refused_statements(results: DataFrame) -> DataFrame:
    """Return the rejected statements with their ``reason``."""
    return results.where(F.col("reason").isNotNull()).drop(
        "op", "before_row", "after_row"
    )


def apply_changes(
    table: DataFrame, changes: DataFrame, spec: TableSpec, order_col: str
) -> DataFrame:
    """Merge change events into the table, applying each key's latest upsert or delete."""
    latest_df = get_latest_rows(
        changes.select(*spec.keys, order_col, "after_row"), spec.keys, [order_col]
    )
    unchanged_df = table.join(latest_df, list(spec.keys), "left_anti").select(
        *spec.columns
    )
    return unchanged_df.unionByName(
        latest_df.dropna(subset="after_row").select("after_row.*")
    )
