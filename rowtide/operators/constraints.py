"""Batch validation of primary key, not-null and length constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.model import TableSpec
from rowtide.operators.skew import lookup_join
from rowtide.operators.state import all_not_null

NOT_NULL = "not_null"
TOO_LONG = "too_long"
KEY_EXISTS = "key_exists"
KEY_REPEATED = "key_repeated"


def _row_level_constraints(
    spec: TableSpec, columns: Sequence[str]
) -> list[tuple[str, str, Column]]:
    """Return a (column, violation, failure condition) tuple for each row-level constraint."""
    rules = []
    for name in columns:
        if name in spec.keys or not spec.row[name].nullable:
            rules.append((name, NOT_NULL, F.col(name).isNull()))
        if name in spec.max_lengths:
            rules.append((name, TOO_LONG, F.length(name) > spec.max_lengths[name]))
    return rules


def first_violation(spec: TableSpec, columns: Sequence[str]) -> Column:
    """Return a row's first not-null or length violation in ``columns``, or null if it has none."""
    violations = [
        F.when(condition, violation)
        for _, violation, condition in _row_level_constraints(spec, columns)
    ]
    return F.coalesce(*violations, F.lit(None).cast("string"))


def _explode_violations(rules: Sequence[tuple[str, str, Column]]) -> Column:
    """Generate one row of ``column_name`` and ``violation`` per violated rule."""
    violations = [
        F.when(
            condition,
            F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("violation")),
        )
        for name, rule, condition in [*rules, ("", "", F.lit(False))]
    ]
    return F.inline(F.array_compact(F.array(*violations)))


def row_violations(df: DataFrame, spec: TableSpec, columns: Sequence[str]) -> DataFrame:
    """Return the key, ``column_name`` and ``violation`` for each not-null or length violation."""
    return df.select(
        *spec.keys, _explode_violations(_row_level_constraints(spec, columns))
    )


def mark_existing(df: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add an ``_exists`` flag for keys found in ``target``. Both inputs must have unique keys."""
    existing_keys = target.select(*keys, F.lit(True).alias("_exists"))
    return df.join(existing_keys, list(keys), "left").fillna({"_exists": False})


def constraint_violations(
    target: DataFrame, inserts: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return each pending insert once per violated rule, with ``column_name`` and ``violation``.

    Lengths are measured in code points. All rows that share a key are reported as duplicates.
    """
    keyed = inserts.where(all_not_null(spec.keys))
    key_counts = keyed.groupBy(*spec.keys).agg(F.count("*").alias("_copies"))
    exists = F.col("_exists")
    is_duplicate = F.col("_copies") > 1
    conflicts = mark_existing(key_counts, target, spec.keys).where(
        exists | is_duplicate
    )
    key_name = ",".join(spec.keys)
    rules = _row_level_constraints(spec, spec.columns)
    rules += [(key_name, KEY_EXISTS, exists), (key_name, KEY_REPEATED, is_duplicate)]
    return lookup_join(inserts, conflicts, spec.keys).select(
        *inserts.columns, _explode_violations(rules)
    )
