"""Join and reconcile change data with other tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.model import DELETE, TableSpec
from rowtide.operators.state import all_not_null, derive_op
from rowtide.operators.timeline import Timeline, previous_non_null
from rowtide.scratch import materialize


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    on: dict[str, str],
    order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Join each event to the latest version at or before its time, as the struct ``output_col``.

    ``on`` maps event columns to the key columns of ``versions``. ``order`` sorts each key's
    versions; its first column is the timestamp, which must also exist in ``events``. Both sides are
    unioned into one timeline per key, which avoids a many-to-many row explosion on hot keys.
    """
    time_col, *tie_breakers = order

    def prepare_for_union(
        df: DataFrame, keys: Sequence[str], is_event: bool, payload_col: str
    ) -> DataFrame:
        aliased_keys = [
            F.col(key).alias(join_key) for key, join_key in zip(keys, on.values())
        ]
        sort_cols = [time_col] if is_event else order
        row = F.struct(*df.columns).alias(payload_col)
        return df.select(
            *aliased_keys, *sort_cols, F.lit(is_event).alias("_is_event"), row
        )

    join_keys = list(on.values())
    valid_versions = prepare_for_union(
        versions.where(all_not_null([*join_keys, time_col])),
        join_keys,
        False,
        "_version",
    )
    combined_df = valid_versions.unionByName(
        prepare_for_union(events, list(on), True, "_event"), allowMissingColumns=True
    )
    timeline = Timeline.of(
        materialize(combined_df), join_keys, [time_col, "_is_event", *tie_breakers]
    )
    matched_df = timeline.scan(_match=previous_non_null(F.col("_version"))).rows.where(
        "_is_event"
    )
    return matched_df.select("_event.*", F.col("_match").alias(output_col))


def row_status(op: Column) -> Column:
    """Map a key's latest operation to ``live`` or ``deleted``, or to ``unknown`` if it is null."""
    return (
        F.when(op.isNull(), "unknown").when(op == DELETE, "deleted").otherwise("live")
    )


def reconcile(replica: DataFrame, source: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the changes that sync a replica with its source. Both must have one row per key.

    Each change has ``repair_op``, the source values and, for updates, the ``differing`` columns.
    """
    actual, expected = F.col("_have"), F.col("_want")
    row = F.struct(*spec.columns)
    in_both = actual.isNotNull() & expected.isNotNull()
    differing_cols = [
        F.when(in_both & ~actual[name].eqNullSafe(expected[name]), name)
        for name in spec.values
    ]
    return (
        replica.select(*spec.keys, row.alias("_have"))
        .join(source.select(*spec.keys, row.alias("_want")), list(spec.keys), "full")
        .where(~actual.eqNullSafe(expected))
        .select(
            *spec.keys,
            derive_op(actual, expected).alias("repair_op"),
            *(expected[name].alias(name) for name in spec.values),
            F.array_compact(F.array(*differing_cols).cast("array<string>")).alias(
                "differing"
            ),
        )
    )
