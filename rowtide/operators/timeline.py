"""Ordered per-key window scans that stay parallel under data skew.

A window partitioned by key sends all rows of a hot key to one task. A ``Timeline`` splits those
rows into contiguous slices at sampled range boundaries and evaluates the window per slice. Values
needed from other slices, such as the last preceding row, are aggregated into one row per slice and
broadcast. The result is exact, and only hot-key rows are rescanned for these aggregates. Without
hot keys, the query plan is that of an ordinary window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.operators.skew import (
    SAMPLES_PER_SLICE,
    find_hot_keys,
    min_slice_rows,
    slice_budget,
)
from rowtide.scratch import materialize

_SLICE = "_slice"
_TIE = "_tie"
_NODE_BITS = 6


@dataclass(frozen=True)
class WindowScan:
    """A window computation over the rows preceding or following each row.

    ``across`` evaluates it for a named column over a window, sorted in reverse if ``descending``.
    ``summarize`` aggregates that column to one value per slice, given each row's sort key.
    ``combine`` merges the result within a slice with the result from the other slices.
    """

    value: Column
    across: Callable[[str, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    descending: bool = False

    def over(
        self, name: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        direction = F.desc if self.descending else F.asc
        return self.across(
            name, Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_non_null(value: Column) -> WindowScan:
    """Build a scan for the last non-null value before each row."""
    return WindowScan(
        value,
        lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda column, sort_key: F.max_by(column, F.when(column.isNotNull(), sort_key)),
        F.coalesce,
    )


def next_non_null(value: Column) -> WindowScan:
    """Build a scan for the first non-null value after each row."""
    return WindowScan(
        value,
        lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        lambda column, sort_key: F.min_by(column, F.when(column.isNotNull(), sort_key)),
        F.coalesce,
    )


def max_before(value: Column) -> WindowScan:
    """Build a scan for the maximum of the preceding values."""
    return WindowScan(
        value,
        lambda name, window: F.max(name).over(_preceding_frame(window)),
        lambda column, _: F.max(column),
        F.greatest,
    )


def sum_before(value: Column) -> WindowScan:
    """Build a scan for the sum of the preceding values (0 for the first row)."""
    return WindowScan(
        value,
        lambda name, window: F.coalesce(
            F.sum(name).over(_preceding_frame(window)), F.lit(0)
        ),
        lambda column, _: F.sum(column),
        lambda within_slice, cross_slice: within_slice
        + F.coalesce(cross_slice, F.lit(0)),
    )


def rows_before() -> WindowScan:
    """Build a scan that counts the preceding rows."""
    return sum_before(F.lit(1))


def rows_after() -> WindowScan:
    """Build a scan that counts the following rows."""
    return replace(rows_before(), descending=True)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered per key by ``order_by``, ascending with nulls first.

    Null keys form a regular group. Rows that tie on ``order_by`` are adjacent, in arbitrary order.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _is_hot: Column | None
    _is_shuffled: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Build a timeline, splitting hot keys into slices.

        This samples ``df``, so materialize it first if it is expensive to compute. Without keys,
        all rows form a single group.
        """
        keys, order_by = tuple(keys), tuple(order_by)
        if not keys:
            is_hot, key_hash = F.lit(True), F.lit(0)
            row_count, spark = df.count(), df.sparkSession
            num_slices = min(
                slice_budget(spark), max(2, row_count // min_slice_rows(spark))
            )
            rows_per_slice = row_count // num_slices + 1
        elif hot_keys := find_hot_keys(df, keys):
            is_hot = hot_keys.holds(keys)
            key_hash = F.xxhash64(*keys)
            rows_per_slice = hot_keys.slice_rows
        else:
            return cls(df, keys, order_by, None)

        boundaries = _SliceBoundaries.sample(
            df.where(is_hot), key_hash, order_by, rows_per_slice
        )
        if boundaries.repeat:
            # Range boundaries cannot split a slice-sized run of tied rows. Add a random
            # tiebreaker and materialize it so that every pass and retry sees the same values.
            df = materialize(df.withColumn(_TIE, F.rand()))
            order_by = (*order_by, _TIE)
            boundaries = _SliceBoundaries.sample(
                df.where(is_hot), key_hash, order_by, rows_per_slice
            )
        return cls(boundaries.assign(df, is_hot), keys, order_by, is_hot)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE, _TIE)

    def where(self, condition: Column) -> Timeline:
        """Filter rows; subsequent scans see only those that match."""
        return replace(self, _rows=self._rows.where(condition))

    def derive(self, **columns: Column) -> Timeline:
        """Add columns computed from row-level expressions."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def scan(self, **scans: WindowScan) -> Timeline:
        """Add one column per scan."""
        partition_by = self._keys if self._is_hot is None else (*self._keys, _SLICE)
        inputs = {name: scan.value for name, scan in scans.items()}
        window_exprs = {
            name: scan.over(name, partition_by, self._order)
            for name, scan in scans.items()
        }
        # The inputs often copy entire rows, so add them only after the shuffle.
        df = self._rows if self._is_shuffled else self._rows.repartition(*partition_by)
        df = df.withColumns(inputs).withColumns(window_exprs)
        if self._is_hot is not None:
            hot_df = self._rows.where(self._is_hot).withColumns(inputs)
            cross_slice_df = self._outside_slices(hot_df, scans)
            combined_exprs = {
                n: scan.combine(F.col(n), F.col("_outside")[n])
                for n, scan in scans.items()
            }
            df = (
                df.withColumn("_part", F.struct(*partition_by))
                .join(F.broadcast(cross_slice_df), "_part", "left")
                .withColumns(combined_exprs)
                .drop("_part", "_outside")
            )
        return replace(self, _rows=df, _is_shuffled=True)

    def _outside_slices(
        self, hot_df: DataFrame, scans: dict[str, WindowScan]
    ) -> DataFrame:
        """Compute each scan's cross-slice result: one row per slice, within the slice budget."""
        sort_key = F.struct(*self._order)
        slice_key = F.struct(*self._keys, _SLICE)
        aggregates = [
            scan.summarize(F.col(name), sort_key).alias(name)
            for name, scan in scans.items()
        ]
        cross_slice_exprs = [
            scan.over(n, self._keys, [_SLICE]).alias(n) for n, scan in scans.items()
        ]
        return (
            hot_df.groupBy(_SLICE, *self._keys)
            .agg(*aggregates)
            .select(
                slice_key.alias("_part"), F.struct(*cross_slice_exprs).alias("_outside")
            )
        )


@dataclass(frozen=True)
class _SliceBoundaries:
    """Sorted range boundaries at which new slices start. The slice budget limits their number."""

    place: Column
    found: pa.Table

    @classmethod
    def sample(
        cls, df: DataFrame, key: Column, order_by: Sequence[str], rows_per_slice: int
    ) -> _SliceBoundaries:
        """Sample 20 rows per slice and collect the boundaries so all passes use the same ones."""
        step = min(SAMPLES_PER_SLICE, rows_per_slice)
        sort_key = F.struct(key.alias("_key"), *order_by)
        boundaries = F.filter(
            F.sort_array(F.collect_list(sort_key)), lambda _, i: (i + 1) % step == 0
        )
        has_duplicates = F.size(F.array_distinct(boundaries)) < F.size(boundaries)
        boundaries_df = (
            df.sample(step / rows_per_slice, seed=0)
            .agg(boundaries.alias("cuts"), has_duplicates.alias("repeat"))
            .select(F.explode("cuts").alias("cut"), "repeat")
        )
        return cls(sort_key, boundaries_df.toArrow())

    @property
    def repeat(self) -> bool:
        return any(self.found["repeat"].to_pylist())

    def assign(self, df: DataFrame, is_hot: Column) -> DataFrame:
        """Assign each hot-key row a slice ID: the number of boundaries at or before it.

        The boundaries form a shallow search tree. At each level, one broadcast join looks up the
        row's node, and a binary search continues within it. A single array of all boundaries would
        be copied with every row wherever Spark cannot fuse these steps, as in a very wide table.
        """
        input_columns = df.columns
        rank = F.col("_passed")
        num_bits = len(self.found).bit_length()
        df = df.withColumns(
            {"_place": F.when(is_hot, self.place), _SLICE: F.when(is_hot, 0)}
        )
        for low_bit in reversed(range(0, num_bits, _NODE_BITS)):
            nodes_df = df.sparkSession.createDataFrame(self._nodes(2**low_bit))
            df = df.join(F.broadcast(nodes_df), _SLICE, "left").withColumn(
                "_passed", F.lit(0)
            )
            for bit in reversed(range(min(_NODE_BITS, num_bits - low_bit))):
                candidate_rank = rank + 2**bit
                is_at_or_after = F.col("_place") >= F.get("_cuts", candidate_rank - 1)
                df = df.withColumn(
                    "_passed", F.when(is_at_or_after, candidate_rank).otherwise(rank)
                )
            df = df.select(
                *input_columns,
                "_place",
                (F.col(_SLICE) + rank * 2**low_bit).alias(_SLICE),
            )
        return df.drop("_place")

    def _nodes(self, stride: int) -> pa.Table:
        """Build a tree level: each node's first slice and every ``stride``-th boundary after it."""
        boundaries = self.found["cut"].combine_chunks()
        span = stride << _NODE_BITS
        node_starts = range(0, len(boundaries), span)
        indices = [
            range(len(boundaries))[start + stride - 1 : start + span - 1 : stride]
            for start in node_starts
        ]
        offsets = list(accumulate(map(len, indices), initial=0))
        node_boundaries = pa.ListArray.from_arrays(
            offsets, boundaries.take(list(chain(*indices)))
        )
        return pa.table(
            {_SLICE: pa.array(node_starts, pa.int32()), "_cuts": node_boundaries}
        )
