"""What the near-duplicate joins share: bounded tasks for crowded cells, and naming components.

A *cell* holds rows that must be compared with each other. One that is too heavy for a task is cut
into *tiles*, and each task compares one tile with itself or with one other tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.llm.batches import map_batches, run_starts, rebatch_by_key
from rowtide.operators.skew import lookup_join
from rowtide.scratch import materialize


def tile_number(n_tiles: Column | str) -> Column:
    return F.pmod(F.xxhash64("cell", "node"), n_tiles)


def with_tile_counts(members: DataFrame, weight: Column) -> DataFrame:
    """Add ``n_tiles`` to rows with a ``cell``. A tile holds rows that weigh about 1 together."""
    counts = members.groupBy("cell").agg(F.ceil(F.sum(weight)).alias("n_tiles"))
    crowded = materialize(counts.where(F.col("n_tiles") > 1))
    return lookup_join(members, crowded, ["cell"]).fillna({"n_tiles": 1})


def build_tile_pairs(members: DataFrame) -> DataFrame:
    """Repeat each row for every ``task`` in which its ``tile`` meets a tile of its cell."""
    partners = F.sequence(F.lit(0), F.col("n_tiles") - 1)
    return _assign_tile_tasks(members, tile_number("n_tiles"), partners)


def build_unlinked_tile_pairs(
    members: DataFrame, group: str, weight: Column
) -> DataFrame:
    """Like ``pair_tiles``, but a ``group`` of linked rows that fills tiles does not meet itself.

    A cell that holds nothing but one huge group therefore makes no task at all.
    """
    weights = members.groupBy("cell", group).agg(F.sum(weight).alias("weight"))
    shelf = F.when(F.col("weight") > 1, F.col(group)).otherwise(-1)
    weights = materialize(weights.withColumn("shelf", shelf))
    # These windows see at most one row per tile.
    cell = Window.partitionBy("cell")
    shelves = (
        weights.groupBy("cell", "shelf")
        .agg(F.ceil(F.sum("weight")).alias("own"))
        .withColumn("next", F.sum("own").over(cell.orderBy("shelf")))
        .withColumn("all", F.sum("own").over(cell))
        .withColumn(
            "others",
            F.col("all") - F.when(F.col("shelf") >= 0, F.col("own")).otherwise(0),
        )
        .where(F.col("others") > 0)
    )
    places = materialize(
        lookup_join(weights, materialize(shelves), ["cell", "shelf"], "inner")
    )
    placed = lookup_join(members, places, ["cell", group], "inner")
    steps = F.sequence(F.lit(0), F.col("others") - 1)
    partners = F.transform(steps, lambda step: (F.col("next") + step) % F.col("all"))
    met = _assign_tile_tasks(placed, F.col("next") - 1 - tile_number("own"), partners)
    return met.select(*members.columns, "task", "tile", "partner")


def _assign_tile_tasks(members: DataFrame, tile: Column, partners: Column) -> DataFrame:
    task = F.xxhash64("cell", F.least("tile", "partner"), F.greatest("tile", "partner"))
    tiled = members.withColumn("tile", tile).withColumn("partner", F.explode(partners))
    return tiled.withColumn("task", task)


def task_owns_pair(
    task: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Whether pairs of a task's rows are for this task to compare, and for no other of the cell."""
    return task["partner"].to_numpy()[left] == task["tile"].to_numpy()[right]


def run_tasks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Give ``compute`` batches that hold all the rows of some tasks, sorted by ``task``."""

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "task"):
            if results := list(compute(batch)):
                yield pa.concat_batches(results)

    in_batches.__name__ = compute.__name__
    return map_batches(
        rows.repartition("task").sortWithinPartitions("task"), in_batches, schema
    )


def iter_tasks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The tasks of a batch that have at least two rows."""
    bounds = [*run_starts(batch["task"].to_numpy()).tolist(), len(batch)]
    for start, end in zip(bounds, bounds[1:]):
        if end - start > 1:
            yield batch.slice(start, end - start)


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the trees of a flat forest along links, and give each node's new root."""
    roots = roots.copy()
    while not np.array_equal(left := roots[left], right := roots[right]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def with_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add to each ``node`` the ``component_id``: the smallest ``first_id`` of its component."""
    placed = materialize(lookup_join(nodes, components, ["node"]))
    linked = placed.where(F.isnotnull("component"))
    names = materialize(
        linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    alone = placed.where(F.isnull("component")).withColumn(
        "component_id", F.col("first_id")
    )
    return (
        lookup_join(linked, names, ["component"]).unionByName(alone).drop("component")
    )
