"""Graph reachability over paths of any length, in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so losing an executor requires recomputing at most
one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.skew import lookup_join, min_slice_rows
from rowtide.scratch import materialize, staged

_SLICES_PER_BLOCK = 8
_MAX_DOUBLINGS = 62


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for the ends of edges with the integer columns ``a`` and ``b``.

    A component is named after one of its nodes. In each pass, tasks solve blocks of edges of a
    fixed size, and every node merges into the lowest ranked node that any block connects it to.
    Ranks are random, so a pass removes a fixed share of the nodes whatever the graph's shape, and
    edges never multiply. Blocks ignore which nodes they hold, so a hub overloads none.
    """
    block_size = _SLICES_PER_BLOCK * min_slice_rows(edges.sparkSession)
    edges = edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))
    mappings: list[DataFrame] = []
    staging_stack = ExitStack()
    while True:
        # Release the previous iteration's edges as soon as the new ones are written.
        with staging_stack.pop_all():
            edges = staging_stack.enter_context(staged(edges.distinct()))
        merge_targets = materialize(
            _merge_targets(edges, block_size, seed=len(mappings))
        )
        mappings.append(merge_targets.drop("is_settled"))
        if merge_targets.where(~F.col("is_settled")).isEmpty():
            break
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, mappings[-1])
        sorted_endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        edges = edges.where(F.col("a") != F.col("b")).select(*sorted_endpoints)
    staging_stack.close()

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(_relabel(mapping, "component", components))
    return components


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, components.toDF(column, "_label"), [column])
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )


def _merge_targets(edges: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Return the ``component`` each node merges into, and whether all blocks agree on it."""

    def find_local_components(block: pa.Table) -> pa.RecordBatch:
        endpoints = np.concatenate([block["a"].to_numpy(), block["b"].to_numpy()])
        ranks = np.concatenate([block["rank_a"].to_numpy(), block["rank_b"].to_numpy()])
        nodes, first_indices, inverse_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks[first_indices], kind="stable")
        nodes, (left, right) = nodes[rank_order], np.split(
            np.argsort(rank_order)[inverse_indices], 2
        )
        root = np.arange(len(nodes))
        while not np.array_equal(left, right):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
            left, right = root[left], root[right]
        return pa.record_batch({"node": nodes, "root": nodes[root]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_size:
                yield find_local_components(pa.Table.from_batches(block))
                block = []
        if block:
            yield find_local_components(pa.Table.from_batches(block))

    num_partitions = math.ceil(edges.count() / block_size) or 1
    return (
        edges.coalesce(num_partitions)
        .withColumns(
            {
                f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in ("a", "b")
            }
        )
        .mapInArrow(process_partition, "node bigint, root bigint")
        .groupBy("node")
        .agg(
            F.min_by("root", F.xxhash64(F.lit(seed), "root")).alias("component"),
            (F.min("root") == F.max("root")).alias("is_settled"),
        )
    )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow ``next`` from each ``node`` until it is null, using pointer jumping.

    Each row takes ``last`` from the final row of its chain, and ``hops`` counts the rows along the
    path. Every iteration doubles the distance covered and rewrites only unresolved rows.
    """
    has_next = F.col("next").isNotNull()
    current_df = materialize(links.withColumn("hops", F.lit(1).cast("bigint")))
    resolved_df = current_df.where(~has_next)
    for _ in range(_MAX_DOUBLINGS):
        unresolved_df = current_df.where(has_next)
        if unresolved_df.isEmpty():
            return resolved_df.drop("next")
        successors = resolved_df.union(unresolved_df).select(
            F.col("node").alias("next"),
            F.struct("next", "last", "hops").alias("_ahead"),
        )
        updated_columns = {
            "next": F.col("_ahead.next"),
            "last": F.col("_ahead.last"),
            "hops": F.col("hops") + F.col("_ahead.hops"),
        }
        updated_df = lookup_join(unresolved_df, successors, ["next"]).withColumns(
            updated_columns
        )
        current_df = materialize(updated_df.select(*current_df.columns))
        resolved_df = resolved_df.union(current_df.where(~has_next))
    raise ValueError("the links form a cycle")
