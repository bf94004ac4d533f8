"""Near-duplicate embedding detection using binary quantization and double-precision verification.

1. Identical vectors are deduplicated into one *node*, which is quantized once.
2. Random-hyperplane locality-sensitive hashing (LSH) assigns each node to one bucket (*cell*) per
   *band*. The number of bands is chosen so that pairs at the threshold reach the target recall.
3. Only the quantized codes are shuffled to the cells, where their similarity estimates and
   confidence bounds prune nearly all pairs.
4. The remaining candidate pairs are joined back to their full vectors and compared exactly.

Each pair is counted only in the first band where it collides. Tasks emit link counts and component
roots rather than the pairs themselves.

Large clusters of near duplicates avoid quadratic work: vectors within half the threshold angle of
the same *pivot* are all linked to each other, so their links are counted without comparing them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm import tiles
from rowtide.llm.batches import Ragged, map_batches
from rowtide.llm.binary_codes import QuantizedVectors, normalize_rows
from rowtide.operators.graphs import connected_components
from rowtide.operators.skew import lookup_join, with_group_aggregates
from rowtide.scratch import materialize

_QUANTIZED_SCHEMA = """node bigint, copies bigint, dimensions int, bands array<bigint>,
    signs binary, factor double, levels binary, step double"""
_MAX_BAND_BITS = 40
_ROUNDING_MARGIN = 1e-9


def _as_binary(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        yield from (batch.filter(lengths == length) for length in np.unique(lengths))


def _unit_vectors(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return normalize_rows(batch[column].flatten().to_numpy().reshape(len(batch), -1))


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side steps of the similarity search."""

    threshold: float
    deviations: float
    band_bits: int
    n_bands: int
    seed: int

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            unit_vectors = _unit_vectors(batch, "vector")
            codes = QuantizedVectors.of(unit_vectors, self.seed)
            rng = np.random.default_rng([self.seed, 2])
            planes = rng.standard_normal(
                (self.n_bands, unit_vectors.shape[1], self.band_bits)
            )
            bands = (
                (unit_vectors @ planes > 0) @ (1 << np.arange(self.band_bits))
            ).T.ravel()
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "copies": batch["copies"],
                    "dimensions": batch["vector"].value_lengths(),
                    "bands": Ragged(
                        bands, self.n_bands * np.arange(len(batch) + 1)
                    ).to_lists(),
                    "signs": _as_binary(codes.signs),
                    "factor": codes.factor,
                    "levels": _as_binary(codes.levels),
                    "step": codes.step,
                }
            )

    def keep_close(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the nodes whose ``vector`` is within half the threshold angle of their pivot."""
        min_cosine = math.sqrt((1 + self.threshold) / 2) + _ROUNDING_MARGIN
        for batch in _split_by_dimension(batches):
            cosines = (
                _unit_vectors(batch, "vector") * _unit_vectors(batch, "pivot_vector")
            ).sum(axis=1)
            yield batch.select(["node", "pivot"]).filter(cosines >= min_cosine)

    def _undecided_pairs(self, task: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        signs, levels = (
            Ragged.of_texts(task[name]).values.reshape(len(task), -1)
            for name in ("signs", "levels")
        )
        codes = QuantizedVectors(
            signs,
            task["factor"].to_numpy(),
            levels.view(np.int8),
            task["step"].to_numpy(),
        )
        left, right = codes.undecided_pairs(self.threshold, self.deviations)
        pivots = task["pivot"].to_numpy()
        is_new = tiles.task_owns_pair(task, left, right) & (
            pivots[left] != pivots[right]
        )
        for band in task["earlier_bands"].flatten().to_numpy().reshape(len(task), -1).T:
            left, right = left[is_new], right[is_new]
            is_new = band[left] != band[right]
        return left[is_new], right[is_new]

    def screen(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for task in tiles.iter_tasks(batch):
            candidate_rows = np.concatenate(self._undecided_pairs(task))
            yield task.take(np.flatnonzero(np.bincount(candidate_rows)))

    def confirm(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for task in tiles.iter_tasks(batch):
            left, right = self._undecided_pairs(task)
            unit_vectors = _unit_vectors(task, "vector")
            is_match = (unit_vectors @ unit_vectors.T)[left, right] >= self.threshold
            left, right = left[is_match], right[is_match]
            nodes = task["node"].to_numpy()
            copies = task["copies"].to_numpy()
            n_links = np.zeros(len(task), np.int64)
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = nodes[tiles.union_roots(np.arange(len(task)), left, right)]
            yield pa.record_batch({"a": nodes, "b": roots, "links": n_links}).filter(
                n_links > 0
            )


def _assign_pivots(
    skewed_members: DataFrame, nodes: DataFrame, search: _SimilaritySearch
) -> DataFrame:
    """Pick a pivot per skewed cell and map each ``node`` to its lowest-hash in-range ``pivot``."""
    min_hash_pivot = F.min_by("pivot", F.xxhash64("pivot")).alias("pivot")
    cell_pivots = materialize(
        skewed_members.withColumn("pivot", F.col("node"))
        .groupBy("cell")
        .agg(min_hash_pivot)
    )
    vectors = nodes.select("node", "vector")
    pivot_vectors = vectors.toDF("pivot", "pivot_vector").join(
        cell_pivots, "pivot", "left_semi"
    )
    candidates = (
        lookup_join(skewed_members, cell_pivots, ["cell"])
        .select("node", "pivot")
        .distinct()
    )
    candidates = lookup_join(
        materialize(candidates.join(vectors, "node")),
        materialize(pivot_vectors),
        ["pivot"],
    )
    matches = map_batches(candidates, search.keep_close, "node bigint, pivot bigint")
    return materialize(matches.groupBy("node").agg(min_hash_pivot))


def _find_edges(
    nodes: DataFrame, search: _SimilaritySearch, weight: Column
) -> DataFrame:
    """Return edges from node ``a`` to a connected node ``b``, with partial ``links`` for ``a``."""
    vectors = nodes.select("node", "copies", "vector")
    quantized_df = materialize(map_batches(vectors, search.encode, _QUANTIZED_SCHEMA))
    members = (
        quantized_df.select("*", F.posexplode("bands").alias("band", "sides"))
        .withColumn("cell", F.xxhash64("dimensions", "band", "sides"))
        .withColumn("earlier_bands", F.slice("bands", F.lit(1), F.col("band")))
        .drop("dimensions", "bands", "band", "sides")
    )
    members = tiles.with_tile_counts(members, weight)
    is_skewed = F.col("n_tiles") > 1
    skewed_members = materialize(members.where(is_skewed).select("cell", "node"))
    if skewed_members.isEmpty():
        members = members.withColumn("pivot", F.col("node"))
        return _compare_candidates(tiles.build_tile_pairs(members), nodes, search)

    pivots = _assign_pivots(skewed_members, nodes, search)
    members = lookup_join(members, pivots, ["node"])
    members = members.withColumn("pivot", F.coalesce("pivot", "node"))
    tasks = tiles.build_unlinked_tile_pairs(members.where(is_skewed), "pivot", weight)
    tasks = tasks.unionByName(tiles.build_tile_pairs(members.where(~is_skewed)))
    pivot_members = materialize(pivots.join(nodes.select("node", "copies"), "node"))
    pivot_members = with_group_aggregates(
        pivot_members, ["pivot"], F.sum("copies").alias("around")
    )
    pivot_edges = pivot_members.select(
        "node", "pivot", F.col("around") - F.col("copies")
    )
    return _compare_candidates(tasks, nodes, search).union(pivot_edges)


def _compare_candidates(
    tasks: DataFrame, nodes: DataFrame, search: _SimilaritySearch
) -> DataFrame:
    candidates = tiles.run_tasks(tasks, search.screen, tasks.schema)
    candidates = candidates.join(nodes.select("node", "vector"), "node")
    return tiles.run_tasks(
        candidates, search.confirm, "a bigint, b bigint, links bigint"
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    vector: str = "embedding",
    id_column: str = "vec_id",
    recall: float = 0.999,
    deviations: float = 4.0,
    cell_rows: int = 128,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with a cosine similarity of at least ``threshold``, with no false positives.

    Returns each row's id, ``n_links`` (the number of directly linked rows), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that is its own id). A pair at the
    threshold shares an LSH bucket with probability ``recall``, and more similar pairs with higher
    probability. Colliding pairs are compared exactly unless their estimated similarity is more than
    ``deviations`` standard deviations below the threshold.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never
    linked. Vectors of different dimensions are never linked to each other. Identical valid vectors
    are always linked. Rows with null or duplicate ids count separately. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold and the recall must lie between 0 and 1")
    values = F.col(vector).cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(values, lambda value: value != 0)
    df = vectors.select(
        F.col(id_column).alias("id"), F.when(is_valid, values).alias("vector")
    )
    fingerprints = {
        f"print_{salt}": F.xxhash64(F.lit(salt), "vector") for salt in (1, 2)
    }
    df = df.withColumns(fingerprints)
    nodes = materialize(
        df.where(F.isnotnull("vector"))
        .groupBy(*fingerprints)
        .agg(
            F.first("vector").alias("vector"),
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    band_bits = min(_MAX_BAND_BITS, (nodes.count() // cell_rows).bit_length())
    collision_probability = (1 - math.acos(threshold) / math.pi) ** band_bits
    n_bands = math.ceil(
        math.log1p(-recall) / math.log1p(-min(collision_probability, recall))
    )
    search = _SimilaritySearch(threshold, deviations, band_bits, n_bands, seed)
    edges = materialize(_find_edges(nodes, search, weight=F.lit(1 / tile_rows)))

    link_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    node_stats = nodes.join(link_counts, "node", "left").select(
        *fingerprints, "node", "first_id", n_links
    )
    labels = materialize(
        tiles.with_component_ids(node_stats, connected_components(edges))
    )
    component_id = F.coalesce("component_id", "id")
    return lookup_join(df.drop("vector"), labels, list(fingerprints)).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )
