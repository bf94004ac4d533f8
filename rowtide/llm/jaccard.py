"""Exact Jaccard similarity join on document word shingles, using R-trees of count vectors.

1. Convert each text to a shingle set and deduplicate identical sets into a single *node*.
2. Block on prefix keys, which similar sets share and which derive from their longest infrequent
   shingles. All nodes with a key are assigned to the *cell* of the first node with that key, so
   near-duplicates are compared in a few cells rather than once per key.
3. Shuffle only count vectors to the cells, and only for nodes with enough shared keys for their
   size. In each cell, an R-tree bounds the overlap of every pair to prune false positives.
4. Load the shingle sets of the remaining nodes and verify the pairs that pass the R-tree filter.

Cell size is not capped, so no matches are lost: oversized cells are split into tiles that are
compared pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm import tiles
from rowtide.llm.batches import (
    CHUNK_BYTES,
    Ragged,
    batch_by_size,
    map_batches,
    row_key,
    make_text_udf,
    unique_column_name,
)
from rowtide.llm.count_tree import CountTree, is_similar
from rowtide.llm.shingles import (
    SATURATED_COUNT,
    SHARED_PER_EXTRA_KEY,
    SIZE_CLASS_MASK,
    SharedShingleBitsets,
    ShingleOrder,
    count_vector,
    n_groups,
    shingle_sets,
)
from rowtide.operators.graphs import connected_components
from rowtide.operators.skew import lookup_join, split_by_bitmap_filter
from rowtide.scratch import materialize, materialize_scoped

# A shingle is frequent if it occurs in at least this many texts within a chunk of this many bytes.
_FREQUENT_HOLDERS = 3
_FREQUENT_WITHIN_BYTES = 8 << 20
_MAX_FREQUENT_SHINGLES = 500_000
_SHINGLES_PER_TILE_ROW = 500
# A large set takes 8 bytes per shingle, while its count vector takes at most 1 byte per 4 shingles.
_COUNTED_PER_TILE_ROW = 32 * _SHINGLES_PER_TILE_ROW


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A shingle set holds the distinct
    n-grams of ``width`` words, or a single shingle of all words if the text is shorter. Shingles
    are compared by 64-bit hash. Null texts and texts without words have an empty set and never
    match. The threshold is inclusive. Each row is treated separately, even if its id is null or
    duplicated, and other columns are ignored. ``tile_rows`` only affects how work is partitioned.

    The constructor eagerly runs the stages shared by all results and materializes them, using about
    as much storage as the input. When used as a context manager, the join releases that storage on
    exit, after which only the result of ``deduplicated`` remains readable.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        text: str = "text",
        id_column: str = "doc_id",
        tile_rows: int = 1000,
    ):
        if width < 1 or not 0.01 <= threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 0.01 to 1"
            )
        self._documents = documents
        self._text = text
        self._id_column = id_column
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._row_key = row_key(id_column, text)
        self._weight = _tile_weight(_SHINGLES_PER_TILE_ROW, tile_rows)
        self._counts_weight = _tile_weight(_COUNTED_PER_TILE_ROW, tile_rows)

        self._end = ExitStack()
        self._rows = self._profiles()
        self._nodes = self._staged(
            self._rows.where(F.col("size") > 0)
            .groupBy("fingerprint")
            .agg(F.min("row").alias("node"), F.min("id").alias("first_id"))
        )
        self._members = self._members_with_partners(self._cells())
        self._sets = self._sets_of(self._members.select("node").distinct())

    def __enter__(self) -> JaccardJoin:
        return self

    def __exit__(self, *_: object) -> None:
        self._end.close()

    def components(self) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id`` (its component's minimum id)."""
        return self._labelled_rows().select(
            F.col("id").alias(self._id_column),
            F.col("size").alias("n_shingles"),
            "component_id",
        )

    def deduplicated(self) -> DataFrame:
        """Return the documents with the minimum id in each component, preserving all columns.

        Rows with the same id and text are deduplicated to one. Rows with a null id are kept only
        if every id in their component is null.
        """
        key = unique_column_name(self._documents.columns, "_key")
        is_representative = F.col("id").eqNullSafe(F.col("component_id"))
        duplicate_keys = materialize(
            self._labelled_rows()
            .groupBy(F.col("key").alias(key))
            .agg(
                F.bool_or(is_representative).alias("stays"),
                F.count("*").alias("copies"),
            )
            .where(~F.col("stays") | (F.col("copies") > 1))
        )
        candidates, unaffected = split_by_bitmap_filter(
            self._documents.withColumn(key, self._row_key), duplicate_keys, key
        )
        keys_to_drop = (
            duplicate_keys.where(~F.col("stays")).select(key).hint("shuffle_hash")
        )
        deduplicated = candidates.join(keys_to_drop, key, "left_anti").dropDuplicates(
            [key]
        )
        return unaffected.drop(key).union(deduplicated.drop(key))

    def membership(self) -> DataFrame:
        """Map each row's id to its ``representative``, the minimum id with the same shingle set.

        Rows without words are excluded.
        """
        return lookup_join(self._rows, self._nodes, ["fingerprint"], "inner").select(
            F.col("id").alias(self._id_column),
            F.col("first_id").alias("representative"),
        )

    def links(self) -> DataFrame:
        """Return all similar representative pairs: ``left`` (smaller id), ``right``, ``jaccard``.

        Unlike ``components``, the output is quadratic in the size of a near-duplicate cluster.
        """
        edges = self._verified(
            tiles.build_tile_pairs(self._members), spanning=False
        ).distinct()
        for side in ("a", "b"):
            ids = self._nodes.select(
                F.col("node").alias(side), F.col("first_id").alias(f"id_{side}")
            )
            edges = edges.join(ids, side)
        endpoints = F.least("id_a", "id_b").alias("left"), F.greatest(
            "id_a", "id_b"
        ).alias("right")
        return edges.select(*endpoints, "jaccard")

    def _staged(self, df: DataFrame) -> DataFrame:
        return materialize_scoped(self._end, df)

    def _shingle_order(self) -> ShingleOrder:
        """Build a frequency-based shingle order that keeps boilerplate out of the prefixes.

        This is only an optimization: any order produces the same matches.
        """
        width = self._width

        def count_frequent(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            columns = (Ragged.of_texts(batch[0]) for batch in batches)
            chunks = (
                chunk for texts in columns for chunk in texts.portions(CHUNK_BYTES)
            )
            for group in batch_by_size(
                chunks, lambda chunk: len(chunk.values), _FREQUENT_WITHIN_BYTES
            ):
                hashes = np.concatenate(
                    [s for chunk in group for s in shingle_sets(chunk, width)]
                )
                hashes.sort()
                lag = _FREQUENT_HOLDERS - 1
                repeats = hashes[lag:][hashes[lag:] == hashes[:-lag]]
                shingles, counts = np.unique(repeats, return_counts=True)
                yield pa.record_batch(
                    {"shingle": shingles.view(np.int64), "n": counts + lag}
                )

        texts = self._documents.select(self._text)
        counts = map_batches(texts, count_frequent, "shingle bigint, n bigint").groupBy(
            "shingle"
        )
        top = (
            counts.agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"))
            .limit(_MAX_FREQUENT_SHINGLES)
            .toArrow()
        )
        shingles = top["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingles)
        return ShingleOrder(shingles[order], top["n"].to_numpy()[order])

    def _profiles(self) -> DataFrame:
        width, threshold = self._width, self._threshold
        broadcast_order = self._documents.sparkSession.sparkContext.broadcast(
            self._shingle_order()
        )

        def profile_sets(texts: Ragged) -> pa.Array:
            return broadcast_order.value.profiles(shingle_sets(texts, width), threshold)

        schema = "size bigint, fingerprint binary, counts binary, keys array<bigint>"
        profiled = self._documents.select(
            F.col(self._id_column).alias("id"),
            self._row_key.alias("key"),
            make_text_udf(profile_sets, schema)(self._text).alias("profile"),
        )
        row_id = F.monotonically_increasing_id().alias("row")
        return self._staged(profiled.select(row_id, "id", "key", "profile.*"))

    def _cells(self) -> DataFrame:
        """Assign each candidate ``node`` to cells, keyed by ``leader`` and ``size_class``."""
        keys = self._rows.select(
            F.col("row").alias("node"), F.explode("keys").alias("prefix_key")
        )
        leaders = (
            keys.groupBy("prefix_key")
            .agg(F.min("node").alias("leader"), (F.count("*") - 1).alias("others"))
            .where(F.col("others") > 0)
        )
        size_class = F.col("prefix_key").bitwiseAND(SIZE_CLASS_MASK).alias("size_class")
        matches = lookup_join(keys, self._staged(leaders), ["prefix_key"], "inner")
        matches = matches.groupBy("node", "leader", size_class).agg(
            F.sum("others").alias("others"), F.count("*").alias("n_keys")
        )
        matches = matches.withColumn(
            "n_keys", F.sum("n_keys").over(Window.partitionBy("node"))
        )
        # Similar sets share at least two keys, so a single key match is a false positive.
        matches = matches.where(F.col("others") > 1).drop("others")
        profiles = self._rows.select(F.col("row").alias("node"), "size", "counts")
        members = matches.join(self._nodes, "node", "left_semi").join(profiles, "node")
        # Even a node's smallest possible match has this many extra keys; a shared quote has too few.
        min_extra_keys = F.floor(
            F.col("size") * float(self._threshold**2) / SHARED_PER_EXTRA_KEY
        )
        members = members.where(F.col("n_keys") >= 2 + min_extra_keys).drop("n_keys")
        return self._tiled(members, self._counts_weight)

    def _tiled(self, members: DataFrame, weight: Column) -> DataFrame:
        members = self._staged(members).withColumn(
            "cell", F.xxhash64("leader", "size_class")
        )
        return tiles.with_tile_counts(members, weight)

    def _members_with_partners(self, members: DataFrame) -> DataFrame:
        """Keep nodes that have a candidate match in their cell. Oversized cells are not filtered.

        Candidates are regrouped under their smallest node. Near-duplicates also co-occur in the
        cell of every unrelated node they share a key with, and should load their sets only once.
        """
        threshold = self._threshold

        def bound_overlaps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            size_classes = batch["size_class"].to_numpy()
            for size_class in np.unique(size_classes):
                yield _filter_and_regroup_candidates(
                    batch.filter(size_classes == size_class), threshold
                )

        oversized = members.where(F.col("n_tiles") > 1).select(
            "node", "size_class", "size", "leader"
        )
        single_tile = members.where(F.col("n_tiles") == 1).withColumnRenamed(
            "cell", "task"
        )
        regrouped = tiles.run_tasks(
            single_tile.drop("leader", "n_tiles"), bound_overlaps, oversized.schema
        )
        return self._tiled(regrouped.union(oversized).distinct(), self._weight)

    def _sets_of(self, nodes: DataFrame) -> DataFrame:
        width = self._width

        def list_shingles(texts: Ragged) -> pa.Array:
            return pa.array(
                [s.tobytes() for s in shingle_sets(texts, width)], pa.binary()
            )

        keys = self._rows.select("key", F.col("row").alias("node")).join(
            nodes, "node", "left_semi"
        )
        texts = self._documents.select(
            self._row_key.alias("key"), F.col(self._text).alias("text")
        )
        shingles = make_text_udf(list_shingles, "binary")("text").alias("shingles")
        keys = self._staged(keys.select("key", "node"))
        texts, _ = split_by_bitmap_filter(texts, keys, "key")
        node_texts = texts.join(keys.hint("shuffle_hash"), "key").dropDuplicates(
            ["key"]
        )
        return self._staged(node_texts.select("node", shingles))

    def _verified(self, tasks: DataFrame, spanning: bool) -> DataFrame:
        """Return verified edges (``a``, ``b``); if ``spanning``, just enough to keep connectivity."""
        threshold = self._threshold

        def verify_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for task in tiles.iter_tasks(batch):
                nodes = task["node"].to_numpy()
                roots = np.arange(len(task))
                for left, right, jaccard in _find_similar_pairs(task, threshold):
                    if spanning:
                        roots = tiles.union_roots(roots, left, right)
                    else:
                        endpoints = np.sort([nodes[left], nodes[right]], axis=0)
                        yield pa.record_batch(
                            {"a": endpoints[0], "b": endpoints[1], "jaccard": jaccard}
                        )
                if (is_linked := nodes != nodes[roots]).any():
                    yield pa.record_batch(
                        {"a": nodes[is_linked], "b": nodes[roots[is_linked]]}
                    )

        tasks = tasks.select("task", "tile", "partner", "size_class", "node")
        tasks_with_sets = tasks.join(self._sets, "node")
        schema = "a bigint, b bigint" + ", jaccard double" * (not spanning)
        return self._staged(tiles.run_tasks(tasks_with_sets, verify_pairs, schema))

    def _linked_nodes(self) -> DataFrame:
        """Map ``node`` to ``component`` without quadratic work on large near-duplicate clusters.

        The first pass compares each tile only with itself and its cell's leader, which connects
        most of a cluster. The second compares the tiles of oversized cells pairwise, skipping those
        that are already connected.
        """
        is_leader = F.col("node") == F.col("leader")
        all_tiles = F.sequence(F.lit(0), F.col("n_tiles") - 1)
        node_tiles = F.when(is_leader, all_tiles).otherwise(
            F.array(tiles.tile_number("n_tiles"))
        )
        intra_tile = self._members.withColumn("tile", F.explode(node_tiles))
        intra_tile = intra_tile.withColumns(
            {"partner": F.col("tile"), "task": F.xxhash64("cell", "tile")}
        )
        components = connected_components(self._verified(intra_tile, spanning=True))

        oversized = self._members.where(F.col("n_tiles") > 1)
        if oversized.isEmpty():
            return components
        oversized = lookup_join(oversized, components, ["node"])
        oversized = self._staged(
            oversized.withColumn("component", F.coalesce("component", "node"))
        )
        cross_tile = tiles.build_unlinked_tile_pairs(
            oversized, "component", self._weight
        )
        new_edges = self._verified(cross_tile, spanning=True)
        known_edges = components.select("node", "component")
        return (
            components
            if new_edges.isEmpty()
            else connected_components(new_edges.union(known_edges))
        )

    def _labelled_rows(self) -> DataFrame:
        labels = tiles.with_component_ids(self._nodes, self._linked_nodes())
        labels = self._staged(labels.select("fingerprint", "component_id"))
        rows = self._rows.select("id", "key", "size", "fingerprint")
        labelled = lookup_join(rows, labels, ["fingerprint"])
        return labelled.withColumn("component_id", F.coalesce("component_id", "id"))


def _tile_weight(shingles_per_row: int, tile_rows: int) -> Column:
    """Return the fraction of a tile's capacity that a node uses, based on its ``size``."""
    return F.least(
        F.lit(1), F.greatest(F.lit(1), F.col("size") / shingles_per_row) / tile_rows
    )


def _filter_and_regroup_candidates(
    members: pa.RecordBatch, threshold: Fraction
) -> pa.RecordBatch:
    """Filter one size class by the overlap bound; set ``leader`` to the smallest connected node."""
    members = members.sort_by([("task", "ascending"), ("node", "ascending")])
    cells = members["task"].to_numpy()
    n_dims = n_groups(members["size_class"][0].as_py())
    serialized = Ragged.of_texts(members["counts"])
    # Reduce vectors from larger size classes to this dimension by summing their segments.
    segments = serialized.values.reshape(-1, n_dims)
    counts = np.add.reduceat(
        segments, serialized.offsets[:-1] // n_dims, dtype=np.uint16
    )
    # A saturated count gives no valid bound, so keep its entire cell together.
    is_unbounded = np.isin(cells, cells[counts.max(axis=1) >= SATURATED_COUNT])
    roots = np.where(is_unbounded, np.searchsorted(cells, cells), np.arange(len(cells)))
    for left, right in CountTree(cells, counts).possible_pairs(threshold):
        roots = tiles.union_roots(roots, left, right)
    regrouped = members.select(["node", "size_class", "size"])
    regrouped = regrouped.append_column("leader", members["node"].take(roots))
    return regrouped.filter(np.bincount(roots)[roots] > 1)


def _find_similar_pairs(
    task: pa.RecordBatch, threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices and similarities of a task's pairs that pass the bound and exact check."""
    serialized = Ragged.of_texts(task["shingles"])
    sets = Ragged(serialized.values.view(np.uint64), serialized.offsets // 8)
    n_dims = n_groups(task["size_class"][0].as_py())
    sizes = sets.lengths
    bitsets = SharedShingleBitsets(sets)
    counts = np.stack([count_vector(shingles, n_dims) for shingles in sets.rows()])
    for left, right in CountTree(np.zeros(len(task)), counts).possible_pairs(threshold):
        owned_by_task = tiles.task_owns_pair(task, left, right)
        left = left[owned_by_task]
        right = right[owned_by_task]
        overlap = bitsets.overlaps(left, right)
        size_sum = sizes[left] + sizes[right]
        is_match = is_similar(overlap, size_sum, threshold)
        yield left[is_match], right[is_match], (overlap / (size_sum - overlap))[
            is_match
        ]
