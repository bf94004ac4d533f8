"""Benchmark contamination detection using Wu-Manber multi-pattern search.

Matching is word-based, and the patterns are sliding windows (n-grams) of benchmark words. A cursor
marks a possible pattern end. The block of words at the cursor is looked up in a shift table to
determine how far to advance. On a zero shift, the block's hash selects a bucket of candidate
patterns, the prefix hash filters them, and a byte comparison verifies each match.

The corpus is never shuffled. The benchmark is broadcast in size-checked chunks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.batches import (
    Ragged,
    concat_ranges,
    make_struct_array,
    make_text_udf,
    unique_column_name,
)
from rowtide.llm.words import SPLIT_AT_PUNCTUATION, Words, combine_hashes
from rowtide.scratch import materialize

_MAX_BROADCAST_BYTES = 8 << 20
_BLOCK_WORDS = 2
# The scan is vectorized across cursors, each covering a segment of this many words.
_SEGMENT_WORDS = 128
_NO_POSITIONS = np.empty(0, np.int64)


class _WuManber:
    """Lookup tables for fixed-width patterns beginning at the benchmark word indices ``starts``."""

    def __init__(self, words: Words, hashes: Ragged, starts: np.ndarray, width: int):
        self.width = width
        self._block = min(_BLOCK_WORDS, width)
        self._words, self._hashes = words, hashes.values
        starts, items = self._merge_equal(starts, hashes.owners[starts])

        self._slot_bits = max(10, (8 * (len(starts) + len(hashes.values))).bit_length())
        self._shifts = np.full(
            1 << self._slot_bits, min(width - self._block + 1, 255), np.uint8
        )
        for shift in reversed(range(int(self._shifts[0]))):
            self._shifts[self._slots(self._hashes, starts + width - 1 - shift)] = shift

        keys = self._bucket_keys(self._hashes, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._starts = starts[order]
        self._item_sets, self._item_set_of = _deduplicate_rows(items.take(order))

    def _merge_equal(
        self, starts: np.ndarray, items: np.ndarray
    ) -> tuple[np.ndarray, Ragged]:
        """Deduplicate patterns, returning one start index for each and the items containing it."""
        word_bytes = self._words.spelling(np.arange(len(self._hashes))).to_binary()
        word_ids = word_bytes.dictionary_encode().indices.to_numpy()
        windows = np.lib.stride_tricks.sliding_window_view(word_ids, self.width)[starts]
        _, first, pattern_ids = np.unique(
            windows, axis=0, return_index=True, return_inverse=True
        )
        pattern_ids, items = np.unique(np.stack([pattern_ids, items]), axis=1)
        return starts[first], Ragged.of_owners(items, pattern_ids, len(first))

    def _slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        block_hash = hashes[ends]
        for offset in range(1, self._block):
            block_hash = combine_hashes(block_hash, hashes[ends - offset])
        return (block_hash >> (64 - self._slot_bits)).view(np.int64)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys with the suffix hash in the high bits and the prefix hash in the low bits.

        The prefix covers every word before the suffix, because items generated from the same
        template share their first and last words.
        """
        suffix = self._slots(hashes, starts + self.width - 1).view(np.uint64)
        prefix = hashes[starts]
        for offset in range(1, self.width - self._block):
            prefix = combine_hashes(prefix, hashes[starts + offset])
        return suffix << (64 - self._slot_bits) | prefix >> self._slot_bits

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Scan with the shift table and return the start indices of candidate matches."""
        cursors = np.arange(self.width - 1, len(hashes), _SEGMENT_WORDS)
        limits = np.minimum(cursors + _SEGMENT_WORDS, len(hashes))
        candidate_ends = [_NO_POSITIONS]
        while len(cursors):
            shifts = self._shifts[self._slots(hashes, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends) - (self.width - 1)

    def occurrences(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and pattern indices of all matches that do not cross a text boundary."""
        starts = self.stops(hashes)
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
        starts = starts[starts + self.width <= text_ends]
        keys = self._bucket_keys(hashes, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
        starts = np.repeat(starts, counts)
        patterns = concat_ranges(bucket_starts, counts)
        for offset in range(self.width):
            is_equal = pc.equal(
                words.spelling(starts + offset).to_binary(),
                self._words.spelling(self._starts[patterns] + offset).to_binary(),
            ).to_numpy(zero_copy_only=False)
            starts = starts[is_equal]
            patterns = patterns[is_equal]
        return starts, patterns

    def items_found(
        self, texts: np.ndarray, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the (text, pattern) indices of each match to (text, item) index pairs.

        All windows of a prompt shared by many items map to the same item set, which is expanded
        only once per text regardless of the number of matches.
        """
        n_sets = self._item_sets.n_rows
        texts, set_ids = np.divmod(
            np.unique(texts * n_sets + self._item_set_of[patterns]), n_sets
        )
        items = self._item_sets.take(set_ids)
        return texts[items.owners], items.values


def _deduplicate_rows(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct rows and, for each input row, its index among them."""
    row_bytes = Ragged(
        rows.values.view(np.uint8), rows.offsets * rows.values.itemsize
    ).to_binary()
    codes = row_bytes.dictionary_encode().indices.to_numpy()
    _, first, inverse = np.unique(codes, return_index=True, return_inverse=True)
    return rows.take(first), inverse


class BenchmarkIndex:
    """Index of benchmark windows, with tables per width so short items do not slow other scans."""

    def __init__(self, item_ids: pa.Array, texts: Ragged, window: int):
        words = Words.of(texts, SPLIT_AT_PUNCTUATION)
        hashes = words.hashes()
        widths = np.minimum(hashes.lengths, window)
        self._item_ids = item_ids
        self.tables = []
        for width in np.unique(widths[widths > 0]).tolist():
            items = np.flatnonzero(widths == width)
            starts = concat_ranges(
                words.offsets[items], hashes.lengths[items] - width + 1
            )
            self.tables.append(_WuManber(words, hashes, starts, width))

    def search(self, texts: Ragged) -> pa.StructArray:
        words = Words.of(texts, SPLIT_AT_PUNCTUATION)
        hashes = words.hashes()
        row_indices = hashes.owners
        n_items = max(len(self._item_ids), 1)
        is_hit = np.zeros(len(row_indices), bool)
        pairs = [_NO_POSITIONS]
        for table in self.tables:
            starts, patterns = table.occurrences(words, hashes.values)
            is_hit[starts[:, None] + np.arange(table.width)] = True
            matched_rows, items = table.items_found(row_indices[starts], patterns)
            pairs.append(matched_rows * n_items + items)
        matched_rows, items = np.divmod(np.unique(np.concatenate(pairs)), n_items)
        item_lists = Ragged.of_owners(items, matched_rows, texts.n_rows).to_lists()
        hits = np.flatnonzero(is_hit)
        positions = (hits - words.offsets[row_indices[hits]]).astype(np.int32)
        return make_struct_array(
            n_words=hashes.lengths,
            hit_words=Ragged.of_owners(
                positions, row_indices[hits], texts.n_rows
            ).to_lists(),
            item_ids=pa.ListArray.from_arrays(
                item_lists.offsets, self._item_ids.take(items)
            ),
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    max_broadcast_bytes: int = _MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words in each document that match a window from ``benchmark`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window`` consecutive words of an item, or the entire item if it is shorter. The following
    columns are added, replacing any existing columns with the same name:

    - ``n_words``: the word count, which is 0 for null or empty text.
    - ``hit_words``: the zero-based positions of the words covered by any matching window.
    - ``item_ids``: the distinct ids of the matched items, as sorted strings.
    - ``contaminated``: whether the document has any match.

    Items without words never match. Items with a null id can match but are omitted from
    ``item_ids``. Duplicate documents each get a result, and duplicate items count once. A benchmark
    larger than ``max_broadcast_bytes`` is split into chunks, each needing a pass over the documents.
    """
    annotated_df, matches = _with_benchmark_matches(
        documents, benchmark, window, text, max_broadcast_bytes
    )
    output_columns = {
        "n_words": F.col(matches).n_words,
        "hit_words": F.sort_array(F.col(matches).hit_words),
        "item_ids": F.sort_array(
            F.array_distinct(F.array_compact(F.col(matches).item_ids))
        ),
        "contaminated": F.size(F.col(matches).hit_words) > 0,
    }
    return annotated_df.withColumns(output_columns).drop(matches)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    max_broadcast_bytes: int = _MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, leaving the columns unchanged."""
    annotated_df, matches = _with_benchmark_matches(
        documents, benchmark, window, text, max_broadcast_bytes
    )
    return annotated_df.where(F.size(F.col(matches).hit_words) == 0).drop(matches)


def _with_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, window: int, text: str, max_bytes: int
) -> tuple[DataFrame, str]:
    """Add a column of matches across all benchmark chunks. Return the DataFrame and column name."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    matches, new_matches = (
        unique_column_name(documents.columns, name) for name in ("_found", "_more")
    )
    first_chunk, *other_chunks = _split_for_broadcast(
        benchmark.select(F.col("item_id").cast("string"), "text"), max_bytes
    )
    annotated_df = documents.withColumn(
        matches, _match_benchmark(first_chunk, window, text)
    )
    for chunk in other_chunks:
        merged = F.col(matches)
        for field in ("hit_words", "item_ids"):
            merged = merged.withField(
                field, F.array_union(f"{matches}.{field}", f"{new_matches}.{field}")
            )
        annotated_df = materialize(annotated_df).withColumn(
            new_matches, _match_benchmark(chunk, window, text)
        )
        annotated_df = annotated_df.withColumn(matches, merged).drop(new_matches)
    return annotated_df, matches


def _split_for_broadcast(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Yield one or more chunks, splitting until each fits in ``max_bytes`` or is a single item."""
    row_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 8
    count, total_bytes = items.distinct().agg(F.count("*"), F.sum(row_bytes)).first()
    if count <= 1 or total_bytes <= max_bytes:
        if count or not depth:
            yield items.distinct()
        return
    n_chunks = min(count, math.ceil(1.2 * total_bytes / max_bytes))
    chunk_id = F.pmod(
        F.xxhash64(F.lit(depth), "item_id", F.isnull("text"), "text"), n_chunks
    )
    for index in range(n_chunks):
        yield from _split_for_broadcast(
            items.where(chunk_id == index), max_bytes, depth + 1
        )


def _match_benchmark(items: DataFrame, window: int, text: str) -> Column:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    index = BenchmarkIndex(item_ids, Ragged.of_texts(texts), window)
    broadcast_index = items.sparkSession.sparkContext.broadcast(index)

    def search_benchmark(texts: Ragged) -> pa.Array:
        return broadcast_index.value.search(texts)

    return_type = "n_words bigint, hit_words array<int>, item_ids array<string>"
    return make_text_udf(search_benchmark, return_type)(text)
