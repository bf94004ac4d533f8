"""Exact substring deduplication using a distributed merge sort of suffixes.

A *window* is any ``length`` consecutive bytes of a text. Each window selects one of its positions
as its *anchor* (a minimizer) based only on its content, so identical windows have the same anchor
offset and adjacent windows usually share an anchor. Only the suffixes at anchors need to be sorted,
each carrying the preceding bytes that its windows cover.

1. Tasks sort the suffixes of their texts into runs and front-code them. Suffixes are partitioned by
   *prefix*: the leading bytes that every window with that anchor is guaranteed to contain.
2. Each partition merges its runs with a loser tree. The merged order and longest common prefix
   (LCP) lengths identify candidate matches, and the preceding bytes verify the full windows.
3. The repeated byte ranges are joined back to their texts and removed.

Frequent passages do not cause skew. Duplicate suffixes within a run are resolved locally and
shuffled once. If a prefix is *hot* (shared by many distinct suffixes), its windows are re-anchored
among fewer positions, which lengthens the prefix until at the last level it is the whole window.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rowtide.llm.batches import (
    CHUNK_BYTES,
    Ragged,
    make_arrow_udf,
    batch_by_size,
    map_batches,
    lengths_to_offsets,
    row_key,
    run_starts,
    make_struct_array,
    unique_column_name,
)
from rowtide.llm.suffix_runs import (
    MAX_STRING_BYTES,
    Entry,
    common_prefix,
    front_code,
    merge_runs,
    read_run,
)
from rowtide.llm.words import uint64_windows, mix64
from rowtide.scratch import materialize

_MIN_PREFIX_BYTES = 32
_LEVEL_RATIO = 6
_ANCHOR_CHUNK_BYTES = 1 << 16
_RUN_TEXT_BYTES = 8 << 20
_PARTITION_TEXT_BYTES = 8 << 20
_SPANS_PER_ROW = 4096
_MAX_GROUP_SIZE = 2000
_SAMPLES_PER_HOT_PREFIX = 20
_MAX_HOT_PREFIXES = 200_000

# Binary layouts for (row key, byte offset) and (row key, byte range).
_LOCATION_STRUCT = struct.Struct("<16sI")
_SPAN_DTYPE = np.dtype([("key", "V16"), ("start", "<i4"), ("end", "<i4")])
Span = tuple[bytes, int, int]
# A slice of a text: (row key, start offset, bytes).
Segment = tuple[bytes, int, bytes]
# (text index, start of the anchor's first window, anchor position, end of its last window).
Anchor = tuple[int, int, int, int]


def find_anchors(texts: Ragged, length: int, choices: int) -> Iterator[Anchor]:
    """Yield (text index, first window start, anchor position, last window end) for each anchor.

    A window's anchor is the lowest-hashing of its first ``choices`` positions, leftmost on ties.
    """
    byte_mask = np.uint64((1 << 8 * min(8, length - choices + 1)) - 1)
    row_offset = 0
    for chunk in texts.portions(_ANCHOR_CHUNK_BYTES):
        minimizers = mix64(uint64_windows(chunk.values) & byte_mask) << 32
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        covered = 1
        while covered < choices:
            step = min(covered, choices - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        bounds = chunk.offsets.tolist()
        for text_idx, (begin, end) in enumerate(zip(bounds, bounds[1:]), row_offset):
            text_minimizers = minimizers[begin : max(begin, end - length + 1)]
            starts = run_starts(text_minimizers)
            positions = text_minimizers[starts].astype(np.uint32).tolist()
            starts = [*starts.tolist(), len(text_minimizers)]
            for start, position, next_start in zip(starts, positions, starts[1:]):
                yield text_idx, start, position - begin, next_start - 1 + length
        row_offset += chunk.n_rows


@dataclass(frozen=True)
class _AnchorStrategy:
    """Anchor selection. ``crowded`` holds hot prefix hashes and only affects work distribution."""

    length: int
    crowded: frozenset[int] = frozenset()

    @property
    def head_sizes(self) -> list[int]:
        """The prefix size at each level, including the leading one-byte level tag."""
        choices = [self.length - min(_MIN_PREFIX_BYTES, (self.length + 1) // 2) + 1]
        while choices[-1] > 1:
            choices.append(max(1, choices[-1] // _LEVEL_RATIO))
        return [self.length - count + 2 for count in choices]

    def suffixes(
        self,
        segments: list[Segment],
        duplicate_spans: list[Span],
        n_partitions: int = 1,
    ) -> Iterator[tuple[int, bytes, bytes]]:
        """Yield (prefix hash, suffix, location + preceding bytes) for each anchor.

        Anchors with identical context are yielded once and all recorded in ``duplicate_spans``.
        Suffixes overlap heavily, so they are buffered as offsets and yielded in partition order.
        """
        anchors = np.fromiter(
            self._distinct_anchors(segments, duplicate_spans), (np.int64, 6)
        )
        for row in np.argsort(anchors[:, 0] % n_partitions):
            prefix_hash, level, segment_idx, start, anchor, end = anchors[row].tolist()
            key, base, text = segments[segment_idx]
            suffix = bytes([level]) + text[anchor:end]
            yield prefix_hash, suffix, _LOCATION_STRUCT.pack(key, base + anchor) + text[
                start:anchor
            ]

    def _distinct_anchors(
        self, segments: list[Segment], duplicate_spans: list[Span]
    ) -> Iterator[tuple[int, ...]]:
        """Yield the prefix hash, level and segment-relative ``Anchor`` of each distinct anchor."""
        ranges = [
            (segment_idx, 0, len(text))
            for segment_idx, (_, _, text) in enumerate(segments)
        ]
        for level, prefix_size in enumerate(self.head_sizes):
            hot_ranges, tag = [], bytes([level])
            choices = self.length - prefix_size + 2
            anchors = _find_anchors_in_ranges(segments, ranges, self.length, choices)
            for segment_idx, start, anchor, end in _deduplicate_anchors(
                segments, anchors, duplicate_spans
            ):
                text = segments[segment_idx][2]
                prefix_hash = (
                    xxh3_64_intdigest(tag + text[anchor : anchor + prefix_size - 1])
                    >> 1
                )
                if choices > 1 and prefix_hash in self.crowded:
                    hot_ranges.append((segment_idx, start, end))
                else:
                    yield prefix_hash, level, segment_idx, start, anchor, end
            ranges = hot_ranges


def _find_anchors_in_ranges(
    segments: list[Segment],
    pieces: list[tuple[int, int, int]],
    length: int,
    choices: int,
) -> Iterator[Anchor]:
    """Yield the anchors in ``pieces``, a list of (segment index, start, end) byte ranges."""
    for batch in batch_by_size(pieces, lambda piece: piece[2] - piece[1], CHUNK_BYTES):
        texts = [
            segments[segment_idx][2][start:end] for segment_idx, start, end in batch
        ]
        joined = Ragged(
            np.frombuffer(b"".join(texts), np.uint8),
            lengths_to_offsets([*map(len, texts)]),
        )
        for piece_idx, start, anchor, end in find_anchors(joined, length, choices):
            segment_idx, offset, _ = batch[piece_idx]
            yield segment_idx, offset + start, offset + anchor, offset + end


def _deduplicate_anchors(
    segments: list[Segment], anchors: Iterable[Anchor], duplicate_spans: list[Span]
) -> Iterator[Anchor]:
    """Drop anchors whose context matches an earlier one, recording both in ``duplicate_spans``.

    A duplicate missed because of a hash collision passes through and is caught during the merge.
    """

    def get_context(
        segment_idx: int, start: int, anchor: int, end: int
    ) -> tuple[bytes, int]:
        return segments[segment_idx][2][start:end], anchor - start

    def to_span(segment_idx: int, start: int, anchor: int, end: int) -> Span:
        key, base, _ = segments[segment_idx]
        return key, base + start, base + end

    first_by_hash: dict[int, Anchor] = {}
    recorded: set[Anchor] = set()
    for candidate in anchors:
        context = get_context(*candidate)
        first = first_by_hash.setdefault(xxh3_64_intdigest(*context), candidate)
        if first is candidate or get_context(*first) != context:
            yield candidate
            continue
        if first not in recorded:
            recorded.add(first)
            duplicate_spans.append(to_span(*first))
        _append_or_merge_span(duplicate_spans, to_span(*candidate))


def _append_or_merge_span(spans: list[Span], span: Span) -> None:
    """Append a span, or merge it into the last span if it starts within or right after it."""
    key, start, end = span
    if spans and spans[-1][0] == key and spans[-1][1] <= start <= spans[-1][2]:
        spans[-1] = key, spans[-1][1], max(end, spans[-1][2])
    else:
        spans.append(span)


def _batch_segments_by_run(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[list[Segment]]:
    """Yield the segments for each run, splitting long texts so each window is in one segment."""
    segments, size = [], 0
    for batch in batches:
        for key, text in zip(
            batch["key"].to_pylist(), Ragged.of_texts(batch["text"]).rows()
        ):
            for base in range(0, len(text) - length + 1, _ANCHOR_CHUNK_BYTES):
                segment = text[base : base + _ANCHOR_CHUNK_BYTES + length - 1].tobytes()
                segments.append((key, base, segment))
                if (size := size + len(segment)) >= _RUN_TEXT_BYTES:
                    yield segments
                    segments, size = [], 0
    yield segments


def _build_sorted_runs(
    segments: list[Segment], strategy: _AnchorStrategy, n_partitions: int
) -> Iterator[tuple[int, bool, bytes]]:
    """Yield (partition, is_run, data), where data is an encoded run or packed duplicate spans."""
    duplicate_spans: list[Span] = []
    suffixes = strategy.suffixes(segments, duplicate_spans, n_partitions)
    for partition_id, entries in groupby(
        suffixes, lambda entry: entry[0] % n_partitions
    ):
        yield partition_id, True, front_code(entry[1:] for entry in entries)
    for data in _pack_spans(duplicate_spans):
        yield xxh3_64_intdigest(data) % n_partitions, False, data


def _find_repeats_in_group(group: list[Entry], length: int) -> Iterator[Span]:
    """Yield the repeated spans around a group of sorted suffixes with the same prefix.

    Two suffixes share the window starting ``lookback`` bytes earlier if those bytes match and every
    LCP between them covers the rest of the window. Only the outermost such windows matter, and they
    start or end at the first mismatch between neighbours in forward or reversed sort order.
    """
    forward_lcps = [0] + [lcp - 1 for lcp, _, _ in group[1:]]
    reversed_contexts = [
        payload[_LOCATION_STRUCT.size :][::-1] for _, _, payload in group
    ]
    ordered = sorted(reversed_contexts)
    lookbacks = {length - lcp for lcp in forward_lcps[1:]} | {
        *map(common_prefix, ordered, ordered[1:])
    }
    min_lookback = length - max(forward_lcps)
    nearest = {}
    farthest = {}
    for lookback in sorted(
        lookback for lookback in lookbacks if lookback >= min_lookback
    ):
        first_seen: dict[bytes, int] = {}
        for index, (lcp, context) in enumerate(zip(forward_lcps, reversed_contexts)):
            if lcp + lookback < length:
                first_seen = {}
            match_idx = (
                first_seen.setdefault(context[:lookback], index)
                if len(context) >= lookback
                else index
            )
            if match_idx < index:
                farthest[index] = farthest[match_idx] = lookback
                nearest.setdefault(index, lookback)
                nearest.setdefault(match_idx, lookback)
    for index, lookback in farthest.items():
        key, anchor = _LOCATION_STRUCT.unpack_from(group[index][2])
        yield key, anchor - lookback, anchor - nearest[index] + length


def _find_repeats_in_suffixes(
    merged: Iterator[Entry], strategy: _AnchorStrategy
) -> Iterator[Span]:
    """Scan merged suffixes for repeats, buffering only the current prefix's distinct suffixes."""
    prefix_sizes = strategy.head_sizes
    group = []
    context_counts = {}
    for entry in chain(merged, [(0, b"\0", b"")]):
        lcp, suffix, payload = entry
        if lcp < prefix_sizes[suffix[0]]:
            if len(group) > 1:
                yield from _find_repeats_in_group(group, strategy.length)
            group = []
        if lcp < len(suffix):
            context_counts = {}
        left_context = payload[_LOCATION_STRUCT.size :]
        context_counts[left_context] = occurrences = (
            context_counts.get(left_context, 0) + 1
        )
        if occurrences <= 2:
            group.append(entry)
        else:
            key, anchor = _LOCATION_STRUCT.unpack_from(payload)
            yield key, anchor - len(left_context), anchor + len(suffix) - 1


def _pack_spans(spans: Iterable[Span]) -> Iterator[bytes]:
    spans = iter(spans)
    while batch := list(islice(spans, _SPANS_PER_ROW)):
        yield np.array(batch, _SPAN_DTYPE).tobytes()


def _unpack_spans(packed: bytes) -> pa.RecordBatch:
    spans = np.frombuffer(packed, _SPAN_DTYPE)
    keys = pa.array(spans["key"].tolist(), pa.binary())
    return pa.record_batch({"key": keys, "start": spans["start"], "end": spans["end"]})


def _find_hot_prefixes(
    sample: DataFrame, strategy: _AnchorStrategy, threshold: float
) -> frozenset[int]:
    def hash_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _batch_segments_by_run(batches, strategy.length):
            prefix_hashes = [
                prefix_hash for prefix_hash, _, _ in strategy.suffixes(segments, [])
            ]
            yield pa.record_batch({"head": pa.array(prefix_hashes, pa.int64())})

    counts = map_batches(sample, hash_prefixes, "head bigint").groupBy("head").count()
    hot_prefixes = counts.where(F.col("count") > threshold).orderBy(F.desc("count"))
    return frozenset(
        hot_prefixes.limit(_MAX_HOT_PREFIXES).toArrow()["head"].to_pylist()
    )


def _divide_work(
    texts: DataFrame, length: int, max_group: int
) -> tuple[_AnchorStrategy, int]:
    """Estimate hot prefixes and the partition count from a sample. Neither affects the results."""
    fraction = min(1.0, _SAMPLES_PER_HOT_PREFIX / max_group)
    sample = materialize(texts.sample(fraction, seed=0).hint("rebalance"))
    strategy = _AnchorStrategy(length)
    for _ in strategy.head_sizes[1:]:
        if not (
            hot_prefixes := _find_hot_prefixes(sample, strategy, fraction * max_group)
        ):
            break
        strategy = replace(strategy, crowded=strategy.crowded | hot_prefixes)
    total_bytes = (sample.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / fraction
    min_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return strategy, max(min_partitions, math.ceil(total_bytes / _PARTITION_TEXT_BYTES))


def _find_repeated_ranges(texts: DataFrame, length: int, max_group: int) -> DataFrame:
    """Return possibly overlapping byte ranges (``key``, ``start``, ``end``) covering all repeats."""
    strategy, n_partitions = _divide_work(texts, length, max_group)
    strategy_bc = texts.sparkSession.sparkContext.broadcast(strategy)

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _batch_segments_by_run(batches, length):
            rows = _build_sorted_runs(segments, strategy_bc.value, n_partitions)
            for chunk in batch_by_size(rows, lambda row: len(row[2]), CHUNK_BYTES):
                partitions, is_run, data = zip(*chunk)
                columns = {
                    "part": pa.array(partitions, pa.int32()),
                    "is_run": is_run,
                    "data": data,
                }
                yield pa.record_batch(columns)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = []
        for batch in batches:
            for is_run, data in zip(
                batch["is_run"].to_pylist(), batch["data"].to_pylist()
            ):
                if is_run:
                    runs.append(read_run(data))
                else:
                    yield _unpack_spans(data)
        yield from map(
            _unpack_spans,
            _pack_spans(_find_repeats_in_suffixes(merge_runs(runs), strategy_bc.value)),
        )

    sorted_runs = map_batches(texts, sort_runs, "part int, is_run boolean, data binary")
    shuffled = sorted_runs.repartitionById(n_partitions, "part")
    return map_batches(shuffled, merge_partition, "key binary, start int, end int")


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Remove each text's sorted ranges and return the remaining content and the merged ranges."""
    kept_bytes, kept_texts, removed_spans = [], [], []
    for text, text_ranges in zip(Ragged.of_texts(texts).rows(), ranges.to_pylist()):
        spans: list[Span] = []
        for span in text_ranges or ():
            _append_or_merge_span(spans, (b"", span["start"], span["end"]))
        bounds = [
            0,
            *(bound for _, start, end in spans for bound in (start, end)),
            len(text),
        ]
        pieces = [
            text[start:end].tobytes() for start, end in zip(bounds[::2], bounds[1::2])
        ]
        kept_bytes.append(b"".join(pieces))
        kept_texts.append("".join(piece.decode(errors="ignore") for piece in pieces))
        removed_spans.append([(start, end) for _, start, end in spans])
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    return make_struct_array(
        kept=pa.array(kept_bytes, pa.binary()),
        text=pa.array(kept_texts, pa.string()),
        removed=pa.array(removed_spans, spans_type),
    )


def remove_repeats(
    documents: DataFrame,
    length: int = 400,
    text: str = "text",
    id_column: str = "doc_id",
    max_group: int = _MAX_GROUP_SIZE,
) -> DataFrame:
    """Remove every substring of at least ``length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, within or across documents, including overlapping ones. Matches are
    computed on the original input and never span a document boundary. The following columns are
    added, replacing any of the same name:

    - ``removed_spans``: the merged removed ranges, as ``start`` and ``end`` byte offsets.
    - ``kept_bytes``: the remaining bytes, concatenated.
    - ``kept_text``: the remaining text, dropping partial characters at span boundaries.

    A null text is treated as empty and stays null. IDs may be null or duplicated; a duplicate row
    counts as another occurrence of its text. ``max_group`` is the approximate maximum number of
    suffixes that a task compares with each other. It does not affect the results.
    """
    result_df, result_col = _with_removal_results(
        documents, length, text, id_column, max_group
    )
    is_changed = F.size(F.col(result_col).removed) > 0
    original_bytes = F.coalesce(F.col(text), F.lit("")).cast("binary")
    output_columns = {
        "removed_spans": F.col(result_col).removed,
        "kept_bytes": F.when(is_changed, F.col(result_col).kept).otherwise(
            original_bytes
        ),
        "kept_text": F.when(is_changed, F.col(result_col).text).otherwise(F.col(text)),
    }
    return result_df.withColumns(output_columns).drop(result_col)


def without_repeats(
    documents: DataFrame,
    length: int = 400,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Replace each document's text with its ``kept_text``, leaving other columns unchanged.

    Documents left blank by the removal are dropped; those that had no text to begin with are kept.
    """
    result_df, result_col = _with_removal_results(
        documents, length, text, id_column, _MAX_GROUP_SIZE
    )
    is_changed = F.size(F.col(result_col).removed) > 0
    kept_text = F.col(result_col).text
    remaining = result_df.where(~is_changed | kept_text.rlike(r"\S"))
    return remaining.withColumn(
        text, F.when(is_changed, kept_text).otherwise(F.col(text))
    ).drop(result_col)


def _with_removal_results(
    documents: DataFrame, length: int, text: str, id_column: str, max_group: int
) -> tuple[DataFrame, str]:
    """Add the ``_remove_ranges`` result as a column and return the DataFrame and column name."""
    if not 1 <= length <= MAX_STRING_BYTES - _LOCATION_STRUCT.size:
        raise ValueError(
            f"the length must be from 1 to {MAX_STRING_BYTES - _LOCATION_STRUCT.size} bytes"
        )
    key_col, result_col = (
        unique_column_name(documents.columns, name) for name in ("_key", "_found")
    )
    texts = documents.where(F.octet_length(text) >= length).select(
        row_key(id_column, text).alias("key"), F.col(text).alias("text")
    )
    ranges = materialize(
        _find_repeated_ranges(texts, length, max_group)
        .groupBy(F.col("key").alias(key_col))
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(result_col))
    )
    # The ranges are much smaller than the texts, so use a hash join to avoid sorting the texts.
    joined = documents.withColumn(key_col, row_key(id_column, text))
    joined = joined.join(ranges.hint("shuffle_hash"), key_col, "left").drop(key_col)
    result_schema = "kept binary, text string, removed array<struct<start:int,end:int>>"
    remove_udf = make_arrow_udf(_remove_ranges, result_schema)
    # Texts without repeats never leave the JVM.
    return (
        joined.withColumn(
            result_col,
            remove_udf(F.when(F.isnotnull(result_col), F.col(text)), result_col),
        ),
        result_col,
    )
