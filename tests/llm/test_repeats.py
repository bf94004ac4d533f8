"""Tests for merging sorted suffix runs and removing repeated substrings."""

import os
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import repeats, suffix_runs
from rowtide.llm.repeats import remove_repeats, without_repeats
from rowtide.llm.suffix_runs import front_code, merge_runs, read_run
from tests.builders import frame
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    apply_random_edits,
    generate_text,
)


def encode_and_merge_runs(runs):
    return list(
        merge_runs(
            [
                read_run(front_code((suffix, suffix[::-1]) for suffix in run))
                for run in runs
            ]
        )
    )


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=8).map(str.encode), max_size=8), max_size=9
    )
)
@settings(deadline=None)
def test_loser_tree_returns_sorted_suffixes_with_lcp_lengths(runs):
    sorted_suffixes = sorted(suffix for run in runs for suffix in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert encode_and_merge_runs(runs) == [
        (lcp, suffix, suffix[::-1]) for lcp, suffix in zip(lcp_lengths, sorted_suffixes)
    ]


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    runs = [
        [b"x" * 500 + f"{n:03}".encode() for n in range(run, 400, 8)]
        for run in range(8)
    ]
    encoded_runs = [
        read_run(front_code((suffix, b"") for suffix in run)) for run in runs
    ]
    original_common_prefix = suffix_runs.common_prefix
    compared_lengths = []

    def track_common_prefix(first, second, known_length):
        compared_lengths.append(
            original_common_prefix(first, second, known_length) - known_length
        )
        return compared_lengths[-1] + known_length

    monkeypatch.setattr(suffix_runs, "common_prefix", track_common_prefix)
    assert (
        len(list(merge_runs(encoded_runs))) == 400
        and sum(compared_lengths) < 8 * 500 + 400
    )


@given(
    st.lists(st.text("ab", max_size=90), max_size=6), st.integers(1, 30), st.randoms()
)
@settings(deadline=None, max_examples=300)
def test_anchored_suffixes_find_all_repeats_regardless_of_hot_prefixes(
    texts, length, rng
):
    texts += [
        text[rng.randint(0, 9) :] + "b" + text[: rng.randint(0, 40)] for text in texts
    ]
    segments = [(bytes([i]) * 16, 0, text.encode()) for i, text in enumerate(texts)]
    strategy = repeats._AnchorStrategy(length)
    for _ in range(2):
        hot_prefixes = {
            prefix_hash
            for prefix_hash, _, _ in strategy.suffixes(segments, [])
            if prefix_hash % 3
        }
        strategy = repeats._AnchorStrategy(length, strategy.crowded | hot_prefixes)

    spans, covered_offsets = [], [set() for _ in texts]
    runs = [
        [entry[1:] for entry in strategy.suffixes(segments[n::4], spans)]
        for n in range(4)
    ]
    spans += repeats._find_repeats_in_suffixes(
        merge_runs([read_run(front_code(r)) for r in runs]), strategy
    )
    for key, start, end in spans:
        covered_offsets[key[0]].update(range(start, end))
    expected = brute_force.find_repeated_spans(texts, length)
    assert covered_offsets == [
        {offset for span in expected_spans for offset in range(*span)}
        for expected_spans, _ in expected
    ]


@pytest.mark.parametrize("length, max_group", [(400, 2000), (9, 3)])
def test_matches_brute_force_with_edge_cases_and_frequent_passage(
    spark, length, max_group
):
    passage = generate_text(0, 90, "é ñu 岚 ka lo mi")
    long_text = generate_text(1, 30_000)
    texts = [
        f"{generate_text(n, n)} {passage if n % 3 == 0 else ''} {generate_text(-n, 40)}"
        for n in range(2, 60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 1, 150),
        "a" * 400,
        "b" * 401,
        "xy" * 3000,
    ]
    result_df = remove_repeats(documents(spark, texts), length, max_group=max_group)
    actual = collect_ordered_by_id(result_df, "removed_spans", "kept_bytes", "_key")
    assert actual == [
        ([{"start": start, "end": end} for start, end in spans], kept_bytes, "theirs")
        for spans, kept_bytes in brute_force.find_repeated_spans(texts, length)
    ]


def test_frequent_passage_does_not_exceed_max_group_size(spark):
    rng = random.Random(0)
    passage = generate_text(0, 100)
    padding = [rng.randbytes(200).hex() for _ in range(600)]
    texts = [
        f"{before}{passage}{after}"
        for before, after in zip(padding[::2], padding[1::2])
    ]
    df = frame(spark, [(bytes(16), text) for text in texts], "key binary, text string")
    strategy, _ = repeats._divide_work(df, 400, max_group=20)
    suffixes = strategy.suffixes([(bytes(16), 0, text.encode()) for text in texts], [])
    assert max(Counter(prefix_hash for prefix_hash, _, _ in suffixes).values()) <= 20


def test_suffix_sort_has_bounded_peak_memory(spark, monkeypatch):
    batch_funcs = []
    monkeypatch.setattr(
        repeats, "_divide_work", lambda *_: (repeats._AnchorStrategy(250), 50)
    )
    monkeypatch.setattr(
        repeats, "map_batches", lambda df, func, _: batch_funcs.append(func) or df
    )
    repeats._find_repeated_ranges(frame(spark, [], "part int"), 250, max_group=2000)
    texts = [random.Random(n).randbytes(2000).hex() for n in range(2000)]
    batch = pa.record_batch({"key": [bytes(16)] * len(texts), "text": texts})

    tracemalloc.start()
    try:
        output_sizes = [runs.nbytes for runs in batch_funcs[0](iter([batch]))]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 * batch.nbytes
    assert max(output_sizes) < 1 << 20 and sum(output_sizes) > batch.nbytes


def test_hash_collision_marks_only_exact_duplicates(monkeypatch):
    monkeypatch.setattr(repeats, "xxh3_64_intdigest", lambda *_: 0)
    texts = [b"same", b"else", b"same", b"else"]
    duplicate_spans = []
    segments = [(bytes([i]) * 16, 0, text) for i, text in enumerate(texts)]
    emitted_suffixes = [
        suffix[1:]
        for _, suffix, _ in repeats._AnchorStrategy(4).suffixes(
            segments, duplicate_spans
        )
    ]
    assert [(key[0], start, end) for key, start, end in duplicate_spans] == [
        (0, 0, 4),
        (2, 0, 4),
    ]
    assert sorted(map(b"else".endswith, emitted_suffixes)) == [False, True, True]


def test_removal_respects_character_boundaries_and_drops_emptied_documents(spark):
    texts = ["1é-same-é2", "3ĩ-same-è4", "twice over", "twice over", "no id", None]
    df = documents(spark, texts, ids=[0, 0, 1, 1, None, 2])
    deduplicated_df = without_repeats(df, length=6)
    assert deduplicated_df.columns == df.columns
    assert Counter(collect_ordered_by_id(deduplicated_df, "text")) == Counter(
        ["12", "34", "no id", None]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
