"""Tests for benchmark contamination detection."""

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.batches import Ragged
from rowtide.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from rowtide.llm.words import SPLIT_AT_PUNCTUATION, Words
from tests.builders import frame
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
)

TEXTS = st.lists(st.none() | st.text("aAb é,\n", max_size=60), min_size=1, max_size=6)
BENCHMARK_SCHEMA = "item_id bigint, text string"


def build_index(items, window):
    ids = pa.array(map(str, range(len(items))), pa.string())
    return BenchmarkIndex(ids, Ragged.of_texts(items), window)


def search_index(texts, items, window):
    matches = build_index(items, window).search(Ragged.of_texts(texts))
    return [tuple(row.values()) for row in matches.to_pylist()]


@given(TEXTS, TEXTS, st.integers(1, 5))
@settings(deadline=None, max_examples=200)
def test_search_matches_brute_force(texts, items, window):
    expected = brute_force.contamination(texts, list(enumerate(items)), window)
    assert search_index(texts, items, window) == expected


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    original_hashes = Words.hashes
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda words: Ragged(original_hashes(words).values * 0, words.offsets),
    )
    assert search_index(["a b c d"], ["b c", "c x"], 2) == [(4, [1, 2], ["0"])]


def test_shift_table_skips_most_positions_in_clean_text():
    (table,) = build_index([generate_text(1, 200)], 10).tables
    hashes = Words.of(
        Ragged.of_texts([generate_text(2, 20_000)]), SPLIT_AT_PUNCTUATION
    ).hashes()
    assert len(table.stops(hashes.values)) < 400


@pytest.mark.parametrize(
    "template",
    [generate_text(5, 60) + " {0}", "what is the sum of {0} and one in digits"],
    ids=["shared prompt", "shared ends"],
)
def test_search_memory_is_bounded_for_templated_items(template):
    items = [template.format(number) for number in range(1000)]
    index = build_index(items, 10)
    texts = [" ".join(items[:300])]
    tracemalloc.start()
    matches = index.search(Ragged.of_texts(texts))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 5 << 20
    ((_, hit_words, item_ids),) = brute_force.contamination(
        texts, list(enumerate(items)), 10
    )
    assert matches[0]["hit_words"].as_py() == hit_words
    assert sorted(matches[0]["item_ids"].as_py()) == item_ids


@pytest.mark.parametrize("max_bytes", [1 << 20, 350])
def test_handles_edge_cases_with_single_or_chunked_broadcast(spark, max_bytes):
    passage = generate_text(3, 30)
    items = [
        (2, passage),
        (10, passage),
        (10, passage),
        (None, "Repeated, row"),
        (4, None),
        (5, "…"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(4, 120_000)} {passage.upper()}",
        passage[:40],
        passage[40:],
    ]
    docs_df = documents(spark, texts)
    benchmark_df = frame(spark, items, BENCHMARK_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df, max_broadcast_bytes=max_bytes)
    expected = [
        (*row, bool(row[1]), "theirs")
        for row in brute_force.contamination(texts, items, 10)
    ]
    assert (
        collect_ordered_by_id(
            result_df, "n_words", "hit_words", "item_ids", "contaminated", "_found"
        )
        == expected
    )


def test_drops_contaminated_rows_and_handles_empty_inputs(spark):
    docs_df = documents(spark, ["a b", "c", None])
    empty_benchmark_df = frame(spark, [], BENCHMARK_SCHEMA)
    benchmark_df = frame(spark, [(1, "A b")], BENCHMARK_SCHEMA)
    assert collect_ordered_by_id(
        drop_contaminated(docs_df, empty_benchmark_df), "text"
    ) == ["a b", "c", None]
    assert collect_ordered_by_id(drop_contaminated(docs_df, benchmark_df), "text") == [
        "c",
        None,
    ]
    assert drop_contaminated(docs_df, benchmark_df).schema == docs_df.schema
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []
