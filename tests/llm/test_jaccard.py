"""Tests for the Jaccard similarity join and its R-tree index."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm import tiles
from rowtide.llm.count_tree import CountTree
from rowtide.llm.jaccard import JaccardJoin
from rowtide.operators import skew
from rowtide.session import using
from tests.builders import frame
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    apply_random_edits,
    generate_text,
)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize("n_points", [0, 1, 2, 5, 150])
def test_count_tree_returns_exactly_the_pairs_meeting_weighted_jaccard_threshold(
    n_points,
):
    rng = np.random.default_rng(n_points)
    cells = rng.integers(3, size=n_points)
    counts = rng.poisson(5, (n_points, 8))
    candidate_batches = CountTree(cells, counts.astype(np.uint16)).possible_pairs(
        Fraction(3, 4)
    )
    assert sorted(
        tuple(sorted(pair)) for batch in candidate_batches for pair in zip(*batch)
    ) == [
        (a, b)
        for a, b in combinations(range(n_points), 2)
        if cells[a] == cells[b]
        and 4 * counts[[a, b]].min(0).sum() >= 3 * counts[[a, b]].max(0).sum()
    ]


@pytest.mark.parametrize(
    "width, threshold, tile_rows", [(4, "0.85", 1000), (5, "0.8", 6), (2, "0.5", 40)]
)
def test_links_and_components_match_brute_force(spark, width, threshold, tile_rows):
    rng = random.Random(0)
    footer = generate_text(0, 40)
    subset_size = int(20 * Fraction(threshold))
    originals = [
        generate_text(seed, size)
        for seed, size in enumerate([17, 66, 68, 258, 90_000], start=1)
    ]
    texts = [
        apply_random_edits(text, n, n % 4) for text in originals[:4] for n in range(8)
    ]
    texts += [
        apply_random_edits(originals[3], n, rng.randint(1, 7)) for n in range(100, 160)
    ]
    texts += [f"{generate_text(seed, seed % 9)} {footer}" for seed in range(10, 40)]
    texts += [make_numbered_words(shift, 100 + shift) for shift in range(0, 60, 6)]
    texts += [
        *EDGE_CASE_TEXTS,
        "REPEATED\trow",
        "É",
        "é",
        originals[4],
        apply_random_edits(originals[4], 0, 900),
    ]
    texts += ["one shingle", "one shingle more"]
    # Add pairs exactly at the threshold, whose first shared shingle can be at any position.
    for start in range(2000, 22_000, 50):
        texts += [
            make_numbered_words(start, start + width - 1 + size)
            for size in (20, subset_size)
        ]
    rng.shuffle(texts)
    shingle_sets = [brute_force.shingles(text, width) for text in texts]
    links = brute_force.find_jaccard_pairs(shingle_sets, threshold)

    join = JaccardJoin(
        documents(spark, texts), width, float(threshold), tile_rows=tile_rows
    )
    expected = zip(
        map(len, shingle_sets),
        brute_force.connected_components(len(shingle_sets), links),
    )
    assert collect_ordered_by_id(
        join.components(), "n_shingles", "component_id"
    ) == list(expected)
    representatives = {
        doc_id: shingle_sets.index(shingles)
        for doc_id, shingles in enumerate(shingle_sets)
        if shingles
    }
    assert dict(join.membership().collect()) == representatives
    representative_links = [
        (a, b, similarity)
        for (a, b), similarity in links.items()
        if (representatives[a], representatives[b]) == (a, b)
    ]
    assert sorted(map(tuple, join.links().collect())) == sorted(representative_links)


def test_tiling_skips_only_pairs_within_large_components(spark):
    components = [0] * 30 + [30] * 12 + [42, 42, 44]
    rows = [(1, *row) for row in enumerate(components)] + [
        (2, node, 0) for node in range(30)
    ]
    members_df = frame(spark, rows, "cell bigint, node bigint, component bigint")
    assignments = tiles.build_unlinked_tile_pairs(
        members_df, "component", F.lit(0.2)
    ).collect()
    pair_counts = Counter(
        (a.node, b.node)
        for a in assignments
        for b in assignments
        if a.task == b.task and a.partner == b.tile and a.node < b.node
    )
    cross_component_pairs = [
        (a, b) for a, b in combinations(range(45), 2) if components[a] != components[b]
    ]
    assert pair_counts == Counter([*cross_component_pairs, (42, 43)]) and {
        row.cell for row in assignments
    } == {1}


def test_texts_sharing_only_short_word_sequences_are_not_candidates(spark):
    rng = random.Random(0)
    short_words = "a an of to in is it on at by as or if we he so".split()

    def generate_word():
        return (
            rng.choice(short_words)
            if rng.random() < 0.6
            else f"w{rng.randrange(10**9)}"
        )

    texts = [" ".join(generate_word() for _ in range(3000)) for _ in range(150)]
    assert JaccardJoin(documents(spark, texts), 4, 0.85)._cells().count() == 0


def test_long_texts_sharing_a_passage_with_one_document_fetch_no_shingle_sets(spark):
    passages = [
        make_numbered_words(10**12 + 20 * n, 10**12 + 20 * (n + 1)) for n in range(30)
    ]
    texts = [
        f"{generate_text(n, 3000)} {passage}" for n, passage in enumerate(passages)
    ]
    texts.insert(0, " ".join([generate_text(99, 2400), *passages]))
    df = frame(spark, enumerate(texts), "doc_id bigint, text string").coalesce(1)
    join = JaccardJoin(df, 4, 0.85, tile_rows=40)
    assert join._sets.count() == 0 and join._cells().count() <= 1
    assert collect_ordered_by_id(join.components(), "component_id") == list(
        range(len(texts))
    )


def test_detects_boilerplate_across_arrow_batches(spark):
    texts = [
        f"{make_numbered_words(0, 5)} {make_numbered_words(100 * n, 100 * n + 20)}"
        for n in range(1, 7)
    ]
    with using(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        with JaccardJoin(documents(spark, texts).coalesce(1), width=5) as join:
            assert join._shingle_order().counts.tolist() == [6]


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    texts = [
        text,
        text,
        apply_random_edits(text, 0, 1),
        text,
        other_text,
        generate_text(3, 9),
        None,
        "",
    ]
    df = documents(spark, texts, ids=[4, 4, 9, None, 9, None, 5, 6])
    deduplicated_df = JaccardJoin(df).deduplicated()
    assert deduplicated_df.columns == df.columns
    assert collect_ordered_by_id(deduplicated_df, "doc_id", "text") == [
        (4, text),
        (5, None),
        (6, ""),
        (9, other_text),
        (None, texts[5]),
    ]


@pytest.mark.parametrize("words, most_passing", [(1, 1000), (1024, 60)])
def test_bitmap_filter_split_preserves_rows_and_limits_false_positives(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr(skew, "_BITMAP_WORDS", words)
    df = spark.range(1000).withColumns({"_word": F.lit(0), "_bits": F.lit(0)})
    candidate_ids, unmatched_ids = (
        collect_ordered_by_id(split_df, "id")
        for split_df in skew.split_by_bitmap_filter(df, spark.range(50), "id")
    )
    assert candidate_ids[:50] == list(range(50)) and len(candidate_ids) <= most_passing
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))


def test_large_sets_link_at_threshold_when_longest_shingles_differ(spark):
    texts = []
    for start, size in enumerate([200, 1100, 2000, 4400], start=1):
        shared_text = make_numbered_words(
            start * 10_000, start * 10_000 + size * 17 // 20
        )
        unique_text = make_numbered_words(
            start * 10**12, start * 10**12 + size * 3 // 20
        )
        texts += [shared_text, f"{shared_text} {unique_text}"]
    components_df = JaccardJoin(documents(spark, texts), 1, 0.85).components()
    assert collect_ordered_by_id(components_df, "component_id") == [
        0,
        0,
        2,
        2,
        4,
        4,
        6,
        6,
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []
