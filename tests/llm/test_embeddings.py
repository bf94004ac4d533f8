"""Tests for binary quantization and near-duplicate detection of embeddings."""

import math
from collections import Counter
from itertools import chain

import numpy as np
import pytest

from rowtide.llm.binary_codes import QuantizedVectors, normalize_rows
from rowtide.llm.embeddings import find_near_duplicate_vectors
from tests.builders import frame
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import collect_ordered_by_id, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors_with_similarity(unit_vectors, cosine, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("dimensions, cosine", [(64, 0.95), (20, 0.3)])
def test_cosine_estimates_are_unbiased_and_match_reported_error(dimensions, cosine):
    rng = np.random.default_rng(0)
    base_vector = np.eye(dimensions)[:1]
    pair = np.vstack(
        [base_vector, make_vectors_with_similarity(base_vector, cosine, rng)]
    )
    codes = [QuantizedVectors.of(pair, seed) for seed in range(400)]
    z_scores = np.array(
        [(code.estimates()[0, 1] - cosine) / code.errors(cosine)[0] for code in codes]
    )
    assert (
        abs(z_scores.mean()) < 0.15
        and 0.85 < z_scores.std() < 1.1
        and abs(z_scores).max() < 4
    )


def test_error_bounds_prune_unrelated_pairs():
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((500, 64)))
    left, _ = QuantizedVectors.of(unit_vectors, 0).undecided_pairs(0.95, 4.0)
    assert len(left) < 5


@pytest.mark.parametrize("tile_rows", [512, 60])
def test_links_match_brute_force_with_large_cluster(spark, tile_rows):
    rng = np.random.default_rng(1)
    unrelated = normalize_rows(rng.standard_normal((400, 48)))
    duplicates = np.repeat(unrelated[:1], 100, axis=0)
    cluster = np.vstack(
        [
            duplicates[:5],
            *(
                make_vectors_with_similarity(duplicates, c, rng)
                for c in (0.999, 0.995, 0.985)
            ),
        ]
    )
    above_threshold = make_vectors_with_similarity(unrelated[1:80], 0.97, rng)
    below_threshold = make_vectors_with_similarity(unrelated[80:160], 0.9499, rng)
    vectors = np.vstack(
        [
            unrelated,
            cluster,
            above_threshold * 7,
            make_vectors_with_similarity(above_threshold, 0.96, rng),
            below_threshold,
            above_threshold[:9],
        ]
    )
    links = brute_force.find_cosine_pairs(vectors, 0.95)
    link_counts = Counter(chain(*links))
    components = brute_force.connected_components(len(vectors), links)
    df = frame(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    # The default recall could miss one of the 46,000 links, so raise it for an exact comparison.
    result_df = find_near_duplicate_vectors(df, recall=1 - 1e-8, tile_rows=tile_rows)
    actual = collect_ordered_by_id(result_df, "n_links", "component_id", "kept")
    assert actual == [
        (link_counts[vec_id], component_id, component_id == vec_id)
        for vec_id, component_id in enumerate(components)
    ]


def test_meets_recall_at_threshold_with_many_small_cells(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [base_vectors, make_vectors_with_similarity(base_vectors, 0.9501, rng)]
    )
    result_df = find_near_duplicate_vectors(
        frame(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA), cell_rows=1
    )
    true_link_count = len(brute_force.find_cosine_pairs(vectors, 0.95))
    assert (
        0.99
        <= sum(collect_ordered_by_id(result_df, "n_links")) / 2 / true_link_count
        <= 1
    )


def test_invalid_vectors_have_no_links_and_all_rows_are_preserved(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    rows += [(30, [1.0, -1.0]), (30, [1.0, -1.0]), (None, [2.0, -2.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22]]
    expected += [
        (20, 1, 20, True),
        (21, 1, 20, False),
        *[(30, 2, 30, True)] * 2,
        (None, 2, 30, False),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(frame(spark, rows, EMBEDDING_SCHEMA))
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(frame(spark, [], EMBEDDING_SCHEMA)).collect() == []
    )
