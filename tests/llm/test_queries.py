"""Tests for the built-in queries and the corpus pipeline, using sample tables and synthetic cases."""

import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from rowtide.llm import queries
from rowtide.llm.piece_model import resolve_tokenizer_path
from rowtide.scratch import materialize
from tests.builders import frame, read_stored_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_ordered_by_id,
    documents,
    apply_random_edits,
    generate_text,
)


@pytest.fixture(scope="module")
def folder(sample_data):
    return f"{sample_data}/sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    return [
        row["text"]
        for row in sorted(
            read_stored_rows(folder, "documents"), key=lambda r: r["doc_id"]
        )
    ]


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )


def test_toxicity_on_held_out_documents(spark, sample_data):
    larger_dataset_dir = f"{sample_data}/sf0.01"
    predictions_df = queries.toxicity_scores(spark, larger_dataset_dir).join(
        queries.table(spark, larger_dataset_dir, "labels"), "doc_id"
    )
    pairs = collect_ordered_by_id(
        predictions_df.where("held_out"), "predicted", "toxic"
    )
    true_positives = pairs.count((1, 1))
    misclassified = pairs.count((0, 1)) + pairs.count((1, 0))
    assert true_positives >= max(1, 3 * misclassified)


def test_languages_of_held_out_documents(spark, folder):
    labeled_df = queries.table(spark, folder, "documents")
    predictions_df = (
        queries.document_languages(spark, folder)
        .where("held_out")
        .join(labeled_df, "doc_id")
    )
    is_correct = collect_ordered_by_id(
        predictions_df, F.col("lang") == F.col("lang_pred")
    )
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_benchmark_overlap(spark, folder, texts):
    benchmark_items = [
        (row["item_id"], row["text"]) for row in read_stored_rows(folder, "benchmark")
    ]
    result_df = queries.benchmark_overlap(spark, folder)
    assert collect_ordered_by_id(result_df, *result_df.columns[1:]) == [
        (
            n_words,
            len(matches),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(matches),
        )
        for n_words, matches, ids in brute_force.contamination(
            texts, benchmark_items, 10
        )
    ]


def test_page_articles(spark, folder):
    articles = collect_ordered_by_id(
        queries.page_articles(spark, folder), "text", "n_chars"
    )
    assert len(articles) == len(read_stored_rows(folder, "pages"))
    assert all(
        0 < len(text) == n_chars and "©" not in text for text, n_chars in articles
    )


def test_similar_documents(spark, folder, texts, losing_executors):
    shingle_sets = [brute_force.shingles(text, 4) for text in texts]
    components = brute_force.connected_components(
        len(shingle_sets), brute_force.find_jaccard_pairs(shingle_sets, "0.85")
    )
    actual = collect_ordered_by_id(
        queries.similar_documents(spark, folder), "n_shingles", "component_id"
    )
    assert actual == list(zip(map(len, shingle_sets), components))


def test_similar_embeddings(spark, folder):
    vectors = np.array(
        [row["embedding"] for row in read_stored_rows(folder, "embeddings")]
    )
    link_counts = collect_ordered_by_id(
        queries.similar_embeddings(spark, folder), "n_links"
    )
    assert len(link_counts) == len(vectors)
    assert sum(link_counts) == 2 * len(brute_force.find_cosine_pairs(vectors, 0.95))


def test_piece_ids_and_counts(spark, folder, texts, pieces):
    expected = pieces.encode(texts)
    actual = collect_ordered_by_id(
        queries.piece_ids(spark, folder), "ids", "n_tokens", "round_trips"
    )
    assert actual == [(ids, len(ids), True) for ids in expected]
    counts_df = queries.document_token_counts(spark, folder)
    assert collect_ordered_by_id(counts_df, "n_tokens") == list(map(len, expected))


def test_stored_token_ids(spark, folder, texts, losing_executors):
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_BPE))
    start = 0
    expected = []
    for text in texts:
        ids = [*reference.encode(text, add_special_tokens=False).ids, 0]
        expected.append(
            (
                start,
                len(ids),
                zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)),
            )
        )
        start += len(ids)
    stored_df = queries.stored_token_ids(spark, folder)
    assert (
        collect_ordered_by_id(stored_df, "start", "n_tokens", "ids_crc32") == expected
    )


def test_repeated_bytes(spark, folder, texts, losing_executors):
    result_df = queries.repeated_bytes(spark, folder)
    assert collect_ordered_by_id(result_df, *result_df.columns[1:]) == [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(
            texts, brute_force.find_repeated_spans(texts, 400)
        )
    ]


def write_corpus(spark, folder, texts, labels, benchmark_items, ids=None):
    docs_df = documents(spark, texts, ids).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    frame(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    frame(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_removes_only_its_target_documents(spark, location, pieces):
    clean_texts = [generate_text(n, 80) for n in range(60)]
    passage = generate_text(100, 55)
    benchmark_item = generate_text(101, 12)
    toxic_texts = [f"{generate_text(n, 9)} idiot" for n in range(20)]
    injected_texts = [
        clean_texts[0],
        apply_random_edits(clean_texts[1], 0, 1),
        f"{generate_text(102, 60)}|{passage}",
        passage,
        f"Q: {benchmark_item}",
    ]
    texts = [*clean_texts, *toxic_texts, *injected_texts, None, "", clean_texts[2]]
    labels = [(n, int(n >= 60)) for n in range(80)]
    write_corpus(
        spark, location, texts, labels, [(1, benchmark_item)], ids=[*range(87), 2]
    )

    docs_df = original_df = queries.table(spark, location, "documents")
    remaining_ids = sorted([*range(87), 2])
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(60, 80), [80, 81, 2], [83], [84]]
    ):
        docs_df = materialize(stage(spark, docs_df, location))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert (
            docs_df.dtypes == original_df.dtypes
            and collect_ordered_by_id(docs_df, "doc_id") == remaining_ids
        )
    expected_texts = [*clean_texts, f"{generate_text(102, 60)}|", None, ""]
    assert collect_ordered_by_id(docs_df, "text", "n_chars") == [
        (t, t if t is None else len(t)) for t in expected_texts
    ]
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, location)
    assert collect_ordered_by_id(encoded_df, "ids") == [
        pieces.encode(text or "") for text in expected_texts
    ]


def test_drop_near_duplicates_frees_scratch_space_for_later_stages(
    spark, location, monkeypatch
):
    monkeypatch.setattr("rowtide.scratch._shared_folder", lambda _: location)
    texts = [apply_random_edits(generate_text(n // 2, 5000), n, 1) for n in range(20)]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, documents(spark, texts), location
    )
    stored_bytes = sum(
        file.stat().st_size for file in Path(location).rglob("*.parquet")
    )
    assert 0 < stored_bytes < 0.05 * sum(map(len, texts))
    assert collect_ordered_by_id(deduplicated_df, "doc_id") == list(range(0, 20, 2))


def test_pipeline_handles_empty_corpus(spark, location):
    write_corpus(spark, location, [], [], [])
    assert corpus_pipeline.run(spark, location).collect() == []
