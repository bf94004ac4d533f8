"""A toxicity classifier that mitigates identity-term bias with counterfactual logit pairing.

Abusive text often names its target, so a naive classifier learns that the identity term itself is
toxic. Here, labelled sentences that mention a group are paired with counterfactuals that mention
another, and any difference in score is penalized (Garg et al., "Counterfactual Fairness in Text
Classification through Robustness", 2019).

The model is a logistic regression on unigrams, word prefixes and bigrams. Spark selects features
and builds the feature matrix from a bounded sample, on which the weights are then fitted. Scoring
is a single pass over full texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.batches import (
    CHUNK_BYTES,
    Ragged,
    find_sorted,
    map_batches,
    run_starts,
    make_text_udf,
    unique_column_name,
)
from rowtide.llm.identity_terms import IDENTITY_TERMS, TermSwapper
from rowtide.llm.paired_logistic import SparseMatrix, fit_paired_logistic, sigmoid
from rowtide.llm.words import (
    PREFIX_BYTE_MASKS,
    SPLIT_AT_PUNCTUATION,
    Words,
    combine_hashes,
    uint64_windows,
    mix64,
)
from rowtide.scratch import materialize

_PREFIX_LENGTHS = range(4, 9)
_FILTER_BITS = 20
_CANDIDATES_PER_FEATURE = 64
_SWAPS_PER_TEXT = 2


def _extract_features(texts: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and hash of every feature occurrence, one feature type at a time."""
    words = Words.of(texts, SPLIT_AT_PUNCTUATION)
    word_hashes = words.hashes()
    row_ids = word_hashes.owners
    hashes = word_hashes.values
    yield row_ids, hashes
    is_bigram = row_ids[1:] == row_ids[:-1]
    yield row_ids[1:][is_bigram], combine_hashes(hashes[:-1], hashes[1:])[is_bigram]
    prefixes = uint64_windows(words.data)[words.starts]
    lengths = words.lengths
    for prefix_length in _PREFIX_LENGTHS:
        eligible = np.flatnonzero(lengths >= prefix_length)
        row_ids = row_ids[eligible]
        prefixes = prefixes[eligible]
        lengths = lengths[eligible]
        yield row_ids, mix64(prefixes & PREFIX_BYTE_MASKS[prefix_length])


@dataclass(frozen=True)
class Vocabulary:
    """The sorted hashes of the selected features."""

    hashes: np.ndarray

    @cached_property
    def _may_hold(self) -> np.ndarray:
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[self.hashes >> 64 - _FILTER_BITS] = True
        return table

    def inputs(self, texts: Ragged) -> SparseMatrix:
        """Return a sparse text-by-feature matrix of ``log1p`` counts."""
        coords = []
        for row_ids, hashes in _extract_features(texts):
            candidates = np.flatnonzero(
                self._may_hold[(hashes >> 64 - _FILTER_BITS).view(np.int64)]
            )
            columns = find_sorted(self.hashes, hashes[candidates])
            coords.append((row_ids[candidates] << 32 | columns)[columns >= 0])
        coords, counts = np.unique(np.concatenate(coords), return_counts=True)
        return SparseMatrix(coords >> 32, coords & 0xFFFFFFFF, np.log1p(counts))


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def score_texts(self, texts: Ragged) -> pa.Array:
        rows, columns, values = self.vocabulary.inputs(texts)
        logits = (
            np.bincount(rows, self.weights[columns] * values, texts.n_rows) + self.bias
        )
        return pa.array(sigmoid(logits))

    def score(self, text: Column | str) -> Column:
        """Return each full text's toxicity probability. Null or empty text scores below 0.5."""
        return make_text_udf(self.score_texts, "double")(text)

    def drop_toxic(
        self, documents: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the documents that score below ``threshold``, with their columns unchanged."""
        score_col = unique_column_name(documents.columns, "_score")
        return (
            documents.withColumn(score_col, self.score(text_col))
            .where(F.col(score_col) < threshold)
            .drop(score_col)
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    n_features: int = 2048,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    l1: float = 0.2,
    l2: float = 0.05,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` is labelled 0 or 1 in ``labels.toxic``.

    Uses at most ``max_examples`` labelled ids, sampled by hash, and at most ``n_features``
    features. These two limits bound all collected and broadcast data. ``counterfactual_weight``
    scales the penalty on the squared logit difference when ``identity_terms`` are swapped.

    Null ids and labels are skipped, and null text is treated as empty. An id with multiple labels
    is toxic if any label is 1, and an id with multiple texts uses ``max(text)``. If the training
    set is empty or has no toxic examples, every text scores below 0.5. Other columns are ignored.
    """
    sampled_labels = (
        labels.where(F.isnotnull("doc_id") & F.col("toxic").cast("int").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    examples = examples.drop("doc_id")
    candidates = _select_candidate_features(
        examples, _CANDIDATES_PER_FEATURE * n_features
    )
    ranked_hashes = _select_informative_features(examples, candidates, n_features)
    vocabulary = Vocabulary(np.sort(ranked_hashes))
    inputs, targets, differences = _build_training_data(
        examples, vocabulary, TermSwapper(identity_terms)
    )
    # Fit the most informative features first, so weaker ones pick up fewer spurious correlations.
    ranks = np.argsort(ranked_hashes)
    inputs, differences = (
        matrix._replace(columns=ranks[matrix.columns])
        for matrix in (inputs, differences)
    )
    weights, bias = fit_paired_logistic(
        inputs, targets, differences, len(ranks), counterfactual_weight, l1, l2
    )
    is_nonzero = weights[ranks] != 0
    return ToxicityModel(
        Vocabulary(vocabulary.hashes[is_nonzero]), weights[ranks][is_nonzero], bias
    )


def _iter_labelled_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Ragged, np.ndarray]]:
    for batch in batches:
        labels = batch["toxic"].to_numpy()
        for texts in Ragged.of_texts(batch["text"]).portions(CHUNK_BYTES):
            yield texts, labels[: texts.n_rows]
            labels = labels[texts.n_rows :]


def _select_candidate_features(examples: DataFrame, limit: int) -> Vocabulary:
    """Select the features with the highest document frequency among toxic examples."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, _ in _iter_labelled_chunks(batches):
            row_ids, hashes = map(np.concatenate, zip(*_extract_features(texts)))
            _, unique_idx = np.unique(
                combine_hashes(hashes, row_ids.view(np.uint64)), return_index=True
            )
            hashes, doc_freqs = np.unique(hashes[unique_idx], return_counts=True)
            yield pa.record_batch({"hash": hashes.view(np.int64), "holders": doc_freqs})

    partial_counts = examples.where("toxic = 1").transform(
        map_batches, count_doc_freqs, "hash bigint, holders bigint"
    )
    counts = partial_counts.groupBy("hash").agg(F.sum("holders").alias("holders"))
    top_features = counts.orderBy(F.desc("holders"), "hash").limit(limit).toArrow()
    return Vocabulary(np.sort(top_features["hash"].to_numpy().view(np.uint64)))


def _select_informative_features(
    examples: DataFrame, candidates: Vocabulary, limit: int
) -> np.ndarray:
    """Return the top candidates by mutual information with the label, in descending order."""
    broadcast_candidates = examples.sparkSession.sparkContext.broadcast(candidates)
    # An extra feature, present in every text, counts the texts in each class.
    width = len(candidates.hashes) + 1

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * width, np.int64)
        for texts, labels in _iter_labelled_chunks(batches):
            rows, columns, _ = broadcast_candidates.value.inputs(texts)
            np.add.at(
                counts,
                np.append(labels[rows] * width + columns, (labels + 1) * width - 1),
                1,
            )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "holders": counts[counts > 0]}
        )

    grouped = map_batches(
        examples, count_doc_freqs, "slot bigint, holders bigint"
    ).groupBy("slot")
    slots, counts = (
        column.to_numpy() for column in grouped.sum("holders").toArrow().columns
    )
    doc_freqs, class_totals = np.hsplit(
        np.bincount(slots, counts, 2 * width).reshape(2, -1), [-1]
    )
    mutual_info = np.zeros(width - 1)
    for observed in (doc_freqs, class_totals - doc_freqs):
        expected = observed.sum(axis=0) * class_totals / max(class_totals.sum(), 1)
        ratio = np.divide(
            observed, expected, np.ones(observed.shape), where=observed > 0
        )
        mutual_info += (observed * np.log(ratio)).sum(axis=0)
    return candidates.hashes[np.argsort(-mutual_info, kind="stable")[:limit]]


def _build_training_data(
    examples: DataFrame, vocabulary: Vocabulary, swapper: TermSwapper
) -> tuple[SparseMatrix, np.ndarray, SparseMatrix]:
    """Return the feature matrix, labels and feature differences of counterfactual sentence pairs."""
    term_hashes = (
        Words.of(Ragged.of_texts([*swapper.alternatives]), SPLIT_AT_PUNCTUATION)
        .hashes()
        .values
    )

    def to_record_batch(matrix: SparseMatrix, labels: np.ndarray) -> pa.RecordBatch:
        list_columns = {
            name: Ragged.of_owners(entries, matrix.rows, len(labels)).to_lists()
            for name, entries in (
                ("columns", matrix.columns),
                ("values", matrix.values),
            )
        }
        return pa.record_batch({"label": labels, **list_columns}).cast(schema)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, labels in _iter_labelled_chunks(batches):
            yield to_record_batch(vocabulary.inputs(texts), labels)
            row_ids, word_hashes = next(_extract_features(texts))
            row_ids = row_ids[np.isin(word_hashes, term_hashes)]
            matched_texts = (
                texts.take(row_ids[run_starts(row_ids)]).to_binary().to_pylist()
            )
            originals = [
                swapper.mentions(text.decode(errors="replace"))
                for text in matched_texts
            ]
            for variant in range(_SWAPS_PER_TEXT if originals else 0):
                swapped = [swapper.swap(sentences, variant) for sentences in originals]
                before, after = (
                    vocabulary.inputs(Ragged.of_texts(x)) for x in (originals, swapped)
                )
                yield to_record_batch(before.minus(after), np.full(len(originals), -1))

    def to_matrix(table: pa.Table) -> SparseMatrix:
        columns, values = (Ragged.of_lists(table[i].combine_chunks()) for i in (1, 2))
        return SparseMatrix(columns.owners, columns.values, values.values)

    schema = pa.schema(
        {
            "label": pa.int32(),
            "columns": pa.list_(pa.int32()),
            "values": pa.list_(pa.float32()),
        }
    )
    features = map_batches(
        examples, featurize, "label int, columns array<int>, values array<float>"
    )
    table = features.toArrow()
    labels = table["label"].to_numpy()
    inputs = to_matrix(table.filter(labels >= 0))
    differences = to_matrix(table.filter(labels < 0))
    return inputs, labels[labels >= 0], differences
