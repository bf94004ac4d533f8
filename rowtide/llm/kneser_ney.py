"""Interpolated Kneser-Ney character models, trained with Spark and stored in sorted hash arrays.

An n-gram packs up to four 16-bit symbols into one integer, with the last symbol in the low bits.
A bit mask therefore drops the first symbol, and a right shift extracts the context.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.llm.batches import (
    CHUNK_BYTES,
    Ragged,
    find_sorted,
    map_batches,
    lengths_to_offsets,
    run_starts,
)
from rowtide.llm.words import mix64
from rowtide.scratch import create_local_dataframe, materialize

ORDER = 4

_SYMBOL_BITS = 16
_N_SYMBOLS = 1 << _SYMBOL_BITS
# Code points wider than 16 bits are mapped into the surrogate range, which never occurs in text.
_FIRST_SURROGATE, _N_SURROGATES = 0xD800, 0x800
_MAX_BUFFERED_NGRAMS = 1 << 20
_DISCOUNT_RANGE = 0.1, 0.9


@cache
def _build_symbol_table() -> np.ndarray:
    """Map 16-bit code points to symbols: lowercased, digits as "0" and whitespace as a space."""

    def normalize_char(char: str) -> str:
        return " " if char.isspace() else "0" if char.isdigit() else char.lower()[0]

    return np.array(
        [ord(normalize_char(chr(code))) for code in range(_N_SYMBOLS)], ">u2"
    )


def character_ngrams(texts: Ragged) -> Ragged:
    """Return the n-gram ending at each character of each text, left-padded with spaces."""
    decoded = [text.decode(errors="replace") for text in texts.to_binary().to_pylist()]
    padding = " " * (ORDER - 1)
    codes = np.frombuffer("".join([padding, *decoded]).encode("utf-32-le"), "<u4")
    if codes.max() >= _N_SYMBOLS:
        codes = np.where(
            codes < _N_SYMBOLS, codes, _FIRST_SURROGATE + codes % _N_SURROGATES
        )
    symbols = _build_symbol_table().take(codes)
    ngrams = np.ndarray(len(codes) - len(padding), ">u8", symbols, strides=(2,)).astype(
        np.uint64
    )
    ngrams = Ragged(ngrams, lengths_to_offsets([*map(len, decoded)]))
    spaces = int.from_bytes((" " * ORDER).encode("utf-16-be"), "big")
    for n_chars in range(1, ORDER):
        indices = ngrams.offsets[:-1][ngrams.lengths >= n_chars] + n_chars - 1
        mask = _ngram_mask(n_chars)
        ngrams.values[indices] = ngrams.values[indices] & mask | spaces & ~mask
    return ngrams


def _ngram_mask(order: int) -> int:
    return (1 << _SYMBOL_BITS * order) - 1


class _HashArray(NamedTuple):
    """A lookup table with values sorted by key hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, otherwise: float) -> _HashArray:
        hashes = mix64(keys)
        order = np.argsort(hashes)
        return cls(
            hashes[order], np.append(values[order], otherwise).astype(np.float32)
        )

    def get(self, hashes: np.ndarray) -> np.ndarray:
        return self.values[find_sorted(self.hashes, hashes)]


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model with lookup tables for each order, starting at unigrams.

    ``shares`` holds discounted n-gram probabilities and ``leftovers`` holds context backoff weights.
    """

    shares: list[_HashArray]
    leftovers: list[_HashArray]

    @classmethod
    def of(
        cls, orders: np.ndarray, ngrams: np.ndarray, probs: np.ndarray
    ) -> CharacterModel:
        """Build a model from sorted n-grams. Pruned probability mass goes to the backoff weight."""
        model = cls([], [])
        for order in range(1, ORDER + 1):
            order_ngrams = ngrams[orders == order]
            order_probs = probs[orders == order]
            contexts = order_ngrams >> _SYMBOL_BITS
            starts = run_starts(contexts)
            backoff_weights = np.maximum(
                1 - np.add.reduceat(order_probs, starts), 1e-15
            )
            model.shares.append(_HashArray.of(order_ngrams, order_probs, otherwise=0))
            model.leftovers.append(
                _HashArray.of(contexts[starts], backoff_weights, otherwise=1)
            )
        return model


def surprisal_bits(ngrams: np.ndarray, models: list[CharacterModel]) -> np.ndarray:
    """Return the surprisal, in bits, of each n-gram's last symbol under each model."""
    probs = np.full((len(models), len(ngrams)), 1 / _N_SYMBOLS)
    for order in range(ORDER):
        suffixes = ngrams & _ngram_mask(order + 1)
        hashes, ngram_idx = np.unique(mix64(suffixes), return_inverse=True)
        context_hashes, context_idx = np.unique(
            mix64(suffixes >> _SYMBOL_BITS), return_inverse=True
        )
        for model_probs, model in zip(probs, models):
            model_probs *= model.leftovers[order].get(context_hashes)[context_idx]
            model_probs += model.shares[order].get(hashes)[ngram_idx]
    return -np.log2(probs)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Return ``count`` per ``model`` and ``gram`` over the full text of (model int, text) rows."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(
            ["model", "gram"], use_threads=False
        )
        return grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            for model in pc.unique(batch["model"]):
                model_texts = Ragged.of_texts(
                    batch["text"].filter(pc.equal(batch["model"], model))
                )
                for chunk in model_texts.portions(CHUNK_BYTES):
                    ngrams, counts = np.unique(
                        character_ngrams(chunk).values, return_counts=True
                    )
                    columns = (
                        pa.repeat(model, len(ngrams)),
                        ngrams.view(np.int64),
                        counts,
                    )
                    buffer.append(pa.table(columns, ["model", "gram", "count"]))
                    if sum(map(len, buffer)) > _MAX_BUFFERED_NGRAMS:
                        yield from merge_counts(buffer).to_batches()
                        buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    counts = map_batches(texts, count_partition, "model int, gram bigint, count bigint")
    return counts.groupBy("model", "gram").agg(F.sum("count").alias("count"))


def estimate_models(counts: DataFrame, max_ngrams: int) -> dict[int, CharacterModel]:
    """Estimate models from n-gram counts and return them keyed by model id.

    Lower orders use continuation counts: the number of distinct symbols preceding an n-gram.
    Discounts and totals are computed on the full counts, before each order is pruned to at most
    ``max_ngrams`` of its most frequent n-grams.
    """
    order_counts = all_counts = materialize(
        counts.select("model", "gram", "count", F.lit(ORDER).alias("order"))
    )
    for order in reversed(range(1, ORDER)):
        suffix = F.col("gram").bitwiseAND(_ngram_mask(order)).alias("gram")
        order_counts = (
            order_counts.groupBy("model", suffix)
            .count()
            .withColumn("order", F.lit(order))
        )
        all_counts = all_counts.unionByName(order_counts)
    all_counts = materialize(
        all_counts.withColumn("context", F.shiftrightunsigned("gram", _SYMBOL_BITS))
    )

    # Each context has at most one row per symbol; the broadcast table has one per model and order.
    context_keys = ["model", "order", "context"]
    totals = all_counts.groupBy(*context_keys).agg(F.sum("count").alias("total"))
    retained = all_counts.join(
        F.broadcast(_compute_discounts_and_cutoffs(all_counts, max_ngrams)),
        ["model", "order"],
    )
    retained = retained.where(F.col("count") >= F.col("least_count")).join(
        totals, context_keys
    )
    discounted_prob = (F.col("count") - F.col("discount")) / F.col("total")
    table = retained.select(
        "model", "order", "gram", discounted_prob.alias("share")
    ).toArrow()
    table = table.sort_by([("model", "ascending"), ("gram", "ascending")])
    model_ids, orders, ngrams, probs = (column.to_numpy() for column in table.columns)
    starts = run_starts(model_ids)
    splits = (
        np.split(values, starts[1:])
        for values in (orders, ngrams.view(np.uint64), probs)
    )
    return dict(zip(model_ids[starts].tolist(), map(CharacterModel.of, *splits)))


def _compute_discounts_and_cutoffs(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Return the ``discount`` and pruning cutoff (``least_count``) for each model and order."""
    count_bucket = F.floor(4 * F.log2("count"))
    histogram = counts.groupBy("model", "order", count_bucket).agg(
        F.min("count"), F.count("*")
    )
    counts_of_counts = defaultdict(dict)
    for model, order, _, count, n_ngrams in histogram.collect():
        counts_of_counts[model, order][count] = n_ngrams
    params = []
    for (model, order), n_ngrams in counts_of_counts.items():
        singletons = n_ngrams.get(1, 0)
        doubletons = n_ngrams.get(2, 0)
        discount = float(
            np.clip(singletons / max(singletons + 2 * doubletons, 1), *_DISCOUNT_RANGE)
        )
        min_count = max(n_ngrams) + 1
        remaining = max_ngrams
        for count in sorted(n_ngrams, reverse=True):
            if (remaining := remaining - n_ngrams[count]) >= 0:
                min_count = count
        params.append((model, order, discount, min_count))
    schema = StructType.fromDDL(
        "model int, order int, discount double, least_count bigint"
    )
    return create_local_dataframe(counts.sparkSession, params, schema)
