"""Count tokens without materializing them, using a Viterbi forward pass with no backtracking.

An Aho-Corasick automaton finds every matching piece in the distinct words of a batch. Each
position then tracks the best score and the number of pieces on that path.
"""

from __future__ import annotations

from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from rowtide.llm.batches import Ragged, make_struct_array, make_text_udf
from rowtide.llm.lattice import Characters, Lattice
from rowtide.llm.piece_model import PieceModel
from rowtide.llm.word_cache import TEXT_CHUNK_BYTES, WordCache


class PieceCounter:
    """Counts pieces within a task, using both the model's own and unigram segmentation."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._cache = WordCache()

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, piece_id in self._model.pieces.items():
            automaton.add_word(piece, piece_id)
        automaton.make_automaton()
        return automaton

    def _count_words(self, words: Ragged) -> Ragged:
        characters = Characters.of(words)
        matches = np.fromiter(
            chain.from_iterable(self._automaton.iter(characters.text())), np.int64
        )
        lattice = Lattice(
            self._model, len(characters.codes), matches[::2] + 1, matches[1::2]
        )
        unknown_widths = characters.unknown_widths(self._model, lattice.is_uncovered)
        ends, counts = lattice.cuts[1:], {}
        for by_score in {self._model.is_unigram, True}:
            n_tokens = unknown_widths.copy()
            n_tokens[ends - 1] += lattice.relax(by_score).count[ends]
            counts[by_score] = Ragged(n_tokens, characters.word_offsets).sums()
        stacked = np.stack(
            [counts[self._model.is_unigram], counts[True]], axis=1, dtype=np.int32
        )
        return Ragged(stacked.ravel(), 2 * np.arange(words.n_rows + 1))

    def count(self, texts: Ragged) -> pa.StructArray:
        words, text_offsets = self._model.words(texts)
        counts = self._cache.lookup(words, self._count_words).values
        n_tokens, n_unigram = (
            Ragged(counts[i::2], text_offsets).sums() for i in (0, 1)
        )
        return make_struct_array(n_tokens=n_tokens, n_unigram_tokens=n_unigram)


def token_counts(spark: SparkSession, model: PieceModel, text: Column | str) -> Column:
    """Return a struct of two token counts for each full text, excluding BOS and EOS tokens.

    - ``n_unigram_tokens``: the number of pieces on the highest-scoring path. Ties go to the path
      whose last piece starts first, as in unigram tokenizers. Scores are summed per word in double
      precision, so a count does not drift with the length of the preceding text.
    - ``n_tokens``: the count the model's tokenizer produces. For a unigram model the two are equal.
      A BPE model's scores are merge ranks, so its path is chosen by the merge rule instead.

    Null and empty texts have a count of 0. Rows are processed independently, with no shuffle.
    """
    counter_bc = spark.sparkContext.broadcast(PieceCounter(model))

    def count_pieces(texts: Ragged) -> pa.Array:
        return counter_bc.value.count(texts)

    result_schema = "n_tokens bigint, n_unigram_tokens bigint"
    return make_text_udf(count_pieces, result_schema, TEXT_CHUNK_BYTES)(text)
