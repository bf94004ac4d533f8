"""A word-level cache that avoids tokenizing the same word repeatedly.

Subword tokenizers never merge across a word's leading space, so a text's tokens are the
concatenation of its words' tokens. A corpus has far fewer distinct words than total words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm.batches import Ragged

# Large enough to amortize the overhead of a cache lookup.
TEXT_CHUNK_BYTES = 4 << 20

_CACHE_BYTES = 8 << 20
_NEW_WORD_BYTES = 1 << 17
# Multiplier applied to usage counts each time the cache overflows.
_DECAY_FACTOR = 0.9
_SPACE = 0x20


def split_before_spaces(
    texts: Ragged, whitespace: str = " "
) -> tuple[Ragged, np.ndarray]:
    """Split texts before each space that does not follow a character in ``whitespace``.

    Returns the segments and the offsets of each text's segments.
    """
    data = texts.values
    # Whitespace is matched on its last two bytes. A false positive only skips a split.
    is_whitespace_suffix = np.zeros((256, 256), bool)
    for encoded in map(str.encode, whitespace):
        is_whitespace_suffix[
            encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]
        ] = True
    is_boundary = np.append(data == _SPACE, True)
    spaces = np.flatnonzero(is_boundary[1:-1]) + 1
    is_boundary[spaces[is_whitespace_suffix[data[spaces - 2], data[spaces - 1]]]] = (
        False
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries), np.searchsorted(boundaries, texts.offsets)


class WordCache:
    """A size-bounded, least-frequently-used (LFU) cache of per-word results.

    Usage counts decay so that words from early texts cannot keep new words out of a full cache.
    """

    def __init__(self):
        self._words = Ragged.of_texts([])
        self._results = Ragged(np.empty(0, np.int32), self._words.offsets)
        self._uses = np.empty(0, np.float32)

    def lookup(self, words: Ragged, compute: Callable[[Ragged], Ragged]) -> Ragged:
        """Return the result for each word, calling ``compute`` on cache misses."""
        encoded = words.to_binary().dictionary_encode()
        # This argument order makes Arrow build its hash table from the smaller set of input words.
        dictionary_indices = pc.index_in(
            self._words.to_binary(), value_set=encoded.dictionary
        )
        slots = np.full(len(encoded.dictionary), -1)
        slots[dictionary_indices.drop_null()] = pc.indices_nonzero(
            dictionary_indices.is_valid()
        )
        misses = np.flatnonzero(slots < 0)
        slots[misses] = self._words.n_rows + np.arange(len(misses))
        new_words = Ragged.of_texts(encoded.dictionary.take(misses))
        # NumPy cannot reuse the memory that Arrow's pool retains from its hash tables.
        pa.default_memory_pool().release_unused()
        self._results = self._results.followed_by(
            *map(compute, new_words.portions(_NEW_WORD_BYTES))
        )
        self._words = self._words.followed_by(new_words)
        self._uses = np.pad(self._uses, (0, self._words.n_rows - len(self._uses)))
        self._uses[slots] += 1
        results = self._results.take(slots).to_lists().take(encoded.indices)
        if len(self._words.values) > _CACHE_BYTES:
            self._forget_least_used()
        pa.default_memory_pool().release_unused()
        return Ragged.of_lists(results)

    def _forget_least_used(self) -> None:
        by_usage = np.argsort(-self._uses, kind="stable")
        retained = by_usage[
            np.cumsum(self._words.lengths[by_usage]) <= 0.8 * _CACHE_BYTES
        ]
        self._words = Ragged.of_texts(self._words.to_binary().take(retained))
        self._results = Ragged.of_lists(self._results.to_lists().take(retained))
        self._uses = self._uses[retained] * _DECAY_FACTOR
