"""Batch text encoding with the Hugging Face ``tokenizers`` library."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rowtide.llm.batches import CHUNK_BYTES, Ragged, lengths_to_offsets
from rowtide.llm.word_cache import WordCache, split_before_spaces

_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WORDS_PER_CALL = 64


class TextEncoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation.

    A standard byte-level BPE tokenizer splits before each word's leading space, so token ids are
    cached per word and only cache misses are tokenized. Other tokenizers receive the full texts.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache = WordCache()
        self.splits_at_words = _splits_at_words(json.loads(self._definition))
        self.n_ids = max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = np.zeros(self.n_ids, np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            sizes[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    def _encode_whole(self, texts: Ragged) -> Ragged:
        ids = []
        for chunk in texts.portions(CHUNK_BYTES // 8):
            strings = [text.decode() for text in chunk.to_binary().to_pylist()]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return Ragged(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets([*map(len, ids)]),
        )

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words in short chunks, concatenating only where the tokenizer would split them."""
        resplit, _ = split_before_spaces(
            Ragged(words.values, words.offsets[[0, -1]]), _WHITESPACE
        )
        is_boundary = ~np.isin(words.offsets, resplit.offsets)
        is_boundary[::_WORDS_PER_CALL] = is_boundary[-1] = True
        ids = self._encode_whole(
            Ragged(words.values, words.offsets[is_boundary])
        ).values
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets),
        )

    def encode(self, texts: Ragged) -> Ragged:
        if not self.splits_at_words:
            return self._encode_whole(texts)
        words, text_offsets = split_before_spaces(texts, _WHITESPACE)
        ids = self._cache.lookup(words, self._encode_words)
        return Ragged(ids.values, ids.offsets[text_offsets])


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config.get("added_tokens", ())
        )
    )
