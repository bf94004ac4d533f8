"""SentencePiece encoding and decoding, using a suffix array to match pieces.

The distinct words of a batch are concatenated and their suffixes sorted. Two binary searches find
the range of suffixes that start with a piece, and thus all its occurrences. These lattice edges are
sorted by position and relaxed according to the model type, producing the same ids as the
SentencePiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from rowtide.llm.batches import (
    Ragged,
    make_arrow_udf,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
    make_text_udf,
)
from rowtide.llm.lattice import Characters, Lattice, code_points
from rowtide.llm.piece_model import PieceModel
from rowtide.llm.word_cache import WordCache

# A chunk's words and ids use roughly ten times its input size in memory.
_ENCODE_CHUNK_BYTES = 2 << 20
_DECODE_CHUNK_IDS = 1 << 17
_KEY_BITS = 62
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceFinder:
    """Finds every occurrence of every piece in a text."""

    def __init__(self, model: PieceModel):
        texts = sorted(model.pieces)
        self._ids = np.array([model.pieces[text] for text in texts])
        self._spellings = Ragged(
            code_points("".join(texts)), lengths_to_offsets(model.lengths[self._ids])
        )
        self._alphabet = np.unique(self._spellings.values)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and piece id of each match.

        Characters are mapped to dense ids starting at 1, so that a suffix's prefix and position
        pack into one integer sort key. Piece characters beyond that prefix are compared afterwards.
        """
        symbol_ids = np.zeros(max(codes.max(), self._alphabet[-1]) + 1, np.int32)
        symbol_ids[codes] = 1
        used_codes = self._alphabet[symbol_ids[self._alphabet] > 0]
        symbol_ids[:], symbol_ids[used_codes] = 0, np.arange(1, len(used_codes) + 1)
        piece_symbols = symbol_ids.take(self._spellings.values)
        offsets = self._spellings.offsets[:-1]
        candidates = np.flatnonzero(np.minimum.reduceat(piece_symbols, offsets))
        offsets = offsets[candidates]
        lengths = self._spellings.lengths[candidates]
        max_length = int(lengths.max(initial=1))
        text = np.pad(symbol_ids.take(codes), (0, max_length))

        symbol_bits = (len(used_codes) or 1).bit_length()
        position_bits = len(codes).bit_length()
        prefix_length = min(max_length, (_KEY_BITS - position_bits) // symbol_bits)
        suffix_keys = np.arange(len(codes))
        prefix_keys = np.zeros(len(candidates), np.int64)
        for i in range(prefix_length):
            shift = np.int64(position_bits + symbol_bits * (prefix_length - 1 - i))
            suffix_keys |= text[i : i + len(codes)] << shift
            prefix_keys |= (
                piece_symbols.take(offsets + i, mode="clip") * (i < lengths) << shift
            )
        suffix_keys.sort()
        suffix_array = suffix_keys & (1 << position_bits) - 1
        wildcard_bits = position_bits + symbol_bits * (prefix_length - lengths).clip(0)
        lower_bounds = np.searchsorted(suffix_keys, prefix_keys)
        counts = (
            np.searchsorted(suffix_keys, prefix_keys + (1 << wildcard_bits))
            - lower_bounds
        )

        def find_prefix_matches(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            n_matches = counts[pieces]
            return suffix_array[
                concat_ranges(lower_bounds[pieces], n_matches)
            ], np.repeat(pieces, n_matches)

        matches = [find_prefix_matches(np.flatnonzero(lengths <= prefix_length))]
        starts, pieces = find_prefix_matches(np.flatnonzero(lengths > prefix_length))
        for i in range(prefix_length, max_length):
            is_match = text[starts + i] == piece_symbols[offsets[pieces] + i]
            starts, pieces = starts[is_match], pieces[is_match]
            is_complete = lengths[pieces] == i + 1
            matches.append((starts[is_complete], pieces[is_complete]))
            starts, pieces = starts[~is_complete], pieces[~is_complete]
        starts, pieces = map(np.concatenate, zip(*matches))
        return starts + lengths[pieces], self._ids[candidates][pieces]


class PieceCodec:
    """Encodes and decodes batches within a Spark task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._finder = PieceFinder(model)
        self._cache = WordCache()
        # Store each id's decoded bytes, followed by the variants used at the start of a text.
        leading_surfaces = list(model.surfaces)
        if model.adds_prefix or model.trims_spaces:
            for id_ in model.pieces.values():
                leading_surfaces[id_] = leading_surfaces[id_].removeprefix(b" ")
        self._surfaces = Ragged.of_texts(model.surfaces + leading_surfaces)
        self._shows = self._surfaces.lengths.reshape(2, -1)[int(model.trims_spaces)] > 0

    def _encode_words(self, words: Ragged) -> Ragged:
        model = self._model
        characters = Characters.of(words)
        size = len(characters.codes)
        lattice = Lattice(model, size, *self._finder.find(characters.codes))
        last_piece = lattice.relax(by_score=model.is_unigram).last.astype(np.int32)

        is_on_path = np.zeros(size + 1, bool)
        frontier = lattice.cuts
        while len(frontier):
            is_on_path[frontier] = True
            frontier = np.maximum(frontier - model.lengths[last_piece[frontier]], 0)
            frontier = frontier[~is_on_path[frontier]]
        path = np.flatnonzero(is_on_path)
        starts, ids = path[:-1], last_piece[path[1:]]

        unknown_counts = characters.unknown_widths(model, lattice.is_uncovered)
        token_counts = np.where(lattice.is_uncovered, unknown_counts, 1)[starts]
        ids = np.repeat(ids, token_counts)
        if model.byte_ids is not None:
            fallback_bytes = np.frombuffer(
                characters.text(unknown_counts > 0).encode(), np.uint8
            )
            ids[ids == model.unknown_id] = model.byte_ids[fallback_bytes]
        return Ragged(
            ids,
            lengths_to_offsets(token_counts)[
                np.searchsorted(starts, characters.word_offsets)
            ],
        )

    def encode(self, texts: Ragged) -> Ragged:
        words, text_offsets = self._model.words(texts)
        ids = self._cache.lookup(words, self._encode_words)
        return Ragged(ids.values, ids.offsets[text_offsets])

    def decode(self, ids: Ragged) -> list[str]:
        return [
            text
            for chunk in ids.portions(_DECODE_CHUNK_IDS)
            for text in self._decode_portion(chunk)
        ]

    def _decode_portion(self, ids: Ragged) -> list[str]:
        vocab_size = len(self._model.scores)
        offsets = ids.offsets
        is_known = (ids.values >= 0) & (ids.values < vocab_size)
        surface_ids = np.where(is_known, ids.values, self._model.unknown_id).astype(
            np.int64
        )
        # Strip the dummy prefix from the first visible piece. Trimming also drops the
        # single-space pieces before it.
        visible = np.flatnonzero(self._shows[surface_ids])
        first_visible = np.append(visible, len(surface_ids))[
            np.searchsorted(visible, offsets[:-1])
        ]
        surface_ids[
            concat_ranges(
                offsets[:-1], np.minimum(first_visible + 1, offsets[1:]) - offsets[:-1]
            )
        ] += vocab_size
        token_bytes = Ragged.of_texts(self._surfaces.to_binary().take(surface_ids))
        # Split at control ids so that bytes on either side never combine into one character.
        splits = np.union1d(offsets, np.flatnonzero(token_bytes.lengths == 0))
        parts = (
            Ragged(token_bytes.values, token_bytes.offsets[splits])
            .to_binary()
            .to_pylist()
        )
        bounds = np.searchsorted(splits, offsets).tolist()
        return [
            "".join(map(_decode_utf8_lossy, parts[start:end]))
            for start, end in zip(bounds, bounds[1:])
        ]


def _decode_utf8_lossy(text: bytes) -> str:
    try:
        return text.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", text.decode(errors="surrogateescape")
        )


class PieceTokenizer:
    """Row-wise column functions for a SentencePiece model. None of them requires a shuffle."""

    def __init__(self, spark: SparkSession, model: PieceModel):
        self._codec = spark.sparkContext.broadcast(PieceCodec(model))

    def encode(self, text: Column | str) -> Column:
        """Encode each text without truncation or BOS/EOS ids. Null and empty texts yield no ids."""
        codec = self._codec

        def encode_pieces(texts: Ragged) -> pa.Array:
            return codec.value.encode(texts).to_lists()

        return make_text_udf(encode_pieces, "array<int>", _ENCODE_CHUNK_BYTES)(text)

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and ``round_trips`` (whether they decode to the input).

        This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
        """
        codec = self._codec

        def encode_and_decode(texts: Ragged) -> pa.Array:
            ids = codec.value.encode(texts)
            decoded = pa.array(codec.value.decode(ids), pa.large_binary())
            return make_struct_array(
                ids=ids.to_lists(), round_trips=pc.equal(decoded, texts.to_binary())
            )

        schema = "ids array<int>, round_trips boolean"
        return make_text_udf(encode_and_decode, schema, _ENCODE_CHUNK_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to text. A null array returns an empty string.

        Control ids produce no output. Null and out-of-vocabulary ids decode as the unknown
        piece, and each invalid UTF-8 byte as U+FFFD.
        """
        codec = self._codec

        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for chunk in Ragged.of_lists(batch).portions(_DECODE_CHUNK_IDS):
                    yield pa.array(codec.value.decode(chunk), pa.string())

        return make_arrow_udf(decode_pieces, "string")(ids)
