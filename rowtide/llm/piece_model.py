"""SentencePiece model loading: vocabulary, normalization and segmentation algorithm."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from rowtide.llm.batches import Ragged
from rowtide.llm.merge_rule import MergeRule

SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_TRAINER, _NORMALIZER, _PIECES, _PIECE_TYPE = 2, 3, 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_PREFIX, _TRIM_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
_NOT_ASCII = 0x80


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fields(message: bytes) -> list[tuple[int, int | bytes]]:
    """Parse a protobuf message into (field number, value) pairs."""
    pos, fields = 0, []

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields.append((number, read_varint()))
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields.append((number, message[pos : pos + size]))
            pos += size
    return fields


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A parsed SentencePiece model.

    ``pieces`` maps the text of each normal piece, with spaces unescaped, to its id. ``surfaces``
    holds the bytes that each id decodes to. ``byte_ids`` holds the id of each byte if the model
    uses byte fallback for unknown characters.
    """

    pieces: dict[str, int]
    scores: np.ndarray
    surfaces: list[bytes]
    unknown_id: int
    byte_ids: np.ndarray | None
    is_unigram: bool
    adds_prefix: bool
    trims_spaces: bool
    normalizing_model: bytes | None

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model whose pieces do not cross word boundaries."""
        content = Path(path).read_bytes()
        fields = _fields(content)
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        piece_types = [
            dict(_fields(value)).get(_PIECE_TYPE, _NORMAL)
            for number, value in fields
            if number == _PIECES
        ]
        processor = SentencePieceProcessor(model_proto=content)
        ids = list(range(len(piece_types)))
        texts = [piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(ids)]
        pieces = {texts[id_]: id_ for id_ in ids if piece_types[id_] == _NORMAL}
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        unsupported = {
            "is neither unigram nor BPE": model_type not in (_UNIGRAM, _BPE),
            "has user-defined or unused pieces": {_USER_DEFINED, _UNUSED}
            & set(piece_types),
            "does not mark the start of words": " " not in pieces
            or trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, True),
            "has pieces that span words": any(
                " " in piece.lstrip(" ") for piece in pieces
            ),
            "has pieces with unknown characters": set("".join(pieces)) - set(pieces),
        }
        if errors := [error for error, applies in unsupported.items() if applies]:
            raise ValueError(f"the model {path} {' and '.join(errors)}")

        scores = np.array(processor.get_score(ids))
        lowest_score = scores[list(pieces.values())].min()
        scores[processor.unk_id()] = np.float32(lowest_score - _UNKNOWN_PENALTY)
        surfaces = [
            texts[id_].encode() if piece_types[id_] == _NORMAL else b"" for id_ in ids
        ]
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        if has_byte_fallback := all(processor.is_byte(byte_ids)):
            for byte, id_ in enumerate(byte_ids):
                surfaces[id_] = bytes([byte])
        trims_spaces = bool(normalizer.get(_TRIM_SPACES, True))
        return cls(
            pieces=pieces,
            scores=scores,
            surfaces=surfaces,
            unknown_id=processor.unk_id(),
            byte_ids=np.array(byte_ids, np.int32) if has_byte_fallback else None,
            is_unigram=model_type == _UNIGRAM,
            adds_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            trims_spaces=trims_spaces,
            normalizing_model=(
                content if trims_spaces or normalizer.get(_CHARACTER_MAP) else None
            ),
        )

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in self.__dataclass_fields__}

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each piece in characters, indexed by id."""
        lengths = np.ones(len(self.scores), np.int32)
        lengths[list(self.pieces.values())] = list(map(len, self.pieces))
        return lengths

    @cached_property
    def longest_first(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids sorted by descending piece length, and the rank of each id in that order."""
        ids = np.argsort(-self.lengths, kind="stable")
        return ids, np.argsort(ids)

    @cached_property
    def _parts_words(self) -> np.ndarray:
        """A lookup table of the byte pairs that no token can span, indexed as little-endian uint16.

        All non-ASCII bytes share one class, so a split never falls inside a character.
        """
        can_span = np.zeros((_NOT_ASCII + 1,) * 2, bool)
        piece_bytes = Ragged.of_texts(list(self.pieces))
        classes = np.minimum(piece_bytes.values, _NOT_ASCII)
        is_same_piece = np.diff(piece_bytes.owners) == 0
        can_span[classes[1:][is_same_piece], classes[:-1][is_same_piece]] = True
        # Without byte fallback, a run of unknown characters is encoded as a single id.
        unknown = [code for code in range(_NOT_ASCII) if chr(code) not in self.pieces]
        run_classes = [_NOT_ASCII, *(unknown if self.byte_ids is None else [])]
        can_span[np.ix_(run_classes, run_classes)] = True
        byte_to_class = np.minimum(np.arange(256), _NOT_ASCII)
        return ~can_span[np.ix_(byte_to_class, byte_to_class)].ravel()

    @cached_property
    def merge_rule(self) -> MergeRule:
        return MergeRule(self.pieces, self.scores)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.normalizing_model)

    def normalize(self, texts: Ragged) -> Ragged:
        """Apply the model's normalization, replacing ``SPACE_MARK`` with a plain space."""
        strings = texts.to_binary()
        if self.normalizing_model:
            strings = pa.array(
                map(self._library.normalize, strings.to_pylist()), strings.type
            )
        elif self.adds_prefix:
            prefixes = pa.array([b"", b" "], strings.type).take(
                np.minimum(texts.lengths, 1)
            )
            strings = pc.binary_join_element_wise(
                prefixes, strings, pa.scalar(b"", strings.type)
            )
        if SPACE_MARK.encode() in texts.values.tobytes() or self.normalizing_model:
            strings = pc.replace_substring(strings, SPACE_MARK, " ")
        return Ragged.of_texts(strings)

    def words(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Normalize and pre-tokenize texts, returning the words and each text's word offsets.

        Splitting at boundaries that no token can span separates words from the punctuation and
        line breaks that would otherwise cause cache misses.
        """
        data, offsets = self.normalize(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        if len(data) > 1:
            is_boundary[1:-1] = self._parts_words[
                np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
            ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(data, boundaries), np.searchsorted(boundaries, offsets)
