"""Tests for SentencePiece IDs and counts against reference libraries. The small vocabularies are synthetic."""

import random
import struct
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from rowtide.llm import word_cache
from rowtide.llm.batches import Ragged
from rowtide.llm.piece_encoding import PieceCodec, PieceFinder, PieceTokenizer
from rowtide.llm.piece_model import PieceModel, resolve_tokenizer_path
from rowtide.llm.queries import PIECE_MODEL
from rowtide.llm.token_counts import PieceCounter, token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
)

UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6
TEXTS = st.lists(
    st.text("aaabbc  é▁?🌱\n", max_size=40) | st.text(max_size=20),
    min_size=1,
    max_size=5,
)


def make_tied_pieces(seed):
    """Return pieces with few distinct scores, so that many segmentations tie."""
    rng = random.Random(seed)
    words = [
        "".join(letters) for size in (2, 3) for letters in product("abcé", repeat=size)
    ]
    texts = [*"abcé▁", "▁▁", "▁a", "▁ab", *rng.sample(words, 40)]
    return [(text, -rng.randint(1, 4) / 2) for text in texts]


def write_model_file(
    path,
    model_type,
    pieces,
    byte_fallback=False,
    remove_extra_whitespaces=False,
    extra=(),
):
    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    entries = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), *extra]
    entries += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    entries += [(*piece, NORMAL) for piece in pieces]
    content = b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )
        for text, score, piece_type in entries
    )
    content += encode_field(2, bytes([0x18, model_type, 0x98, 0x02, byte_fallback]))
    path.write_bytes(content + encode_field(3, bytes([0x20, remove_extra_whitespaces])))
    return str(path)


@pytest.fixture(
    scope="module",
    params=[None, *product([UNIGRAM, BPE], [False, True], [False, True])],
    ids=str,
)
def tools(request, tmp_path_factory):
    path = resolve_tokenizer_path(PIECE_MODEL)
    if request.param:
        model_type, *options = request.param
        path = write_model_file(
            tmp_path_factory.mktemp("model") / "file",
            model_type,
            make_tied_pieces(model_type),
            *options,
        )
    model = PieceModel.load(path)
    reference = SentencePieceProcessor(model_file=path)
    return SimpleNamespace(
        codec=PieceCodec(model), counter=PieceCounter(model), library=reference
    )


@given(TEXTS)
@settings(deadline=None)
def test_encode_decode_and_count_match_sentencepiece(tools, texts):
    expected = tools.library.encode(texts)
    ids = tools.codec.encode(Ragged.of_texts(texts))
    assert ids.to_lists().to_pylist() == expected
    assert tools.codec.decode(ids) == [
        tools.library.decode(token_ids) for token_ids in expected
    ]
    counts = tools.counter.count(Ragged.of_texts(texts))
    assert counts.field("n_tokens").to_pylist() == list(map(len, expected))


def test_long_periodic_words_match_sentencepiece(tools):
    texts = [pattern * 700 + "c" for pattern in ("a", "ab", "abé", " ", "-", "the")]
    expected = tools.library.encode(texts)
    assert tools.codec.encode(Ragged.of_texts(texts)).to_lists().to_pylist() == expected
    counts = tools.counter.count(Ragged.of_texts(texts))
    assert counts.field("n_tokens").to_pylist() == list(map(len, expected))


def test_decoding_random_ids_matches_sentencepiece(tools):
    rng = random.Random(0)
    vocab_size = min(tools.library.vocab_size(), 400)
    weighted_ids = [
        0,
        1,
        *map(tools.library.piece_to_id, ["▁", "▁▁", "▁a"]),
    ] * 40 + list(range(vocab_size))
    sequences = [rng.choices(weighted_ids, k=rng.randrange(6)) for _ in range(2000)]
    decoded = tools.codec.decode(Ragged.of_lists(pa.array(sequences)))
    assert decoded == [tools.library.decode(ids) for ids in sequences]


@pytest.mark.parametrize("seed", range(3))
def test_unigram_counts_break_ties_like_the_unigram_tokenizer(tmp_path, seed):
    rng = random.Random(seed)
    pieces = make_tied_pieces(seed)
    unigram = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0))
    texts = ["".join(rng.choices("aabbcé ?", k=60)) for _ in range(300)]
    counter = PieceCounter(
        PieceModel.load(write_model_file(tmp_path / "model", BPE, pieces))
    )
    counts = counter.count(Ragged.of_texts(texts)).field("n_unigram_tokens").to_pylist()
    assert counts == [
        len(unigram.encode(f" {text}".replace(" ", "▁"))) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(tools, monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 300)
    for seed in range(5):
        text = generate_text(seed, 200, "a b c é")
        ids = tools.codec.encode(Ragged.of_texts([text]))
        assert ids.values.tolist() == tools.library.encode(text)


def test_full_cache_admits_new_words(monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 1000)
    cache, miss_counts = word_cache.WordCache(), []

    def encode_words(words):
        miss_counts.append(words.n_rows)
        return Ragged(words.values.astype("int32"), words.offsets)

    for prefix in "ab":
        words = Ragged.of_texts([f"{prefix}{number:03d}" for number in range(200)])
        for _ in range(200):
            cache.lookup(words, encode_words)
    assert len(miss_counts) < 60


def test_word_is_searched_once_regardless_of_punctuation(monkeypatch):
    path = resolve_tokenizer_path(PIECE_MODEL)
    original_find = PieceFinder.find
    searched_lengths = []
    monkeypatch.setattr(
        PieceFinder,
        "find",
        lambda self, codes: searched_lengths.append(len(codes))
        or original_find(self, codes),
    )
    words = generate_text(0, 50).split()
    text = " ".join(f"{last}.\n{first}," for last, first in product(words, words))
    ids = PieceCodec(PieceModel.load(path)).encode(Ragged.of_texts([text]))
    assert ids.values.tolist() == SentencePieceProcessor(model_file=path).encode(text)
    assert sum(searched_lengths) < 3 * len(" ".join(words))


def test_rejects_unsupported_model(tmp_path):
    pieces = [*make_tied_pieces(0), ("a▁b", -1.0)]
    extra = [("<mask>", 0, USER_DEFINED)]
    with pytest.raises(ValueError, match="user-defined .* span words"):
        PieceModel.load(
            write_model_file(tmp_path / "model", UNIGRAM, pieces, extra=extra)
        )


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, generate_text(0, 800_000), "a" * 100_000, " " * 99]],
    ids=len,
)
def test_handles_edge_cases_on_spark(spark, texts):
    path = resolve_tokenizer_path(PIECE_MODEL)
    model = PieceModel.load(path)
    reference = SentencePieceProcessor(model_file=path)
    tokenizer = PieceTokenizer(spark, model)
    df = documents(spark, texts)
    df = df.withColumn("ids", tokenizer.encode("text"))
    actual = collect_ordered_by_id(
        df, "ids", tokenizer.decode("ids"), token_counts(spark, model, "text").n_tokens
    )
    expected = [reference.encode(text or "") for text in texts]
    assert actual == [(ids, reference.decode(ids), len(ids)) for ids in expected]


def test_decodes_null_and_out_of_range_ids(spark):
    tokenizer = PieceTokenizer(
        spark, PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    )
    df = spark.range(2).withColumn(
        "ids", F.expr("if(id = 0, NULL, array(NULL, -1, 99999))")
    )
    assert collect_ordered_by_id(df, tokenizer.decode("ids")) == ["", " ⁇ " * 3]
