"""Tests for storing token IDs in seekable shard files. File corruption is simulated."""

import io
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm.batches import Ragged
from rowtide.llm.byte_bpe import TextEncoder
from rowtide.llm.piece_model import resolve_tokenizer_path
from rowtide.llm.queries import BYTE_BPE
from rowtide.llm.seekable import CorruptFileError
from rowtide.llm.token_shards import ShardReader, write_shard, write_token_shards
from tests.builders import frame
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

PARTS = [*"aé1.'s  \n\t\x1c\x85\xa0\u2003\u3000🌱", "<|endoftext|>", " the"]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=20).map("".join), min_size=1, max_size=6
)


@pytest.fixture(scope="module", params=[BYTE_BPE, "word_bpe_49k.json"])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


@pytest.fixture
def shard():
    file = io.BytesIO()
    rows = [
        (doc_id, np.arange(doc_id, 2 * doc_id + 1, dtype="<u2"))
        for doc_id in range(100)
    ]
    write_shard(file, rows, max_tokens=10**6, frame_tokens=64, level=1)
    return file, [ids for _, ids in rows]


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(Ragged.of_texts(texts)).to_lists().to_pylist() == expected


def test_decompresses_only_frames_of_requested_document(shard):
    reader = ShardReader(shard[0])
    assert (
        reader.ids(5).tolist() == shard[1][5].tolist()
        and reader.frames.frames_read == 2
    )
    assert (
        reader.ids(99).tolist() == shard[1][99].tolist()
        and reader.frames.frames_read == 4
    )
    assert reader.frames.n_frames > 100


def test_shard_is_readable_by_standard_zstd_decoder(shard):
    stream = zstandard.ZstdDecompressor().stream_reader(
        shard[0].getvalue(), read_across_frames=True
    )
    assert stream.read().startswith(np.concatenate(shard[1]).tobytes())


def test_corruption_is_detected_and_other_frames_remain_readable(shard):
    content = bytearray(shard[0].getvalue())
    for truncated in (content[:-1], content[1:], content[-9:], b""):
        with pytest.raises(CorruptFileError):
            ShardReader(io.BytesIO(truncated))
    content[40] ^= 1
    reader = ShardReader(io.BytesIO(content))
    assert reader.ids(50).tolist() == shard[1][50].tolist()
    with pytest.raises(CorruptFileError, match="frame 0"):
        reader.ids(0)


def test_edge_cases_round_trip_in_order_across_shards(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(generate_text(n, n) for n in range(40)),
    ]
    doc_ids = [5, -(2**63), None, 3, 3, 2**63 - 1, 7, 7, 50, *range(139, 99, -1)]
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE)
    location = str(tmp_path / "token shards")
    shards = write_token_shards(
        documents(spark, texts, doc_ids), location, tokenizer_path, 0, 300, 100
    )
    Path(location, "shards", "left-by-a-lost-task.tokens.zst").write_bytes(b"half")

    rows = sorted(
        (doc_id is not None, doc_id, (text or "").encode())
        for doc_id, text in zip(doc_ids, texts)
    )
    reference = Tokenizer.from_file(tokenizer_path)
    encoded = [
        reference.encode(row[2].decode(), add_special_tokens=False).ids + [0]
        for row in rows
    ]
    packed = [np.array(token_ids, "<u4").tobytes() for token_ids in encoded]
    expected = list(
        zip((row[1] for row in rows), accumulate([0, *map(len, encoded)]), packed)
    )
    assert_same_rows(shards.read(), expected)
    assert shards.manifest.count() > 4
    requested_ids_df = frame(
        spark, [(7,), (7,), (120,), (None,), (8,)], "doc_id bigint"
    )
    assert_same_rows(
        shards.fetch(requested_ids_df), [row for row in expected if row[0] in (7, 120)]
    )
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, texts), location, tokenizer_path)


def test_empty_input_produces_no_shards(spark, location):
    shards = write_token_shards(
        documents(spark, []), location, resolve_tokenizer_path(BYTE_BPE)
    )
    assert (
        shards.read().collect() == []
        and shards.fetch(documents(spark, ["x"])).collect() == []
    )
