"""Store token ids in compressed binary shards with random access to individual documents.

A *shard* is a seekable zstandard file. Its frames hold token ids as little-endian unsigned
integers, and its last frame is an index of each document's id and token count. A Parquet *manifest*
stored alongside the shards records their order and the global token offset of each.

Every task attempt writes shards under unique names, and a shard only becomes part of the output
when Spark commits the manifest. Failed or retried tasks therefore cannot corrupt the output.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.files import HadoopDirectory
from rowtide.llm.batches import Ragged, map_batches, lengths_to_offsets, run_starts
from rowtide.llm.byte_bpe import TextEncoder
from rowtide.llm.seekable import SeekableReader, SeekableWriter
from rowtide.llm.word_cache import TEXT_CHUNK_BYTES
from rowtide.operators.timeline import Timeline, next_non_null
from rowtide.scratch import materialize

_SHARD_INDEX_DTYPE = np.dtype([("has_id", "?"), ("doc_id", "<i8"), ("n_tokens", "<u4")])
_SHARD_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "number": pa.int32(),
        "file": pa.string(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, ids binary"
_TOKENS_PER_BATCH = 1 << 19
_RANGE_KEY_CHARACTERS = 16
_REQUEST_BITS = 18

Document = tuple[int | None, np.ndarray]


def _open(directory_uri: str, name: str, write: bool = False) -> BinaryIO:
    """Open a shard on shared storage. Uses Arrow because Python workers cannot access the JVM."""
    fs, path = FileSystem.from_uri(directory_uri.replace("s3a://", "s3://", 1))
    if not write:
        return fs.open_input_file(f"{path}/shards/{name}")
    fs.create_dir(f"{path}/shards")
    return fs.open_output_stream(f"{path}/shards/{name}", compression=None)


def write_shard(
    file: BinaryIO,
    documents: Iterable[Document],
    max_tokens: int,
    frame_tokens: int,
    level: int,
) -> np.ndarray:
    """Write documents until the shard is full, and return its document index.

    Frames end at document boundaries, except that a document longer than a frame spans several.
    """
    writer = SeekableWriter(file, level)
    entries = []
    frame = bytearray()
    total_tokens = 0
    for doc_id, token_ids in documents:
        frame_bytes = frame_tokens * token_ids.itemsize
        for start in range(0, len(token_ids), frame_tokens):
            chunk = token_ids[start : start + frame_tokens].tobytes()
            if len(frame) + len(chunk) > frame_bytes:
                writer.add_frame(frame)
                frame.clear()
            frame += chunk
        entries.append((doc_id is not None, doc_id or 0, len(token_ids)))
        if (total_tokens := total_tokens + len(token_ids)) >= max_tokens:
            break
    index = np.array(entries, _SHARD_INDEX_DTYPE)
    writer.add_frame(frame)
    writer.add_frame(bytes([token_ids.itemsize]) + index.tobytes())
    writer.finish()
    return index


class ShardReader:
    """Random-access reader for one shard. Also usable from a training process without Spark."""

    def __init__(self, file: BinaryIO):
        self.frames = SeekableReader(file)
        index_frame = self.frames.frame(self.frames.n_frames - 1)
        self._width = index_frame[0]
        self.listing = np.frombuffer(index_frame, _SHARD_INDEX_DTYPE, offset=1)
        self.starts = lengths_to_offsets(self.listing["n_tokens"].astype(np.int64))

    def rows_of(self, doc_ids: Sequence[int]) -> np.ndarray:
        return np.flatnonzero(
            self.listing["has_id"] & np.isin(self.listing["doc_id"], doc_ids)
        )

    def ids(self, row: int) -> np.ndarray:
        start, end = (self.starts[row : row + 2] * self._width).tolist()
        return np.frombuffer(self.frames.read(start, end), f"<u{self._width}")

    def batches(self, rows: np.ndarray, shard_start: int) -> Iterator[pa.RecordBatch]:
        batch_ids = (
            lengths_to_offsets(np.diff(self.starts)[rows])[:-1] // _TOKENS_PER_BATCH
        )
        for batch_rows in np.split(rows, run_starts(batch_ids))[1:]:
            entries = self.listing[batch_rows]
            ids = np.concatenate([self.ids(row) for row in batch_rows.tolist()]).astype(
                "<u4"
            )
            offsets = ids.itemsize * lengths_to_offsets(
                np.diff(self.starts)[batch_rows]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": shard_start + self.starts[batch_rows],
                    "ids": Ragged(ids.view(np.uint8), offsets)
                    .to_binary()
                    .cast(pa.binary()),
                }
            )


def write_token_shards(
    documents: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_tokens: int = 1 << 25,
    frame_tokens: int = 1 << 15,
    level: int = 1,
) -> TokenShards:
    """Tokenize ``text``, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Null ids sort first, ties are broken by text, and
    duplicate rows are preserved. A document is never split across shards. Other columns are
    ignored. The location must be empty or not exist; existing data is never overwritten.
    """
    spark = documents.sparkSession
    directory = HadoopDirectory(spark, location)
    if directory.names():
        raise FileExistsError(f"{location} is not empty")
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path))
    token_dtype = "<u2" if max(encoder.value.n_ids - 1, end_id) < 1 << 16 else "<u4"
    directory_uri = directory.uri()

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Document]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in Ragged.of_texts(batch["text"]).portions(TEXT_CHUNK_BYTES):
                token_ids, offsets = encoder.value.encode(texts)
                ids_with_eos = np.insert(
                    token_ids.astype(token_dtype), offsets[1:], end_id
                )
                for row in Ragged(
                    ids_with_eos, offsets + np.arange(len(offsets))
                ).rows():
                    yield next(doc_ids), row

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        pending_docs = encode_documents(batches)
        for shard_num, first_doc in enumerate(pending_docs):
            name = f"{task:06}-{shard_num:04}-{uuid.uuid4().hex[:12]}.tokens.zst"
            with _open(directory_uri, name, write=True) as file:
                index = write_shard(
                    file,
                    chain([first_doc], pending_docs),
                    shard_tokens,
                    frame_tokens,
                    level,
                )
            ids = index["doc_id"][index["has_id"]].tolist() or [None]
            row = (
                task,
                shard_num,
                name,
                ids[0],
                ids[-1],
                len(index),
                int(index["n_tokens"].sum()),
            )
            yield pa.record_batch([[value] for value in row], schema=_SHARD_SCHEMA)

    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    sorted_docs = (
        documents.select(F.col("doc_id").cast("bigint"), text)
        # Spark collects a sample of the range keys on the driver, so use only a text prefix.
        .repartitionByRange(
            "doc_id", F.left("text", F.lit(_RANGE_KEY_CHARACTERS))
        ).sortWithinPartitions("doc_id", "text")
    )
    # This unpartitioned window only processes one row per shard.
    prior_shards = Window.orderBy("task", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    (
        map_batches(sorted_docs, write_shards, from_arrow_schema(_SHARD_SCHEMA))
        .withColumn("start", F.coalesce(F.sum("n_tokens").over(prior_shards), F.lit(0)))
        .drop("task", "number")
        .write.parquet(f"{directory.location}/manifest")
    )
    return TokenShards(spark, location)


class TokenShards:
    """A sharded token dataset written by ``write_token_shards``."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder_uri = HadoopDirectory(spark, location).uri()
        self.manifest = spark.read.parquet(f"{location.rstrip('/')}/manifest")

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset) and ``ids`` for every document.

        Token ids are little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
        """
        directory_uri = self._folder_uri

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                with _open(directory_uri, shard["file"]) as file:
                    reader = ShardReader(file)
                    yield from reader.batches(
                        np.arange(len(reader.listing)), shard["start"]
                    )

        shards = self.manifest.repartition(max(1, self.manifest.count()))
        return map_batches(shards, read_shards, _DOCUMENT_SCHEMA)

    def fetch(self, requested: DataFrame) -> DataFrame:
        """Look up documents whose ``doc_id`` is in ``requested``, reading only their frames.

        The schema matches ``read``. Null and unknown ids are ignored; requests are deduplicated.
        """
        directory_uri = self._folder_uri

        def fetch_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                with _open(directory_uri, shard["file"]) as file:
                    reader = ShardReader(file)
                    yield from reader.batches(
                        reader.rows_of(shard["doc_ids"]), shard["start"]
                    )

        doc_ids = materialize(
            requested.select(F.col("doc_id").cast("bigint")).dropna().distinct()
        )
        first_ids, last_ids = (
            self.manifest.select(F.col(bound).alias("doc_id"), "start").dropna()
            for bound in ("first_id", "last_id")
        )
        # Route each id to the first shard with last_id >= id, and to any shard with first_id == id.
        combined = doc_ids.unionByName(last_ids, allowMissingColumns=True)
        scanned = Timeline.of(combined, [], ["doc_id", "start"]).scan(
            _shard=next_non_null(F.col("start"))
        )
        assignments = scanned.rows.where(F.isnull("start")).select("doc_id", "_shard")
        requests = doc_ids.join(first_ids, "doc_id").union(assignments)
        # Bucket by id range to bound the row size, even if many unknown ids map to one shard.
        requests = requests.groupBy("start", F.shiftright("doc_id", _REQUEST_BITS))
        requests = requests.agg(F.collect_set("doc_id").alias("doc_ids"))
        return map_batches(
            requests.join(self.manifest, "start"), fetch_documents, _DOCUMENT_SCHEMA
        )
