"""Handing rows to NumPy in portions of bounded size, and the ragged arrays that result."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.llm.shipping import ship_library
from rowtide.session import tune

# Small enough for the arrays made from one portion to stay in the processor's cache.
CHUNK_BYTES = 1 << 19

# Spark's own batches reach 64 MB. The JVM and Python each hold several copies of one outside the
# heap, and keep that memory for the tasks that follow.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000000"}

_Item = TypeVar("_Item")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` up to each length, for all starts in turn."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The index at which each run of equal values begins."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_first)


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index of each wanted value among sorted keys, or -1."""
    if not len(keys):
        return np.full(wanted.shape, -1)
    index = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[index] == wanted, index, -1)


class Ragged(NamedTuple):
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array | list) -> Ragged:
        """The UTF-8 bytes of texts. A null is empty."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.large_binary())
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if not len(texts):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(np.frombuffer(data or b"", np.uint8), offsets).slice(0, len(texts))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Ragged:
        """Lists of numbers. A null list is empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_owners(cls, values: np.ndarray, owners: np.ndarray, n_rows: int) -> Ragged:
        """Values that are sorted by the number of the row that owns them."""
        return cls(values, np.searchsorted(owners, np.arange(n_rows + 1)))

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def rows(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def slice(self, start: int, end: int) -> Ragged:
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> Ragged:
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def followed_by(self, *others: Ragged) -> Ragged:
        values = [part.values for part in (self, *others)]
        shifts = np.cumsum([*map(len, values)])
        ends = [part.offsets[1:] + shift for part, shift in zip(others, shifts)]
        return Ragged(np.concatenate(values), np.concatenate([self.offsets, *ends]))

    def sums(self) -> np.ndarray:
        """The sum of each row, which does not depend on the other rows."""
        sums = np.zeros(self.n_rows, np.result_type(self.values, np.int64))
        filled = self.lengths > 0
        sums[filled] = np.add.reduceat(
            self.values, self.offsets[:-1][filled], dtype=sums.dtype
        )
        return sums

    def portions(self, size: int) -> Iterator[Ragged]:
        """Consecutive rows with at most ``size`` values together; a longer row comes alone."""
        start = 0
        while start < self.n_rows:
            fitting = (
                np.searchsorted(self.offsets, self.offsets[start] + size, "right") - 1
            )
            end = max(start + 1, int(fitting))
            yield self.slice(start, end)
            start = end

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def batch_by_size(
    items: Iterable[_Item], size_of: Callable[[_Item], int], full: int
) -> Iterator[list[_Item]]:
    """Consecutive items in lists, each of which ends as soon as its sizes add up to ``full``."""
    load, size = [], 0
    for item in items:
        load.append(item)
        if (size := size + size_of(item)) >= full:
            yield load
            load, size = [], 0
    if load:
        yield load


def map_batches(
    rows: DataFrame, compute: Callable, schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` with a function that may use this library."""
    ship_library(tune(rows.sparkSession, _SMALL_ARROW_BATCH_CONF))
    return rows.mapInArrow(compute, schema)


def make_arrow_udf(compute: Callable, result_type: str) -> Callable[..., Column]:
    """An Arrow UDF that may use this library."""
    ship_library(tune(SparkSession.active(), _SMALL_ARROW_BATCH_CONF))
    # Otherwise the optimizer computes it twice for a filter on a column that is also kept.
    return F.arrow_udf(compute, result_type).asNondeterministic()


def make_text_udf(
    compute: Callable[[Ragged], pa.Array],
    result_type: str,
    portion_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that gives ``compute`` whole texts as bytes, a portion at a time."""

    def in_portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(compute, Ragged.of_texts(batch).portions(portion_bytes))

    in_portions.__name__ = compute.__name__
    return make_arrow_udf(in_portions, result_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by an integer key anew, so that no key spans two of them."""
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_start = run_starts(batch[key].to_numpy())[-1]
        if last_start:
            yield pa.concat_batches([*unfinished, batch.slice(0, last_start)])
            unfinished = []
        elif unfinished and unfinished[0][key][0] != batch[key][0]:
            yield pa.concat_batches(unfinished)
            unfinished = []
        unfinished.append(batch.slice(last_start))
    if unfinished:
        yield pa.concat_batches(unfinished)


def row_key(id_column: str, content: str) -> Column:
    """16 bytes by which results find their row again, even if its id is null or repeated."""
    halves = [
        F.xxhash64(id_column, content),
        F.xxhash64(F.lit("row"), content, id_column),
    ]
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))


def unique_column_name(taken: Iterable[str], wanted: str) -> str:
    """A name for a working column that differs from all the taken ones."""
    taken = {name.lower() for name in taken}
    while wanted in taken:
        wanted += "_"
    return wanted
