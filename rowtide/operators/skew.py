"""Hot key detection and skew-aware joins.

Change data is skewed: a single guest account can produce a third of all changes. A small sample of
the key columns identifies keys too large for one task, and only those are split across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SLICE_SETTING = "spark.rowtide.minSliceRows"
SAMPLES_PER_SLICE = 20

_DEFAULT_MIN_SLICE_ROWS = 25_000
_MAX_SLICES = 4096
# Approximate on-disk row size. Sampling is skipped for inputs smaller than one slice of such rows.
_STORED_ROW_BYTES = 40
_BITMAP_WORDS = 1 << 18


def min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum row count that justifies a separate task."""
    return int(spark.conf.get(MIN_SLICE_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))


def slice_budget(spark: SparkSession) -> int:
    """Return the total slice count for hot keys: several per shuffle partition, to balance load."""
    return min(_MAX_SLICES, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys to split, the target rows per slice, and the largest key's slice count.

    These values only affect how work is partitioned, never the results.
    """

    hashes: tuple[int, ...]
    slice_rows: int
    most_slices: int

    def holds(self, keys: Sequence[str]) -> Column:
        return F.xxhash64(*keys).isin(*self.hashes)


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return up to ``slice_budget`` keys estimated to fill at least two slices, or None."""
    spark = rows.sparkSession
    min_rows = min_slice_rows(spark)
    max_slices = slice_budget(spark)
    if _estimated_bytes(rows) < min_rows * _STORED_ROW_BYTES:
        return None
    sample_fraction = min(1.0, SAMPLES_PER_SLICE / min_rows)
    top_keys = (
        rows.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("hash"))
        .agg((F.count("*") / sample_fraction).alias("rows"))
        .where(F.col("rows") >= 2 * min_rows)
        .orderBy(F.desc("rows"))
        .take(max_slices)
    )
    slice_rows = max(
        min_rows, math.ceil(sum(key.rows for key in top_keys) / max_slices)
    )
    hot_keys = [key for key in top_keys if key.rows >= 2 * slice_rows]
    if not hot_keys:
        return None
    return HotKeys(
        tuple(key.hash for key in hot_keys),
        slice_rows,
        math.ceil(hot_keys[0].rows / slice_rows),
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(rows) <= threshold


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    A small lookup table is broadcast. Otherwise hot keys are salted and their lookup rows are
    replicated once per salt, because Spark's skew join optimization does not apply to joins that
    follow an aggregation. ``how`` must be ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how}")
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.join(lookup_df, list(keys), how)
    # A row keeps its partition ID when a task is retried, so this salt is retry-safe.
    salt = F.when(
        hot_keys.holds(keys), F.spark_partition_id() % hot_keys.most_slices
    ).otherwise(0)
    # Cast to the left side's key types, since equal numbers of different widths hash differently.
    typed_keys = [F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    max_salt = F.when(hot_keys.holds(typed_keys), hot_keys.most_slices - 1).otherwise(0)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return (
        rows.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def split_by_bitmap_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible matches in ``keys`` and definite misses.

    Only a fixed-size bitmap is broadcast, so the false positive rate grows with the number of keys.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == bitmap["_word"]) & (
        bit_mask.bitwiseAND(bitmap["_bits"]) != 0
    )
    bitmap = F.broadcast(bitmap)
    return rows.join(bitmap, is_set, "left_semi"), rows.join(
        bitmap, is_set, "left_anti"
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    Rows with a null key are dropped.
    """
    return lookup_join(rows, rows.groupBy(*keys).agg(*aggregates), keys, "inner")
