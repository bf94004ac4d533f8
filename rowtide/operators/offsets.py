"""Read and validate topics by offset, without parsing records.

A ``ranges`` DataFrame has ``reader``, ``topic``, ``msg_partition``, an inclusive ``start_offset``
and an exclusive ``end_offset``. A null offset leaves that side unbounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.model import POSITION_COLUMNS
from rowtide.operators.skew import lookup_join
from rowtide.operators.timeline import Timeline, max_before, previous_non_null
from rowtide.scratch import materialize

_PARTITION = ("topic", "msg_partition")


def _in_offset_range(start: Column, end: Column) -> Column:
    offset = F.col("msg_offset")
    return (start.isNull() | (offset >= start)) & (end.isNull() | (offset < end))


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to limit expression depth."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])


def _push_down_offset_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter to one bounding offset range per topic partition, allowing predicate pushdown."""
    bounds_df = ranges.groupBy(*_PARTITION).agg(
        F.when(F.bool_and(F.isnotnull("start_offset")), F.min("start_offset")),
        F.when(F.bool_and(F.isnotnull("end_offset")), F.max("end_offset")),
    )
    topic, partition = map(F.col, _PARTITION)
    predicates = [
        (topic == topic_name)
        & (partition == partition_id)
        & _in_offset_range(F.lit(start), F.lit(end))
        for topic_name, partition_id, start, end in bounds_df.dropna(
            subset=_PARTITION
        ).collect()
    ]
    return records.where(_any_of(predicates))


def records_in_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each record to every offset range that contains it, adding the range's columns."""
    joined_df = lookup_join(
        _push_down_offset_ranges(records, ranges), ranges, _PARTITION, "inner"
    )
    return joined_df.where(_in_offset_range(F.col("start_offset"), F.col("end_offset")))


def lookup_records(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Left-join requests to records on topic, partition and offset, adding an ``is_found`` flag."""
    offset = F.col("msg_offset")
    ranges = requests.select(
        *_PARTITION,
        offset.alias("start_offset"),
        F.try_add(offset, F.lit(1)).alias("end_offset"),
    )
    matched_df = _push_down_offset_ranges(records, ranges).join(
        requests, list(POSITION_COLUMNS), "left_semi"
    )
    result_df = requests.join(
        matched_df.withColumn("is_found", F.lit(True)), list(POSITION_COLUMNS), "left"
    )
    return result_df.fillna({"is_found": False})


def reader_backlog(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the record count, total value bytes and oldest and newest timestamps per range."""
    group_keys = ["reader", *_PARTITION]
    sizes_df = records.select(
        *POSITION_COLUMNS, "msg_timestamp", F.octet_length("msg_value").alias("size")
    )
    totals_df = (
        records_in_ranges(sizes_df, ranges)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("record_count"),
            F.sum("size").alias("value_bytes"),
            F.min("msg_timestamp").alias("oldest_at"),
            F.max("msg_timestamp").alias("newest_at"),
        )
    )
    backlog_df = ranges.select(*group_keys).join(totals_df, group_keys, "left")
    return backlog_df.fillna(0, ["record_count", "value_bytes"])


def _contiguous_offset_ranges(records: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` offset of each contiguous range, split at multiples of 64.

    Each task packs its offsets into 64-bit bitmaps, which greatly reduces the rows shuffled.
    """
    bits, base_offset = F.col("bits"), F.col("base")

    def find_boundaries(neighbour_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(F.bitwise_not(neighbour_bits))
        return F.filter(
            F.sequence(base_offset, base_offset + 63),
            lambda _, i: F.getbit(boundary_bits, i) == 1,
        )

    offset_ranges = F.arrays_zip(
        find_boundaries(F.shiftleft(bits, 1)),
        find_boundaries(F.shiftrightunsigned(bits, 1)),
    )
    return (
        records.groupBy(*_PARTITION, F.expr("msg_offset & ~63").alias("base"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(msg_offset & 63))")).alias("bits"))
        .select(*_PARTITION, F.inline(offset_ranges).alias("first", "last"))
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Return each range of missing offsets between a partition's records, with inclusive bounds."""
    next_offset = F.col("first")
    prev_offset = F.col("before")
    return (
        Timeline.of(
            materialize(_contiguous_offset_ranges(records)), _PARTITION, ["first"]
        )
        .scan(before=previous_non_null(F.col("last")))
        .rows.where(next_offset - prev_offset > 1)
        .select(
            *_PARTITION,
            (prev_offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - prev_offset - 1).alias("missing_count"),
        )
    )


def late_records(records: DataFrame) -> DataFrame:
    """Return records older than ``newest_before``, their key's max timestamp at earlier offsets."""
    keyed_df = records.select(*POSITION_COLUMNS, "msg_key", "msg_timestamp").dropna(
        subset="msg_key"
    )
    return (
        Timeline.of(keyed_df, [*_PARTITION, "msg_key"], ["msg_offset"])
        .scan(newest_before=max_before(F.col("msg_timestamp")))
        .rows.where(F.col("msg_timestamp") < F.col("newest_before"))
        .drop("msg_key")
    )
