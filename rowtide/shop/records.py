"""Queries over raw topic records: offset-based reads and topic health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.model import POSITION_COLUMNS
from rowtide.operators import decode, monitoring, offsets
from rowtide.plans.maintenance import write_compacted
from rowtide.scratch import new_location
from rowtide.shop.dataset import CUSTOMERS_TOPIC, customer_log, records, table


def _select_record_summary(rows: DataFrame, *leading_cols: str) -> DataFrame:
    value_bytes = F.octet_length("msg_value").cast("bigint").alias("value_bytes")
    decoded_df = decode.decode_records(rows)
    return decoded_df.select(
        *leading_cols, *POSITION_COLUMNS, "msg_timestamp", "key_text", value_bytes
    )


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every record in the customers topic as text, including tombstones."""
    decoded_df = decode.decode_records(records(spark, data_dir, CUSTOMERS_TOPIC))
    return decoded_df.select(
        "msg_partition", "msg_offset", "msg_timestamp", "key_text", "value_text"
    )


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode record keys and values from all topics as strings."""
    decoded_df = decode.decode_records(records(spark, data_dir))
    return decoded_df.select(*POSITION_COLUMNS, "key_text", "value_text")


def drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-tombstone records from all topics, with their value sizes in bytes."""
    return _select_record_summary(decode.drop_tombstones(records(spark, data_dir)))


def topic_scan_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records between each reader's start and end offsets."""
    ranges_df = table(spark, data_dir, "offset_ranges")
    return _select_record_summary(
        offsets.records_in_ranges(records(spark, data_dir), ranges_df), "reader"
    )


def record_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's position and timestamp without reading its key or value."""
    return records(spark, data_dir).select(
        *POSITION_COLUMNS, "msg_timestamp", "timestamp_type"
    )


def record_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the record at each reader's start offset, if it exists."""
    offsets_df = table(spark, data_dir, "offset_ranges").withColumnRenamed(
        "start_offset", "msg_offset"
    )
    requests_df = offsets_df.select("reader", *POSITION_COLUMNS).dropna(
        subset="msg_offset"
    )
    results_df = decode.decode_records(
        offsets.lookup_records(records(spark, data_dir), requests_df)
    )
    return results_df.select(
        "reader",
        *POSITION_COLUMNS,
        "is_found",
        "msg_timestamp",
        "key_text",
        "value_text",
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each topic and in the change log."""
    topic_counts_df = monitoring.topic_counts(records(spark, data_dir)).select(
        F.lit("topic"), "*"
    )
    log_count_df = customer_log(spark, data_dir).select(
        F.lit("log"), F.lit("customer_log"), F.count("*"), F.lit(0)
    )
    return topic_counts_df.union(log_count_df).toDF(
        "dataset_kind", "dataset_name", "row_count", "tombstones"
    )


def reader_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's consumer lag in records, bytes and time."""
    return offsets.reader_backlog(
        records(spark, data_dir), table(spark, data_dir, "offset_ranges")
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing offsets, which can indicate data loss."""
    return offsets.offset_gaps(records(spark, data_dir))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose timestamps are out of order relative to their offsets, per key."""
    return offsets.late_records(records(spark, data_dir))


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 keys by record count in each topic."""
    return monitoring.hot_keys(records(spark, data_dir), top=20)


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize source transactions, reconstructed across all topics and partitions."""
    return monitoring.transaction_summary(records(spark, data_dir))


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed keys per day and per week, to size merges and streaming state."""
    return monitoring.approx_changed_keys(records(spark, data_dir), days=7)


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between source commit and record timestamp."""
    return monitoring.approx_capture_lag(
        records(spark, data_dir), percents=(50, 95, 99)
    )


def topic_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the topics for bootstrapping new readers, and list its records."""
    compacted = write_compacted(
        records(spark, data_dir), new_location(spark, "compacted")
    )
    return _select_record_summary(compacted.read())
