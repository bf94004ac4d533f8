"""Topic traffic metrics for monitoring a CDC pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.envelopes import parse_payload
from rowtide.functions.times import from_epoch_millis, utc_date, utc_hour
from rowtide.model import DELETE, INSERT, TEXT, UPDATE, WRITE_OPS, struct_of
from rowtide.operators.inspection import with_source_block

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
_SKETCH_BITS = 15
# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2000


def topic_counts(records: DataFrame) -> DataFrame:
    """Return the total ``row_count`` and the number of ``tombstones`` per topic."""
    return records.groupBy("topic").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("msg_value").isNull()).alias("tombstones"),
    )


def hourly_counts(records: DataFrame) -> DataFrame:
    """Count records per topic, UTC hour and kind (an operation, ``tombstone`` or ``unreadable``)."""
    value = F.col("msg_value")
    op = F.coalesce(parse_payload(value, struct_of(op=TEXT))["op"], F.lit("unreadable"))
    kind = F.when(value.isNull(), "tombstone").otherwise(op).alias("kind")
    hour = utc_hour(F.col("msg_timestamp")).alias("hour_start")
    return records.groupBy("topic", hour, kind).agg(F.count("*").alias("record_count"))


def hot_keys(records: DataFrame, top: int) -> DataFrame:
    """Return each topic's ``top`` keys by record count, with their share of the topic's records.

    Spark applies the rank limit before shuffling by topic, so each task sends only its top keys.
    """
    rank_window = Window.partitionBy("topic").orderBy(F.desc("record_count"), "msg_key")
    return (
        records.where(F.col("msg_key").isNotNull())
        .groupBy("topic", "msg_key")
        .agg(F.count("*").alias("record_count"))
        .withColumn("key_rank", F.row_number().over(rank_window))
        .where(F.col("key_rank") <= top)
        .join(records.groupBy("topic").count(), "topic")
        .select(
            "topic",
            "key_rank",
            F.col("msg_key").cast("string").alias("key_text"),
            "record_count",
            (F.col("record_count") / F.col("count")).alias("topic_share"),
        )
    )


def transaction_summary(records: DataFrame) -> DataFrame:
    """Summarize each source transaction across all topics, deduplicating redelivered changes."""
    op = F.col("op")
    changes = (
        with_source_block(records.where(F.col("msg_key").isNotNull()))
        .select("topic", "msg_key", "op", "source.*")
        .withColumnRenamed("txId", "tx_id")
        .where(op.isin(*WRITE_OPS))
        .dropna(subset=["tx_id", "lsn"])
        .groupBy("tx_id", "lsn", "op", "topic", "msg_key")
        .agg(F.max("ts_ms").alias("ts_ms"))
    )
    return changes.groupBy("tx_id").agg(
        F.count_if(op == INSERT).alias("inserts"),
        F.count_if(op == UPDATE).alias("updates"),
        F.count_if(op == DELETE).alias("deletes"),
        F.count_distinct("topic").alias("topic_count"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        from_epoch_millis(F.max("ts_ms")).alias("commit_ts"),
    )


def approx_changed_keys(records: DataFrame, days: int) -> DataFrame:
    """Estimate distinct keys per topic for each UTC day and the ``days``-day window ending on it.

    Records are scanned once to build daily HLL sketches, which are merged for each rolling window.
    """
    # Hash the key first, because HLL sketches ignore empty binary values.
    sketch = F.hll_sketch_agg(F.xxhash64("msg_key"), _SKETCH_BITS)
    daily_estimate = F.when(F.col("age") == 0, F.hll_sketch_estimate("sketch"))
    rolling_estimate = F.greatest(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.max(daily_estimate)
    )
    return (
        records.where(F.col("msg_key").isNotNull())
        .groupBy("topic", utc_date(F.col("msg_timestamp")).alias("day"))
        .agg(sketch.alias("sketch"))
        .withColumn("age", F.explode(F.lit(list(range(days)))))
        .groupBy("topic", F.date_add("day", F.col("age")).alias("change_date"))
        .agg(
            F.max(daily_estimate).alias("keys_day"),
            rolling_estimate.alias(f"keys_{days}_days"),
        )
        .dropna(subset="keys_day")
    )


def approx_capture_lag(records: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate percentiles of commit-to-record lag, in milliseconds, per topic and UTC day."""
    lag_ms = F.try_subtract(F.unix_millis("msg_timestamp"), "source.ts_ms")
    lag_percentiles = F.percentile_approx(
        lag_ms, [p / 100 for p in percents], _PERCENTILE_ACCURACY
    )
    return (
        with_source_block(records)
        .where(F.col("op").isin(*WRITE_OPS) & lag_ms.isNotNull())
        .groupBy("topic", utc_date(F.col("msg_timestamp")).alias("change_date"))
        .agg(F.count("*").alias("record_count"), lag_percentiles.alias("lags"))
        .withColumns(
            {f"p{p}_ms": F.col("lags")[index] for index, p in enumerate(percents)}
        )
        .drop("lags")
    )
