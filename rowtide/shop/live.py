"""Streaming materialized views. Each query processes all available data, then reads its table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.text import email_domain
from rowtide.scratch import new_location
from rowtide.shop.dataset import CUSTOMERS, CUSTOMERS_TOPIC, ORDER_LINES, PREFIX, feed
from rowtide.streaming import activity, views

_SESSION_GAP = timedelta(minutes=30)


def stream_upsert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer changes and return each current row with its last change timestamp."""
    source = feed(spark, data_dir)
    location = new_location(spark, "state")
    state_df = views.maintain_state(
        source, CUSTOMERS_TOPIC, CUSTOMERS, location
    ).result()
    return state_df.select(
        *CUSTOMERS.columns, F.col("msg_timestamp").alias("changed_at")
    )


def stream_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer version with its validity interval (SCD Type 2)."""
    source = feed(spark, data_dir)
    location = new_location(spark, "history")
    history_df = views.maintain_history(
        source, CUSTOMERS_TOPIC, CUSTOMERS, location
    ).result()
    valid_from = F.col("msg_timestamp").alias("valid_from")
    return history_df.select(
        "msg_partition", "msg_offset", *CUSTOMERS.columns, valid_from, "valid_to"
    )


def stream_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current customers per email domain."""
    source = feed(spark, data_dir)
    location = new_location(spark, "domains")
    spec = CUSTOMERS.keeping("email")
    domain = email_domain(F.col("email"))
    counts_df = views.maintain_group_counts(
        source, CUSTOMERS_TOPIC, spec, domain, location
    ).result()
    return counts_df.toDF("email_domain", "customer_count")


def stream_joined_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current order lines to current customer emails and flag orphaned foreign keys."""
    source = feed(spark, data_dir)
    location = new_location(spark, "lines")
    line_spec = ORDER_LINES.keeping("customer_id", "quantity")
    customer_spec = CUSTOMERS.keeping("email")
    job = views.maintain_joined_view(
        source, PREFIX, line_spec, customer_spec, ["customer_id"], location
    )
    is_orphan = F.col("customer_id").isNotNull() & F.col("parent_row").isNull()
    return job.result().select(
        *line_spec.columns, "parent_row.email", is_orphan.alias("is_orphan")
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per topic, hour and operation."""
    source = feed(spark, data_dir)
    location = new_location(spark, "hours")
    return activity.maintain_hourly_counts(source, None, location).result()


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's updates so downstream systems can react once per session."""
    source = feed(spark, data_dir)
    location = new_location(spark, "sessions")
    return activity.maintain_edit_sessions(
        source, CUSTOMERS_TOPIC, CUSTOMERS, _SESSION_GAP, location
    ).result()


def stream_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter keys in each topic using a fixed-size sketch."""
    source = feed(spark, data_dir)
    location = new_location(spark, "keys")
    return activity.maintain_heavy_hitters(
        source, None, location, resolution=1000
    ).result()
