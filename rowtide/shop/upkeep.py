"""Inspection and maintenance of the stored customer change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import sampling
from rowtide.plans import maintenance
from rowtide.scratch import new_location
from rowtide.shop.dataset import CUSTOMERS, CUSTOMERS_TOPIC, customer_log, records
from rowtide.sources.tables import open_table

_RETAIN_FROM = datetime(2024, 2, 1)


def scan_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full change log."""
    return customer_log(spark, data_dir)


def preview_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 oldest rows of the change log."""
    return sampling.preview(customer_log(spark, data_dir), rows=20)


def sample_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the full histories of 10% of customers for a test copy of the log."""
    return sampling.sample_histories(
        customer_log(spark, data_dir), CUSTOMERS.keys, share=0.1
    )


def rewrite_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping loads, rewrite the log partitioned by day and read it back."""
    log_df = customer_log(spark, data_dir)
    location = new_location(spark, "log")
    return maintenance.rewrite_log(log_df, CUSTOMERS, location).read()


def apply_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log without versions that expired before February 2024, and read it back."""
    log_df = customer_log(spark, data_dir)
    location = new_location(spark, "log")
    return maintenance.apply_retention(log_df, CUSTOMERS, _RETAIN_FROM, location).read()


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with deleted customers' names and emails erased, and read it back."""
    log_df = customer_log(spark, data_dir)
    location = new_location(spark, "log")
    return maintenance.erase_deleted(log_df, CUSTOMERS, location).log.read()


def reconcile_missed_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deletes for customers active in the old log but missing from the new snapshot."""
    log_df = customer_log(spark, data_dir)
    snapshot_df = records(spark, data_dir, CUSTOMERS_TOPIC)
    target_table = open_table(spark, new_location(spark, "deletes"))
    return maintenance.sweep_missed_deletes(
        log_df, snapshot_df, CUSTOMERS, target_table
    )
