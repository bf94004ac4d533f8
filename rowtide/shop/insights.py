"""Analytics queries over the customer change history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.text import email_tld
from rowtide.operators import forecasts, history, identity
from rowtide.operators.state import current_state
from rowtide.plans.snapshots import store_version_history
from rowtide.scratch import new_location
from rowtide.shop.dataset import CUSTOMERS, changes, customer_log


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 customer history and read it back."""
    log_df = customer_log(spark, data_dir)
    location = new_location(spark, "history")
    return store_version_history(log_df, CUSTOMERS, location).read()


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns changed by each update, with their old and new values."""
    return history.column_change_audit(customer_log(spark, data_dir), CUSTOMERS)


def daily_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily change volumes and end-of-day customer counts."""
    return history.daily_change_summary(customer_log(spark, data_dir), CUSTOMERS.keys)


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid operation sequences per customer, such as an update after a delete."""
    return history.lifecycle_violations(customer_log(spark, data_dir), CUSTOMERS.keys)


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current customers with the same name but different ids."""
    current_df = current_state(customer_log(spark, data_dir), CUSTOMERS.keys)
    return identity.find_duplicate_rows(current_df, "id", ["first_name", "last_name"])


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that have ever shared an email address, directly or transitively."""
    return identity.identity_clusters(customer_log(spark, data_dir), "id", "email")


def key_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer primary key change with the final id it resolves to."""
    return identity.key_change_chains(
        changes(spark, data_dir, CUSTOMERS.keeping()), "id"
    )


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume spikes and inactive hours in February 2024 against a January baseline."""
    return forecasts.change_volume_anomalies(
        customer_log(spark, data_dir),
        learn_from=datetime(2024, 1, 1),
        start=datetime(2024, 2, 1),
        end=datetime(2024, 3, 1),
    )


def deletion_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's risk of deletion within 20 days, as of February 10, 2024."""
    return forecasts.deletion_risk_scores(
        customer_log(spark, data_dir),
        CUSTOMERS.keys,
        segment=email_tld(F.col("email")),
        cutoff=datetime(2024, 2, 10),
        horizon=timedelta(days=20),
    )
