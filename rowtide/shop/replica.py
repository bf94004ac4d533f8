"""Current and point-in-time state of the shop tables, rebuilt from change events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.documents import evaluate_once
from rowtide.functions.envelopes import parse_payload
from rowtide.model import INSERT, RECORD_ORDER, TEXT, struct_of
from rowtide.operators import joins, state
from rowtide.plans import snapshots
from rowtide.scratch import new_location
from rowtide.shop import dataset
from rowtide.shop.dataset import CUSTOMERS, ORDER_LINES, changes, customer_log

_MONTH_END = datetime(2024, 2, 1)
_LAST_SYNC = datetime(2024, 1, 15)
_NEXT_SYNC = datetime(2024, 2, 15)


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current, non-deleted customers from the change log."""
    return state.current_state(customer_log(spark, data_dir), CUSTOMERS.keys)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest log row for each customer, including deleted customers."""
    return state.latest_per_key(customer_log(spark, data_dir), CUSTOMERS.keys)


def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's log rows from newest to oldest."""
    return state.rank_versions(customer_log(spark, data_dir), CUSTOMERS.keys)


def exclude_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter delete events out of the customer log."""
    return state.exclude_deletes(customer_log(spark, data_dir))


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers as of the end of January 2024."""
    state_df = state.state_as_of(
        customer_log(spark, data_dir), CUSTOMERS.keys, _MONTH_END
    )
    return state_df.select(*CUSTOMERS.columns, "created_at")


def weekly_state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write end-of-week snapshots of the customers table and read them all back."""
    log_df = customer_log(spark, data_dir)
    location = new_location(spark, "weeks")
    return snapshots.store_weekly_snapshots(log_df, CUSTOMERS, location).read()


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net change per customer between mid-January and mid-February 2024."""
    return state.net_changes(
        customer_log(spark, data_dir), CUSTOMERS, _LAST_SYNC, _NEXT_SYNC
    )


def composite_key_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current order lines from their topic using their two-column composite key."""
    spec = ORDER_LINES.keeping(
        "customer_id", "sku", "quantity", "unit_price", "shipped", "tags"
    )
    state_df = state.current_state(
        changes(spark, data_dir, spec), spec.keys, RECORD_ORDER
    )
    return state_df.select(*spec.columns)


def state_in_source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current customers in source commit order, which is unaffected by clock skew."""
    state_df = state.state_in_source_order(
        changes(spark, data_dir, CUSTOMERS), CUSTOMERS
    )
    return state_df.select("id", "lsn", *CUSTOMERS.values, "time_order_differs")


def merge_into_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer state from the old log, merge in the topic's changes and read it back."""
    log_df = customer_log(spark, data_dir)
    location = new_location(spark, "state")
    state_table = snapshots.store_state(log_df, CUSTOMERS, location)
    snapshots.merge_changes(state_table, changes(spark, data_dir, CUSTOMERS))
    changed_at = F.col("msg_timestamp").alias("changed_at")
    return state_table.read().select(*CUSTOMERS.columns, changed_at, "merge_action")


def reconcile_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes needed to reconcile the customers replica with the source."""
    replica = state.current_state(
        changes(spark, data_dir, CUSTOMERS), CUSTOMERS.keys, RECORD_ORDER
    )
    return joins.reconcile(
        replica, dataset.table(spark, data_dir, "source_customers"), CUSTOMERS
    )


def order_lines_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inserted order line to its customer's status and email as of the insert."""
    payload_schema = struct_of(op=TEXT, after=ORDER_LINES.keeping("customer_id").row)
    inserted_lines = (
        dataset.records(spark, data_dir, dataset.ORDER_LINES_TOPIC)
        .select(
            *RECORD_ORDER,
            evaluate_once(parse_payload(F.col("msg_value"), payload_schema)).alias(
                "line"
            ),
        )
        .where(F.col("line.op") == INSERT)
        .select(*RECORD_ORDER, "line.after.*")
    )
    versions = changes(spark, data_dir, CUSTOMERS.keeping("email")).drop("lsn")
    joined_df = joins.as_of_join(
        inserted_lines, versions, {"customer_id": "id"}, RECORD_ORDER, "customer"
    )
    status = joins.row_status(F.col("customer.op"))
    return joined_df.select(
        "msg_partition",
        "msg_offset",
        *ORDER_LINES.keys,
        "customer_id",
        status.alias("customer_status"),
        F.when(status == "live", F.col("customer.email")).alias("email"),
    )
