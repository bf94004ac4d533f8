"""Batch and streaming ingestion of topics into change logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.schemas import project_inferred_fields
from rowtide.functions.times import timestamp_literal
from rowtide.model import LONG, TEXT, struct_of
from rowtide.operators.decode import decode_records, flatten_changes
from rowtide.operators.inference import infer_topic_schemas
from rowtide.operators.state import current_state
from rowtide.plans import ingest
from rowtide.plans.change_log import ChangeLog
from rowtide.scratch import new_location
from rowtide.shop import dataset
from rowtide.shop.dataset import (
    CUSTOMERS,
    CUSTOMERS_TOPIC,
    ORDER_LINES,
    ORDER_LINES_TOPIC,
    feed,
    records,
    topics,
)
from rowtide.sources.schema_files import save_topic_schemas, saved_spec
from rowtide.streaming import ingest as streaming
from rowtide.streaming.fanout import TopicLogs
from rowtide.streaming.runner import get_checkpoint_location

# Fields stored in the customer change log. Their types are inferred from the topic.
LOGGED_FIELDS = {"keys": CUSTOMERS.keys, "columns": CUSTOMERS.values}

_LOADER = "loader"
_SCHEMAS_SAVED_AT = datetime(2024, 3, 10)
_SECOND_LOAD_FROM = datetime(2024, 3, 15)


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new change log from the entire customers topic and read it back."""
    source = topics(spark, data_dir)
    location = new_location(spark, "log")
    return ingest.ingest_batch(
        source, CUSTOMERS_TOPIC, location, **LOGGED_FIELDS
    ).read()


def topic_to_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw customer records into a change log and derive the table's current state."""
    source = topics(spark, data_dir)
    location = new_location(spark, "log")
    log = ingest.ingest_batch(source, CUSTOMERS_TOPIC, location, CUSTOMERS)
    return current_state(log.read().drop("updated_at"), CUSTOMERS.keys)


def ingest_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customers topic in two batches, evolving the schema to add a phone column."""
    customers_df = records(spark, data_dir, CUSTOMERS_TOPIC)
    location = new_location(spark, "log")
    is_first_batch = F.col("msg_timestamp") < timestamp_literal(_SECOND_LOAD_FROM)
    ingest.ingest_evolving(customers_df.where(is_first_batch), CUSTOMERS, location)
    log_df = ingest.ingest_evolving(
        customers_df.where(~is_first_batch), CUSTOMERS, location
    ).read()
    phone_cols = project_inferred_fields(log_df.schema, struct_of(phone=TEXT))
    return log_df.select(
        "msg_partition", "msg_offset", "op", *CUSTOMERS.columns, *phone_cols
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover customer changes that lack the payload wrapper or a valid key."""
    log = ChangeLog(spark, new_location(spark, "log"))
    log.create_or_replace(CUSTOMERS)
    results_df = ingest.replay_invalid_records(
        records(spark, data_dir, CUSTOMERS_TOPIC), log
    )
    return results_df.select(
        "msg_partition", "msg_offset", "is_recovered", "op", *CUSTOMERS.columns
    )


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customers topic into a change log from the earliest offsets and read it back."""
    source = feed(spark, data_dir)
    location = new_location(spark, "log")
    return streaming.ingest_stream(
        source, CUSTOMERS_TOPIC, location, **LOGGED_FIELDS
    ).result()


def ingest_saved_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save schemas inferred from early order lines, then stream the topic with them fixed."""
    schema_location = new_location(spark, "schemas")
    log_location = new_location(spark, "log")
    lines_df = records(spark, data_dir, ORDER_LINES_TOPIC)
    sample_df = lines_df.where(
        F.col("msg_timestamp") < timestamp_literal(_SCHEMAS_SAVED_AT)
    )
    save_topic_schemas(spark, infer_topic_schemas(sample_df), schema_location)

    spec = saved_spec(spark, schema_location, ORDER_LINES_TOPIC)
    job = streaming.ingest_with_offsets(
        feed(spark, data_dir), ORDER_LINES_TOPIC, spec, log_location
    )
    row_cols = project_inferred_fields(spec.row, ORDER_LINES.row)
    return (
        job.result().select("msg_partition", "msg_offset", "op", *row_cols).drop("note")
    )


def stream_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customers topic into a log from the loader's offsets, skipping the backlog."""
    start_offsets = dataset.start_offsets(spark, data_dir, _LOADER, CUSTOMERS_TOPIC)
    source = feed(spark, data_dir)
    location = new_location(spark, "log")
    job = streaming.ingest_stream(
        source, CUSTOMERS_TOPIC, location, CUSTOMERS, start=start_offsets
    )
    return job.result()


def backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the existing change log up to the loader's offsets, then switch to streaming."""
    source = feed(spark, data_dir)
    location = new_location(spark, "log")
    log = ChangeLog(spark, location)
    log.create_or_replace(CUSTOMERS)
    log.table.append(dataset.customer_log(spark, data_dir))
    cutover_offsets = dataset.start_offsets(spark, data_dir, _LOADER, CUSTOMERS_TOPIC)
    ingest.backfill(source.topics, CUSTOMERS_TOPIC, log, end=cutover_offsets)
    return streaming.ingest_stream(source, CUSTOMERS_TOPIC, location).result()


def stream_topic_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each inventory topic into its own change log and return the union of all logs."""
    logs = TopicLogs(spark, f"{dataset.PREFIX}.inventory.", new_location(spark, "logs"))
    logs.follow(feed(spark, data_dir)).awaitTermination()
    return logs.read_together(
        keys=struct_of(id=LONG, order_id=LONG, line_no=LONG),
        values=struct_of(email=TEXT, quantity=LONG),
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered customer changes so that each appears exactly once."""
    source = feed(spark, data_dir)
    location = new_location(spark, "changes")
    return streaming.deduplicate_stream(
        source, CUSTOMERS_TOPIC, CUSTOMERS, location
    ).result()


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the customers topic and archive its raw records before they expire."""
    source = feed(spark, data_dir)
    location = new_location(spark, "archive")
    stream_df = source.records(CUSTOMERS_TOPIC, get_checkpoint_location(location))
    archive_df = decode_records(
        streaming.append_stream(source, stream_df, location).result()
    )
    return archive_df.select(
        "msg_partition", "msg_offset", "msg_timestamp", "key_text", "value_text"
    )


def table_append_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append flattened customer changes to a table in micro-batches, without a quarantine."""
    source = feed(spark, data_dir)
    location = new_location(spark, "log")
    changes_df = flatten_changes(
        source.records(CUSTOMERS_TOPIC, get_checkpoint_location(location)), CUSTOMERS
    )
    return streaming.append_stream(source, changes_df, location).result()
