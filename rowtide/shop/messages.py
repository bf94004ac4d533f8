"""Queries that parse and inspect JSON message keys and CDC envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions import documents
from rowtide.functions.envelopes import parse_payload
from rowtide.model import LONG, POSITION_COLUMNS, TEXT, struct_of
from rowtide.operators import decode, inspection
from rowtide.shop.dataset import (
    CUSTOMERS,
    CUSTOMERS_TOPIC,
    ORDER_LINES,
    ORDER_LINES_TOPIC,
    records,
)


def flatten_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the customers topic into log rows using the declared schema, without validation."""
    return decode.flatten_changes(records(spark, data_dir, CUSTOMERS_TOPIC), CUSTOMERS)


def change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the operation, id and new values from each customer event without a schema."""
    return decode.extract_change_rows(
        records(spark, data_dir, CUSTOMERS_TOPIC), "id", CUSTOMERS.values
    )


def project_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key, offset and timestamp that trace each log row to its source record."""
    events_df = decode.drop_tombstones(records(spark, data_dir, CUSTOMERS_TOPIC))
    return events_df.select(*decode.lineage_columns())


def parse_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the composite key of every order line record, including tombstones."""
    key = parse_payload(F.col("msg_key"), ORDER_LINES.type_of(ORDER_LINES.keys))
    parsed_df = records(spark, data_dir, ORDER_LINES_TOPIC).withColumn("key", key)
    return parsed_df.select("msg_partition", "msg_offset", "key.*")


def parse_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each customer event's operation, emit timestamp and typed before and after images."""
    payload_schema = struct_of(
        op=TEXT, ts_ms=LONG, before=CUSTOMERS.row, after=CUSTOMERS.row
    )
    return (
        decode.drop_tombstones(records(spark, data_dir, CUSTOMERS_TOPIC))
        .withColumn("payload", parse_payload(F.col("msg_value"), payload_schema))
        .select("msg_partition", "msg_offset", "payload.*")
        .withColumnsRenamed({"before": "before_row", "after": "after_row"})
    )


def split_corrupt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records as valid or corrupt, including the raw text of the corrupt ones."""
    raw_text = F.when(F.col("is_corrupt"), F.col("msg_value").cast("string")).alias(
        "raw_text"
    )
    return decode.mark_corrupt(records(spark, data_dir)).select(
        *POSITION_COLUMNS, "is_corrupt", raw_text
    )


def payload_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields from each envelope by JSON path."""
    paths = {
        "op": "payload.op",
        "email": "payload.after.email",
        "after_json": "payload.after",
        "payload_json": "payload",
    }
    return inspection.extract_fields(records(spark, data_dir), paths)


def source_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source database, table, transaction and LSN of each change."""
    return inspection.source_metadata(records(spark, data_dir))


def payload_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field names in each payload."""
    return inspection.payload_keys(records(spark, data_dir))


def schema_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field names declared in each message's embedded schema."""
    return inspection.schema_field_names(records(spark, data_dir))


def schema_field_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ``after`` field descriptor in each message's embedded schema."""
    return inspection.schema_field_lookup(records(spark, data_dir), "after")


def schema_drift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when source columns were added or changed type, based on the embedded schemas."""
    return inspection.schema_drift_timeline(records(spark, data_dir))


def embedded_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find after-image fields that violate their message's embedded schema."""
    return inspection.embedded_schema_violations(records(spark, data_dir))


def canonical_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize customer keys and values so equivalent JSON yields identical strings."""
    return records(spark, data_dir, CUSTOMERS_TOPIC).select(
        "msg_partition",
        "msg_offset",
        documents.canonical_json(F.col("msg_key")).alias("key_json"),
        documents.canonical_json(F.col("msg_value")).alias("value_json"),
    )
