"""Read and modify source database tables, and publish their change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.text import normalize_text
from rowtide.model import POSITION_COLUMNS
from rowtide.operators import constraints, encode, mutations, statements
from rowtide.operators.decode import decode_records, parse_records
from rowtide.plans import capture
from rowtide.scratch import new_location
from rowtide.shop.dataset import (
    CAPTURED_SCHEMAS,
    CUSTOMERS,
    ORDERS,
    PREFIX,
    records,
    table,
)
from rowtide.sources.relational import read_source_table
from rowtide.sources.topics import FileTopics, Messages

# The columns that an update statement sets.
_UPDATED_COLUMNS = ("email",)


def _read_script(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "customer_statements")


def _pending_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_script(spark, data_dir).where(F.col("verb") == "insert")


def _script_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = source_table_scan(spark, data_dir)
    script = _read_script(spark, data_dir)
    results = statements.run_script(customers, script, CUSTOMERS, _UPDATED_COLUMNS)
    return statements.script_changes(results, CUSTOMERS)


def _empty_topics(spark: SparkSession) -> FileTopics:
    return FileTopics(spark, f"{new_location(spark, 'topics')}/records", partitions=3)


def source_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customers table from the source."""
    return read_source_table(spark, data_dir, "source_customers", CUSTOMERS.columns)


def source_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid imported rows into a new customers table with consecutive ids."""
    imports = table(spark, data_dir, "customer_imports")
    location = new_location(spark, "customers")
    return capture.load_with_serial_keys(
        imports, CUSTOMERS, "import_no", location
    ).table.read()


def assign_serial_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to all imported rows in load order, without validating them."""
    imports = table(spark, data_dir, "customer_imports")
    return mutations.assign_serial_keys(imports, "id", ["import_no"])


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the customers table to initial snapshot events."""
    return mutations.snapshot_changes(source_table_scan(spark, data_dir), CUSTOMERS)


def insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers table after inserting all pending rows as one batch."""
    customers = source_table_scan(spark, data_dir)
    inserts = _pending_inserts(spark, data_dir)
    result = mutations.insert_rows(customers, inserts, CUSTOMERS, "statement_no")
    return result.rows.drop("before_row")


def update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers table after normalizing email addresses."""
    customers = source_table_scan(spark, data_dir)
    email = F.col("email")
    result = mutations.update_rows(
        customers,
        CUSTOMERS,
        condition=email.contains("@"),
        assignments={"email": normalize_text(email)},
    )
    return result.rows.withColumn("old_email", F.col("before_row.email")).drop(
        "before_row"
    )


def update_under_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate customer names and fill in missing emails, applying each update atomically."""
    full_name = F.concat("first_name", F.lit(" "), "last_name")
    placeholder_email = F.concat(F.col("id").cast("string"), F.lit("@unknown.example"))
    updates = [
        (full_name.isNotNull(), {"last_name": full_name}),
        (F.isnull("email"), {"email": placeholder_email}),
    ]
    customers = source_table_scan(spark, data_dir)
    location = new_location(spark, "updates")
    output_tables = capture.apply_updates(customers, CUSTOMERS, updates, location)
    state_df, changes, rejected_df = (
        output_table.read() for output_table in output_tables
    )
    update_counts = changes.groupBy("id").agg(
        F.count("*").cast("int").alias("update_count")
    )
    first_rejections = rejected_df.groupBy("id").agg(
        F.min("statement_no").alias("blocked_statement")
    )
    return (
        state_df.join(update_counts, "id", "left")
        .join(first_rejections, "id", "left")
        .fillna({"update_count": 0})
    )


def delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers table with each test account replaced by a delete event."""
    customers = source_table_scan(spark, data_dir)
    is_test = F.col("email").endswith(".test")
    return mutations.delete_rows(customers, CUSTOMERS, is_test).rows.drop("before_row")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the constraint violations that the pending inserts would cause."""
    customers = source_table_scan(spark, data_dir)
    inserts = _pending_inserts(spark, data_dir)
    violations = constraints.constraint_violations(customers, inserts, CUSTOMERS)
    return violations.select("statement_no", "id", "column_name", "violation")


def statement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change event with the full after image for each statement that takes effect."""
    new_values = [f"after_row.{name}" for name in CUSTOMERS.values]
    old_email = F.col("before_row.email").alias("old_email")
    changes = _script_changes(spark, data_dir)
    return changes.select("statement_no", "op", "id", *new_values, old_email)


def apply_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers table after running all pending statements in order."""
    customers = source_table_scan(spark, data_dir)
    script = _read_script(spark, data_dir)
    location = new_location(spark, "script")
    return capture.apply_script(
        customers, script, CUSTOMERS, _UPDATED_COLUMNS, location
    ).table.read()


def route_changes_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured changes to publish, each with its destination topic."""
    changes = table(spark, data_dir, "captured_changes")
    routed_df = encode.route_topics(changes, PREFIX, CAPTURED_SCHEMAS)
    return routed_df.select("topic", "change_seq", "op", "id")


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the captured changes as JSON keys and envelopes, with a tombstone for each delete."""
    encoded_df = encode.encode_envelopes(
        table(spark, data_dir, "captured_changes"), CUSTOMERS, PREFIX
    )
    return encoded_df.select(
        "change_seq", "id", "is_tombstone", "key_json", "value_json"
    )


def publish_captured_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and publish the captured changes, then read back and parse the records."""
    changes = table(spark, data_dir, "captured_changes").distinct()
    topics = _empty_topics(spark)
    capture.publish_changes(changes, CUSTOMERS, topics, PREFIX, CAPTURED_SCHEMAS)
    return parse_records(topics.read(), CUSTOMERS.keeping("email")).select(
        *POSITION_COLUMNS,
        "msg_timestamp",
        "id",
        F.col("lsn").alias("change_seq"),
        "op",
        "email",
    )


def mirror_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror all records to new topics and return the mirrored records with their value sizes.

    Mirrored records get new partitions and offsets. Per-key ordering is preserved.
    """
    column_renames = {name: f"old_{name}" for name in ("msg_partition", "msg_offset")}
    source_df = records(spark, data_dir).withColumnsRenamed(column_renames)
    mirror = _empty_topics(spark)
    message_columns = map(F.col, ("msg_key", "msg_value", "msg_timestamp"))
    mirror.publish(
        Messages(
            source_df, *message_columns, order=["old_msg_offset", "old_msg_partition"]
        )
    )
    value_bytes = F.octet_length("msg_value").cast("bigint").alias("value_bytes")
    return decode_records(mirror.read()).select(
        *POSITION_COLUMNS, "msg_timestamp", "key_text", value_bytes
    )


def replicate_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the customers and their pending changes through a topic, and return the replica."""
    customers = source_table_scan(spark, data_dir)
    changes = _script_changes(spark, data_dir).withColumnRenamed(
        "statement_no", "change_seq"
    )
    topics = _empty_topics(spark)
    location = new_location(spark, "log")
    replica = capture.replicate(customers, CUSTOMERS, topics, PREFIX, location, changes)
    return replica.select("id", "op", *CUSTOMERS.values)


def replicate_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the orders table, including numeric and timestamp columns, from snapshot events."""
    orders = read_source_table(spark, data_dir, ORDERS.name, ORDERS.columns)
    topics = _empty_topics(spark)
    location = new_location(spark, "log")
    return ORDERS.to_source(capture.replicate(orders, ORDERS, topics, PREFIX, location))
