"""Schema inference, persistence and inspection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from rowtide.functions.envelopes import parse_payload
from rowtide.functions.schemas import field_paths, project_inferred_fields
from rowtide.model import TEXT, struct_of
from rowtide.operators import inference
from rowtide.operators.decode import decode_records
from rowtide.scratch import create_local_dataframe, materialize, new_location
from rowtide.shop.dataset import (
    CUSTOMERS_TOPIC,
    ORDER_LINES,
    ORDER_LINES_TOPIC,
    records,
    table,
)
from rowtide.sources.schema_files import load_schemas, save_schemas


def _round_trip_schemas(
    spark: SparkSession, schemas: Mapping[str, StructType]
) -> dict[str, StructType]:
    location = new_location(spark, "schemas")
    save_schemas(spark, schemas, location)
    return load_schemas(spark, location)


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the schemas of the topic records, log and captured changes, and list their fields."""
    table_names = ("topic_records", "customer_log", "captured_changes")
    schemas = _round_trip_schemas(
        spark, {name: table(spark, data_dir, name).schema for name in table_names}
    )
    rows = [
        (name, *field)
        for name, schema in schemas.items()
        for field in field_paths(schema)
    ]
    output_schema = struct_of(
        table_name=TEXT, field_path=TEXT, field_no=IntegerType(), data_type=TEXT
    )
    return create_local_dataframe(spark, rows, output_schema)


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save each topic's key and value schemas, and list their fields."""
    inferred_schemas = {
        f"{topic}.{side}": schema
        for topic, schemas in inference.infer_topic_schemas(
            records(spark, data_dir)
        ).items()
        for side, schema in (("key", schemas.key), ("value", schemas.value))
    }
    rows = [
        (*name.rsplit(".", 1), path, data_type)
        for name, schema in _round_trip_schemas(spark, inferred_schemas).items()
        for path, _, data_type in field_paths(schema)
    ]
    output_schema = struct_of(topic=TEXT, side=TEXT, field_path=TEXT, data_type=TEXT)
    return create_local_dataframe(spark, rows, output_schema)


def sample_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one value per key from the customers topic."""
    sample_df = inference.sample_per_key(records(spark, data_dir, CUSTOMERS_TOPIC))
    return decode_records(sample_df).select("key_text", "value_text")


def infer_schema_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the customers topic's value schema from one value per key, and list its fields."""
    sample_df = inference.sample_per_key(records(spark, data_dir, CUSTOMERS_TOPIC))
    schema = inference.infer_json_schema(sample_df, F.col("msg_value"))
    rows = [(path, data_type) for path, _, data_type in field_paths(schema)]
    return create_local_dataframe(
        spark, rows, struct_of(field_path=TEXT, data_type=TEXT)
    )


def json_documents_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the order lines topic's JSON after images into columns with inferred types."""
    after_image = parse_payload(F.col("msg_value"), struct_of(after=TEXT))[
        "after"
    ].alias("document")
    records_df = records(spark, data_dir, ORDER_LINES_TOPIC)
    documents_df = records_df.select("msg_partition", "msg_offset", after_image)
    expanded_df = inference.expand_json_documents(materialize(documents_df), "document")
    columns = project_inferred_fields(expanded_df.schema, ORDER_LINES.row)
    return expanded_df.select("msg_partition", "msg_offset", *columns)
