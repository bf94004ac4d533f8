"""Inspect message contents without a table spec.

Unless noted otherwise, each operator returns one row per non-tombstone record, identified by its
topic, partition and offset.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from rowtide.functions import envelopes
from rowtide.functions.documents import (
    evaluate_once,
    parse_json_object,
    parse_with_quoted_numbers,
    unquote_numbers,
)
from rowtide.functions.times import from_epoch_millis
from rowtide.model import POSITION_COLUMNS, TEXT, struct_of
from rowtide.operators.decode import drop_tombstones


def extract_fields(records: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """One text column per path into the value, such as ``{"email": "payload.after.email"}``.

    Objects and lists come as JSON text, and every number keeps its digits.
    """
    split_paths = {name: path.split(".") for name, path in paths.items()}
    root_fields = sorted({root for root, *_ in split_paths.values()})
    json_schema = struct_of(**dict.fromkeys(root_fields, VariantType()))
    # Casting renames fields by position, which disambiguates names that differ only in case.
    positional_schema = struct_of(
        **{f"_{i}": VariantType() for i in range(len(root_fields))}
    )
    parsed_value = parse_with_quoted_numbers(F.col("msg_value"), json_schema).cast(
        positional_schema
    )

    def extract_field(root: str, *segments: str) -> Column:
        path = "$" + "".join(f'["{segment}"]' for segment in segments)
        return unquote_numbers(
            F.try_variant_get(f"_value._{root_fields.index(root)}", path, "string")
        )

    parsed_df = drop_tombstones(records).withColumn("_value", parsed_value)
    return parsed_df.select(
        *POSITION_COLUMNS,
        *(extract_field(*path).alias(name) for name, path in split_paths.items()),
    )


def payload_keys(records: DataFrame) -> DataFrame:
    """Return the payload's top-level field names, in document order, as ``member_names``."""
    names = F.map_keys(envelopes.parse_payload(F.col("msg_value"), MapType(TEXT, TEXT)))
    return drop_tombstones(records).select(
        *POSITION_COLUMNS, names.alias("member_names")
    )


def with_source_block(records: DataFrame) -> DataFrame:
    """Add ``op`` and the ``source`` metadata struct, dropping records without source metadata."""
    payload_schema = struct_of(op=TEXT, source=envelopes.SOURCE_METADATA_SCHEMA)
    payload = evaluate_once(envelopes.parse_payload(F.col("msg_value"), payload_schema))
    parsed_df = drop_tombstones(records).withColumn("_payload", payload)
    return parsed_df.select(*records.columns, "_payload.*").where(
        F.col("source").isNotNull()
    )


def source_metadata(records: DataFrame) -> DataFrame:
    """Return the database, table, transaction and LSN of each change that has source metadata."""
    source = F.col("source")
    return with_source_block(records).select(
        *POSITION_COLUMNS,
        source["db"].alias("source_db"),
        source["schema"].alias("source_schema"),
        source["table"].alias("source_table"),
        source["snapshot"].alias("snapshot_flag"),
        source["txId"].alias("tx_id"),
        source["lsn"].alias("lsn"),
        from_epoch_millis(source["ts_ms"]).alias("commit_ts"),
    )


def schema_field_names(records: DataFrame) -> DataFrame:
    """Return the embedded schema's top-level field names as ``field_names``."""
    names = envelopes.embedded_field_names(F.col("msg_value"))
    return drop_tombstones(records).select(
        *POSITION_COLUMNS, names.alias("field_names")
    )


def schema_field_lookup(records: DataFrame, name: str) -> DataFrame:
    """Return the embedded schema's first field descriptor named ``name``, or nulls if not found."""
    first_match = envelopes.find_embedded_descriptor(F.col("msg_value"), name)
    descriptor = F.col("_descriptor")
    return (
        drop_tombstones(records)
        .withColumn("_descriptor", first_match)
        .select(
            *POSITION_COLUMNS,
            descriptor["type"].alias("descriptor_type"),
            descriptor["optional"].alias("is_optional"),
            descriptor["fields"]["field"].alias("field_names"),
            descriptor["fields"]["type"].alias("field_types"),
        )
    )


def schema_drift_timeline(records: DataFrame) -> DataFrame:
    """Return the record count and first and last seen times per topic, column and declared type.

    ``is_new`` flags column/type pairs absent from the topic's earliest schema. Records are
    pre-aggregated by schema string so that only a few schemas per topic need to be parsed.
    """
    declared_fields = envelopes.find_embedded_descriptor(F.col("schema_text"), "after")[
        "fields"
    ]
    name_type_pairs = F.transform(
        declared_fields, lambda field: field.dropFields("optional")
    )
    return (
        drop_tombstones(records)
        .groupBy(
            "topic", envelopes.strip_payload(F.col("msg_value")).alias("schema_text")
        )
        .agg(
            F.count("*").alias("records"),
            F.min("msg_timestamp").alias("first"),
            F.max("msg_timestamp").alias("last"),
        )
        .select(
            "*",
            F.inline(F.array_distinct(name_type_pairs)).alias(
                "column_name", "column_type"
            ),
        )
        .dropna(subset=["column_name", "column_type"])
        .groupBy("topic", "column_name", "column_type")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn(
            "is_new",
            F.col("first_seen") > F.min("first_seen").over(Window.partitionBy("topic")),
        )
    )


def embedded_schema_violations(records: DataFrame) -> DataFrame:
    """Return one row per after-image field that violates the message's embedded schema.

    A field is ``undeclared`` if it has no descriptor, and ``required_missing`` if it is declared
    as required but is missing or null.
    """
    envelope_schema = struct_of(
        schema=envelopes.embedded_schema_type(),
        payload=struct_of(after=MapType(TEXT, TEXT)),
    )
    row = F.col("row")
    declared_fields = F.col("declared")
    missing_fields = F.filter(
        declared_fields, lambda field: ~field["optional"] & row[field["field"]].isNull()
    )
    fields_by_violation = F.create_map(
        F.lit("undeclared"),
        F.array_except(F.map_keys(row), declared_fields["field"]),
        F.lit("required_missing"),
        F.array_distinct(F.array_compact(missing_fields["field"])),
    )
    return (
        drop_tombstones(records)
        .select(
            *POSITION_COLUMNS,
            evaluate_once(parse_json_object(F.col("msg_value"), envelope_schema)).alias(
                "value"
            ),
        )
        .withColumn("row", F.col("value.payload.after"))
        .withColumn(
            "declared", envelopes.find_descriptor(F.col("value.schema"), "after").fields
        )
        .where(row.isNotNull())
        .select(
            *POSITION_COLUMNS,
            F.explode(fields_by_violation).alias("violation", "names"),
        )
        .select(*POSITION_COLUMNS, F.explode("names").alias("field_name"), "violation")
    )
