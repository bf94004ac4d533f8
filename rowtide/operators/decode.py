"""Parse raw Kafka records into typed rows. All transforms are shuffle-free and support streaming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from rowtide.functions.documents import is_json_object, evaluate_once, parse_json_object
from rowtide.functions.envelopes import (
    find_descriptor,
    embedded_schema_type,
    parse_envelope,
    parse_payload,
    row_columns,
    wire_type,
)
from rowtide.functions.logical_types import decode_logical
from rowtide.model import DELETE, LONG, RECORD_ORDER, TEXT, TableSpec, struct_of
from rowtide.operators.state import filter_valid_changes

PARSED_KEY = "_opened_key"
PARSED_ROW = "_opened_row"
PARSED_OLD_ROW = "_opened_old_row"


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text``: the raw bytes decoded as UTF-8, without parsing."""
    return records.withColumns(
        {
            f"{part}_text": F.col(f"msg_{part}").cast("string")
            for part in ("key", "value")
        }
    )


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Drop the null-valued records that follow deletes. An empty value is not a tombstone."""
    return records.where(F.col("msg_value").isNotNull())


def filter_table_topics(records: DataFrame, prefix: str) -> DataFrame:
    """Keep records from topics named ``<prefix><table_name>`` and add ``table_name``."""
    topic = F.col("topic")
    table_name = F.substr(topic, F.lit(len(prefix) + 1))
    return records.where(topic.startswith(prefix)).withColumn("table_name", table_name)


def mark_corrupt(records: DataFrame) -> DataFrame:
    """Drop tombstones and add ``is_corrupt``, true if the value is not one complete JSON object."""
    return drop_tombstones(records).withColumn(
        "is_corrupt", ~is_json_object(F.col("msg_value"))
    )


def split_corrupt(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid and corrupt DataFrames, preserving positions and raw bytes."""
    flagged_df = mark_corrupt(records)
    is_corrupt = F.col("is_corrupt")
    return flagged_df.where(~is_corrupt).drop("is_corrupt"), flagged_df.where(
        is_corrupt
    ).drop("is_corrupt")


def lineage_columns() -> list[Column]:
    """Return the change log lineage columns: ``kafka_key``, ``kafka_offset`` and ``created_at``."""
    return [
        F.col("msg_key").cast("string").alias("kafka_key"),
        F.col("msg_offset").alias("kafka_offset"),
        F.col("msg_timestamp").alias("created_at"),
    ]


def parse_envelopes(
    records: DataFrame, spec: TableSpec | None = None, provisional: bool = False
) -> DataFrame:
    """Parse each key and value once, adding ``is_tombstone``, ``is_corrupt``, ``op`` and ``lsn``.

    The key and after image are stored in intermediate columns for ``with_table_columns``. Without
    ``spec`` they are parsed as variants, along with the before image, so that a schema can be
    inferred first. Only corrupt records keep their raw value, so only a small fraction of the
    input needs to be staged.

    Pass ``provisional`` instead of ``spec`` to prepare for ``apply_table_spec``. Records that a
    variant may not represent exactly, such as those with duplicate field names, then also keep
    their raw value.
    """
    key_type = row_type = VariantType()
    if spec:
        key_type, row_type = (
            wire_type(spec.type_of(names)) for names in (spec.keys, spec.values)
        )
    payload_schema = struct_of(op=TEXT, source=struct_of(lsn=LONG), after=row_type)
    if not spec:
        payload_schema.add("before", row_type)
    raw_value = F.col("msg_value")
    payload = F.col("_parsed.value.payload")
    parsed = F.struct(
        parse_payload(F.col("msg_key"), key_type).alias("key"),
        parse_envelope(raw_value, payload_schema, note_skips=provisional).alias(
            "value"
        ),
    )
    is_corrupt = F.col("_parsed.value").isNull() & raw_value.isNotNull()
    output_columns = {
        "msg_value": F.when(is_corrupt, raw_value),
        "is_tombstone": raw_value.isNull(),
        "is_corrupt": is_corrupt,
        "op": payload["op"],
        "lsn": payload["source"]["lsn"],
        PARSED_KEY: F.col("_parsed.key"),
        PARSED_ROW: payload["after"],
    }
    if not spec:
        output_columns[PARSED_OLD_ROW] = payload["before"]
    if provisional:
        after = payload["after"]
        has_after = after.isNotNull() & ~F.is_variant_null(after)
        has_non_object_after = (
            has_after & after.try_cast(struct_of(unused=TEXT)).isNull()
        )
        needs_reparse = (
            is_corrupt | F.col("_parsed.value.has_skips") | has_non_object_after
        )
        output_columns["msg_value"] = F.when(needs_reparse, raw_value)
    return (
        records.withColumn("_parsed", evaluate_once(parsed))
        .withColumns(output_columns)
        .drop("_parsed")
    )


def apply_table_spec(provisional: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert provisional envelopes to match the result of parsing with ``spec``.

    ``RowShape.is_plain`` must hold for ``spec``. Only keys that fail a JSON round trip and the few
    retained raw values are reparsed.
    """
    key_type, row_type = (
        wire_type(spec.type_of(names)) for names in (spec.keys, spec.values)
    )
    raw_key = F.col("msg_key").cast("string")
    raw_value = F.col("msg_value")
    payload = F.col("_value.payload")
    reparsed_value = parse_envelope(raw_value, struct_of(op=TEXT, after=row_type))
    cast_key = F.col(PARSED_KEY).try_cast(key_type)
    cast_row = F.col(PARSED_ROW).try_cast(row_type)
    # Casting coerces mistyped keys, so use the result only if it serializes to the original payload.
    key_round_trips = raw_key.endswith(
        F.concat(F.lit(',"payload":'), F.to_json(cast_key), F.lit("}"))
    )
    output_columns = {
        "is_corrupt": F.col("_value").isNull() & raw_value.isNotNull(),
        "op": F.when(raw_value.isNull(), F.col("op")).otherwise(payload["op"]),
        PARSED_KEY: F.when(key_round_trips, cast_key).otherwise(
            parse_payload(raw_key, key_type)
        ),
        PARSED_ROW: F.when(raw_value.isNull(), cast_row).otherwise(payload["after"]),
    }
    parsed_df = provisional.withColumn(
        "_value", F.when(raw_value.isNotNull(), reparsed_value)
    )
    return parsed_df.withColumns(output_columns).drop("_value", PARSED_OLD_ROW)


def with_table_columns(envelopes: DataFrame, spec: TableSpec) -> DataFrame:
    """Expand the key and after image of parsed envelopes into the table's typed columns.

    Key columns come from the message key, so they are also populated for deletes. Fields that are
    missing, mistyped or part of a malformed document are null.
    """
    columns = []
    for source_column, column_names in (
        (PARSED_KEY, spec.keys),
        (PARSED_ROW, spec.values),
    ):
        parsed = F.col(source_column)
        schema = spec.type_of(column_names)
        if isinstance(envelopes.schema[source_column].dataType, VariantType):
            parsed = parsed.try_cast(wire_type(schema))
        columns += row_columns(parsed, schema)
    return envelopes.select("*", *columns).drop(PARSED_KEY, PARSED_ROW, PARSED_OLD_ROW)


def parse_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse envelopes using a known table spec and add the table's columns."""
    return with_table_columns(parse_envelopes(records, spec), spec)


def log_rows(parsed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project parsed records onto the change log schema."""
    key, offset, created_at = lineage_columns()
    return parsed_df.select(key, offset, "op", *spec.columns, created_at)


def flatten_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one change log row per non-tombstone record. Corrupt values yield a null ``op``."""
    return log_rows(parse_records(drop_tombstones(records), spec), spec)


def extract_change_rows(
    records: DataFrame, key: str, field_names: Sequence[str]
) -> DataFrame:
    """Extract each event's position, operation, integer key and new values as strings.

    Fields are looked up by name, so no schema is needed. Values are always null for deletes.
    """
    is_delete = F.col("op").eqNullSafe(DELETE)
    key_column = F.try_variant_get(PARSED_KEY, f'$["{key}"]', "bigint").alias(key)
    value_columns = [
        F.when(
            ~is_delete, F.try_variant_get(PARSED_ROW, f'$["{name}"]', "string")
        ).alias(name)
        for name in field_names
    ]
    envelopes = parse_envelopes(drop_tombstones(records))
    return envelopes.select(
        "msg_partition", "msg_offset", "op", key_column, *value_columns
    )


def select_with_positions(parsed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the topic position, operation, LSN and table columns of parsed records."""
    return parsed_df.select(*RECORD_ORDER, "op", "lsn", *spec.columns)


def parse_valid_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return records with a complete key and a readable operation as typed rows, without raw bytes."""
    return filter_valid_changes(
        select_with_positions(parse_records(drop_tombstones(records), spec), spec),
        spec.keys,
    )


def decode_logical_types(
    records: DataFrame, plain_schema: StructType, encoded_schema: StructType
) -> DataFrame:
    """Keep records with an after image and add its fields, decoding those in ``encoded_schema``.

    Decoding uses each message's embedded schema, so changes of scale or unit are handled. A
    non-null field that cannot be decoded exactly becomes null and sets ``is_decoded`` to false.
    """
    row_type = StructType(
        [
            *wire_type(plain_schema),
            *struct_of(**dict.fromkeys(encoded_schema.names, TEXT)),
        ]
    )
    schema_type = embedded_schema_type(name=TEXT, parameters=struct_of(scale=TEXT))
    envelope_schema = struct_of(schema=schema_type, payload=struct_of(after=row_type))
    after = F.col("_value.payload.after")
    after_descriptor = find_descriptor(F.col("_value.schema"), "after")
    descriptors = {
        name: find_descriptor(after_descriptor, name) for name in encoded_schema.names
    }
    decoded_columns = {
        f.name: decode_logical(after[f.name], F.col(f.name), f.dataType)
        for f in encoded_schema
    }
    failure_flags = F.array(
        *(after[name].isNotNull() & F.isnull(name) for name in encoded_schema.names)
    )
    return (
        records.withColumn(
            "_value",
            evaluate_once(parse_json_object(F.col("msg_value"), envelope_schema)),
        )
        .where(after.isNotNull())
        .select("*", *row_columns(after, plain_schema))
        .withColumns(descriptors)
        .withColumns(decoded_columns)
        .withColumn("is_decoded", ~F.array_max(failure_flags))
        .drop("_value")
    )


def recover_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply fallback parsing to the non-tombstone records that ``parse_valid_changes`` skips.

    A document without an envelope is treated as the payload itself. A missing key falls back to
    the after image, then the before image. ``is_recovered`` is true if both a key and an operation
    were found; otherwise ``op`` and the table's columns are null.
    """
    key_type = wire_type(spec.type_of(spec.keys))
    payload_type = struct_of(op=TEXT, before=key_type, after=wire_type(spec.row))

    def parse_with_optional_envelope(column: str, schema: StructType) -> Column:
        return evaluate_once(
            parse_json_object(
                F.col(column), StructType([*struct_of(payload=schema), *schema])
            )
        )

    def extract_payload(document: Column) -> Column:
        return F.coalesce(document["payload"], document.dropFields("payload"))

    def extract_key(row: Column, schema: StructType) -> Column:
        columns = dict(zip(schema.names, row_columns(row, schema)))
        key_columns = [columns[name] for name in spec.keys]
        return F.when(
            F.least(F.lit(True), *(c.isNotNull() for c in key_columns)),
            F.struct(*key_columns),
        )

    key = F.col("_key")
    value = F.col("_value")
    key_schema = spec.type_of(spec.keys)
    payload = extract_payload(value)
    recovered_key = F.coalesce(
        extract_key(extract_payload(key), key_schema),
        extract_key(payload["after"], spec.row),
        extract_key(payload["before"], key_schema),
    )
    recovered_change = F.struct(
        payload["op"].alias("op"),
        recovered_key.alias("key"),
        payload["after"].alias("row"),
    )
    after_columns = dict(zip(spec.columns, row_columns(F.col("_found.row"), spec.row)))
    return (
        drop_tombstones(records)
        .withColumn("_key", parse_with_optional_envelope("msg_key", key_type))
        .withColumn("_value", parse_with_optional_envelope("msg_value", payload_type))
        .where(
            extract_key(key["payload"], key_schema).isNull()
            | value["payload"]["op"].isNull()
        )
        .withColumn(
            "_found",
            F.when(
                payload["op"].isNotNull() & recovered_key.isNotNull(), recovered_change
            ),
        )
        .select(
            *records.columns,
            F.col("_found").isNotNull().alias("is_recovered"),
            "_found.op",
            "_found.key.*",
            *(after_columns[name] for name in spec.values),
        )
    )
