"""Serialize and parse the JSON envelopes of change events.

Key and value are both ``{"schema": ..., "payload": ...}``. The key's payload is the primary key.
The value's payload has ``before``, ``after``, ``source``, ``op`` and ``ts_ms``. ``schema.fields``
describes each payload field by ``type``, ``optional`` and ``field``.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.functions.documents import is_json_object, parse_json_object
from rowtide.functions.schemas import transform_type
from rowtide.model import LONG, SNAPSHOT, TEXT, TableSpec, member_name, struct_of

# Schema of the envelope's ``source`` metadata block.
SOURCE_METADATA_SCHEMA = struct_of(
    ts_ms=LONG, snapshot=TEXT, db=TEXT, schema=TEXT, table=TEXT, txId=LONG, lsn=LONG
)

# Maps Spark type names to embedded schema type names. Other types are serialized as strings.
_EMBEDDED_TYPE_NAMES = {
    "byte": "int8",
    "short": "int16",
    "integer": "int32",
    "long": "int64",
    "float": "float",
    "double": "double",
    "boolean": "boolean",
    "binary": "bytes",
    "decimal": "decimal",
    "array": "array",
    "map": "map",
    "struct": "struct",
}
_FIELD_DESCRIPTOR_SCHEMA = struct_of(field=TEXT, type=TEXT, optional=BooleanType())
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Parsing these types as strings and then casting preserves microseconds, NaN and infinities.
_READ_AS_TEXT = (FloatType, DoubleType, TimestampType, TimestampNTZType)


def parse_envelope(
    document: Column, payload_type: DataType, note_skips: bool = False
) -> Column:
    """Return a struct holding ``payload``, or null unless the input is one complete JSON object."""
    return parse_json_object(document, struct_of(payload=payload_type), note_skips)


def parse_payload(document: Column, payload_type: DataType) -> Column:
    """Parse the payload of a key or value. The embedded schema is only checked for syntax."""
    return parse_envelope(document, payload_type)["payload"]


def wire_type(row_schema: StructType) -> StructType:
    """Return the schema for parsing a row's JSON; ``row_columns`` casts to the final types."""

    def to_wire_type(data_type: DataType) -> DataType:
        if isinstance(data_type, MapType):
            return MapType(TEXT, data_type.valueType)
        return TEXT if isinstance(data_type, _READ_AS_TEXT) else data_type

    return StructType(
        [
            StructField(member_name(f), transform_type(f.dataType, to_wire_type))
            for f in row_schema
        ]
    )


def row_columns(parsed: Column, row_schema: StructType) -> list[Column]:
    """Extract typed, aliased columns from a struct parsed with ``wire_type(row_schema)``."""
    wire_schema = wire_type(row_schema)
    if wire_schema.names != row_schema.names:
        # Casting renames by position, which disambiguates field names that differ only in case.
        renamed_fields = [
            StructField(name, f.dataType)
            for name, f in zip(row_schema.names, wire_schema)
        ]
        parsed = parsed.cast(StructType(renamed_fields))
    return [
        _from_wire(parsed[field.name], wire_field.dataType, field.dataType).alias(
            field.name, metadata=field.metadata
        )
        for field, wire_field in zip(row_schema, wire_schema)
    ]


def _from_wire(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(target_type, StructType):
        return F.when(value.isNotNull(), F.struct(*row_columns(value, target_type)))
    if isinstance(target_type, ArrayType):
        return F.transform(
            value,
            lambda item: _from_wire(
                item, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(target_type, MapType):
        valid_entries = F.map_filter(
            value, lambda key, _: key.try_cast(target_type.keyType).isNotNull()
        )
        with_typed_keys = F.transform_keys(
            valid_entries, lambda key, _: key.cast(target_type.keyType)
        )
        return F.transform_values(
            with_typed_keys,
            lambda _, v: _from_wire(v, source_type.valueType, target_type.valueType),
        )
    return value.try_cast(target_type)


def strip_payload(document: Column) -> Column:
    """Return a document containing only the embedded schema. Invalid input stays invalid.

    Many messages share the same schema. With the usual layout it is extracted as a substring, which
    is safe whenever the remainder forms a JSON object. Other layouts are parsed and reserialized.
    """
    text = document.cast("string")
    separator = ',"payload":'
    payload_json = F.concat(F.lit("{"), F.substr(text, F.instr(text, separator) + 1))
    schema_json = F.concat(F.substring_index(text, separator, 1), F.lit("}"))
    reserialized = F.to_json(
        parse_json_object(text, struct_of(schema=embedded_schema_type()))
    )
    return F.when(
        text.startswith('{"schema":') & is_json_object(payload_json), schema_json
    ).otherwise(reserialized)


def embedded_field_names(value: Column) -> Column:
    """Return the embedded schema's top-level field names in declaration order."""
    read_schema = struct_of(schema=struct_of(fields=ArrayType(struct_of(field=TEXT))))
    return parse_json_object(value, read_schema)["schema"]["fields"]["field"]


def embedded_schema_type(**extra_fields: DataType) -> StructType:
    """Return the Spark type for parsing an embedded schema down to its column descriptors.

    ``extra_fields`` specifies additional fields to read from each column descriptor.
    """
    columns_type = ArrayType(
        StructType([*_FIELD_DESCRIPTOR_SCHEMA, *struct_of(**extra_fields)])
    )
    return struct_of(
        fields=ArrayType(
            StructType([*_FIELD_DESCRIPTOR_SCHEMA, *struct_of(fields=columns_type)])
        )
    )


def find_descriptor(embedded_schema: Column, name: str) -> Column:
    """Return the first descriptor for ``name`` in a parsed embedded schema, or null."""
    return F.get(
        F.filter(
            embedded_schema["fields"], lambda descriptor: descriptor["field"] == name
        ),
        0,
    )


def find_embedded_descriptor(value: Column, name: str) -> Column:
    """Parse a document's embedded schema and return the first descriptor for ``name``, or null."""
    document = parse_json_object(value, struct_of(schema=embedded_schema_type()))
    return find_descriptor(document["schema"], name)


def serialize_key(spec: TableSpec) -> Column:
    """Serialize a change event's key as JSON. Equal keys produce identical strings."""
    key_schema = _payload_row_schema(spec.type_of(spec.keys), spec.keys)
    return _build_envelope(F.struct(*spec.keys), key_schema)


def serialize_value(spec: TableSpec, database: str | None = None) -> Column:
    """Serialize a change event's value as JSON. Requires the source's commit-order columns."""
    row_schema = _payload_row_schema(spec.row, spec.keys)
    payload_schema = (
        struct_of(before=row_schema, after=row_schema)
        .add("source", SOURCE_METADATA_SCHEMA, nullable=False)
        .add("op", TEXT, nullable=False)
        .add("ts_ms", LONG)
    )
    commit_ts_ms = F.unix_millis("commit_ts")
    is_snapshot = (F.col("op") == SNAPSHOT).cast("string")
    source_columns = (
        F.lit(database),
        "source_schema",
        "source_table",
        "tx_id",
        "change_seq",
    )
    source = F.struct(commit_ts_ms, is_snapshot, *source_columns)
    before, after = (
        _reorder_fields(F.col(name), spec) for name in ("before_row", "after_row")
    )
    return _build_envelope(
        F.struct(before, after, source, "op", commit_ts_ms), payload_schema
    )


def _reorder_fields(row: Column, spec: TableSpec) -> Column:
    return F.when(row.isNotNull(), F.struct(*(row[name] for name in spec.columns)))


def _payload_row_schema(row_schema: StructType, keys: Collection[str]) -> StructType:
    return StructType(
        [
            StructField(member_name(f), f.dataType, f.nullable and f.name not in keys)
            for f in row_schema
        ]
    )


def _describe(data_type: DataType, optional: bool) -> dict:
    descriptor = {"type": _EMBEDDED_TYPE_NAMES.get(data_type.typeName(), "string")}
    if isinstance(data_type, StructType):
        descriptor["fields"] = [
            _describe(f.dataType, f.nullable) | {"field": f.name} for f in data_type
        ]
    elif isinstance(data_type, ArrayType):
        descriptor["items"] = _describe(data_type.elementType, data_type.containsNull)
    elif isinstance(data_type, MapType):
        descriptor["keys"] = _describe(data_type.keyType, False)
        descriptor["values"] = _describe(
            data_type.valueType, data_type.valueContainsNull
        )
    return descriptor | {"optional": optional}


def _build_envelope(payload: Column, payload_schema: StructType) -> Column:
    """Wrap a payload in an envelope. All rows share one schema, so it is emitted as a literal."""
    schema_json = json.dumps(_describe(payload_schema, False), separators=(",", ":"))
    payload_json = F.to_json(payload.cast(payload_schema.toNullable()), _WRITE_OPTIONS)
    return F.concat(
        F.lit(f'{{"schema":{schema_json},"payload":'), payload_json, F.lit("}")
    )
