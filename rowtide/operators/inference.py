"""Schema inference for JSON documents.

Inference uses every complete JSON object. Each task merges the schemas of its own documents, so
only one schema per task and topic is shuffled. Integers are inferred as ``bigint``, or ``decimal``
beyond 64 bits, and other numbers as ``double``. Mixed numeric types resolve to the widest type; any
other conflict falls back to ``string``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

from rowtide.functions.documents import evaluate_once, parse_json_object, parse_variant
from rowtide.functions.envelopes import row_columns, wire_type
from rowtide.functions.schemas import transform_type, to_storable_type, widen_type
from rowtide.model import (
    RESERVED_NAMES,
    TEXT,
    TableSpec,
    sanitize_field_names,
    member_name,
    struct_of,
)
from rowtide.operators.decode import (
    PARSED_KEY,
    PARSED_OLD_ROW,
    PARSED_ROW,
    drop_tombstones,
)
from rowtide.session import with_session_settings

_LONG_INTEGER = DecimalType(38, 0)
# Variants drop the fraction of 2.0, so merging it with a bigint looks like an integer over 64 bits.
_MAYBE_LONG_INTEGER = re.compile(r"DECIMAL\((?:19|[23]\d),0\)")
_ZERO_FRACTION = r"\.0+(?=\s*[,}\]])"
_PLAIN_TYPES = (TEXT, LongType(), BooleanType(), NullType())


class NoSchemaError(ValueError):
    """Raised when no schema can be inferred from the available documents."""


@dataclass(frozen=True)
class TopicSchema:
    """The schemas of a topic's key and value documents."""

    key: StructType
    value: StructType

    def shape(self, topic: str) -> RowShape:
        """Derive the ``RowShape`` of the topic's table from these schemas."""
        key = _get_nested_struct(self.key, "payload")
        payload = _get_nested_struct(self.value, "payload")
        after = _get_nested_struct(payload, "after")
        before = _get_nested_struct(payload, "before")
        return RowShape(topic, key, key, after, before, "op" in payload.names)


def _get_nested_struct(parent: StructType, name: str) -> StructType:
    data_type = parent[name].dataType if name in parent.names else None
    return data_type if isinstance(data_type, StructType) else StructType()


@dataclass(frozen=True)
class RowShape:
    """The fields observed in a topic's keys, after images and before images.

    Fields that were always null have type ``void``. ``usual_key`` is the most common key schema,
    which keeps outlier keys from determining the table's key. ``plain_members`` names the
    after-image fields whose values were all strings, all integers or all booleans.
    """

    topic: str
    usual_key: StructType
    key: StructType
    row: StructType
    old_row: StructType
    has_changes: bool
    plain_members: frozenset[str] = frozenset()

    @property
    def _key_types(self) -> dict[str, DataType]:
        return _known_field_types(self.key) | _known_field_types(self.usual_key)

    def describe(
        self, keys: Sequence[str] | None = None, columns: Sequence[str] | None = None
    ) -> TableSpec:
        """Build a table spec with the given key and value columns.

        Both default to the fields observed with non-null values. If the topic contains only
        deletes, column names come from the before images. Columns that have only been null default
        to string.
        """
        key_types = self._key_types
        if not self.has_changes or not key_types:
            raise NoSchemaError(
                f"no schema can be inferred: {self.topic} has no readable changes"
            )
        keys = list(keys or _known_field_types(self.usual_key) or key_types)
        if missing_keys := [name for name in keys if name not in key_types]:
            raise NoSchemaError(
                f"the keys of {self.topic} have {list(key_types)}, not {missing_keys}"
            )
        if columns is None:
            columns = list(_known_field_types(self.row)) or self.old_row.names
        row_types = _known_field_types(self.old_row) | _known_field_types(self.row)
        field_types = {name: key_types[name] for name in keys}
        for name in columns:
            field_types.setdefault(name, row_types.get(name, TEXT))
        return TableSpec.of_source(self.topic, struct_of(**field_types), keys)

    def is_plain(self, spec: TableSpec) -> bool:
        """Return whether variants preserve the table's values exactly as in the source JSON.

        Variants sort object fields and normalize numbers such as ``2.0`` or ``-0.0``.
        """
        value_fields = set(map(member_name, spec.type_of(spec.values)))
        return value_fields.intersection(self.row.names) <= self.plain_members

    def extend(self, spec: TableSpec) -> TableSpec:
        """The table with columns added, and types outside the key widened, to hold these rows.

        A member of the rows that only odd keys name gets a column of its own beside the key's.
        """
        observed_types = _known_field_types(self.row)
        fields = []
        for field in spec.row:
            data_type = field.dataType
            if field.name not in spec.keys:
                data_type = to_storable_type(
                    widen_type(
                        data_type, observed_types.get(member_name(field), data_type)
                    )
                )
            fields.append(
                StructField(field.name, data_type, field.nullable, field.metadata)
            )
        usual_key_names = self.usual_key.names
        populated_keys = [
            name
            for name in spec.keys
            if not usual_key_names or member_name(spec.row[name]) in usual_key_names
        ]
        new_fields = _new_columns(
            observed_types, spec.type_of([*populated_keys, *spec.values]), spec
        )
        return replace(spec, row=StructType([*fields, *new_fields]))

    def extend_key(self, spec: TableSpec) -> TableSpec:
        """Return ``spec`` with a key column added for each observed key field it lacks."""
        new_fields = _new_columns(self._key_types, spec.type_of(spec.keys), spec)
        keys = (*spec.keys, *(field.name for field in new_fields))
        return replace(spec, row=StructType([*spec.row, *new_fields]), keys=keys)

    def grow(self, spec: TableSpec) -> TableSpec:
        """Evolve keys and values. Outlier key fields go last so other columns win name conflicts."""
        return self.extend_key(
            self.extend(replace(self, key=self.usual_key).extend_key(spec))
        )


def _new_columns(
    observed_types: dict[str, DataType], existing_schema: StructType, spec: TableSpec
) -> list[StructField]:
    existing_names = set(map(member_name, existing_schema))
    new_fields = [
        field
        for field in struct_of(**observed_types)
        if field.name not in existing_names
    ]
    return sanitize_field_names(new_fields, [*RESERVED_NAMES, *spec.columns])


def _known_field_types(schema: StructType) -> dict[str, DataType]:
    return {
        f.name: to_storable_type(f.dataType)
        for f in schema
        if not isinstance(f.dataType, NullType)
    }


def _collect_case_sensitive_aggregates(
    documents: DataFrame, group_by: Sequence[str], *aggregates: Column
) -> list[Row]:
    # Without case sensitivity, Spark's schema merge conflates fields that differ only in case.
    aggregated_df = documents.groupBy(*group_by).agg(*aggregates)
    return with_session_settings(
        aggregated_df, {"spark.sql.caseSensitive": "true"}
    ).collect()


def _variant_fields(variant_schema: str | None) -> StructType:
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<",
        lambda match: match[1] or "STRUCT<",
        variant_schema or "VOID",
    )
    data_type = DataType.fromDDL(ddl)
    return data_type if isinstance(data_type, StructType) else StructType()


def _plain_field_names(variant_schema: str | None) -> frozenset[str]:
    return frozenset(
        f.name for f in _variant_fields(variant_schema) if f.dataType in _PLAIN_TYPES
    )


def _parse_variant_schema(variant_schema: str | None) -> StructType:
    """Parse an object schema string from ``schema_of_variant_agg`` into a struct type."""

    def normalize_type(data_type: DataType) -> DataType:
        if isinstance(data_type, DecimalType) and data_type != _LONG_INTEGER:
            return DoubleType()
        return TEXT if isinstance(data_type, VariantType) else data_type

    return transform_type(_variant_fields(variant_schema), normalize_type)


def _to_parsable_schema(variant_schema: str) -> StructType:
    widened_schema = _MAYBE_LONG_INTEGER.sub(
        _LONG_INTEGER.simpleString(), variant_schema
    )
    return transform_type(
        _parse_variant_schema(widened_schema),
        lambda data_type: TEXT if data_type == NullType() else data_type,
    )


def _infer_variant_schemas(
    df: DataFrame, group_by: Sequence[str], *json_columns: Column
) -> list[Row]:
    """Infer variant schemas, rescanning only if a value like 2.0 may have been read as an integer."""

    def collect_schemas(columns: Sequence[Column]) -> list[Row]:
        return _collect_case_sensitive_aggregates(
            df,
            group_by,
            *(F.schema_of_variant_agg(parse_variant(column)) for column in columns),
        )

    schema_rows = collect_schemas(json_columns)
    if not any(
        _MAYBE_LONG_INTEGER.search(schema)
        for row in schema_rows
        for schema in row[len(group_by) :]
    ):
        return schema_rows
    return collect_schemas(
        [
            F.regexp_replace(column.cast("string"), _ZERO_FRACTION, ".5")
            for column in json_columns
        ]
    )


def infer_json_schema(documents: DataFrame, json_column: Column) -> StructType:
    """Infer the merged schema of a JSON column. Fields that are always null default to string."""
    ((variant_schema,),) = _infer_variant_schemas(documents, [], json_column)
    return _to_parsable_schema(variant_schema)


def infer_topic_schemas(records: DataFrame) -> dict[str, TopicSchema]:
    """Infer the key and value schemas of each topic."""
    schema_rows = sorted(
        _infer_variant_schemas(records, ["topic"], F.col("msg_key"), F.col("msg_value"))
    )
    return {
        topic: TopicSchema(_to_parsable_schema(key), _to_parsable_schema(value))
        for topic, key, value in schema_rows
    }


def infer_row_shapes(envelopes: DataFrame) -> dict[str, RowShape]:
    """Infer each topic's key and row fields from envelopes parsed without a table spec.

    Keys and rows that are not JSON objects are ignored.
    """
    valid_df = envelopes.where(~F.col("is_corrupt") & ~F.col("is_tombstone"))
    key, row, old_row = (
        F.when(F.col(name).try_cast(struct_of(unused=TEXT)).isNotNull(), F.col(name))
        for name in (PARSED_KEY, PARSED_ROW, PARSED_OLD_ROW)
    )
    most_common_key_schema = F.mode(F.schema_of_variant(key), deterministic=True)
    schema_aggregates = most_common_key_schema, *map(
        F.schema_of_variant_agg, (key, row, old_row)
    )
    shapes = {}
    for topic, change_count, *variant_schemas in sorted(
        _collect_case_sensitive_aggregates(
            valid_df, ["topic"], F.count("op"), *schema_aggregates
        )
    ):
        _, _, row_schema, _ = variant_schemas
        struct_types = map(_parse_variant_schema, variant_schemas)
        shapes[topic] = RowShape(
            topic, *struct_types, change_count > 0, _plain_field_names(row_schema)
        )
    return shapes


def infer_row_shape(envelopes: DataFrame, topic: str) -> RowShape:
    """Infer one topic's key and row fields, returning an empty shape if it has no records."""
    empty_shape = TopicSchema(StructType(), StructType()).shape(topic)
    return infer_row_shapes(envelopes).get(topic, empty_shape)


def can_infer_spec(envelopes: DataFrame, keys: Sequence[str] | None = None) -> bool:
    """Return whether any record has an operation and a complete key, so inference will succeed.

    Expects envelopes parsed without a table spec. The scan stops at the first matching record.
    """
    key = F.col(PARSED_KEY).try_cast(MapType(TEXT, TEXT))
    valid_df = envelopes.where(
        F.col("op").isNotNull() & F.exists(F.map_values(key), F.isnotnull)
    )
    for name in keys or ():
        valid_df = valid_df.where(key[name].isNotNull())
    return valid_df.select("op").first() is not None


def sample_per_key(records: DataFrame) -> DataFrame:
    """Return one value per key: the maximum in byte order, which is not necessarily the latest."""
    return (
        drop_tombstones(records)
        .groupBy("msg_key")
        .agg(F.max("msg_value").alias("msg_value"))
    )


def expand_json_documents(documents: DataFrame, column: str) -> DataFrame:
    """Replace a column of JSON objects with one typed column per inferred field.

    Rows without a complete JSON object are dropped. The input is scanned twice.
    """
    passthrough_columns = [name for name in documents.columns if name != column]
    inferred_schema = infer_json_schema(documents, F.col(column))
    expanded_schema = StructType(
        sanitize_field_names(
            struct_of(**_known_field_types(inferred_schema)), passthrough_columns
        )
    )
    json_schema = (
        wire_type(expanded_schema) if expanded_schema else struct_of(unused=TEXT)
    )
    parsed_df = documents.withColumn(
        column, evaluate_once(parse_json_object(F.col(column), json_schema))
    )
    return parsed_df.dropna(subset=column).select(
        *passthrough_columns, *row_columns(F.col(column), expanded_schema)
    )
