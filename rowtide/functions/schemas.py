"""Utilities for traversing, widening and casting Spark data types."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from rowtide.model import LONG, TEXT, member_name

_NESTED_TYPES = (StructType, ArrayType, MapType)


def transform_type(
    data_type: DataType, func: Callable[[DataType], DataType]
) -> DataType:
    """Apply ``func`` to a type and all of its nested types, bottom-up."""
    if isinstance(data_type, StructType):
        data_type = StructType(
            [StructField(f.name, transform_type(f.dataType, func)) for f in data_type]
        )
    elif isinstance(data_type, ArrayType):
        data_type = ArrayType(transform_type(data_type.elementType, func))
    elif isinstance(data_type, MapType):
        data_type = MapType(
            transform_type(data_type.keyType, func),
            transform_type(data_type.valueType, func),
        )
    return func(data_type)


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can sort by values of this type."""
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def to_storable_type(data_type: DataType) -> DataType:
    """Fall back to JSON strings for types that a table cannot store.

    This applies to null types, empty structs, and structs with field names that
    differ only in case.
    """

    def replace_unsupported(nested_type: DataType) -> DataType:
        if isinstance(nested_type, StructType):
            distinct_name_count = len({name.lower() for name in nested_type.names})
            return nested_type if 0 < distinct_name_count == len(nested_type) else TEXT
        return TEXT if isinstance(nested_type, NullType) else nested_type

    return transform_type(data_type, replace_unsupported)


def widen_type(old_type: DataType, new_type: DataType) -> DataType:
    """Return a common supertype, merging struct fields and falling back to string on conflicts."""
    if old_type == new_type or isinstance(new_type, NullType):
        return old_type
    if isinstance(old_type, StructType) and isinstance(new_type, StructType):
        new_fields = {field.name: field for field in new_type}
        widened = StructType()
        for field in old_type:
            new_field_type = new_fields.pop(field.name, field).dataType
            widened.add(
                field.name,
                widen_type(field.dataType, new_field_type),
                metadata=field.metadata,
            )
        return StructType([*widened, *new_fields.values()])
    if isinstance(old_type, ArrayType) and isinstance(new_type, ArrayType):
        return ArrayType(widen_type(old_type.elementType, new_type.elementType))
    if isinstance(old_type, IntegralType) and isinstance(new_type, IntegralType):
        return LONG
    if isinstance(old_type, NumericType) and isinstance(new_type, NumericType):
        return DoubleType()
    return TEXT


def cast_to_wider_type(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value to a wider type, matching struct fields by name."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        return F.when(
            value.isNotNull(),
            F.struct(*_cast_fields_by_name(value, source_type, target_type)),
        )
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return F.transform(
            value,
            lambda item: cast_to_wider_type(
                item, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(source_type, _NESTED_TYPES) and target_type == TEXT:
        return F.to_json(value)
    return value.cast(target_type)


def _cast_fields_by_name(
    parent: Column | DataFrame, source_schema: StructType, target_schema: StructType
) -> Iterator[Column]:
    for field in target_schema:
        if field.name in source_schema.names:
            value = cast_to_wider_type(
                parent[field.name], source_schema[field.name].dataType, field.dataType
            )
        else:
            value = F.lit(None).cast(field.dataType)
        yield value.alias(field.name, metadata=field.metadata)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing ones with typed nulls."""
    source_schema = df.schema.toNullable()
    return (
        df
        if source_schema == schema
        else df.select(*_cast_fields_by_name(df, source_schema, schema))
    )


def project_inferred_fields(
    stored_schema: StructType, target_schema: StructType
) -> list[Column]:
    """Project columns with inferred names and types onto ``target_schema``.

    Fields with no matching column are null. Nested types stored as JSON strings are parsed.
    """
    columns_by_json_name = {member_name(column): column for column in stored_schema}
    projection = []
    for field in target_schema:
        column = columns_by_json_name.get(field.name)
        value = F.col(column.name) if column else F.lit(None)
        if (
            column
            and column.dataType == TEXT
            and isinstance(field.dataType, _NESTED_TYPES)
        ):
            value = F.from_json(value, field.dataType)
        projection.append(value.try_cast(field.dataType).alias(field.name))
    return projection


def type_name(data_type: DataType) -> str:
    """Return the SQL type name, omitting nested types and decimal precision and scale."""
    return (
        data_type.typeName()
        if isinstance(data_type, (*_NESTED_TYPES, DecimalType))
        else data_type.simpleString()
    )


def field_paths(
    data_type: DataType, path: str | None = None
) -> Iterator[tuple[str, int, str]]:
    """Yield the path, 1-based position within its parent, and type name of each nested field.

    Field names are joined by ``.``, and ``[]`` denotes array elements.
    """
    if isinstance(data_type, StructType):
        prefix = "" if path is None else f"{path}."
        children = [(prefix + field.name, field.dataType) for field in data_type]
    elif isinstance(data_type, ArrayType):
        children = [(f"{path}[]", data_type.elementType)]
    else:
        children = []
    for position, (child_path, child_type) in enumerate(children, start=1):
        yield child_path, position, type_name(child_type)
        yield from field_paths(child_type, child_path)
