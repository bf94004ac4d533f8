"""Schemas for each stage of replication from a source table to a replica.

* A **change event** has the table's key columns, ``op``, ``before_row`` and ``after_row``.
* A **record** is an event serialized to a topic: a JSON key, a JSON value and a position.
* A **log row** is a record flattened into the table's own columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    CharType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

SNAPSHOT = "r"
INSERT = "c"
UPDATE = "u"
DELETE = "d"
TRUNCATE = "t"
WRITE_OPS = (INSERT, UPDATE, DELETE)

TEXT = StringType()
LONG = LongType()
TIMESTAMP = TimestampType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RECORD_SCHEMA = struct_of(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    topic=TEXT,
    msg_partition=IntegerType(),
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP,
    timestamp_type=IntegerType(),
)
POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset")
RECORD_ORDER = ("msg_timestamp", "msg_offset", "msg_partition")

# Change log metadata columns that precede and follow the source table's columns.
_LOG_LEADING_FIELDS = struct_of(kafka_key=TEXT, kafka_offset=LONG, op=TEXT)
_LOG_TRAILING_FIELDS = struct_of(created_at=TIMESTAMP, updated_at=TIMESTAMP)

RESERVED_NAMES = frozenset(
    [
        *RECORD_SCHEMA.names,
        *_LOG_LEADING_FIELDS.names,
        *_LOG_TRAILING_FIELDS.names,
        *("change_seq", "tx_id", "commit_ts", "source_schema", "source_table"),
        *(
            "before_row",
            "after_row",
            "lsn",
            "is_corrupt",
            "is_tombstone",
            "log_date",
            "load_id",
        ),
    ]
)


def member_name(column: StructField) -> str:
    """Return the column's original name in the source table and its JSON payloads."""
    return column.metadata.get("member", column.name)


def sanitize_field_names(
    fields: Iterable[StructField], reserved: Iterable[str]
) -> list[StructField]:
    """Sanitize field names, avoiding case-insensitive collisions with ``reserved`` names.

    For example, ``created_at`` may become ``created_at_``. The original name is kept in metadata.
    """
    used_names = {name.lower() for name in reserved}
    columns = []
    for source_field in fields:
        name = re.sub(r"\W", "_", source_field.name).lstrip("_") or "member"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        metadata = {} if name == source_field.name else {"member": source_field.name}
        columns.append(
            StructField(name, source_field.dataType, source_field.nullable, metadata)
        )
    return columns


@dataclass(frozen=True)
class TableSpec:
    """A captured table: its name, columns, primary key and string length limits.

    Key columns and non-nullable columns must not be null. Changes to a table without a primary key
    can be logged, but its state cannot be reconstructed.
    """

    schema: str
    name: str
    row: StructType
    keys: tuple[str, ...]
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := {*self.keys, *self.max_lengths} - set(self.columns):
            raise ValueError(f"{self.name} has no columns {sorted(unknown)}")
        if [
            column.name for column in sanitize_field_names(self.row, RESERVED_NAMES)
        ] != self.columns:
            raise ValueError(
                f"{self.name} has reserved or unusual column names; use TableSpec.of_source"
            )

    @classmethod
    def of_source(
        cls, qualified_name: str, row_schema: StructType, keys: Sequence[str]
    ) -> TableSpec:
        """Build a spec for ``[prefix.]schema.table`` from its source column names and types.

        Columns are renamed where needed, and ``VARCHAR(n)`` becomes a string with a length limit.
        """
        schema, name = ["", *qualified_name.split(".")][-2:]
        columns = sanitize_field_names(row_schema, RESERVED_NAMES)
        max_lengths = {}
        for column in columns:
            if isinstance(column.dataType, (VarcharType, CharType)):
                max_lengths[column.name], column.dataType = column.dataType.length, TEXT
        name_mapping = {member_name(column): column.name for column in columns}
        sanitized_keys = tuple(name_mapping.get(key, key) for key in keys)
        return cls(schema, name, StructType(columns), sanitized_keys, max_lengths)

    @classmethod
    def of_log(
        cls,
        log_schema: StructType,
        properties: Mapping[str, str],
        keys: Sequence[str] | None = None,
    ) -> TableSpec:
        """Build a spec from a log's schema and ``log_properties``, using ``keys`` if given."""
        if not keys and "keys" not in properties:
            raise ValueError(
                "the log does not name its key columns, so they must be given"
            )
        row_schema = StructType(
            [column for column in log_schema if column.name not in RESERVED_NAMES]
        )
        schema = properties.get("source_schema", "")
        name = properties.get("source_table", "")
        return cls(schema, name, row_schema, tuple(keys or properties["keys"].split()))

    @property
    def columns(self) -> list[str]:
        return self.row.fieldNames()

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.columns if name not in self.keys]

    @property
    def log_schema(self) -> StructType:
        return StructType(
            [*_LOG_LEADING_FIELDS, *self.row.toNullable(), *_LOG_TRAILING_FIELDS]
        )

    @property
    def log_properties(self) -> dict[str, str]:
        """The table properties stored alongside the log's schema."""
        return {
            "description": f"table with {self.name} data",
            "source_schema": self.schema,
            "source_table": self.name,
            "keys": " ".join(self.keys),
        }

    def type_of(self, names: Iterable[str]) -> StructType:
        return StructType([self.row[name] for name in names])

    def topic(self, prefix: str) -> str:
        return f"{prefix}.{self.schema}.{self.name}"

    def keeping(self, *columns: str) -> TableSpec:
        """Return a spec pruned to the primary key and the given columns, to reduce parsing."""
        return TableSpec(
            self.schema, self.name, self.type_of([*self.keys, *columns]), self.keys
        )

    def from_source(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by source name and rename them to their sanitized names."""
        quoted_names = [
            "`" + member_name(column).replace("`", "``") + "`" for column in self.row
        ]
        return df.select(*quoted_names).toDF(*self.columns)

    def to_source(self, df: DataFrame) -> DataFrame:
        """Select the table's columns and restore their source names."""
        return df.select(*self.columns).toDF(*map(member_name, self.row))
