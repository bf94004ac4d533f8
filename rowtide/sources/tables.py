"""Tables addressed by location: Parquet by default, Delta Lake with the prefix ``delta:``.

A Parquet table is an ordinary partitioned directory. Readers skip names that begin with ``_``::

    load_id=<name>/   data files from a single write
    _about/           table metadata (schema and properties), one file per version
    _replaced/        superseded loads, left for the table owner to delete
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.files import HadoopDirectory, append_parquet
from rowtide.functions.schemas import conform_to_schema, widen_type
from rowtide.operators.skew import lookup_join

DELTA_PREFIX = "delta:"
LOAD_ID = "load_id"
# Table property that identifies the backing table of a ``KeyedTable``.
MERGE_KEYS = "merge_keys"

_ABOUT, _REPLACED = "_about", "_replaced"


@dataclass(frozen=True)
class LoadId:
    """Idempotency key for a write, which lets a table skip replays."""

    writer: str = field(default_factory=lambda: uuid.uuid4().hex)
    number: int = 0

    @property
    def folder(self) -> str:
        return f"{LOAD_ID}={self.writer}-{self.number}"


@dataclass(frozen=True)
class _TableMetadata:
    schema: StructType
    properties: dict[str, str] = field(default_factory=dict)
    partition_by: str | None = None

    def setting(
        self, properties: Mapping[str, str] | None, **changes
    ) -> _TableMetadata:
        return replace(
            self, properties={**self.properties, **(properties or {})}, **changes
        )


def _reject_extra_columns(rows: DataFrame, schema: StructType, location: str) -> None:
    if extra_columns := [name for name in rows.columns if name not in schema.names]:
        raise ValueError(f"the table at {location} has no columns {extra_columns}")


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(
        spark.range(0, numPartitions=1).drop("id"), schema.toNullable()
    )


class ParquetTable:
    """A Parquet-backed table that supports one writer at a time.

    Each load is committed atomically, and appends are safe for concurrent readers. Replacing rows
    is not: the new load is written in full before the old ones are moved out. A job that fails
    between these steps leaves both in the table and must be rerun. Use Delta for stronger guarantees.
    """

    def __init__(self, spark: SparkSession, location: str, **write_options: str):
        self.spark = spark
        self._write_options = write_options
        self._folder = HadoopDirectory(spark, location)
        self.location = self._folder.location

    def _about_files(self) -> list[str]:
        return [name for name in self._folder.names(_ABOUT) if name.endswith(".json")]

    def _about(self, default: _TableMetadata | None = None) -> _TableMetadata:
        """Return the latest metadata, or ``default`` (if given) when the table does not exist yet."""
        if metadata_files := self._about_files():
            metadata = self._folder.read_json(f"{_ABOUT}/{metadata_files[-1]}")
            return _TableMetadata(
                **metadata | {"schema": StructType.fromJson(metadata["schema"])}
            )
        if default is None:
            raise FileNotFoundError(f"there is no table at {self.location}")
        if any(not name.startswith(("_", ".")) for name in self._folder.names()):
            raise FileExistsError(
                f"{self.location} holds files that belong to no table"
            )
        return default

    def _describe(self, metadata: _TableMetadata) -> None:
        if not (metadata_files := self._about_files()) or metadata != self._about():
            content = vars(metadata) | {"schema": metadata.schema.jsonValue()}
            self._folder.write_json(f"{_ABOUT}/{len(metadata_files):06d}.json", content)

    def _loads(self) -> list[str]:
        return [name for name in self._folder.names() if name.startswith(f"{LOAD_ID}=")]

    @contextmanager
    def _draft(self, rows: DataFrame, metadata: _TableMetadata) -> Iterator[str]:
        """Write rows to a staging directory that is hidden from readers."""
        if LOAD_ID in metadata.schema.names:
            raise ValueError(f"a table cannot have a column named {LOAD_ID}")
        _reject_extra_columns(rows, metadata.schema, self.location)
        with self._folder.temporary_subfolder("_draft-") as staging_dir:
            rows, location = (
                conform_to_schema(rows, metadata.schema),
                f"{self.location}/{staging_dir}",
            )
            append_parquet(rows, location, metadata.partition_by, **self._write_options)
            yield staging_dir

    def _publish(
        self,
        staging_dir: str,
        metadata: _TableMetadata,
        load_id: LoadId,
        replaced_dirs: Collection[str],
    ) -> None:
        self._describe(metadata)
        self._folder.move(staging_dir, load_id.folder)
        for name in replaced_dirs:
            self._folder.move(name, f"{_REPLACED}/{name.replace('/', ',')}")

    def _store(
        self,
        rows: DataFrame,
        metadata: _TableMetadata,
        load_id: LoadId | None,
        replaced_dirs: Collection[str] = (),
    ) -> None:
        with self._draft(rows, metadata) as staging_dir:
            self._publish(staging_dir, metadata, load_id or LoadId(), replaced_dirs)

    def exists(self) -> bool:
        return bool(self._about_files())

    @property
    def schema(self) -> StructType:
        return self._about().schema

    @property
    def properties(self) -> dict[str, str]:
        return self._about().properties

    def set_properties(self, properties: Mapping[str, str]) -> None:
        self._describe(self._about().setting(properties))

    def has(self, load_id: LoadId) -> bool:
        """Return whether the load has already been committed."""
        return any(
            map(self._folder.exists, (load_id.folder, f"{_REPLACED}/{load_id.folder}"))
        )

    def create_if_absent(
        self, schema: StructType, properties: Mapping[str, str]
    ) -> None:
        """Create an empty table with the given schema and properties if none exists."""
        self._describe(
            self._about(_TableMetadata(schema.toNullable(), dict(properties)))
        )

    def create_or_replace(
        self,
        schema: StructType,
        properties: Mapping[str, str],
        rows: DataFrame | None = None,
    ) -> None:
        """Create the table, replacing any existing schema, properties and rows."""
        metadata = self._about(_TableMetadata(schema))
        metadata = replace(
            metadata, schema=schema.toNullable(), properties=dict(properties)
        )
        rows = _create_empty_df(self.spark, schema) if rows is None else rows
        self._store(
            rows,
            replace(metadata, partition_by=None),
            initial_load_id := LoadId(),
            self._loads(),
        )
        # Rename the old table's loads so they don't count as committed to the new table.
        for name in self._folder.names(_REPLACED):
            if name.startswith(LOAD_ID):
                self._folder.move(
                    f"{_REPLACED}/{name}",
                    f"{_REPLACED}/{initial_load_id.writer}-{name}",
                )

    def append(
        self,
        rows: DataFrame,
        load_id: LoadId | None = None,
        widen: bool = False,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Append rows by column name, creating the table if needed. Missing columns read as null.

        Extra columns are rejected unless ``widen`` enables schema evolution (new columns and wider
        types). Only a type change rewrites existing rows. ``properties`` are merged into the table's.
        """
        if load_id and self.has(load_id):
            return
        metadata = self._about(_TableMetadata(rows.schema.toNullable())).setting(
            properties
        )
        if widen:
            existing_schema = metadata.schema
            metadata = replace(
                metadata, schema=widen_type(existing_schema, rows.schema.toNullable())
            )
            if metadata.schema[: len(existing_schema)] != existing_schema:
                self._store(self.read(), metadata, None, self._loads())
        self._store(rows, metadata, load_id)

    def overwrite(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the data and schema, and merge ``properties``. ``rows`` may read from this table."""
        schema = rows.schema.toNullable()
        metadata = self._about(_TableMetadata(schema)).setting(
            properties, schema=schema
        )
        self._store(
            rows, replace(metadata, partition_by=partition_by), None, self._loads()
        )

    def replace_partitions(
        self, rows: DataFrame, partition_by: str, values: Collection
    ) -> None:
        """Overwrite the partitions that have the given values with ``rows``, leaving others unchanged."""
        metadata = self._about(
            _TableMetadata(rows.schema.toNullable(), partition_by=partition_by)
        )
        if metadata.partition_by != partition_by:
            raise ValueError(
                f"the table at {self.location} is not partitioned by {partition_by}"
            )
        target_partitions = {f"{partition_by}={value}" for value in values}

        def list_partitions(load_dir: str, is_target: bool) -> list[str]:
            names = [name for name in self._folder.names(load_dir) if "=" in name]
            return [
                f"{load_dir}/{name}"
                for name in names
                if (unquote(name) in target_partitions) == is_target
            ]

        with self._draft(rows, metadata) as staging_dir:
            if unexpected_partitions := list_partitions(staging_dir, is_target=False):
                raise ValueError(
                    f"rows fall outside the partitions to replace: {unexpected_partitions}"
                )
            replaced_dirs = [
                name
                for load_dir in self._loads()
                for name in list_partitions(load_dir, is_target=True)
            ]
            self._publish(staging_dir, metadata, LoadId(), replaced_dirs)

    def remove_matching(self, deletes_df: DataFrame) -> None:
        """Delete rows that match ``deletes_df`` on all its columns, rewriting only affected loads."""
        metadata = self._about()
        join_key = F.struct(*deletes_df.columns).alias("_identity")
        deletes_df = deletes_df.select(join_key).distinct()
        existing_df = self._scan().select("*", join_key)
        matched_loads_df = lookup_join(
            existing_df, deletes_df, ["_identity"], "left_semi"
        ).select(LOAD_ID)
        if load_ids := [
            load_id for (load_id,) in matched_loads_df.distinct().collect()
        ]:
            affected_df = existing_df.where(F.col(LOAD_ID).isin(load_ids))
            retained_df = lookup_join(
                affected_df, deletes_df, ["_identity"], "left_anti"
            )
            replaced_dirs = [f"{LOAD_ID}={load_id}" for load_id in load_ids]
            self._store(
                retained_df.drop("_identity", LOAD_ID), metadata, None, replaced_dirs
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the table that excludes later appends."""
        return conform_to_schema(self._scan().drop(LOAD_ID), self.schema)

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self.schema.add(LOAD_ID, "string")).parquet(
            self.location
        )


def _quote_sql_string(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def _temp_view(rows: DataFrame) -> Iterator[str]:
    name = f"rowtide_{uuid.uuid4().hex}"
    rows.createTempView(name)
    try:
        yield name
    finally:
        rows.sparkSession.catalog.dropTempView(name)


class DeltaTable:
    """Delta counterpart of ``ParquetTable``. The session requires the Delta Lake extension."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.location = DELTA_PREFIX + self.path
        self._name = "delta.`" + self.path.replace("`", "``") + "`"

    def exists(self) -> bool:
        return HadoopDirectory(self.spark, self.path).exists("_delta_log")

    @property
    def schema(self) -> StructType:
        return self.read().schema

    @property
    def properties(self) -> dict[str, str]:
        return self.spark.sql(f"DESCRIBE DETAIL {self._name}").first()["properties"]

    @staticmethod
    def _clause(properties: Mapping[str, str]) -> str:
        pairs = (
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in properties.items()
        )
        return f"TBLPROPERTIES ({', '.join(pairs)})" if properties else ""

    def set_properties(self, properties: Mapping[str, str] | None) -> None:
        if properties and not properties.items() <= self.properties.items():
            self.spark.sql(f"ALTER TABLE {self._name} SET {self._clause(properties)}")

    @staticmethod
    def _writer(rows: DataFrame, load_id: LoadId | None = None) -> DataFrameWriter:
        options = (
            {"txnAppId": load_id.writer, "txnVersion": load_id.number}
            if load_id
            else {}
        )
        return rows.write.format("delta").options(**options)

    def create_if_absent(
        self, schema: StructType, properties: Mapping[str, str]
    ) -> None:
        if not self.exists():
            self.create_or_replace(schema, properties)

    def create_or_replace(
        self,
        schema: StructType,
        properties: Mapping[str, str],
        rows: DataFrame | None = None,
    ) -> None:
        rows = (
            _create_empty_df(self.spark, schema)
            if rows is None
            else conform_to_schema(rows, schema.toNullable())
        )
        table_definition = f"{self._name} USING delta {self._clause(properties)}"
        with _temp_view(rows) as view:
            rows.sparkSession.sql(
                f"CREATE OR REPLACE TABLE {table_definition} AS SELECT * FROM {view}"
            )

    def append(
        self,
        rows: DataFrame,
        load_id: LoadId | None = None,
        widen: bool = False,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        if self.exists() and not widen:
            schema = self.schema
            _reject_extra_columns(rows, schema, self.location)
            rows = conform_to_schema(rows, schema)
        self._writer(rows, load_id).save(self.path, mode="append", mergeSchema=widen)
        self.set_properties(properties)

    def overwrite(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        self._writer(rows).save(
            self.path, mode="overwrite", partitionBy=partition_by, overwriteSchema=True
        )
        self.set_properties(properties)

    def replace_partitions(
        self, rows: DataFrame, partition_by: str, values: Collection
    ) -> None:
        condition = f"`{partition_by}` IN ({', '.join(map(_quote_sql_string, values))})"
        self._writer(rows).save(
            self.path,
            mode="overwrite",
            partitionBy=partition_by,
            replaceWhere=condition,
        )

    def remove_matching(self, deletes_df: DataFrame) -> None:
        condition = " AND ".join(
            f"stored.`{name}` <=> unwanted.`{name}`" for name in deletes_df.columns
        )
        with _temp_view(deletes_df.distinct()) as view:
            target_and_source = f"{self._name} stored USING {view} unwanted"
            deletes_df.sparkSession.sql(
                f"MERGE INTO {target_and_source} ON {condition} WHEN MATCHED THEN DELETE"
            )

    def read(self) -> DataFrame:
        return self.spark.read.format("delta").load(self.path)


Table = ParquetTable | DeltaTable


def open_table(spark: SparkSession, location: str) -> Table:
    """Return a handle to the table at ``location``, which need not exist yet."""
    if location.startswith(DELTA_PREFIX):
        return DeltaTable(spark, location.removeprefix(DELTA_PREFIX))
    return ParquetTable(spark, location)


def read_table(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table or externally written Parquet files. ``schema`` applies only to the latter."""
    table = open_table(spark, location)
    if isinstance(table, DeltaTable) or table.exists():
        if MERGE_KEYS in table.properties:
            raise ValueError(
                f"{location} also stores outdated rows; read it with KeyedTable.open"
            )
        return table.read()
    return (spark.read.schema(schema) if schema else spark.read).parquet(location)


def append_missing(table: Table, rows: DataFrame, key_columns: Collection[str]) -> None:
    """Append rows whose ``key_columns`` match no existing row, using null-safe equality."""
    if table.exists():
        join_key = F.struct(*key_columns).alias("_identity")
        # Filter the table to the incoming keys first to avoid shuffling a large table.
        incoming_keys_df = rows.select(join_key).distinct()
        existing_keys_df = lookup_join(
            table.read().select(join_key), incoming_keys_df, ["_identity"], "left_semi"
        )
        missing_df = rows.select("*", join_key).join(
            existing_keys_df.distinct(), "_identity", "left_anti"
        )
        rows = missing_df.drop("_identity")
    table.append(rows)
