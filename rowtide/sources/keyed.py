"""A merge-on-read table with one row per key, designed for frequent small upserts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructType

from rowtide.files import HadoopDirectory
from rowtide.model import LONG, struct_of
from rowtide.operators.skew import lookup_join
from rowtide.operators.state import get_latest_rows
from rowtide.sources.tables import DELTA_PREFIX, MERGE_KEYS, LoadId, ParquetTable

DELETED = "_deleted"
MERGE_NO = "_merge_no"

_BUCKET = "_slot"
_NUM_BUCKETS = 1 << 12
_MAX_RANGES = 32
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
_METADATA_SCHEMA = struct_of(
    **{DELETED: BooleanType(), MERGE_NO: LONG, _BUCKET: IntegerType()}
)


def _build_bucket_filter(buckets: list[int]) -> str:
    """Build a predicate for sorted buckets. Parquet prunes row groups by IN and pages by range."""
    if not buckets:
        return "false"
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1] - buckets[i]
    )
    boundaries = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(buckets)]
    ranges = (
        f"{_BUCKET} >= {buckets[start]} AND {_BUCKET} <= {buckets[end - 1]}"
        for start, end in pairwise(boundaries)
    )
    return f"{_BUCKET} IN ({', '.join(map(str, buckets))}) AND ({' OR '.join(ranges)})"


class KeyedTable:
    """A table of the latest row per key by ``sequence_by``, with ties going to the latest merge.

    Merges append rows, and reads select the latest version of each key. Deleted keys are retained
    as tombstones so that a late-arriving older change cannot restore them.

    Files are sorted by a hash bucket of the ``found_by`` columns, which default to the keys.
    Lookups push a bucket filter down to the Parquet scan to skip non-matching row groups and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        sequence_by: Sequence[str] = (),
        found_by: Sequence[str] = (),
    ):
        if location.startswith(DELTA_PREFIX):
            raise ValueError("keyed tables are stored as Parquet")
        self.keys = list(keys)
        self.sequence_by = list(sequence_by)
        self.found_by = list(found_by or keys)
        self._columns = schema.fieldNames()
        self._table = ParquetTable(spark, location, **_SMALL_PAGE_OPTIONS)
        # Cast to the schema's types because equal numbers of different widths hash differently.
        hash_columns = [
            F.col(name).try_cast(schema[name].dataType) for name in self.found_by
        ]
        self._slot = F.pmod(F.xxhash64(*hash_columns), F.lit(_NUM_BUCKETS)).cast("int")
        properties = {
            MERGE_KEYS: keys,
            "sequence_by": sequence_by,
            "found_by": self.found_by,
        }
        properties = {prop: " ".join(names) for prop, names in properties.items()}
        self._table.create_if_absent(
            StructType([*schema, *_METADATA_SCHEMA]), properties
        )
        if self._table.properties != properties:
            raise ValueError(
                f"the table at {location} was not created with {properties}"
            )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> KeyedTable:
        """Open an existing table using its stored schema and properties."""
        table = ParquetTable(spark, location)
        if MERGE_KEYS not in (properties := table.properties):
            raise ValueError(f"the table at {location} is not a keyed table")
        column_lists = (
            properties[prop].split() for prop in (MERGE_KEYS, "sequence_by", "found_by")
        )
        return cls(
            spark, location, table.schema[: -len(_METADATA_SCHEMA)], *column_lists
        )

    def has(self, load: LoadId) -> bool:
        return self._table.has(load)

    def merge(
        self, df: DataFrame, deleted: Column | None = None, load: LoadId | None = None
    ) -> None:
        """Upsert rows, writing those that match ``deleted`` as tombstones."""
        metadata_columns = {
            DELETED: F.lit(False) if deleted is None else deleted,
            # Each merge adds a directory, so the count exceeds all previous merge numbers.
            MERGE_NO: F.lit(
                HadoopDirectory(self._table.spark, self._table.location).count()
            ),
            _BUCKET: self._slot,
        }
        output_df = df.withColumns(metadata_columns).select(
            *self._columns, *metadata_columns
        )
        self._table.append(
            output_df.hint("rebalance", _BUCKET).sortWithinPartitions(_BUCKET), load
        )

    def compact(self) -> None:
        """Rewrite the table with only the latest row per key, range-partitioned by bucket.

        Must not run concurrently with readers or writers.
        """
        latest_df = self._winners(self.versions()).withColumn(
            MERGE_NO, F.lit(0).cast(LONG)
        )
        self._table.overwrite(latest_df.orderBy(_BUCKET, *self.keys))

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.keys, [*self.sequence_by, MERGE_NO])

    def versions(self, lookup_df: DataFrame | None = None) -> DataFrame:
        """Return the stored rows, including superseded versions.

        If given, ``lookup_df`` holds the distinct values of the ``found_by`` columns to filter on.
        It is evaluated twice.
        """
        df = self._table.read()
        if lookup_df is None:
            return df
        buckets = sorted(
            bucket for (bucket,) in lookup_df.select(self._slot).distinct().collect()
        )
        pruned_df = df.where(_build_bucket_filter(buckets))
        return lookup_join(
            pruned_df, lookup_df.select(*self.found_by), self.found_by, "left_semi"
        )

    def entries(
        self, lookup_df: DataFrame | None = None, predicate: Column | str = "true"
    ) -> DataFrame:
        """Return the latest row per key with its ``DELETED`` flag.

        ``lookup_df`` may only contain key columns. ``predicate`` is pushed down to the scan, so
        once it matches a version of a key, it must also match all later versions.
        """
        return self._winners(self.versions(lookup_df).where(predicate)).select(
            *self._columns, DELETED
        )

    def newer(self, df: DataFrame) -> DataFrame:
        """Return the rows that have no stored entry or are newer than it.

        ``df`` must have one row per key. The stored entry is added as ``_replaced``.
        """
        entry = F.struct(*self._columns, DELETED).alias("_replaced")
        stored_df = self.entries(df.select(*self.keys)).select(*self.keys, entry)
        replaced = F.col("_replaced")
        stored_sequence = F.struct(
            *(replaced[name].alias(name) for name in self.sequence_by)
        )
        is_newer = replaced.isNull() | (F.struct(*self.sequence_by) > stored_sequence)
        return df.join(stored_df, self.keys, "left").where(is_newer)

    def read(self) -> DataFrame:
        """Return the latest row per key, excluding deleted keys."""
        return self.entries().where(~F.col(DELETED)).drop(DELETED)
