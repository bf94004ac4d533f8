"""Parallel reads of source database tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType


def read_source_table(
    spark: SparkSession,
    source_uri: str,
    table: str,
    columns: Sequence[str],
    split_by: str | None = None,
    connections: int = 8,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the given columns of a source table, returning each row exactly once.

    ``source_uri`` is a JDBC URL or a directory of exports named ``<table>.parquet``. JDBC reads are
    range-partitioned across connections on the integer column ``split_by``, which defaults to the
    first of ``columns``. The connections do not share a transaction, so read a table with no
    concurrent writes or replay its changes afterwards. ``options`` are JDBC options such as
    ``user``.
    """
    if not source_uri.startswith("jdbc:"):
        return spark.read.parquet(f"{source_uri.rstrip('/')}/{table}.parquet").select(
            *columns
        )

    # Without a fetch size, some JDBC drivers buffer an entire partition in memory.
    properties = {"fetchsize": "10000", **(options or {})}
    if connections == 1:
        return spark.read.jdbc(source_uri, table, properties=properties).select(
            *columns
        )
    split_by = split_by or columns[0]
    bounds_query = (
        f"(SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}) extent"
    )
    bounds_df = spark.read.jdbc(source_uri, bounds_query, properties=properties)
    if not isinstance(bounds_df.schema[0].dataType, IntegralType):
        raise ValueError(
            f"{table} can only be split by an integer column, which {split_by} is not"
        )
    lower, upper = (bound or 0 for bound in bounds_df.first())

    def read_partitioned(boundaries: Sequence[int]) -> DataFrame:
        predicates = range_predicates(split_by, boundaries)
        return spark.read.jdbc(
            source_uri, table, predicates=predicates, properties=properties
        )

    # Sparse ids would leave most equal-width partitions empty. Use those partitions only to read
    # the ids, then split on the id quantiles to balance rows across connections.
    fractions = [i / connections for i in range(1, connections)]
    equal_width_df = read_partitioned(
        [lower + int((upper - lower) * fraction) for fraction in fractions]
    )
    quantiles = equal_width_df.select(split_by).approxQuantile(
        split_by, fractions, 0.1 / connections
    )
    return read_partitioned([int(quantile) for quantile in quantiles]).select(*columns)


def range_predicates(column: str, boundaries: Sequence[int]) -> list[str]:
    """Build SQL range predicates such that every row matches exactly one, for any boundaries."""
    boundaries = sorted(set(boundaries))
    if not boundaries:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {boundaries[-1]}",
    ]
