"""Compare Spark results with DuckDB results or Python rows, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.sources.tables import LOAD_ID, read_table


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_hashable, value))
    return repr(value) if isinstance(value, float) else value


def to_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | list) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(
        map(_hashable, to_dicts(rows) if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} rows too many, such as {unexpected[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, column types and rows match the DuckDB query's result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString(), (
        actual.schema,
        expected_schema,
    )
    assert_same_rows(actual, expected.to_pylist())


def assert_raw_parquet_matches(spark: SparkSession, location: str) -> None:
    """Assert that a plain Parquet reader returns the same columns and rows as ``read_table``."""
    table_df = read_table(spark, location)
    parquet_df = spark.read.parquet(location).drop(LOAD_ID)
    assert sorted(parquet_df.dtypes) == sorted(table_df.dtypes)
    assert_same_rows(parquet_df.select(*table_df.columns), table_df)


@contextmanager
def rows_scanned(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of rows read by tasks since entering the block."""
    context = spark._jsc.sc()

    def get_next_stage_id() -> int:
        return context.dagScheduler().nextStageId()

    def count_input_records() -> int:
        context.listenerBus().waitUntilEmpty()
        # A long-running session evicts stage info: skipped stages of any age first, then the oldest.
        retained_ids = filter(
            spark.sparkContext.statusTracker().getStageInfo,
            range(first_stage_id, get_next_stage_id()),
        )
        return sum(
            context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in retained_ids
        )

    first_stage_id = get_next_stage_id()
    yield count_input_records
