"""Spark session settings tuned for CDC. All jobs also run on externally created sessions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    # Stored envelopes compress about 30x, so even a small file can be expensive to parse.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Batches are cached too briefly for compression to be worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Without this, a small cached batch produces one task and one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session and apply the tuning defaults."""
    return tune(
        SparkSession.builder.appName(name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )


def tune(spark: SparkSession, settings: Mapping[str, str] = _DEFAULTS) -> SparkSession:
    """Apply settings that affect only speed or memory, without overriding explicit values."""
    for key, value in unset(spark, settings).items():
        spark.conf.set(key, value)
    return spark


def unset(spark: SparkSession, settings: Mapping[str, str]) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def using(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_session_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind a DataFrame to a clone of its session, isolating ``settings`` from other threads."""
    spark = rows.sparkSession
    return DataFrame(
        _rebind_to_session(rows, _clone_session(spark, settings))._jdf, spark
    )


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read a DataFrame in this session, applying ``settings`` only to its file scan on each run."""
    return _rebind_to_session(read(_clone_session(spark, settings)), spark)


def _clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def _rebind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    analyzed_plan = rows._jdf.queryExecution().analyzed()
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, analyzed_plan), spark)
