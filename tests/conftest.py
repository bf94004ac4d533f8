from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from rowtide.operators.skew import MIN_SLICE_SETTING
from rowtide.session import using
from rowtide.sources.tables import ParquetTable
from tests.builders import Inbox
from tests.unruly_shop import write_edge_case_shop

# Tests run thousands of tiny plans once each, so the optimizing JIT compiler is not worth its cost.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession. Uses a non-UTC time zone to catch results that depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Simulate large data by treating a dozen rows as a hot key and disabling automatic broadcasts."""
    with using(
        spark, {MIN_SLICE_SETTING: "6", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(scope="session")
def sample_data() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def unruly_shop(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("unruly")
    write_edge_case_shop(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture(params=["sample", "unruly"])
def shop(request) -> str:
    """Return a shop dataset directory: sample data, or edge-case data with large-data settings."""
    if request.param == "sample":
        return f"{request.getfixturevalue('sample_data')}/sf0.001"
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("unruly_shop")


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "topic_records.parquet")


@pytest.fixture
def crash_after_writes(monkeypatch):
    """Return a function that, given n, makes the job fail once right after its next n table writes."""
    original_publish = ParquetTable._publish
    remaining_writes = [0]

    def publish_then_crash(*args):
        original_publish(*args)
        remaining_writes[0] -= 1
        if remaining_writes[0] == 0:
            raise RuntimeError("simulated crash")

    monkeypatch.setattr(ParquetTable, "_publish", publish_then_crash)
    return lambda n_writes: remaining_writes.__setitem__(0, n_writes)


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle and cached data before and after every write."""
    spark_env = spark._jsc.sc().env()
    original_write = DataFrameWriter.parquet

    def simulate_executor_loss():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    def write_with_executor_loss(*args, **kwargs):
        simulate_executor_loss()
        original_write(*args, **kwargs)
        simulate_executor_loss()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
