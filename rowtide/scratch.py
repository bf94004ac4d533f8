"""Staging and caching of intermediate results. Staged data survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType
from pyspark.sql.pandas.types import to_arrow_schema

from rowtide.files import HadoopDirectory, append_parquet
from rowtide.session import using

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()


def new_location(spark: SparkSession, label: str) -> str:
    """Return a new, empty directory on shared storage that is deleted on application exit."""
    shared_dir = HadoopDirectory(spark, _shared_folder(spark))
    return f"{shared_dir.location}/{shared_dir.new_subfolder(f'rowtide-{label}-')}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage and reading it back.

    This truncates its lineage, enables column pruning in later passes and gives the optimizer
    accurate size statistics. Upstream shuffle files are cleaned up immediately.
    """
    return _stored(rows, new_location(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the staged files when the ``with`` block exits."""
    shared_dir = HadoopDirectory(rows.sparkSession, _shared_folder(rows.sparkSession))
    with shared_dir.temporary_subfolder("rowtide-stage-") as subdir:
        yield _stored(rows, f"{shared_dir.location}/{subdir}")


def materialize_scoped(exit_stack: ExitStack, rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but delete the staged files if and when ``exit_stack`` is closed."""
    shared_dir = HadoopDirectory(rows.sparkSession, _shared_folder(rows.sparkSession))
    subdir, cleanup = shared_dir.removable_subfolder("rowtide-stage-")
    exit_stack.callback(cleanup)
    return _stored(rows, f"{shared_dir.location}/{subdir}")


def _stored(rows: DataFrame, location: str) -> DataFrame:
    with using(rows.sparkSession, _FREE_SHUFFLE_FILES):
        append_parquet(rows, location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_with_variants(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but wrap variants in a struct. Only the yielded DataFrame uses the cache.

    A task that caches a variant column reserves 2 KB per row unless the column is inside a struct.
    """
    variant_columns = [
        field.name for field in rows.schema if field.dataType == VariantType()
    ]
    with cached(
        rows.withColumn("_variants", F.struct(*variant_columns)).drop(*variant_columns)
    ) as cached_df:
        yield cached_df.select("*", "_variants.*").select(*rows.columns)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame without starting Python workers."""
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
