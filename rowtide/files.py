"""Helpers for writing data files and small metadata files to any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowtide.session import unset, using

# Unlike the default encoding, TIMESTAMP_MICROS has the statistics needed for predicate pushdown.
_TIMESTAMP_ENCODING = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def append_parquet(
    rows: DataFrame,
    location: str,
    partition_by: str | list[str] | None = None,
    **options: str,
) -> None:
    """Append rows as new Parquet files, leaving existing files unchanged."""
    spark = rows.sparkSession
    with using(spark, unset(spark, _TIMESTAMP_ENCODING)):
        rows.write.options(**options).parquet(
            location, mode="append", partitionBy=partition_by
        )


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str = ""):
        return self._path_class(f"{self.location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system's scheme and host."""
        return self._fs.makeQualified(self._path()).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def is_file(self) -> bool:
        return self._fs.isFile(self._path())

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        if not self.exists(subdir):
            return []
        entries = self._fs.listStatus(self._path(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def count(self) -> int:
        """Return the number of files and subdirectories."""
        return len(self._fs.listStatus(self._path()))

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        self.write_bytes(name, json.dumps(content).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Fail if the target exists."""
        target = self._path(name)
        temp_path = self._path_class(target.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name} already exists")

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory within this directory. Fail if the target exists."""
        target = self._path(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path(name), target):
            raise FileExistsError(f"{self.location}/{name} cannot become {new_name}")

    def new_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = prefix + uuid.uuid4().hex
        self._fs.mkdirs(self._path(name))
        self._fs.deleteOnExit(self._path(name))
        return name

    def removable_subfolder(self, prefix: str) -> tuple[str, Callable[[], None]]:
        """Create a temporary subdirectory; return its name and a callback that deletes it early."""
        name = self.new_subfolder(prefix)

        def cleanup() -> None:
            self._fs.delete(self._path(name), True)
            self._fs.cancelDeleteOnExit(self._path(name))

        return name, cleanup

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name, cleanup = self.removable_subfolder(prefix)
        try:
            yield name
        finally:
            cleanup()
