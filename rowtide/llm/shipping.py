"""Distribute the library to executors so that tasks can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import rowtide
from rowtide.files import HadoopDirectory
from rowtide.scratch import new_location

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the zipped package to executors through shared storage, once per application."""
    if spark.sparkContext not in _SHIPPED_CONTEXTS:
        package = Path(rowtide.__file__).parent
        archive = io.BytesIO()
        # If the package is not a directory, it came from an archive that Spark already distributed.
        if package.is_dir():
            with zipfile.ZipFile(archive, "w") as zip_file:
                for module in package.rglob("*.py"):
                    zip_file.writestr(
                        str(module.relative_to(package.parent)), module.read_bytes()
                    )
            staging_dir = HadoopDirectory(spark, new_location(spark, "code"))
            staging_dir.write_bytes("rowtide-modules.zip", archive.getvalue())
            spark.sparkContext.addPyFile(f"{staging_dir.uri()}/rowtide-modules.zip")
        _SHIPPED_CONTEXTS.add(spark.sparkContext)
