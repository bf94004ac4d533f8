"""Persist schemas as JSON files so that downstream jobs can reuse inferred schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rowtide.files import HadoopDirectory
from rowtide.model import TableSpec
from rowtide.operators.inference import TopicSchema

_SUFFIX = ".schema.json"


def save_schemas(
    spark: SparkSession, schemas: Mapping[str, StructType], location: str
) -> None:
    """Write one ``from_json``-compatible file per schema. Existing files are never overwritten."""
    directory = HadoopDirectory(spark, location)
    for name, schema in schemas.items():
        directory.write_json(quote(name, safe="") + _SUFFIX, schema.jsonValue())


def load_schemas(spark: SparkSession, location: str) -> dict[str, StructType]:
    """Load all schemas saved at ``location``, keyed by name."""
    directory = HadoopDirectory(spark, location)
    return {
        unquote(filename.removesuffix(_SUFFIX)): StructType.fromJson(
            directory.read_json(filename)
        )
        for filename in directory.names()
        if filename.endswith(_SUFFIX)
    }


def save_topic_schemas(
    spark: SparkSession, schemas: Mapping[str, TopicSchema], location: str
) -> None:
    """Save each topic's schemas under the names ``<topic>.key`` and ``<topic>.value``."""
    for topic, schema in schemas.items():
        save_schemas(
            spark,
            {f"{topic}.key": schema.key, f"{topic}.value": schema.value},
            location,
        )


def saved_spec(
    spark: SparkSession,
    location: str,
    topic: str,
    keys: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
) -> TableSpec:
    """Build a ``TableSpec`` from a topic's saved key and value schemas."""
    schemas = load_schemas(spark, location)
    schema_names = (f"{topic}.key", f"{topic}.value")
    if not schemas.keys() >= set(schema_names):
        raise FileNotFoundError(f"{location} holds no schemas of {topic}")
    return (
        TopicSchema(*map(schemas.get, schema_names))
        .shape(topic)
        .describe(keys, columns)
    )
