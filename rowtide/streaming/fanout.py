"""Fan out all CDC topics of a source schema from a single stream into one log table per topic."""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from rowtide.files import HadoopDirectory
from rowtide.functions.schemas import project_inferred_fields
from rowtide.model import RECORD_SCHEMA, TEXT, TableSpec, struct_of
from rowtide.operators import decode
from rowtide.operators.inference import infer_row_shapes
from rowtide.scratch import cached_with_variants, create_local_dataframe
from rowtide.sources.tables import DELTA_PREFIX, LoadId, Table, open_table
from rowtide.sources.topics import prefix_subscription
from rowtide.streaming.runner import Feed, get_checkpoint_location


class TopicLogs:
    """Log tables for the topics whose names start with ``prefix``, plus a shared quarantine table.

    Schemas are inferred per micro-batch, so new topics and columns are picked up while the stream runs.
    """

    def __init__(self, spark: SparkSession, prefix: str, location: str):
        self.spark = spark
        self.prefix = prefix
        self.location = location.rstrip("/")
        self.quarantine = open_table(spark, f"{self.location}/_quarantine")

    def table(self, name: str) -> Table:
        """Return the log table for the topic ``prefix + name``."""
        return open_table(self.spark, f"{self.location}/log-{quote(name, safe='')}")

    def names(self) -> list[str]:
        dir_names = HadoopDirectory(
            self.spark, self.location.removeprefix(DELTA_PREFIX)
        ).names()
        table_names = [
            unquote(name.removeprefix("log-"))
            for name in dir_names
            if name.startswith("log-")
        ]
        return [name for name in table_names if self.table(name).exists()]

    def _spec(self, name: str) -> TableSpec:
        table = self.table(name)
        if table.exists():
            return TableSpec.of_log(table.schema, table.properties)
        return TableSpec.of_source(self.prefix + name, StructType(), ())

    def follow(self, feed: Feed) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        checkpoint = get_checkpoint_location(self.location)
        records = feed.records(prefix_subscription(self.prefix), checkpoint)
        parsed_df = decode.parse_envelopes(decode.drop_tombstones(records))
        return feed.run(parsed_df, checkpoint, self._load)

    def _load(self, batch_df: DataFrame, load_id: LoadId) -> None:
        """Write one micro-batch. Appends are idempotent per table, so a replay completes a partial write."""
        is_corrupt = F.col("is_corrupt")
        # Every table reads the cached batch, but only the quarantine table needs raw keys.
        pruned_df = batch_df.withColumn("msg_key", F.when(is_corrupt, F.col("msg_key")))
        with cached_with_variants(pruned_df) as parsed_df:
            for topic, row_shape in infer_row_shapes(parsed_df).items():
                name = topic.removeprefix(self.prefix)
                spec = row_shape.grow(self._spec(name))
                topic_df = parsed_df.where((F.col("topic") == topic) & ~is_corrupt)
                rows = decode.select_with_positions(
                    decode.with_table_columns(topic_df, spec), spec
                )
                self.table(name).append(
                    rows, load_id, widen=True, properties=spec.log_properties
                )
            self.quarantine.append(
                parsed_df.where(is_corrupt).select(*RECORD_SCHEMA.names), load_id
            )

    def read_together(self, keys: StructType, values: StructType) -> DataFrame:
        """Union all log tables, projected to the given key and value fields. Missing fields are null."""
        metadata_fields = [
            RECORD_SCHEMA["msg_partition"],
            RECORD_SCHEMA["msg_offset"],
            *struct_of(op=TEXT),
        ]
        schema = StructType(
            [*struct_of(table_name=TEXT), *metadata_fields, *keys, *values]
        )
        log_dfs = [create_local_dataframe(self.spark, [], schema)]
        for name in self.names():
            spec = self._spec(name)
            columns = [F.lit(name), *(F.col(field.name) for field in metadata_fields)]
            columns += project_inferred_fields(spec.type_of(spec.keys), keys)
            columns += project_inferred_fields(spec.type_of(spec.values), values)
            log_dfs.append(self.table(name).read().select(*columns))
        return reduce(DataFrame.union, log_dfs)
