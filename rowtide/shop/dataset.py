"""Table specs and readers for the shop dataset. Readers also apply Spark performance settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, TimestampNTZType

from rowtide.model import LONG, TEXT, TableSpec, struct_of
from rowtide.operators.decode import parse_valid_changes
from rowtide.session import tune
from rowtide.sources.tables import read_table
from rowtide.sources.topics import FileTopics
from rowtide.streaming.runner import Feed

PREFIX = "shop"
CAPTURED_SCHEMAS = ("inventory",)

CUSTOMERS = TableSpec(
    schema="inventory",
    name="customers",
    row=struct_of(id=LONG, first_name=TEXT, last_name=TEXT, email=TEXT),
    keys=("id",),
    max_lengths={"first_name": 255, "last_name": 255, "email": 255},
)
ORDER_LINES = TableSpec(
    schema="inventory",
    name="order_lines",
    row=struct_of(
        order_id=LONG,
        line_no=LONG,
        customer_id=LONG,
        sku=TEXT,
        quantity=LONG,
        unit_price=DoubleType(),
        shipped=BooleanType(),
        note=TEXT,
        tags=ArrayType(TEXT),
    ),
    keys=("order_id", "line_no"),
)
ORDERS = TableSpec(
    schema="sales",
    name="orders",
    row=struct_of(
        o_orderkey=LONG,
        o_custkey=LONG,
        o_orderstatus=TEXT,
        o_totalprice=DoubleType(),
        o_orderdate=TimestampNTZType(),
        o_orderpriority=TEXT,
    ),
    keys=("o_orderkey",),
)

CUSTOMERS_TOPIC = CUSTOMERS.topic(PREFIX)
ORDER_LINES_TOPIC = ORDER_LINES.topic(PREFIX)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(tune(spark), f"{data_dir}/{name}.parquet")


def customer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        tune(spark), f"{data_dir}/customer_log.parquet", CUSTOMERS.log_schema
    )


def topics(spark: SparkSession, data_dir: str) -> FileTopics:
    return FileTopics(tune(spark), f"{data_dir}/topic_records.parquet")


def feed(spark: SparkSession, data_dir: str) -> Feed:
    """Return a streaming source over the topics that stops after consuming all available data."""
    return Feed(topics(spark, data_dir))


def records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Read records from the given topic, or from all topics if ``topic`` is None."""
    return topics(spark, data_dir).read(topic)


def changes(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Return the valid change events from a table's topic."""
    return parse_valid_changes(records(spark, data_dir, spec.topic(PREFIX)), spec)


def start_offsets(
    spark: SparkSession, data_dir: str, reader: str, topic: str
) -> dict[int, int]:
    """Return a reader's starting offset per topic partition, omitting partitions without one."""
    ranges_df = table(spark, data_dir, "offset_ranges")
    reader_ranges_df = ranges_df.where(
        (F.col("reader") == reader) & (F.col("topic") == topic)
    )
    return dict(
        reader_ranges_df.select("msg_partition", "start_offset").dropna().collect()
    )
