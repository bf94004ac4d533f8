"""Run a change data capture job.

Specify topics as kafka://host:port or a directory of Parquet records. Specify a table as a path,
or as delta:path for Delta Lake.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.model import TableSpec
from rowtide.operators import decode, state, transactions
from rowtide.operators.inference import infer_topic_schemas
from rowtide.plans import capture, ingest, maintenance, snapshots
from rowtide.plans.change_log import ChangeLog
from rowtide.session import build_session
from rowtide.shop import catalog
from rowtide.sources.keyed import KeyedTable
from rowtide.sources.relational import read_source_table
from rowtide.sources.schema_files import save_topic_schemas, saved_spec
from rowtide.sources.tables import open_table, read_table
from rowtide.sources.topics import (
    EARLIEST,
    LATEST,
    StartingOffsets,
    open_topics,
    prefix_subscription,
)
from rowtide.streaming import ingest as streaming
from rowtide.streaming import views
from rowtide.streaming.fanout import TopicLogs
from rowtide.streaming.progress import ProgressReport
from rowtide.streaming.runner import Feed
from rowtide.streaming.transactions import append_complete_transactions

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]


def _offsets(text: str) -> dict[int, int]:
    return {
        int(partition): int(offset)
        for partition, offset in dict(json.loads(text)).items()
    }


def _start(text: str) -> StartingOffsets:
    return text if text in (EARLIEST, LATEST) else _offsets(text)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_ARG_KWARGS = {
    "type": _setting,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}
_OPTIONS = {
    "source": {"help": "where the topics are"},
    "target": {"help": "where the topics to write are"},
    "partitions": {
        "type": int,
        "default": 3,
        "help": "partitions per topic in a folder (default 3)",
    },
    "topic": {"help": "the topic's name"},
    "prefix": {"help": "how the topic names begin"},
    "log": {"help": "location of the change log"},
    "output": {"help": "location to write to"},
    "database": {"help": "JDBC URL, or folder of Parquet exports"},
    "table": {"help": "the source table, as schema.table"},
    "connections": {
        "type": int,
        "default": 8,
        "help": "1 unless the key starts with an integer",
    },
    "input": {"help": "location of the rows to start from"},
    "order": {"help": "a unique column that gives the load order"},
    "script": {"help": "location of the statements"},
    "jdbc": {**_KEY_VALUE_ARG_KWARGS, "help": "a JDBC option, such as user=reader"},
    "changes": {"help": "location of captured change events"},
    "schemas": {"nargs": "+", "help": "the source schemas to publish"},
    "row": {"help": "the table's columns, such as 'id BIGINT, email VARCHAR(255)'"},
    "saved-schemas": {
        "help": "the output of infer-schemas, to parse under instead of inferring"
    },
    "markers": {"help": "the topic of transaction markers"},
    "keys": {"nargs": "+", "help": "the primary key's columns"},
    "columns": {
        "nargs": "+",
        "help": "the columns to keep, update or erase (default all)",
    },
    "start": {"type": _start, "help": 'earliest, latest or offsets such as {"0": 42}'},
    "end": {"type": _offsets, "help": 'offsets at which to stop, such as {"0": 42}'},
    "interval": {"help": "keep running with a batch this often, such as '10 seconds'"},
    "batch-limit": {"type": int, "help": "most records (Kafka) or files per batch"},
    "progress": {"help": "location of a table that reports on each batch"},
    "as-of": {
        "type": datetime.fromisoformat,
        "help": "an earlier moment (UTC unless stated)",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "first moment to keep (UTC unless stated)",
    },
    "view": {"help": "location of a table that a stream keeps current"},
    "query": {"choices": sorted(catalog.queries()), "help": "the query's name"},
    "data": {"help": "folder of the shop's tables"},
}
_COMMANDS: list[tuple[Command, list[str], list[str]]] = []


def _register_command(
    required: str, optional: str = ""
) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given space-separated option names."""

    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, required.split(), optional.split()))
        return handler

    return register


def _spec_from_args(args: Arguments, name: str) -> TableSpec | None:
    if not args.row:
        return None
    if not args.keys:
        raise ValueError("--row needs --keys")
    return TableSpec.of_source(name, StructType.fromDDL(args.row), args.keys)


def _resolve_topic_spec(spark: SparkSession, args: Arguments) -> TableSpec | None:
    if args.saved_schemas:
        return saved_spec(
            spark, args.saved_schemas, args.topic, args.keys, args.columns
        )
    return _spec_from_args(args, args.topic)


def _read_log_with_spec(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, TableSpec]:
    """Read a change log and its spec. Plain Parquet has no key metadata, so it needs ``--keys``."""
    table = open_table(spark, args.log)
    log_df = read_table(spark, args.log)
    properties = table.properties if table.exists() else {}
    if not args.keys and "keys" not in properties:
        raise ValueError(f"the log at {args.log} does not name its key; pass --keys")
    return log_df, TableSpec.of_log(log_df.schema, properties, args.keys)


def _build_feed(spark: SparkSession, args: Arguments) -> Feed:
    return Feed(open_topics(spark, args.source), args.interval, args.batch_limit)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        open_table(df.sparkSession, args.output).overwrite(df)
    else:
        df.show(truncate=False)


@_register_command("input order table row keys output")
def load_table(spark: SparkSession, args: Arguments) -> None:
    """Bulk-load rows into a source table, assigning consecutive serial keys."""
    input_df = read_table(spark, args.input)
    spec = _spec_from_args(args, args.table)
    capture.load_with_serial_keys(input_df, spec, args.order, args.output)


@_register_command("input script table row keys output", "columns")
def apply_script(spark: SparkSession, args: Arguments) -> None:
    """Apply statements to a source table; write the result, change events and rejected statements."""
    spec = _spec_from_args(args, args.table)
    table_df = read_table(spark, args.input)
    script_df = read_table(spark, args.script)
    capture.apply_script(
        table_df, script_df, spec, args.columns or spec.values, args.output
    )


@_register_command("database table keys target prefix", "partitions connections jdbc")
def snapshot(spark: SparkSession, args: Arguments) -> None:
    """Publish every row of a source table as a snapshot event."""
    source_df = read_source_table(
        spark,
        args.database,
        args.table,
        ["*"],
        args.keys[0],
        args.connections,
        dict(args.jdbc),
    )
    spec = TableSpec.of_source(args.table, source_df.schema, args.keys)
    capture.publish_table(
        source_df, spec, open_topics(spark, args.target, args.partitions), args.prefix
    )


@_register_command("changes keys target prefix schemas", "partitions")
def publish(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate, route, serialize and publish captured change events."""
    changes = read_table(spark, args.changes).distinct()
    spec = TableSpec.of_source(
        "changes", changes.schema["after_row"].dataType, args.keys
    )
    topics = open_topics(spark, args.target, args.partitions)
    capture.publish_changes(changes, spec, topics, args.prefix, args.schemas)


@_register_command("source output", "topic")
def infer_schemas(spark: SparkSession, args: Arguments) -> None:
    """Infer each topic's key and value schemas and save them as JSON files."""
    topic_schemas = infer_topic_schemas(
        open_topics(spark, args.source).read(args.topic)
    )
    save_topic_schemas(spark, topic_schemas, args.output)


@_register_command("source output", "topic")
def split_corrupt(spark: SparkSession, args: Arguments) -> None:
    """Write valid and corrupt records to separate tables, with offsets and raw bytes."""
    records = open_topics(spark, args.source).read(args.topic)
    for name, df in zip(("good", "corrupt"), decode.split_corrupt(records)):
        open_table(spark, f"{args.output}/{name}").overwrite(df)


@_register_command("source topic log", "saved-schemas row keys columns")
def ingest_batch(spark: SparkSession, args: Arguments) -> None:
    """Load an entire topic into a new change log."""
    topics = open_topics(spark, args.source)
    spec = _resolve_topic_spec(spark, args)
    ingest.ingest_batch(topics, args.topic, args.log, spec, args.keys, args.columns)


@_register_command("source topic log", "end")
def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill a change log with records published since its last batch load."""
    topics = open_topics(spark, args.source)
    ingest.backfill(topics, args.topic, ChangeLog(spark, args.log), args.end)


@_register_command(
    "source topic log",
    "saved-schemas row keys columns start interval batch-limit progress",
)
def ingest_stream(spark: SparkSession, args: Arguments) -> None:
    """Stream a topic into its change log, resuming from saved progress."""
    source = _build_feed(spark, args)
    spec = _resolve_topic_spec(spark, args)
    report = ProgressReport(source.topics, args.progress) if args.progress else None
    job = streaming.ingest_stream(
        source, args.topic, args.log, spec, args.keys, args.columns, args.start, report
    )
    job.query.awaitTermination()


@_register_command("source prefix output", "interval batch-limit")
def ingest_all(spark: SparkSession, args: Arguments) -> None:
    """Stream each topic matching a prefix into its own change log table."""
    TopicLogs(spark, args.prefix, args.output).follow(
        _build_feed(spark, args)
    ).awaitTermination()


@_register_command("source topic log")
def recover(spark: SparkSession, args: Arguments) -> None:
    """Replay recoverable records that lack an envelope or a valid key into a change log."""
    records = open_topics(spark, args.source).read(args.topic)
    ingest.replay_invalid_records(records, ChangeLog(spark, args.log))


@_register_command("log", "keys as-of output")
def current_state(spark: SparkSession, args: Arguments) -> None:
    """Show or write a table's current or point-in-time state from its change log."""
    log_df, spec = _read_log_with_spec(spark, args)
    if args.as_of:
        _write_or_show(state.state_as_of(log_df, spec.keys, args.as_of), args)
    else:
        _write_or_show(state.current_state(log_df, spec.keys), args)


@_register_command("source topic row keys view", "interval batch-limit")
def maintain_state(spark: SparkSession, args: Arguments) -> None:
    """Incrementally maintain a current-state table from a topic."""
    spec = _spec_from_args(args, args.topic)
    views.maintain_state(
        _build_feed(spark, args), args.topic, spec, args.view
    ).query.awaitTermination()


@_register_command("view", "output")
def read_view(spark: SparkSession, args: Arguments) -> None:
    """Show or copy a materialized view maintained by a stream."""
    _write_or_show(KeyedTable.open(spark, args.view).read(), args)


@_register_command("view")
def compact_view(spark: SparkSession, args: Arguments) -> None:
    """Drop superseded rows from a materialized view. Its stream must be stopped first."""
    KeyedTable.open(spark, args.view).compact()


@_register_command("source prefix markers row keys output")
def consistent_state(spark: SparkSession, args: Arguments) -> None:
    """Snapshot all tables under a topic prefix as of the latest commit with a complete history."""
    topics = open_topics(spark, args.source)
    spec = _spec_from_args(args, args.prefix)
    changes = transactions.table_changes(
        topics.read(prefix_subscription(args.prefix)), args.prefix, spec
    )
    markers = transactions.transaction_markers(topics.read(args.markers))
    snapshots.store_consistent_state(changes, markers, spec, args.output)


@_register_command("source prefix markers row keys output", "interval batch-limit")
def whole_transactions(spark: SparkSession, args: Arguments) -> None:
    """Stream changes into a table, buffering them until their transaction is complete."""
    source = _build_feed(spark, args)
    spec = _spec_from_args(args, args.prefix)
    job = append_complete_transactions(
        source, args.prefix, args.markers, spec, args.output
    )
    job.query.awaitTermination()


@_register_command("log output", "keys")
def history(spark: SparkSession, args: Arguments) -> None:
    """Write every row version with its validity interval (SCD Type 2)."""
    snapshots.store_version_history(*_read_log_with_spec(spark, args), args.output)


@_register_command("log output", "keys")
def weekly_snapshots(spark: SparkSession, args: Arguments) -> None:
    """Write a snapshot of the table as of the end of each week."""
    snapshots.store_weekly_snapshots(*_read_log_with_spec(spark, args), args.output)


@_register_command("log output", "keys")
def rewrite(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a change log, deduplicated and partitioned by day."""
    maintenance.rewrite_log(*_read_log_with_spec(spark, args), args.output)


@_register_command("log cutoff output", "keys")
def retain(spark: SparkSession, args: Arguments) -> None:
    """Drop history that ended before the retention cutoff."""
    maintenance.apply_retention(
        *_read_log_with_spec(spark, args), args.cutoff, args.output
    )


@_register_command("log output", "keys columns")
def erase(spark: SparkSession, args: Arguments) -> None:
    """Copy a change log, erasing the values of deleted rows."""
    maintenance.erase_deleted(
        *_read_log_with_spec(spark, args), args.output, args.columns
    )


@_register_command("source output", "topic")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Write compacted copies of topics, keeping only the latest record per key."""
    maintenance.write_compacted(
        open_topics(spark, args.source).read(args.topic), args.output
    )


@_register_command("query data", "output")
def shop(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query against the shop tables."""
    _write_or_show(catalog.queries()[args.query](spark, args.data), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__)
    parser.add_argument("--conf", **_KEY_VALUE_ARG_KWARGS, help="a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, required, optional in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        for option in required + optional:
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(f"rowtide {args.command}", dict(args.conf))
    try:
        args.run(spark, args)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as error:
        sys.exit(f"rowtide {args.command}: {error}")
