"""Builders for small test inputs. All people and documents are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.model import RECORD_SCHEMA
from rowtide.scratch import create_local_dataframe
from rowtide.shop.dataset import CUSTOMERS, CUSTOMERS_TOPIC
from rowtide.sources.topics import FileTopics
from tests.unruly_shop import write_rows

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(minute: float) -> datetime:
    return START + timedelta(minutes=minute)


def frame(spark: SparkSession, rows, schema: str | StructType) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_dataframe(spark, rows, struct_type)


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def strict_object(text: bytes | str | None) -> dict | None:
    """Parse ``text`` with Python's JSON parser; return None unless it is a valid JSON object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        document = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def record(
    key, value, offset, minute=None, partition=0, topic=CUSTOMERS_TOPIC
) -> tuple:
    """Build a record whose key and value are each a string, None or a payload to wrap in an envelope."""

    def serialize(content):
        if isinstance(content, dict):
            content = json.dumps({"schema": None, "payload": content})
        return None if content is None else content.encode()

    timestamp = at(offset if minute is None else minute)
    return serialize(key), serialize(value), topic, partition, offset, timestamp, 0


def make_change_record(
    op, key_id, offset, email=None, minute=None, partition=0, lsn=None, **extra_fields
) -> tuple:
    """Build a valid change record for the customers topic."""
    after = None if op == "d" else {"id": key_id, "email": email, **extra_fields}
    payload = {
        "op": op,
        "after": after,
        "source": {"lsn": offset if lsn is None else lsn},
    }
    return record({"id": key_id}, payload, offset, minute, partition)


def make_change_log(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a customers change log from (operation, id, minute, email) tuples."""
    log_rows = [
        (f"key {key_id}", offset, op, key_id, None, None, email, at(minute), None)
        for offset, (op, key_id, minute, email) in enumerate(rows)
    ]
    return frame(spark, log_rows, CUSTOMERS.log_schema)


class Inbox(FileTopics):
    """File-backed topics that tests publish records to, one file at a time."""

    def __init__(self, spark: SparkSession, directory: Path):
        directory.mkdir()
        super().__init__(spark, str(directory))
        self._numbers = count()

    def deliver(self, *records: tuple) -> None:
        path = Path(self.location) / f"{next(self._numbers):04d}.parquet"
        write_rows(path, RECORD_SCHEMA, list(records))
