"""Generate a small shop dataset that combines edge cases and malformed records.

All names, addresses and corrupted documents are synthetic test data.
"""

from __future__ import annotations

import base64
import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import IntegerType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rowtide.model import LONG, RECORD_SCHEMA, TEXT, TIMESTAMP, struct_of
from rowtide.shop.dataset import CUSTOMERS, CUSTOMERS_TOPIC, ORDER_LINES_TOPIC, ORDERS

_HOT_ID = 7
_IDS = [-(2**63), -5, 0, 2**40, 2**63 - 1, *range(10, 45)]
_NAMES = [
    None,
    "",
    " ",
    "null",
    "Ana",
    " ana ",
    "ANA",
    "Éva",
    "éva",
    'O"Ne\\il',
    "a\tb\nc",
    "岚🌱",
]
_EMAILS = [
    None,
    "",
    "plain",
    "A@B@Shop.Example ",
    "x@y.test",
    "x@y.TEST",
    "@",
    "q@\tz.test",
]
_TOPICS = [CUSTOMERS_TOPIC] * 12 + [ORDER_LINES_TOPIC] * 6
_TOPICS += ["shop.inventory.odd.name-1", "shop.inventory_old.customers"]
_NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)
# Key payloads and after images of well-formed records that don't match their topic's schema.
EDGE_CASE_KEYS_AND_ROWS = [
    (3, {"id": 3}),
    ({"id": 3, "email": "k"}, {"id": 3}),
    ({"id": 3}, []),
]


def _encode_envelope(schema, payload) -> bytes:
    return json.dumps({"schema": schema, "payload": payload}).encode()


class _ShopDataGenerator(random.Random):
    def id(self) -> int:
        return _HOT_ID if self.random() < 0.34 else self.choice(_IDS)

    def maybe(self, value, fallback=None, probability=0.93):
        return value if self.random() < probability else fallback

    def op(self) -> str | None:
        return self.maybe(self.choice("rccuuuudd"), self.choice([None, "t", "D", ""]))

    def moment(self, day_offsets: list[int]) -> datetime:
        """Return a random timestamp, favoring ties and values at or near day and half-hour boundaries."""
        minutes = self.choice([0, 0, 30, 60, 61, 200])
        micros = self.choice([0, 0, 0, 1, -1])
        return _NEW_YEAR + timedelta(
            days=self.choice(day_offsets), minutes=minutes, microseconds=micros
        )

    def person(self, overlong: bool = False) -> dict:
        names = _NAMES + (["🌱" * 255, "x" * 255 + " "] if overlong else [])
        email = self.maybe(
            f"U{self.randrange(400)}@shop.example", self.choice(_EMAILS), 0.6
        )
        values = [
            self.choice(names),
            self.choice(names[4:]),
            self.maybe(email, self.choice(names)),
        ]
        return dict(
            zip(CUSTOMERS.values, self.maybe(values, ["Ana", "Ana", None], 0.75))
        )

    def line(self) -> dict:
        return {
            "customer_id": self.maybe(self.id(), self.choice([None, 999])),
            "sku": self.choice(_NAMES),
            "quantity": self.maybe(self.choice([1, 2**35])),
            "unit_price": self.maybe(self.choice([3.0, 0.1 + 0.2, 1e-9, 1.5e300])),
            "shipped": self.choice([True, False, None]),
            "tags": self.choice([None, [], ["gift", None]]),
        }

    def spoil(self, schema, payload: dict) -> bytes | None:
        envelope = {"schema": schema, "payload": payload}
        text = json.dumps(envelope, ensure_ascii=False, separators=(",", ":"))
        fuzzed_variants = [
            *(
                None,
                None,
                None,
                "",
                "plain text",
                "null",
                "{}",
                "7",
                '{"payload":null}',
            ),
            *(
                f"[{text}]",
                text + text,
                text + " junk",
                text + "]",
                text[:-1],
                f" \n{text}\t",
            ),
            '{"payload":{}}',
            text[: self.randrange(len(text))],
            json.dumps(envelope, indent=2, sort_keys=True),
            *[json.dumps(payload)] * 3,
        ]
        text = self.maybe(text, self.choice(fuzzed_variants), 0.82)
        return None if text is None else text.encode()

    def embedded_schema(self, row: dict):
        columns = [
            {
                "field": name,
                "type": self.maybe("string", "int64"),
                "optional": "id" not in name,
            }
            for name in row
        ]
        columns += self.maybe(
            [], [columns[0], {"type": "string"}, {"field": "untyped"}]
        )
        after = {"field": "after", "type": "struct", "optional": True}
        after["fields"] = self.maybe(columns, self.choice([None, []]))
        fields = [
            {"field": "op", "type": "string"},
            {"type": "int64"},
            after,
            {"field": "after"},
        ]
        return self.maybe({"fields": fields}, self.choice([None, {}, {"fields": []}]))

    def message(
        self, topic: str, op: str | None, key_id: int, lsn: int | None
    ) -> tuple:
        # Seed per source change so that duplicates carry the same row.
        change_generator = _ShopDataGenerator(f"{key_id} {op} {lsn}")
        if topic == ORDER_LINES_TOPIC:
            key = {"order_id": key_id, "line_no": self.choice([1, 2])}
            values = self.line()
        else:
            key = {"id": key_id}
            values = change_generator.person()
        extra_fields = {
            "Email": "x",
            "op": 1,
            "a.b`c": {},
            "score": self.choice([1, 1.5]),
            "phone": "+9",
        }
        extra_fields["promo"] = self.choice(
            [{"code": 1}, {"code": "x"}, {"Code": [[]]}]
        )
        row = (
            key
            | values
            | dict(
                self.sample(list(extra_fields.items()), self.choice([0, 0, 0, 1, 2]))
            )
        )
        source = {
            "db": "shop",
            "snapshot": "false",
            "txId": self.maybe(self.randrange(30)),
        }
        source |= {
            "lsn": lsn,
            "ts_ms": self.maybe(1709337600000 + self.randrange(10**9)),
        }
        before, after = (key, None) if op == "d" else (None, row)
        payload = {
            "before": before,
            "after": change_generator.maybe(after, row),
            "op": op,
        }
        payload["source"] = self.maybe(source, self.choice([None, {}]))
        key_payload = self.maybe(key, dict.fromkeys(key), 0.98)
        fuzzed_key = self.spoil(None, key_payload)
        return fuzzed_key, self.spoil(self.embedded_schema(key | values), payload)

    def records(self) -> list[tuple]:
        events = [
            (self.choice(_TOPICS), self.op(), self.id(), self.maybe(self.randrange(60)))
            for _ in range(900)
        ]
        key_history = [self.choice([_HOT_ID, 100, 101, 102, 103]) for _ in range(60)]
        for step, (old_id, new_id) in enumerate(zip(key_history, key_history[1:])):
            events += [(CUSTOMERS_TOPIC, "d", old_id, 100 + step)]
            events += [(CUSTOMERS_TOPIC, "c", new_id, 100 + step)]
        offsets: dict[tuple, int] = {}
        rows = []
        for topic, *change in events:
            topic_partition = (topic, self.choice([0, 0, 1, 2]))
            offsets[topic_partition] = offsets.get(topic_partition, 3) + self.maybe(
                1, self.choice([2, 70])
            )
            sent_at = self.moment([30, 45, 61, 62, 74, 75, 88])
            rows.append(
                (
                    *self.message(topic, *change),
                    *topic_partition,
                    offsets[topic_partition],
                    sent_at,
                    0,
                )
            )
        for offset, (key, after) in enumerate(EDGE_CASE_KEYS_AND_ROWS, start=10_000):
            envelopes = (
                _encode_envelope(None, payload)
                for payload in (key, {"op": "c", "after": after})
            )
            rows.append((*envelopes, CUSTOMERS_TOPIC, 2, offset, self.moment([62]), 0))
        return rows

    def listing(self, key_id: int) -> tuple[dict, dict]:
        """Return an embedded schema and a row with encoded fields and possibly unavailable values."""
        unscaled = self.choice(
            [0, 1, -1, 128, -12345600, 10**22 + 1, 10**34, 1 - 10**38, 2**135]
        )
        price = base64.b64encode(
            unscaled.to_bytes(self.choice([18, 19, 20]), "big", signed=True)
        )
        text_values = ["__unavailable_value"] * 5 + [
            "__unavailable_value ",
            *_NAMES[:5],
        ]
        row = {
            "id": key_id,
            "product_id": self.maybe(self.id()),
            "title": self.choice(_NAMES),
            "quantity": self.maybe(self.randrange(9)),
            "description": self.choice(text_values),
            "specs": self.choice(text_values),
            "price": self.maybe(
                price.decode(), self.choice([None, "", "AQ", "gA==", "n/a!"]), 0.7
            ),
            "listed_on": self.choice(
                [None, 0, -719162, -719163, 2932896, 2932897, 2**40]
            ),
            "expires_at": self.choice(
                [None, -1, 1714521600123, 253402300800000, 2**62]
            ),
        }
        decimal_params = self.maybe(
            {"scale": self.choice("0246")}, self.choice([None, {"scale": "x"}])
        )
        columns = [
            {
                "field": "price",
                "name": self.maybe("Decimal"),
                "parameters": decimal_params,
            },
            {"field": "listed_on", "name": self.maybe("Date", "Timestamp")},
            {
                "field": "expires_at",
                "name": self.choice(["Timestamp", "MicroTimestamp"]),
            },
            {"field": "expires_at", "name": "Date"},
        ]
        return self.maybe({"fields": [{"field": "after", "fields": columns}]}), row

    def listing_change(
        self, op: str, lsn: int, transaction: dict | None
    ) -> list[tuple]:
        """Return (topic, key, value) messages for a change, possibly with duplicate or corrupt copies."""
        table = self.choice(["offers", "holds"] + ["products"] * 3 * (op != "t"))
        schema, row = self.listing(self.id())
        payload = {
            "op": op,
            "after": None if op in "dt" else row,
            "transaction": transaction,
        }
        payload["source"] = {"lsn": self.maybe(lsn)}
        key = None if op == "t" else _encode_envelope(None, {"id": row["id"]})
        messages = [(key, _encode_envelope(schema, payload))] * self.choice([1, 1, 2])
        messages += self.maybe(
            [], [(self.maybe(key, b"{", 0.5), self.spoil(schema, payload))], 0.7
        )
        return [(f"shop.catalog.{table}", *message) for message in messages]

    def listing_records(self) -> list[tuple]:
        messages = [
            message for _ in range(40) for message in self.listing_change("r", 1, None)
        ]
        for commit_lsn in range(1000, 61_000, 1000):
            change_count = 70 if commit_lsn == 30_000 else self.choice([0, 1, 1, 2, 5])
            message_groups = []
            for total_order in range(1, change_count + 1):
                op = self.maybe(self.choice("cuuud"), "t", 0.97)
                transaction = {"commit_lsn": commit_lsn, "total_order": total_order}
                message_groups.append(
                    self.listing_change(op, commit_lsn - 999 + total_order, transaction)
                )
            for status, event_count in (("BEGIN", None), ("END", change_count)):
                marker = {
                    "status": status,
                    "commit_lsn": commit_lsn,
                    "event_count": event_count,
                }
                message_groups.append(
                    [("shop.transaction", None, _encode_envelope(None, marker))]
                    * self.choice([1, 2])
                )
            delivered_groups = (
                group
                for group in message_groups
                if commit_lsn < 45_000 or self.random() < 0.85
            )
            messages += [message for group in delivered_groups for message in group]
        return [
            (
                key,
                value,
                topic,
                self.randrange(3),
                offset,
                self.moment([121, 125, 140]),
                0,
            )
            for offset, (topic, key, value) in enumerate(messages)
        ]

    def log(self) -> list[tuple]:
        rows = []
        for _ in range(450):
            op = self.op()
            key_id = self.maybe(self.maybe(self.id(), self.randrange(50, 150), 0.7))
            values = (
                [None] * 3
                if op == "d" and self.random() < 0.9
                else self.person().values()
            )
            created_at = self.moment([-20000, 0, 6, 7, 14, 20, 30, 31, 40, 45, 59])
            key = self.maybe(f"key {key_id}")
            offset = self.randrange(5)
            updated_at = self.maybe(None, created_at)
            rows.append((key, offset, op, key_id, *values, created_at, updated_at))
        return rows + self.choices(rows, k=50) + [rows[0]] * 150

    def statements(self) -> list[tuple]:
        verbs = ["insert", "insert", "update", "update", "update", "delete", "INSERT"]
        return [
            (
                statement_no,
                self.maybe(self.moment([98, 99])),
                self.choice(verbs),
                self.maybe(self.id()),
            )
            + tuple(self.person(overlong=True).values())
            for statement_no in self.sample(range(-100, 2000), 400)
        ]

    def captured(self) -> list[tuple]:
        source_tables = [
            ("inventory", "customers"),
            ("inventory", "contacts"),
            ("inventory_old", "x"),
        ]
        rows = []
        for change_seq in self.sample(range(5000), 300):
            op, key_id = self.choice("rcuud"), self.id()
            row = self.maybe({"id": key_id} | self.person())
            commit_metadata = (
                change_seq,
                self.maybe(change_seq // 10),
                self.moment([-20000, 91, 92]),
            )
            row_images = (row, None) if op == "d" else (None, row)
            rows.append(
                (*commit_metadata, *self.choice(source_tables), op, key_id, *row_images)
            )
        return rows + rows[:40]

    def orders(self) -> list[tuple]:
        prices = [None, 0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308]
        prices += [float("nan"), float("-inf")]
        dates = [None, datetime.min, datetime.max]
        dates += [datetime(1582, 10, 10), datetime(2024, 3, 10, 2, 30)]
        return [
            (key, self.maybe(self.id()), *map(self.choice, (_NAMES, prices, dates)), "")
            for key in _IDS
        ]


def write_rows(path: Path, schema: StructType, rows: list[tuple]) -> None:
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), path)


def write_edge_case_shop(output_dir: Path, seed: int) -> None:
    generator = _ShopDataGenerator(seed)
    person_fields = dict.fromkeys(CUSTOMERS.values, TEXT)
    row_schema = CUSTOMERS.row
    offset_bounds = [None, None, 0, 5, 40, 90, 2**63 - 1]
    offset_ranges = [
        (
            reader,
            topic,
            partition,
            generator.choice(offset_bounds),
            generator.choice(offset_bounds),
        )
        for reader in ("loader", "audit")
        for topic in (CUSTOMERS_TOPIC, ORDER_LINES_TOPIC, "absent")
        for partition in (0, 1, 5)
    ]
    source_fields = {"source_schema": TEXT, "source_table": TEXT}
    event_fields = {
        "op": TEXT,
        "id": LONG,
        "before_row": row_schema,
        "after_row": row_schema,
    }
    reader = {"reader": TEXT, "topic": TEXT, "msg_partition": IntegerType()}
    tables = {
        "topic_records": (RECORD_SCHEMA, generator.records()),
        "customer_log": (CUSTOMERS.log_schema, generator.log()),
        "source_customers": (
            row_schema,
            [(n, *generator.person().values()) for n in [_HOT_ID, *_IDS[:25]]],
        ),
        "customer_statements": (
            struct_of(
                statement_no=LONG,
                issued_at=TIMESTAMP,
                verb=TEXT,
                id=LONG,
                **person_fields,
            ),
            generator.statements(),
        ),
        "customer_imports": (
            struct_of(import_no=LONG, **person_fields),
            [
                (n, *generator.person(overlong=True).values())
                for n in [*_IDS, *range(100, 300)]
            ],
        ),
        "captured_changes": (
            struct_of(
                change_seq=LONG,
                tx_id=LONG,
                commit_ts=TIMESTAMP,
                **source_fields,
                **event_fields,
            ),
            generator.captured(),
        ),
        "offset_ranges": (
            struct_of(**reader, start_offset=LONG, end_offset=LONG),
            offset_ranges,
        ),
        "orders": (ORDERS.row, generator.orders()),
        "catalog_records": (RECORD_SCHEMA, generator.listing_records()),
    }
    for name, (schema, rows) in tables.items():
        generator.shuffle(rows)
        write_rows(output_dir / f"{name}.parquet", schema, rows)
