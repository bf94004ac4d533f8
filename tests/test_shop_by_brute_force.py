"""Check shop queries that SQL cannot express against pure Python reference implementations."""

import base64
import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from rowtide.shop import insights, live, messages, records, schemas, source, upkeep
from rowtide.shop.dataset import CUSTOMERS_TOPIC
from rowtide.shop.dataset_sql import HISTORY, IS_NEWEST
from tests.builders import read_stored_rows, strict_object
from tests.compare import assert_matches_sql, assert_same_rows, to_dicts

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_epoch_millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def get_json_field(document, path):
    for segment in path.split("."):
        document = document.get(segment) if isinstance(document, dict) else None
    return document


def position(row):
    return row["topic"], row["msg_partition"], row["msg_offset"]


def infer_path_types(values, path=None):
    """Recursively yield (path, inferred type) pairs for the JSON values at the given path."""
    values = [value for value in values if value is not None]
    value_types = set(map(type, values))
    type_names = {
        dict: "struct",
        list: "array",
        bool: "boolean",
        int: "bigint",
        float: "double",
    }
    dtype = "double" if value_types == {int, float} else "string"
    if len(value_types) == 1:
        dtype = type_names.get(value_types.pop(), "string")
    if path is not None:
        yield path, dtype
    if dtype == "struct":
        for name in {name for value in values for name in value}:
            child_path = name if path is None else f"{path}.{name}"
            yield from infer_path_types(
                [value.get(name) for value in values], child_path
            )
    elif dtype == "array":
        yield from infer_path_types(
            [item for value in values for item in value], f"{path}[]"
        )


def assert_heavy_hitters_within_bounds(estimates_df, topic_records, resolution):
    keyed_records = [row for row in topic_records if row["msg_key"] is not None]
    exact_counts = Counter(
        (row["topic"], row["msg_key"].decode()) for row in keyed_records
    )
    topic_totals = Counter(topic for topic, _ in exact_counts.elements())
    estimates = {
        (topic, key): estimate for topic, key, estimate in estimates_df.collect()
    }
    assert estimates and set(estimates) <= set(exact_counts)
    for key, count in exact_counts.items():
        error_bound = topic_totals[key[0]] / resolution
        if key in estimates:
            assert count >= error_bound and 0 <= count - estimates[key] <= error_bound
        else:
            assert count < 2 * error_bound


def decode_field(name, value, field_schema):
    """Decode a field according to its logical type, raising if it cannot be decoded."""
    encoding = name, field_schema["name"]
    if encoding == ("price", "Decimal"):
        unscaled = int.from_bytes(
            base64.b64decode(value, validate=True), "big", signed=True
        )
        units, remainder = divmod(
            unscaled * 10**4, 10 ** int(field_schema["parameters"]["scale"])
        )
        if remainder or not value or abs(units) >= 10**38:
            raise ValueError(value)
        return Decimal(f"{units}E-4")
    if encoding == ("listed_on", "Date"):
        return EPOCH.date() + timedelta(days=value)
    unit = {("expires_at", "Timestamp"): 1000, ("expires_at", "MicroTimestamp"): 1}[
        encoding
    ]
    return EPOCH + timedelta(microseconds=value * unit)


def test_payload_field(spark, shop):
    paths = ("payload.op", "payload.after.email", "payload.after", "payload")
    expected = {
        position(row): [
            get_json_field(strict_object(row["msg_value"]), path) for path in paths
        ]
        for row in read_stored_rows(shop, "topic_records")
        if row["msg_value"] is not None
    }
    actual = {
        position(row): [row["op"], row["email"]]
        + [json.loads(row[name] or "null") for name in ("after_json", "payload_json")]
        for row in to_dicts(messages.payload_field(spark, shop))
    }
    assert actual == expected


def test_canonical_json(spark, shop):
    def canonicalize(text):
        if (document := strict_object(text)) is not None:
            return json.dumps(
                document, sort_keys=True, separators=(",", ":"), ensure_ascii=False
            )

    expected = [
        (
            *position(row)[1:],
            canonicalize(row["msg_key"]),
            canonicalize(row["msg_value"]),
        )
        for row in read_stored_rows(shop, "topic_records")
        if row["topic"] == CUSTOMERS_TOPIC
    ]
    assert_same_rows(messages.canonical_json(spark, shop), expected)


def test_infer_json_schema(spark, shop):
    documents = defaultdict(list)
    for row in read_stored_rows(shop, "topic_records"):
        for side in ("key", "value"):
            documents[row["topic"], side].append(strict_object(row[f"msg_{side}"]))
    expected = [
        (*group, *entry)
        for group in documents
        for entry in infer_path_types(documents[group])
    ]
    assert_same_rows(schemas.infer_json_schema(spark, shop), expected)


def test_infer_schema_sampled(spark, shop):
    max_by_key = defaultdict(bytes)
    for row in read_stored_rows(shop, "topic_records"):
        if row["topic"] == CUSTOMERS_TOPIC and row["msg_value"] is not None:
            max_by_key[row["msg_key"]] = max(
                max_by_key[row["msg_key"]], row["msg_value"]
            )
    expected = list(infer_path_types(map(strict_object, max_by_key.values())))
    assert_same_rows(schemas.infer_schema_sampled(spark, shop), expected)


def test_describe_schema(spark, shop):
    actual = {tuple(row) for row in schemas.describe_schema(spark, shop).collect()}
    field_counts = {"topic_records": 7, "customer_log": 9, "captured_changes": 17}
    assert Counter(row[0] for row in actual) == field_counts
    assert actual >= {
        ("topic_records", "msg_key", 1, "binary"),
        ("topic_records", "msg_partition", 4, "int"),
        ("customer_log", "updated_at", 9, "timestamp"),
        ("captured_changes", "after_row", 9, "struct"),
        ("captured_changes", "after_row.id", 1, "bigint"),
        ("captured_changes", "before_row.email", 4, "string"),
    }


def test_encode_envelopes(spark, shop):
    captured = read_stored_rows(shop, "captured_changes")
    events_by_seq = {row["change_seq"]: row for row in captured}
    encoded = to_dicts(source.encode_envelopes(spark, shop))
    expected = [(row["change_seq"], False) for row in captured]
    expected += [(row["change_seq"], True) for row in captured if row["op"] == "d"]
    assert_same_rows(
        [(row["change_seq"], row["is_tombstone"]) for row in encoded], expected
    )
    assert len({row["key_json"] for row in encoded}) == len(
        {row["id"] for row in captured}
    )

    for row in encoded:
        event, key = events_by_seq[row["change_seq"]], json.loads(row["key_json"])
        assert key["payload"] == {"id": event["id"]}
        assert key["schema"]["fields"] == [
            {"field": "id", "type": "int64", "optional": False}
        ]
        if row["is_tombstone"]:
            assert row["value_json"] is None
            continue
        schema, payload = json.loads(row["value_json"]).values()
        assert [field_schema["field"] for field_schema in schema["fields"]] == list(
            payload
        )
        source_metadata = payload.pop("source")
        assert [
            source_metadata[name] for name in ("schema", "table", "txId", "lsn")
        ] == [
            event[name]
            for name in ("source_schema", "source_table", "tx_id", "change_seq")
        ]
        assert payload == {
            "before": event["before_row"],
            "after": event["after_row"],
            "op": event["op"],
            "ts_ms": to_epoch_millis(event["commit_ts"]),
        }


def test_capture_publish(spark, shop):
    published = to_dicts(source.publish_captured_changes(spark, shop))
    partition_by_id = {row["id"]: row["msg_partition"] for row in published}
    assert set(partition_by_id.values()) == {0, 1, 2}
    events_by_seq = {
        row["change_seq"]: row for row in read_stored_rows(shop, "captured_changes")
    }
    expected, offsets = [], Counter()
    for change_seq, event in sorted(events_by_seq.items()):
        if event["source_schema"] != "inventory":
            continue
        partition = (
            f"shop.inventory.{event['source_table']}",
            partition_by_id[event["id"]],
        )
        payloads = [(change_seq, event["op"], get_json_field(event, "after_row.email"))]
        payloads += [(None, None, None)] * (event["op"] == "d")
        for payload in payloads:
            record_position = (*partition, offsets[partition])
            expected.append(
                (*record_position, event["commit_ts"], event["id"], *payload)
            )
            offsets[partition] += 1
    assert_same_rows(published, expected)


def test_topic_publish(spark, shop):
    mirrored = to_dicts(source.mirror_topics(spark, shop))
    originals = [
        (row["topic"], row["msg_timestamp"])
        + (None if row["msg_key"] is None else row["msg_key"].decode(),)
        + (None if row["msg_value"] is None else len(row["msg_value"]),)
        for row in read_stored_rows(shop, "topic_records")
    ]
    columns = ("topic", "msg_timestamp", "key_text", "value_bytes")
    assert_same_rows([[row[name] for name in columns] for row in mirrored], originals)
    sizes = Counter(position(row)[:2] for row in mirrored)
    contiguous = [
        (*partition, offset)
        for partition, size in sizes.items()
        for offset in range(size)
    ]
    assert_same_rows(list(map(position, mirrored)), contiguous)


def test_approx_changed_keys(spark, shop):
    keys = defaultdict(set)
    for row in read_stored_rows(shop, "topic_records"):
        if row["msg_key"] is not None:
            keys[row["topic"], row["msg_timestamp"].date()].add(row["msg_key"])
    estimates = records.approx_changed_keys(spark, shop).collect()
    assert_same_rows([row[:2] for row in estimates], list(keys))
    for topic, day, daily_count, weekly_count in estimates:
        weekly_keys = set().union(
            *(keys.get((topic, day - timedelta(n)), ()) for n in range(7))
        )
        for estimate, exact in (
            (daily_count, len(keys[topic, day])),
            (weekly_count, len(weekly_keys)),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_capture_lag(spark, shop):
    lags = defaultdict(list)
    for row in read_stored_rows(shop, "topic_records"):
        value, sent_at = strict_object(row["msg_value"]), row["msg_timestamp"]
        commit_ms = get_json_field(value, "payload.source.ts_ms")
        if (
            get_json_field(value, "payload.op") in ("c", "u", "d")
            and commit_ms is not None
        ):
            lags[row["topic"], sent_at.date()].append(
                to_epoch_millis(sent_at) - commit_ms
            )
    estimates = records.approx_capture_lag(spark, shop).collect()
    assert_same_rows(
        [row[:3] for row in estimates], [(*group, len(lags[group])) for group in lags]
    )
    for topic, day, count, *percentiles in estimates:
        for quantile, lag in zip((0.5, 0.95, 0.99), percentiles):
            ranks = [
                n for n, value in enumerate(sorted(lags[topic, day]), 1) if value == lag
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_stream_heavy_keys(spark, shop):
    estimates_df = live.stream_heavy_keys(spark, shop)
    assert_heavy_hitters_within_bounds(
        estimates_df, read_stored_rows(shop, "topic_records"), 1000
    )


def test_sample_histories(spark, shop):
    log = read_stored_rows(shop, "customer_log")
    sample = to_dicts(upkeep.sample_histories(spark, shop))
    all_ids = {row["id"] for row in log} - {None}
    sampled_ids = {row["id"] for row in sample}
    assert sampled_ids <= all_ids
    assert (
        abs(len(sampled_ids) - 0.1 * len(all_ids)) <= 1.5 * math.sqrt(len(all_ids)) + 1
    )
    assert_same_rows(sample, [row for row in log if row["id"] in sampled_ids])


def test_change_volume_anomalies(spark, shop):
    changes = [
        row
        for row in read_stored_rows(shop, "customer_log")
        if row["op"] in ("c", "u", "d")
    ]
    distinct = {tuple(row.values()): row["created_at"] for row in changes}
    exact_counts = Counter(
        ts.replace(minute=0, second=0, microsecond=0) for ts in distinct.values()
    )
    hourly_rows = to_dicts(insights.change_volume_anomalies(spark, shop))
    all_hours = [
        datetime(2024, 2, 1, tzinfo=timezone.utc) + timedelta(hours=n)
        for n in range(696)
    ]
    assert sorted(row["hour_start"] for row in hourly_rows) == all_hours
    for hour, observed, expected, is_anomaly in map(dict.values, hourly_rows):
        assert observed == exact_counts[hour] and 0 <= expected < math.inf
        assert is_anomaly == (abs(observed - expected) > 4 * math.sqrt(expected + 1))


def test_deletion_risk_scores(spark, shop):
    scores_df = insights.deletion_risk_scores(spark, shop)
    active_ids_sql = f"""
        WITH {HISTORY} SELECT id FROM readable WHERE created_at < '2024-02-10'
        QUALIFY {IS_NEWEST} AND op <> 'd'"""
    assert_matches_sql(scores_df.select("id"), shop, active_ids_sql)
    assert all(0 <= row.risk <= 1 for row in scores_df.collect())
