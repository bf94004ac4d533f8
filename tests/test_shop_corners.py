"""Tests for shop queries on handcrafted edge cases that random data rarely covers."""

from rowtide.shop import loading, messages, records, schemas
from rowtide.shop.dataset import ORDER_LINES_TOPIC
from tests.builders import make_change_record, record
from tests.compare import assert_same_rows


def test_resolves_field_despite_case_insensitive_name_collision(spark, inbox, tmp_path):
    order_line = {"op": "c", "after": {"SKU": "other", "sku": "wanted"}}
    inbox.deliver(
        record(None, order_line, 1, topic=ORDER_LINES_TOPIC),
        make_change_record("c", 1, 1, Phone="other", phone="wanted"),
    )
    assert schemas.json_documents_scan(spark, str(tmp_path)).first().sku == "wanted"
    assert (
        loading.ingest_schema_evolution(spark, str(tmp_path)).first().phone == "wanted"
    )


def test_all_null_array_column_keeps_array_type(spark, inbox, tmp_path):
    order_line = {"op": "c", "after": {"tags": None, "shipped": None, "unit_price": 3}}
    inbox.deliver(record(None, order_line, 1, topic=ORDER_LINES_TOPIC))
    typed_df = schemas.json_documents_scan(spark, str(tmp_path)).select(
        *order_line["after"]
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "array<string>",
        "boolean",
        "double",
    ]
    assert_same_rows(typed_df, [(None, None, 3.0)])


def test_out_of_range_commit_timestamp_is_treated_as_null(spark, inbox, tmp_path):
    source = {"txId": 1, "lsn": 1, "ts_ms": -(2**63)}
    inbox.deliver(record({"id": 1}, {"op": "c", "source": source}, 1))
    for query in (messages.source_metadata, records.transaction_summary):
        assert query(spark, str(tmp_path)).first().commit_ts is None
    assert records.approx_capture_lag(spark, str(tmp_path)).isEmpty()


def test_offset_gaps_at_bitmap_word_boundaries(spark, inbox, tmp_path):
    offsets = [0, 62, 63, 64, 127, 129, *range(190, 330), 2**40]
    inbox.deliver(*(record(None, None, offset, minute=0) for offset in offsets))
    gaps_df = records.offset_gaps(spark, str(tmp_path)).select(
        "first_missing", "last_missing"
    )
    assert_same_rows(
        gaps_df, [(1, 61), (65, 126), (128, 128), (130, 189), (330, 2**40 - 1)]
    )


def test_schema_drift_handles_payload_key_in_any_position(spark, inbox, tmp_path):
    fields = '"fields":[{"field":"after","fields":[{"field":"id","type":"int64"}]}]'
    valid = [
        '{"schema":{%s},"payload":{"a":1,"payload":2}}',
        '{"schema":{%s,"payload":1},"payload":null}',
        '{"schema":{%s}}',
        '{"a":1,"payload":2,"schema":{%s}}',
    ]
    malformed = ['{"schema":{%s},"payload":{', '{"schema":{%s,"payload":1}']
    inbox.deliver(
        *(
            record(None, text % fields, offset)
            for offset, text in enumerate(valid + malformed)
        )
    )
    assert messages.schema_drift_timeline(
        spark, str(tmp_path)
    ).first().record_count == len(valid)
