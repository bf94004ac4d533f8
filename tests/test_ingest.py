"""Tests for ingesting topics into change logs."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rowtide.model import LONG, TEXT, struct_of
from rowtide.operators.inference import NoSchemaError
from rowtide.operators.state import current_state
from rowtide.plans.change_log import ChangeLog
from rowtide.plans.ingest import (
    backfill,
    ingest_batch,
    ingest_evolving,
    replay_invalid_records,
)
from rowtide.plans.maintenance import rewrite_log
from rowtide.shop.dataset import CUSTOMERS
from rowtide.shop.dataset import CUSTOMERS_TOPIC as TOPIC
from rowtide.sources import topics
from rowtide.sources.tables import ParquetTable, open_table
from rowtide.streaming.fanout import TopicLogs
from rowtide.streaming.ingest import ingest_stream
from rowtide.streaming.progress import ProgressReport
from rowtide.streaming.runner import Feed
from tests.builders import at, make_change_record, make_change_log, record
from tests.compare import assert_raw_parquet_matches, assert_same_rows, rows_scanned
from tests.unruly_shop import EDGE_CASE_KEYS_AND_ROWS

# Synthetic message value, deliberately truncated.
TRUNCATED_JSON = '{"payload":{"op":"u","after":{"email":"cut'


def offsets(log_df):
    return sorted(row.kafka_offset for row in log_df.collect())


def test_batch_ingest_logs_changes_quarantines_corrupt_and_skips_tombstones(
    inbox, location
):
    corrupt = record({"id": 1}, TRUNCATED_JSON, 2)
    inbox.deliver(
        make_change_record("c", 1, 1, "good"),
        corrupt,
        make_change_record("d", 2, 3),
        record({"id": 2}, None, 4),
    )
    for _ in range(2):
        log = ingest_batch(inbox, TOPIC, location, columns=CUSTOMERS.values)
        assert offsets(log.read()) == [1, 3]
        assert_same_rows(log.quarantine.read(), [corrupt])
        assert_raw_parquet_matches(inbox.spark, location)
    assert log.table.schema == CUSTOMERS.log_schema
    assert log.table.properties["description"] == "table with customers data"
    assert_same_rows(current_state(log.read(), ["id"]).select("email"), [("good",)])


def test_infers_typed_columns_for_all_fields_without_spec(inbox, location):
    inbox.deliver(
        make_change_record("c", 1, 1, "a", score=1, created_at="today"),
        make_change_record("u", 1, 2, score=2.5),
    )
    log = ingest_batch(inbox, TOPIC, location)
    assert log.spec.row.simpleString() == (
        "struct<id:bigint,created_at_:string,email:string,score:double>"
    )
    assert_same_rows(
        log.read().select("created_at_", "score"), [("today", 1.0), (None, 2.5)]
    )


@pytest.mark.parametrize(
    "records", [[], [record({"id": 1}, TRUNCATED_JSON, 1), record({"id": 1}, None, 2)]]
)
def test_inference_without_readable_changes_fails_before_creating_log(
    spark, inbox, location, records
):
    inbox.deliver(*records)
    with pytest.raises(NoSchemaError, match="no readable changes"):
        ingest_batch(inbox, TOPIC, location)
    with pytest.raises(NoSchemaError, match="no readable changes"):
        ingest_stream(Feed(inbox), TOPIC, location)
    assert not ChangeLog(spark, location).table.exists()
    assert ingest_batch(inbox, TOPIC, location, CUSTOMERS).read().isEmpty()


def test_stream_scans_backlog_once_for_inference_and_ingestion(spark, inbox, location):
    for start in range(0, 2000, 250):
        inbox.deliver(
            *(
                make_change_record("c", key, key, "a")
                for key in range(start, start + 250)
            )
        )
    with rows_scanned(spark) as scanned:
        log_df = ingest_stream(Feed(inbox), TOPIC, location).result()
    assert 2000 <= scanned() < 4000 and log_df.count() == 2000


@pytest.mark.parametrize("last_email", ['"z"', "2.0", '{"b":1,"a":2}'])
def test_inferred_and_explicit_schemas_store_malformed_records_identically(
    spark, inbox, tmp_path, last_email
):
    # Synthetic records with mistyped, duplicate and malformed fields.
    ids = ["4", '"5"', "1.5", "true", "null", '1,"id":2', '1},"payload":{"id":2,"id":3']
    keys = [None, '{"payload":{"id"', '{"payload":3}', '{,"payload":{"id":1}}']
    keys += [f'{{"schema":null,"payload":{{"id":{id_json}}}}}' for id_json in ids]
    rows = [
        "null",
        "{}",
        "[]",
        '"{\\"email\\":\\"a\\"}"',
        '{"email":""}',
        '{"Email":"A","n":-0}',
    ]
    rows += [
        '{"email":"a","email":"b"}',
        '{"x":{"a":1,"a":2},"email":"c"}',
        '{"on":true}',
    ]
    rows += ['{"email":"d"},"after":3', '{"email":"e"},"before":{"x":[{"a":1,"a":2}]}']
    rows += [
        '{"email":"f"},"after":{"email":"g","email":"h"}',
        f'{{"email":{last_email}}}',
    ]
    values = [None, "", TRUNCATED_JSON, '{"op":"c"}', '{"payload":3}', {"op": "d"}]
    values += [f'{{"payload":{{"after":{row},"op":"c"}}}}' for row in rows]
    pairs = [(key, values[-1]) for key in keys] + [
        ({"id": 1}, value) for value in values
    ]
    for _ in range(2):
        inbox.deliver(*(record(*pair, offset) for offset, pair in enumerate(pairs)))

    inferred, explicit = (
        ChangeLog(spark, str(tmp_path / name)) for name in ("inferred", "given")
    )
    ingest_stream(Feed(inbox), TOPIC, inferred.table.location).result()
    ingest_stream(Feed(inbox), TOPIC, explicit.table.location, inferred.spec).result()
    assert inferred.spec.row.simpleString() == (
        "struct<id:bigint,Email:string,email_:string,n:bigint,on:boolean>"
    )
    assert_same_rows(inferred.read(), explicit.read())
    assert_same_rows(inferred.quarantine.read(), explicit.quarantine.read())


@pytest.mark.parametrize(
    "limit, size, start", [(1, 2**30, None), (None, 1, None), (2, 1, {0: 3})]
)
def test_infers_schema_from_full_backlog_when_first_batch_is_partial(
    inbox, location, monkeypatch, limit, size, start
):
    monkeypatch.setattr(topics, "_BATCH_FILE_BYTES", size)
    inbox.deliver(make_change_record("c", 1, 3, "a"))
    inbox.deliver(make_change_record("c", 2, 2, phone="2"))
    log_df = ingest_stream(
        Feed(inbox, batch_limit=limit), TOPIC, location, start=start
    ).result()
    assert {"email", "phone"} <= set(log_df.columns)


def test_key_missing_from_all_records_fails_before_any_write(inbox, location):
    inbox.deliver(
        make_change_record("c", 1, 1), record({"id": 2, "code": None}, {"op": "c"}, 2)
    )
    with pytest.raises(NoSchemaError, match="code"):
        ingest_stream(Feed(inbox), TOPIC, location, keys=["id", "code"])
    assert not Path(location).exists()


@pytest.mark.parametrize("writes", [1, 2])
def test_restart_after_crash_in_first_batch_writes_no_duplicates(
    spark, inbox, location, crash_after_writes, writes
):
    inbox.deliver(
        make_change_record("c", 1, 1, "a"),
        corrupt := record({"id": 1}, TRUNCATED_JSON, 2),
    )
    crash_after_writes(writes)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        ingest_stream(Feed(inbox), TOPIC, location).result()
    inbox.deliver(make_change_record("c", 2, 3, "b"))
    assert offsets(ingest_stream(Feed(inbox), TOPIC, location).result()) == [1, 3]
    assert_same_rows(ChangeLog(spark, location).quarantine.read(), [corrupt])


def test_running_stream_creates_log_immediately_and_keeps_inferred_schema(
    inbox, location
):
    inbox.deliver(make_change_record("c", 1, 1, "a"))
    job = ingest_stream(Feed(inbox, interval="1 second"), TOPIC, location)
    try:
        columns = job.read().columns
        inbox.deliver(make_change_record("c", 2, 2, "b", phone="2"))
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert job.read().columns == columns
    assert_same_rows(job.read().select("id", "email"), [(1, "a"), (2, "b")])


def test_delete_only_topic_yields_empty_state(inbox, location):
    inbox.deliver(record({"id": 1}, {"op": "d", "before": {"id": 1, "email": None}}, 1))
    log_df = ingest_batch(inbox, TOPIC, location).read()
    assert (
        offsets(log_df) == [1]
        and current_state(log_df, ["id"]).isEmpty()
        and "email" in log_df.columns
    )


@pytest.mark.parametrize(
    "start, expected", [("earliest", [1, 2, 5]), ("latest", []), ({0: 2}, [2, 5])]
)
def test_starting_offsets_apply_only_to_first_run(inbox, location, start, expected):
    inbox.deliver(
        make_change_record("c", 1, 1),
        make_change_record("c", 2, 2),
        make_change_record("c", 3, 5, partition=1),
    )
    first_df = ingest_stream(
        Feed(inbox), TOPIC, location, CUSTOMERS, start=start
    ).result()
    assert offsets(first_df) == expected
    inbox.deliver(make_change_record("c", 4, 8))
    second_df = ingest_stream(Feed(inbox), TOPIC, location, start="latest").result()
    assert offsets(second_df) == [*expected, 8]


def test_stream_resumes_from_batch_end_offsets(inbox, location):
    inbox.deliver(make_change_record("c", 1, 1))
    log = ingest_batch(inbox, TOPIC, location, CUSTOMERS)
    inbox.deliver(
        make_change_record("c", 2, 2),
        make_change_record("c", 3, 3),
        make_change_record("c", 4, 7, partition=1),
    )
    for _ in range(2):
        backfill(inbox, TOPIC, log, end={0: 3})
        assert offsets(log.read()) == [1, 2]
    assert offsets(ingest_stream(Feed(inbox), TOPIC, location).result()) == [1, 2, 3, 7]
    with pytest.raises(ValueError, match="a stream already feeds"):
        backfill(inbox, TOPIC, log)


def test_overwriting_log_resets_stream_checkpoint(inbox, location):
    inbox.deliver(make_change_record("c", 1, 1))
    ingest_stream(Feed(inbox), TOPIC, location, CUSTOMERS).result()
    inbox.deliver(make_change_record("c", 2, 2))
    ingest_batch(inbox, TOPIC, location, CUSTOMERS)
    inbox.deliver(make_change_record("c", 3, 3))
    assert offsets(ingest_stream(Feed(inbox), TOPIC, location).result()) == [1, 2, 3]


def test_stream_resumes_after_in_place_log_rewrite(inbox, location):
    inbox.deliver(make_change_record("c", 1, 1))
    initial_df = ingest_stream(Feed(inbox), TOPIC, location, CUSTOMERS).result()
    rewrite_log(initial_df, CUSTOMERS, location)
    inbox.deliver(make_change_record("c", 2, 2000))
    log_df = ingest_stream(Feed(inbox), TOPIC, location).result()
    assert_same_rows(
        log_df.select("id", "log_date"), [(1, at(1).date()), (2, at(2000).date())]
    )


def test_progress_report_tracks_remaining_backlog(inbox, location, tmp_path):
    inbox.deliver(
        make_change_record("c", 1, 1),
        record({"id": 1}, TRUNCATED_JSON, 2),
        record({"id": 1}, None, 4),
    )
    inbox.deliver(
        make_change_record("c", 2, 9), make_change_record("c", 3, 1, partition=1)
    )
    report = ProgressReport(inbox, str(tmp_path / "progress"))
    ingest_stream(
        Feed(inbox, batch_limit=1), TOPIC, location, CUSTOMERS, report=report
    ).result()
    assert_same_rows(
        report.read().drop("topic", "started_at", "duration_ms"),
        [
            (0, 0, 1, 4, 1, 1, 1, 3, 1),
            (0, 1, None, None, 0, 0, 0, 0, 1),
            (1, 0, 9, 9, 1, 0, 0, 1, 0),
            (1, 1, 1, 1, 1, 0, 0, 1, 0),
        ],
    )
    assert all(row.duration_ms > 0 for row in report.read().collect())


def test_schema_evolution_adds_columns_and_widens_types_without_data_loss(
    inbox, location
):
    inbox.deliver(
        make_change_record("c", 1, 1, "a", score=1, promo={"code": 5}, tags=None)
    )
    ingest_evolving(inbox.read(TOPIC), CUSTOMERS, location)
    inbox.deliver(
        make_change_record(
            "c", 2, 2, "b", score=0.5, promo={"code": "x", "new": True}, tags=["t"]
        )
    )
    ingest_evolving(inbox.read(TOPIC, {0: 2}), CUSTOMERS, location)
    inbox.deliver(make_change_record("c", 3, 3, "c", Email="C"))
    for _ in range(2):
        table = ingest_evolving(inbox.read(TOPIC, {0: 3}), CUSTOMERS, location)
    assert_same_rows(
        table.read().select("email", "score", "promo", "tags", "Email_"),
        [
            ("a", 1.0, ("5", None), None, None),
            ("b", 0.5, ("x", True), ["t"], None),
            ("c", None, None, None, "C"),
        ],
    )


def test_replay_ingests_recoverable_records_idempotently(inbox, location):
    unwrapped = record(
        '{"id": 2}', json.dumps({"op": "c", "after": {"email": "bare"}}), 2
    )
    keyless = record(None, {"op": "d", "before": {"id": 1}}, 3)
    unrecoverable = [record(None, {"op": "u"}, 4), record({"id": 5}, TRUNCATED_JSON, 5)]
    inbox.deliver(
        make_change_record("c", 1, 1, "fine"), unwrapped, keyless, *unrecoverable
    )
    log = ingest_batch(inbox, TOPIC, location, CUSTOMERS)
    for _ in range(2):
        replay_invalid_records(inbox.read(TOPIC), log)
        assert offsets(log.read().dropna(subset=["id", "op"])) == [1, 2, 3]
        assert offsets(log.read()) == [1, 2, 3, 4]
        assert_same_rows(log.quarantine.read(), unrecoverable)
    state_df = current_state(log.read(), ["id"]).dropna(subset="id")
    assert_same_rows(state_df.select("id", "email", "created_at"), [(2, "bare", at(2))])


def test_fanout_discovers_new_topics_and_initially_unreadable_keys(
    spark, inbox, location
):
    value = {"op": "c", "after": {"code": "a", "size": 1}}
    inbox.deliver(
        make_change_record("c", 1, 1),
        record(None, value, 1, topic="shop.inventory.bins"),
    )
    inbox.deliver(
        record({"code": "b"}, value, 2, topic="shop.inventory.bins"),
        record({"no": 1}, value, 1, topic="shop.inventory.new"),
        record({"no": 1}, value, 1, topic="shopXinventory.other"),
    )
    logs = TopicLogs(spark, "shop.inventory.", location)
    logs.follow(Feed(inbox, batch_limit=1)).awaitTermination()
    assert logs.names() == ["bins", "customers", "new"]
    assert_same_rows(
        logs.table("new").read().select("no", "code", "size"), [(1, "a", 1)]
    )
    assert_same_rows(
        logs.table("bins").read().select("code", "code_"), [("a", None), ("a", "b")]
    )


@pytest.mark.parametrize("key, after", [*EDGE_CASE_KEYS_AND_ROWS, ({"id": "x"}, {})])
@pytest.mark.parametrize("odd_one_first", [False, True])
def test_edge_case_record_does_not_affect_other_records(
    spark, inbox, tmp_path, key, after, odd_one_first
):
    valid = [
        make_change_record("c", 1, 1, "a", phone="1"),
        make_change_record("c", 2, 2, "b", phone="2"),
    ]
    edge_case = record(json.dumps({"payload": key}), {"op": "c", "after": after}, 3)
    edge_case_id = 3 if isinstance(key, dict) and key["id"] == 3 else None
    expected = [(1, "a", "1"), (2, "b", "2"), (edge_case_id, None, None)]
    for batch in [[edge_case], valid] if odd_one_first else [[*valid, edge_case]]:
        inbox.deliver(*batch)

    logs = TopicLogs(spark, "shop.inventory.", str(tmp_path / "all"))
    logs.follow(Feed(inbox, batch_limit=1)).awaitTermination()
    combined_df = logs.read_together(
        struct_of(id=LONG), struct_of(email=TEXT, phone=TEXT)
    )
    assert_same_rows(combined_df.select("id", "email", "phone"), expected)
    if not odd_one_first:
        log = ingest_batch(inbox, TOPIC, str(tmp_path / "log"))
        assert log.spec.keys == ("id",)
        assert_same_rows(log.read().select("id", "email", "phone"), expected)
        evolved_df = ingest_evolving(
            inbox.read(TOPIC), CUSTOMERS, str(tmp_path / "grown")
        ).read()
        assert_same_rows(
            evolved_df.select("id", "email", "phone"),
            expected[: 3 if edge_case_id else 2],
        )


def test_failed_reload_preserves_existing_rows(inbox, location, monkeypatch):
    inbox.deliver(make_change_record("c", 1, 1))
    log = ingest_batch(inbox, TOPIC, location, CUSTOMERS)
    inbox.deliver(make_change_record("c", 2, 2))
    monkeypatch.setattr(ParquetTable, "_publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        ingest_batch(inbox, TOPIC, location, CUSTOMERS)
    assert offsets(log.read()) == [1] and log.handover == {0: 2}


def test_backfill_crash_after_write_neither_duplicates_nor_skips_records(
    inbox, location, crash_after_writes
):
    inbox.deliver(make_change_record("c", 1, 1))
    log = ingest_batch(inbox, TOPIC, location, CUSTOMERS)
    inbox.deliver(make_change_record("c", 2, 2))
    crash_after_writes(1)
    with pytest.raises(RuntimeError, match="simulated crash"):
        backfill(inbox, TOPIC, log)
    inbox.deliver(make_change_record("c", 3, 3))
    assert offsets(ingest_stream(Feed(inbox), TOPIC, location).result()) == [1, 2, 3]
    assert_raw_parquet_matches(inbox.spark, location)


def test_log_without_key_metadata_resumes_with_explicit_spec(spark, inbox, location):
    table = open_table(spark, location)
    table.append(
        make_change_log(spark, ("c", 1, 0, "old")), properties={"description": "theirs"}
    )
    inbox.deliver(make_change_record("c", 2, 5, "new"))
    with pytest.raises(ValueError, match="does not name its key"):
        ingest_stream(Feed(inbox), TOPIC, location)
    for spec in (CUSTOMERS, None):
        log_df = ingest_stream(Feed(inbox), TOPIC, location, spec).result()
        assert_same_rows(log_df.select("id", "email"), [(1, "old"), (2, "new")])
    assert table.properties["description"] == "theirs"


@pytest.mark.parametrize("start", [{0: 3, 1: 9}, "latest", None])
def test_backlog_excludes_records_before_starting_offsets(
    inbox, location, tmp_path, start
):
    inbox.deliver(
        make_change_record("c", 1, 1), make_change_record("c", 2, 2, partition=1)
    )
    if start is None:
        ingest_batch(inbox, TOPIC, location, CUSTOMERS)
    report = ProgressReport(inbox, str(tmp_path / "progress"))
    ingest_stream(
        Feed(inbox), TOPIC, location, CUSTOMERS, start=start, report=report
    ).result()
    inbox.deliver(make_change_record("c", 3, 3))
    ingest_stream(Feed(inbox), TOPIC, location, report=report).result()
    assert_same_rows(report.read().select("record_count", "backlog_records"), [(1, 0)])


def test_backlog_is_not_recounted_per_batch(inbox, location, tmp_path, monkeypatch):
    for offset in range(4):
        inbox.deliver(make_change_record("c", 1, offset))
    report = ProgressReport(inbox, str(tmp_path / "progress"))
    read = inbox.read
    offset_args = []
    monkeypatch.setattr(
        inbox, "read", lambda *args: offset_args.extend(args[1:]) or read(*args)
    )
    ingest_stream(
        Feed(inbox, batch_limit=1), TOPIC, location, CUSTOMERS, report=report
    ).result()
    assert_same_rows(report.read().select("backlog_records"), [(3,), (2,), (1,), (0,)])
    assert len(offset_args) == 2


def test_large_batch_is_split_into_bounded_tasks(spark, inbox, location, monkeypatch):
    inbox.deliver(
        *(make_change_record("c", key, key, "a@example.com") for key in range(400))
    )
    (file,) = Path(inbox.location).iterdir()
    pq.write_table(pq.read_table(file), file, row_group_size=50)
    monkeypatch.setattr(
        topics, "_TASK_FILE_BYTES", file.stat().st_size // 16, raising=False
    )
    original_load, rows_by_task = TopicLogs._load, []

    def spy_load(logs, batch_df, batch_id):
        rows_by_task.extend(
            n for _, n in batch_df.groupBy(F.spark_partition_id()).count().collect()
        )
        original_load(logs, batch_df, batch_id)

    monkeypatch.setattr(TopicLogs, "_load", spy_load)
    logs = TopicLogs(spark, "shop.inventory.", location)
    logs.follow(Feed(inbox)).awaitTermination()
    assert max(rows_by_task) <= 100 and logs.table("customers").read().count() == 400
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_fanout_caches_raw_keys_only_for_quarantined_records(
    spark, inbox, location, monkeypatch
):
    valid = make_change_record("c", 1, 1, "a")
    corrupt = record({"id": 1}, TRUNCATED_JSON, 2)
    inbox.deliver(
        valid, valid, corrupt, record(None, {"op": "u"}, 3), record({"id": 1}, None, 4)
    )
    df_class = type(spark.range(0))
    cached_keys = []
    cached_types = set()
    original_persist = df_class.persist

    def spy_persist(df):
        cached_keys.extend(key for (key,) in df.select("msg_key").dropna().collect())
        cached_types.update(dtype for _, dtype in df.dtypes)
        return original_persist(df)

    monkeypatch.setattr(df_class, "persist", spy_persist)
    logs = TopicLogs(spark, "shop.inventory.", location)
    logs.follow(Feed(inbox)).awaitTermination()
    assert cached_keys == [corrupt[0]] and "variant" not in cached_types
    stored_df = logs.table("customers").read().select("id", "email")
    assert_same_rows(stored_df, [(1, "a"), (1, "a"), (None, None)])
    assert_same_rows(logs.quarantine.read(), [corrupt])
