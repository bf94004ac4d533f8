"""Tests for the correctness and rerun behavior of maintenance and snapshot jobs."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowtide.model import RECORD_SCHEMA
from rowtide.operators import cleanup
from rowtide.operators.decode import parse_valid_changes
from rowtide.operators.state import current_state, state_as_of
from rowtide.plans import maintenance, snapshots
from rowtide.shop.dataset import CUSTOMERS, customer_log, records
from rowtide.sources.tables import open_table
from tests.builders import at, make_change_record, frame, make_change_log, record
from tests.compare import assert_raw_parquet_matches, assert_same_rows, to_dicts

KEYS = CUSTOMERS.keys
MINUTES_PER_WEEK = 7 * 24 * 60


def test_current_state_ignores_duplicates_and_row_order(spark, unruly_shop):
    log_df = customer_log(spark, unruly_shop)
    assert_same_rows(
        current_state(log_df.union(log_df).repartition(7), KEYS),
        current_state(log_df, KEYS),
    )


def test_rewrite_log_preserves_state_and_writes_one_file_per_day(
    spark, unruly_shop, location
):
    log_df = customer_log(spark, unruly_shop)
    rewritten_df = maintenance.rewrite_log(log_df, CUSTOMERS, location).read()
    assert_same_rows(
        current_state(rewritten_df.drop("log_date"), KEYS), current_state(log_df, KEYS)
    )
    assert (
        len(rewritten_df.inputFiles())
        == rewritten_df.select("log_date").distinct().count()
    )
    assert_same_rows(
        to_dicts(rewritten_df),
        maintenance.rewrite_log(rewritten_df, CUSTOMERS, location).read(),
    )
    assert_raw_parquet_matches(spark, location)


def test_retention_preserves_state_from_cutoff_onward(spark, unruly_shop, location):
    log_df = customer_log(spark, unruly_shop)
    cutoff = datetime(2024, 2, 1)
    retained_df = maintenance.apply_retention(
        log_df, CUSTOMERS, cutoff, location
    ).read()
    assert retained_df.count() < log_df.count()
    for as_of in (cutoff, datetime(2024, 2, 12)):
        assert_same_rows(
            state_as_of(retained_df, KEYS, as_of), state_as_of(log_df, KEYS, as_of)
        )
    expected = to_dicts(retained_df)
    assert_same_rows(
        maintenance.apply_retention(retained_df, CUSTOMERS, cutoff, location).read(),
        expected,
    )
    assert_raw_parquet_matches(spark, location)


def test_erased_values_are_absent_from_all_files(spark, location):
    deleted_key_changes = [
        ("c", 1, 0, "secret"),
        ("d", 1, 1, None),
        (None, 1, 2, "secret"),
    ]
    recreated_key_changes = [
        ("c", 2, 0, "kept"),
        ("d", 2, 1, None),
        ("c", 2, 2, "kept"),
    ]
    log_df = make_change_log(spark, *deleted_key_changes, *recreated_key_changes)
    erasure = maintenance.erase_deleted(log_df, CUSTOMERS, location)
    assert_same_rows(erasure.erased_keys.read(), [(1,)])
    file_contents = str(
        [
            pq.ParquetFile(f).read().to_pylist()
            for f in Path(location).rglob("*.parquet")
        ]
    )
    assert file_contents.count("kept") == 2 and "secret" not in file_contents
    with pytest.raises(FileExistsError):
        maintenance.erase_deleted(log_df, CUSTOMERS, location)


def test_compaction_is_idempotent(spark, unruly_shop, location):
    compacted_df = maintenance.write_compacted(
        records(spark, unruly_shop), location
    ).read()
    assert_same_rows(cleanup.compact_topics(compacted_df), compacted_df)
    assert compacted_df.exceptAll(records(spark, unruly_shop)).isEmpty()


def test_compaction_sizes_sort_partitions_by_uncompressed_bytes(
    spark, inbox, location, monkeypatch
):
    monkeypatch.setattr(maintenance, "_SORTED_BYTES_PER_TASK", 100_000, raising=False)
    inbox.deliver(
        *(record(f"key {offset % 1500}", "x" * 2000, offset) for offset in range(2000))
    )
    compacted_df = maintenance.write_compacted(inbox.read(), location).read()
    assert sorted(row.msg_offset for row in compacted_df.collect()) == list(
        range(500, 2000)
    )
    rows_by_task = [
        pq.read_metadata(file).num_rows for file in Path(location).rglob("*.parquet")
    ]
    assert max(rows_by_task) * 2000 < 2 * 100_000


def test_sweep_deletes_missing_keys_once_and_only_after_snapshot(spark, location):
    log_df = make_change_log(
        spark, *(("c", key, 0, None) for key in (1, 2, 3)), ("c", 4, 99, None)
    )
    table = open_table(spark, location)
    table.append(log_df)

    def run_sweep(*topic_records):
        records_df = frame(spark, topic_records, RECORD_SCHEMA)
        return maintenance.sweep_missed_deletes(log_df, records_df, CUSTOMERS, table)

    assert run_sweep(make_change_record("u", 1, 10)).isEmpty()
    for _ in range(2):
        deleted_df = run_sweep(
            make_change_record("r", 1, 10), record({"id": 2}, None, 11)
        )
        assert_same_rows(deleted_df, [(3, at(0), at(10)), (4, at(99), at(10))])
        assert table.read().count() == 6
    assert_same_rows(current_state(table.read(), KEYS).select("id"), [(1,), (2,)])


def test_merge_changes_is_idempotent(spark, location):
    log_df = make_change_log(
        spark,
        ("c", 1, 5, "old"),
        ("d", 2, 5, None),
        ("d", 3, 5, None),
        ("c", 4, 5, "x"),
    )
    batch = [
        make_change_record("u", 1, 6, "new"),
        make_change_record("c", 2, 7, minute=1),
        make_change_record("c", 3, 8, "back"),
    ]
    state_table = snapshots.store_state(log_df, CUSTOMERS, location)
    changes_df = parse_valid_changes(frame(spark, batch, RECORD_SCHEMA), CUSTOMERS)
    for _ in range(2):
        snapshots.merge_changes(state_table, changes_df)
        assert_same_rows(
            state_table.read().select("id", "email", "merge_action"),
            [(1, "new", "updated"), (3, "back", "inserted"), (4, "x", "kept")],
        )


def test_rebuilding_one_week_replaces_only_that_week(spark, location):
    first_week = date(2024, 1, 1)
    third_week = date(2024, 1, 15)
    log_df = make_change_log(
        spark, ("c", 1, 0, "a"), ("c", 2, 2 * MINUTES_PER_WEEK, "b")
    )
    snapshots.store_weekly_snapshots(log_df, CUSTOMERS, location)
    corrected_df = log_df.union(make_change_log(spark, ("u", 1, 5, "corrected")))
    snapshots_df = snapshots.store_weekly_snapshots(
        corrected_df, CUSTOMERS, location, [third_week]
    ).read()
    assert_same_rows(
        snapshots_df.select("week_start", "id", "email"),
        [(first_week, 1, "a"), (third_week, 1, "corrected"), (third_week, 2, "b")],
    )
    with pytest.raises(ValueError, match="Monday"):
        snapshots.store_weekly_snapshots(
            log_df, CUSTOMERS, location, [date(2024, 1, 2)]
        )
