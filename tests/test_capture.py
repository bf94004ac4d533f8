"""Tests for source table mutations and change data capture (CDC) replication."""

from datetime import date, datetime
from decimal import Decimal
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.model import LONG, TEXT, TableSpec, struct_of
from rowtide.operators import mutations, statements
from rowtide.operators.state import latest_per_key
from rowtide.plans import capture
from rowtide.scratch import materialize
from rowtide.shop.dataset import CUSTOMERS
from rowtide.sources.tables import read_table
from rowtide.sources.topics import FileTopics
from tests.builders import at, frame
from tests.compare import assert_same_rows

PERSON_SCHEMA = "first_name string, last_name string, email string"
STATEMENT_SCHEMA = f"statement_no bigint, verb string, id bigint, {PERSON_SCHEMA}"
TOO_LONG = "x" * 256


def person(n):
    """Return a synthetic customer row with ID n."""
    return n, f"F{n}", f"L{n}", f"c{n}@example.com"


def make_customers_df(spark, *ids):
    return frame(spark, map(person, ids), CUSTOMERS.row)


def test_replicates_snapshot_inserts_updates_and_deletes(spark, tmp_path, location):
    def insert(*ids):
        inserts_df = make_customers_df(spark, *ids).withColumn("no", F.col("id"))
        return lambda df: mutations.insert_rows(df, inserts_df, CUSTOMERS, "no")

    def update_email(n):
        assignments = {"email": F.lit(f"new{n}@example.com")}
        return lambda df: mutations.update_rows(
            df, CUSTOMERS, F.col("id") == n, assignments
        )

    def delete(n):
        return lambda df: mutations.delete_rows(df, CUSTOMERS, F.col("id") == n)

    source_df = snapshot_df = make_customers_df(spark, 1, 2, 3, 4)
    change_dfs = []
    for mutation in (
        insert(5, 6, 7),
        update_email(2),
        insert(8, 9, 10),
        update_email(3),
        delete(10),
    ):
        result = mutation(source_df)
        source_df = materialize(result.table)
        change_dfs.append(
            result.changes.withColumn("change_seq", F.lit(len(change_dfs)))
        )

    topics = FileTopics(spark, str(tmp_path / "topics"))
    changes_df = reduce(DataFrame.union, change_dfs)
    replica_df = capture.replicate(
        snapshot_df, CUSTOMERS, topics, "shop", location, changes_df
    )
    log_df = read_table(spark, location)
    assert topics.read().count() == 14
    assert dict(log_df.groupBy("op").count().collect()) == {
        "r": 4,
        "c": 6,
        "u": 2,
        "d": 1,
    }
    assert latest_per_key(log_df, ["id"]).count() == 10
    assert_same_rows(
        log_df.where("op = 'd'").select(*CUSTOMERS.columns), [(10, None, None, None)]
    )
    expected = [person(n) for n in (1, 4, 5, 6, 7, 8, 9)]
    expected += [(*person(n)[:3], f"new{n}@example.com") for n in (2, 3)]
    assert_same_rows(CUSTOMERS.to_source(replica_df), expected)
    assert_same_rows(source_df, expected)


def test_replication_preserves_data_types_and_special_column_names(
    spark, tmp_path, location
):
    schema = (
        "`the key` string, day date, created_at timestamp, op timestamp_ntz, `a.b` decimal(38,9), "
        "raw binary, tiny tinyint, ratio float, scores array<double>, by_no map<int,timestamp>, "
        "nested struct<flag:boolean,when:timestamp_ntz>"
    )
    naive_ts = datetime(2024, 3, 10, 2, 30, 0, 999999)
    rows = [
        (
            "k\n",
            date(1, 1, 1),
            at(1e-6 / 60),
            naive_ts,
            Decimal("1" * 29 + ".000000001"),
        )
        + (
            b"\x00\xff",
            -128,
            0.1,
            [float("nan"), None, 1e-320],
            {3: at(0)},
            (None, naive_ts),
        ),
        ("k\n", date(2024, 2, 29)) + (None,) * 9,
        (
            "",
            date(9999, 12, 31),
            None,
            None,
            None,
            b"",
            0,
            float("inf"),
            [],
            {},
            (None, None),
        ),
    ]
    source_df = frame(spark, rows, schema)
    spec = TableSpec.of_source("odd.things", source_df.schema, ["the key", "day"])
    topics = FileTopics(spark, str(tmp_path / "topics"))
    replica_df = spec.to_source(
        capture.replicate(source_df, spec, topics, "db", location)
    )
    assert replica_df.dtypes == source_df.dtypes
    assert_same_rows(replica_df, source_df)


def test_table_spec_rejects_missing_key_and_reserved_columns():
    with pytest.raises(ValueError, match="no columns"):
        TableSpec("s", "t", struct_of(id=LONG), ("key",))
    with pytest.raises(ValueError, match="reserved"):
        TableSpec("s", "t", struct_of(id=LONG, op=TEXT), ("id",))


def test_insert_reports_rejection_reasons(spark):
    candidates = [
        (1, None),
        (None, None),
        (2, TOO_LONG),
        (2, "first valid"),
        (2, "second"),
    ]
    inserts = [
        (i, "insert", key, None, None, email)
        for i, (key, email) in enumerate(candidates)
    ]
    inserts_df = frame(spark, inserts, STATEMENT_SCHEMA)
    result = mutations.insert_rows(
        make_customers_df(spark, 1), inserts_df, CUSTOMERS, "statement_no"
    )
    inserted_row = (2, None, None, "first valid")
    assert_same_rows(result.table, [person(1), inserted_row])
    assert_same_rows(result.changes, [(2, "c", None, inserted_row)])
    assert dict(result.refused.select("statement_no", "reason").collect()) == {
        0: "key_exists",
        1: "not_null",
        2: "too_long",
        4: "key_repeated",
    }


def test_update_uses_original_values_and_rejects_key_changes(spark):
    first_name = F.col("first_name")
    last_name = F.col("last_name")
    assignments = {
        "first_name": last_name,
        "last_name": first_name,
        "email": F.lit(None),
    }
    result = mutations.update_rows(
        make_customers_df(spark, 1, 2), CUSTOMERS, first_name == "F1", assignments
    )
    assert_same_rows(result.table, [(1, "L1", "F1", None), person(2)])
    assert_same_rows(result.changes, [(1, "u", person(1), (1, "L1", "F1", None))])
    with pytest.raises(ValueError, match="outside the key"):
        mutations.update_rows(result.table, CUSTOMERS, F.lit(True), {"id": F.lit(5)})


def test_delete_keeps_rows_when_condition_is_null(spark):
    result = mutations.delete_rows(
        make_customers_df(spark, 1, 2), CUSTOMERS, F.when(F.col("id") == 1, True)
    )
    assert_same_rows(result.table, [person(2)])
    assert_same_rows(result.changes, [(1, "d", person(1), None)])


def test_incremental_load_continues_serial_keys_without_duplicates(spark, location):
    imports = [(30, "b", None, None), (20, TOO_LONG, None, None), (-1, "a", None, None)]
    for rows in (imports, [*imports, (25, "c", None, None)]):
        imports_df = frame(spark, rows, f"import_no bigint, {PERSON_SCHEMA}")
        result = capture.load_with_serial_keys(
            imports_df, CUSTOMERS, "import_no", location
        )
    assert_same_rows(
        result.table.read().select("id", "first_name"), [(1, "a"), (2, "b"), (3, "c")]
    )
    assert_same_rows(
        result.rejected.read().select("import_no", "reason"), [(20, "too_long")]
    )


def test_apply_script_writes_table_changes_and_rejected_statements(spark, location):
    steps = [
        ("insert", 1, "x"),
        ("delete", 1, TOO_LONG),
        ("update", 1, "x"),
        ("insert", 1, "again"),
        ("update", 1, TOO_LONG),
        ("merge", 1, "x"),
        ("delete", None, None),
    ]
    rows = [
        (i, operation, key, None, None, email)
        for i, (operation, key, email) in enumerate(steps)
    ]
    script_df = frame(spark, rows, STATEMENT_SCHEMA)
    result = capture.apply_script(
        make_customers_df(spark, 1, 2), script_df, CUSTOMERS, ["email"], location
    )
    reinserted_row = (1, None, None, "again")
    assert_same_rows(result.table.read(), [reinserted_row, person(2)])
    expected_changes = [(1, 1, "d", person(1), None), (3, 1, "c", None, reinserted_row)]
    assert_same_rows(result.changes.read(), expected_changes)
    assert dict(result.refused.read().select("statement_no", "reason").collect()) == {
        0: "key_exists",
        2: "no_such_row",
        4: "too_long",
        5: "unknown_verb",
        6: "not_null",
    }


VALUES = st.sampled_from([None, "a", "b", TOO_LONG])
STATEMENTS = st.tuples(
    st.sampled_from(["insert", "update", "delete"]),
    st.integers(1, 3),
    VALUES,
    VALUES,
    VALUES,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(steps=st.lists(STATEMENTS, max_size=40))
def test_run_script_matches_sequential_execution(spark, steps):
    expected = {1: person(1)}
    for operation, key, first_name, last_name, email in steps:
        has_valid_lengths = TOO_LONG not in (last_name, email)
        if operation == "insert" and has_valid_lengths and first_name != TOO_LONG:
            expected.setdefault(key, (key, first_name, last_name, email))
        elif operation == "update" and has_valid_lengths and key in expected:
            expected[key] = (*expected[key][:2], last_name, email)
        elif operation == "delete":
            expected.pop(key, None)

    source_df = make_customers_df(spark, 1)
    script_df = frame(
        spark, [(i, *step) for i, step in enumerate(steps)], STATEMENT_SCHEMA
    )
    outcomes_df = statements.run_script(
        source_df, script_df, CUSTOMERS, ["last_name", "email"]
    )
    changes_df = statements.script_changes(outcomes_df, CUSTOMERS)
    result_df = statements.apply_changes(
        source_df, changes_df, CUSTOMERS, "statement_no"
    )
    assert_same_rows(result_df, list(expected.values()))
