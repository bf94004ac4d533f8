"""Tests for table replace, append and merge operations and the resulting files on disk."""

import re
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rowtide import scratch
from rowtide.files import HadoopDirectory
from rowtide.shop.dataset import CUSTOMERS
from rowtide.sources.keyed import KeyedTable
from rowtide.sources.schema_files import load_schemas, save_schemas
from rowtide.sources.tables import LoadId, append_missing, open_table, read_table
from tests.builders import frame
from tests.compare import assert_raw_parquet_matches, assert_same_rows, rows_scanned


def make_id_df(spark, *values):
    return frame(spark, [(value,) for value in values], "id bigint")


def test_replace_drops_existing_rows_and_columns(spark, location):
    open_table(spark, location).append(make_id_df(spark, 1), properties={"old": "yes"})
    open_table(spark, location).create_or_replace(
        CUSTOMERS.log_schema, {"description": "new"}
    )
    table = open_table(spark, location)
    assert table.read().schema == CUSTOMERS.log_schema and table.read().isEmpty()
    assert table.properties == {"description": "new"}
    assert_raw_parquet_matches(spark, location)


def test_append_matches_by_name_and_rejects_unknown_columns(spark, location):
    table = open_table(spark, location)
    table.create_or_replace(CUSTOMERS.row, {})
    table.append(frame(spark, [("a@x", 1)], "email string, id int"))
    with pytest.raises(ValueError, match="phone"):
        table.append(frame(spark, [(2, "1")], "id int, phone string"))
    assert_same_rows(read_table(spark, location), [(1, None, None, "a@x")])


def test_append_is_idempotent_per_writer_and_load(spark, location):
    table = open_table(spark, location)
    for value, load_id in enumerate(
        [LoadId("a", 0), LoadId("a", 0), LoadId("b", 0), LoadId("a", 1)]
    ):
        table.append(make_id_df(spark, value), load_id)
    assert_same_rows(table.read(), [(0,), (2,), (3,)])


def test_failed_write_leaves_table_unchanged(spark, location):
    table = open_table(spark, location)
    table.append(make_id_df(spark, 1))
    failing_df = spark.range(8, numPartitions=4).where(
        F.assert_true(F.col("id") < 7).isNull()
    )
    for write in (table.append, table.overwrite):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            write(failing_df)
    assert_same_rows(table.read(), [(1,)])
    assert_raw_parquet_matches(spark, location)
    assert not list(Path(location).glob("_draft*"))


def test_overwrite_archives_replaced_rows(spark, location):
    table = open_table(spark, location)
    table.append(make_id_df(spark, 0), LoadId("stream", 0))
    for _ in range(2):
        table.overwrite(table.read().withColumn("id", F.col("id") + 1))
    table.append(make_id_df(spark, 0), LoadId("stream", 0))
    assert_same_rows(spark.read.parquet(location).select("id"), [(2,)])
    assert_same_rows(spark.read.parquet(f"{location}/_replaced/*"), [(0,), (1,)])
    table.create_or_replace(table.schema, {})
    assert not table.has(LoadId("stream", 0))


def test_reader_snapshot_is_isolated_from_later_merges(spark, location):
    table = KeyedTable(spark, location, make_id_df(spark).schema, ["id"])
    table.merge(make_id_df(spark, 0))
    snapshot_df = table.read()
    initial_files = set(Path(location).rglob("*"))
    for value in range(1, 4):
        table.merge(make_id_df(spark, value))
    assert initial_files < set(Path(location).rglob("*"))
    assert len(list(Path(location).glob("_about/0*"))) == 1
    assert_same_rows(snapshot_df, [(0,)])


def test_type_widening_applies_to_all_files(spark, location):
    table = open_table(spark, location)
    table.append(make_id_df(spark, 1))
    table.append(frame(spark, [(0.5,)], "id double"), widen=True)
    assert_same_rows(table.read(), [(1.0,), (0.5,)])
    assert_raw_parquet_matches(spark, location)


def test_remove_matching_rewrites_only_affected_loads(spark, location):
    table = open_table(spark, location)
    table.append(make_id_df(spark, 1))
    unaffected_files = set(table.read().inputFiles())
    table.append(make_id_df(spark, 2, None, 3))
    table.remove_matching(make_id_df(spark, None, 3, 4))
    assert_same_rows(table.read(), [(1,), (2,)])
    assert unaffected_files < set(table.read().inputFiles())


def test_replace_partitions_preserves_other_partitions(spark, location):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    table = open_table(spark, location)
    schema = "day date, id int"
    table.replace_partitions(frame(spark, zip(days, [1, 2, 3]), schema), "day", days)
    table.replace_partitions(frame(spark, [(days[1], 20)], schema), "day", days[1:])
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(frame(spark, [(days[0], 0)], schema), "day", days[1:])
    assert_same_rows(table.read(), [(days[0], 1), (days[1], 20)])
    assert_raw_parquet_matches(spark, location)


def test_keyed_table_compaction_preserves_rows(spark, location):
    schema = "id int, time int, value string"
    table = KeyedTable(
        spark, location, frame(spark, [], schema).schema, ["id"], ["time"]
    )
    merges = [
        ([(1, 5, "a"), (1, 1, "first"), (2, 5, "b")], {1: "a", 2: "b"}),
        ([(1, 4, "older"), (2, 6, None)], {1: "a"}),
        ([(1, 5, "same time"), (3, 1, "c")], {1: "same time", 3: "c"}),
        ([(2, 5, "revived")], {1: "same time", 3: "c"}),
    ]
    for rows, expected in merges:
        table.merge(frame(spark, rows, schema), deleted=F.col("value").isNull())
        assert (
            dict(KeyedTable.open(spark, location).read().drop("time").collect())
            == expected
        )
        if len(rows) == 2:
            table.compact()
            assert dict(table.read().drop("time").collect()) == expected
    assert table.versions().count() == 4
    with pytest.raises(ValueError, match="KeyedTable.open"):
        read_table(spark, location)


def test_append_missing_uses_null_safe_equality(spark, location):
    table = open_table(spark, location)
    for values in ([1, None], [None, 1, 2]):
        append_missing(table, make_id_df(spark, *values), ["id"])
    assert_same_rows(table.read(), [(1,), (None,), (2,)])


def test_saved_schemas_round_trip_and_are_not_overwritten(spark, location):
    schemas = {"a/b.value": CUSTOMERS.log_schema}
    save_schemas(spark, schemas, location)
    with pytest.raises(FileExistsError):
        save_schemas(spark, {"a/b.value": CUSTOMERS.row}, location)
    assert load_schemas(spark, location) == schemas


def test_temporary_subfolder_does_not_delete_existing_directory(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    directory = HadoopDirectory(spark, str(tmp_path))
    with pytest.raises(FileExistsError), directory.temporary_subfolder(
        "precious"
    ) as name:
        directory.move(name, "precious")
    assert directory.names() == ["precious"]


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    spark = MagicMock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_location(spark, "stage")


def test_delta_table_issues_expected_sql_and_write_options(
    spark, location, monkeypatch
):
    """Delta Lake is not installed for the tests, so this checks only the calls made to Spark."""
    statements, save_calls, options = [], [], []
    monkeypatch.setattr(spark, "sql", statements.append)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda _, path, **kwargs: save_calls.append((path, kwargs)),
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "options",
        lambda self, **kwargs: options.append(kwargs) or self,
    )
    table = open_table(spark, f"delta:{location}")
    df = make_id_df(spark, 1)
    table.create_or_replace(df.schema, {"description": "the shop's ids"})
    table.append(df, LoadId("stream", 3))
    table.replace_partitions(df, "id", [1, 2])
    table.remove_matching(df)

    assert [re.sub(r"rowtide_\w+", "given", statement) for statement in statements] == [
        f"CREATE OR REPLACE TABLE delta.`{location}` USING delta "
        "TBLPROPERTIES ('description' = 'the shop\\'s ids') AS SELECT * FROM given",
        f"MERGE INTO delta.`{location}` stored USING given unwanted "
        "ON stored.`id` <=> unwanted.`id` WHEN MATCHED THEN DELETE",
    ]
    assert options == [{"txnAppId": "stream", "txnVersion": 3}, {}]
    overwrite_options = {
        "mode": "overwrite",
        "partitionBy": "id",
        "replaceWhere": "`id` IN ('1', '2')",
    }
    assert save_calls == [
        (location, {"mode": "append", "mergeSchema": False}),
        (location, overwrite_options),
    ]


def test_table_cannot_be_created_over_plain_parquet_files(spark, location):
    make_id_df(spark, 1).write.parquet(location)
    table = open_table(spark, location)
    with pytest.raises(FileExistsError):
        table.append(make_id_df(spark, 2))
    with pytest.raises(FileExistsError):
        table.create_if_absent(CUSTOMERS.row, {})
    with pytest.raises(FileExistsError):
        table.create_or_replace(CUSTOMERS.row, {})
    assert_same_rows(read_table(spark, location), [(1,)])


def test_keyed_table_cannot_be_reopened_with_different_key(spark, location):
    KeyedTable(spark, location, CUSTOMERS.row, ["id"])
    with pytest.raises(ValueError, match="not created with"):
        KeyedTable(spark, location, CUSTOMERS.row, ["email"])


@pytest.mark.parametrize("compacted", [False, True])
def test_key_lookup_avoids_full_table_scan(spark, location, compacted):
    df = spark.range(200_000).withColumn("value", -F.col("id"))
    table = KeyedTable(spark, location, df.schema, ["id"])
    table.merge(df)
    if compacted:
        table.compact()
    table.merge(frame(spark, [(5, 3)], df.schema))
    with rows_scanned(spark) as get_scanned_count:
        assert_same_rows(table.entries(frame(spark, [(5,)], "id int")), [(5, 3, False)])
    assert 0 < get_scanned_count() < 15_000
