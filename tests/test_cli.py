"""End-to-end CLI tests, from source table to replica."""

import shlex

import pytest

from rowtide import session
from rowtide.cli import main
from rowtide.shop import catalog, listings_sql, loading_sql, replica_sql, source_sql
from rowtide.shop.dataset import CUSTOMERS, CUSTOMERS_TOPIC, table
from rowtide.sources.schema_files import load_schemas
from rowtide.sources.tables import open_table, read_table
from tests.builders import make_change_record, record
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def run(spark, tmp_path, unruly_shop, monkeypatch):
    """Return a CLI runner that expands ~ to tmp_path and DATA to the shop dataset directory."""
    monkeypatch.setattr(session, "_DEFAULTS", {})

    def run_command(command):
        main(
            shlex.split(
                command.replace("~", str(tmp_path)).replace("DATA", unruly_shop)
            )
        )

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: read_table(spark, str(tmp_path / name))


def test_snapshot_round_trips_to_current_state(spark, run, stored, unruly_shop):
    run(
        "snapshot --database DATA --table source_customers --keys id --target ~/t --prefix shop"
    )
    (topic,) = stored("t").select("topic").distinct().first()
    run(f"ingest-batch --source ~/t --topic {topic} --log ~/log")
    run("current-state --log ~/log --output ~/state")
    source_df = table(spark, unruly_shop, "source_customers")
    assert_same_rows(stored("state").select(*CUSTOMERS.columns), source_df)


def test_load_table_and_apply_script_enforce_schema_constraints(
    run, stored, unruly_shop
):
    row_ddl = ", ".join(
        ["id BIGINT", *(f"{name} VARCHAR(255)" for name in CUSTOMERS.values)]
    )
    table_args = f"--table inventory.customers --row '{row_ddl}' --keys id"
    input_args = "--input DATA/customer_imports.parquet --order import_no"
    run(f"load-table {table_args} {input_args} --output ~/a")
    assert_matches_sql(stored("a"), unruly_shop, source_sql.LOADED_IMPORTS)
    run(
        f"apply-script {table_args} --input DATA/source_customers.parquet --columns email "
        "--script DATA/customer_statements.parquet --output ~/b"
    )
    assert_matches_sql(stored("b/table"), unruly_shop, source_sql.AFTER_STATEMENTS)


def test_split_corrupt_writes_valid_and_corrupt_records_separately(run, stored, inbox):
    valid_record = make_change_record("c", 1, 1)
    corrupt_record = record(None, "made-up plain text", 2)
    inbox.deliver(valid_record, corrupt_record)
    run(f"split-corrupt --source {inbox.location} --output ~/split")
    assert_same_rows(stored("split/good"), [valid_record])
    assert_same_rows(stored("split/corrupt"), [corrupt_record])


def test_ingest_stream_writes_change_log_and_progress(run, stored, unruly_shop):
    run(
        f"ingest-stream --source DATA/topic_records.parquet --topic {CUSTOMERS_TOPIC} --log ~/log "
        "--columns first_name last_name email --start '{\"0\": 0}' --progress ~/progress"
    )
    assert_matches_sql(stored("log"), unruly_shop, loading_sql.STORED_LOG)
    assert (
        sum(row.log_rows for row in stored("progress").collect())
        == stored("log").count()
    )


def test_plain_parquet_requires_keys_option(run, stored, unruly_shop):
    with pytest.raises(SystemExit, match="pass --keys"):
        run("current-state --log DATA/customer_log.parquet")
    run("current-state --log DATA/customer_log.parquet --keys id --output ~/state")
    assert_matches_sql(stored("state"), unruly_shop, replica_sql.CURRENT_STATE)


def test_missing_topic_or_path_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="absent has no readable changes"):
        run(
            "ingest-stream --source DATA/topic_records.parquet --topic absent --log ~/log"
        )
    with pytest.raises(SystemExit, match="Path does not exist"):
        run("current-state --log ~/log")


def test_infers_schemas_and_ingests_published_changes(
    spark, run, stored, tmp_path, monkeypatch
):
    run(
        "publish --changes DATA/captured_changes.parquet --keys id --target ~/t --prefix shop "
        "--schemas inventory"
    )
    run("infer-schemas --source ~/t --output ~/schemas")
    assert len(load_schemas(spark, str(tmp_path / "schemas"))) == 4
    monkeypatch.setattr("rowtide.streaming.ingest.infer_row_shape", None)
    run(
        f"ingest-stream --source ~/t --topic {CUSTOMERS_TOPIC} --log ~/log "
        "--saved-schemas ~/schemas"
    )
    run("ingest-all --source ~/t --prefix shop.inventory. --output ~/logs")
    ingested_count = (
        stored("logs/log-customers").count() + stored("logs/log-contacts").count()
    )
    assert ingested_count == stored("t").dropna().count()
    assert_same_rows(
        *(
            stored(log_path).select(*CUSTOMERS.columns)
            for log_path in ("log", "logs/log-customers")
        )
    )


def test_transactions_are_applied_and_emitted_atomically(
    spark, run, stored, tmp_path, unruly_shop
):
    source_args = (
        "--source DATA/catalog_records.parquet --prefix shop.catalog. --markers shop.transaction "
        "--row 'id BIGINT, product_id BIGINT, title STRING, quantity BIGINT' --keys id"
    )
    run(f"whole-transactions {source_args} --output ~/whole")
    assert_matches_sql(stored("whole"), unruly_shop, listings_sql.WHOLE_TRANSACTIONS)
    run(f"consistent-state {source_args} --output ~/tables")
    tables = [open_table(spark, str(path)) for path in tmp_path.glob("tables/state-*")]
    (as_of_lsn,) = {table.properties["as_of_lsn"] for table in tables}
    first_incomplete_lsn = min(
        row.commit_lsn for row in stored("tables/incomplete").collect()
    )
    assert len(tables) == 3 and 44_000 <= int(as_of_lsn) < first_incomplete_lsn


def test_change_log_lifecycle(run, stored, inbox, capsys):
    topic_args = f"--source {inbox.location} --topic {CUSTOMERS_TOPIC}"
    schema_args = "--row 'id INT, email STRING' --keys id"
    inbox.deliver(
        make_change_record("c", 1, 1, "first"), make_change_record("c", 2, 2, "gone")
    )
    run(f"ingest-batch {topic_args} --log ~/log {schema_args}")
    inbox.deliver(
        make_change_record("u", 1, 3, "second"), make_change_record("d", 2, 4)
    )
    run(f"backfill {topic_args} --log ~/log")
    run(f"recover {topic_args} --log ~/log")
    run("current-state --log ~/log --as-of 2024-01-01T00:01:00")
    assert "first" in capsys.readouterr().out

    run("history --log ~/log --output ~/history")
    run("weekly-snapshots --log ~/log --output ~/weeks")
    run("rewrite --log ~/log --output ~/log")
    run("erase --log ~/log --output ~/erased")
    run("retain --log ~/erased --cutoff 2024-01-02 --output ~/retained")
    run(f"compact {topic_args} --output ~/compacted")
    run(
        f"maintain-state --source ~/compacted --topic {CUSTOMERS_TOPIC} {schema_args} --view ~/view"
    )
    run("compact-view --view ~/view")
    run("read-view --view ~/view --output ~/copy")
    expected_emails = {
        "history": {"first", "second", "gone"},
        "erased": {"first", "second", None},
        **dict.fromkeys(["weeks", "retained", "copy"], {"second"}),
    }
    assert {
        name: {row.email for row in stored(name).collect()} for name in expected_emails
    } == expected_emails
