"""Tests for how streaming views handle late changes and deletes across micro-batches."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rowtide.functions.text import email_domain
from rowtide.shop.dataset import (
    CUSTOMERS,
    CUSTOMERS_TOPIC,
    ORDER_LINES,
    ORDER_LINES_TOPIC,
)
from rowtide.sources.keyed import KeyedTable
from rowtide.streaming import activity, views
from rowtide.streaming.runner import Feed
from tests.builders import at, make_change_record, record
from tests.compare import assert_same_rows, rows_scanned


def line(customer_id, offset, order_id=1):
    value = {"op": "u", "after": {"customer_id": customer_id}}
    return record(
        {"order_id": order_id, "line_no": 1}, value, offset, topic=ORDER_LINES_TOPIC
    )


def test_stale_change_does_not_overwrite_or_restore_rows(inbox, location):
    job = views.maintain_state(
        Feed(inbox, "0 seconds"), CUSTOMERS_TOPIC, CUSTOMERS, location
    )
    try:
        inbox.deliver(
            make_change_record("u", 1, 10, "new"), make_change_record("d", 2, 11)
        )
        job.query.processAllAvailable()
        inbox.deliver(
            make_change_record("u", 1, 12, "old", minute=1),
            make_change_record("c", 2, 13, "old", minute=1),
        )
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert_same_rows(job.read().select("id", "email"), [(1, "new")])


def test_late_change_splits_validity_interval_without_rewriting_others(
    spark, inbox, location
):
    inbox.deliver(
        *(
            make_change_record("u", 1, minute, f"v{minute}")
            for minute in (10, 20, 30, 40)
        )
    )
    inbox.deliver(
        make_change_record("u", 1, 50, "late", minute=25),
        make_change_record("d", 1, 51, minute=27),
    )
    job = views.maintain_history(
        Feed(inbox, batch_limit=1), CUSTOMERS_TOPIC, CUSTOMERS, location
    )
    assert_same_rows(
        job.result().select("email", "valid_to"),
        [
            ("v10", at(20)),
            ("v20", at(25)),
            ("late", at(27)),
            ("v30", at(40)),
            ("v40", None),
        ],
    )
    assert KeyedTable.open(spark, location).versions().count() == 4 + 3


def test_group_counts_drop_empty_groups(inbox, location):
    def refresh_counts():
        domain = email_domain(F.col("email"))
        job = views.maintain_group_counts(
            Feed(inbox), CUSTOMERS_TOPIC, CUSTOMERS, domain, location
        )
        return dict(job.result().collect())

    inbox.deliver(
        make_change_record("c", 1, 1, "a@One"),
        make_change_record("c", 2, 2, "b@one "),
        make_change_record("c", 3, 3, None),
    )
    assert refresh_counts() == {"one": 2, "": 1}
    inbox.deliver(
        make_change_record("u", 1, 4, "a@two"),
        make_change_record("d", 2, 5),
        make_change_record("u", 3, 6, "c@x", minute=0),
    )
    assert refresh_counts() == {"two": 1, "": 1}


def test_change_on_either_side_updates_joined_view(spark, inbox, location):
    def apply_changes(*records):
        inbox.deliver(*records)
        join_args = ORDER_LINES, CUSTOMERS, ["customer_id"]
        view_df = views.maintain_joined_view(
            Feed(inbox), "shop", *join_args, location
        ).result()
        return [
            tuple(row)
            for row in view_df.select("customer_id", "parent_row.email").collect()
        ]

    assert apply_changes(line(1, 1)) == [(1, None)]
    assert apply_changes(
        make_change_record("c", 1, 1, "one"), make_change_record("c", 2, 2, "two")
    ) == [(1, "one")]
    assert apply_changes(line(2, 2)) == [(2, "two")]
    assert apply_changes(make_change_record("u", 1, 3, "changed")) == [(2, "two")]
    version_count = KeyedTable.open(spark, location).versions().count()
    assert apply_changes(make_change_record("u", 2, 8, "stale", minute=0)) == [
        (2, "two")
    ]
    assert apply_changes(make_change_record("u", 2, 9, "two", minute=3)) == [(2, "two")]
    assert KeyedTable.open(spark, location).versions().count() == version_count
    assert apply_changes(make_change_record("d", 2, 4)) == [(2, None)]


def test_small_aggregated_batch_writes_one_file(inbox, location):
    inbox.deliver(*(make_change_record("u", 1, 60 * hour) for hour in range(30)))
    counts_df = activity.maintain_hourly_counts(Feed(inbox), None, location).result()
    assert counts_df.count() == 30 and len(counts_df.inputFiles()) == 1


def test_late_update_merges_two_sessions(inbox, location):
    def refresh_sessions():
        source, gap = Feed(inbox), timedelta(minutes=30)
        job = activity.maintain_edit_sessions(
            source, CUSTOMERS_TOPIC, CUSTOMERS, gap, location
        )
        return job.result()

    inbox.deliver(
        make_change_record("u", 1, 10),
        make_change_record("u", 1, 70),
        make_change_record("u", 1, 101),
        make_change_record("c", 1, 40),
    )
    assert_same_rows(
        refresh_sessions(), [(1, at(minute), at(minute), 1) for minute in (10, 70, 101)]
    )
    inbox.deliver(make_change_record("u", 1, 102, minute=40))
    assert_same_rows(
        refresh_sessions(), [(1, at(10), at(70), 3), (1, at(101), at(101), 1)]
    )


@pytest.mark.parametrize(
    "maintain, arguments",
    [
        (views.maintain_history, (CUSTOMERS_TOPIC, CUSTOMERS)),
        (views.maintain_group_counts, (CUSTOMERS_TOPIC, CUSTOMERS, "email")),
        (views.maintain_joined_view, ("shop", ORDER_LINES, CUSTOMERS, ["customer_id"])),
        (
            activity.maintain_edit_sessions,
            (CUSTOMERS_TOPIC, CUSTOMERS, timedelta(minutes=30)),
        ),
    ],
)
def test_single_record_or_empty_batch_avoids_full_table_scan(
    spark, inbox, location, maintain, arguments
):
    def process_available():
        resolved_args = [F.col(arg) if arg == "email" else arg for arg in arguments]
        maintain(
            Feed(inbox, batch_limit=1), *resolved_args, location
        ).query.awaitTermination()

    keys = range(40_000)
    inbox.deliver(
        *(make_change_record("u", n, n, f"{n}@x") for n in keys),
        *(line(n, n, n) for n in keys),
    )
    process_available()
    inbox.deliver(make_change_record("u", 5, len(keys), "new", minute=6))
    inbox.deliver(record("k", "v", 1, topic="other"))
    with rows_scanned(spark) as get_scanned_count:
        process_available()
    assert 0 < get_scanned_count() < len(keys) / 4
