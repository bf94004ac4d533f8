"""Tests for query plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from rowtide.operators.offsets import records_in_ranges
from rowtide.session import using
from rowtide.shop import dataset, insights, messages, records, replica, source
from rowtide.shop.dataset import CUSTOMERS, CUSTOMERS_TOPIC
from tests.builders import frame


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        messages.flatten_changes,
        messages.change_rows,
        messages.split_corrupt,
        messages.embedded_schema_violations,
        source.encode_envelopes,
        source.update_rows,
        source.delete_rows,
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(spark, unruly_shop, query):
    assert not re.search(
        "Exchange|Python", get_executed_plan(query(spark, unruly_shop))
    )


def test_filters_on_parsed_fields_do_not_reparse_json(spark, unruly_shop):
    unfiltered_df = messages.flatten_changes(spark, unruly_shop)
    filtered_df = dataset.changes(spark, unruly_shop, CUSTOMERS).where(
        "op = 'u' AND email > 'a'"
    )
    assert get_executed_plan(filtered_df).count("from_json") == get_executed_plan(
        unfiltered_df
    ).count("from_json")


def test_current_state_partially_aggregates_before_single_shuffle(spark, unruly_shop):
    plan = get_executed_plan(
        replica.current_state(spark, unruly_shop).where(F.col("id") == 7)
    )
    _, before_shuffle = plan.split("Exchange")
    assert "partial_max" in before_shuffle and "EqualTo(id,7)" in before_shuffle


def test_consecutive_rows_are_compared_with_a_single_shuffle(spark, unruly_shop):
    assert (
        get_executed_plan(insights.column_change_audit(spark, unruly_shop)).count(
            "Exchange"
        )
        == 1
    )
    assert (
        get_executed_plan(source.statement_changes(spark, unruly_shop)).count(
            "Exchange"
        )
        == 1
    )


def test_hot_keys_uses_partial_window_group_limit(spark, unruly_shop):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        get_executed_plan(records.hot_keys(spark, unruly_shop)),
    )


@pytest.mark.parametrize(
    "query", [records.record_metadata, records.late_records, records.hot_keys]
)
def test_unused_value_column_is_pruned(spark, unruly_shop, query):
    assert "msg_value" not in get_executed_plan(query(spark, unruly_shop))


@pytest.mark.parametrize("count", [1, 1000])
def test_topic_partition_and_offset_filters_are_pushed_down(spark, unruly_shop, count):
    schema = dataset.table(spark, unruly_shop, "offset_ranges").schema
    ranges = [("audit", CUSTOMERS_TOPIC, 0, 40 + n, 41 + n) for n in range(count)]
    ranges = frame(spark, [*ranges, ("open", CUSTOMERS_TOPIC, 1, None, None)], schema)
    with using(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        plan = get_executed_plan(
            records_in_ranges(dataset.records(spark, unruly_shop), ranges)
        )
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan)[1]
    assert (
        f"EqualTo(topic,{CUSTOMERS_TOPIC})" in pushed
        and "EqualTo(msg_partition,1)" in pushed
    )
    assert "GreaterThanOrEqual(msg_offset,40)" in pushed
    assert f"LessThan(msg_offset,{40 + count})" in pushed
