"""Tests that skew handling splits hot keys across partitions without changing results."""

import random
from bisect import bisect_right
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowtide.operators import timeline as scans
from rowtide.operators.graphs import connected_components, resolve_chains
from rowtide.operators.skew import MIN_SLICE_SETTING, find_hot_keys, lookup_join
from rowtide.operators.timeline import Timeline
from rowtide.session import using
from tests.builders import frame
from tests.compare import assert_same_rows

NUM_ROWS = 600_000
NO_COALESCE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark):
    """Build a DataFrame in which key 7 accounts for a third of the rows."""
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50_000)
    return spark.range(NUM_ROWS, numPartitions=16).select(
        key.alias("key"), F.col("id").alias("place")
    )


def max_partition_fraction(df, required_col):
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(required_col))
        .collect()
    )
    return max(size for _, size, _ in partition_stats) / NUM_ROWS


def test_detects_only_hot_keys(spark):
    assert len(find_hot_keys(make_skewed_df(spark), ["key"]).hashes) == 1
    assert find_hot_keys(make_skewed_df(spark), ["place"]) is None


@pytest.mark.parametrize("copies", [False, True])
def test_timeline_splits_hot_key_across_partitions(spark, copies):
    df = make_skewed_df(spark).withColumn(
        "place", F.lit(0) if copies else F.col("place")
    )
    with using(spark, NO_COALESCE_CONF):
        numbered_df = (
            Timeline.of(df, ["key"], ["place"]).scan(no=scans.rows_before()).rows
        )
        assert max_partition_fraction(numbered_df, "no") < 0.2
    aggregates = F.count("*"), F.count_distinct("no"), F.max("no") + 1
    assert len(set(numbered_df.where("key = 7").agg(*aggregates).first())) == 1


def test_plan_size_is_bounded_with_thousands_of_slices(spark):
    with using(
        spark, {"spark.sql.shuffle.partitions": "2000", MIN_SLICE_SETTING: "40"}
    ):
        timeline = Timeline.of(make_skewed_df(spark), ["key"], ["place"])
    numbered_df = timeline.scan(no=scans.rows_before()).rows
    assert len(numbered_df._jdf.queryExecution().executedPlan().toString()) < 100_000
    assert (
        numbered_df.where("key = 7")
        .agg(F.max_by("no", "place") + 1 == F.count("*"))
        .first()[0]
    )


@pytest.mark.parametrize(
    "n_cuts, n_joins", [(0, 0), (1, 1), (63, 1), (64, 2), (200, 2), (4096, 3)]
)
def test_slice_assignment_uses_one_join_per_level(spark, n_cuts, n_joins):
    bounds = range(1, 2 * n_cuts, 2)
    df = spark.range(2 * n_cuts + 9)
    boundaries = scans._SliceBoundaries(
        F.col("id"), pa.table({"cut": pa.array(bounds, pa.int64())})
    )
    sliced_df = boundaries.assign(df, is_hot=F.col("id") != 5)
    expected = {
        row_id: bisect_right(bounds, row_id) for row_id in range(2 * n_cuts + 9)
    } | {5: None}
    assert dict(sliced_df.collect()) == expected
    assert (
        sliced_df._jdf.queryExecution().optimizedPlan().toString().count("Join")
        == n_joins
    )


def test_lookup_join_splits_hot_key_across_partitions(spark):
    lookup_df = spark.range(50_000).select(
        F.col("id").alias("key"), F.col("id").alias("found")
    )
    with using(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = lookup_join(make_skewed_df(spark), lookup_df, ["key"])
        assert max_partition_fraction(joined_df, "found") < 0.2
        assert joined_df.count() == joined_df.where("found = key").count() == NUM_ROWS


@pytest.mark.parametrize("keys", [[], ["key"], ["key", "part"]])
@pytest.mark.parametrize("slice_rows", ["1", "40", "100000"])
def test_scans_match_native_window_functions(spark, keys, slice_rows):
    rng = random.Random(8)
    values = [None] * 30 + [-3, 1, 4, 9]
    data = [
        (rng.choice(["hot", "hot", None, str(n % 40)]), n % 2)
        + (rng.choice([None, "", "é", "z"]), n, rng.choice(values))
        for n in range(900)
    ]
    schema = "key string, part int, label string, no int, value int"
    df = frame(spark, data, schema).repartition(3)
    order_cols = ["label", "no"]
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    cases = {
        "earlier": (
            scans.previous_non_null(value),
            F.last(value, True).over(preceding),
        ),
        "later": (scans.next_non_null(value), F.first(value, True).over(following)),
        "peak": (scans.max_before(value), F.max(value).over(preceding)),
        "total": (
            scans.sum_before(value),
            F.coalesce(F.sum(value).over(preceding), F.lit(0)),
        ),
        "ahead": (scans.rows_before(), F.count("*").over(preceding)),
        "behind": (scans.rows_after(), F.count("*").over(following)),
    }
    with using(spark, {MIN_SLICE_SETTING: slice_rows}):
        timeline = Timeline.of(df, keys, order_cols)
    actual_df = timeline.scan(**{name: scan for name, (scan, _) in cases.items()}).rows
    assert_same_rows(
        actual_df, df.withColumns({name: expr for name, (_, expr) in cases.items()})
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_empty_timeline_scan_returns_no_rows(spark, as_if_large, keys):
    timeline = Timeline.of(frame(spark, [], "key int, no int"), keys, ["no"])
    assert timeline.scan(ahead=scans.rows_before()).rows.isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join_with_mixed_key_types(spark, as_if_large, how):
    keys = [7] * 90 + [8] * 90 + [None] * 50 + list(range(20))
    df = frame(spark, list(enumerate(keys)), "no int, key bigint").repartition(5)
    lookup_df = frame(
        spark, [(7, "a"), (7, "b"), (3, "c"), (None, "d")], "key int, found string"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_connected_components_of_long_paths_and_star_graphs(spark, as_if_large):
    rng = random.Random(2)
    path = rng.sample(range(-500, 500), 400)
    edges = [
        *zip(path, path[1:]),
        *((2**62, leaf) for leaf in range(1000, 1300)),
        (5000, 5001),
    ]
    rng.shuffle(edges)
    edges_df = frame(spark, edges + edges[:20], "a bigint, b bigint")
    with using(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        components = dict(connected_components(edges_df).collect())
    sizes = Counter(components.values())
    assert [sizes[components[node]] for node in (path[0], 2**62, 5000)] == [400, 301, 2]
    assert len(components) == 703 and {components[node] for node in path} == {
        components[path[0]]
    }


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(frame(spark, [], "a bigint, b bigint")).isEmpty()


def test_long_chains_resolve_to_terminal_node(spark):
    links = [(n, n + 1 if n < 299 else None, -n) for n in range(300)] + [(900, 298, 0)]
    resolved_df = resolve_chains(
        frame(spark, links, "node bigint, next bigint, last bigint")
    )
    assert_same_rows(
        resolved_df, [(n, -299, 300 - n) for n in range(300)] + [(900, -299, 3)]
    )
