"""Tests that streaming results stay correct despite out-of-order records and job crashes."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from rowtide.sources.tables import open_table
from rowtide.streaming.activity import maintain_heavy_hitters
from rowtide.streaming.runner import Feed
from tests.builders import read_stored_rows
from tests.test_shop_by_brute_force import assert_heavy_hitters_within_bounds

MAX_WRITES_PER_BATCH = 4


def make_shuffled_batches(data_dir, split_fractions, table="topic_records"):
    records = [tuple(row.values()) for row in read_stored_rows(data_dir, table)]
    random.Random(5).shuffle(records)
    boundaries = [
        0,
        *(int(fraction * len(records)) for fraction in split_fractions),
        len(records),
    ]
    return [records[start:end] for start, end in zip(boundaries, boundaries[1:])]


def test_heavy_hitters_with_small_sketch_stay_within_error_bounds_after_restart(
    spark, shop, inbox, location, crash_after_writes
):
    def run_stream():
        return maintain_heavy_hitters(
            Feed(inbox, batch_limit=1), None, location, 25
        ).result()

    for batch in make_shuffled_batches(shop, [0.1, 0.3, 0.6]):
        inbox.deliver(*batch)
    crash_after_writes(2)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_stream()
    assert_heavy_hitters_within_bounds(
        run_stream(), read_stored_rows(shop, "topic_records"), 25
    )
    sketch_sizes = (
        open_table(spark, location)
        .read()
        .groupBy("topic", "batch_no")
        .count()
        .collect()
    )
    assert all(size <= 25 for *_, size in sketch_sizes)
