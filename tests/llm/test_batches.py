"""Tests for the size of the Arrow batches passed to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowtide.llm.batches import make_arrow_udf, map_batches
from rowtide.session import using

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sizes_when_mapped(texts):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"size": [batch.nbytes] * len(batch)}) for batch in batches
        )

    return map_batches(texts, get_batch_sizes, "size bigint")


def sizes_in_a_column(texts):
    def get_batch_size(batch: pa.Array) -> pa.Array:
        return pa.array([batch.nbytes] * len(batch))

    return texts.select(make_arrow_udf(get_batch_size, "bigint")("text"))


@pytest.fixture
def long_texts(spark):
    """Return a single-partition DataFrame with 200 texts of 100,000 bytes each."""
    text = F.rpad(F.col("id").cast("string"), 100_000, "x")
    return spark.range(0, 200, numPartitions=1).select(text.alias("text"))


@pytest.mark.parametrize("sizes_of", [sizes_when_mapped, sizes_in_a_column])
def test_limits_batch_bytes_by_default(spark, long_texts, sizes_of):
    spark.conf.unset(BATCH_BYTES_KEY)
    sizes = [row[0] for row in sizes_of(long_texts).collect()]
    assert len(sizes) == 200 and max(sizes) <= 4 << 20


def test_respects_session_batch_size(spark, long_texts):
    with using(spark, {BATCH_BYTES_KEY: "64m"}):
        assert sizes_when_mapped(long_texts).first()[0] >= 200 * 100_000
