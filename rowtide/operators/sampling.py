"""Deterministic previews and samples of a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.state import all_not_null, log_order

_HASH_BUCKETS = 2**32


def preview(log: DataFrame, rows: int = 20) -> DataFrame:
    """Return the oldest rows of a change log, regardless of its physical layout."""
    return log.orderBy(*log_order(log)).limit(rows)


def sample_histories(
    log: DataFrame, keys: Sequence[str], share: float, seed: int = 0
) -> DataFrame:
    """Return all rows for roughly ``share`` of the keys, sampled by a hash of the key and seed."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share lies between 0 and 1, unlike {share}")
    bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HASH_BUCKETS))
    return log.where(all_not_null(keys) & (bucket < int(share * _HASH_BUCKETS)))
