"""Models trained on the change history. No data from the prediction period leaks into training."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    period_index,
    period_start,
    since_epoch,
    utc_date,
)
from rowtide.model import DELETE, UPDATE, WRITE_OPS
from rowtide.operators.skew import lookup_join
from rowtide.operators.state import exclude_deletes, log_order, filter_valid_changes
from rowtide.scratch import materialize

_HOURS_PER_WEEK = 7 * 24
# Pseudo-count, in keys, used to smooth each segment's deletion rate towards the overall rate.
_PRIOR_WEIGHT = 20
_BEHAVIOUR_FEATURES = ("_updates", "_idle_days", "_deletes")


def change_volume_anomalies(
    log: DataFrame,
    learn_from: datetime,
    start: datetime,
    end: datetime,
    tolerance: float = 4.0,
) -> DataFrame:
    """Return observed and expected change counts for each hour from ``start`` to ``end``.

    Hours with no changes are included. The baseline is the median per hour of day from
    ``learn_from`` to ``start``, computed separately for weekends. Using the median keeps past
    spikes from inflating it. If it does not outperform a flat mean in a backtest on the last
    training week, the mean is used. An hour is an anomaly if its count is more than ``tolerance``
    Poisson standard deviations from the expected count.
    """
    train_start_hour, split_hour, end_hour = (
        since_epoch(ts) // HOUR for ts in (learn_from, start, end)
    )
    created_at = F.col("created_at")
    hour = F.col("hour")
    observed = F.col("observed")
    counts = (
        log.where(F.col("op").isin(*WRITE_OPS))
        .where(
            (created_at >= timestamp_literal(learn_from))
            & (created_at < timestamp_literal(end))
        )
        .distinct()
        .groupBy(period_index(created_at, HOUR).alias("hour"))
        .agg(F.count("*").alias("observed"))
    )
    calendar = log.sparkSession.range(train_start_hour, end_hour, numPartitions=1).toDF(
        "hour"
    )
    is_weekend = F.weekday(utc_date(period_start(hour, HOUR))) >= 5
    slot = F.pmod(hour, F.lit(24)) + F.when(is_weekend, 24).otherwise(0)
    hourly_counts = materialize(
        calendar.join(counts, "hour", "left").fillna(0).withColumn("slot", slot)
    )

    def mean_absolute_error(forecast_column: str) -> Column:
        return F.avg(F.abs(observed - F.col(forecast_column)))

    backtest_df = _forecast(
        hourly_counts.where(hour < split_hour), split_hour - _HOURS_PER_WEEK
    )
    (is_seasonal,) = backtest_df.agg(
        mean_absolute_error("seasonal") < mean_absolute_error("flat")
    ).first()
    expected = F.col("seasonal" if is_seasonal else "flat")
    return _forecast(hourly_counts, split_hour).select(
        period_start(hour, HOUR).alias("hour_start"),
        observed,
        expected.alias("expected"),
        (F.abs(observed - expected) > tolerance * F.sqrt(expected + 1)).alias(
            "is_anomaly"
        ),
    )


def _forecast(hourly_counts: DataFrame, split_hour: int) -> DataFrame:
    """Fit on hours before ``split_hour``; return the rest with ``flat`` and ``seasonal`` forecasts."""
    train_df = hourly_counts.where(F.col("hour") < split_hour)
    forecast_df = hourly_counts.where(F.col("hour") >= split_hour)
    mean_count = F.lit(train_df.agg(F.avg("observed")).first()[0] or 0.0)
    slot_medians = train_df.groupBy("slot").agg(F.median("observed").alias("seasonal"))
    forecast_columns = {
        "flat": mean_count,
        "seasonal": F.coalesce("seasonal", mean_count),
    }
    return forecast_df.join(slot_medians, "slot", "left").withColumns(forecast_columns)


def deletion_risk_scores(
    log: DataFrame,
    keys: Sequence[str],
    segment: Column,
    cutoff: datetime,
    horizon: timedelta,
) -> DataFrame:
    """Estimate the ``risk`` of deletion within ``horizon`` for each key that is live at ``cutoff``.

    A logistic regression is trained on the keys that were live one horizon earlier. Its features
    are the deletion rate of the key's ``segment`` (an expression over its latest row) and the
    frequency and recency of its changes. Features are binned, so keys aggregate into a bounded
    number of weighted training examples and training time is independent of log size.
    """
    history = filter_valid_changes(log, keys).where(
        F.col("created_at") < timestamp_literal(cutoff)
    )
    label_start = cutoff - horizon
    deletes = history.where(
        (F.col("op") == DELETE)
        & (F.col("created_at") >= timestamp_literal(label_start))
    )
    labels = deletes.select(*keys, F.lit(1).alias("_label")).distinct()
    examples = _profiles(history, keys, segment, label_start).join(
        labels, list(keys), "left"
    )
    example_counts = materialize(
        examples.fillna({"_label": 0})
        .groupBy("_segment", *_BEHAVIOUR_FEATURES, "_label")
        .count()
    )

    deleted_count = F.sum(F.col("count") * F.col("_label"))
    key_count = F.sum("count")
    total_deleted, total_keys = (
        count or 0 for count in example_counts.agg(deleted_count, key_count).first()
    )
    overall_rate = (total_deleted + 1) / (total_keys + 2)
    smoothed_rate = (deleted_count + _PRIOR_WEIGHT * overall_rate) / (
        key_count + _PRIOR_WEIGHT
    )
    segment_rates = example_counts.groupBy("_segment").agg(smoothed_rate.alias("_rate"))
    deletion_rate = F.coalesce("_rate", F.lit(overall_rate))
    features = [
        F.round(F.log(deletion_rate / (1 - deletion_rate)), 1),
        *map(F.col, _BEHAVIOUR_FEATURES),
    ]

    log_odds = F.lit(math.log(overall_rate / (1 - overall_rate)))
    if 0 < total_deleted < total_keys:
        log_odds = _fit_log_odds(
            example_counts.join(segment_rates, "_segment"), features
        )
    live_profiles = materialize(_profiles(history, keys, segment, cutoff))
    scoring_df = lookup_join(live_profiles, segment_rates, ["_segment"])
    return scoring_df.select(*keys, (1 / (1 + F.exp(-log_odds))).alias("risk"))


def _profiles(
    log: DataFrame, keys: Sequence[str], segment: Column, as_of: datetime
) -> DataFrame:
    """Compute the segment and behavioural features of keys that are live just before ``as_of``."""

    def log2_bucket(count: Column) -> Column:
        return F.floor(F.log2(count + 1)).cast("double")

    op = F.col("op")
    key_stats = (
        log.where(F.col("created_at") < timestamp_literal(as_of))
        .groupBy(*keys)
        .agg(
            F.max(F.struct(*log_order(log, keys))).alias("_last"),
            log2_bucket(F.count_if(op == UPDATE)).alias("_updates"),
            log2_bucket(F.count_if(op == DELETE)).alias("_deletes"),
        )
    )
    idle_days = period_index(timestamp_literal(as_of), DAY) - period_index(
        F.col("created_at"), DAY
    )
    return exclude_deletes(key_stats.select("*", "_last.*")).select(
        *keys,
        F.coalesce(segment.cast("string"), F.lit("")).alias("_segment"),
        "_updates",
        log2_bucket(idle_days).alias("_idle_days"),
        "_deletes",
    )


def _fit_log_odds(example_counts: DataFrame, features: Sequence[Column]) -> Column:
    """Fit a logistic regression and return its log-odds as an expression over the features."""
    feature_array = F.array(*features).alias("cell")
    weighted_examples = example_counts.groupBy(feature_array, "_label").agg(
        F.sum("count").alias("keys")
    )
    # The training set is small. A fixed summation order makes floating-point results reproducible.
    train_df = weighted_examples.repartition(1).sortWithinPartitions("cell", "_label")
    regression = LogisticRegression(
        labelCol="_label", weightCol="keys", regParam=0.01, tol=1e-4
    )
    model = regression.fit(train_df.withColumn("features", array_to_vector("cell")))
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, F.lit(model.intercept))
