"""Tests for the forecasting models, evaluated on a holdout period."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rowtide.functions.text import email_tld
from rowtide.functions.times import timestamp_literal
from rowtide.operators.forecasts import change_volume_anomalies, deletion_risk_scores
from rowtide.shop import insights
from rowtide.shop.dataset import customer_log
from rowtide.shop.dataset_sql import HISTORY, IS_NEWEST
from tests.builders import at, make_change_log
from tests.compare import assert_same_rows, connect, to_dicts

MINUTES_PER_WEEK = 7 * 24 * 60


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_churn_labels(data_dir, cutoff):
    """Return the email TLD and 20-day deletion label for each customer active at the cutoff."""
    sql = f"""
        WITH {HISTORY}
        SELECT id, coalesce(lower(regexp_extract(email, '[.][^.]*$')), '') AS ending,
               id IN (SELECT id FROM readable WHERE op = 'd' AND created_at >= '{cutoff}'
                      AND created_at < TIMESTAMPTZ '{cutoff}' + INTERVAL 20 DAY) AS deleted
        FROM readable WHERE created_at < '{cutoff}' QUALIFY {IS_NEWEST} AND op <> 'd'"""
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def test_deletion_risk_auc_is_comparable_to_email_tld_baseline(spark, sample_data):
    data_dir = f"{sample_data}/sf0.1"
    train_pdf = get_churn_labels(data_dir, "2024-01-21")
    test_pdf = get_churn_labels(data_dir, "2024-02-10")
    baseline_scores = test_pdf.ending.map(
        train_pdf.groupby("ending").deleted.mean()
    ).fillna(train_pdf.deleted.mean())
    model_scores = test_pdf.id.map(
        dict(insights.deletion_risk_scores(spark, data_dir).collect())
    )
    baseline_auc, model_auc = (
        area_under_curve(scores, test_pdf.deleted)
        for scores in (baseline_scores, model_scores)
    )
    assert baseline_auc > 0.6 and model_auc >= baseline_auc - 0.03


def test_deletion_risk_is_deterministic_and_ignores_future_data(spark, sample_data):
    log_df = customer_log(spark, f"{sample_data}/sf0.01")
    cutoff = datetime(2024, 2, 10)
    pre_cutoff_df = log_df.where(
        F.col("created_at") < timestamp_literal(cutoff)
    ).repartition(5)
    full_scores_df, pre_cutoff_scores_df = (
        deletion_risk_scores(
            df, ["id"], email_tld(F.col("email")), cutoff, timedelta(20)
        )
        for df in (log_df, pre_cutoff_df)
    )
    assert_same_rows(full_scores_df, pre_cutoff_scores_df)


@pytest.mark.parametrize("minute", [0, 15])
def test_deletion_risk_is_uniform_without_positive_labels(spark, minute):
    log_df = make_change_log(
        spark, ("c", 1, minute, "a@x.test"), ("c", 2, minute, None)
    )
    scores_df = deletion_risk_scores(
        log_df, ["id"], F.col("email"), at(20), timedelta(minutes=10)
    )
    first_risk, second_risk = (row.risk for row in scores_df.collect())
    assert 0 < first_risk == second_risk < 1


def test_volume_forecast_outperforms_previous_month_mean(spark, sample_data):
    data_dir = f"{sample_data}/sf0.1"
    january_filter = (
        "created_at >= '2024-01-01 00:00:00Z' AND created_at < '2024-02-01 00:00:00Z'"
    )
    log_df = (
        customer_log(spark, data_dir)
        .where(january_filter)
        .where("op IN ('c', 'u', 'd')")
    )
    hourly_mean = log_df.distinct().count() / (31 * 24)
    hourly_rows = insights.change_volume_anomalies(spark, data_dir).collect()
    total_abs_error = sum(abs(row.observed - row.expected) for row in hourly_rows)
    assert total_abs_error < 0.5 * sum(
        abs(row.observed - hourly_mean) for row in hourly_rows
    )


def test_flags_spike_and_empty_hour_without_affecting_baseline(spark):
    volumes = {hour: 30 if hour % 24 == 9 else 1 for hour in range(4 * 168)}
    spike_hour, empty_hour = 3 * 168 + 2, 3 * 168 + 9
    volumes |= {spike_hour: 40, empty_hour: 0}
    updates = [
        ("u", key, 60 * hour, None)
        for hour, volume in volumes.items()
        for key in range(volume)
    ]
    log_df = make_change_log(spark, *updates)
    hourly_rows = to_dicts(
        change_volume_anomalies(
            log_df, at(0), at(3 * MINUTES_PER_WEEK), at(4 * MINUTES_PER_WEEK)
        )
    )
    anomalies = [row for row in hourly_rows if row["is_anomaly"]]
    assert_same_rows(
        anomalies,
        [(at(60 * spike_hour), 40, 1.0, True), (at(60 * empty_hour), 0, 30.0, True)],
    )
