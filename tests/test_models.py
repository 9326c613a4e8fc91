"""Evaluate the models on holdout weeks and check that holdout data does not leak into training."""

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from playlytics.expected_sql import has_expected_sql
from playlytics.functions import utc
from playlytics.models import churn, forecast, queries, segments, skips
from playlytics.models.queries import CORE_CUTOFF, STAGE_CUTOFF
from playlytics.reports import QUERIES
from playlytics.sources.dataset import Dataset
from playlytics.topics import LISTENS
from tests.support import utc_timestamp, core, collect_sorted_rows, run_sql, staged


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_predictions(
    actual_df, expected_df, *key_columns: str, column: str = "probability"
):
    actual = collect_sorted_rows(actual_df, *key_columns, column)
    expected = collect_sorted_rows(expected_df, *key_columns, column)
    assert actual and [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-6
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_expected_sql(name)]
)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert collect_sorted_rows(QUERIES[name](spark, empty)) == []


def test_churn_is_predicted_on_holdout_week(spark, large):
    cutoff = f"TIMESTAMPTZ '{STAGE_CUTOFF}'"
    labels_sql = f"""
        SELECT userId, count(*) FILTER (ts < {cutoff}) AS recent, max(ts) < {cutoff}
        FROM stage_listens
        WHERE userId IS NOT NULL
          AND ts >= {cutoff} - INTERVAL 14 DAY AND ts < {cutoff} + INTERVAL 7 DAY
        GROUP BY userId HAVING recent > 0
    """
    predictions_df = queries.churn_prediction(spark, large)
    assert collect_sorted_rows(
        predictions_df.drop("probability")
    ) == collect_sorted_rows(run_sql(large, labels_sql))
    predictions_pdf = to_pandas(predictions_df)
    assert compute_roc_auc(predictions_pdf.churned, predictions_pdf.probability) >= 0.72
    assert predictions_pdf.probability.mean() == pytest.approx(
        predictions_pdf.churned.mean(), abs=0.05
    )


def test_churn_prediction_does_not_use_future_data(spark, hostile):
    listens = Dataset(spark, hostile).staged(LISTENS)
    pre_cutoff_df = listens.where(col("ts") < utc.midnight(STAGE_CUTOFF))
    predictions = (
        churn.predict_churn(df, STAGE_CUTOFF) for df in (listens, pre_cutoff_df)
    )
    assert_same_predictions(*predictions, "userId")


def test_churn_probability_is_one_half_without_training_data(spark):
    listens = staged(spark, LISTENS, [{"userId": 1, "ts": utc_timestamp("2024-03-22")}])
    assert collect_sorted_rows(churn.predict_churn(listens, STAGE_CUTOFF)) == [
        (1, 1, True, 0.5)
    ]


def test_skips_are_predicted_on_holdout_week(spark, large):
    labels_sql = f"""
        SELECT sk, event_ts, username, artist, song, listen_duration / song_duration <= 0.3
        FROM core_listens
        WHERE event_ts >= '{CORE_CUTOFF}' AND listen_duration IS NOT NULL AND song_duration > 0
    """
    predictions_df = queries.skip_prediction(spark, large)
    assert collect_sorted_rows(
        predictions_df.drop("probability")
    ) == collect_sorted_rows(run_sql(large, labels_sql))
    predictions_pdf = to_pandas(predictions_df)
    assert compute_roc_auc(predictions_pdf.skipped, predictions_pdf.probability) >= 0.7
    assert predictions_pdf.probability.mean() == pytest.approx(
        predictions_pdf.skipped.mean(), abs=0.03
    )


def test_skip_prediction_has_no_label_leakage(spark, hostile):
    listens = Dataset(spark, hostile).core(LISTENS)
    is_pre_cutoff = (col("event_ts") < utc.midnight(CORE_CUTOFF)).cast("int")
    masked_df = listens.withColumn(
        "listen_duration", col("listen_duration") * is_pre_cutoff
    )
    predictions = [skips.predict_skips(df, CORE_CUTOFF) for df in (listens, masked_df)]
    assert_same_predictions(*predictions, "sk", "username", "artist", "song")
    assert to_pandas(predictions[0]).probability.between(0, 1).all()


@pytest.mark.parametrize("dataset", ["usual", "large", "hostile"])
def test_segments_have_correct_listening_shares_and_compact_clusters(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    share_exprs = ", ".join(
        f"avg((hour(event_ts) // 4 = {bucket})::INT)" for bucket in range(6)
    )
    features_sql = f"""
        SELECT username, count(*), {share_exprs} FROM core_listens
        WHERE username IS NOT NULL AND event_ts IS NOT NULL GROUP BY username
    """
    actual = collect_sorted_rows(queries.listener_segments(spark, data_dir))
    expected = collect_sorted_rows(run_sql(data_dir, features_sql))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    shares = np.array([row[2:8] for row in actual])
    segment_ids = np.array([row[8] for row in actual])
    assert shares == pytest.approx(np.array([row[2:] for row in expected]))
    assert set(segment_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [shares[segment_ids == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segment_ids) >= 0.98
    assert ((shares - centroids[segment_ids]) ** 2).sum() <= 0.6 * shares.var(
        axis=0
    ).sum() * len(shares)


def test_listeners_with_identical_features_share_a_segment(spark):
    listens = core(spark, LISTENS, [{"username": name} for name in "aab"])
    assert (
        collect_sorted_rows(segments.listener_segments(listens), "share_12", "segment")
        == [(1.0, 0)] * 2
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large):
    hourly_counts_sql = """
        SELECT 'US-' || state, date_trunc('hour', event_ts), count(*) FROM counted_streams
        WHERE state IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
    """
    observed = Counter(
        {
            row[:2]: row[2]
            for row in collect_sorted_rows(run_sql(large, hourly_counts_sql))
        }
    )
    forecast_rows = collect_sorted_rows(queries.hourly_streams_forecast(spark, large))
    states = sorted({state for state, hour in observed if hour.date() < CORE_CUTOFF})
    forecast_hours = [
        utc_timestamp(f"{CORE_CUTOFF}") + dt.timedelta(hours=offset)
        for offset in range(168)
    ]
    assert [row[:3] for row in forecast_rows] == [
        (s, h, observed[s, h]) for s in states for h in forecast_hours
    ]
    streams, predicted = np.array([row[2:] for row in forecast_rows]).T
    baseline = np.array(
        [
            observed[state, hour - dt.timedelta(days=7)]
            for state, hour, *_ in forecast_rows
        ]
    )
    assert predicted.min() >= 0
    assert ((predicted - streams) ** 2).sum() <= 0.7 * ((baseline - streams) ** 2).sum()
    assert predicted.sum() == pytest.approx(streams.sum(), rel=0.15)


def test_forecast_does_not_use_future_data(spark, hostile):
    listens = Dataset(spark, hostile).core(LISTENS)
    pre_cutoff_df = listens.where(col("event_ts") < utc.midnight(CORE_CUTOFF))
    predictions = (
        forecast.forecast_hourly_streams(df, CORE_CUTOFF)
        for df in (listens, pre_cutoff_df)
    )
    assert_same_predictions(*predictions, "state_code", "hour_start", column="forecast")
