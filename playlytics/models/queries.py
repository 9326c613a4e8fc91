"""Model queries over a dataset. Events on or after a cutoff are held out from training."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playlytics.models import churn, forecast, music_graph, segments, skips
from playlytics.sources.dataset import Dataset
from playlytics.topics import LISTENS

STAGE_CUTOFF = dt.date(2024, 3, 23)
CORE_CUTOFF = dt.date(2024, 2, 22)


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's PageRank on the graph of song transitions within sessions."""
    return music_graph.song_pagerank(Dataset(spark, data_dir).staged(LISTENS))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect genre-like artist communities from session co-occurrence."""
    return music_graph.artist_communities(Dataset(spark, data_dir).staged(LISTENS))


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: dt.date = STAGE_CUTOFF
) -> DataFrame:
    """Predict each recently active account's probability of not listening in the coming week."""
    return churn.predict_churn(Dataset(spark, data_dir).staged(LISTENS), cutoff)


def skip_prediction(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CORE_CUTOFF
) -> DataFrame:
    """Predict each held-out listen's probability of being skipped before it counts as a stream."""
    return skips.predict_skips(Dataset(spark, data_dir).core(LISTENS), cutoff)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by time-of-day listening pattern."""
    return segments.listener_segments(Dataset(spark, data_dir).core(LISTENS))


def hourly_streams_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CORE_CUTOFF
) -> DataFrame:
    """Return forecast and actual hourly streams per state for the week starting at the cutoff."""
    return forecast.forecast_hourly_streams(
        Dataset(spark, data_dir).core(LISTENS), cutoff
    )
