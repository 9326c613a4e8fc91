"""Listener segmentation by time-of-day listening pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, lit

from playlytics.functions import utc
from playlytics.functions.nulls import all_not_null
from playlytics.session import checkpoint_with_metrics

BLOCK_HOURS = 4


def listener_segments(listens: DataFrame, k: int = 4) -> DataFrame:
    """Return each listener's share of listens per four-hour block and their k-means ``segment``."""
    hour = utc.hour_of_day("event_ts")
    total = count("*")
    shares = {
        f"share_{start:02d}": count_if(hour.between(start, start + BLOCK_HOURS - 1))
        / total
        for start in range(0, 24, BLOCK_HOURS)
    }
    features = array(*shares)
    profiles, metrics = checkpoint_with_metrics(
        listens.filter(all_not_null("username", "event_ts"))
        .groupBy("username")
        .agg(
            total.alias("listens"),
            *(share.alias(name) for name, share in shares.items()),
        ),
        any_differ=F.min(features) != F.max(features),
    )
    if not metrics["any_differ"]:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(features))
    model = KMeans(k=k, predictionCol="segment", maxIter=50, tol=1e-3, seed=0).fit(
        features_df
    )
    return model.transform(features_df).drop("features")
