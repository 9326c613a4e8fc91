"""Predict whether a listen will be skipped before it counts as a stream.

The log-odds of a skip are the sum of an intercept, a listener effect and a song effect. With one
parameter per listener and per song, the model grows with the user base, so it is fitted with
aggregations and stored in DataFrames.
"""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, zeroifnull

from playlytics.functions import utc
from playlytics.functions.events import is_qualified
from playlytics.operators.plays import measured_plays
from playlytics.operators.skew import join_per_key

EFFECT_KEYS = (["username"], ["artist", "song"])

# Precision of the normal prior that shrinks rarely seen listeners and songs towards the base rate.
_SHRINKAGE = 3.0


def predict_skips(listens: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return listens from ``cutoff`` on with their ``skipped`` label and skip ``probability``.

    Only earlier listens are used for training. Unseen listeners and songs get a zero effect.
    """
    plays = measured_plays(listens).withColumn("skipped", ~is_qualified())
    is_training = col("event_ts") < utc.midnight(cutoff)
    total, skips = (
        plays.filter(is_training).agg(count("*"), count_if("skipped")).first()
    )
    plays = plays.withColumn(
        "log_odds", lit(math.log((skips + 1) / (total - skips + 1)))
    )
    train_df = plays.filter(is_training)
    test_df = plays.filter(~is_training)
    for key in EFFECT_KEYS:
        effects = _fit_effects(train_df, key)
        train_df = _add_effects(train_df, effects, key)
        test_df = _add_effects(test_df, effects, key)
    probability = _probability().alias("probability")
    return test_df.select(
        "sk", "event_ts", "username", "artist", "song", "skipped", probability
    )


def _probability() -> Column:
    return 1 / (1 + exp(-col("log_odds")))


def _fit_effects(train_df: DataFrame, key: list[str]) -> DataFrame:
    """Estimate each key's effect with one Newton step on the current model's residuals."""
    predicted = _probability()
    gradient = F.sum(col("skipped").cast("double") - predicted)
    fisher_info = F.sum(predicted * (1 - predicted))
    return train_df.groupBy(*key).agg(
        (gradient / (fisher_info + _SHRINKAGE)).alias("effect")
    )


def _add_effects(plays: DataFrame, effects: DataFrame, key: list[str]) -> DataFrame:
    joined = join_per_key(plays, effects, key, "left")
    return joined.withColumn("log_odds", col("log_odds") + zeroifnull("effect")).drop(
        "effect"
    )
