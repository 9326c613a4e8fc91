"""Churn prediction: identify recently active accounts that will not listen in the coming week."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_and,
    ceil,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    try_divide,
    when,
)

from playlytics.functions import utc
from playlytics.functions.nulls import all_not_null
from playlytics.session import checkpoint_with_metrics

LOOKBACK = dt.timedelta(days=14)
HORIZON = dt.timedelta(days=7)


def churn_examples(staged_listens: DataFrame, cutoff: dt.date) -> DataFrame:
    """Build features and labels for accounts that listened in the two weeks before ``cutoff``.

    ``recent_listens`` and the ``features`` array use only that lookback window. The ``churned``
    label is true if the account has no listens in the week starting at the cutoff.
    """
    ts = col("ts")
    is_past = ts < utc.midnight(cutoff)
    days_ago = when(is_past, utc.seconds_between(ts, utc.midnight(cutoff)) / utc.DAY)
    active_days = bit_count(bit_or(F.pow(2, ceil(days_ago)).cast("long")))
    paid_share = try_divide(
        count_if(is_past & (col("level") == "paid")), count_if(is_past)
    )
    features = [
        log1p(count_if(is_past)),
        log1p(active_days),
        F.min(days_ago),
        paid_share,
    ]
    return (
        staged_listens.filter(all_not_null("userId"))
        .filter(
            (ts >= utc.midnight(cutoff - LOOKBACK))
            & (ts < utc.midnight(cutoff + HORIZON))
        )
        .groupBy("userId")
        .agg(
            count_if(is_past).alias("recent_listens"),
            bool_and(is_past).alias("churned"),
            array(*features).alias("features"),
        )
        .filter(col("recent_listens") > 0)
    )


def predict_churn(staged_listens: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return the churn ``probability`` and actual outcome per account active before ``cutoff``.

    Trains a logistic regression on examples from one week earlier, the latest cutoff whose labels
    are fully observed.
    """
    train_df, metrics = checkpoint_with_metrics(
        churn_examples(staged_listens, cutoff - HORIZON).select(
            array_to_vector("features").alias("features"),
            col("churned").cast("double").alias("label"),
        ),
        accounts=count("*"),
        churned=count_if(col("label") == 1),
    )
    test_df = churn_examples(staged_listens, cutoff)
    if 0 < metrics["churned"] < metrics["accounts"]:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        weights = model.coefficients.toArray().tolist()
        terms = (
            col("features")[index] * weight for index, weight in enumerate(weights)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        # The training set is empty or has a single class, so fall back to the smoothed base rate.
        probability = lit((metrics["churned"] + 1) / (metrics["accounts"] + 2))
    return test_df.select(
        "userId", "recent_listens", "churned", probability.alias("probability")
    )
