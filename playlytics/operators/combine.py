"""DataFrame union helpers."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playlytics.topics import TOPICS, Topic


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_topics(
    build_df: Callable[[Topic], DataFrame], label: str = "topic"
) -> DataFrame:
    """Union ``build_df(topic)`` for all topics, prepending the topic name as column ``label``."""
    return union_all(
        build_df(topic).select(lit(topic.name).alias(label), "*") for topic in TOPICS
    )
