"""Frequent itemset mining with a maximum itemset size.

MLlib's FP-growth cannot limit itemset size, so a few similar baskets of fifty items would make it
enumerate 2**50 itemsets. This module uses a level-wise search that stops at the size limit.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    try_divide,
)

from playlytics.operators.combine import union_all
from playlytics.operators.skew import shuffle_tasks
from playlytics.session import checkpoint


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, min_support: Fraction, max_size: int
) -> DataFrame:
    """Find all frequent itemsets with up to ``max_size`` items.

    Args:
        basket_items: Distinct, non-null rows of ``group`` (the basket ID) and ``item``. Scanned
            multiple times.
        min_baskets: Minimum number of baskets that must contain an itemset.
        min_support: Minimum fraction of baskets that must contain an itemset.
        max_size: Maximum itemset size.

    Returns:
        One row per itemset, with the sorted array ``items``, the number of ``baskets`` that
        contain it, and its ``support``.

    Infrequent items are pruned before a basket is aggregated into an array, which bounds its
    length by the mean basket size divided by ``min_support``. An itemset is then only extended
    with the last items of other frequent itemsets that have the same prefix.
    """
    basket_count = basket_items.select("group").distinct().count()
    min_count = max(min_baskets, math.ceil(basket_count * min_support))
    empty_prefix = array().cast(
        f"array<{basket_items.schema['item'].dataType.simpleString()}>"
    )
    occurrences = basket_items.withColumn("prefix", empty_prefix)
    levels = []
    for size in range(1, max_size + 1):
        counts = occurrences.groupBy("prefix", "item").agg(count("*").alias("baskets"))
        frequent = checkpoint(counts.filter(col("baskets") >= min_count))
        levels.append(frequent)
        if size < max_size:
            occurrences = _extend_itemsets(
                occurrences.join(frequent, ["prefix", "item"], "left_semi")
            )
    return union_all(levels).select(
        array_append("prefix", col("item")).alias("items"),
        "baskets",
        try_divide("baskets", lit(basket_count)).alias("support"),
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate next-level candidates by pairing itemsets with the same basket and prefix."""
    items_by_prefix = (
        occurrences.repartition(
            shuffle_tasks(occurrences.sparkSession), "group", "prefix"
        )
        .groupBy("group", "prefix")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(F.size("items") > 1)
    )
    return (
        checkpoint(items_by_prefix)
        .select("*", posexplode("items").alias("index", "last"))
        .select(
            "group",
            array_append("prefix", col("last")).alias("prefix"),
            F.slice("items", col("index") + 2, F.size("items")).alias("later"),
        )
        .select("group", "prefix", explode("later").alias("item"))
    )
