"""Compare generic operators to brute-force results on random data with hot keys, ties and nulls."""

import datetime as dt
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, desc, when

from playlytics.operators.itemsets import frequent_itemsets
from playlytics.operators.ranking import top_n_per_group
from playlytics.operators.runs import merge_into_runs
from playlytics.operators.similar_sets import similar_sets
from playlytics.operators.skew import find_hot_keys, join_per_key
from playlytics.operators.timelines import SlicedTimelines, Timelines
from playlytics.sources.literals import literal_rows
from tests.support import (
    utc_timestamp,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def timestamp_at_offset(seconds: float) -> dt.datetime:
    return utc_timestamp("23:50") + dt.timedelta(seconds=seconds)


def create_membership_df(spark, groups: list[set[int]]):
    rows = [(group_id, item) for group_id, items in enumerate(groups) for item in items]
    return literal_rows(spark, rows, "group int, item int")


def generate_random_groups(sizes: list[int], items: int) -> list[set[int]]:
    rng = random.Random(len(sizes))
    return [set(rng.sample(range(items), size)) for size in sizes]


def create_skewed_df(spark, rows: int = 60_000):
    """Return a DataFrame where a third of the rows have key 0 and all other keys are unique."""
    row_id = col("id")
    key = when(row_id % 3 > 0, row_id).otherwise(0)
    return spark.range(rows, numPartitions=8).withColumn("key", key)


def test_find_hot_keys_flags_only_skewed_keys(spark):
    df = create_skewed_df(spark)
    assert find_hot_keys(df, ["id"]) is None
    hot_df = df.filter(find_hot_keys(df, ["key"]))
    assert hot_df.filter("key = 0").count() == 20_000
    assert hot_df.count() < 21_000


def test_join_to_aggregate_uses_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    df = create_skewed_df(spark)
    with settings(spark, skew_join_conf):
        joined_df = join_per_key(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.toArrow()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_top_n_is_limited_before_the_shuffle(spark):
    top_df = top_n_per_group(create_skewed_df(spark), ["key"], [desc("id")], 2)
    assert "Partial" in get_physical_plan(top_df)
    assert collect_sorted_rows(top_df.filter("key = 0"), "position", "id") == [
        (1, 59_997),
        (2, 59_994),
    ]


@pytest.mark.parametrize("kind", [Timelines, SlicedTimelines])
@pytest.mark.parametrize("side", ["next", "previous"])
def test_lead_and_lag_match_in_memory_sort(spark, kind, side):
    rng = random.Random(1)
    times = [None, *(timestamp_at_offset(rng.expovariate(1 / 300)) for _ in range(150))]
    events = [
        (rng.choice([1, 1, 2, None]), rng.choice(times), rng.choice([None, 1, 2]))
        for _ in range(600)
    ]
    events += [events[0]] * 300 + [(3, timestamp_at_offset(0), 1)]
    rng.shuffle(events)
    expected = Counter()
    for key in (1, 2, 3, None):
        timeline = [(ts, step) for k, ts, step in events if k == key]
        timeline.sort(
            key=lambda row: [(value is None, value) for value in row],
            reverse=side != "next",
        )
        expected.update(
            (key, *row, adjacent)
            for row, adjacent in zip(timeline, [*timeline[1:], None])
        )

    df = literal_rows(spark, events, "key int, ts timestamp, step int")
    result_df = getattr(kind(["key"], has_copies=True), f"with_{side}")(
        df, ["ts", "step"]
    )
    assert expected == Counter(
        (row["key"], row["ts"], row["step"], row[side] and tuple(row[side].values()))
        for row in result_df.toArrow().to_pylist()
    )


@pytest.mark.parametrize("kind", [Timelines, SlicedTimelines])
def test_running_sum_accumulates_across_time_slices(spark, kind):
    values = [random.Random(seed).randint(-5, 9) for seed in range(300)]
    events = [
        (key, timestamp_at_offset(7 * i), value)
        for key in (1, 2)
        for i, value in enumerate(values)
    ]
    df = literal_rows(spark, events, "key int, ts timestamp, value int")
    result_df = kind(["key"]).with_running_sum(df, "total", col("value"), "ts")
    totals = [
        total for _, _, total in collect_sorted_rows(result_df, "key", "ts", "total")
    ]
    assert totals == list(accumulate(values)) * 2


def test_intervals_merge_when_overlapping_or_within_max_gap(spark):
    intervals = [
        (0, 500),
        (100, 110),
        (560, 560),
        (620.001, 621),
        (681, 681),
        (681, 700),
    ]
    rows = [
        (1, timestamp_at_offset(a), timestamp_at_offset(b), 1) for a, b in intervals
    ] + [(2, timestamp_at_offset(590), timestamp_at_offset(590), 1)]
    schema = "key int, started timestamp, ended timestamp, events int"
    assert collect_sorted_rows(
        merge_into_runs(literal_rows(spark, rows, schema), ["key"], 60, ["events"])
    ) == [
        (1, timestamp_at_offset(0), timestamp_at_offset(560), 3),
        (1, timestamp_at_offset(620.001), timestamp_at_offset(700), 3),
        (2, timestamp_at_offset(590), timestamp_at_offset(590), 1),
    ]


def test_frequent_itemsets_match_brute_force_counts(spark):
    baskets = generate_random_groups([20, 20, *[1, 3, 6, 9] * 12], items=20)
    counts = Counter(
        subset
        for items in baskets
        for size in range(1, 5)
        for subset in combinations(sorted(items), size)
    )
    itemsets_df = frequent_itemsets(
        create_membership_df(spark, baskets), 3, Fraction(1, 10), max_size=4
    )
    assert collect_sorted_rows(itemsets_df) == sorted(
        (list(s), n, n / 50) for s, n in counts.items() if n >= 5
    )


def test_similar_sets_finds_pairs_exactly_at_jaccard_threshold(spark):
    starts = [start + shift for start in range(0, 4000, 20) for shift in (0, 2, 5)]
    sets = [set(range(start, start + 6)) for start in starts]
    elements = create_membership_df(spark, [*sets, {-1}, {-1}]).toDF(
        "set_id", "element"
    )
    actual = set(
        collect_sorted_rows(similar_sets(elements.union(elements), 0.5, min_size=2))
    )
    assert actual <= {(set_id, set_id + 1, 4, 0.5) for set_id in range(0, 600, 3)}
    assert len(actual) >= 0.96 * 200


def test_duplicate_sets_match_each_other_and_similar_sets(spark):
    sets = [set(range(10)), set(range(9)), set(range(10))] * 150
    pairs_df = similar_sets(
        create_membership_df(spark, sets).toDF("set_id", "element"), 0.5
    )
    assert collect_sorted_rows(pairs_df) == [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    ]
