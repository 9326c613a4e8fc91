"""Tests for source mixing: per-source targets, sampling and schedule order."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from playlytics.llm import queries
from playlytics.llm.mixing import cyclic_weights, apply_mix, plan_mix
from playlytics.llm.tables import read_table
from playlytics.sources.literals import literal_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of
from tests.support import get_physical_plan, collect_sorted_rows, settings

SCHEMA = "doc_id long, source string, text string"


def expected_targets(sizes: Counter) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([5, 2, 1])))
    capped = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(plan_df, rows: list[tuple]) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(words_of(text))
    targets = expected_targets(sizes)
    actual = collect_sorted_rows(
        plan_df, "doc_id", "size", "source_size", "target", "taken"
    )
    for (doc_id, source, text), (*metadata, word_count) in zip(
        rows, actual, strict=True
    ):
        size = len(words_of(text))
        assert metadata == [doc_id, size, sizes[source], pytest.approx(targets[source])]
        assert 0 <= word_count <= 2 * size
        sampled_words[source] += word_count
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_query_meets_source_targets_without_python_udfs(spark, usual):
    plan_df = queries.source_mix(spark, usual)
    rows = collect_sorted_rows(
        read_table(spark, usual, "documents"), "doc_id", "source", "text"
    )
    assert_meets_targets(plan_df, rows)
    assert not any(
        operator in get_physical_plan(plan_df)
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_edge_case_inputs_meet_targets_regardless_of_partitioning(spark):
    sources = itertools.cycle(["hot", None, "hot", "", "Z", "￿", "\U00010000"])
    texts = [
        *EDGE_CASE_TEXTS,
        *("word " * (i % 50) for i in range(300)),
        "long " * 100_000,
    ]
    rows = [*zip(itertools.count(), sources, texts), (999, "wordless", None)]
    input_df = literal_rows(spark, rows, SCHEMA)
    mix = queries.training_mix(input_df)
    assert_meets_targets(mix.documents, rows)
    schedule = collect_sorted_rows(mix.schedule)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(queries.training_mix(input_df.repartition(5)).schedule)
            == schedule
        )


def test_schedule_interleaves_full_blocks_in_proportion_to_weights(spark):
    rows = [(doc_id, "abc"[doc_id % 3], "w " * (doc_id % 41)) for doc_id in range(900)]
    mix = plan_mix(
        literal_rows(spark, rows, SCHEMA), cyclic_weights(5, 2, 1), block_words=10
    )
    slot_sizes, slot_sources = Counter(), {}
    for slot, offset, source, word_count in collect_sorted_rows(
        mix.schedule, "slot", "place", "source", "words"
    ):
        assert (offset, slot_sources.setdefault(slot, source)) == (
            slot_sizes[slot],
            source,
        )
        slot_sizes[slot] += word_count
    assert list(slot_sources) == list(range(len(slot_sources)))
    assert sum(word_count != 10 for word_count in slot_sizes.values()) <= 3
    for source, share in zip("abc", (5 / 8, 2 / 8, 1 / 8)):
        deviation = np.cumsum(
            [(slot_source == source) - share for slot_source in slot_sources.values()]
        )
        assert np.ptp(deviation) < 6


def test_apply_mix_repeats_or_drops_whole_documents(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "p q r s"),
        (3, "b", "no"),
        (4, "a", None),
    ]
    input_df = literal_rows(spark, rows, SCHEMA)
    mix = plan_mix(input_df, when(col("source") == "b", 0).otherwise(1), volume=9)
    assert (
        collect_sorted_rows(apply_mix(input_df, mix)) == [rows[0]] * 4 + [rows[2]] * 2
    )
