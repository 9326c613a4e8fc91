"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from playlytics.llm import queries
from playlytics.llm.dedup import setsketch
from playlytics.llm.dedup.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from playlytics.operators import skew
from playlytics.sources.literals import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    connected_components,
    random_words,
    words_of,
)
from tests.support import assert_results_equal, collect_sorted_rows, run_sql, settings


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    roots = connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def replace_random_words(words: list[str], count: int, rng: random.Random) -> list[str]:
    indices = rng.sample(range(len(words)), count)
    return [
        f"new{rng.random()}" if i in indices else word for i, word in enumerate(words)
    ]


def sketches(*sets: np.ndarray) -> np.ndarray:
    return setsketch.build_sketches(
        np.concatenate(sets), np.array([len(elements) for elements in sets]), 252
    )


def test_union_sketch_equals_elementwise_max_of_sketches():
    elements = np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)
    singleton, left, right, union = sketches(
        elements[:1], elements[1:2000], elements[900:], elements
    )
    assert (np.maximum.reduce([singleton, left, right]) == union).all()


@pytest.mark.parametrize(
    "shared, only_left, only_right", [(8, 1, 1), (400, 100, 0), (250, 150, 100)]
)
def test_likelihood_estimates_jaccard_similarity_and_keeps_pairs_at_threshold(
    shared, only_left, only_right
):
    union_size = shared + only_left + only_right
    unions = np.random.default_rng(1).integers(
        2**64, size=(300, union_size), dtype=np.uint64
    )
    left = sketches(*unions[:, : shared + only_left])
    right = sketches(*unions[:, only_left:])
    sizes = np.full(300, shared + only_left), np.full(300, shared + only_right)
    likelihood = setsketch.JointLikelihood(left, right, *sizes)
    assert likelihood.best_similarity().mean() == pytest.approx(
        shared / union_size, abs=0.01
    )
    assert (likelihood.allows(0.8) == (shared / union_size >= 0.8)).all()


@pytest.mark.parametrize("size, block_documents", [(2, 16), (5, 512)])
def test_dense_clusters_chains_and_edge_cases_match_brute_force(
    spark, size, block_documents
):
    rng = random.Random(size)
    base_doc = random_words(1, 150)
    long_doc = random_words(2, 200_000)
    variants = [
        replace_random_words(base_doc, rng.randint(0, 30 // size), rng)
        for _ in range(200)
    ]
    chain = itertools.accumulate(
        range(30),
        lambda words, _: replace_random_words(words, 2, rng),
        initial=random_words(3, 120),
    )
    numbers = [str(number) for number in range(size + 10)]
    at_threshold = [numbers[:-3], numbers[:-1], [*numbers[4:], "a", "b"]]
    word_lists = [
        *variants,
        *chain,
        *at_threshold,
        *[random_words(4, 40)] * 150,
        long_doc,
        replace_random_words(long_doc, 99, rng),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    config = SimilarityConfig(shingle_words=size, block_documents=block_documents)
    clusters_df = near_duplicate_classes(documents(spark, texts), config)
    assert collect_sorted_rows(clusters_df) == brute_force_near_duplicates(texts, size)


def test_clusters_match_brute_force_with_broadcast_disabled(spark, monkeypatch):
    rng = random.Random(0)
    texts = [
        " ".join(replace_random_words(random_words(i % 9, 150), i % 6, rng))
        for i in range(90)
    ]
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_sorted_rows(
            near_duplicate_classes(documents(spark, texts))
        ) == brute_force_near_duplicates(texts, 5)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "a b", "x"),
        (1, "A  b", "y"),
        (1, "A  b", "y"),
        (3, None, None),
        (None, "a b", "z"),
    ]
    deduped_df = drop_near_duplicates(
        literal_rows(spark, rows, "doc_id long, text string, kept string")
    )
    assert collect_sorted_rows(deduped_df) == [
        (1, "A  b", "y"),
        (3, None, None),
        (None, "a b", "z"),
    ]


def test_query_matches_reference_sql_despite_executor_loss(
    spark, usual, losing_executors
):
    clusters_df = queries.near_duplicate_documents(spark, usual)
    assert_results_equal(
        clusters_df, run_sql(usual, "SELECT * FROM near_duplicate_documents")
    )
