"""Tests for passage deduplication against a brute-force lookup of all word windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from playlytics.llm import queries
from playlytics.llm.dedup import passages
from playlytics.sources.literals import literal_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, words_of
from tests.support import assert_results_equal, collect_sorted_rows, run_sql


def brute_force_passage_dedup(texts: list[str | None], size: int) -> list[tuple]:
    seen, results = set(), []
    for words in map(words_of, texts):
        windows = [
            tuple(words[start : start + size]) for start in range(len(words) - size + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(size)
        }
        results.append(
            (
                [w for i, w in enumerate(words) if i not in removed],
                len(words),
                len(removed),
            )
        )
        seen.update(windows)
    return results


@pytest.mark.parametrize("size, bucket_windows", [(13, 2**18), (13, 500), (2, 5000)])
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, size, bucket_windows
):
    rng = random.Random(0)
    shared = random_words(0, 60)
    long_doc = random_words(1, 200_000)
    excerpts = [shared[rng.randint(0, 20) : rng.randint(25, 60)] for _ in range(290)]
    overlapping_docs = [
        random_words(n, n % 20) + excerpt + random_words(1000 + n, 9)
        for n, excerpt in enumerate(excerpts, 10)
    ]
    repetitive_docs = [rng.choices("ab", k=400) for _ in range(5)] + [
        ["la"] * 12,
        ["la"] * 99,
    ] * 2
    word_lists = [
        *overlapping_docs,
        *repetitive_docs,
        long_doc,
        long_doc[150_000:150_100],
        random_words(2, 20) * 3,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists),
        *EDGE_CASE_TEXTS,
    ]
    deduped_df = passages.remove_repeated_passages(
        documents(spark, texts).repartition(3), size, bucket_windows
    )
    actual = [
        (words_of(text), total, removed)
        for _, text, total, removed in collect_sorted_rows(deduped_df)
    ]
    assert actual == brute_force_passage_dedup(texts, size)


def test_preserves_whitespace_and_documents_with_tied_or_null_ids(spark):
    rows = [
        (1, " a b  c "),
        (1, " a b  c "),
        (2, "x\n\ny a\tb c z\nA b c"),
        (3, None),
        (None, "a b c"),
    ]
    deduped_df = passages.remove_repeated_passages(
        literal_rows(spark, rows, "doc_id int, text string"), 3
    )
    assert collect_sorted_rows(deduped_df) == [
        (1, " a b  c ", 3, 0),
        (1, " a b  c ", 3, 0),
        (2, "x\n\ny z\nA b c", 9, 3),
        (3, None, 0, 0),
        (None, "a b c", 3, 0),
    ]


def test_phrase_in_every_window_does_not_cause_bucket_skew(spark):
    texts = [
        " the very same phrase ".join(random_words(seed, 100)) for seed in range(100)
    ]
    partitioner = passages._build_partitioner(
        documents(spark, texts), 13, bucket_windows=1000
    )
    buckets, origins, _ = partitioner.super_kmers(
        pa.record_batch({"doc_id": range(100), "text": texts})
    )
    assert np.bincount(buckets, origins["length"] - 12).max() < 1500


def test_query_matches_reference_sql_despite_executor_loss(
    spark, usual, losing_executors
):
    assert_results_equal(
        queries.repeated_passages(spark, usual),
        run_sql(usual, "SELECT * FROM repeated_passages"),
    )
