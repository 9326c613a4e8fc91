"""Tests for quality rules: exact counts, tokenizer fertility metrics and filtering decisions."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from playlytics.llm import queries
from playlytics.llm.quality import evaluate_quality, compute_text_metrics
from playlytics.llm.tables import read_table
from playlytics.llm.tokens.vocabularies import vocabulary_path
from playlytics.sources.literals import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    random_words,
    words_of,
)
from tests.support import collect_sorted_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture
def pieces() -> list[str]:
    return [vocabulary_path(queries.PIECE_VOCABULARY)]


def brute_force_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    chars = "".join(words)
    symbol_count = sum(map(chars.count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        len(chars),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts_match_brute_force_for_edge_case_repetitive_and_long_texts(
    spark, pieces
):
    rng, fragments = random.Random(0), ["a", "é#", " ", " ", "\n", "\r\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, " ".join(random_words(0, 400_000))]
    quality_df = evaluate_quality(documents(spark, texts), pieces)
    assert collect_sorted_rows(quality_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *brute_force_counts(t)) for n, t in enumerate(texts)
    ]
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_metrics_match_sentencepiece_tokenization(spark, pieces):
    text = "Привет, мир и мир 🧬 and"
    tokenizer = SentencePieceProcessor(pieces[0])
    ids = tokenizer.encode(text)
    entropy = -sum(
        n / len(ids) * math.log(n / len(ids), len(ids)) for n in Counter(ids).values()
    )
    row = compute_text_metrics(documents(spark, [text]), pieces).first()
    assert row.script == "Cyrillic"
    assert row.chars_per_token == pytest.approx(len(text.replace(" ", "")) / len(ids))
    assert row.byte_fallback_share == pytest.approx(4 / len(ids))
    assert row.token_entropy == pytest.approx(entropy)


def test_text_is_evaluated_against_its_language_or_script_baseline(spark, pieces):
    # The garbled texts are synthetic test data.
    rng = random.Random(0)
    greek = " ".join(random_words(0, 99, "κα λο μι νε σου τα ρι πο βε δη γυ φω"))
    garbled = [
        " ".join(rng.randbytes(6).hex() for _ in range(99)),
        " ".join(
            word + chr(rng.randint(0x13000, 0x13400)) for word in random_words(1, 99)
        ),
        " | | ".join(random_words(2, 99)),
    ]
    baseline_rows = [(" ".join(random_words(seed, 99)), "xx") for seed in range(40)]
    rows = [
        *baseline_rows,
        (greek, None),
        (greek, "el"),
        (greek, "xx"),
        *((text, "xx") for text in garbled),
    ]
    rows_with_ids = ((doc_id, *row) for doc_id, row in enumerate(rows))
    quality_df = evaluate_quality(
        literal_rows(spark, rows_with_ids, "doc_id long, text string, lang string"),
        pieces,
    )
    assert collect_in_id_order(quality_df, "kept") == [True] * 42 + [False] * 4


def test_query_returns_exact_counts_and_filters_low_quality_documents(spark, usual):
    quality_df = queries.document_quality(spark, usual).join(
        read_table(spark, usual, "documents"), "doc_id"
    )
    rows = quality_df.join(
        read_table(spark, usual, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS) == brute_force_counts(row.text)
        for row in rows
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        > 0.99
    )
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.15
