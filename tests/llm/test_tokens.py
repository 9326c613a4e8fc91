"""Tests for token encoding, decoding and counting against the reference tokenizer libraries."""

import hashlib
import itertools
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playlytics.llm import queries
from playlytics.llm.tables import read_table
from playlytics.llm.tokens import bpe
from playlytics.llm.tokens.automaton import TokenAutomaton
from playlytics.llm.tokens.counting import PieceCounter, count_tokens
from playlytics.llm.tokens.vocabularies import vocabulary_path
from playlytics.sources.literals import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    random_words,
)
from tests.support import get_physical_plan, collect_sorted_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"

TEXTS = [
    *EDGE_CASE_TEXTS,
    " ".join(random_words(0, 400_000)),
    "".join(random_words(1, 40_000)),
]
FRAGMENTS = [
    *" \n\t'.!1éßİΣ▁ ́",
    "  ",
    "the",
    "ing",
    "'s",
    "LL",
    "<|endoftext|>",
    "<s>",
]
TEXT_LISTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join), min_size=1
)


@cache
def codecs(name: str) -> tuple[bpe.Encoder, bpe.Decoder, Tokenizer]:
    path = vocabulary_path(name)
    return bpe.Encoder(path), bpe.Decoder(path), Tokenizer.from_file(path)


@cache
def counters() -> tuple[PieceCounter, SentencePieceProcessor]:
    return PieceCounter(vocabulary_path(PIECES)), SentencePieceProcessor(
        vocabulary_path(PIECES)
    )


def apply_bpe_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
    symbols = list(word)
    for pair in merges:
        for i in range(len(symbols)):
            if tuple(symbols[i : i + 2]) == pair:
                symbols[i : i + 2] = ["".join(pair)]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_automaton_matches_naive_bpe_on_short_words_with_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 7:
            tokens.append("".join(pair))
            merges.append(pair)
    merge_ids = [
        (tokens.index(a), tokens.index(b), tokens.index(a + b)) for a, b in merges
    ]
    automaton = TokenAutomaton(dict(enumerate(map(str.encode, tokens))), merge_ids, b"")
    words = [
        "".join(w)
        for size in range(1, 10)
        for w in itertools.product("ab", repeat=size)
    ]
    ids, offsets = automaton.encode(pa.array(words))
    actual = [
        [tokens[i] for i in ids[start:end]]
        for start, end in itertools.pairwise(offsets)
    ]
    assert actual == [apply_bpe_merges(word, merges) for word in words]


def test_automaton_rejects_out_of_order_merges_and_unknown_symbols():
    with pytest.raises(ValueError, match="one merge"):
        TokenAutomaton({0: b"a", 1: b"aa", 2: b"aaa"}, [(1, 0, 2), (0, 0, 1)], b"")
    with pytest.raises(ValueError, match="base symbol"):
        TokenAutomaton({0: b"a"}, [], b"").encode(pa.array(["a", "ab"]))


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=150, database=None)
@given(texts=TEXT_LISTS_STRATEGY)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    encoder, decoder, reference = codecs(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert decoder.decode(ids).to_pylist() == [
        reference.decode(token_ids, False) for token_ids in expected
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(texts=TEXT_LISTS_STRATEGY)
def test_token_counts_match_reference_tokenizer(texts):
    counter, reference = counters()
    assert counter.count_texts(pa.array(texts)).tolist() == [
        len(reference.encode(t)) for t in texts
    ]


def test_byte_level_round_trip_preserves_edge_case_and_long_texts(spark):
    path = vocabulary_path(BYTES)
    decoded_df = bpe.decode(bpe.encode(documents(spark, TEXTS), path), path)
    assert collect_in_id_order(decoded_df, "decoded") == [text or "" for text in TEXTS]
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_encodes_and_counts_edge_case_and_long_texts_without_truncation(spark):
    df = bpe.encode(documents(spark, TEXTS), vocabulary_path(WORDS))
    df = count_tokens(df, vocabulary_path(PIECES))
    word_tokenizer = codecs(WORDS)[2]
    piece_tokenizer = counters()[1]
    assert collect_sorted_rows(df, "doc_id", "token_ids", "n_tokens") == [
        (
            doc_id,
            word_tokenizer.encode(text or "").ids,
            len(piece_tokenizer.encode(text or "")),
        )
        for doc_id, text in enumerate(TEXTS)
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    id_lists = [None, [], [320, None, -1, 10**9, 321]]
    input_df = literal_rows(
        spark, enumerate(id_lists), "doc_id long, token_ids array<int>"
    )
    decoded_df = bpe.decode(input_df, vocabulary_path(WORDS))
    assert collect_in_id_order(decoded_df, "decoded") == ["", "", "a</w> b</w>"]


def test_malformed_bytes_count_as_replacement_characters(spark):
    # Synthetic test data with deliberately invalid UTF-8.
    input_df = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    counts_df = count_tokens(input_df, vocabulary_path(PIECES)).select("n_tokens")
    assert counts_df.first().n_tokens == len(counters()[1].encode("a�b"))


def test_queries_match_reference_tokenizers_for_every_document(spark, usual):
    word_tokenizer = codecs(WORDS)[2]
    piece_tokenizer = counters()[1]
    digests, counts = [], []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, usual, "documents"), "doc_id", "text"
    ):
        ids = word_tokenizer.encode(text).ids
        token_count = len(piece_tokenizer.encode(text))
        hash_inputs = (" ".join(map(str, ids)), word_tokenizer.decode(ids, False))
        digests.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(s.encode()).hexdigest() for s in hash_inputs),
            )
        )
        counts.append((doc_id, len(text.encode()), token_count, token_count > 4096))
    assert collect_sorted_rows(queries.bpe_round_trip(spark, usual)) == digests
    assert collect_sorted_rows(queries.token_counts(spark, usual)) == counts
