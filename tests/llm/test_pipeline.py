"""Tests for the corpus pipeline, using a synthetic corpus with one injected case per stage."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playlytics.llm.queries import WORD_VOCABULARY
from playlytics.llm.tokens.vocabularies import vocabulary_path
from playlytics.session import run_concurrently
from playlytics.sources.literals import literal_rows
from tests.llm.corpus import random_words, with_clashing_columns
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

CLEAN = {doc_id: " ".join(random_words(doc_id, 100)) for doc_id in range(60)}
TOXIC = {
    doc_id: " ".join([*random_words(doc_id, 50), "zorblax"])
    for doc_id in range(100, 140)
}
UNIQUE_PASSAGE = " ".join(random_words(200, 100))
INJECTED_TEXTS = {
    200: f"{UNIQUE_PASSAGE}\n{CLEAN[1]}",
    201: CLEAN[2].upper(),
    202: f"{CLEAN[3]} more",
    203: f"{CLEAN[4]} {CLEAN[5]}",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN | TOXIC | INJECTED_TEXTS
    rows = [
        (doc_id, text, "xx", "ab"[doc_id % 2], len(text))
        for doc_id, text in texts.items()
    ]
    literal_rows(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in texts if doc_id < 135]
    literal_rows(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_tokenized_output_reflects_all_stages(spark, corpus):
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_VOCABULARY))
    rows = corpus_pipeline.run(spark, corpus).collect()
    texts = CLEAN | {200: UNIQUE_PASSAGE}
    assert Counter(row.doc_id for row in rows) == {
        doc_id: 2 - doc_id % 2 for doc_id in texts
    }
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id]).ids
        assert (row.token_ids, row.n_tokens, row.n_chars) == (
            ids,
            len(ids),
            len(texts[row.doc_id]),
        )


@pytest.mark.parametrize(
    "name, ids",
    [
        ("toxicity", [1, 1, 2, 3, 4, 5, None]),
        ("near_dedup", [1, 3, 4, 5, None]),
        ("substring_dedup", [1, 1, 3, 4, 5, None]),
        ("source_mix", [1, 1, 1, 1, 2, 2, 5]),
        ("bpe_encode", [1, 1, 2, 3, 4, 5, None]),
    ],
)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, corpus, name, ids
):
    duplicates = [(doc_id, CLEAN[0], "xx", "a", None) for doc_id in (1, 1, 2)]
    rows = [
        *duplicates,
        (3, ""),
        (4, None),
        (5, " ".join(random_words(999, 100_000))),
        (None, None),
    ]
    input_df = with_clashing_columns(literal_rows(spark, rows, SCHEMA))
    stage = dict(corpus_pipeline.STAGES)[name]
    inputs = [input_df, input_df.limit(0)]
    result, empty_result = run_concurrently(
        spark, lambda docs: stage(spark, docs, corpus).toArrow(), inputs
    )
    assert collect_sorted_rows(result, "doc_id", "row") == [
        (doc_id, "clash") for doc_id in ids
    ]
    assert name == "bpe_encode" or result.column_names == input_df.columns
    assert (len(empty_result), empty_result.column_names) == (0, result.column_names)
