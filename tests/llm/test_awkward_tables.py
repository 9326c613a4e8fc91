"""Test that each operator handles empty tables, nulls, duplicates and column name collisions."""

import pytest
from pyspark.sql import DataFrame

from playlytics.llm import queries
from playlytics.llm.classify.language import fit_language_model, identify_language
from playlytics.llm.classify.toxicity import fit_toxicity_model, score_toxicity
from playlytics.llm.dedup.embeddings import embedding_classes
from playlytics.llm.dedup.near_copies import near_duplicate_classes
from playlytics.llm.dedup.passages import remove_repeated_passages
from playlytics.llm.html.extraction import extract_main_text
from playlytics.llm.quality import evaluate_quality
from playlytics.llm.tokens import bpe
from playlytics.llm.tokens.counting import count_tokens
from playlytics.llm.tokens.vocabularies import vocabulary_path
from playlytics.session import run_concurrently
from playlytics.sources.literals import literal_rows
from tests.llm.corpus import random_words, with_clashing_columns
from tests.support import collect_sorted_rows

SCHEMA = (
    "doc_id long, text string, lang string, source string, toxic int, html string, "
    "vec_id long, label int, embedding array<float>"
)


def round_trip(rows: DataFrame) -> DataFrame:
    path = vocabulary_path(queries.WORD_VOCABULARY)
    return bpe.decode(bpe.encode(rows, path), path)


OPERATORS = {
    "bpe": (round_trip, 5),
    "embeddings": (embedding_classes, 3),
    "language": (
        lambda rows: identify_language(rows, fit_language_model(rows, steps=5)),
        5,
    ),
    "toxicity": (lambda rows: score_toxicity(rows, fit_toxicity_model(rows, rows)), 5),
    "mixing": (lambda rows: queries.training_mix(rows).documents, 4),
    "html": (extract_main_text, 5),
    "counts": (
        lambda rows: count_tokens(rows, vocabulary_path(queries.PIECE_VOCABULARY)),
        5,
    ),
    "near copies": (near_duplicate_classes, 5),
    "passages": (remove_repeated_passages, 5),
    "quality": (
        lambda rows: evaluate_quality(
            rows, [vocabulary_path(queries.PIECE_VOCABULARY)]
        ),
        5,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_dirty_rows_column_collisions_and_empty_input(spark, name):
    operator, expected_count = OPERATORS[name]
    text = " ".join(random_words(0, 60))
    valid_rows = [
        (n, text, f"l{n}", "s", n % 2, f"<p>{text}", n, 1, [1.0, 2.0])
        for n in (1, 2, 2)
    ]
    rows = literal_rows(spark, [*valid_rows, (3, *[None] * 5, 3), [None] * 9], SCHEMA)
    inputs = [rows, with_clashing_columns(rows), rows.limit(0)]
    baseline, clashing, empty = run_concurrently(
        spark, lambda df: operator(df).toArrow(), inputs
    )
    assert len(baseline) == expected_count
    assert collect_sorted_rows(clashing, *baseline.column_names) == collect_sorted_rows(
        baseline
    )
    assert (len(empty), empty.column_names) == (0, baseline.column_names)
