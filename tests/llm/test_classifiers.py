"""Tests for the language and toxicity classifiers: gradients, held-out accuracy and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from playlytics.llm import queries
from playlytics.llm.classify.convolution import ByteConvolution
from playlytics.llm.classify.language import fit_language_model, identify_language
from playlytics.llm.classify.pooling import WindowPooling
from playlytics.llm.classify.recurrent import AttentiveGru
from playlytics.llm.classify.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from playlytics.llm.classify.training import SampleLimits, labelled_sample, softmax
from playlytics.llm.tables import read_table
from playlytics.sources.literals import literal_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    random_words,
)
from tests.support import get_physical_plan, collect_sorted_rows

# Synthetic languages and insults.
SYLLABLES = {"aa": "ka lo mi ne su", "bb": "str und ich pf äu", "cc": "ра ни ко ст ый"}
INSULTS = ["zorblax", "grumfitz", "snarkwad"]


def assert_gradient_matches(loss_fn, values: np.ndarray, gradient: np.ndarray) -> None:
    step = 1e-6 * np.random.default_rng(0).normal(size=values.shape) * (gradient != 0)
    initial_loss = loss_fn()
    values += step
    assert loss_fn() - initial_loss == pytest.approx((gradient * step).sum(), rel=1e-2)
    assert gradient.any()
    values -= step


def test_recurrent_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentiveGru(3, 4, rng)
    sequences = rng.normal(size=(6, 5, 3))
    labels = np.arange(5) % 2
    network.weights = {
        name: rng.normal(size=w.shape) for name, w in network.weights.items()
    }

    def compute_loss() -> float:
        return np.logaddexp(0, network.logits(sequences) * (1 - 2 * labels)).mean()

    weight_gradients, input_gradients = network.gradients(sequences, labels)
    assert_gradient_matches(compute_loss, sequences, input_gradients)
    for name, weights in network.weights.items():
        assert_gradient_matches(compute_loss, weights, weight_gradients[name])


def test_convolution_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteConvolution(3, (2, 4), 5, rng)
    windows = rng.integers(256, size=(6, 20))
    network.weights = {
        name: weights.astype(float) for name, weights in network.weights.items()
    }
    labels = np.arange(6) % 3

    def compute_loss() -> float:
        smoothed_labels = 0.98 * np.eye(3)[labels] + 0.02 / 3
        return (
            -(smoothed_labels * np.log(softmax(network.logits(windows))))
            .sum(axis=1)
            .mean()
        )

    for name, gradient in network.gradients(windows, labels).items():
        assert_gradient_matches(compute_loss, network.weights[name], gradient)


def test_pooling_flags_only_repeated_weak_signals_or_one_strong_signal():
    def flatten_windows(texts: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(texts), np.cumsum([0, *map(len, texts[:-1])])

    benign = [-5.0] * 8
    single_weak = [1.0] + [-5.0] * 7
    repeated_weak = [0.5, -5.0] * 4
    train_windows = flatten_windows([benign, single_weak, repeated_weak] * 20)
    pooling = WindowPooling.fit(*train_windows, np.tile([False, False, True], 20))
    texts = [benign * 9999, single_weak, repeated_weak, benign * 9999 + [6.0]]
    assert (pooling.text_logits(*flatten_windows(texts)) > 0).tolist() == [
        False,
        False,
        True,
        True,
    ]


def test_sample_respects_row_and_byte_limits_per_class(spark):
    texts = [f"{doc_id:03}" * (1 if doc_id < 500 else 100) for doc_id in range(600)]
    df = documents(spark, texts)
    labels = df.select("doc_id", (col("doc_id") < 500).alias("label"))
    sample = labelled_sample(df, labels, SampleLimits(rows=20, text_bytes=1000), seed=0)
    assert collect_sorted_rows(sample, "label") == [(False,)] * 3 + [(True,)] * 20


def test_language_detection_uses_full_text_and_is_undetermined_without_letters(spark):
    def make_text(lang: str, seed: int, num_words: int) -> str:
        return " ".join(random_words(seed, num_words, SYLLABLES[lang]))

    valid_rows = [
        (n, make_text(lang, n, 40), lang) for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    invalid_rows = [
        (100, None, "dd"),
        (101, "123", "ee"),
        (102, "words", None),
        (None, "words", "ff"),
    ]
    schema = "doc_id long, text string, lang string"
    model = fit_language_model(
        literal_rows(spark, valid_rows + invalid_rows, schema), steps=100
    )
    mixed_text = f"{make_text('aa', 1, 2000)} {make_text('bb', 2, 200_000)}"
    texts = [
        make_text("cc", 99, 3),
        make_text("aa", 99, 9).upper(),
        mixed_text,
        "12 + 3 😀",
        *EDGE_CASE_TEXTS,
    ]
    results = collect_sorted_rows(
        identify_language(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in results[:7]] == ["cc", "aa", "bb", *["und"] * 4]
    assert all(lang in SYLLABLES for _, lang, _ in results[7:])
    assert all(
        score == 0 if lang == "und" else 0 < score <= 1 for _, lang, score in results
    )


def test_detects_insult_anywhere_in_long_text(spark):
    texts = [
        " ".join(
            random_words(n, 30) + [INSULTS[n % 3]] * (n % 2) + random_words(-n, 50)
        )
        for n in range(200)
    ]
    labels = literal_rows(
        spark,
        [*((n, n % 2) for n in range(198)), (199, None)],
        "doc_id long, toxic int",
    )
    model = fit_toxicity_model(documents(spark, texts), labels)
    long_text = " ".join(random_words(1000, 350_000))
    toxic_texts = [f"{long_text} zorblax", f"GRUMFITZ!! {long_text}", "ka,snarkwads"]
    df = documents(spark, [*toxic_texts, long_text, *EDGE_CASE_TEXTS])
    scores = collect_in_id_order(score_toxicity(df, model), "score")
    assert all(0.7 <= score <= 1 for score in scores[:3])
    assert all(0 <= score < 0.3 for score in scores[3:])
    filtered_df = drop_toxic(df, model)
    assert collect_in_id_order(filtered_df, "text") == [long_text, *EDGE_CASE_TEXTS]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_language_accuracy_on_held_out_documents(spark, usual):
    labelled_df = queries.document_languages(spark, usual).join(
        read_table(spark, usual, "documents"), "doc_id"
    )
    results = collect_sorted_rows(
        labelled_df, "doc_id", "held_out", "lang", "lang_pred"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, _, _ in results
    )
    assert (
        np.mean(
            [lang == predicted for _, held_out, lang, predicted in results if held_out]
        )
        > 0.96
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, large):
    labelled_df = queries.toxicity_scores(spark, large).join(
        read_table(spark, large, "labels"), "doc_id"
    )
    results = collect_sorted_rows(
        labelled_df, "doc_id", "held_out", "toxic", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, _, _ in results
    )
    toxic, predicted = np.array(
        [pair for _, held_out, *pair in results if held_out], bool
    ).T
    assert predicted[toxic].mean() > 0.8
    assert predicted[~toxic].mean() < 0.01
