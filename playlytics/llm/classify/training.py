"""Shared classifier training utilities: bounded stratified sampling and an optimiser."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from playlytics.llm.batches import Model, build_on_executor, sanitize_utf8
from playlytics.operators.skew import join_per_key
from playlytics.session import checkpoint_with_metrics

MAX_CLASSES = 512

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Per-class sample limits. The longest texts are dropped first to fit ``text_bytes``."""

    rows: int
    text_bytes: int


def labelled_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits, seed: int
) -> DataFrame:
    """Sample distinct, untruncated texts by ``doc_id`` hash, stratified by ``label``.

    ``labels`` has ``doc_id`` and ``label``. Ids are sampled first, so only the selected texts are
    shuffled. The shortest text of each class is kept even if it alone exceeds the byte limit.
    """
    labelled = labels.select("doc_id", "label").dropna()
    class_counts, metrics = checkpoint_with_metrics(
        labelled.groupBy("label").count(), classes=count("*")
    )
    if metrics["classes"] > MAX_CLASSES:
        raise ValueError(
            f"{metrics['classes']} classes are more than the {MAX_CLASSES} supported"
        )
    sample_key = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2**53
    with_counts = join_per_key(
        labelled, class_counts, ["label"], key_count=metrics["classes"]
    )
    candidates = with_counts.filter(sample_key * col("count") < 2 * limits.rows + 20)
    label_window = Window.partitionBy("label").orderBy(sample_key, "doc_id")
    ranked = candidates.select(
        "doc_id", "label", row_number().over(label_window).alias("rank")
    )
    sampled_ids = ranked.filter(col("rank") <= limits.rows)

    texts = documents.select("doc_id", sanitize_utf8().alias("text"))
    sampled = join_per_key(
        texts, sampled_ids, ["doc_id"], key_count=metrics["classes"] * limits.rows
    )
    distinct = sampled.groupBy("label", "text").agg(F.min("rank").alias("rank"))
    size = octet_length("text")
    cumulative_bytes = F.sum(size).over(
        Window.partitionBy("label").orderBy(size, "rank", "text")
    )
    flagged = distinct.withColumn(
        "fits", cumulative_bytes <= greatest(size, lit(limits.text_bytes))
    )
    return flagged.filter("fits").select("label", "rank", "text")


def fit_on_sample(
    sample: DataFrame, fit: Callable[[pa.Array, pa.Array], Model]
) -> Model:
    """Call ``fit`` on an executor with the sample's texts and labels in deterministic order."""

    def sort_and_fit(table: pa.Table) -> Model:
        ordered = table.sort_by([(name, "ascending") for name in table.column_names])
        return fit(ordered["text"].combine_chunks(), ordered["label"].combine_chunks())

    return build_on_executor(sample, sort_and_fit)


class Adam:
    """Adam optimiser whose learning rate decays linearly to zero over ``steps`` updates.

    Each weight array named in ``pooled`` uses its maximum second moment for all entries. In an
    embedding table, rare features then learn in proportion to their frequency, which stops them
    from memorising training texts.
    """

    def __init__(
        self,
        weights: Weights,
        learning_rate: float,
        steps: int,
        pooled: Collection[str] = (),
    ):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._pooled = pooled
        self._means = dict.fromkeys(weights, 0.0)
        self._squares = dict.fromkeys(weights, 0.0)
        self._step = 0

    def update(self, gradients: Weights) -> None:
        """Apply one optimisation step to the weights in place."""
        learning_rate = self._rate * (1 - self._step / self._steps)
        self._step += 1
        for name, gradient in gradients.items():
            self._means[name] = 0.9 * self._means[name] + 0.1 * gradient
            self._squares[name] = 0.99 * self._squares[name] + 0.01 * gradient**2
            m_hat = self._means[name] / (1 - 0.9**self._step)
            v_hat = self._squares[name] / (1 - 0.99**self._step)
            scale = np.sqrt(v_hat.max(initial=0) if name in self._pooled else v_hat)
            self._weights[name] -= learning_rate * m_hat / (scale + 1e-8)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute the softmax of ``logits`` along ``axis``."""
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 * np.tanh(0.5 * logits) + 0.5
