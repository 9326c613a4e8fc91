"""Extract main text by scoring DOM nodes with boosted trees and selecting the best subtree."""

from collections.abc import Iterable
from functools import cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playlytics.llm.batches import sanitize_utf8, with_computed
from playlytics.llm.html.boosting import BoostedTrees
from playlytics.llm.html.dom import Forest
from playlytics.llm.html.features import TreeIndex, node_features
from playlytics.llm.html.layouts import generate_example_pages

BLOCK_SEPARATOR = "\n\n"


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add a ``text`` column with the article in ``html``, excluding boilerplate and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null or empty pages, and pages without an article, yield an empty string.
    Malformed markup is repaired. Rows are processed independently, so duplicates are preserved.
    An existing ``text`` column is replaced and other columns pass through. ``model`` defaults to
    :func:`general_model`.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(
        model or general_model()
    )

    def extract_batch(html: pa.Array) -> list[list[str]]:
        return [extract_main_texts(html.to_pylist(), broadcast_model.value)]

    return with_computed(pages, extract_batch, [sanitize_utf8("html")], "text string")


def fit_extractor(
    examples: Iterable[tuple[str, str]],
    num_trees: int = 50,
    depth: int = 6,
    seed: int = 0,
) -> BoostedTrees:
    """Train a main-text node classifier in memory on ``(html, main_text)`` pairs."""
    pages, main_texts = zip(*examples)
    forest, is_main = Forest(pages), []
    for text, (start, end) in zip(main_texts, _page_spans(forest)):
        blocks = set(text.split(BLOCK_SEPARATOR)) - {""}
        is_main += [block in blocks for block in forest.texts[start:end]]
    labels = TreeIndex(forest).subtree_sums(np.array(is_main)) > 0
    return BoostedTrees.fit(node_features(forest), labels, num_trees, depth, seed)


@cache
def general_model() -> BoostedTrees:
    """Return the default site-agnostic model, trained on synthetic layouts."""
    return fit_extractor(generate_example_pages(count=1500, seed=0))


def extract_main_texts(pages: Iterable[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page."""
    forest = Forest(pages)
    selected = decode(forest.parents, model.logits(node_features(forest)).tolist())
    return [
        BLOCK_SEPARATOR.join(
            filter(None, compress(forest.texts[start:end], selected[start:end]))
        )
        for start, end in _page_spans(forest)
    ]


def decode(parents: list[int], logits: list[float]) -> list[bool]:
    """Return the most likely node mask in which a node is selected only if its parent is.

    Gains are computed bottom-up as a node's log odds plus the positive gains of its children.
    High-scoring paragraphs can therefore retain a borderline wrapper, while a clear sidebar is
    dropped along with its borderline paragraphs. Parents must precede their children, and roots
    have parent -1.
    """
    gains = [*logits, 0.0]
    selected = [True] * (len(parents) + 1)
    for node in reversed(range(len(parents))):
        if gains[node] > 0:
            gains[parents[node]] += gains[node]
    for node, parent in enumerate(parents):
        selected[node] = selected[parent] and gains[node] > 0
    return selected[:-1]


def _page_spans(forest: Forest) -> Iterable[tuple[int, int]]:
    return pairwise([*forest.roots, len(forest.parents)])
