"""Model features derived from each DOM node's subtree, cues, ancestors, siblings and page."""

import numpy as np
import pyarrow as pa

from playlytics.llm import arrays
from playlytics.llm.html.cues import CLUTTER_CUES, CONTENT_CUES, CUE_BITS
from playlytics.llm.html.dom import Forest

_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


class TreeIndex:
    """Vectorized subtree sums and ancestor lookups over all nodes of a forest."""

    def __init__(self, forest: Forest):
        self._nodes = np.arange(len(forest.parents))
        parents = np.array(forest.parents)
        self.is_root = parents < 0
        self.parents = np.where(self.is_root, self._nodes, parents)
        last_child = self._nodes.copy()
        np.maximum.at(last_child, self.parents, self._nodes)
        self._ends = _resolve_pointers(last_child) + 1

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = arrays.lengths_to_offsets(values)
        return prefix_sums[self._ends] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        return _resolve_pointers(np.where(mask, self._nodes, self.parents))

    def depths(self) -> np.ndarray:
        """Return the number of ancestors of each node."""
        return self._nodes - np.bincount(self._ends).cumsum()[:-1]


def node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix of shape ``(num_features, num_nodes)``."""
    metrics = _NodeMetrics(forest)
    groups = (
        metrics.densities(),
        metrics.attribute_tokens(),
        metrics.places(),
        metrics.siblings(),
    )
    return np.array([feature for group in groups for feature in group], np.float32)


class _NodeMetrics:
    """Per-node metrics shared by several feature groups.

    Nodes are flagged as *clutter* (boilerplate) or *content* based on their cues. Text is *plain*
    if it is outside any link and no closer to a clutter ancestor than to a content ancestor.
    """

    def __init__(self, forest: Forest):
        self.forest = forest
        self.outline = TreeIndex(forest)
        self.cues = np.array(forest.cues)
        subtree_sums = self.outline.subtree_sums
        nearest = self.outline.nearest
        own_chars = np.fromiter(map(len, forest.texts), int)
        links = np.array(forest.link_chars)
        self.page = nearest(self.outline.is_root)
        self.is_text = own_chars > 0
        self.chars, self.runs = subtree_sums(own_chars), subtree_sums(self.is_text)
        self.link_density = _ratio(subtree_sums(links), self.chars)
        self.chars_per_run = _ratio(self.chars, self.runs)
        self.has_title = subtree_sums(self.has_cue(CUE_BITS["title"])) > 0
        is_titled_content = self.has_cue(CONTENT_CUES) & self.has_title
        self.is_clutter = self.has_cue(CLUTTER_CUES) & ~is_titled_content
        self.is_content = self.has_cue(CONTENT_CUES) & ~self.is_clutter
        self.clutter, self.content = nearest(self.is_clutter), nearest(self.is_content)
        plain_chars = subtree_sums((own_chars - links) * (self.clutter <= self.content))
        self.plain_share = _ratio(plain_chars, plain_chars[self.page])

    def has_cue(self, bits: int) -> np.ndarray:
        return (self.cues & bits) > 0

    def densities(self) -> list[np.ndarray]:
        """Return text length and link, tag and punctuation density features for each subtree."""
        data, offsets = arrays.string_bytes(pa.array(self.forest.texts, pa.string()))
        punct_counts = np.diff(
            np.flatnonzero(_IS_PUNCTUATION.take(data)).searchsorted(offsets)
        )
        return [
            self.is_text,
            self.chars,
            self.runs,
            self.chars_per_run,
            self.link_density,
            self.plain_share,
            _ratio(self.chars, self.chars[self.page]),
            _ratio(self.chars, self.outline.subtree_sums(np.array(self.forest.tags))),
            _ratio(self.outline.subtree_sums(punct_counts), self.chars),
        ]

    def attribute_tokens(self) -> list[np.ndarray]:
        """Return features for a node's cues, enclosing clutter and relation to content nodes."""
        clutter = self.clutter
        is_clutter = self.is_clutter
        features = [is_clutter, self.has_title, *map(self.has_cue, CUE_BITS.values())]
        features += [
            self.has_cue(CUE_BITS[cue])[clutter]
            for cue in ("header", "form", "sidebar")
        ]
        features += [clutter <= self.content]
        features += [
            is_clutter[clutter] * _ratio(self.chars[clutter], self.chars[self.page])
        ]
        for wrapper in (clutter, clutter[self.content]):
            features += [
                is_clutter[wrapper],
                is_clutter[wrapper] & ~self.has_title[wrapper],
            ]
        for mask in (
            self.is_content,
            self.is_content & self.has_cue(CUE_BITS["article"]),
        ):
            features += self._relations(mask)
        return features

    def places(self) -> list[np.ndarray]:
        """Return positional features for each node.

        These cover its depth, whether it precedes the title, its relation to the subtree with the
        majority of the page's plain text, and the metrics of its parent and grandparent.
        """
        titles = np.cumsum(self.has_cue(CUE_BITS["title"]))
        parent = self.outline.parents
        precedes_title = (
            self.has_title[self.page] & ~self.has_title & (titles == titles[self.page])
        )
        features = [self.outline.depths(), precedes_title]
        has_most_text = (self.plain_share > 0.5) & (self.runs > 1)
        for mask in (has_most_text, has_most_text & self.has_title):
            features += self._relations(mask & (self.outline.subtree_sums(mask) == 1))
        inherited = (
            self.link_density,
            self.plain_share,
            self.chars_per_run,
            self.has_title,
        )
        return features + [
            metric[idx] for metric in inherited for idx in (parent, parent[parent])
        ]

    def siblings(self) -> list[np.ndarray]:
        """Return sibling statistics. Text nodes use those of their parent element."""
        element = np.where(
            self.is_text, self.outline.parents, np.arange(len(self.cues))
        )
        return [
            stat[element]
            for stat in _sibling_statistics(self.outline, self.chars, self.cues)
        ]

    def _relations(self, mask: np.ndarray) -> list[np.ndarray]:
        """Flag nodes that contain, are within, or are disjoint from their page's ``mask`` nodes."""
        contains = self.outline.subtree_sums(mask) > 0
        is_within = mask[self.outline.nearest(mask)]
        return [contains, is_within, contains[self.page] & ~contains & ~is_within]


def _sibling_statistics(
    tree: TreeIndex, chars: np.ndarray, cues: np.ndarray
) -> list[np.ndarray]:
    """Return the sibling count and paragraph share, and each node's relative position and size."""
    group_ids = 2 * tree.parents + tree.is_root
    group_sizes = np.bincount(group_ids)
    count = group_sizes[group_ids]
    rank = np.empty(len(group_ids))
    rank[np.argsort(group_ids, kind="stable")] = arrays.concat_ranges(0, group_sizes)
    paragraphs = np.bincount(group_ids, (cues & CUE_BITS["paragraph"]) > 0)[group_ids]
    return [
        count,
        paragraphs / count,
        rank / count,
        _ratio(chars * count, chars[tree.parents]),
    ]


def _resolve_pointers(pointers: np.ndarray) -> np.ndarray:
    """Resolve each pointer chain to its terminal node using pointer doubling."""
    while ((next_pointers := pointers[pointers]) != pointers).any():
        pointers = next_pointers
    return pointers


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
