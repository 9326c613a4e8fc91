"""A deterministic automaton that accepts exactly the token sequences which BPE can produce.

See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). The DFA
starts as one state with a self-loop for each base symbol. Each merge of ``left`` and ``right`` is
then applied in order:

* arcs labelled ``left`` are redirected to a new copy of their target without the ``right`` arc;
* every state with a ``left`` arc gains an arc for the merged token, to the target of ``right``.

All arcs with the same label share a target, so the transition table needs only one bit per state
and label. A token and all later tokens that extend it to the right get contiguous columns, so each
merge clears a single bit range. Rows are split into pages, which a copy shares with its original.
"""

from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlytics.llm import arrays

WORD_END = b"\xc0"
"""End-of-word marker in labels. This byte never occurs in valid UTF-8."""

_NO_ARC = -1
_PAGE_BITS = 9
_PAGE = 2**_PAGE_BITS
_MIN_VECTORIZED_BATCH_SIZE = 8
_MISSING_SYMBOL_ERROR = "the vocabulary lacks a base symbol of the text"


class TokenAutomaton:
    """A BPE tokenisation DFA built from ``merges``, given as (left, right, merged) id triples.

    ``labels`` maps each token id to its bytes, and ``word_end`` is appended to each word.
    """

    def __init__(
        self,
        labels: Mapping[int, bytes],
        merges: Sequence[tuple[int, int, int]],
        word_end: bytes,
    ):
        vocab_size = max(labels) + 1
        columns, targets = _build_transitions(vocab_size, merges)
        states = {
            row: index for index, row in enumerate(dict.fromkeys(filter(None, targets)))
        }
        pages: dict[int, int] = {}
        rows = [[pages.setdefault(page, len(pages)) for page in row] for row in states]
        bits = b"".join(page.to_bytes(_PAGE // 8, "little") for page in pages)
        self._columns = np.array(columns)
        self._targets = np.array([states.get(row, _NO_ARC) for row in targets])
        self._rows = np.array(rows, np.int32)
        self._bits = np.frombuffer(bits, np.uint8)
        self._lengths = np.array(
            [len(labels.get(token, b"")) for token in range(vocab_size)]
        )
        self._trie = _LabelTrie(
            {label: token for token, label in labels.items() if targets[token]}
        )
        self._word_end = word_end

    def has_arc(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each token can follow its previous token (-1 for the start state)."""
        columns = self._columns[tokens]
        pages = self._rows[self._targets[prev_tokens], columns >> _PAGE_BITS]
        bit_indices = (pages << _PAGE_BITS) | (columns & (_PAGE - 1))
        return (self._bits[bit_indices >> 3] >> (bit_indices & 7)) & 1 == 1

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words and the per-word offsets. Words must be non-empty.

        All words advance in lockstep. At each position, matching arcs are tried longest first.
        Only one path reaches any position in a word, so backtracking stays linear in the length
        of the word.
        """
        terminated = pc.binary_join_element_wise(
            words.cast(pa.binary()), self._word_end, b""
        )
        data, offsets = arrays.string_bytes(terminated)
        longest = np.append(self._trie.longest_labels(data, offsets), _NO_ARC)
        # The arc on the current path that ends at each byte. A word's last arc is stored separately
        # until the end, so that the next word sees no arc before its first byte.
        arcs = np.full(len(data), _NO_ARC)
        last_arcs = np.full(len(data), _NO_ARC)
        pos, end = offsets[:-1].copy(), offsets[1:]
        token = longest[pos]
        while len(pos) > _MIN_VECTORIZED_BATCH_SIZE:
            while len(dead_ends := np.flatnonzero(token == _NO_ARC)):
                prev_pos = pos[dead_ends] - 1
                prev_tokens = arcs[prev_pos]
                if (prev_tokens == _NO_ARC).any():
                    raise ValueError(_MISSING_SYMBOL_ERROR)
                arcs[prev_pos], token[dead_ends] = (
                    _NO_ARC,
                    self._trie.shorter[prev_tokens],
                )
                pos[dead_ends] -= self._lengths[prev_tokens]
            matched = np.flatnonzero(self.has_arc(arcs[pos - 1], token))
            accepted = token[matched]
            token = self._trie.shorter[token]
            next_pos = pos[matched] + self._lengths[accepted]
            pos[matched], token[matched], arcs[next_pos - 1] = (
                next_pos,
                longest[next_pos],
                accepted,
            )
            if len(word_ends := next_pos[next_pos == end[matched]] - 1):
                last_arcs[word_ends], arcs[word_ends] = arcs[word_ends], _NO_ARC
                active = np.flatnonzero(pos < end)
                pos = pos[active]
                end = end[active]
                token = token[active]
        for word_state in zip(pos.tolist(), end.tolist(), token.tolist()):
            self._finish_alone(*word_state, longest, arcs)
            last_pos = word_state[1] - 1
            last_arcs[last_pos], arcs[last_pos] = arcs[last_pos], _NO_ARC
        arcs = np.maximum(arcs, last_arcs)
        token_ends = np.flatnonzero(arcs != _NO_ARC)
        return arcs[token_ends].astype(np.int32), np.searchsorted(token_ends, offsets)

    def _finish_alone(
        self, pos: int, end: int, token: int, longest: np.ndarray, arcs: np.ndarray
    ) -> None:
        """Finish one word in a scalar loop when too few remain to benefit from vectorisation."""
        has_arc = cache(self.has_arc)
        shorter = self._trie.shorter.item
        length = self._lengths.item
        while pos < end:
            prev_token = arcs.item(pos - 1)
            if token == _NO_ARC:
                if prev_token == _NO_ARC:
                    raise ValueError(_MISSING_SYMBOL_ERROR)
                arcs[pos - 1] = _NO_ARC
                pos = pos - length(prev_token)
                token = shorter(prev_token)
            elif has_arc(prev_token, token):
                pos += length(token)
                arcs[pos - 1], token = token, longest.item(pos)
            else:
                token = shorter(token)


class _LabelTrie:
    """A trie for prefix matching on token labels, with its rows packed into one flat table."""

    def __init__(self, tokens: Mapping[bytes, int]):
        prefixes = sorted(
            {label[:end] for label in tokens for end in range(len(label) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        parents, longest = [_NO_ARC], [_NO_ARC]
        self.shorter = np.full(max(tokens.values()) + 1, _NO_ARC)
        for prefix in prefixes[1:]:
            parents.append(nodes[prefix[:-1]])
            longest.append(tokens.get(prefix, longest[parents[-1]]))
            if prefix in tokens:
                self.shorter[tokens[prefix]] = longest[parents[-1]]
        self._parents = np.array(parents)
        self._longest = np.array(longest)

        parent_ids = self._parents[1:]
        symbols = np.array([prefix[-1] for prefix in prefixes[1:]])
        low = np.full(len(prefixes), 255)
        high = np.full(len(prefixes), -1)
        np.minimum.at(low, parent_ids, symbols)
        np.maximum.at(high, parent_ids, symbols)
        starts = arrays.lengths_to_offsets(np.maximum(high - low + 1, 0)) + 256
        self._bases = starts[:-1] - low
        self._children = np.zeros(starts[-1] + 256, np.int32)
        self._children[self._bases[parent_ids] + symbols] = np.arange(1, len(prefixes))

    def longest_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each byte that does not cross a word boundary."""
        deepest = np.zeros(len(data), np.int64)
        is_word_end = np.zeros(len(data), bool)
        is_word_end[offsets[1:] - 1] = True
        pos = np.arange(len(data))
        node = deepest.copy()
        depth = 0
        while len(pos):
            child = self._children[self._bases[node] + data[pos]].astype(np.int64)
            matched = np.flatnonzero(self._parents[child] == node)
            pos, node = pos[matched], child[matched]
            deepest[pos - depth] = node
            active = np.flatnonzero(~is_word_end[pos])
            pos = pos[active] + 1
            node = node[active]
            depth = depth + 1
        return self._longest[deepest]


def _build_transitions(
    vocab_size: int, merges: Sequence[tuple[int, int, int]]
) -> tuple[list[int], list[tuple[int, ...] | None]]:
    """Return each token's column and target state row, with the start state's row appended last.

    Tokens that BPE can never produce have a target of ``None``.
    """
    ranks = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
    for rank, (left, right, merged) in enumerate(merges):
        if (
            ranks[merged] != rank
            or max(ranks.get(left, -1), ranks.get(right, -1)) >= rank
        ):
            raise ValueError(
                "each token must be made by one merge, before any merge uses it"
            )

    widths = [1] * vocab_size
    for left, _, merged in reversed(merges):
        widths[left] += widths[merged]
    start = (2**_PAGE - 1,) * (vocab_size // _PAGE + 1)
    columns = [0] * vocab_size
    targets = [None] * vocab_size + [start]
    next_col = 0
    for symbol in range(vocab_size):
        if symbol not in ranks:
            columns[symbol], targets[symbol], next_col = (
                next_col,
                start,
                next_col + widths[symbol],
            )

    for left, right, merged in merges:
        row = targets[left]
        low = columns[right]
        high = columns[right] + widths[right]
        widths[left] -= widths[merged]
        columns[merged] = columns[left] + widths[left]
        if row and targets[right] and row[low // _PAGE] >> (low % _PAGE) & 1:
            targets[merged], targets[left] = targets[right], _clear_columns(
                row, low, high
            )
    return columns, targets


def _clear_columns(row: tuple[int, ...], low: int, high: int) -> tuple[int, ...]:
    pages = list(row)
    for page in range(low // _PAGE, (high - 1) // _PAGE + 1):
        start_bit = max(low - page * _PAGE, 0)
        end_bit = min(high - page * _PAGE, _PAGE)
        pages[page] &= ~((1 << end_bit) - (1 << start_bit))
    return tuple(pages)
