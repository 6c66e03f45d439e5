"""A wavelet tree with vectorized range queries.

A ``span`` is a two-row array holding the inclusive start and exclusive end position of each query.
"""

from typing import NamedTuple

import numpy as np

from trayline.llm.batches import counts_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class Occurrences(NamedTuple):
    """Distinct symbols per ``query``, each with its ``span`` in the sorted sequence and count of ``smaller`` values."""

    query: np.ndarray
    symbol: np.ndarray
    span: np.ndarray
    smaller: np.ndarray


class WaveletTree:
    """A sequence of small non-negative integers, compressed to roughly its entropy.

    Nodes split by occurrence count rather than at the alphabet midpoint, so frequent symbols are near the root.
    A node's id is the smallest symbol in its right subtree, and 0 denotes a leaf.
    """

    def __init__(self, symbols: np.ndarray):
        self.firsts = counts_to_offsets(np.bincount(symbols, minlength=2))
        alphabet_size = len(self.firsts) - 1
        doubled_midpoints = self.firsts[:-1] + self.firsts[1:]
        self._origins = np.zeros(alphabet_size, np.int64)
        self._children = np.zeros(2 * alphabet_size, np.int64)
        low = np.array([0])
        high = np.array([alphabet_size])
        slots = np.array([0])
        levels = []
        while len(low):
            sizes = self.firsts[high] - self.firsts[low]
            nodes = np.searchsorted(
                doubled_midpoints, self.firsts[low] + self.firsts[high]
            ).clip(low + 1, high - 1)
            self._children[slots] = nodes
            self._origins[nodes] = sum(map(len, levels)) + counts_to_offsets(sizes)[:-1]
            goes_right = symbols >= np.repeat(nodes, sizes)
            levels.append(goes_right)
            low = np.r_[low, nodes]
            high = np.r_[nodes, high]
            slots = np.r_[2 * nodes, 2 * nodes + 1]
            is_internal = high - low > 1
            symbols = np.r_[symbols[~goes_right], symbols[goes_right]][
                np.repeat(is_internal, self.firsts[high] - self.firsts[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            slots = slots[is_internal]
        packed = np.packbits(np.concatenate(levels), bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before_word = counts_to_offsets(np.bitwise_count(self._words))
        self._ones_before_node = self._ones_before(self._origins)

    @property
    def bits(self) -> int:
        """The total length of all nodes' bit vectors."""
        return 64 * len(self._words)

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        masked_words = self._words.take(word_indices) & _LOW_BIT_MASKS.take(
            positions & 63
        )
        return self._ones_before_word.take(word_indices) + np.bitwise_count(
            masked_words
        )

    def _halves(
        self, nodes: np.ndarray, span: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each span to the corresponding spans in its node's left and right children."""
        ones = self._ones_before(
            self._origins.take(nodes) + span
        ) - self._ones_before_node.take(nodes)
        return span - ones, ones

    def _at_root(self, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(span.shape[1]), np.full(span.shape[1], self._children[0])

    def sorted_span(self, symbols: np.ndarray, span: np.ndarray) -> np.ndarray:
        """Map each symbol's occurrences within its span to their range in the stably sorted sequence."""
        (queries, nodes), ranks = self._at_root(span), np.empty_like(span)
        while len(queries):
            goes_right = symbols.take(queries) >= nodes
            left, right = self._halves(nodes, span)
            span = np.where(goes_right, right, left)
            nodes = self._children.take(2 * nodes + goes_right)
            leaves = np.flatnonzero(nodes == 0)
            internal = np.flatnonzero(nodes)
            ranks[:, queries.take(leaves)] = span.take(leaves, axis=1)
            queries = queries.take(internal)
            nodes = nodes.take(internal)
            span = span.take(internal, axis=1)
        return self.firsts[symbols] + ranks

    def least(self, span: np.ndarray) -> np.ndarray:
        """Return the minimum symbol in each span. Spans must be non-empty."""
        (queries, nodes), min_symbols = self._at_root(span), np.empty(
            span.shape[1], np.int64
        )
        while len(queries):
            left, right = self._halves(nodes, span)
            goes_right = left[0] == left[1]
            min_symbols[queries] = nodes - 1 + goes_right
            span = np.where(goes_right, right, left)
            nodes = self._children.take(2 * nodes + goes_right)
            internal = np.flatnonzero(nodes)
            queries = queries.take(internal)
            nodes = nodes.take(internal)
            span = span.take(internal, axis=1)
        return min_symbols

    def distinct(self, span: np.ndarray) -> Occurrences:
        """Return the distinct symbols in each span, pruning branches that contain none."""
        queries, nodes = self._at_root(span)
        num_smaller, results = np.zeros_like(queries), []
        while len(queries) or not results:
            left, right = self._halves(nodes, span)
            queries = np.r_[queries, queries]
            symbols = np.r_[nodes - 1, nodes]
            span = np.hstack([left, right])
            num_smaller = np.r_[num_smaller, num_smaller + left[1] - left[0]]
            nodes = self._children[np.r_[2 * nodes, 2 * nodes + 1]]
            is_present = span[0] < span[1]
            leaves = np.flatnonzero(is_present & (nodes == 0))
            internal = np.flatnonzero(is_present & (nodes > 0))
            results.append(
                (queries[leaves], symbols[leaves], span[:, leaves], num_smaller[leaves])
            )
            queries = queries[internal]
            nodes = nodes[internal]
            span = span[:, internal]
            num_smaller = num_smaller[internal]
        queries, symbols, ranks, num_smaller = map(np.hstack, zip(*results))
        return Occurrences(queries, symbols, self.firsts[symbols] + ranks, num_smaller)
