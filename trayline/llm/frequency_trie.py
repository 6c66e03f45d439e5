"""A trie keyed on letter-group counts, for finding words at edit distance 1.

Each level of a word's path holds its letter count for one group. A single edit decrements at most one count
and increments at most one, so a search may deviate from the query's path by one decrement and one increment.
A decrement for one word is an increment for the other, so each pair only needs to be found in one direction:
from the word for which the decrement comes first.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trayline.llm.batches import (
    to_list_array,
    counts_to_offsets,
    counts_to_row_indices,
    row_sums,
    splitmix64,
    concat_ranges,
)

# Common Latin letters get their own group and rare ones share. Other characters are grouped by code point.
LETTER_GROUPS = (
    "e",
    "t",
    "a",
    "o",
    "i",
    "n",
    "s",
    "h",
    "r",
    "dz",
    "lq",
    "cvx",
    "ujk",
    "mbw",
    "fgpy",
)

_LEVELS = len(LETTER_GROUPS)
# A path is packed into one integer, four bits per level. Counts saturate at 15, which can only add candidates.
_LEVEL_BITS, _MOST = 4, 15
_BOTH, _SURPLUS, _SPENT = range(3)
# Maps the remaining edit budget to its allowed transitions: (count delta, next budget).
_TRANSITIONS = {
    _BOTH: ((0, _BOTH), (-1, _SURPLUS)),
    _SURPLUS: ((0, _SURPLUS), (1, _SPENT)),
    _SPENT: ((0, _SPENT),),
}
_LETTERS_PER_CHECK = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]


def _bits_below(level: int | np.ndarray) -> int | np.ndarray:
    return _LEVEL_BITS * (_LEVELS - 1 - level)


class EncodedSpellings:
    """Words encoded as code points, along with their trie paths."""

    def __init__(self, words: pa.Array | pa.ChunkedArray):
        self.letters = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = counts_to_offsets(self.lengths)[:-1]
        ascii_groups = np.arange(128) % _LEVELS
        for group, letters in enumerate(LETTER_GROUPS):
            ascii_groups[list(letters.encode())] = group
        groups = np.where(
            self.letters < 128, ascii_groups[self.letters % 128], self.letters % _LEVELS
        )
        counts = np.bincount(
            counts_to_row_indices(self.lengths) * _LEVELS + groups,
            minlength=len(words) * _LEVELS,
        )
        self.paths = (
            counts.reshape(-1, _LEVELS).clip(max=_MOST)
            << _bits_below(np.arange(_LEVELS))
        ).sum(axis=1)

    def end_hashes(
        self, use_suffix: bool
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that computes 31-bit prefix or suffix hashes for the given rows and sizes."""
        positions = concat_ranges(np.zeros_like(self.starts), self.lengths)
        reversed_indices = (
            np.repeat(self.starts + self.lengths - 1, self.lengths) - positions
        )
        letters = self.letters[reversed_indices] if use_suffix else self.letters
        sums = counts_to_offsets(
            (splitmix64((positions << 32 | letters).astype(np.uint64)) >> 33).astype(
                np.int64
            )
        )

        def compute_hashes(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return (
                sums[self.starts[rows] + np.minimum(sizes, self.lengths[rows])]
                - sums[self.starts[rows]]
            ) % 2**31

        return compute_hashes


def is_one_edit_apart(
    left: EncodedSpellings,
    left_rows: np.ndarray,
    right: EncodedSpellings,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Return whether each pair differs by exactly one code point insertion, deletion or substitution."""
    length_diff = left.lengths[left_rows] - right.lengths[right_rows]
    min_lengths = left.lengths[left_rows] - length_diff.clip(min=0)
    left_idx = concat_ranges(left.starts[left_rows], min_lengths)
    right_idx = concat_ranges(right.starts[right_rows], min_lengths)
    differs = left.letters[left_idx] != right.letters[right_idx]
    diff_cumsum = counts_to_offsets(differs)
    # From the first mismatch onwards, offset the longer word by one letter.
    shift = np.repeat(length_diff.clip(-1, 1), min_lengths) * (
        diff_cumsum[1:]
        > np.repeat(diff_cumsum[counts_to_offsets(min_lengths)[:-1]], min_lengths)
    )
    mismatches = row_sums(
        left.letters[left_idx + (shift > 0)] != right.letters[right_idx + (shift < 0)],
        min_lengths,
    )
    return mismatches + abs(length_diff) == 1


def _search(
    paths: np.ndarray, follow_edges: Callable[[int, np.ndarray, np.ndarray], Pairs]
) -> Iterator[Pairs]:
    """Search depth first, batching ``paths`` that take the same transitions, and yield (query indices, leaves).

    ``follow_edges`` takes a level, query indices and candidate edges, and returns the remaining queries and their nodes.
    """

    def descend(
        level: int, budget: int, query_rows: np.ndarray, nodes: np.ndarray
    ) -> Iterator[Pairs]:
        if level == _LEVELS:
            yield query_rows, nodes
        elif len(query_rows):
            counts = paths[query_rows] >> _bits_below(level) & _MOST
            for delta, next_budget in _TRANSITIONS[budget]:
                in_range = np.flatnonzero(
                    (counts + delta >= 0) & (counts + delta <= _MOST)
                )
                edges = nodes[in_range] << _LEVEL_BITS | counts[in_range] + delta
                yield from descend(
                    level + 1,
                    next_budget,
                    *follow_edges(level, query_rows[in_range], edges)
                )

    return descend(0, _BOTH, np.arange(len(paths)), np.zeros(len(paths), np.int64))


def branches_to_search(paths: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Return the branches to search for each path, with the trie range-partitioned at the sorted lower ``bounds``."""
    visits = [np.empty(0, np.int64)]

    def follow_edges(level: int, query_rows: np.ndarray, prefixes: np.ndarray) -> Pairs:
        first_branch = np.searchsorted(bounds, prefixes << _bits_below(level), "right")
        in_one_branch = first_branch == np.searchsorted(
            bounds, prefixes + 1 << _bits_below(level), "left"
        )
        visits.append(query_rows[in_one_branch] << 32 | first_branch[in_one_branch])
        return query_rows[~in_one_branch], prefixes[~in_one_branch]

    list(_search(paths, follow_edges))
    query_rows, branches = np.divmod(np.unique(np.concatenate(visits)), 1 << 32)
    return to_list_array(branches, np.bincount(query_rows, minlength=len(paths)))


class FrequencyTrie:
    """Trie of words keyed on letter-group counts. Each level is a lookup table from (node, count) to child node."""

    def __init__(self, words: EncodedSpellings):
        self._words = words
        self._levels = []
        nodes = np.zeros(len(words.paths), np.int64)
        for level in range(_LEVELS):
            children = np.full(nodes.max(initial=0) + 1 << _LEVEL_BITS, -1, np.int32)
            counts = words.paths >> _bits_below(level) & _MOST
            edges, nodes = np.unique(nodes << _LEVEL_BITS | counts, return_inverse=True)
            children[edges] = np.arange(len(edges))
            self._levels.append(children)
        self._leaves = nodes
        self._halves = np.full(len(nodes), words.lengths.max(initial=0))
        np.minimum.at(self._halves, nodes, words.lengths // 2)

    def _enter(self, level: int, query_rows: np.ndarray, edges: np.ndarray) -> Pairs:
        nodes = self._levels[level][edges].astype(np.int64)
        return query_rows[nodes >= 0], nodes[nodes >= 0]

    def near(self, queries: EncodedSpellings) -> Pairs:
        """Return (query, word) index pairs at edit distance 1. Only pairs with equal paths match in both directions.

        A single edit leaves a word's first or last half intact. A leaf may hold many anagrams, so its words are
        indexed by both prefix and suffix hash.
        """
        matches = [np.empty(0, np.int64)]
        candidate_finders = [
            self._by_end(queries, use_suffix) for use_suffix in (False, True)
        ]
        for query_rows, leaves in _search(queries.paths, self._enter):
            for find_candidates in candidate_finders:
                for rows, word_rows in find_candidates(query_rows, leaves):
                    matches.append(
                        (rows << 32 | word_rows)[
                            is_one_edit_apart(queries, rows, self._words, word_rows)
                        ]
                    )
        return np.divmod(np.unique(np.concatenate(matches)), 1 << 32)

    def _by_end(
        self, queries: EncodedSpellings, use_suffix: bool
    ) -> Callable[[np.ndarray, np.ndarray], Iterator[Pairs]]:
        hash_words = self._words.end_hashes(use_suffix)
        hash_queries = queries.end_hashes(use_suffix)
        keys = self._leaves << 32 | hash_words(
            np.arange(len(self._leaves)), self._halves[self._leaves]
        )
        word_rows = np.argsort(keys)
        keys = keys[word_rows]

        def find_candidates(
            query_rows: np.ndarray, leaves: np.ndarray
        ) -> Iterator[Pairs]:
            query_keys = leaves << 32 | hash_queries(query_rows, self._halves[leaves])
            starts = np.searchsorted(keys, query_keys)
            counts = np.searchsorted(keys, query_keys, "right") - starts
            hits = np.flatnonzero(counts)
            batch_ids = (
                np.cumsum(counts[hits] * queries.lengths[query_rows[hits]])
                // _LETTERS_PER_CHECK
            )
            for batch in np.split(hits, np.flatnonzero(np.diff(batch_ids)) + 1):
                yield np.repeat(query_rows[batch], counts[batch]), word_rows[
                    concat_ranges(starts[batch], counts[batch])
                ]

        return find_candidates
