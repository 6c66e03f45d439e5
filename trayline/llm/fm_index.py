"""FM-indexes over the word ids of one shard.

A text is an array of ids starting at 1, with each passage terminated by ``END``. An index stores the
Burrows-Wheeler transform (BWT) in a wavelet tree and does not retain the text or its suffix array.
"""

from collections.abc import Iterator
from math import inf

import numpy as np

from trayline.llm.batches import counts_to_offsets
from trayline.llm.wavelet import WaveletTree

END = 0


def concat_passages(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a text from passages with the given ``lengths``, inserting ``END`` after each."""
    return np.insert(ids, np.cumsum(lengths), END)


def build_suffix_array(
    text: np.ndarray, depth: float = inf
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array, sorted on at least the first ``depth`` ids, and ranks for prefix lengths 1, 2, 4, ...

    Uses prefix doubling. Each ``END`` gets a unique rank, so no common prefix crosses a passage boundary.
    """
    is_end = text == END
    ranks = np.where(is_end, np.cumsum(is_end), text + is_end.sum()).astype(np.int32)
    rank_levels = []
    while True:
        keys = ranks.astype(np.int64) << 32 | np.roll(ranks, -(1 << len(rank_levels)))
        rank_levels.append(ranks)
        suffix_array = np.argsort(keys)
        is_new_rank = np.diff(keys[suffix_array], prepend=-1) > 0
        if is_new_rank.all() or 1 << len(rank_levels) >= depth:
            return suffix_array, rank_levels
        ranks = np.empty_like(ranks)
        ranks[suffix_array] = np.cumsum(is_new_rank)


def _build_lcp_array(
    suffix_array: np.ndarray, rank_levels: list[np.ndarray]
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, padded with 0 at both ends."""
    lcp = np.zeros(len(suffix_array) - 1, np.int32)
    for level, ranks in reversed(list(enumerate(rank_levels))):
        lcp[ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]] += (
            1 << level
        )
    return np.pad(lcp, 1)


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Find the index of each element's previous smaller value by pointer jumping. Zero values map to index 0."""
    previous = np.maximum(np.arange(-1, len(values) - 1, dtype=np.int32), 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return np.where(values > 0, previous, 0)


class MatchIndex:
    """FM-index that uses backward search to find the longest matches in passages with a smaller owner id.

    A match that cannot be extended falls back to its parent in the suffix tree, as in Ohlebusch,
    Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text
    Indexes" (2010). A second wavelet tree gives the minimum owner id among a match's occurrences.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        text = concat_passages(ids, lengths)
        suffix_array, rank_levels = build_suffix_array(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._owners = WaveletTree(np.repeat(owners, lengths + 1)[suffix_array])
        lcp = _build_lcp_array(suffix_array, rank_levels)
        self._shared = lcp.astype(np.min_scalar_type(lcp.max()))
        self._enclosing = np.stack(
            [
                _previous_smaller_indices(lcp),
                len(text) - _previous_smaller_indices(lcp[::-1])[::-1],
            ]
        )

    def matching_statistics(
        self, ids: np.ndarray, lengths: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word of the query passages.

        ``END`` represents an out-of-vocabulary word. The search is vectorized across passages.
        """
        statistics = np.zeros(len(ids), np.int32)
        offsets = counts_to_offsets(lengths)
        active = np.flatnonzero(lengths)
        positions = offsets[active + 1] - 1
        match_lengths = np.zeros(len(active), np.int64)
        span = self._enclosing[:, match_lengths].astype(np.int64)
        while len(active):
            words = ids[positions]
            extended_span = self._preceding.sorted_span(words, span)
            occurrences = extended_span[1] - extended_span[0]
            can_extend = (words != END) & (occurrences > 0)
            # Only recheck owners for matches that lost occurrences; the rest have the same owners as before.
            narrowed = np.flatnonzero(can_extend & (occurrences < span[1] - span[0]))
            can_extend[narrowed] = (
                self._owners.least(extended_span[:, narrowed])
                < owners[active[narrowed]]
            )

            max_lcp_boundary = np.where(
                self._shared[span[0]] >= self._shared[span[1]], *span
            )
            parent = np.where(words == END, 0, max_lcp_boundary)
            should_advance = can_extend | (match_lengths == 0) | (words == END)
            span = np.where(can_extend, extended_span, self._enclosing[:, parent])
            statistics[positions] = match_lengths = np.where(
                can_extend, match_lengths + 1, self._shared[parent]
            )
            positions -= should_advance
            pending = np.flatnonzero(positions >= offsets[active])
            active = active[pending]
            positions = positions[pending]
            match_lengths = match_lengths[pending]
            span = span.take(pending, axis=1)
        return statistics


class BidirectionalIndex:
    """BWTs of a text and its reverse, for extending phrases of up to ``depth`` words in either direction.

    Each phrase has a suffix array interval in both. An extension maps one interval through its BWT and
    narrows the other by the number of smaller neighbouring symbols (Lam et al., 2009).
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, depth: int):
        text = concat_passages(ids, lengths)
        self._depth = depth
        self._neighbours = [
            WaveletTree(sequence[build_suffix_array(sequence, depth)[0] - 1])
            for sequence in (text, np.roll(text[::-1], -1))
        ]

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct phrases (as rows of ids) and their counts for each length from 2 to ``depth``.

        Starts from single words and alternates between enumerating all left and all right extensions.
        """
        symbol_offsets = self._neighbours[0].firsts
        ids = np.arange(END + 1, len(symbol_offsets) - 1)
        phrases = ids[:, None]
        span = np.stack([symbol_offsets[ids], symbol_offsets[ids + 1]])
        opposite_starts = symbol_offsets[ids]
        for step in range(self._depth - 1):
            extend_right = step % 2
            extensions = self._neighbours[extend_right].distinct(span)
            parents, symbols, mapped_span, n_smaller = (
                field[..., extensions.symbol != END] for field in extensions
            )
            phrases = (
                np.c_[phrases[parents], symbols]
                if extend_right
                else np.c_[symbols, phrases[parents]]
            )
            counts = mapped_span[1] - mapped_span[0]
            narrowed_starts = opposite_starts[parents] + n_smaller
            yield phrases, counts
            span = np.stack([narrowed_starts, narrowed_starts + counts])
            opposite_starts = mapped_span[0]
