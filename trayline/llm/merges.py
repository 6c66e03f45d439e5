"""BPE merge table implementing the three steps of speculative encoding: propose, verify and merge.

A token sequence is a word's BPE encoding if and only if every token and every adjacent pair of tokens
encodes to itself (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd

from trayline.llm.batches import counts_to_offsets, counts_to_row_indices, row_sums

_NO_TOKEN = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Vectorised merging takes one pass per merge of the longest word, so words above this length use a per-word heap.
_SHORT_WORD_BYTES = 48


class MergeTable:
    """BPE merges (left, right) in rank order, over a ``vocab`` that maps token ids to bytes."""

    def __init__(self, vocab: dict[int, bytes], merges: list[tuple[int, int]]):
        token_ids = {token_bytes: token for token, token_bytes in vocab.items()}
        lefts, rights = np.array(merges, np.int64).reshape(-1, 2).T
        ranks = np.arange(len(merges))
        self._byte_tokens = np.array([token_ids[bytes([byte])] for byte in range(256)])
        self._results = np.array(
            [token_ids[vocab[left] + vocab[right]] for left, right in merges], np.int64
        )
        self._pairs = pd.Index(lefts << 32 | rights)
        self._rank_of = dict(zip(self._pairs.tolist(), ranks.tolist()))

        self._born, self._left, self._right = np.full((3, max(vocab) + 1), -1)
        (
            self._born[self._results],
            self._left[self._results],
            self._right[self._results],
        ) = (ranks, lefts, rights)
        if (
            len(set(self._results)) < len(merges)
            or (np.maximum(self._born[lefts], self._born[rights]) >= ranks).any()
        ):
            raise ValueError("Each merge must make a new token out of earlier ones.")

        # Never propose an unreachable token, i.e. one whose bytes do not encode back to it.
        reachable = set(self._byte_tokens)
        for (left, right), result, is_valid in zip(
            merges, self._results, self._stay_apart(lefts, rights, ranks)
        ):
            if is_valid and left in reachable and right in reachable:
                reachable.add(result)
        self._edges, self._node_tokens = _build_trie(
            {token: vocab[token] for token in reachable}
        )

    def _ranks(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(lefts << 32 | rights)
        return np.where(ranks < 0, _NO_MERGE_RANK, ranks)

    def propose(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy longest-match tokens of the words in ``data`` and the token count per word."""
        offsets = counts_to_offsets(lengths)
        word_ends = np.repeat(offsets[1:], lengths)
        longest_tokens, match_ends = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes << 8 | data[starts + depth]) + 1
            depth += 1
            tokens = self._node_tokens[nodes]
            is_match = tokens != _NO_TOKEN
            match_starts = starts[is_match]
            longest_tokens[match_starts], match_ends[match_starts] = (
                tokens[is_match],
                match_starts + depth,
            )
            is_active = (nodes > 0) & (starts + depth < word_ends[starts])
            starts = starts[is_active]
            nodes = nodes[is_active]

        is_token_start = np.zeros(len(data), bool)
        cursors = offsets[:-1]
        while len(cursors):
            is_token_start[cursors] = True
            cursors = match_ends[cursors[match_ends[cursors] < word_ends[cursors]]]
        return longest_tokens[is_token_start], row_sums(is_token_start, lengths)

    def compatible(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return whether the bytes of each token pair encode back to the same pair."""
        return self._stay_apart(lefts, rights, np.full(len(lefts), _NO_MERGE_RANK))

    def _stay_apart(
        self, lefts: np.ndarray, rights: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Return True for each pair whose token boundary is not crossed by a merge ranked below ``rank_limits``.

        Undoes the merges that built both tokens in reverse order. At each step, the two subtokens at the
        boundary must not have been mergeable before another merge consumed one of them.
        """
        is_separate = np.ones(len(lefts), bool)
        pair_indices = np.arange(len(lefts))
        while len(pair_indices):
            crosses_boundary = self._ranks(lefts, rights) < rank_limits
            is_separate[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._born[lefts], self._born[rights]) >= 0
            )
            pair_indices = pair_indices[is_active]
            lefts = lefts[is_active]
            rights = rights[is_active]
            # Equal-rank merges apply left to right, so on a tie the boundary merge precedes the right token's.
            undo_left = self._born[lefts] > self._born[rights]
            rank_limits = np.where(undo_left, self._born[lefts], self._born[rights] + 1)
            lefts = np.where(undo_left, self._right[lefts], lefts)
            rights = np.where(undo_left, rights, self._left[rights])
        return is_separate

    def merge(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word in ``data`` with exact BPE, merging its leftmost lowest-rank pair until none remains."""
        slots = self._byte_tokens[data]
        offsets = counts_to_offsets(lengths)
        is_short = lengths <= _SHORT_WORD_BYTES
        short_mask = np.repeat(is_short, lengths)
        slots[short_mask] = self._merge_side_by_side(
            slots[short_mask], counts_to_row_indices(lengths[is_short])
        )
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            slots[start:end] = self._merge_by_heap(slots[start:end].tolist())
        has_token = slots != _NO_TOKEN
        return slots[has_token], row_sums(has_token, lengths)

    def _merge_side_by_side(
        self, slots: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        """Apply one merge per word per vectorised pass, writing the result to the left slot and clearing the right."""
        active = np.arange(len(slots))
        while len(active):
            tokens = slots[active]
            starts = np.flatnonzero(np.diff(word_indices[active], prepend=-1))
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[starts - 1] = _NO_MERGE_RANK
            min_ranks, positions = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(active)), starts),
                1 << 32,
            )
            has_merge = min_ranks < _NO_MERGE_RANK
            positions = positions[has_merge]
            slots[active[positions]], slots[active[positions + 1]] = (
                self._results[min_ranks[has_merge]],
                _NO_TOKEN,
            )
            keep_mask = np.repeat(has_merge, np.diff(starts, append=len(active)))
            keep_mask[positions + 1] = False
            active = active[keep_mask]
        return slots

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        """Apply BPE merges to a single word of any length in O(n log n) using a heap."""
        get_rank, size = self._rank_of.get, len(tokens)
        ranks = [get_rank(left << 32 | right) for left, right in pairwise(tokens)]
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        # The end sentinel also serves as the first token's predecessor, at index -1.
        tokens.append(_NO_TOKEN)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(tokens[pos] << 32 | tokens[right_pos]) != rank:
                continue
            tokens[pos], tokens[right_pos] = int(self._results[rank]), _NO_TOKEN
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank(tokens[left] << 32 | tokens[right])) is not None:
                    heapq.heappush(heap, (rank, left))
        return tokens[:size]


def _build_trie(vocab: dict[int, bytes]) -> tuple[pd.Index, np.ndarray]:
    """Return trie edges as ``node << 8 | byte``, where edge n leads to node n + 1, and each node's terminal token."""
    edges: dict[int, int] = {}
    node_tokens = {}
    for token, token_bytes in vocab.items():
        node = 0
        for byte in token_bytes:
            node = edges.setdefault(node << 8 | byte, len(edges) + 1)
        node_tokens[node] = token
    return pd.Index(list(edges)), np.array(
        [node_tokens.get(node, _NO_TOKEN) for node in range(len(edges) + 1)]
    )
