"""Shingle sets and their parity sketches.

A set's sketch is a vector of 2^64 bits in which each shingle flips the bit indexed by its hash. Shared
shingles cancel, so the Hamming distance between two sketches never exceeds the size of the sets' symmetric
difference. The vector is never materialised. Two XOR-compressed forms preserve that bound:

- splitting it into blocks, each stored as the XOR of its set bit positions, gives the pigeonhole join keys;
- folding it to a few bits per shingle gives a popcount filter that rejects most candidate pairs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from trayline.llm.batches import (
    flatten_list_array,
    to_list_array,
    to_struct_array,
    hash_words,
    counts_to_offsets,
    counts_to_row_indices,
    row_sums,
    splitmix64,
    concat_ranges,
    split_words,
)
from trayline.llm.tiles import UnionFind

# Using more blocks than the pigeonhole principle requires lets a document drop its frequent block keys.
_BLOCKS_PER_DIFFERENCE = 1.4
_SPARE_BLOCKS = 24
_FOLDED_BITS_PER_SHINGLE = 4


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, and the number of shingles per text.

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad between texts so that short texts still fill one shingle.
    starts = counts_to_offsets(words.counts + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = hash_words(words.distinct)[
        words.codes
    ]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for position in range(shingle_size):
        window_hashes = splitmix64(
            window_hashes + padded[position : position + len(window_hashes)]
        )

    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    hashes = window_hashes[concat_ranges(starts[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], row_sums(is_first[:-1], counts)


class Blocks(NamedTuple):
    """Block keys for a batch of sets. Each set has one sketch per size band in which it could have a match.

    A sketch agrees with the sketch of any matching set in more than ``spare`` blocks.
    """

    sketches_per_set: np.ndarray
    bands: np.ndarray
    spares: np.ndarray
    keys_per_sketch: np.ndarray
    keys: np.ndarray

    def without_repeats(self) -> "Blocks":
        """Deduplicate the batch's keys. Duplicates are known to be shared, so they are subtracted from ``spares``."""
        keys = pd.Index(self.keys)
        is_first = ~keys.duplicated()
        is_duplicate = keys.duplicated(keep=False)
        spares = self.spares - row_sums(is_duplicate, self.keys_per_sketch)
        key_counts = row_sums(is_first, self.keys_per_sketch)
        return self._replace(
            spares=spares, keys_per_sketch=key_counts, keys=self.keys[is_first]
        )

    def as_arrow(self) -> pa.ListArray:
        """Convert to an Arrow array with one list of (band, spare, keys) structs per set."""
        sketches = to_struct_array(
            band=self.bands,
            spare=self.spares,
            keys=to_list_array(self.keys, self.keys_per_sketch),
        )
        return to_list_array(sketches, self.sketches_per_set)


class Sketcher(NamedTuple):
    """Builds sketches and matches sets whose Jaccard similarity is at least ``percent``.

    Band ``b`` covers set sizes with bit length ``b``. A pair belongs to the band of its smaller set.
    """

    percent: int

    def _allowance(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of a matching pair, given the size of its smaller set."""
        return smaller_size * (100 - self.percent) // self.percent

    def blocks(self, hashes: np.ndarray, sizes: np.ndarray) -> Blocks:
        """Split each sketch into more blocks than can differ between matching sets in its band."""
        max_band = np.frexp(sizes)[1]
        min_band = np.frexp(-(-sizes * self.percent // 100))[1]
        band_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
        set_indices = counts_to_row_indices(band_counts)
        bands = concat_ranges(min_band, band_counts)
        max_sizes = (1 << bands) - 1
        lengths = sizes[set_indices]
        block_counts = (self._allowance(max_sizes) * _BLOCKS_PER_DIFFERENCE).astype(
            np.int64
        ) + _SPARE_BLOCKS

        keys = splitmix64(concat_ranges(bands << 40, block_counts).astype(np.uint64))
        sketch_hashes = hashes[
            concat_ranges(counts_to_offsets(sizes)[set_indices], lengths)
        ]
        block_indices = (sketch_hashes >> 33).astype(np.int64) * np.repeat(
            block_counts, lengths
        ) >> 31
        np.bitwise_xor.at(
            keys,
            np.repeat(counts_to_offsets(block_counts)[:-1], lengths) + block_indices,
            sketch_hashes,
        )
        spares = block_counts - self._allowance(np.minimum(lengths, max_sizes)) - 1
        return Blocks(band_counts, bands, spares, block_counts, keys.view(np.int64))

    def _links(
        self, tile: pa.Table, n_left: int, components: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a tile's matching row pairs in different ``components``, which the caller may merge while iterating."""
        hashes, sizes = flatten_list_array(tile["shingles"])
        sets = np.split(hashes.view(np.uint64), counts_to_offsets(sizes)[1:-1])
        sketches = fold(hashes.view(np.uint64), sizes)
        for row in range(n_left):
            start = row + 1 if n_left == len(tile) else n_left
            candidates = start + np.flatnonzero(components[start:] != components[row])
            max_diffs = (
                (sizes[candidates] + sizes[row])
                * (100 - self.percent)
                // (100 + self.percent)
            )
            size_mask = np.abs(sizes[candidates] - sizes[row]) <= max_diffs
            candidates = candidates[size_mask]
            max_diffs = max_diffs[size_mask]
            sketch_mask = (
                np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
                    axis=1, dtype=np.int64
                )
                <= max_diffs
            )
            for other, max_diff in zip(candidates[sketch_mask], max_diffs[sketch_mask]):
                if (
                    components[other] != components[row]
                    and _symmetric_difference_size(sets[row], sets[other]) <= max_diff
                ):
                    yield row, other

    def link(self, tile: pa.Table, n_left: int) -> pa.Table:
        """Return edges connecting all matching sets in a tile (id, shingles), skipping already connected pairs."""
        union_find = UnionFind(tile["id"].to_numpy())
        for pair in self._links(tile, n_left, union_find.roots):
            union_find.join(list(pair))
        return union_find.edges()

    def count_links(self, tile: pa.Table, n_left: int) -> pa.Table:
        """Return the edges of :meth:`link` with a ``links`` column: the sum of ``copies`` over each set's matches."""
        union_find = UnionFind(tile["id"].to_numpy())
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        for row, other in self._links(tile, n_left, union_find.ids):
            link_counts[row] += copies[other]
            link_counts[other] += copies[row]
            if union_find.roots[row] != union_find.roots[other]:
                union_find.join([row, other])
        return (
            union_find.edges()
            .append_column("links", pa.array(link_counts))
            .filter(link_counts > 0)
        )


def fold(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XOR-fold the sketches to a common width, returning one row of 64-bit words per set."""
    width = int(sizes.mean()) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
    words = np.zeros(len(sizes) * width, np.uint64)
    word_indices = counts_to_row_indices(sizes) * width + (
        (hashes >> 6) % width
    ).astype(np.int64)
    np.bitwise_xor.at(words, word_indices, np.uint64(1) << (hashes & 63))
    return words.reshape(-1, width)


def _symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the symmetric difference of two sorted sets."""
    intersection_size = np.count_nonzero(
        right.take(right.searchsorted(left), mode="clip") == left
    )
    return len(left) + len(right) - 2 * intersection_size
