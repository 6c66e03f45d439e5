"""Array helpers for processing Arrow batches in Spark tasks.

A batch of lists is represented as a flat array of values plus ``counts``, the number of values in each row.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from trayline.session import apply_session_defaults

# A task's intermediate arrays are about 20x its batch size, so limit batches by bytes as well as by rows.
BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Apply the default Arrow batch size limit to the session and return ``df`` unchanged."""
    apply_session_defaults(df.sparkSession, BATCH_DEFAULTS)
    return df


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_row_indices(counts: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the integer values of each row; 0 for an empty row."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and per-row counts."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list array into values and per-row counts. Null lists are treated as empty."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of a batch: ``codes`` holds indices into ``distinct``, in text order."""

    distinct: list[bytes]
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. A null text has no words."""
    segments = pc.ascii_split_whitespace(texts.fill_null(""))
    flat_segments = segments.flatten().cast(pa.binary())
    is_word = pc.binary_length(flat_segments).to_numpy() > 0
    encoded = flat_segments.filter(is_word).dictionary_encode()
    counts = row_sums(is_word, pc.list_value_length(segments).to_numpy())
    return EncodedWords(
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
        counts,
    )


def hash_words(words: list[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each word that is deterministic across machines."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
