"""Exact counts of frequent words and phrases per language.

Each task splits its texts into shards and enumerates each shard's phrases with a bidirectional FM-index. The
counts are then summed across shards. Most phrases occur once and would only inflate that shuffle, so a first pass
aggregates bigrams and trigrams into hashed counters, which never underestimate. A shard's text is split at every
bigram whose counter is below the threshold, and a phrase is emitted only if all its trigram counters reach it.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.llm.batches import (
    flatten_list_array,
    to_list_array,
    hash_words,
    with_small_arrow_batches,
    counts_to_offsets,
    splitmix64,
)
from trayline.llm.fm_index import BidirectionalIndex
from trayline.session import materialize

UNKNOWN_LANGUAGE = "und"
# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

_NORMALISATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(PHRASE_DELIMITERS),
)
# Counters are partitioned into banks, one per _BANK_BYTES of text, which gives about four increments per counter.
_BANK_COUNTERS, _BANK_BYTES = 1 << 20, 16 << 20
# The bitmap of frequent counters is capped at 32 MB. Past that, more rare phrases reach the exact aggregation.
_BITS_PER_COUNTER = 64
_MOST_BITMAP_WORDS = 1 << 22
_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "phrase": pa.string(), "length": pa.int32(), "f": pa.int64()}
)

HashFilter = Callable[[np.ndarray], np.ndarray]


class Shard(NamedTuple):
    """Dictionary-encoded texts in one language.

    ``codes`` index into the ``distinct`` words, and ``continues`` flags words in the same segment as the previous word.
    """

    lang: str
    distinct: pa.Array
    hashes: np.ndarray
    codes: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(cls, lang: str, texts: list[bytes]) -> "Shard":
        """Build a shard: lowercase A-Z, then split into segments on delimiters and into words on spaces and tabs."""
        text = np.frombuffer(
            b"\n".join([b"", *texts, b""]).translate(_NORMALISATION_TABLE), np.uint8
        )
        is_delimiter = text == ord("\n")
        in_word = ~is_delimiter & (text != ord(" "))
        before_starts, ends = (
            np.flatnonzero(in_word[:-1] != in_word[1:]).reshape(-1, 2).T
        )
        offsets = pa.py_buffer(counts_to_offsets(ends - before_starts).astype(np.int32))
        data = pa.py_buffer(text[in_word])
        encoded = pa.StringArray.from_buffers(
            len(ends), offsets, data
        ).dictionary_encode()
        continues = np.ones(len(ends) + 1, bool)
        continues[np.searchsorted(ends, np.flatnonzero(is_delimiter))] = False
        vocabulary = (
            encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        )
        hashes = hash_words(vocabulary) ^ hash_words([lang.encode()])
        return cls(
            lang, encoded.dictionary, hashes, encoded.indices.to_numpy(), continues[:-1]
        )

    def runs(self, length: int) -> list[np.ndarray]:
        """Return the codes of all n-grams of ``length`` words within a segment, as one array per word position."""
        ends = np.flatnonzero(
            reduce(
                np.logical_and,
                (np.roll(self.continues, lag) for lag in range(length - 1)),
            )
        )
        return [self.codes[ends - lag] for lag in reversed(range(length))]

    def hashed(self, columns: Iterable[np.ndarray]) -> np.ndarray:
        """Hash each phrase. Hashes are consistent across all shards of the same language."""
        return splitmix64(
            reduce(
                lambda acc, word_hash: splitmix64(acc) + word_hash,
                map(self.hashes.take, columns),
            )
        )


def _counter_indices(hashes: np.ndarray, n_banks: int) -> np.ndarray:
    return (hashes % np.uint64(n_banks * _BANK_COUNTERS)).astype(np.int64)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[Shard]:
    def split_by_language(buffered: list[pa.RecordBatch]) -> Iterator[Shard]:
        grouped = (
            pa.Table.from_batches(buffered)
            .group_by("lang", use_threads=False)
            .aggregate([("text", "list")])
        )
        for lang, texts in zip(grouped["lang"], grouped["text_list"]):
            yield Shard.of(lang.as_py(), texts.as_py())

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(b.nbytes for b in buffered) >= shard_bytes:
            yield from split_by_language(buffered)
            buffered = []
    if buffered:
        yield from split_by_language(buffered)


def _build_frequent_bitmap(
    texts: DataFrame, n_banks: int, min_count: int, shard_bytes: int
) -> np.ndarray:
    """Build a bitmap with a bit set for each counter reaching ``min_count``, at its index modulo the bitmap size."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            hashes = np.concatenate(
                [shard.hashed(shard.runs(length)) for length in (2, 3)]
            )
            counters, counts = np.unique(
                _counter_indices(hashes, n_banks), return_counts=True
            )
            bank_ids, sizes = np.unique(counters // _BANK_COUNTERS, return_counts=True)
            slots, counts = (
                to_list_array(values.astype(np.int32), sizes)
                for values in (counters % _BANK_COUNTERS, counts)
            )
            yield pa.record_batch({"bank": bank_ids, "slots": slots, "counts": counts})

    def find_frequent_counters(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_BANK_COUNTERS, np.int64)
        for batch in batches:
            np.add.at(
                totals,
                flatten_list_array(batch["slots"])[0],
                flatten_list_array(batch["counts"])[0].astype(np.int64),
            )
        yield pa.record_batch(
            {
                "counter": key[0].as_py() * _BANK_COUNTERS
                + np.flatnonzero(totals >= min_count)
            }
        )

    partial_counts = texts.mapInArrow(
        count_ngrams, "bank long, slots array<int>, counts array<int>"
    )
    frequent_counters = materialize(
        partial_counts.groupBy("bank").applyInArrow(
            find_frequent_counters, "counter long"
        )
    )
    bitmap = np.zeros(
        min(
            frequent_counters.count() * _BITS_PER_COUNTER // 64 + 1, _MOST_BITMAP_WORDS
        ),
        np.int64,
    )
    bits = F.expr("bit_or(shiftleft(1L, int(counter % 64))) AS bits")
    bitmap_words = (
        frequent_counters.groupBy(F.expr(f"counter DIV 64 % {len(bitmap)} AS word"))
        .agg(bits)
        .toArrow()
    )
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap


def count_shard_phrases(
    shard: Shard, may_be_frequent: HashFilter, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's total word count, per-word counts, and counts of the phrases that pass ``may_be_frequent``."""

    def build_batch(
        phrases: pa.Array, length: int, counts: np.ndarray
    ) -> pa.RecordBatch:
        lengths = np.full(len(counts), length, np.int32)
        return pa.record_batch(
            [pa.repeat(shard.lang, len(counts)), phrases, lengths, counts],
            _COUNTS_SCHEMA,
        )

    yield build_batch(pa.array([""]), 0, np.array([len(shard.codes)]))
    yield build_batch(shard.distinct, 1, np.bincount(shard.codes))
    is_bigram_end = shard.continues.copy()
    is_bigram_end[shard.continues] = may_be_frequent(shard.hashed(shard.runs(2)))
    if not is_bigram_end.any():
        return
    in_bigram = is_bigram_end | np.roll(is_bigram_end, -1)
    unique_codes, ids = np.unique(shard.codes[in_bigram], return_inverse=True)
    lengths = np.diff(np.flatnonzero(~is_bigram_end[in_bigram]), append=len(ids))
    for phrases, counts in BidirectionalIndex(ids + 1, lengths, max_words).phrases():
        columns = unique_codes[phrases.T - 1]
        is_candidate = np.ones(len(counts), bool)
        for start in range(len(columns) - 2):
            is_candidate &= may_be_frequent(shard.hashed(columns[start : start + 3]))
        texts = pc.binary_join_element_wise(
            *map(shard.distinct.take, columns[:, is_candidate]), " "
        )
        yield build_batch(texts, len(columns), counts[is_candidate])


def count_phrases(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return (lang, phrase, length, f) for phrases of up to ``max_words`` that occur at least ``min_count`` times.

    Overlapping occurrences are counted. The empty phrase (length 0) holds the total word count of its language.
    ``shard_bytes`` bounds memory per task and does not affect the result.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    texts = (
        with_small_arrow_batches(docs)
        .select(lang, F.col("text").cast("binary"))
        .filter("text IS NOT NULL")
    )
    n_banks = ceil((texts.agg(F.sum(F.length("text"))).first()[0] or 1) / _BANK_BYTES)
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_frequent_bitmap(texts, n_banks, min_count, shard_bytes)
    )

    def may_be_frequent(hashes: np.ndarray) -> np.ndarray:
        counters = _counter_indices(hashes, n_banks)
        return (
            bitmap.value[(counters >> 6) % len(bitmap.value)] >> (counters & 63) & 1
            == 1
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, shard_bytes):
            yield from count_shard_phrases(shard, may_be_frequent, max_words)

    counts = texts.mapInArrow(
        count_partition, "lang string, phrase string, length int, f long"
    )
    return (
        counts.groupBy("lang", "phrase", "length")
        .agg(F.sum("f").alias("f"))
        .filter(F.col("f") >= min_count)
    )
