"""Speculative byte-level BPE encoding, and decoding.

For each distinct word in a batch, greedy longest-match proposes tokens and a vectorised check validates
adjacent token pairs. Only words that fail fall back to pairwise merging. No shuffle is required.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.llm.batches import (
    to_list_array,
    to_struct_array,
    with_small_arrow_batches,
    counts_to_offsets,
    counts_to_row_indices,
    row_sums,
    concat_ranges,
)
from trayline.llm.corpus import read_corpus
from trayline.llm.merges import MergeTable
from trayline.llm.pretokens import WordSplitter
from trayline.llm.vocabulary import is_plain_byte_level, read_tokenizer, token_bytes


class BpeTokenizer(NamedTuple):
    """A BPE merge table, the special token ids, and each token's bytes indexed by id (``spellings``)."""

    merges: MergeTable
    special_ids: dict[bytes, int]
    spellings: pa.Array


def load_tokenizer(path: str | None = None) -> BpeTokenizer:
    """Read a byte-level ``tokenizer.json``. Its truncation and padding settings are not used."""
    config = read_tokenizer(path)
    if not is_plain_byte_level(config):
        raise ValueError(
            "Only byte-level BPE without normalisation or word markers is supported."
        )
    vocab = config["model"]["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    id_to_bytes = {token_id: token_bytes(token) for token, token_id in vocab.items()}
    merges = MergeTable(
        id_to_bytes, [(vocab[left], vocab[right]) for left, right in pairs]
    )
    special_ids = {
        added_token["content"].encode(): added_token["id"]
        for added_token in config["added_tokens"]
    }
    id_to_bytes |= {token_id: token for token, token_id in special_ids.items()}
    vocab_bytes = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    return BpeTokenizer(merges, special_ids, pa.array(vocab_bytes))


def _flatten_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.binary_length(words).to_numpy()
    return np.frombuffer(words.buffers()[2], np.uint8, lengths.sum()), lengths


def _encode_words(
    words: pa.Array, merges: MergeTable, special_ids: dict[bytes, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of all words as a flat array, in order, and the token count per word."""
    dict_encoded = words.dictionary_encode()
    proposed, proposed_counts = merges.propose(*_flatten_bytes(dict_encoded.dictionary))
    word_indices = counts_to_row_indices(proposed_counts)
    pair_starts = np.flatnonzero(word_indices[1:] == word_indices[:-1])
    failed = np.zeros(len(proposed_counts), bool)
    failed[
        word_indices[
            pair_starts[
                ~merges.compatible(proposed[pair_starts], proposed[pair_starts + 1])
            ]
        ]
    ] = True
    merged, merged_counts = merges.merge(
        *_flatten_bytes(dict_encoded.dictionary.filter(failed))
    )

    # Candidate encodings are laid out in order: special tokens, greedy proposals, then exact merges.
    tokens = np.concatenate(
        [np.fromiter(special_ids.values(), np.int64), proposed, merged]
    ).astype(np.int32)
    counts = np.concatenate(
        [np.ones(len(special_ids), np.int64), proposed_counts, merged_counts]
    )
    ordinary_idx = len(special_ids) + np.where(
        failed, len(failed) + np.cumsum(failed) - 1, np.arange(len(failed))
    )
    special_idx = (
        pc.index_in(dict_encoded.dictionary, pa.array(special_ids.keys(), words.type))
        .fill_null(-1)
        .to_numpy()
    )
    selected_idx = np.where(special_idx >= 0, special_idx, ordinary_idx)[
        dict_encoded.indices.to_numpy()
    ]
    return (
        tokens[
            concat_ranges(counts_to_offsets(counts)[selected_idx], counts[selected_idx])
        ],
        counts[selected_idx],
    )


def _encode_batches(
    batches: Iterator[pa.Array], merges: MergeTable, special_ids: dict[bytes, int]
) -> Iterator[pa.Array]:
    splitter = WordSplitter([token.decode() for token in special_ids])
    for texts in batches:
        words, words_per_text = splitter.split(texts.fill_null("").to_pylist())
        tokens, tokens_per_word = _encode_words(words, merges, special_ids)
        yield to_list_array(tokens, row_sums(tokens_per_word, words_per_text))


def _decode_batch(id_lists: pa.Array, vocab_bytes: pa.Array) -> pa.Array:
    unknown_id = len(vocab_bytes)
    vocab_bytes = pa.concat_arrays([vocab_bytes, pa.array([b""])])
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = vocab_bytes.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    text_bytes = pc.binary_join(
        to_list_array(tokens, pc.list_value_length(id_lists).fill_null(0).to_numpy()),
        b"",
    )
    return pa.array(
        [data.decode(errors="replace") for data in text_bytes.to_pylist()], pa.string()
    )


def encode(
    docs: DataFrame, tokenizer: BpeTokenizer, match_special_tokens: bool = True
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for the full ``text`` of every row, including duplicates.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Special token strings
    map to their ids, or to ordinary tokens if ``match_special_tokens`` is false. Special tokens are never
    inserted. Existing columns with the output names are overwritten.
    """
    merges = tokenizer.merges
    special_ids = tokenizer.special_ids if match_special_tokens else {}

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encode_batches(batches, merges, special_ids)

    encoded = with_small_arrow_batches(docs).withColumn(
        "token_ids", encode_udf(F.make_valid_utf8("text"))
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Add or replace the ``decoded`` column by decoding ``token_ids``, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    vocab_bytes = tokenizer.spellings

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(id_lists, vocab_bytes)

    return with_small_arrow_batches(df).withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, so that a task needs one Python worker instead of two."""

    @F.arrow_udf("ids array<int>, text string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _encode_batches(
            batches, tokenizer.merges, tokenizer.special_ids
        ):
            yield to_struct_array(
                ids=id_lists, text=_decode_batch(id_lists, tokenizer.spellings)
            )

    round_tripped = with_small_arrow_batches(docs).withColumn(
        "token_ids", round_trip_udf(F.make_valid_utf8("text"))
    )
    ids = F.col("token_ids").ids
    text = F.col("token_ids").text
    return round_tripped.withColumns(
        {"token_ids": ids, "n_tokens": F.size(ids).cast("long"), "decoded": text}
    )


@job
def token_digests(
    spark: SparkSession, source_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of its ids and decoded text."""
    return encode_and_decode(
        read_corpus(spark, source_dir), load_tokenizer(tokenizer_file)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
