"""Shard passages so that every window is co-located with its first occurrence, avoiding cross-shard lookups.

A window's anchor (minimizer) is the minimum hash of its short phrases, so identical windows have the same anchor
and adjacent windows usually do. An anchor's first occurrence determines the bucket (the ``home`` column) of all its
windows. Only hashes are shuffled to assign buckets, and text is shuffled only if its anchor is in multiple documents.

Duplicate passages, or boilerplate shared by different passages, can skew a bucket. In that case each duplicate only
needs to be co-located with the first copy, and first copies are re-anchored on whole windows. Either way only the
first occurrence needs indexing, so later ones can be spread over any number of shards.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.batches import (
    to_list_array,
    to_struct_array,
    hash_words,
    counts_to_offsets,
    counts_to_row_indices,
    splitmix64,
    concat_ranges,
    split_words,
)
from trayline.operators.reshape import union_all
from trayline.operators.skew import as_lookup, broadcast_if_few
from trayline.session import materialize

# A passage contains the windows that start within one block of this many words.
BLOCK_WORDS = 256

_PHRASES_PER_WINDOW = 4
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PIECE_KEY = ["doc_id", "piece"]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. The optimizer would otherwise repeat it per lambda call."""
    return F.get(F.transform(F.array(value), func), 0)


def anchor_runs(texts: pa.Array, window: int, phrase: int) -> pa.ListArray:
    """Return each text's runs of windows that share an anchor and a block, as (anchor, start, end) in word offsets."""
    words = split_words(texts)
    hashes = hash_words(words.distinct)[words.codes]
    min_hashes = np.zeros(max(len(hashes) - phrase + 1, 0), np.uint64)
    for offset in range(phrase):
        min_hashes *= _ODD_MULTIPLIER
        min_hashes += hashes[offset : offset + len(min_hashes)]
    min_hashes, width = splitmix64(min_hashes), 1
    while step := min(width, window - phrase + 1 - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    window_counts = np.maximum(words.counts - window + 1, 0)
    anchors = min_hashes[
        concat_ranges(counts_to_offsets(words.counts)[:-1], window_counts)
    ]
    starts = concat_ranges(np.zeros_like(window_counts), window_counts)
    run_offsets = np.flatnonzero(
        (anchors != np.roll(anchors, 1)) | (starts % BLOCK_WORDS == 0)
    )
    start = starts[run_offsets].astype(np.int32)
    end = (
        start
        + np.diff(run_offsets, append=len(anchors)).astype(np.int32)
        + (window - 1)
    )
    runs = to_struct_array(
        anchor=anchors[run_offsets].view(np.int64), start=start, end=end
    )
    return to_list_array(
        runs,
        np.bincount(
            counts_to_row_indices(window_counts)[run_offsets], minlength=len(texts)
        ),
    )


def _assign_buckets(segments: DataFrame, window: int, phrase: int) -> DataFrame:
    """Extract passages whose anchors also occur in another document, with their ``home`` bucket and ``words`` count."""

    @F.arrow_udf("array<struct<anchor long, start int, end int>>")
    def find_anchor_runs(texts: pa.Array) -> pa.Array:
        return anchor_runs(texts, window, phrase)

    segments = segments.select("doc_id", "text_hash", "offset", "text").withColumn(
        "piece", F.xxhash64("text")
    )
    # Anchoring on whole windows emits a row per word, so deduplicate passages within each document first.
    anchor_input = (
        segments.select(*_PIECE_KEY, "text").distinct()
        if phrase == window
        else segments
    )
    runs = materialize(
        anchor_input.select(*_PIECE_KEY, F.inline(find_anchor_runs("text")))
    )
    anchor_stats = runs.groupBy("anchor").agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.expr(
            f"min_by(xxhash64(doc_id, piece, start DIV {BLOCK_WORDS}), doc_id) AS home"
        ),
    )
    is_indexed = "doc_id = first" if phrase == window else "doc_id < last"
    span_expr = f"""struct(home, min(start) AS start, max(end) - min(start) AS words,
        bool_or({is_indexed}) AS indexed, bool_or(doc_id > first) AS streamed) AS cut"""
    spans = (
        runs.join(materialize(anchor_stats.filter("first < last")), "anchor")
        .groupBy(*_PIECE_KEY, "home", F.expr(f"start DIV {BLOCK_WORDS}"))
        .agg(F.expr(span_expr))
        .groupBy(*_PIECE_KEY)
        .agg(F.collect_list("cut").alias("cuts"))
    )

    def add_span_text(words: Column) -> Column:
        return F.transform(
            "cuts",
            lambda span: span.withField(
                "text", F.array_join(F.slice(words, span.start + 1, span.words), " ")
            ),
        )

    passages = segments.join(broadcast_if_few(materialize(spans)), _PIECE_KEY).select(
        "doc_id",
        "text_hash",
        "offset",
        F.inline(
            bind_once(F.regexp_extract_all("text", F.lit(r"\S+"), 0), add_span_text)
        ),
    )
    return materialize(
        passages.withColumn("offset", F.col("offset") + F.col("start")).drop("start")
    )


def _rebucket_passages(passages: DataFrame, window: int) -> DataFrame:
    """Reassign ``passages`` from skewed buckets. Each passage is split into windows only in its first document."""
    distinct_texts = passages.groupBy("text", "words").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    distinct_texts = materialize(distinct_texts)
    with_first_doc = passages.join(distinct_texts.select("text", "first"), "text")
    duplicates = with_first_doc.filter("doc_id > first").withColumn(
        "indexed", F.lit(False)
    )
    originals = distinct_texts.filter("first < last").selectExpr(
        "first AS doc_id", "text", "words", "true AS indexed"
    )
    exact_matches = union_all([duplicates, originals]).withColumns(
        {"home": F.xxhash64("text"), "streamed": ~F.col("indexed")}
    )
    return _assign_buckets(
        with_first_doc.filter("doc_id = first"), window, window
    ).unionByName(exact_matches.select(passages.columns))


def _find_skewed_buckets(passages: DataFrame, max_words: int) -> DataFrame:
    """Return the buckets larger than ``max_words``, with the number of ``salts`` each needs to fit that limit."""
    salt_counts = passages.groupBy("home").agg(
        F.ceil(F.sum("words") / max_words).alias("salts")
    )
    return as_lookup(salt_counts.filter("salts > 1"), ["home"])


def _salt_skewed_buckets(passages: DataFrame, max_words: int) -> DataFrame:
    """Salt skewed buckets: a streamed passage gets one salt, and an indexed passage is replicated to all salts."""
    with_salt_counts = passages.join(
        _find_skewed_buckets(passages, max_words), "home", "left"
    ).fillna({"salts": 1})
    salt = F.expr(
        "explode(if(indexed, sequence(0, salts - 1), array(pmod(xxhash64(doc_id, offset), salts))))"
    )
    return (
        with_salt_counts.withColumn("salt", salt)
        .withColumn("home", F.xxhash64("home", "salt"))
        .select(*passages.columns)
    )


def shard_passages(docs: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Assign passages of ``docs`` (doc_id, text_hash, text) that may share a window to shards of about ``shard_words``.

    Every row has ``doc_id``, ``text`` and ``shard``. A ``streamed`` row also has its document's ``text_hash`` and its
    word ``offset`` in that document. Any window that also occurs in a document with a smaller id appears in a
    ``streamed`` passage, and in an ``indexed`` passage from such a document in the same shard.
    """
    max_bucket_words = max(shard_words // 4, 1)
    passages = _assign_buckets(
        docs.withColumn("offset", F.lit(0)),
        window,
        max(window // _PHRASES_PER_WINDOW, 1),
    )
    skewed_buckets = materialize(
        _find_skewed_buckets(passages, max_bucket_words).select("home")
    )
    if not skewed_buckets.isEmpty():
        skewed_buckets = broadcast_if_few(skewed_buckets)
        rebucketed = _rebucket_passages(
            passages.join(skewed_buckets, "home", "left_semi"), window
        )
        passages = passages.join(skewed_buckets, "home", "left_anti").unionByName(
            _salt_skewed_buckets(rebucketed, max_bucket_words)
        )
    n_shards = ceil((passages.agg(F.sum("words")).first()[0] or 1) / shard_words)
    return passages.withColumn("shard", F.pmod("home", F.lit(n_shards))).drop(
        "home", "words"
    )
