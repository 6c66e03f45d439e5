"""Exact substring deduplication: remove long passages that also appear in an earlier document.

Passages are partitioned by content into bounded-size shards. Each shard builds a compressed FM-index, streams its
later passages through it to compute matching statistics, and emits the matches that meet the length threshold.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.llm.batches import (
    with_small_arrow_batches,
    counts_to_offsets,
    counts_to_row_indices,
    split_words,
)
from trayline.llm.corpus import read_corpus
from trayline.llm.fm_index import END, MatchIndex
from trayline.llm.passages import bind_once, shard_passages
from trayline.operators.skew import broadcast_if_few
from trayline.session import materialize

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def _matching_statistics(
    indexed: pa.Table, streamed: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each streamed word's longest match length in a document with a smaller id, and word counts per passage."""
    passages = pa.concat_tables(
        table.select(["doc_id", "text"]) for table in (indexed, streamed)
    )
    words = split_words(passages["text"].combine_chunks())
    doc_ranks = np.unique(passages["doc_id"], return_inverse=True)[1]
    lengths = np.split(words.counts, [len(indexed)])
    doc_ranks = np.split(doc_ranks, [len(indexed)])
    index_codes, query_codes = np.split(words.codes + 1, [lengths[0].sum()])
    if not len(index_codes):
        return np.zeros_like(query_codes), lengths[1]
    # Codes are assigned in order of first appearance, so words missing from the index have the highest codes.
    query_codes[query_codes > index_codes.max()] = END
    return (
        MatchIndex(index_codes, lengths[0], doc_ranks[0]).matching_statistics(
            query_codes, lengths[1], doc_ranks[1]
        ),
        lengths[1],
    )


def find_maximal_matches(shard: pa.Table, min_words: int) -> pa.Table:
    """Return maximal matches of at least ``min_words`` in a shard's streamed passages, as document word offsets."""
    earliest = (
        shard.filter(shard["indexed"])
        .group_by("text", use_threads=False)
        .aggregate([("doc_id", "min")])
    )
    streamed = shard.filter(shard["streamed"])
    match_lengths, word_counts = _matching_statistics(
        earliest.rename_columns({"doc_id_min": "doc_id"}), streamed
    )
    # A match shorter than the previous one is just its suffix, so it is not maximal.
    positions = np.flatnonzero(
        (match_lengths >= min_words) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    rows = counts_to_row_indices(word_counts)[positions]
    starts = (
        streamed["offset"].to_numpy()[rows]
        + positions
        - counts_to_offsets(word_counts)[rows]
    ).astype(np.int32)
    matches = streamed.select(_DOCUMENT_KEY).take(rows)
    return matches.append_column("start", pa.array(starts)).append_column(
        "end", pa.array(starts + match_lengths[positions])
    )


def find_repeats(
    docs: DataFrame, min_words: int = 50, shard_words: int = 1_000_000
) -> DataFrame:
    """Return (doc_id, text_hash, repeats) for texts in ``docs`` that duplicate a passage from an earlier document.

    ``repeats`` lists the duplicate spans as sorted, disjoint (start, end) ranges of zero-based word offsets.
    """
    if min_words < 1:
        raise ValueError("A passage has at least one word.")
    texts = with_small_arrow_batches(docs).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    shards = shard_passages(texts.dropna(), min_words, shard_words).groupBy("shard")
    matches = shards.applyInArrow(
        lambda shard: find_maximal_matches(shard, min_words),
        "doc_id long, text_hash long, start int, end int",
    )
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "stretch", F.count_if(F.col("start") > prev_max_end).over(doc_window)
        )
        .groupBy(*_DOCUMENT_KEY, "stretch")
        .agg(F.expr("struct(min(start) AS start, max(end) AS end) AS repeat"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("repeat")).alias("repeats"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans``, preserving the trailing whitespace of each remaining word."""

    def get_remaining_words(words: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.size(words))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    return F.array_join(
        bind_once(F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0), get_remaining_words),
        "",
    )


def remove_repeats(
    docs: DataFrame, min_words: int = 50, shard_words: int = 1_000_000
) -> DataFrame:
    """Add ``kept_text``, ``repeats`` and ``n_removed`` to ``docs`` (doc_id, text).

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of ``min_words``
    consecutive words that also appear in the original text of a document with a smaller id. First
    occurrences and duplicates within a single document are therefore kept.

    Texts without duplicates, including null, empty and short ones, are unchanged. Long texts are searched
    in full, block by block. Rows with the same id are not deduplicated against each other, duplicate rows get
    the same result, and rows with a null id are excluded from matching. Empty input gives empty output. Existing
    output columns are overwritten and others preserved. ``shard_words`` bounds task memory without affecting results.
    """
    duplicate_spans = broadcast_if_few(
        materialize(find_repeats(docs, min_words, shard_words))
    )
    keyed = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    text = F.col("row.text")
    repeats = F.coalesce("repeats", F.array())
    output_row = (
        F.col("row")
        .withField(
            "kept_text",
            F.when(F.isnull("repeats"), text).otherwise(
                _remove_spans(text, F.col("repeats"))
            ),
        )
        .withField("repeats", repeats)
        .withField(
            "n_removed",
            F.aggregate(
                repeats,
                F.lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
        )
    )
    return (
        keyed.join(duplicate_spans, _DOCUMENT_KEY, "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


@job
def deduplicate_passages(
    spark: SparkSession, source_dir: str, min_words: int = 50
) -> DataFrame:
    """Return the documents after removing passages that also appear in an earlier document."""
    return remove_repeats(read_corpus(spark, source_dir), min_words)


@job
def passage_digests(
    spark: SparkSession, source_dir: str, min_words: int = 50
) -> DataFrame:
    """Return each document's word count, number of words removed as duplicates, and SHA-256 of the remaining words."""
    deduplicated = deduplicate_passages(spark, source_dir, min_words)
    return deduplicated.withColumn(
        "kept",
        F.regexp_extract_all(F.coalesce("kept_text", F.lit("")), F.lit(r"\S+"), 0),
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )
