"""Tests for passage deduplication, using a brute-force set of all sliding windows as the reference."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, generate_text, with_conflicting_columns, words
from tests.support import (
    to_multiset,
    collect_by_key,
    connect_duckdb,
    rows,
    run_reference_sql,
)
from trayline.llm import passages
from trayline.llm.passages import shard_passages
from trayline.llm.substrings import passage_digests, remove_repeats
from trayline.session import materialize


def split(text):
    return re.findall(r"[^ \t-\r]+", text)


def brute_force_deduplicate(texts, window_size):
    seen, deduplicated = set(), []
    for tokens in map(split, texts):
        windows = [
            tuple(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        deduplicated.append(
            [word for pos, word in enumerate(tokens) if pos not in duplicate_positions]
        )
        seen.update(windows)
    return deduplicated


def assert_matches_brute_force(spark, texts, window_size, **options):
    actual = collect_by_key(
        remove_repeats(documents(spark, texts), window_size, **options),
        "doc_id",
        "kept_text",
        "n_removed",
    )
    expected = brute_force_deduplicate(texts, window_size)
    assert [(split(text), n_removed) for text, n_removed in actual.values()] == [
        (expected_words, len(split(text)) - len(expected_words))
        for text, expected_words in zip(texts, expected)
    ]


def generate_overlapping_texts(count, seed):
    """Generate texts that combine random words with lightly edited passages from earlier texts."""
    rng = random.Random(seed)
    texts = [words(700, seed)]
    for _ in range(count):
        tokens = []
        for source in rng.choices(texts, k=3):
            start = rng.randrange(len(source))
            tokens += source[start : start + rng.randint(30, 400)] + words(
                rng.randint(1, 9), rng.random()
            )
        texts.append([word if rng.random() > 0.01 else word.upper() for word in tokens])
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("shard_words", [1_000_000, 4000])
def test_removes_only_duplicate_windows_from_edited_and_spliced_copies(
    spark, shard_words
):
    assert_matches_brute_force(
        spark, generate_overlapping_texts(60, 1), 50, shard_words=shard_words
    )


@pytest.mark.parametrize("size", [1, 9])
def test_deduplicates_periodic_texts_without_broadcast_joins(
    spark, without_broadcasts, size
):
    rng = random.Random(size)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(40)] + [
        "a " * 600,
        "a b " * 300,
    ] * 2
    assert_matches_brute_force(spark, texts, size, shard_words=2000)


def test_shard_sizes_stay_bounded_when_all_documents_share_a_passage(spark):
    texts = [
        f"{generate_text(30, seed)} {generate_text(80, -1)} {generate_text(30, seed + 0.5)}"
        for seed in range(600)
    ]
    docs = documents(spark, texts).withColumn("text_hash", F.xxhash64("text"))
    shards = shard_passages(docs, 50, shard_words=4000).groupBy("shard")
    sizes = rows(shards.agg(F.expr("sum(size(split(text, ' '))) AS words")), "words")
    assert max(sizes) < 4 * 4000 and sum(sizes) < 3 * 600 * 140


def test_skips_windowing_of_exact_duplicates_in_oversized_groups(spark, monkeypatch):
    def materialize_spy(df):
        materialized_df = materialize(df)
        if {"anchor", "start"} <= set(materialized_df.columns):
            anchor_counts.append(materialized_df.count())
        return materialized_df

    anchor_counts, text = [], generate_text(200, 1)
    monkeypatch.setattr(passages, "materialize", materialize_spy)
    texts = [
        f"{generate_text(20, 2)} {text}",
        *[text, f"{text} {generate_text(20, 3)}"] * 100,
    ]
    assert_matches_brute_force(spark, texts, 50, shard_words=4000)
    assert len(anchor_counts) == 2 and anchor_counts[1] <= sum(
        len(split(unique_text)) for unique_text in set(texts)
    )


def test_handles_edge_case_rows_and_long_texts_and_preserves_whitespace(spark):
    line = "one two\tthree x four"
    long_text = generate_text(60_000, 0)
    texts = [
        (None, line),
        (1, None),
        (2, ""),
        (3, f" {line} {line}"),
        (3, line),
        (4, f"Keep\n\nthis {line}\nand  this"),
        (5, line),
        (5, line),
        (6, line.upper()),
        (7, long_text),
        (8, f"a {long_text} b {line}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts),
        "repeats",
        "kept_text",
        "row",
        "text_hash",
        "offset",
        "home",
    )
    deduplicated_df = remove_repeats(docs, 4)
    assert rows(deduplicated_df, "doc_id", "kept_text", "repeats", "n_removed") == [
        (None, line, [], 0),
        (1, None, [], 0),
        (2, "", [], 0),
        (3, f" {line} {line}", [], 0),
        (3, line, [], 0),
        (4, "Keep\n\nthis and  this", [(2, 6)], 4),
        (5, "", [(0, 4)], 4),
        (5, "", [(0, 4)], 4),
        (6, line.upper(), [], 0),
        (7, long_text, [], 0),
        (8, "a b ", [(1, 60_001), (60_002, 60_006)], 60_004),
    ]
    assert set(rows(deduplicated_df, "row", "text_hash", "offset", "home")) == {
        ("clash",) * 4
    }
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_corpus_digests_match_reference_sql(spark, data_dir):
    digests_df = passage_digests(spark, str(data_dir / "sf0.01"))
    assert to_multiset(digests_df.collect()) == to_multiset(
        run_reference_sql(connect_duckdb(data_dir / "sf0.01"), "passage_digests")
    )
    assert not digests_df.filter("n_removed > 0").isEmpty()
