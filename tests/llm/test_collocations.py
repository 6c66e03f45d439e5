"""Test collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.samples import generate_text, with_conflicting_columns
from tests.support import (
    to_multiset,
    collect_by_key,
    connect_duckdb,
    frame,
    get_physical_plan,
    rows,
    run_reference_sql,
)
from trayline.llm import phrase_counts
from trayline.llm.collocations import (
    mine_collocations,
    phrase_collocations,
    score_phrases,
)

TEXT_SCHEMA = "lang string, text string"
RANKED_COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def count_ngrams(records, max_words=5):
    counts = defaultdict(Counter)
    for lang, text in records:
        for clause in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            tokens = re.findall(r"[^ \t]+", clause)
            counts["und" if lang is None else lang].update(
                tuple(tokens[start : start + size])
                for start in range(len(tokens))
                for size in range(min(max_words, len(tokens) - start) + 1)
            )
    return counts


def reference_collocations(records, min_count, top, nested_percent=100):
    for lang, freq in sorted(count_ngrams(records).items()):
        candidates = {
            " ".join(ngram): ngram
            for ngram, count in freq.items()
            if len(ngram) > 1 and count >= min_count
        }
        scored = []
        for phrase, ngram in candidates.items():
            enclosing_counts = [
                freq[other]
                for text, other in candidates.items()
                if text != phrase and f" {phrase} " in f" {text} "
            ]
            if all(
                100 * count < nested_percent * freq[ngram] for count in enclosing_counts
            ):
                splits = [
                    (k, freq[ngram[:k]], freq[ngram[k:]]) for k in range(1, len(ngram))
                ]
                score, _, *split_counts = min(
                    (1000 * freq[ngram] * freq[()] // (x * y), k, x, y)
                    for k, x, y in splits
                )
                scored.append((phrase, freq[ngram], *split_counts, freq[()], score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top], 1))


def generate_documents(count):
    rng = random.Random(0)
    terms = [
        *"a b c É é 😀 ～ x-y a b".split(" "),
        "New York",
        "one two three four five six",
        "b b b",
    ]
    separators = [" "] * 20 + ["\t", "  ", ". ", ",", "\r\n", "\v", "?!"]
    return [
        (
            rng.choice(["en", "de", None, "und"]),
            "".join(rng.choice(terms) + rng.choice(separators) for _ in range(40)),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("top, nested_percent", [(2000, 100), (25, 60)])
def test_ranks_scores_and_nested_phrase_filtering_match_reference(
    spark, top, nested_percent
):
    records = generate_documents(150)
    docs = frame(spark, TEXT_SCHEMA, records).repartition(7)
    actual_df = mine_collocations(
        docs, min_count=6, top=top, nested_percent=nested_percent
    )
    assert rows(actual_df, *RANKED_COLUMNS) == list(
        reference_collocations(records, 6, top, nested_percent)
    )
    assert f"row_number(), {top}, Partial" in get_physical_plan(actual_df)


@pytest.mark.parametrize("bitmap_words", [1, 1 << 22])
def test_counts_are_exact_across_tiny_shards_even_with_saturated_bitmap(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(phrase_counts, "_MOST_BITMAP_WORDS", bitmap_words)
    records = generate_documents(30)
    counts_df = phrase_counts.count_phrases(
        frame(spark, TEXT_SCHEMA, records).repartition(12),
        7,
        min_count=3,
        shard_bytes=1,
    )
    assert rows(counts_df, "lang", "phrase", "f") == sorted(
        (lang, " ".join(ngram), count)
        for lang, freq in count_ngrams(records, 7).items()
        for ngram, count in freq.items()
        if count >= 3
    )


def test_handles_edge_case_rows_and_long_text(spark):
    records = [
        ("en", None),
        ("en", ""),
        ("fr", " . "),
        (None, None),
        *[("", "Ice cream")] * 40,
        ("la", "ha " * 50_000),
    ]
    records.append(("en", generate_text(100_000, 0)))
    docs = with_conflicting_columns(
        frame(spark, TEXT_SCHEMA, records), "phrase", "rank", "f", "n", "length"
    )
    assert rows(mine_collocations(docs, min_count=40), *RANKED_COLUMNS) == list(
        reference_collocations(records, 40, 2000)
    )
    assert mine_collocations(frame(spark, TEXT_SCHEMA, [])).isEmpty()


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15 + 1
    left_count = 3 * 10**15 + 7
    right_count = 7 * 10**15 + 3
    total = 9 * 10**17 + 11
    counts = [
        ("en", "", 0, total),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
        ("en", "x y", 2, phrase_count),
    ]
    scored_df = score_phrases(
        frame(spark, "lang string, phrase string, length int, f long", counts)
    )
    assert collect_by_key(scored_df, "phrase", "score") == {
        "x y": 1000 * phrase_count * total // (left_count * right_count)
    }


def test_corpus_collocations_match_reference_sql(spark, data_dir):
    actual = phrase_collocations(spark, str(data_dir / "sf0.01")).collect()
    assert actual and to_multiset(actual) == to_multiset(
        run_reference_sql(connect_duckdb(data_dir / "sf0.01"), "phrase_collocations")
    )
