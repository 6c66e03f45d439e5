"""Tests for spelling variants, using brute-force edit enumeration as the reference. Misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from tests.llm.brute_force import brute_force_spelling_variants
from tests.llm.samples import documents, with_conflicting_columns
from tests.support import collect_by_key, frame, rows
from trayline.llm import spelling
from trayline.llm.corpus import read_corpus
from trayline.llm.spelling import (
    count_words,
    group_variants,
    extract_words,
    spelling_variants,
)

WORD_COUNT_SCHEMA = "word string, n long"


@pytest.mark.parametrize("branch_words", [20_000, 60])
def test_handles_dense_vocabulary_with_anagrams_and_count_overflow(spark, branch_words):
    rng = random.Random(0)
    words = {
        "".join(rng.choices("etdzfgé😀", k=rng.randint(0, 6))) for _ in range(2500)
    }
    words |= {
        "".join(permutation)
        for letters in ("listen", "lisen", "dzdzfg")
        for permutation in permutations(letters)
    }
    words |= {
        "e" * length + suffix
        for length in range(13, 19)
        for suffix in ("", "t", "a", "t" * 15, "t" * 16)
    }
    counts = {word: rng.choice([1, 5, 5, 26, 130, 700, 4000]) for word in sorted(words)}
    variants_df = group_variants(
        frame(spark, WORD_COUNT_SCHEMA, counts.items()), branch_words=branch_words
    )
    assert rows(variants_df) == brute_force_spelling_variants(counts)


def test_driver_collects_bounded_sample_of_large_vocabulary(spark, monkeypatch):
    counts = {
        "".join(letters): 1 + i % 7 * 4
        for i, letters in enumerate(permutations("etaoinsh", 4))
    }
    counts_df = frame(spark, WORD_COUNT_SCHEMA, counts.items())
    collected = []
    to_arrow = type(counts_df).toArrow
    monkeypatch.setattr(
        type(counts_df),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    monkeypatch.setattr(spelling, "MOST_SAMPLED_PATHS", 10)
    assert rows(
        group_variants(counts_df, branch_words=60)
    ) == brute_force_spelling_variants(counts)
    assert 0 < sum(map(len, collected)) <= 20


def test_handles_ties_variant_chains_and_edge_case_rows(spark):
    long_word = "abc" * 40_000
    records = [("x" * length, 5**length) for length in range(1, 8)]
    records += [
        ("color", 2),
        ("color", 2),
        ("colour", 20),
        ("colon", 20),
        ("coolr", 1),
        (long_word, 5),
        (long_word[1:], 1),
    ]
    records += [(None, 9), ("colors", None), ("dolor", 0)]
    variants_df = group_variants(
        with_conflicting_columns(
            frame(spark, WORD_COUNT_SCHEMA, records), "form", "root", "other", "branch"
        )
    )
    assert collect_by_key(variants_df, "word", "form", "root", "n_near") == {
        **{
            "x" * length: ("x" * (length + 1), "x" * 7, min(length, 2))
            for length in range(1, 7)
        },
        "x" * 7: (None, "x" * 7, 1),
        "color": ("colon", "colon", 2),
        "colon": (None, "colon", 1),
        "colour": (None, "colour", 1),
        "coolr": (None, "coolr", 0),
        long_word: (None, long_word, 1),
        long_word[1:]: (long_word, long_word, 1),
    }
    assert group_variants(frame(spark, WORD_COUNT_SCHEMA, [])).isEmpty()


def test_extracts_letter_sequences_and_lowercases_ascii_only(spark):
    texts = [
        (1, None),
        (2, ""),
        (None, "ÉCOLE école'Ecole2ECOLE"),
        *[(3, "a×b Œuvre")] * 2,
        (4, "no " * 200_000),
    ]
    counts_df = count_words(
        extract_words(with_conflicting_columns(documents(spark, texts), "word", "n")),
        min_length=2,
        min_count=1,
    )
    assert collect_by_key(counts_df, "word", "n") == {
        "École": 1,
        "école": 1,
        "ecole": 2,
        "a×b": 2,
        "uvre": 2,
        "no": 200_000,
    }


def test_corpus_variants_match_brute_force(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    text = (
        " ".join(rows(read_corpus(spark, corpus_dir), "text")).encode().lower().decode()
    )
    counts = {
        word: n
        for word, n in Counter(re.findall("[a-zÀ-ÿ]+", text)).items()
        if len(word) >= 6 and n >= 5
    }
    assert rows(spelling_variants(spark, corpus_dir)) == brute_force_spelling_variants(
        counts
    )
