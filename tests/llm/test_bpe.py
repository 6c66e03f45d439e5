"""Test speculative BPE against the tokenizers library and a naive reference implementation."""

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import documents, generate_text, with_conflicting_columns
from tests.support import collect_by_key, frame, get_physical_plan, rows
from trayline.llm.bpe import (
    decode,
    encode,
    load_tokenizer,
    encode_and_decode,
    token_digests,
)
from trayline.llm.corpus import read_corpus
from trayline.llm.merges import MergeTable
from trayline.llm.pretokens import WordSplitter
from trayline.llm.vocabulary import token_bytes, resolve_tokenizer_path

END = "<|endoftext|>"
FRAGMENTS = [
    "'s",
    "'",
    "t",
    "re",
    "l",
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "é",
    "0",
    "!",
    "\xa0",
    "\x1c",
    "\x85",
    "😀",
    "中",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  they'll 'd\n\n x \t",
    f"a {END} b{END}{END}'s",
    "<|endof",
    "text|>",
    "\0﻿😀中",
    "a" * 5001,
    "=" * 333,
    generate_text(3000, 1).replace(" ", ""),
    generate_text(100_000, 2),
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(None)))


def reference_bpe_merge(word, merges):
    tokens = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
        ).map("".join)
    )
)
def test_pretokenization_matches_library(library, texts):
    expected = [
        [token_bytes(word) for word, _ in library.pre_tokenizer.pre_tokenize_str(text)]
        for text in texts
    ]
    actual, counts = WordSplitter([]).split(texts)
    assert actual.to_pylist() == sum(expected, []) and counts.tolist() == list(
        map(len, expected)
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), min_size=1, max_size=12)
)
def test_proposal_is_accepted_iff_it_matches_exact_encoding(index_pairs):
    """Random merges over two letters cover ties, overlaps and tokens unreachable by merging their own bytes."""
    tokens, merges = [b"a", b"b"], []
    for left, right in index_pairs:
        pair = tokens[left % len(tokens)], tokens[right % len(tokens)]
        if b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    vocab = [bytes([byte]) for byte in range(256)] + tokens[2:]
    table = MergeTable(
        dict(enumerate(vocab)), [tuple(map(vocab.index, pair)) for pair in merges]
    )
    for word in [
        *map(bytes, product(b"ab", repeat=5)),
        *tokens,
        b"aab" * 30,
        b"a" * 61,
    ]:
        batch = np.frombuffer(word, np.uint8), np.array([len(word)])
        proposed, exact = table.propose(*batch)[0], table.merge(*batch)[0]
        assert [vocab[token_id] for token_id in exact] == reference_bpe_merge(
            word, merges
        )
        assert table.compatible(proposed[:-1], proposed[1:]).all() == np.array_equal(
            proposed, exact
        )


def test_edge_case_texts_match_library_and_round_trip(spark, tokenizer, library):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS).coalesce(1),
        "token_ids",
        "n_tokens",
        "decoded",
    )
    expected = [
        library.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert collect_by_key(
        decode(encode(docs, tokenizer), tokenizer),
        "doc_id",
        "token_ids",
        "n_tokens",
        "decoded",
    ) == {
        doc_id: (ids, len(ids), text or "")
        for doc_id, (text, ids) in enumerate(zip(EDGE_CASE_TEXTS, expected))
    }


def test_special_tokens_can_be_encoded_as_plain_text(spark, tokenizer):
    decoded_df = decode(
        encode(documents(spark, [END]), tokenizer, match_special_tokens=False),
        tokenizer,
    )
    assert rows(decoded_df, "n_tokens", "decoded") == [(7, END)]


def test_handles_duplicate_rows_null_text_and_empty_input(spark, tokenizer):
    assert rows(
        encode(documents(spark, [(None, "a"), (None, "a")]), tokenizer), "token_ids"
    ) == [[64], [64]]
    assert rows(
        decode(encode(documents(spark, [None]), tokenizer), tokenizer),
        "n_tokens",
        "decoded",
    ) == [(0, "")]
    assert decode(encode(documents(spark, []), tokenizer), tokenizer).isEmpty()


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, tokenizer, library):
    truncated_ids = library.encode("😀").ids[:1]
    df = frame(
        spark,
        "n int, token_ids array<int>",
        [(0, None), (1, [64, None, -5, 10**6, 65]), (2, truncated_ids)],
    )
    assert collect_by_key(decode(df, tokenizer), "n", "decoded") == {
        0: "",
        1: "ab",
        2: library.decode(truncated_ids),
    }


def test_corpus_token_digests_match_library(spark, data_dir, library):
    sf_dir = str(data_dir / "sf0.01")
    texts = collect_by_key(read_corpus(spark, sf_dir), "doc_id", "text")
    encodings = library.encode_batch(list(texts.values()), add_special_tokens=False)
    records = [
        (doc_id, len(enc.ids), ",".join(map(str, enc.ids)), texts[doc_id])
        for doc_id, enc in zip(texts, encodings)
    ]
    expected_df = frame(spark, "doc_id long, n long, ids string, text string", records)
    assert rows(token_digests(spark, sf_dir)) == rows(
        expected_df, "doc_id", "n", "sha2(ids, 256)", "sha2(text, 256)"
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(str(resolve_tokenizer_path(None).with_name("word_bpe_49k.json")))


def test_encode_and_decode_matches_separate_calls_with_single_udf(spark):
    tokenizer = load_tokenizer()
    texts = [
        None,
        "",
        "a<|endoftext|>b",
        "é 😀\r\n",
        generate_text(50_000, 0),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "decoded", "token_ids", "ids"
    )
    actual_df = encode_and_decode(docs, tokenizer)
    expected_df = decode(encode(docs, tokenizer), tokenizer)
    assert get_physical_plan(actual_df).count("there_and_back") == 1
    assert (
        actual_df.dtypes == expected_df.dtypes
        and actual_df.collect() == expected_df.collect()
    )
    assert encode_and_decode(documents(spark, []), tokenizer).isEmpty()
