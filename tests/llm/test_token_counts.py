"""Tests for the token-counting automaton, using greedy matching and the tokenizers library as references."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.samples import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_by_key, rows
from trayline.llm.corpus import read_corpus
from trayline.llm.token_counts import (
    WordPieceCounter,
    count_tokens,
    document_token_counts,
    load_counter,
)
from trayline.llm.vocabulary import read_tokenizer, token_bytes

VOCAB_STRATEGY = st.sets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=15
)


def count_greedy_tokens(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        pieces = continuation_pieces if count else initial_pieces
        length = next(
            (length for length in range(len(word), 0, -1) if word[:length] in pieces), 0
        )
        if not length:
            return 0
        word, count = word[length:], count + 1
    return count


@given(
    VOCAB_STRATEGY,
    VOCAB_STRATEGY,
    st.lists(st.text("abc", min_size=1, max_size=14).map(str.encode), min_size=20),
)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, samples
):
    for extra_pieces in (set(), {b"a", b"b", b"c"}):
        vocabulary = initial_pieces | extra_pieces, continuation_pieces | extra_pieces
        assert list(map(WordPieceCounter(*vocabulary).count, samples)) == [
            count_greedy_tokens(word, *vocabulary) for word in samples
        ]


@pytest.mark.parametrize("file_name", ["vocab.txt", "tokenizer.json"])
def test_counts_from_wordpiece_files_match_tokenizers_library(
    spark, tmp_path, file_name
):
    pieces = sorted({*SYLLABLES[1:], *words(200, 0)})
    vocabulary = ["[UNK]", *pieces, *(f"##{piece}" for piece in pieces)]
    tokenizer = Tokenizer(
        models.WordPiece({piece: token_id for token_id, piece in enumerate(vocabulary)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    tokenizer.model.save(str(tmp_path))
    texts = [f"{generate_text(300, seed)} xyz dexyz" for seed in range(5)]
    counts_df = count_tokens(
        documents(spark, texts), load_counter(str(tmp_path / file_name))
    )
    assert collect_by_key(counts_df, "doc_id", "n_tokens", "n_unknown") == {
        doc_id: (len(encoding.ids), encoding.ids.count(0))
        for doc_id, encoding in enumerate(tokenizer.encode_batch(texts))
    }


def test_handles_edge_case_rows(spark):
    counter = WordPieceCounter([b"a", b"ab"], [b"a", b"aaa"])
    texts = [
        (1, None),
        (2, ""),
        (3, "\t \n"),
        (4, "aba b"),
        (4, "aba b"),
        (None, "a"),
        (5, "a" * 300_001),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts), "n_tokens", "n_words"),
        counter,
    )
    assert rows(counts_df, "doc_id", "n_words", "n_tokens", "n_unknown") == [
        (None, 1, 1, 0),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 2, 3, 1),
        (4, 2, 3, 1),
        (5, 1, 100_001, 0),
    ]
    assert count_tokens(documents(spark, []), counter).isEmpty()


def test_byte_level_vocabulary_covers_every_word_in_corpus(spark, data_dir):
    tokens = set(map(token_bytes, read_tokenizer(None)["model"]["vocab"]))
    initial_pieces = {token[1:] for token in tokens if token[:1] == b" "} | {
        bytes([byte]) for byte in range(256)
    }
    corpus_dir = str(data_dir / "sf0.001")
    assert collect_by_key(
        document_token_counts(spark, corpus_dir), "doc_id", "n_tokens", "n_unknown"
    ) == {
        doc_id: (
            sum(
                count_greedy_tokens(word, initial_pieces, tokens)
                for word in text.encode().split()
            ),
            0,
        )
        for doc_id, text in collect_by_key(
            read_corpus(spark, corpus_dir), "doc_id", "text"
        ).items()
    }
