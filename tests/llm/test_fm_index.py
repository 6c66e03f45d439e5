"""Test the wavelet tree and FM-indexes against brute-force scans."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from trayline.llm.fm_index import END, BidirectionalIndex, MatchIndex
from trayline.llm.wavelet import WaveletTree

PASSAGE_STRATEGY = st.lists(st.integers(1, 3), min_size=1, max_size=24)
PASSAGES_WITH_OWNERS_STRATEGY = st.lists(
    st.tuples(PASSAGE_STRATEGY, st.integers(0, 4)), min_size=1, max_size=6
)


def flatten_passages(passages):
    return np.concatenate(passages), np.array([len(passage) for passage in passages])


def list_substrings(passage):
    return [
        tuple(passage[start:end])
        for end in range(len(passage) + 1)
        for start in range(end)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=70), st.integers(0, 69))
def test_wavelet_tree_range_queries_match_brute_force(symbols, start):
    start, tree = start % len(symbols), WaveletTree(np.array(symbols))
    ends = range(start + 1, len(symbols) + 1)
    span = np.array([[start] * len(ends), ends])
    sorted_symbols = sorted(symbols)
    assert tree.least(span).tolist() == [min(symbols[start:end]) for end in ends]
    actual = tree.distinct(span)
    assert sorted(zip(actual.query, actual.symbol, *actual.span, actual.smaller)) == [
        (
            query,
            symbol,
            *(
                sorted_symbols.index(symbol) + symbols[:bound].count(symbol)
                for bound in (start, end)
            ),
            sum(other < symbol for other in symbols[start:end]),
        )
        for query, end in enumerate(ends)
        for symbol in sorted(set(symbols[start:end]))
    ]
    assert (tree.sorted_span(actual.symbol, span[:, actual.query]) == actual.span).all()


def test_wavelet_tree_size_is_close_to_entropy():
    symbols = np.unique(
        np.random.default_rng(0).zipf(1.5, 100_000), return_inverse=True
    )[1]
    probs = np.bincount(symbols) / len(symbols)
    assert (
        WaveletTree(symbols).bits / len(symbols)
        < 1 - (probs * np.log2(probs)).sum()
        < np.log2(len(probs)) / 1.5
    )


@settings(deadline=None)
@given(PASSAGES_WITH_OWNERS_STRATEGY, PASSAGES_WITH_OWNERS_STRATEGY)
def test_matching_statistics_are_longest_matches_with_lower_owner_id(indexed, queries):
    (indexed_passages, owners), (query_passages, query_owners) = zip(*indexed), zip(
        *queries
    )
    ids, lengths = flatten_passages(query_passages)
    ids[ids > max(map(max, indexed_passages))] = END
    expected = []
    for passage, query_owner in queries:
        candidates = {
            (),
            *(
                ngram
                for other, owner in indexed
                if owner < query_owner
                for ngram in list_substrings(other)
            ),
        }
        expected += [
            max(
                end - start
                for end in range(start, len(passage) + 1)
                if tuple(passage[start:end]) in candidates
            )
            for start in range(len(passage))
        ]
    index = MatchIndex(*flatten_passages(indexed_passages), np.array(owners))
    assert (
        index.matching_statistics(ids, lengths, np.array(query_owners)).tolist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(PASSAGE_STRATEGY, min_size=1, max_size=6), st.integers(2, 9))
def test_bidirectional_index_enumerates_each_phrase_once(passages, depth):
    levels = BidirectionalIndex(*flatten_passages(passages), depth).phrases()
    actual = [
        (tuple(phrase), count)
        for phrases, counts in levels
        for phrase, count in zip(phrases, counts)
    ]
    expected = Counter(
        ngram
        for passage in passages
        for ngram in list_substrings(passage)
        if 2 <= len(ngram) <= depth
    )
    assert sorted(actual) == sorted(expected.items())
