"""Tests for the int8 nearest-neighbour block join, using brute-force search as the reference."""

import numpy as np
import pytest

from tests.llm.samples import embeddings, with_conflicting_columns
from tests.support import to_multiset, connect_duckdb, rows, run_reference_sql
from trayline.llm.neighbours import (
    embedding_neighbours,
    nearest_neighbours,
    quantise,
    score_bounds,
)


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_score_bounds_are_tight_and_contain_exact_scores(dimensions):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, dimensions)) * 10.0 ** rng.integers(
        -20, 20, (200, 1)
    )
    tile = quantise(np.arange(200), vectors)
    lower, upper = score_bounds(tile, tile)
    assert tile.codes.dtype == np.int8
    assert ((lower <= vectors @ vectors.T) & (vectors @ vectors.T <= upper)).all()
    assert (upper - lower < 0.06 * np.outer(tile.norms, tile.norms)).all()


@pytest.mark.parametrize("count, block_values", [(1200, 900), (40_000, 4_000_000)])
def test_full_recall_with_many_tied_vectors(spark, count, block_values):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(count, 12)) * rng.uniform(0.5, 2, (count, 1))).astype(
        np.float32
    )
    vectors[::3] = 2 * vectors[0]
    df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    stride = count // 60 + 1
    expected = []
    for query_id in range(0, count, stride):
        scores = (vectors.astype(float) * vectors[query_id]).cumsum(axis=1)[:, -1]
        scores[query_id] = -np.inf
        top_ids = np.argsort(-scores, kind="stable")[:10]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    assert (
        rows(
            nearest_neighbours(
                df.filter(f"vec_id % {stride} = 0"), df, 10, block_values
            )
        )
        == expected
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    records = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    records += [
        (1, [1.0, 0.0], None),
        (1, [1.0, 0.0], 0),
        (2, [-2.0, 0.0], 0),
        (-3, [-2.0, 5.0], 0),
    ]
    records += [(None, [9.0, 9.0], 0), (4, [1.0, 0.0, 0.0], 0)]
    df = with_conflicting_columns(
        embeddings(spark, records), "score", "rank", "row", "is_query"
    )
    assert rows(nearest_neighbours(df.filter("vec_id NOT IN (2, -3)"), df, 5)) == [
        (1, 1, -3, -2),
        (1, 2, 2, -2),
    ]


def test_handles_empty_queries_or_candidates(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0], 0)])
    assert (
        nearest_neighbours(empty_df, single_row_df, 3).isEmpty()
        and nearest_neighbours(single_row_df, empty_df, 3).isEmpty()
    )


def test_corpus_neighbours_match_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.1"
    expected = run_reference_sql(connect_duckdb(corpus_dir), "embedding_neighbours")
    assert to_multiset(
        embedding_neighbours(spark, str(corpus_dir)).collect()
    ) == to_multiset(expected)
