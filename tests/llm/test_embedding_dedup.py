"""Test cross-polytope LSH deduplication against brute-force pairwise comparison."""

from functools import reduce

import numpy as np
import pytest

from tests.llm.brute_force import find_connected_components
from tests.llm.samples import embeddings, with_conflicting_columns
from tests.support import collect_by_key, rows, written_plans
from trayline.llm import embedding_dedup
from trayline.llm.embedding_dedup import (
    CrossPolytopeHash,
    embedding_duplicates,
    hadamard_transform,
    link_embeddings,
)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_fast_transform_matches_hadamard_matrix():
    assert np.array_equal(
        hadamard_transform(np.eye(16)),
        reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4),
    )


@pytest.mark.parametrize("dimensions", [24, 64, 300])
def test_pairs_at_threshold_share_a_bucket_and_random_pairs_do_not(dimensions):
    vectors, noise = l2_normalize(
        np.random.default_rng(0).normal(size=(2, 1000, dimensions))
    )
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    keys, similar_keys, random_keys = map(
        CrossPolytopeHash().keys,
        (vectors, 0.98 * vectors + np.sqrt(1 - 0.98**2) * orthogonal, noise),
    )
    assert (keys[:, :, None] == similar_keys[:, None]).any(axis=(1, 2)).mean() >= 0.998
    assert (keys[:, :, None] == random_keys[:, None]).any(axis=(1, 2)).mean() <= 0.002


@pytest.mark.parametrize("tile_vectors", [1500, 40])
def test_links_and_components_match_brute_force(spark, tile_vectors):
    rng = np.random.default_rng(1)
    centroids = np.repeat(
        l2_normalize(rng.normal(size=(140, 48))), [200] + [6] * 39 + [1] * 100, axis=0
    )
    vectors = centroids + l2_normalize(rng.normal(size=centroids.shape)) * rng.uniform(
        0.05, 0.22, (len(centroids), 1)
    )
    arc = np.pad(
        np.stack([np.cos(np.arange(20) / 6), np.sin(np.arange(20) / 6)], axis=1),
        [(0, 0), (0, 46)],
    )
    vectors = rng.permutation(
        np.vstack([vectors, vectors[::9], 3 * vectors[::31], arc])
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)

    normalized = l2_normalize(vectors.astype(float))
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = embeddings(spark, zip(range(len(vectors)), vectors, labels.tolist()))
    assert collect_by_key(
        link_embeddings(df, tile_vectors=tile_vectors),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    ) == {
        vec_id: (adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in components.items()
    }


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    records = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    records += [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (1, [0.0, 1.0], 0),
        (2, [3e38, 1e36], 0),
        (3, [1e-44, 0.0], 0),
    ]
    records += [
        (None, [1.0, 0.0], 0),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0, 0.0], 0),
    ]
    actual_df = link_embeddings(
        with_conflicting_columns(
            embeddings(spark, records), "id", "kept", "n_links", "fingerprint"
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, *range(10, 22))]
    assert rows(actual_df) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]


def test_handles_empty_input(spark):
    assert link_embeddings(embeddings(spark, [])).isEmpty()


def test_counts_links_in_large_dense_cluster_without_pairwise_comparison(spark):
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=16)) + 1e-3 * rng.normal(size=(20_000, 16))
    with written_plans() as plans:
        actual_df = link_embeddings(
            embeddings(
                spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
            )
        )
    assert set(rows(actual_df, "n_links", "component_id")) == {(19_999, 0)}
    (tile_results_path,) = (path for path, plan in plans if "compare_tile" in plan)
    assert spark.read.parquet(tile_results_path).isEmpty()


def test_anisotropic_vectors_avoid_all_pairs_comparison(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(3)
    vectors = l2_normalize(
        np.sqrt(0.7) * l2_normalize(rng.normal(size=64))
        + np.sqrt(0.3) * l2_normalize(rng.normal(size=(19_000, 64)))
    )
    noise = rng.normal(size=(1000, 64))
    originals = vectors[:1000]
    orthogonal = l2_normalize(
        noise - (noise * originals).sum(axis=1, keepdims=True) * originals
    )
    vectors = np.vstack(
        [vectors, 0.9801 * originals + np.sqrt(1 - 0.9801**2) * orthogonal]
    )
    df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    comparison_count = spark.sparkContext.accumulator(0)
    original_verify = embedding_dedup._verify

    def count_and_verify(tile, n_left, min_cosine):
        comparison_count.add(
            n_left * (n_left - 1) // 2
            if n_left == len(tile)
            else n_left * (len(tile) - n_left)
        )
        return original_verify(tile, n_left, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_verify", count_and_verify)
    duplicate_count = (
        embedding_duplicates(spark, str(tmp_path))
        .filter("component_id = vec_id - 19000")
        .count()
    )
    assert (
        duplicate_count >= 990
        and 1000 <= comparison_count.value < 0.01 * len(vectors) ** 2 / 2
    )
