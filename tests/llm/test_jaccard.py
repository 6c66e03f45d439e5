"""Test the parity-sketch similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import find_connected_components
from tests.llm.samples import documents, generate_text, with_conflicting_columns, words
from tests.support import (
    to_multiset,
    collect_by_key,
    connect_duckdb,
    rows,
    run_reference_sql,
    written_plans,
)
from trayline.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
    near_duplicate_groups,
)
from trayline.llm.parity import Sketcher, fold, shingle_sets


def shingles(text, width=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_similar_pairs(sets, percent=80):
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in enumerate(sets)
            if shingle_set
        ],
        2,
    )
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in pairs
        if 100 * len(a & b) >= percent * len(a | b)
    ]


def brute_force_clusters(texts, percent=80, width=5):
    sets = [shingles(text, width) for text in texts]
    edges = find_similar_pairs(sets, percent)
    return {
        doc_id: (len(sets[doc_id]), root)
        for doc_id, root in find_connected_components(range(len(sets)), edges).items()
    }


def apply_random_edits(original, n_edits, rng):
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 2)] = [f"w{rng.random()}"]
    return edited


def generate_edge_case_corpus():
    """Generate clusters near the threshold and band boundaries, a transitive chain, a large cluster and a shared prefix."""
    rng, texts = random.Random(0), []
    for seed, length in enumerate(
        [3, 6, 9, 12, 20, 34, 36, 66, 70, 130, 140, 260, 520]
    ):
        original = words(length, seed)
        texts += [
            apply_random_edits(original, rng.randint(0, length // 25 + 1), rng)
            for _ in range(10)
        ]
        texts += [original[: int(length * fraction)] for fraction in (0.6, 0.8, 1)]
    texts += [words(400, 50)[start : start + 104] for start in range(0, 300, 11)]
    texts += [
        apply_random_edits(words(120, 51), rng.randint(0, 4), rng) for _ in range(200)
    ]
    texts += [
        words(60, 52) + words(rng.randint(1, 25), seed) for seed in range(100, 200)
    ]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "percent, width, tile_shingles, batches",
    [(80, 5, 500_000, 1), (80, 5, 6000, 16), (45, 2, 20_000, 3)],
)
def test_components_match_brute_force(spark, percent, width, tile_shingles, batches):
    texts = generate_edge_case_corpus()
    actual_df = jaccard_components(
        documents(spark, texts).repartition(batches), percent, width, tile_shingles
    )
    assert collect_by_key(
        actual_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(texts, percent, width)


def test_link_counts_match_brute_force(spark, without_broadcasts):
    texts = generate_edge_case_corpus()
    texts += [*texts[:40], texts[0], None, "", ""]
    docs = with_conflicting_columns(
        documents(spark, [*texts, (0, texts[0]), (None, texts[1])]), "n_links", "copies"
    )
    link_counts = Counter(
        doc_id
        for pair in find_similar_pairs(list(map(shingles, texts)))
        for doc_id in pair
    )
    actual = collect_by_key(
        jaccard_links(docs, tile_shingles=20_000),
        "doc_id",
        "n_shingles",
        "component_id",
        "n_links",
    )
    assert actual == {
        doc_id: (*expected, link_counts[doc_id])
        for doc_id, expected in brute_force_clusters(texts).items()
    }


def test_sketch_distance_never_exceeds_symmetric_difference():
    rng = random.Random(1)
    texts = [
        " ".join(apply_random_edits(words(200, 0), n_edits, rng))
        for n_edits in range(12)
    ]
    hashes, sizes = shingle_sets(pa.array(texts), 5)
    sketches = fold(hashes, sizes)
    blocks = [
        bands[-1]["keys"]
        for bands in Sketcher(80).blocks(hashes, sizes).as_arrow().to_pylist()
    ]
    for i, j in combinations(range(len(texts)), 2):
        difference = len(shingles(texts[i]) ^ shingles(texts[j]))
        assert (
            difference / 2
            < np.bitwise_count(sketches[i] ^ sketches[j]).sum()
            <= difference
        )
        assert 0 < np.not_equal(blocks[i], blocks[j]).sum() <= difference


def test_handles_threshold_boundary_and_edge_case_texts(spark):
    numbered_words = [f"w{i}" for i in range(104)]
    long_words = words(60_000, 0)
    prefixed_words = [f"x{word}" for word in numbered_words]
    texts = [
        " ".join(numbered_words),
        " ".join(numbered_words[:84]),
        " ".join(prefixed_words),
        " ".join(prefixed_words[:83]),
        None,
        None,
        "",
        " \n",
        "Two\tWORDS",
        "two words ",
        "two words more",
        "É",
        "é",
        "two\xa0words",
        " ".join(long_words),
        " ".join(long_words[5000:]),
        " ".join(long_words[:30_000] + words(30_000, 1)),
        "la " * 50,
        "la " * 6,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "n_shingles", "component_id", "key", "id"
    )
    actual = collect_by_key(
        jaccard_components(docs), "doc_id", "n_shingles", "component_id"
    )
    assert actual == brute_force_clusters(texts)
    assert {doc_id: root for doc_id, (_, root) in actual.items() if root != doc_id} == {
        1: 0,
        9: 8,
        15: 14,
        18: 17,
    }


def test_handles_duplicate_and_null_ids(spark):
    first = "a " + generate_text(50, 1)
    second = "z " + generate_text(50, 2)
    docs = documents(
        spark,
        [
            (None, first),
            (1, first),
            (1, second),
            (2, second),
            (2, second),
            (3, first),
            (4, None),
        ],
    )
    assert rows(jaccard_components(docs), "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(docs, "stays", "row"))
    assert rows(deduped_df) == [
        (doc_id, text, "clash", "clash")
        for doc_id, text in [(1, second), (3, first), (4, None)]
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    assert jaccard_links(documents(spark, [])).isEmpty()


def test_corpus_near_duplicate_groups_match_reference_sql(spark, data_dir):
    sf_dir = data_dir / "sf0.01"
    expected = run_reference_sql(connect_duckdb(sf_dir), "near_duplicate_groups")
    assert to_multiset(
        near_duplicate_groups(spark, str(sf_dir)).collect()
    ) == to_multiset(expected)


def test_connects_large_near_duplicate_cluster_without_tile_comparisons(spark):
    rng = random.Random(2)
    texts = [" ".join(apply_random_edits(words(200, 0), 1, rng)) for _ in range(3000)]
    with written_plans() as plans:
        actual_df = jaccard_components(documents(spark, texts), tile_shingles=40_000)
    assert set(rows(actual_df, "component_id")) == {0}
    (tile_results_path,) = (path for path, plan in plans if "compare_tile" in plan)
    assert spark.read.parquet(tile_results_path).isEmpty()
