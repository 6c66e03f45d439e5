"""Tests for the generic DataFrame operators against hand-computed and brute-force results."""

import random
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key, frame, rows
from trayline.operators import merge
from trayline.operators.changes import merge_scd_type1
from trayline.operators.graph import breadth_first_search, connected_components
from trayline.operators.numbering import assign_keys, number_rows
from trayline.operators.ranking import latest_per_key
from trayline.operators.similarity import jaccard_join


def test_latest_per_key_ranks_nulls_last_and_groups_null_keys(spark):
    versions_df = frame(
        spark,
        "k string, v int",
        [("a", None), ("a", 1), (None, 1), (None, 2), ("b", None)],
    )
    assert rows(latest_per_key(versions_df, ["k"], ["v"])) == [
        (None, 2),
        ("a", 1),
        ("b", None),
    ]


def test_latest_per_key_applies_window_group_limit_before_shuffle(spark, capsys):
    latest_per_key(
        spark.range(100).selectExpr("id DIV 50 AS k", "id AS v"), ["k"], ["v"]
    ).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_upsert_applies_per_column_merge_rules(spark):
    schema = "k string, overwritten int, kept int, filled int, patched int, highest int"
    target_df = frame(
        spark,
        schema,
        [
            (None, 1, 1, 1, 1, 1),
            ("a", *[None] * 5),
            ("b", 5, 5, 5, 5, 5),
            ("c", 7, 7, 7, 7, 7),
        ],
    )
    source_df = frame(
        spark,
        schema,
        [
            (None, *[None] * 5),
            ("a", 2, 2, 2, 2, 2),
            ("b", 3, 3, 3, 3, 3),
            ("d", 9, 9, 9, 9, 9),
        ],
    )
    policy = merge.MergePolicy(
        rules={
            "kept": merge.keep,
            "filled": merge.fill,
            "patched": merge.patch,
            "highest": F.greatest,
        }
    )
    assert rows(merge.upsert(target_df, source_df, ["k"], policy)) == [
        (None, None, 1, 1, 1, 1),
        ("a", 2, None, 2, 2, 2),
        ("b", 3, 5, 5, 3, 5),
        ("c", 7, 7, 7, 7, 7),
        ("d", 9, 9, 9, 9, 9),
    ]


def test_update_skips_frozen_rows_and_adds_columns_without_inserting(spark):
    target_df = frame(
        spark, "k int, done boolean", [(1, True), (1, False), (2, None), (3, False)]
    )
    source_df = frame(spark, "k int, note string", [(1, "x"), (2, "y"), (4, "z")])
    updated_df = merge.update(
        target_df, source_df, ["k"], merge.MergePolicy(frozen="done")
    )
    assert rows(updated_df) == [
        (1, False, "x"),
        (1, True, None),
        (2, None, "y"),
        (3, False, None),
    ]


def test_number_rows_is_gap_free_and_ordered_across_partitions(spark):
    input_df = spark.range(5000, numPartitions=5).selectExpr("id * 7919 % 5003 AS v")
    numbered_rows = rows(number_rows(input_df, ["v"], "n", after=10), "v", "n")
    assert [row_number for _, row_number in numbered_rows] == list(range(11, 5011))


def test_assign_keys_preserves_existing_surrogate_keys(spark):
    dimension_df = frame(
        spark, "name string, n bigint", [("z", 1), ("m", 4), ("b", None), ("a", None)]
    )
    assert collect_by_key(assign_keys(dimension_df, ["name"], "n"), "name", "n") == {
        "z": 1,
        "m": 4,
        "a": 5,
        "b": 6,
    }


def test_merge_scd_type1_incremental_load_matches_full_load(spark):
    rng = random.Random(5)
    days = [datetime(2026, 3, day) for day in range(1, 5)]
    history = [
        (k, rng.choice([None, "x", "y"]), day)
        for k in range(30)
        for day in days
        if rng.random() < 0.7
    ]
    loads_df = frame(spark, "k int, v string, loaded_at timestamp_ntz", history)

    expected = {}
    for key, value, day in history:
        previous_value, inserted_at, updated_at = expected.get(key, (value, day, None))
        expected[key] = (
            value,
            inserted_at,
            updated_at if value == previous_value else day,
        )

    initial_df = merge_scd_type1(
        None, loads_df.filter("day(loaded_at) <= 2"), ["k"], ["v"]
    ).drop("changes")
    for dimension_df in (
        merge_scd_type1(None, loads_df, ["k"], ["v"]),
        merge_scd_type1(initial_df, loads_df, ["k"], ["v"]),
    ):
        assert (
            collect_by_key(dimension_df, "k", "v", "inserted_at", "updated_at")
            == expected
        )


def test_connected_components_on_long_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, leaf) for leaf in range(500, 700)]
        + [(2000, 2000)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]

    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(endpoint, ()) for endpoint in edge))
        components.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }

    assert (
        collect_by_key(
            connected_components(frame(spark, "node int, other int", edges)),
            "node",
            "component",
        )
        == expected
    )


def test_breadth_first_search_terminates_on_cycles_and_selects_minimum_label(spark):
    cycle_edges = [(node, (node + 1) % 11, "ring") for node in range(11)]
    edges_df = frame(
        spark,
        "node int, target int, label string",
        [*cycle_edges, (0, 20, "b"), (0, 20, "a"), (1, 20, "0")],
    )
    visited_df = breadth_first_search(frame(spark, "root int", [(0,), (0,)]), edges_df)
    expected = {node: (node, "ring") for node in range(1, 11)} | {
        0: (0, None),
        20: (1, "a"),
    }
    assert collect_by_key(visited_df, "node", "depth", "label") == expected


@pytest.mark.parametrize("threshold", [0.2, 0.4, 1.0])
def test_jaccard_join_matches_brute_force(spark, threshold):
    rng = random.Random(7)

    def generate_texts():
        token_lists = (
            rng.choices(
                "abcdefghijklmn", weights=range(14, 0, -1), k=rng.randint(1, 12)
            )
            for _ in range(90)
        )
        return [(rng.randrange(2), " ".join(tokens)) for tokens in token_lists]

    left, right = generate_texts(), generate_texts()
    expected = set()
    for (left_block, a), (right_block, b) in product(left, right):
        similarity = len(set(a.split()) & set(b.split())) / len(
            set(a.split()) | set(b.split())
        )
        if left_block == right_block and similarity >= threshold:
            expected.add((left_block, a, b, similarity))

    input_dfs = (
        frame(spark, "block int, text string", [*records, (0, None)])
        for records in (left, right)
    )
    pairs_df = jaccard_join(
        *input_dfs, lambda text: F.array_distinct(F.split(text, " ")), threshold
    )
    assert expected
    assert rows(pairs_df) == sorted(expected)
