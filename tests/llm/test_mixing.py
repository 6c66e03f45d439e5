"""Tests for water-filling budget allocation and document resampling."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, with_conflicting_columns
from tests.support import collect_by_key, frame, rows
from trayline.llm.mixing import (
    mix_sources,
    repeat_documents,
    source_mix,
    water_fill,
    word_count,
)

DOCUMENT_SCHEMA = "doc_id long, source string, words long"


def run_mix_sources(spark, records, **options):
    return mix_sources(
        frame(spark, DOCUMENT_SCHEMA, records), F.col("words"), **options
    )


@pytest.mark.parametrize(
    "budget, targets",
    [
        (12, [6, 2, 4, 0, 0]),
        (170, [20, 50, 100, 0, 0]),
        (500, [20, 100, 380, 0, 0]),
        (9000, [20, 100, 2000, 0, 0]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, targets):
    records = [(0, 10, 3.0), (1, 50, 1.0), (2, 1000, 2.0), (3, 0, 5.0), (4, 70, 0.0)]
    targets_df = water_fill(
        frame(spark, "n int, source_size long, weight double", records),
        budget,
        max_epochs=2,
    )
    assert list(collect_by_key(targets_df, "n", "target").values()) == pytest.approx(
        targets
    )


def test_weight_list_cycles_over_sources_in_code_point_order_with_nulls_last(spark):
    records = [
        (doc_id, source, 100)
        for doc_id, source in enumerate(["😀", None, "a", "￿", "Z", ""])
    ]
    targets = collect_by_key(
        run_mix_sources(spark, records, budget_share=0.2), "source", "target"
    )
    assert targets == pytest.approx(
        {"": 30, "Z": 10, "a": 20, "￿": 30, "😀": 10, None: 20}
    )


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 20_000
        + ["mid"] * 9000
        + ["small"] * 40
        + [None] * 3000
        + ["unnamed"] * 100
    )
    records = [
        (doc_id, source, rng.randint(0, 100)) for doc_id, source in enumerate(sources)
    ]
    options = {
        "weights": {"hot": 2, "mid": 5, "small": 1, None: 1},
        "budget_share": 1,
        "max_epochs": 3,
    }
    mixed_df = run_mix_sources(spark, records, **options)
    totals_df = mixed_df.groupBy("source", "target").agg(
        F.expr("sum(words * copies) AS taken"),
        F.expr("sort_array(collect_set(copies)) AS copies"),
    )
    assert all(
        abs(sampled_size - target) <= 50
        for sampled_size, target in rows(totals_df, "taken", "target")
    )
    assert collect_by_key(totals_df, "source", "copies") == {
        "hot": [0, 1],
        "mid": [2, 3],
        "small": [3],
        None: [1, 2],
        "unnamed": [0],
    }

    copies = rows(mixed_df, "doc_id", "copies")
    assert (
        rows(run_mix_sources(spark, records[::-1], **options), "doc_id", "copies")
        == copies
    )
    assert (
        rows(run_mix_sources(spark, records, seed=1, **options), "doc_id", "copies")
        != copies
    )


def test_copy_counts_match_sequential_reference(spark):
    rng = random.Random(1)
    records = [
        (doc_id, rng.choice("abbbbccccccd"), rng.randint(1, 100))
        for doc_id in range(3000)
    ]
    mixed_df = run_mix_sources(spark, records)
    sizes = {
        name: sum(size for _, source, size in records if source == name)
        for name in "abcd"
    }
    remaining_weights = dict(zip("abcd", (3, 1, 2, 3)))
    targets = {}
    budget = 1.5 * sum(sizes.values())
    for name in sorted(
        remaining_weights, key=lambda name: sizes[name] / remaining_weights[name]
    ):
        targets[name] = min(
            2 * sizes[name],
            budget / sum(remaining_weights.values()) * remaining_weights.pop(name),
        )
        budget -= targets[name]
    expected = {}
    cumulative_sizes = dict.fromkeys(sizes, 0)
    for _, doc_id, source, size in rows(
        mixed_df, "xxhash64(0, doc_id)", "doc_id", "source", "words"
    ):
        epochs, remainder = divmod(targets[source], sizes[source])
        expected[doc_id] = epochs + (cumulative_sizes[source] + size / 2 <= remainder)
        cumulative_sizes[source] += size
    assert collect_by_key(mixed_df, "doc_id", "copies") == expected


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    records = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 5),
        (2, "a", None),
        (3, "empty", 0),
    ]
    df = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, records),
        "target",
        "copies",
        "key",
        "draw",
        "size",
        "row",
        "epoch",
    )
    mixed_df = mix_sources(df, F.col("words"), budget_share=5)
    assert mixed_df.columns == [*df.columns, "source_size"]
    assert rows(mixed_df, "doc_id", "source_size", "target", "copies", "key") == [
        *((doc_id, 15, 30, 2, "clash") for doc_id in (None, 1, 1, 2)),
        (3, 0, 0, 0, "clash"),
    ]
    assert rows(repeat_documents(mixed_df).filter("doc_id > 1"), "doc_id", "epoch") == [
        (2, 0),
        (2, 1),
    ]


def test_handles_empty_input(spark):
    assert run_mix_sources(spark, []).isEmpty()


def test_word_count_splits_on_ascii_whitespace_only(spark):
    docs = documents(
        spark, [None, "", " \t", "a\x0bb\rc", "a\xa0b\x1cc", "a " * 200_000]
    ).withColumn("n", word_count())
    assert list(collect_by_key(docs, "doc_id", "n").values()) == [
        0,
        0,
        0,
        3,
        1,
        200_000,
    ]


def test_corpus_mix_meets_budget_without_python_udfs(spark, data_dir, runs_python):
    mixed_df = source_mix(spark, str(data_dir / "sf0.01"))
    assert not runs_python(mixed_df)
    totals = (
        mixed_df.groupBy("source", "source_size", "target")
        .agg(
            F.sum("size").alias("size"),
            F.sum("taken").alias("taken"),
            F.max("size").alias("largest"),
        )
        .collect()
    )
    assert sum(source.target for source in totals) == pytest.approx(
        1.5 * sum(source.size for source in totals)
    )
    for source in totals:
        assert source.size == source.source_size and source.target <= 2 * source.size
        assert abs(source.taken - source.target) <= source.largest / 2
    assert mixed_df.filter("taken > 2 * size").isEmpty()
