"""Tests for sharding with the largest differencing method (Karmarkar-Karp)."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import documents, generate_text, with_conflicting_columns
from tests.support import collect_by_key, frame, rows
from trayline.llm.sharding import (
    assign_shards,
    largest_differencing,
    shard_documents,
    write_shards,
)

DOCUMENT_SCHEMA = "id long, bytes long, family string"


def compute_shard_loads(sizes, initial_loads):
    return sorted(
        np.bincount(
            largest_differencing(sizes, initial_loads), sizes, len(initial_loads)
        )
        + initial_loads
    )


def shard(df, n_shards, **options):
    return assign_shards(
        df, n_shards, F.col("bytes"), F.col("family"), F.col("id"), **options
    )


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard_id, slot in rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard_id].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_differencing_beats_greedy_on_textbook_example():
    assert compute_shard_loads([8, 7, 6, 5, 4], [0, 0]) == [14, 16]
    assert compute_shard_loads([8, 7, 6, 5, 4], [0, 0, 0]) == [8, 11, 11]
    assert compute_shard_loads([3, 3, 2, 2], [10, 0]) == [10, 10]


@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=40))
def test_two_shard_imbalance_matches_reference_differencing(sizes):
    remaining = sorted(sizes)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    assert np.ptp(compute_shard_loads(sizes, [0, 0])) == remaining[0]


def test_eight_shard_loads_match_reference_differencing(spark):
    sizes = random.Random(2).sample(range(1, 10**12), 300)
    partitions = [[size] + [0] * 7 for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(partitions, key=np.ptp)
        partitions.append(
            [a + b for a, b in zip(sorted(first), sorted(second, reverse=True))]
        )
    sharded_df = shard(
        frame(spark, DOCUMENT_SCHEMA, [(size, size, str(size)) for size in sizes]), 8
    )
    assert rows(
        sharded_df.groupBy("shard").agg(F.sum("bytes").alias("total")), "total"
    ) == sorted(partitions[0])


@pytest.mark.parametrize("count, groups_per_shard", [(400_000, 512), (16_000, 32)])
def test_equal_size_rows_in_many_blocks_are_sharded_evenly(
    spark, count, groups_per_shard
):
    df = spark.range(count).selectExpr("id", "1000 AS bytes", "id AS family")
    assert (
        rows(
            shard(df, 8, groups_per_shard=groups_per_shard).groupBy("shard").count(),
            "count",
        )
        == [count / 8] * 8
    )


@pytest.mark.parametrize("hot_rows", [200, 1500])
def test_balances_shards_with_skewed_groups(spark, hot_rows):
    rng = random.Random(1)
    records = [(i, rng.randint(1, 200), str(i)) for i in range(3000)]
    records += [(-i, 150, "hot") for i in range(1, hot_rows + 1)] + [
        (9000, 20_000, "long")
    ]
    sharded_df = shard(frame(spark, DOCUMENT_SCHEMA, records), 4, groups_per_shard=32)
    assert rows(sharded_df, "id") == sorted(record[0] for record in records)
    assert_contiguous_slots(sharded_df)
    (hot_shard,) = set(rows(sharded_df.filter("family = 'hot'"), "shard"))
    totals = collect_by_key(
        sharded_df.groupBy("shard").agg(F.sum("bytes").alias("total")), "shard", "total"
    )
    if 4 * 150 * hot_rows > sum(totals.values()):
        assert totals.pop(hot_shard) < 150 * hot_rows + 200
    assert np.ptp(list(totals.values())) < 200


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    records = [(1, 5, "a"), (1, 5, "a"), (None, None, None), (2, 9, None), (3, 1, "b")]
    df = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, records),
        "shard",
        "slot",
        "key",
        "row",
        "size",
        "number",
    )
    sharded_df = shard(df, 8)
    assert sharded_df.columns == df.columns
    assert rows(sharded_df, "id", "slot", "key") == [
        (None, 0, "clash"),
        (1, 0, "clash"),
        (1, 1, "clash"),
        (2, 1, "clash"),
        (3, 0, "clash"),
    ]
    assert (
        len(set(rows(sharded_df, "family", "shard")))
        == len(set(rows(sharded_df, "shard")))
        == 3
    )
    assert shard(frame(spark, DOCUMENT_SCHEMA, []), 8).isEmpty()


def test_manifest_matches_written_shards(spark, tmp_path):
    texts = [
        None,
        "",
        "é",
        "é",
        generate_text(100_000, 0),
        *(generate_text(20, seed) for seed in range(30)),
    ]
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    manifest_df = shard_documents(spark, str(tmp_path), shards=3)
    contents = [(text or "").encode() for text in texts]
    assert collect_by_key(
        manifest_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == {
        doc_id: (len(content) + 1, zlib.crc32(content), "bytes", None)
        for doc_id, content in enumerate(contents)
    }
    write_shards(docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_by_key(written_df, "doc_id", "text") == dict(enumerate(texts))
    assert rows(written_df, "doc_id", "shard", "slot") == rows(
        manifest_df, "doc_id", "shard", "slot"
    )
    assert_contiguous_slots(written_df)
