"""Tests that partitioned Parquet I/O matches the directory layout and rows of Spark's native writer and reader."""

import pytest

from tests.support import to_multiset
from trayline.sources import slices
from trayline.sources.slices import read_partitions, write_partitions

LEVELS = ["place", "week"]


@pytest.fixture
def sales(spark):
    locations = [
        (location,) for location in ("loc-1", None, "", "a/b=c%20 é:[x]", "..")
    ]
    return (
        spark.createDataFrame(locations, "place string")
        .crossJoin(spark.range(6))
        .selectExpr(
            "place",
            "string(id % 2) AS week",
            "place AS locationid",
            "id",
            "CAST(id / 8 AS decimal(12,3)) AS price",
            "TIMESTAMP_NTZ '2026-03-08 02:30:00' AS sold_at",
            "array(struct(id, place), NULL) AS lines",
        )
    )


def folders(root):
    return {file.parent.relative_to(root) for file in root.rglob("*.parquet")}


def test_write_partitions_matches_spark_layout_with_one_file_per_partition(
    spark, sales, tmp_path
):
    write_partitions(sales, f"file:{tmp_path}/sliced", LEVELS)
    sales.write.partitionBy(*LEVELS).parquet(f"{tmp_path}/plain")
    actual_df, expected_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("sliced", "plain")
    )
    assert folders(tmp_path / "sliced") == folders(tmp_path / "plain")
    assert (
        actual_df.schema == expected_df.schema
        and actual_df.count() == 30
        and expected_df.exceptAll(actual_df).isEmpty()
    )
    assert sum(path.is_file() for path in (tmp_path / "sliced").rglob("*")) == 10


@pytest.mark.parametrize(
    "wanted", ["true", "false", "place = ''", "place IS NULL AND week = '1'"]
)
def test_read_partitions_returns_only_requested_partitions(sales, tmp_path, wanted):
    write_partitions(sales, f"file:{tmp_path}", LEVELS)
    expected_df = sales.filter(wanted).drop(*LEVELS)
    actual_df = read_partitions(
        sales.filter(wanted).select(LEVELS).distinct(),
        f"file:{tmp_path}",
        expected_df.schema.toNullable(),
    )
    assert sorted(map(str, actual_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


@pytest.mark.parametrize("mounted", ["file:", "elsewhere:"])
def test_multi_batch_partitions_round_trip_on_any_file_store(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(slices, "_MOUNTED", mounted)
    source_df = spark.range(50_000).selectExpr(
        "id", "string(least(id DIV 9000, 2)) AS place"
    )
    write_partitions(source_df, f"file:{tmp_path}", ["place"])
    actual_df = read_partitions(
        source_df.select("place").distinct(),
        f"file:{tmp_path}",
        source_df.select("id").schema,
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        source_df.select("id").collect()
    )
