"""Tests for bucketed tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import frame, get_physical_plan, rows, written_plans
from trayline.plans.upkeep import compact_table, read_table, superseded_folders
from trayline.quality.validation import (
    IntegrityError,
    find_duplicate_keys,
    require_unique_in_buckets,
)
from trayline.sources import bucketed
from trayline.sources.bookkeeping import advance_watermarks, get_watermark
from trayline.sources.bucketed import BUCKETS_SETTING, KEY_DIGEST, BucketedSpec
from trayline.sources.warehouse import Warehouse

TAPS = BucketedSpec("taps", ("a", "b", "day"), "day", ("day",), mark="v")
SCHEMA = "a string, b string, day date, v bigint"
MONDAY = date(2026, 3, 2)
KEYS = [
    ("x", None, MONDAY),
    (None, "x", MONDAY),
    ("x", "", MONDAY),
    (None, None, None),
    ("x", "y", date(1925, 1, 1)),
]


def deliveries(session, keys, *versions):
    return frame(
        session, SCHEMA, [(*key, version) for key in keys for version in versions]
    )


def test_new_session_appends_only_new_keys_to_existing_buckets(spark, warehouse):
    warehouse[TAPS].insert_first(deliveries(spark, KEYS[::2] + KEYS[3:4], 2, 1), ["v"])
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    reopened_warehouse = Warehouse(session, warehouse.folder)
    reopened_warehouse[TAPS].insert_first(deliveries(session, KEYS, 0), ["v"])
    assert rows(reopened_warehouse[TAPS].read(), "a", "b", "v") == [
        (None, None, 1),
        (None, "x", 0),
        ("x", None, 1),
        ("x", "", 1),
        ("x", "y", 1),
    ]
    advance_watermarks(reopened_warehouse, [TAPS])
    assert get_watermark(reopened_warehouse, TAPS.name) == 1
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith(TAPS.name)
    ]


def test_retry_completes_partially_committed_write(spark, warehouse):
    table = warehouse[TAPS]
    batch_df = deliveries(spark, [(str(n), "b", MONDAY) for n in range(30)], 1)
    table.insert_first(batch_df, ["v"])
    # Simulate an interrupted job commit by moving one file back to its task's staging directory.
    uncommitted_file = Path(table.read().inputFiles()[0].removeprefix("file://"))
    staging_dir = (
        uncommitted_file.parents[1]
        / "_temporary/0/task_1_0001_m_000000"
        / uncommitted_file.parent.name
    )
    staging_dir.mkdir(parents=True)
    uncommitted_file.rename(staging_dir / uncommitted_file.name)
    assert table.read().count() < 30
    table.insert_first(batch_df, ["v"])
    assert rows(table.read(), "int(a)") == list(range(30))


def test_uniqueness_is_checked_without_a_shuffle(spark, warehouse):
    table = warehouse[TAPS]
    table.replace(deliveries(spark, KEYS, 1))
    require_unique_in_buckets(table)
    with table.by_bucket() as bucketed_df:
        assert "Exchange" not in get_physical_plan(
            find_duplicate_keys(bucketed_df, KEY_DIGEST)
        )
    table.replace(deliveries(spark, KEYS + KEYS[3:4], 1))
    with pytest.raises(IntegrityError, match="taps has repeated keys"):
        require_unique_in_buckets(table)


def test_small_files_are_compacted_per_bucket_without_a_shuffle(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(bucketed, "MOST_SMALL_FILES_PER_BUCKET", 2)
    table = warehouse[TAPS]
    keys = [(str(n), None, MONDAY) for n in range(90)]
    for batch_id in range(3):
        table.insert_first(deliveries(spark, keys[batch_id::3], batch_id), ["v"])
    original_rows = rows(table.read())
    assert table.is_fragmented
    with monkeypatch.context() as patch:
        patch.setattr(bucketed, "SMALL_FILE_BYTES", 100)
        assert not table.is_fragmented

    with written_plans() as plans:
        compact_table(spark, warehouse.folder, TAPS.name)
    assert not any("Exchange" in plan for _, plan in plans)
    assert len(table.read().inputFiles()) == 3 and not table.is_fragmented
    table.insert_first(deliveries(spark, keys, 9), ["v"])
    assert rows(table.read()) == original_rows


def test_delete_and_rebucketing_are_atomic(spark, warehouse, stop_before):
    table = warehouse[TAPS]
    table.replace(deliveries(spark, KEYS[:2], 1).union(deliveries(spark, KEYS[2:], 2)))
    stop_before(TAPS.name, lambda: table.delete_where(F.col("v") == 2))
    assert table.read().count() == 5
    table.delete_where(F.col("v") == 2)

    session = spark.newSession()
    session.conf.set(BUCKETS_SETTING, 1)
    compact_table(session, warehouse.folder, TAPS.name)
    compacted_df = read_table(spark, warehouse.folder, TAPS.name)
    assert rows(compacted_df, "v") == [1, 1] and len(compacted_df.inputFiles()) == 1
    assert superseded_folders(spark, warehouse.folder, TAPS.name).count() == 3
    table.insert_first(deliveries(spark, KEYS[:3], 9), ["v"])
    assert rows(table.read(), "v") == [1, 1, 9]
