"""Tests for warehouse tables, control tables and temporary storage."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key, frame, rows
from trayline.plans.upkeep import compact_table, read_table, superseded_folders
from trayline.session import create_scratch_folder
from trayline.sources.bookkeeping import (
    Deliveries,
    FolderRegistry,
    advance_watermarks,
    get_watermark,
)
from trayline.sources.files import FileStore
from trayline.sources.warehouse import TableSpec, Warehouse

SALES = TableSpec("sales", ("k",), partition_by=("day",), mark="v")
SCHEMA = "k string, day date, v bigint"
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


@pytest.fixture
def sales(spark, warehouse):
    table = warehouse[SALES]
    table.append(
        frame(spark, SCHEMA, [("a", MONDAY, 1), ("b", TUESDAY, 2), (None, None, 3)])
    )
    return table


def test_insert_new_skips_existing_keys_including_null(spark, sales):
    inserted_df = sales.insert_new(
        frame(spark, SCHEMA, [("a", TUESDAY, 9), (None, MONDAY, 9), ("c", MONDAY, 4)])
    )
    assert rows(inserted_df, "k") == ["c"]
    assert collect_by_key(sales.read(), "k", "v") == {"a": 1, "b": 2, None: 3, "c": 4}


def test_upsert_rewrites_only_affected_partitions_and_preserves_snapshots(spark, sales):
    snapshot_df = sales.read()
    sales.upsert(frame(spark, SCHEMA, [("b", MONDAY, 20)]))
    assert rows(sales.read()) == [(None, None, 3), ("a", MONDAY, 1), ("b", MONDAY, 20)]
    replaced_files = set(snapshot_df.inputFiles()) - set(sales.read().inputFiles())
    assert len(replaced_files) == 1 and f"day={TUESDAY}" in replaced_files.pop()
    assert rows(snapshot_df, "v") == [1, 2, 3]


def test_interrupted_write_leaves_table_unchanged(spark, sales, stop_before):
    updates_df = frame(spark, SCHEMA, [("a", MONDAY, 10)])
    stop_before("sales", lambda: sales.upsert(updates_df))
    assert rows(sales.read(), "v") == [1, 2, 3]
    sales.upsert(updates_df)
    assert rows(sales.read(), "v") == [2, 3, 10]


def test_replace_where_deletes_matching_rows_when_source_has_none(spark, sales):
    sales.replace_where(
        F.col("day") >= TUESDAY, frame(spark, SCHEMA, [("early", MONDAY, 9)])
    )
    assert rows(sales.read(), "k") == [None, "a"]


def test_noop_update_does_not_rewrite_files(spark, sales):
    initial_files = sorted(sales.read().inputFiles())
    sales.update(
        frame(spark, "k string, v bigint", [("a", 1), (None, 3), ("unknown", 9)])
    )
    assert sorted(sales.read().inputFiles()) == initial_files


def test_update_with_new_columns_evolves_schema(spark, sales):
    sales.update(frame(spark, "k string, note string", [("a", "seen")]))
    assert collect_by_key(sales.read(), "k", "note") == {
        "a": "seen",
        "b": None,
        None: None,
    }


def test_partition_values_that_need_escaping(spark, warehouse):
    table = warehouse[TableSpec("odd", partition_by=("name",))]
    names = ["a/b=c", "50% + tax", "é [x]*", "007"]
    table.append(
        frame(
            spark, "name string, v int", [(name, v) for name in names for v in (1, 2)]
        )
    )
    table.delete_where(F.col("v") == 1)
    assert collect_by_key(table.read(), "name", "v") == dict.fromkeys(names, 2)


def test_compaction_merges_selected_batches_and_reports_superseded_folders(
    spark, warehouse, sales
):
    sales.append(frame(spark, SCHEMA, [("c", MONDAY, 4)]))
    assert superseded_folders(spark, warehouse.folder, "sales").isEmpty()
    compact_table(spark, warehouse.folder, "sales", where=f"day = '{MONDAY}'")
    compacted_df = read_table(spark, warehouse.folder, "sales")
    assert (
        rows(compacted_df, "v") == [1, 2, 3, 4] and len(compacted_df.inputFiles()) == 3
    )
    superseded_names = rows(
        superseded_folders(spark, warehouse.folder, "sales"),
        "substring_index(folder, '/', -1)",
    )
    assert superseded_names == [f"day={MONDAY}"] * 2


def test_reading_unloaded_table_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError, match="has not been loaded"):
        warehouse[SALES].read()


def test_conflicting_write_of_same_version_is_rejected(spark, tmp_path):
    file_store = FileStore(spark, str(tmp_path))
    file_store.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        file_store.publish_text("1.json", "second")
    assert file_store.read_text("1.json") == "first"


def test_watermarks_advance_monotonically(spark, warehouse, sales):
    assert get_watermark(warehouse, "sales") is None
    sales.append(frame(spark, SCHEMA, [("c", MONDAY, 2)]))
    advance_watermarks(warehouse, [SALES])
    assert get_watermark(warehouse, "sales") == 3
    sales.append(frame(spark, SCHEMA, [("d", MONDAY, 1)]))
    advance_watermarks(warehouse, [SALES])
    assert get_watermark(warehouse, "sales") == 3


def test_watermark_includes_rows_written_by_interrupted_job(spark, warehouse, sales):
    resumed_warehouse = Warehouse(spark, warehouse.folder)
    resumed_warehouse[SALES].append(frame(spark, SCHEMA, [("c", MONDAY, 2)]))
    advance_watermarks(resumed_warehouse, [SALES])
    assert get_watermark(warehouse, "sales") == 3


def test_registry_loads_new_folders_and_folders_with_new_rows(spark, warehouse):
    def make_deliveries(folders):
        return Deliveries(
            frame(spark, "bronze_folderpath string", [(folder,) for folder in folders])
        )

    first_registry = FolderRegistry(warehouse, "test")
    first_registry.record(first_registry.pending(make_deliveries("abc")))
    second_registry = FolderRegistry(warehouse, "test")
    loaded_folders = []
    second_registry.load_pending(
        lambda pending_df: loaded_folders.extend(rows(pending_df, "bronze_folderpath")),
        make_deliveries("aabcd'\\"),
    )
    assert second_registry.run_number == 2
    assert loaded_folders == ["'", "\\", "a", "a", "d"]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session, "test")
