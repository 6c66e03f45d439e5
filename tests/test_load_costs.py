"""Tests for shuffle volume, predicate pushdown and partition pruning in the loads."""

import re
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import event, item, kiosk, order, reading, make_org_unit
from tests.support import (
    collect_by_key,
    frame,
    get_physical_plan,
    rows,
    task_totals,
    write_feed,
    written_plans,
)
from trayline.facts.clicks import clickstream
from trayline.facts.devices import DEVICE_STATES, device_state
from trayline.facts.events import EVENTS, fact_events
from trayline.facts.session_orders import (
    SESSION_ORDERS,
    index_pending_orders,
    lookup_session_orders,
)
from trayline.operators import probing
from trayline.operators.probing import BatchKeys, concerning
from trayline.operators.skew import broadcast_if_few
from trayline.plans.features import TRANSACTIONS, WEATHER
from trayline.plans.orders import load_orders
from trayline.session import ARTIFACT_SHARING_SETTINGS, materialize
from trayline.sources.bookkeeping import LOAD_WATERMARKS, FolderRegistry
from trayline.sources.files import FileStore
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.star import StarSchema

PAYLOAD_SHUFFLE = re.compile(r"\) Exchange\nInput .*eventdata")
SECONDS_PER_DAY = 86_400


@pytest.fixture
def unbroadcast(spark, monkeypatch):
    """Return a session in which every batch is treated as too large to broadcast."""
    monkeypatch.setattr(probing, "KEY_BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_event_load_shuffles_payloads_once_and_never_shuffles_stored_events(
    run, warehouse
):
    def make_events(day, hour):
        return [
            event(f"A/{n}", hour=hour, eventinstant=f"2026-03-{day:02}T10:00:00Z")
            for n in range(5)
        ]

    history = [row for day in (9, 3, 20, 1) for row in make_events(day, "03/20/00")]
    with written_plans() as plans:
        run(fact_events, device_events=history, org_feed=[make_org_unit()])
        run(
            fact_events,
            device_events=history + make_events(21, "03/21/00"),
            org_feed=[make_org_unit()],
        )
    initial_plan, incremental_plan = (
        plan for path, plan in plans if f"/{EVENTS.name}/" in path
    )
    for plan in (initial_plan, incremental_plan):
        assert (
            len(PAYLOAD_SHUFFLE.findall(plan))
            == plan.count("hashpartitioning(key_hash")
            == 1
        )
        assert re.search(r"key_hash.*row_number\(\), 1, Partial", plan)
    assert (
        "Bucketed: true" in incremental_plan
        and "EqualTo(event_date,2026-03-21)" in incremental_plan
    )
    assert "EqualTo(bronze_folderpath,events/raw/2026/03/21/00)" in incremental_plan
    for path in warehouse[EVENTS].read().inputFiles():
        event_dates = (
            pq.ParquetFile(path.removeprefix("file:")).read()["event_date"].to_pylist()
        )
        assert event_dates == sorted(event_dates)


@pytest.mark.parametrize("merge", ["insert_new", "upsert"])
def test_non_broadcast_merge_shuffle_size_is_independent_of_table_size(
    unbroadcast, tmp_path, merge
):
    def make_sales(start, end, version):
        key_exprs = "md5(string(id)) AS code", "if(id % 2 = 0, NULL, 'odd') AS kind"
        day_expr = "date_sub('2026-03-01', if(id = 0, 365, int(pmod(id, 4)))) AS day"
        return unbroadcast.range(start, end, 1, 4).selectExpr(
            *key_exprs, day_expr, f"{version} AS version"
        )

    shuffle_bytes = []
    for row_count in (20_000, 320_000):
        table = Warehouse(unbroadcast, str(tmp_path / str(row_count)))[
            TableSpec("sales", ("code", "kind"), ("day",))
        ]
        table.append(make_sales(0, row_count, 1))
        with task_totals(unbroadcast, tmp_path / f"log-{row_count}") as metrics:
            getattr(table, merge)(make_sales(-3000, 100, 2))
        shuffle_bytes.append(metrics["shuffled_bytes"])
        assert table.read().count() == row_count + 3000
        assert rows(table.read().filter("day = '2025-03-01'"), "version") == [
            2 if merge == "upsert" else 1
        ]
    assert shuffle_bytes[1] < 1.05 * shuffle_bytes[0]


def test_upsert_above_broadcast_limit_shuffles_only_matched_rows(
    unbroadcast, tmp_path, monkeypatch
):
    def make_sales(end, step, version):
        return unbroadcast.range(0, end, step, 2).selectExpr(
            "id", "md5(string(id)) AS code", f"{version} AS version"
        )

    def measure_shuffle_bytes(row_count, broadcast_limit):
        monkeypatch.setattr(
            "trayline.sources.warehouse.BROADCAST_BYTES", broadcast_limit
        )
        table = Warehouse(
            unbroadcast, str(tmp_path / f"{row_count}-{broadcast_limit}")
        )[TableSpec("sales", ("code",))]
        table.append(make_sales(row_count, 1, 1))
        with task_totals(
            unbroadcast, tmp_path / f"log-{row_count}-{broadcast_limit}"
        ) as metrics:
            table.upsert(make_sales(15_000, 3, 2))
        counts_df = (
            table.read()
            .groupBy(F.expr("id < 15000 AND id % 3 = 0 AS is_matched"), "version")
            .count()
        )
        assert rows(counts_df) == [(False, 1, row_count - 5000), (True, 2, 5000)]
        return metrics["shuffled_bytes"]

    assert (
        measure_shuffle_bytes(320_000, 20_000)
        < 1.05 * measure_shuffle_bytes(20_000, 20_000)
        < measure_shuffle_bytes(20_000, 0)
    )


@pytest.mark.parametrize("key_bytes", [-1, probing.KEY_BROADCAST_BYTES])
def test_merges_and_lookups_read_only_key_columns_from_unmatched_partitions(
    spark, warehouse, monkeypatch, key_bytes
):
    monkeypatch.setattr(probing, "KEY_BROADCAST_BYTES", key_bytes)
    make_notes = partial(frame, spark, "code string, note string, day int")
    table = warehouse[TableSpec("notes", ("code",), ("day",))]
    table.append(
        make_notes(
            [
                ("old", "first", 1),
                *((code, "first", 2) for code in ("a", "b", "c", None)),
            ]
        )
    )
    # Corrupt the note column in the old partition so that reading it fails. The key column stays intact.
    (old_file,) = Path(table.path.removeprefix("file:")).glob("*/day=1/*.parquet")
    note_column = pq.read_metadata(old_file).row_group(0).column(1)
    content = bytearray(old_file.read_bytes())
    content[note_column.data_page_offset : note_column.data_page_offset + 8] = bytes(8)
    old_file.write_bytes(content)
    old_file.with_name(f".{old_file.name}.crc").unlink(missing_ok=True)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()

    table.upsert(make_notes([(None, "upserted", 2), ("new", "upserted", 3)]))
    table.update(make_notes([("a", "updated", 2), ("b", "first", 2)]).drop("day"))
    table.replace_keys(
        BatchKeys(replacement_df := make_notes([("c", "replaced", 3)]), ["code"]),
        replacement_df,
    )
    assert collect_by_key(table.read().filter("day > 1"), "code", "note") == {
        None: "upserted",
        "new": "upserted",
        "a": "updated",
        "b": "first",
        "c": "replaced",
    }
    assert rows(table.lookup(BatchKeys(replacement_df, ["code"]))) == [
        ("c", "replaced", 3)
    ]
    assert table.lookup(BatchKeys(make_notes([]), ["code"])).isEmpty()


def test_bloom_filter_returns_only_matching_keys_and_preserves_session_config(
    unbroadcast, tmp_path
):
    make_pairs = partial(frame, unbroadcast, "a string, b string")
    make_pairs([("x", None), (None, "x"), (None, None), ("x", "")]).write.parquet(
        str(tmp_path / "history")
    )
    history_df = unbroadcast.read.parquet(str(tmp_path / "history"))
    original_conf = unbroadcast.conf.getAll
    with written_plans() as plans:
        matched_df = concerning(
            history_df, make_pairs([("x", None), (None, None)] * 2), ["a", "b"]
        )
    assert rows(matched_df) == [(None, None), ("x", None)]
    assert "might_contain" in plans[-1][1] and unbroadcast.conf.getAll == original_conf
    assert rows(
        concerning(unbroadcast.range(9), frame(unbroadcast, "id int", [(7,)]), ["id"]),
        "id",
    ) == [7]


def test_repeated_write_with_config_overrides_reuses_codegen_cache(spark):
    def count_recompilations(settings):
        compilation_metric = (
            spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
        )
        for _ in range(2):
            count_before = compilation_metric.getCount()
            materialize(
                spark.range(9).groupBy(F.expr("id % 2 AS parity")).count(), settings
            )
        return compilation_metric.getCount() - count_before

    assert count_recompilations({"spark.sql.shuffle.partitions": 2}) == 0
    assert count_recompilations(dict.fromkeys(ARTIFACT_SHARING_SETTINGS, "true")) > 0


def test_broadcast_hint_depends_on_size_in_bytes(spark):
    def has_broadcast_hint(value_expr):
        result_df = broadcast_if_few(
            spark.range(10).selectExpr(f"{value_expr} AS value"), limit=10_000
        )
        return "broadcast" in result_df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint("array(struct('short'))") and not has_broadcast_hint(
        "array(struct(repeat('long', 300)))"
    )


def test_incremental_click_load_skips_old_order_documents(
    spark, make_feeds, warehouse, tmp_path
):
    source = Path(make_feeds(org_feed=[make_org_unit()]).folder)

    def write_batch(file_name, **feeds):
        for feed, records in feeds.items():
            if (source / f"{feed}.parquet").is_file():
                (source / f"{feed}.parquet").unlink()
            write_feed(feed, records, source / f"{feed}.parquet" / file_name)

    def make_tap_event(token, hour):
        return event("insight/tap", token=token, hour=hour, payload={"view": "Menu"})

    write_batch(
        "old",
        order_docs=[order(str(n), "03/01/00", ordertype="dine") for n in range(5000)],
        device_events=[],
    )
    write_batch(
        "recent",
        order_docs=[order("a", "03/02/00")],
        device_events=[make_tap_event("s-a", "03/02/00")],
    )
    clickstream(spark, str(source), warehouse.folder)
    # Corrupt everything except the Parquet footer, which Spark needs in order to skip the file.
    old_file = source / "order_docs.parquet/old"
    footer_size = pq.read_metadata(old_file).serialized_size + 8
    old_file.write_bytes(
        bytes(old_file.stat().st_size - footer_size)
        + old_file.read_bytes()[-footer_size:]
    )

    reassigned_order = order(
        "8",
        "03/03/00",
        kiosksessionid="s-new",
        ordertype="away",
        syscosmosts=3 * SECONDS_PER_DAY,
    )
    write_batch(
        "new",
        order_docs=[reassigned_order],
        device_events=[
            make_tap_event(token, "03/03/00") for token in ("s-7", "s-8", "s-new")
        ],
    )
    clicks_df = clickstream(spark, str(source), warehouse.folder, since="2026/03/03/00")
    assert collect_by_key(clicks_df, "eventtoken", "ordertypeid") == {
        "s-a": None,
        "s-7": "dine",
        "s-8": None,
        "s-new": "away",
    }


def test_session_order_lookup_uses_dynamic_partition_pruning(
    spark, make_feeds, warehouse, tmp_path
):
    docs = [
        order(str(number), syscosmosts=number % 10 * SECONDS_PER_DAY)
        for number in range(2000)
    ]
    index_pending_orders(warehouse, make_feeds(order_docs=docs))
    matched_df = lookup_session_orders(
        warehouse, frame(spark, "locationid string, token string", [("loc-1", "s-13")])
    )
    with task_totals(spark, tmp_path / "log") as metrics:
        assert rows(matched_df, "transactionheaderid") == ["13"]
    assert re.search(
        r"PartitionFilters: .*dynamicpruningexpression\(received_date",
        get_physical_plan(matched_df),
    )
    assert metrics["rows_read"] < 1.2 * warehouse[SESSION_ORDERS].read().count()


def test_device_state_load_updates_watermark_and_registry_without_rescanning(
    spark, make_feeds, warehouse, tmp_path
):
    readings = [
        reading("health", "Ok", f"02 {hour:02}:{minute:02}")
        for hour in range(10)
        for minute in range(60)
    ]
    source = make_feeds(
        device_readings=readings, org_feed=[make_org_unit()], kiosk_feed=[kiosk()]
    ).folder
    with task_totals(spark, tmp_path / "log") as metrics:
        device_state(spark, source, warehouse.folder)
    assert len(readings) <= metrics["rows_read"] < len(readings) + 10
    assert rows(warehouse[LOAD_WATERMARKS].read(), "rows_written") == [600]
    assert FolderRegistry(warehouse, DEVICE_STATES.name).completed == {
        f"readings/raw/2026/03/02/{hour:02}": 60 for hour in range(10)
    }


def test_feature_refresh_pushes_date_filter_down_to_stored_facts(
    spark, make_feeds, warehouse
):
    source = make_feeds(
        order_docs=[order("a", orderitems=[item("1")])], org_feed=[make_org_unit()]
    ).folder
    load_orders(spark, source, warehouse.folder)
    star = StarSchema(spark, source, warehouse.folder)
    start_date = date(2026, 3, 2)
    transactions_plan, weather_plan = (
        get_physical_plan(table.build(star).filter(F.col(table.date) >= start_date))
        for table in (TRANSACTIONS, WEATHER)
    )
    assert re.search(
        r"PartitionFilters: .*businessdate#\d+ >= 2026-03-02", transactions_plan
    )
    assert (
        "order_docs" not in transactions_plan and "fact_orders" not in transactions_plan
    )
    assert weather_plan.index(">= 2026-03-02") < weather_plan.index("from_json")


def test_filtering_history_by_batch_keys_avoids_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    matched_df = concerning(session.range(100_000), session.range(5), ["id"])
    assert ") Exchange" not in get_physical_plan(matched_df) and matched_df.count() == 5


def test_latest_version_lookup_needs_few_existence_checks_after_many_writes(
    spark, warehouse, tmp_path, monkeypatch
):
    table = warehouse[TableSpec("busy")]
    table.append(frame(spark, "n int", [(1,)]))
    versions_dir = tmp_path / "warehouse/busy/_versions"
    content = (versions_dir / f"{1:010d}.json").read_text()
    for version in range(2, 1001):
        (versions_dir / f"{version:010d}.json").write_text(
            content.replace('"number": 1', f'"number": {version}')
        )
    checked_paths = []
    original_exists = FileStore.exists
    monkeypatch.setattr(
        FileStore,
        "exists",
        lambda store, path: checked_paths.append(path) or original_exists(store, path),
    )
    monkeypatch.delattr(FileStore, "glob")
    assert table.version == 1000 and len(checked_paths) <= 16
