"""Tests for raw file ingestion and staging tables. Truncated and unreadable files are synthetic test data."""

import json
import re
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from tests.builders import (
    event,
    item,
    make_listing,
    option,
    order,
    refund,
    make_org_unit,
)
from tests.support import collect_by_key, get_physical_plan, rows, write_files
from trayline.dimensions.menu import MENU_ITEMS
from trayline.facts.timings import order_page_timings
from trayline.plans.landed import load_landing
from trayline.reports.ratings import REJECTED_RATINGS, import_ratings
from trayline.sources import landing
from trayline.sources.bookkeeping import registry_spec
from trayline.sources.feeds import Feeds
from trayline.sources.landing import MAX_FILES_PER_BATCH, LandingZone, batch_folders
from trayline.staging.compaction import compact_hours
from trayline.staging.events import route_device_events
from trayline.staging.ingest import (
    BAD_ORDER_FILES,
    ORDER_FILES,
    SILVER_TABLES,
    ingest_events,
    ingest_orders,
)
from trayline.staging.orders import STAGING_TABLES, distribute_order_entities
from trayline.staging.retention import expire_staging, purge_staging

FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"


def make_order_json(**fields):
    document = {
        "id": "o",
        "locationId": "loc-1",
        "type": "order-placed",
        "orderDate": "2026-03-15T21:30:00-04:00",
    }
    return json.dumps(document | fields, indent=1)


def test_order_ingest_flattens_files_once_and_quarantines_malformed_files(
    spark, tmp_path, warehouse
):
    items = [
        {"name": "A", "unitPrice": 1.25, "options": [{}, {}]},
        None,
        {"name": "B", "options": None},
    ]
    prompts = {
        "upsellPrompt": [{"selectedItems": [{"quantity": True}, {"quantity": 2}]}]
    }
    malformed_files = {
        "cut.json": make_order_json()[:-9],
        "empty.json": "",
        "binary.json": b"\xff\xc0",
        "list.json": f"[{make_order_json()}]",
        "twice.json": make_order_json() * 2,
        "mistyped.json": make_order_json(items=[{"quantity": "two"}]),
        "no id+.json": make_order_json(id=None),
    }
    valid_files = {
        "good.json": make_order_json(
            items=items, upsellInformation=prompts, unknown=[1]
        ).replace("\n", "\r\n")
    }
    skipped_files = {
        "test.json": make_order_json(isTestOrder=True),
        "status.json": make_order_json(type="order-status-changed"),
    }
    write_files(
        tmp_path / "orders/raw/2026/03/16/01",
        malformed_files | valid_files | skipped_files,
    )
    write_files(
        tmp_path / "orders/raw/2026/03/16/02",
        {
            "again 100%.json": make_order_json(),
            "undated.json": make_order_json(orderDate="?"),
        },
    )
    (tmp_path / "orders/raw/2026/03/16/03").mkdir()

    ingest_orders(
        spark, str(tmp_path), warehouse.folder, ["2026/03/16/00", "2026/03/16/01"]
    )
    report = ingest_orders(spark, str(tmp_path), warehouse.folder)

    report_columns = (
        "outcome",
        "silver_date",
        "silver_hour",
        "order_items",
        "item_modifiers",
        "prompts",
    )
    assert collect_by_key(report, FILE_NAME_EXPR, *report_columns) == {
        **dict.fromkeys(malformed_files, ("bad", None, None, 0, 0, 0)),
        **dict.fromkeys(skipped_files, ("skipped", None, None, 0, 0, 0)),
        "good.json": ("written", date(2026, 3, 16), 1, 2, 2, 1),
        "again 100%.json": ("written", date(2026, 3, 16), 1, 0, 0, 0),
        "undated.json": ("written", None, None, 0, 0, 0),
    }
    assert rows(warehouse[BAD_ORDER_FILES].read(), FILE_NAME_EXPR) == sorted(
        malformed_files
    )
    assert all(
        "/date=2026-03-16/hour=1/" in path
        for path in warehouse[SILVER_TABLES["order_items"]].read().inputFiles()
    )


def test_event_ingest_retries_missing_and_open_hours_and_loads_late_files(
    spark, tmp_path, warehouse
):
    def get_folder_statuses():
        registry = warehouse[registry_spec("event_files")].read()
        return list(
            collect_by_key(
                registry, "bronze_folderpath", "status", "file_count"
            ).values()
        )

    day_dir = tmp_path / "events/raw/2026/03/16"
    event_json = json.dumps(
        {"id": "1", "token": "", "data": '{"view": ', "ticks": 639092160000000001}
    )
    write_files(day_dir, {"01/1.json": event_json, "03/2.json": "<error/>"})
    ingest_events(spark, str(tmp_path), warehouse.folder)
    assert get_folder_statuses() == [("completed", 1), ("not found", 0), ("open", 1)]

    write_files(
        day_dir, {f"0{hour}/late-{hour}.json": '{"id": "9"}' for hour in (1, 2, 3, 5)}
    )
    report = ingest_events(spark, str(tmp_path), warehouse.folder)
    assert collect_by_key(
        report, FILE_NAME_EXPR, "is_bad", "token", "eventdata", "syscosmosticks"
    ) == {
        "1.json": (False, "", '{"view": ', 639092160000000001),
        "2.json": (True, None, None, None),
        **{f"late-{hour}.json": (False, None, None, None) for hour in (1, 2, 3, 5)},
    }
    assert get_folder_statuses() == [
        ("completed", 2),
        ("completed", 1),
        ("completed", 2),
        ("not found", 0),
        ("open", 1),
    ]
    assert (
        ingest_events(
            spark, str(tmp_path), warehouse.folder, ["2026/03/16/01"], again=True
        ).count()
        == 6
    )


def test_file_read_failure_keeps_hour_open(spark, tmp_path, warehouse):
    hour_dir = tmp_path / "events/raw/2026/03/16/01"
    for folder in (hour_dir, tmp_path / "events/raw/2026/03/16/05"):
        folder.mkdir(parents=True)
    # A dangling symlink appears in the file listing but cannot be read.
    (hour_dir / "1.json").symlink_to(tmp_path / "elsewhere")
    assert rows(ingest_events(spark, str(tmp_path), warehouse.folder), "is_bad") == [
        True
    ]
    write_files(tmp_path, {"elsewhere": '{"id": "1"}'})
    assert rows(ingest_events(spark, str(tmp_path), warehouse.folder), "id") == ["1"]


def test_ingest_reprocesses_only_resized_files_and_their_partitions(
    spark, tmp_path, warehouse, stored_files
):
    day_dir = tmp_path / "orders/raw/2026/03/16"
    write_files(
        day_dir,
        {
            "01/a.json": make_order_json(id="a"),
            "02/b.json": make_order_json(id="b"),
            "02/c.json": "{",
        },
    )
    ingest_orders(spark, str(tmp_path), warehouse.folder)
    initial_files = set(warehouse[ORDER_FILES].read().inputFiles())

    # Corrupt b.json without changing its size, so rereading it would flag it as malformed.
    write_files(
        day_dir,
        {
            "02/b.json": "?" * len(make_order_json(id="b")),
            "02/c.json": make_order_json(id="c"),
        },
    )
    report = ingest_orders(spark, str(tmp_path), warehouse.folder)
    assert rows(report, "transactionheaderid", "outcome") == [
        (order_id, "written") for order_id in "abc"
    ]
    (replaced_file,) = initial_files - set(warehouse[ORDER_FILES].read().inputFiles())
    assert "folder_hour=2026031602" in replaced_file
    files_before_rerun = stored_files()
    ingest_orders(spark, str(tmp_path), warehouse.folder)
    assert stored_files() == files_before_rerun

    deliveries = Feeds(spark, warehouse.folder, since="2026/03/16/02").deliveries(
        "order_docs"
    )
    assert deliveries.registered == {"orders/raw/2026/03/16/02": 3}
    assert rows(deliveries.rows, "id", "bronze_folderpath") == [
        (order_id, "orders/raw/2026/03/16/02") for order_id in "bc"
    ]
    assert re.search(
        "PartitionFilters: .*orders/raw/2026/03/16/02",
        get_physical_plan(deliveries.rows),
    )


@pytest.mark.parametrize("table", ["registry_event_files", "ledger_event_files"])
def test_interrupted_ingest_registers_files_for_downstream_loads_on_retry(
    spark, tmp_path, warehouse, stop_before, table
):
    hour_dir = "events/raw/2026/03/16/01"
    ingest = partial(ingest_events, spark, str(tmp_path), warehouse.folder)
    write_files(tmp_path / hour_dir, {"1.json": '{"id": "1"}'})
    stop_before(table, ingest)
    assert rows(ingest(), "id") == ["1"]
    assert list(
        Feeds(spark, warehouse.folder).deliveries("device_events").registered
    ) == [hour_dir]


def test_single_hour_is_read_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "MOST_FILES_PER_TASK", 100)
    hour_dir = "events/raw/2026/03/16/01"
    landing_zone = LandingZone(spark, str(tmp_path))
    write_files(
        tmp_path / hour_dir,
        {f"{n}.json": str(n) for n in range(300)} | {".hidden": "", "_marker": ""},
    )
    files_df = landing_zone.read_files(landing_zone.list_files({hour_dir: 299}), 300)
    assert (
        rows(files_df, "int(body)") == list(range(300))
        and len(files_df.inputFiles()) == 3
    )
    assert landing_zone.list_files({hour_dir: 300}).isEmpty()


def test_compaction_publishes_only_closed_hours(spark, tmp_path):
    day_dir = tmp_path / "events/raw/2026/03/16"
    for file_index in range(3):
        write_files(day_dir, {f"01/{file_index}.json": "{}"})
        assert compact_hours(spark, str(tmp_path)).isEmpty()
    write_files(day_dir, {"03/next.json": "{}"})
    assert rows(
        compact_hours(spark, str(tmp_path)), "line_count", "output_file_count"
    ) == [(3, 1)]


def test_backlog_is_batched_by_file_count():
    file_counts = {
        "a": MAX_FILES_PER_BATCH - 1,
        "b": 1,
        "c": 1,
        "d": 2 * MAX_FILES_PER_BATCH,
    }
    assert list(batch_folders(file_counts)) == [["a", "b"], ["c"], ["d"]]


def test_ingested_files_feed_downstream_loads(spark, tmp_path):
    envelope = {
        "application": "nge",
        "module": "kiosk",
        "location": "loc-1",
        "token": "s",
        "severity": "information",
    }
    start_event = envelope | {
        "id": "1",
        "category": "Session",
        "type": "Started",
        "instant": "2026-03-16T01:20:00Z",
    }
    write_files(
        tmp_path / "orders/raw/2026/03/16/01",
        {"o.json": make_order_json(kioskSessionId="s")},
    )
    write_files(
        tmp_path / "events/raw/2026/03/16/01", {"1.json": json.dumps(start_event)}
    )
    feeds_dir = str(tmp_path / "feeds")
    for ingest in (ingest_orders, ingest_events):
        ingest(spark, str(tmp_path), feeds_dir)
    assert collect_by_key(
        order_page_timings(spark, feeds_dir),
        "transactionheaderid",
        "minute(orderstarttime)",
    ) == {"o": 20}


def test_compaction_rerun_does_not_duplicate_lines_for_direct_readers(spark, tmp_path):
    hour_dir = "events/raw/2026/03/16/01"
    output_dir = "events/compacted/2026/03/16/01"
    raw_files = {f"{n}.json": f' {{\r\n"é": {n}\n}} ' for n in range(30)}
    raw_files |= {"cut.json": "{", "blank.json": " \n", "x.json": b"\xff"}
    write_files(tmp_path / hour_dir, raw_files)
    compact_hours(spark, str(tmp_path), [hour_dir, "events/raw/2026/03/16/02"])
    write_files(
        tmp_path / hour_dir, {"late.json": "{}", "repeat.json": "{", "empty.json": ""}
    )
    (tmp_path / "events/raw/2026/03/16/03").mkdir()
    summary = compact_hours(spark, str(tmp_path))

    expected_lines = sorted([f'{{"é": {n}}}' for n in range(30)] + ["{", "{", "{}"])
    assert rows(summary) == [
        (hour_dir, output_dir, 36, 1, 33, len("".join(expected_lines)), 2)
    ]
    assert compact_hours(spark, str(tmp_path)).isEmpty()
    assert rows(compact_hours(spark, str(tmp_path), [hour_dir])) == rows(summary)
    assert rows(spark.read.text(str(tmp_path / output_dir)), "value") == expected_lines
    assert len(list((tmp_path / hour_dir).iterdir())) == 36


def test_compacting_late_files_does_not_reread_processed_files(spark, tmp_path):
    day_dir = tmp_path / "events/raw/2026/03/16"
    write_files(
        day_dir,
        {
            "01/a.json": "{}",
            "01/b.json": "[1]",
            "01/x.json": b"\xff",
            "01/y.json": b'"\xc3',
            "03/c": "0",
        },
    )
    compact_hours(spark, str(tmp_path))

    # Corrupt a.json without changing its size, so rereading it would add an extra line.
    write_files(
        day_dir,
        {
            "01/a.json": "??",
            "01/b.json": "[1]\n",
            "01/y.json": '"é"',
            "01/twin.json": "{}",
        },
    )
    summary = compact_hours(spark, str(tmp_path))
    assert rows(summary, "total_source_files", "failed_file_count", "line_count") == [
        (5, 1, 4)
    ]
    write_files(day_dir, {"01/triplet.json": "{}", "01/quadruplet.json": "{}"})
    summary = compact_hours(spark, str(tmp_path))
    assert rows(summary, "total_source_files", "failed_file_count", "line_count") == [
        (7, 1, 6)
    ]
    compacted_df = spark.read.text(str(tmp_path / "events/compacted/2026/03/16/01"))
    assert rows(compacted_df, "value") == ['"é"', "[1]"] + ["{}"] * 4


def test_compaction_interrupted_after_publish_is_retried_without_duplicates(
    spark, tmp_path, stop_before
):
    day_dir = tmp_path / "events/raw/2026/03/16"
    compact = partial(compact_hours, spark, str(tmp_path))
    write_files(day_dir, {"01/a.json": "{}", "03/next.json": "{}"})
    compact()
    write_files(day_dir, {"01/b.json": "{}", "01/c.json": "[]"})
    stop_before("ledger_events", compact)
    write_files(day_dir, {"01/d.json": "[]"})
    assert rows(compact(), "total_source_files", "line_count") == [(4, 4)]
    assert (
        rows(spark.read.text(str(tmp_path / "events/compacted/2026/03/16/01")), "value")
        == ["[]"] * 2 + ["{}"] * 2
    )


def test_import_ratings_updates_menu_items_and_rejects_invalid_rows(
    spark, tmp_path, warehouse, make_feeds
):
    header = "menuitemid,menuitemname,average_rating,rating_count,rating_stddev"
    valid_rows = [
        'itm-1,"Ham, ""Egg""\n& Cheese",4.10,7,0.2',
        "itm-1,Ham,4.90,3,0.1",
        "itm-2,Tea,,5,",
        "itm-9,Gone,3.00,1,0",
    ]
    invalid_rows = [
        "itm-3,Pie,4.00,n/a,0",
        "itm-3,Pie,10.00,1,0",
        "itm-3,Pie,4.00,1",
        "itm-3,Pie,4.00,1,0,0",
        ",Pie,4.00,1,0",
    ]
    files = {
        "a.csv": "\n".join([header, *valid_rows]),
        "b.csv": "\r\n".join([header, *invalid_rows, "itm-1,Ham,4.20,7,0", ""]),
    }
    write_files(tmp_path / "ratings", files | {"unreadable.csv": b"\xff"})
    feeds = make_feeds(menu_feed=[make_listing(f"itm-{n}") for n in (1, 2, 3)])

    menu = import_ratings(spark, feeds.folder, str(tmp_path), warehouse.folder)
    assert collect_by_key(
        menu, "menuitemid", "imported", "average_rating", "rating_count"
    ) == {
        "itm-1": (True, Decimal("4.20"), 7),
        "itm-2": (True, None, 5),
        "itm-3": (False, None, None),
    }
    assert warehouse[REJECTED_RATINGS].read().count() == len(invalid_rows)

    write_files(tmp_path / "next/ratings", {"c.csv": f"{header}\nitm-3,Pie,3.00,1,0"})
    menu = import_ratings(spark, feeds.folder, str(tmp_path / "next"), warehouse.folder)
    assert rows(menu, "imported", "rating_count") == [
        (False, None),
        (False, None),
        (True, 1),
    ]
    assert rows(warehouse[MENU_ITEMS.table].read(), "rating_count") == [1, 5, 7]


def test_order_staging_resumes_and_ignores_later_duplicates(
    run, warehouse, stop_before
):
    combo = {"componentSelections": [{"item": item("c", totalPrice=Decimal("1.005"))}]}
    docs = [
        order(
            "a",
            "03/02/17",
            paymentdetails=[],
            orderitems=[item("1", options=[option("m")])],
            combos=[combo],
        ),
        order("a", "03/02/18", total="99"),
        refund(
            "r", of="a", hour="03/02/18", locationid=None, refundedamount=Decimal(4)
        ),
    ]
    first_hour_kwargs = {"order_docs": docs, "folder": "orders/raw/2026/03/02/17"}
    stop_before(
        STAGING_TABLES["item"].name,
        lambda: run(distribute_order_entities, **first_hour_kwargs),
    )
    run(distribute_order_entities, order_docs=docs, folder="orders/raw/2026/03/02/18")
    totals = run(distribute_order_entities, order_docs=docs)

    assert collect_by_key(
        totals, "entity", "right(bronze_folderpath, 2)", "row_count", "amount"
    ) == {
        "header": ("17", 1, 10),
        "item": ("17", 1, None),
        "item_modifier": ("17", 1, None),
        "combo_component": ("17", 1, Decimal("1.005")),
        "modifier_session": ("17", 1, None),
        "refund": ("18", 1, 4),
    }
    assert rows(
        warehouse[STAGING_TABLES["combo_component"]].read(), "itemtotalprice_cents"
    ) == [101]


def test_routing_skips_staged_events(run):
    failure_fields = {"eventmodule": "Connector", "severity": "CRITICAL"}
    events = [
        event("A/B", id="1"),
        event("Order/OrderSubmitResponse", id="2", **failure_fields),
        event("A/B", eventmodule="kiosk "),
    ]
    run(route_device_events, device_events=events)
    routed_df = run(
        route_device_events,
        device_events=[*events, event("A/B", id="1", hour="03/05/00")],
    )
    assert collect_by_key(routed_df, "id", "route", "right(bronze_folderpath, 5)") == {
        "1": ("kiosk", "02/17"),
        "2": ("incident", "02/17"),
    }


def test_expiry_keeps_only_rows_within_retention_window(run, warehouse):
    docs = [order(str(version), syscosmosts=version) for version in (399, 400, 1000)]
    summary = run(
        expire_staging,
        order_docs=[*docs, order("test", syscosmosts=5000, istestorder=True)],
    )
    assert rows(summary) == [("header", "loc-1", 2, 2, 400)]
    assert rows(purge_staging(warehouse)) == [("header", "loc-1", 2, 0, 400)]


def test_interrupted_landing_load_writes_facts_exactly_once(
    spark, tmp_path, make_feeds, warehouse, stop_before
):
    paid_order_fields = {
        "orderId": "ord-1",
        "_ts": 1,
        "totals": {"total": 9},
        "paymentDetails": [{"transactionId": "p", "amount": 9}],
    }
    order_json = make_order_json(
        items=[{"orderItemId": "1", "unitPrice": 4}], **paid_order_fields
    )
    event_json = json.dumps(
        {
            "id": "1",
            "application": "nge",
            "module": "kiosk",
            "location": "loc-1",
            "company": "org-1",
            "_ts": 1,
        }
    )
    refund_json = make_order_json(
        id="r", type="order-refund-amount", refundedAmount=2, **paid_order_fields
    )
    write_files(
        tmp_path / "orders/raw/2026/03/16",
        {"01/o.json": order_json, "01/cut.json": "{", "01/cut again.json": "{"},
    )
    write_files(
        tmp_path / "events/raw/2026/03/16",
        {"01/1.json": event_json, "02/1.json": event_json},
    )
    load = partial(
        load_landing,
        spark,
        make_feeds(org_feed=[make_org_unit()]).folder,
        str(tmp_path),
        warehouse.folder,
    )
    stop_before("registry_landed_orders", load)
    write_files(tmp_path / "orders/raw/2026/03/16", {"01/r.json": refund_json})
    assert collect_by_key(
        load(), "table_name", "right(bronze_folderpath, 2)", "row_count", "amount"
    ) == {
        "bad_lines": ("01", 2, None),
        "fact_events": ("02", 1, None),
        "fact_order_lines": ("01", 1, 4),
        "fact_orders": ("01", 1, 9),
        "fact_payments": ("01", 1, 9),
        "fact_refunds": ("01", 1, 2),
    }


def test_late_file_in_completed_hour_is_loaded_into_facts(
    spark, tmp_path, make_feeds, warehouse
):
    day_dir = tmp_path / "orders/raw/2026/03/16"
    load = partial(
        load_landing, spark, make_feeds().folder, str(tmp_path), warehouse.folder
    )
    write_files(
        day_dir,
        {
            "01/a.json": make_order_json(id="a", _ts=1),
            "05/b.json": make_order_json(id="b", _ts=1),
        },
    )
    load()
    write_files(day_dir, {"01/late.json": make_order_json(id="late", _ts=1)})
    assert collect_by_key(load(), "right(bronze_folderpath, 2)", "row_count") == {
        "01": 2,
        "05": 1,
    }
