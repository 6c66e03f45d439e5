"""Tests that loading and rolling back a large batch minimize shuffles and rewrites of wide rows."""

import re
from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from tests.builders import event, item, order, make_org_unit
from tests.support import collect_by_key, frame, get_physical_plan, rows, written_plans
from trayline.facts.clicks import CLICKS, clickstream
from trayline.facts.lines import LINES, load_lines
from trayline.facts.orders import get_orders_from_feeds
from trayline.operators import probing
from trayline.plans.orders import load_orders
from trayline.quality.rollback import roll_back
from trayline.sources.bucketed import BucketedSpec
from trayline.sources.files import FileStore
from trayline.sources.warehouse import Warehouse

NEXT_HOUR = "03/02/18"
TAPS = BucketedSpec("taps", ("code", "day"), "day", ("day",), mark="load")


@pytest.fixture
def unbroadcast(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def count_plan_nodes(plan, operator, column):
    return len(re.findall(rf"\) {operator}\nInput .*\b{column}#", plan))


def taps(spark, codes, load_id):
    days = (date(2026, 3, 2), None)
    return frame(
        spark,
        "code string, day date, load bigint",
        [(code, day, load_id) for code in codes for day in days],
    )


def read_table_files(table):
    paths = (Path(unquote(urlparse(uri).path)) for uri in table.read().inputFiles())
    return {path.parts[-2:]: path.read_bytes() for path in paths}


def test_click_load_shuffles_once_and_inserts_only_new_clicks(
    unbroadcast, make_feeds, warehouse
):
    def make_tap(time, view, hour="03/02/17"):
        return event(
            "insight/tap", time, hour=hour, payload={"view": view, "elementId": "btn"}
        )

    first_batch = [make_tap("17:00:00", "Menu")]
    second_batch = [
        make_tap("17:00:00", "Resent", NEXT_HOUR),
        *[make_tap("17:00:09", "Cart", NEXT_HOUR)] * 2,
    ]
    with written_plans() as plans:
        for events in (first_batch, first_batch + second_batch):
            feeds = make_feeds(
                device_events=events,
                order_docs=[order("a", ordertype="dine")],
                org_feed=[make_org_unit()],
            )
            clicks_df = clickstream(unbroadcast, feeds.folder, warehouse.folder)
    assert collect_by_key(clicks_df, "viewname", "ordertypeid", "element_key") == {
        "Menu": ("dine", 1),
        "Cart": ("dine", 1),
    }
    write_plans = [plan for path, plan in plans if f"/{CLICKS.name}/" in path]
    assert [
        count_plan_nodes(plan, "Exchange", "itemsessionid") for plan in write_plans
    ] == [1, 1]
    assert not any(
        "SortMergeJoin" in plan or "InMemoryRelation" in plan for plan in write_plans
    )


def test_order_line_load_shuffles_documents_once(unbroadcast, make_feeds, warehouse):
    first_batch = [order("a", orderitems=[item("1")])]
    second_batch = [
        order("a", NEXT_HOUR, orderitems=[item("2")]),
        *[order("b", NEXT_HOUR, orderitems=[item("3")])] * 2,
    ]
    with written_plans() as plans:
        for docs in (first_batch, first_batch + second_batch):
            load_orders(
                unbroadcast, make_feeds(order_docs=docs).folder, warehouse.folder
            )
    assert collect_by_key(warehouse[LINES].read(), "transactionheaderid", "itemid") == {
        "a": "1",
        "b": "3",
    }
    write_plans = [
        plan
        for path, plan in plans
        if f"/{LINES.name}/" in path and "orderitems" in plan
    ]
    assert [
        count_plan_nodes(plan, "Exchange", "orderitems") for plan in write_plans
    ] == [1, 1]
    assert not any("InMemoryRelation" in plan for plan in write_plans)


@pytest.mark.parametrize(
    ("limit", "join"),
    [(4000, "BroadcastHashJoin"), (2000, "ShuffledHashJoin"), (10, "SortMergeJoin")],
)
def test_hashed_lookup_selects_join_strategy_by_size(
    unbroadcast, monkeypatch, limit, join
):
    monkeypatch.setattr(probing, "BROADCAST_BYTES", limit)
    joined_df = unbroadcast.range(1000).join(
        probing.hashed_lookup(unbroadcast.range(100)), "id", "left_anti"
    )
    assert join in get_physical_plan(joined_df) and joined_df.count() == 900


def test_large_rollback_looks_up_lines_using_only_key_columns(
    spark, make_feeds, warehouse, monkeypatch
):
    for hour, order_ids in ((1, "a"), (2, "bc")):
        docs = [
            order(order_id, orderitems=[item("1", unitPrice=4)])
            for order_id in order_ids
        ]
        target = Warehouse(spark, warehouse.folder, datetime(2026, 3, 3, hour))
        load_lines(target, get_orders_from_feeds(make_feeds(order_docs=docs)))
    monkeypatch.setattr(probing, "KEY_BROADCAST_BYTES", 0)
    with written_plans() as plans:
        report_df = roll_back(spark, warehouse.folder, "2026-03-03T02:00")
    assert collect_by_key(
        report_df, "table_name", "rows_deleted", "rows_kept", "kept_total"
    )[LINES.name] == (2, 1, 4)
    assert not any(
        "itemname" in plan for path, plan in plans if f"/{LINES.name}/" not in path
    )


def test_deleting_load_from_bucketed_table_leaves_other_files_unchanged(
    spark, tmp_path, stop_before
):
    table = Warehouse(spark, str(tmp_path / "main warehouse"))[TAPS]
    table.insert_first(taps(spark, "abc", 1), ["load"])
    first_load_files = read_table_files(table)
    table.insert_first(taps(spark, "cde", 2), ["load"])
    stop_before(TAPS.name, lambda: table.delete_where(F.col("load") == 2))
    assert table.read().count() == 10
    table.delete_where(F.col("load") == 2)
    assert read_table_files(table) == first_load_files

    table.insert_first(taps(spark, "ad", 3), ["load"])
    assert collect_by_key(table.read().filter("day IS NULL"), "code", "load") == {
        "a": 1,
        "b": 1,
        "c": 1,
        "d": 3,
    }
    table.delete_where(F.col("load") > 0)
    assert table.read().isEmpty()


@pytest.mark.parametrize("is_mounted", [True, False])
def test_deletes_load_from_compacted_buckets_on_any_file_store(
    spark, warehouse, monkeypatch, is_mounted
):
    monkeypatch.setattr(FileStore, "is_mounted", is_mounted)
    table = warehouse[TAPS]
    for load_id, codes in enumerate(("abcdef", "ghijkl")):
        table.insert_first(taps(spark, codes, load_id), ["load"])
    table.compact()
    table.delete_where(F.col("load") == 1)
    assert rows(table.read(), "code") == sorted("abcdef" * 2)
