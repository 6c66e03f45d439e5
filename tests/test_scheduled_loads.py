"""Tests for scheduled hourly loads, click loads with late-arriving orders, and load rollback."""

from collections import Counter
from datetime import datetime
from functools import partial

from tests.builders import event, item, order, make_org_unit
from tests.support import (
    to_multiset,
    collect_by_key,
    connect_duckdb,
    rows,
    run_reference_sql,
)
from trayline.facts.clicks import CLICKS
from trayline.facts.events import EVENTS, load_event_facts
from trayline.facts.funnel import load_funnels
from trayline.facts.lines import LINES, load_lines
from trayline.facts.orders import ORDERS, get_orders_from_feeds
from trayline.facts.payments import PAYMENTS, extract_order_payments
from trayline.plans.clicks import load_clicks, load_events_late_orders
from trayline.plans.schedule import (
    HOUR_REGISTRY,
    load_due_hours,
    load_pending_hours,
    seed_hours,
)
from trayline.plans.upkeep import reopen_folders
from trayline.quality.rollback import roll_back
from trayline.sources.bookkeeping import get_watermark
from trayline.sources.warehouse import Warehouse

HOUR = "right(bronze_folderpath, 13)"
EVENT_KEY = "locationid, eventtoken, eventcategory, eventtype, eventinstant"


def connect_filtered_by_hour(sample_dir, condition):
    return connect_duckdb(
        sample_dir,
        order_docs=f"{HOUR} {condition}",
        device_events=f"{HOUR} {condition}",
    )


def test_interrupted_run_completes_before_next_run_claims_hours(
    spark, run, warehouse, stop_before, stored_files
):
    backdated_fields = {"orderdate": "2025-03-02T17:00:00Z"}
    feeds = {
        "order_docs": [
            order("a", **backdated_fields),
            order("a", "03/02/18", "99", syscosmosts=200, **backdated_fields),
            order("b", "03/02/19"),
        ],
        "device_events": [
            event("A/B", id="1"),
            event("A/B", hour="03/02/18", syscosmosticks=9),
        ]
        * 2,
        "org_feed": [make_org_unit()],
    }
    seed_hours(spark, warehouse.folder, "2026-03-02", "2026-03-02")
    stop_before(
        ORDERS.name, lambda: run(load_due_hours, run_at="2026-03-02T19:59", **feeds)
    )
    run(load_due_hours, run_at="2026-03-02T15:00-05:00", **feeds)
    seed_hours(spark, warehouse.folder, "2026-03-02", "2026-03-03")

    registry_df = warehouse[HOUR_REGISTRY].read()
    columns = (
        "entity",
        "dateid % 100",
        "hour_status",
        "run_number",
        "file_count",
        "facts_inserted",
    )
    assert registry_df.count() == 96 and rows(
        registry_df.filter("dateid BETWEEN 2026030216 AND 2026030219"), *columns
    ) == [
        (entity, *hour_row)
        for entity in ("events", "orders")
        for hour_row in (
            (16, "not found", 1, 0, 0),
            (17, "completed", 1, 1, 1),
            (18, "completed", 2, 1, 0),
            (19, "pending", None, None, None),
        )
    ]
    assert rows(warehouse[ORDERS].read(), "ordertotal") == [10]
    files_before = stored_files()
    run(load_due_hours, run_at="2026-03-02T20:00", **feeds)
    assert stored_files() == files_before


def test_hour_registry_counts_match_reference_sql_per_run(spark, data_dir):
    dedup_sql = """SELECT bronze_folderpath, {key} FROM stated SEMI JOIN facts USING (locationid, companyid)
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY syscosmosticks DESC, recency DESC) = 1"""
    source_folder_by_key, expected = {}, {}
    hour_filters = (
        "BETWEEN '2026/02' AND '2026/03/08/23'",
        "= '2026/03/09/00'",
        "BETWEEN '2026/03/09/01' AND '2026/03/31/22'",
    )
    for run_number, hour_filter in enumerate(hour_filters, 1):
        conn = connect_filtered_by_hour(data_dir / "sf0.01", hour_filter)
        conn.execute("CREATE TABLE facts (locationid text, companyid text)")
        tenants = run_reference_sql(
            conn, "unit_parents", "SELECT locationid, organizationid FROM stated"
        )
        conn.executemany("INSERT INTO facts VALUES (?, ?)", tenants)
        deduped_docs = run_reference_sql(
            conn,
            "kept_documents",
            "SELECT bronze_folderpath, locationid, id FROM stated",
        )
        for folder, *key in deduped_docs + run_reference_sql(
            conn, "identified_events", dedup_sql.format(key=EVENT_KEY)
        ):
            source_folder_by_key.setdefault(tuple(key), folder)
        for feed in ("order_docs", "device_events"):
            counts = conn.sql(
                f"SELECT bronze_folderpath, count(DISTINCT id) FROM {feed} GROUP BY ALL"
            ).fetchall()
            expected |= {folder: (run_number, count) for folder, count in counts}
    registry_df = load_pending_hours(spark, str(data_dir / "sf0.01"))
    inserted_counts = Counter(source_folder_by_key.values())
    assert to_multiset(
        registry_df.filter("hour_status = 'completed'").drop("hour_status").collect()
    ) == to_multiset(
        (
            folder[:6],
            int(folder[-13:].replace("/", "")),
            *run_stats,
            inserted_counts[folder],
        )
        for folder, run_stats in expected.items()
    )
    assert (
        rows(registry_df.filter("hour_status = 'pending'"), "dateid", "run_number")
        == [(2026033123, None)] * 2
    )
    assert registry_df.count() == 2 * 24 * (28 + 31)


def test_click_with_late_arriving_order_gets_order_type_only_on_backfill(
    run, warehouse, stop_before
):
    make_tap = partial(event, payload={"view": "Menu"})
    split_hour = "2026/03/02/18"
    feeds = {
        "order_docs": [
            order("a", ordertype="dine"),
            order("b", "03/02/18", ordertype="away", kiosksource=None),
        ],
        "device_events": [
            make_tap("insight/early", token="s-b"),
            make_tap("insight/late", hour="03/02/18"),
        ],
        "org_feed": [make_org_unit()],
    }
    feeds["order_docs"].append(
        order("a", "03/02/18", ordertype="too late", syscosmosts=200)
    )
    run(load_clicks, before=split_hour, **feeds)
    stop_before(CLICKS.name, lambda: run(load_clicks, **feeds))
    columns = (
        "loaded_in_run",
        "order_loaded_in_run",
        "ordertypeid_at_load",
        "ordertypeid",
        "deviceid",
    )
    assert collect_by_key(
        run(load_events_late_orders, split_at=split_hour, **feeds),
        "eventtype",
        *columns,
    ) == {"early": (1, 2, None, "away", None), "late": (2, 1, "dine", "dine", "ksk-1")}


def test_click_load_matches_reference_sql_per_run(spark, data_dir):
    orders, clicks = {}, {}

    def get_first_order_per_session():
        return {
            (location_id, entry[0]): entry[1:]
            for (location_id, _), entry in sorted(orders.items(), reverse=True)
        }

    for run_number, hour_filter in enumerate(
        ("< '2026/03/09/00'", ">= '2026/03/09/00'"), 1
    ):
        conn = connect_filtered_by_hour(data_dir / "sf0.01", hour_filter)
        headers_sql = "SELECT locationid, transactionheaderid, ordersessionid, ordertypeid, kioskid FROM stated"
        for row in run_reference_sql(conn, "fact_orders", headers_sql):
            orders.setdefault(row[:2], (row[2] or "no session", run_number, *row[3:]))
        order_by_session = get_first_order_per_session()
        for row in run_reference_sql(
            conn, "clickstream", f"SELECT {EVENT_KEY}, deviceid FROM stated"
        ):
            clicks.setdefault(
                row[:5],
                (run_number, order_by_session.get(row[:2], (None, None))[1], row[5]),
            )
    expected = []
    for key, (run_number, type_at_load, device_id) in clicks.items():
        order_run, *backfilled = order_by_session.get(
            key[:2], (None, type_at_load, device_id)
        )
        expected.append((*key, run_number, order_run, type_at_load, *backfilled))
    assert to_multiset(
        load_events_late_orders(spark, str(data_dir / "sf0.01")).collect()
    ) == to_multiset(expected)


def test_rollback_deletes_by_insert_time_keeps_updates_and_leaves_no_orphans(
    spark, make_feeds, warehouse, stop_before
):
    def load_batch(hour, docs, events):
        feeds = make_feeds(
            order_docs=docs, device_events=events, org_feed=[make_org_unit()]
        )
        target = Warehouse(spark, warehouse.folder, datetime(2026, 3, 3, hour))
        load_lines(target, get_orders_from_feeds(feeds))
        load_event_facts(target, feeds)
        load_funnels(target, feeds.device_events)
        return target

    order_fields = {"orderitems": [item("1", unitPrice=4)]}
    late_order = order(
        "late", "03/02/18", orderdate="2025-01-01T12:00:00Z", **order_fields
    )
    first_run_warehouse = load_batch(
        1, [order("a", **order_fields)], [event("Session/Started")]
    )
    first_run_warehouse[PAYMENTS].append(
        extract_order_payments(
            get_orders_from_feeds(make_feeds(order_docs=[late_order]))
        )
    )
    close_event_fields = {"hour": "03/02/18", "syscosmosts": 500}
    load_batch(
        2,
        [late_order],
        [
            event("Session/Closed", "17:00:30", token, **close_event_fields)
            for token in ("s-a", "s-b")
        ],
    )

    run_rollback = partial(roll_back, spark, warehouse.folder, "2026-03-03T02:00")
    stop_before(LINES.name, run_rollback)
    assert warehouse[ORDERS].read().count() == 2
    assert collect_by_key(
        run_rollback(), "table_name", "rows_deleted", "rows_kept", "kept_total"
    ) == {
        "fact_orders": (1, 1, 10),
        "fact_order_lines": (1, 1, 4),
        "fact_events": (2, 1, None),
        "session_funnel": (1, 1, 30),
    }
    assert (
        warehouse[PAYMENTS].read().isEmpty()
        and get_watermark(warehouse, EVENTS.name) == 500
    )
    assert set(rows(run_rollback(), "rows_deleted")) == {0}

    reopen_folders(spark, warehouse.folder, EVENTS.name, since="2026/03/02/18")
    corrected_events = [
        event("Session/Closed", "17:00:31", token, **close_event_fields)
        for token in ("s-a", "s-b")
    ]
    load_event_facts(
        warehouse,
        make_feeds(device_events=corrected_events, org_feed=[make_org_unit()]),
    )
    assert rows(warehouse[EVENTS].read(), "second(event_time)") == [0, 31, 31]
