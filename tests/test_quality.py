"""Tests for repairs and audits of warehouse tables. All data defects are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_survey_response,
    event,
    item,
    option,
    order,
    make_order_with_prompt,
    make_org_unit,
)
from tests.support import collect_by_key, frame, rows
from trayline.facts.clicks import CLICKS, ELEMENTS, VIEWS, clickstream
from trayline.facts.lines import LINE_MODIFIERS, LINES, line_modifiers, order_lines
from trayline.facts.orders import ORDERS, fact_orders, kept_documents, order_headers
from trayline.facts.upsells import OFFERS
from trayline.quality.audits import COPY_AUDITS, sync_copies
from trayline.quality.click_backfill import backfill_clicks
from trayline.quality.duplicates import (
    SURVEY_HISTORIES,
    deduplicate_answers,
    dedup_survey_history,
    remove_repeated_abandonments,
)
from trayline.quality.event_history import (
    EVENT_HISTORY,
    KIOSK_HISTORY,
    REMOVED_EVENTS,
    deduplicate_history,
    overhaul_events,
)
from trayline.quality.order_repairs import relabel_upsells, repair_orders
from trayline.quality.rekeying import rekey_dimension
from trayline.quality.validation import IntegrityError, require_unique
from trayline.sources.warehouse import TableSpec

ORDER_ID_COLUMN = "transactionheaderid"


def test_duplicate_keys_fail_validation_even_with_nulls(spark):
    require_unique(
        frame(spark, "a string, b string", [("x", None), (None, "x")]),
        ["a", "b"],
        "pairs",
    )
    with pytest.raises(IntegrityError, match="pairs has repeated keys"):
        require_unique(
            frame(spark, "a string, b string", [("x", None), ("x", None)]),
            ["a", "b"],
            "pairs",
        )


def test_history_deduplication_resumes_without_data_loss_and_is_idempotent(
    make_feeds, warehouse, stop_before
):
    events = [event("A/B", id="1", token=None)] * 50
    events += [
        event("A/B", id="2", token=None, syscosmosts=200),
        event("A/B", id="3", token=""),
    ]
    table = warehouse[EVENT_HISTORY]
    date_exprs = (
        "DATE '2026-03-02' AS received_date",
        "DATE '2026-03-01' AS received_month",
    )
    table.replace(
        make_feeds(device_events=events).device_events.selectExpr("*", *date_exprs)
    )

    stop_before(
        EVENT_HISTORY.name, lambda: deduplicate_history(warehouse, table.read())
    )
    assert table.read().count() == 52
    assert collect_by_key(
        deduplicate_history(warehouse, table.read()), "id", "removed"
    ) == {"2": 50, "3": 0}
    assert rows(warehouse[REMOVED_EVENTS].read()) == [("loc-1", 2, 50)]
    assert collect_by_key(
        deduplicate_history(warehouse, table.read()), "id", "removed"
    ) == {"2": 0, "3": 0}


def test_order_repairs_propagate_to_child_tables_and_are_idempotent(
    run, make_feeds, warehouse
):
    items = [item("1", options=[option("m")]), item("2")]
    docs = [
        order("bare", orderid="ord-", orderitems=items),
        order("timeless", orderdate=None, orderitems=items),
    ]
    raw_df = kept_documents(make_feeds(order_docs=docs).order_docs)
    for spec, transform in {
        ORDERS: order_headers,
        LINES: order_lines,
        LINE_MODIFIERS: line_modifiers,
    }.items():
        warehouse[spec].replace(transform(raw_df))

    columns = (
        "businessdate_filled",
        "default_zone_used",
        "lines_repaired",
        "modifiers_repaired",
    )
    assert collect_by_key(run(repair_orders), ORDER_ID_COLUMN, *columns) == {
        "bare": (True, True, 2, 1),
        "timeless": (False, True, 0, 0),
    }
    assert collect_by_key(
        warehouse[LINE_MODIFIERS].read(),
        ORDER_ID_COLUMN,
        "orderid",
        "dateid",
        "businessdate",
    ) == {
        "bare": ("ord-s-bare", 2026030212, date(2026, 3, 2)),
        "timeless": ("ord-timeless", None, None),
    }
    assert set(
        rows(run(repair_orders, org_feed=[make_org_unit(timezone="UTC")]), *columns)
    ) == {(False, False, 0, 0)}


def test_rekeying_resumes_after_failure_between_dimension_and_fact_writes(
    spark, warehouse, stop_before
):
    dimension_spec = TableSpec("members", ("name",))
    fact_spec = TableSpec("taps")
    warehouse[dimension_spec].replace(
        frame(
            spark,
            "name string, n bigint",
            [("z", 2), (None, 4), ("z", 6), (None, 8), ("a", 10)],
        )
    )
    warehouse[fact_spec].replace(
        frame(spark, "tap int, n bigint", [(1, 2), (2, 6), (3, 8), (4, 10), (5, None)])
    )

    stop_before(
        "taps", lambda: rekey_dimension(warehouse, dimension_spec, fact_spec, "n")
    )
    key_mapping_df = rekey_dimension(warehouse, dimension_spec, fact_spec, "n")
    assert collect_by_key(
        key_mapping_df, "old_id", "new_id", "facts_before", "facts_after"
    ) == {2: (1, 1, 2), 4: (2, 0, 1), 6: (1, 1, 2), 8: (2, 1, 1), 10: (3, 1, 1)}
    assert collect_by_key(warehouse[dimension_spec].read(), "name", "n") == {
        "z": 1,
        None: 2,
        "a": 3,
    }
    assert collect_by_key(warehouse[fact_spec].read(), "tap", "n") == {
        1: 1,
        2: 1,
        3: 2,
        4: 3,
        5: None,
    }


def test_relabelling_updates_only_in_scope_lines_and_offers(run, warehouse):
    lines = [item("1", upsellSource={"upsellLevelType": "Item"})]
    docs = [
        make_order_with_prompt(
            day, ["itm-1"], [], businessdate=f"2026-03-{day}", orderitems=lines
        )
        for day in ("10", "11")
    ]
    smart_upsell_orgs = [
        make_org_unit(
            settings=[{"settingid": "ost-smart_upsells", "booleanvalue": True}]
        )
    ]
    changes_df = run(relabel_upsells, order_docs=docs, org_feed=smart_upsell_orgs)
    assert collect_by_key(changes_df, ORDER_ID_COLUMN, "old_level", "new_level") == {
        "10": ("Item", "AI-Item"),
        "11": ("Item", "Item"),
    }
    assert collect_by_key(warehouse[LINES].read(), ORDER_ID_COLUMN, "upselllevel") == {
        "10": "AI-Item",
        "11": "Item",
    }
    assert collect_by_key(warehouse[OFFERS].read(), ORDER_ID_COLUMN, "upselltype") == {
        "10": "Smart Item Upsells",
        "11": "Item Level Upsells",
    }


def test_sync_copies_appends_missing_rows_only_once(spark, warehouse):
    source_df = frame(
        spark, "id string, syscosmosts bigint", [("9", 1), ("10", 2), ("10", 2)]
    )
    sync_copies(warehouse, {"feed": source_df.filter("syscosmosts = 1")})
    audit_df = sync_copies(warehouse, {"feed": source_df})
    assert collect_by_key(
        audit_df,
        "audit_stage",
        "record_count",
        "max_version",
        "max_id",
        "matches_source",
    ) == {
        "source": (3, 2, "9", True),
        "before": (1, 1, "9", False),
        "after": (3, 2, "9", True),
    }
    assert (
        rows(sync_copies(warehouse, {"feed": source_df}), "matches_source")
        == [True] * 3
    )
    assert warehouse[COPY_AUDITS].read().count() == 9


def test_survey_deduplication_keeps_latest_version_of_each_response(run, warehouse):
    responses = [
        make_survey_response("t", rating="1", version=1),
        make_survey_response("t", rating=None),
        make_survey_response("t", rating=None),
        make_survey_response("second"),
    ]
    responses += [
        make_survey_response("t", "itm-1", locationid=location_id)
        for location_id in (None, None, "")
    ]
    assert rows(
        run(dedup_survey_history, survey_responses=responses),
        "table_name",
        "locationid",
        "rating",
        "removed",
    ) == [
        ("item", None, "5", 1),
        ("item", "", "5", 0),
        ("visit", "loc-1", None, 2),
        ("visit", "loc-1", "5", 0),
    ]
    visit_spec = SURVEY_HISTORIES["visit"]
    assert rows(
        deduplicate_answers(warehouse, visit_spec, warehouse[visit_spec].read()),
        "removed",
    ) == [0, 0]


def test_abandonment_deduplication_prefers_valid_order_id_after_interruption(
    spark, warehouse, stop_before
):
    header_rows = [
        ("abort-1", "s", "ord-x", 2),
        ("abort-9", "s", "ord-", 2),
        ("abort-10", "s", "ord-x", 2),
    ]
    header_rows += [("placed", "s", "ord-x", 1), ("abort-5", "alone", "ord-", 2)]
    headers_df = frame(
        spark,
        f"{ORDER_ID_COLUMN} string, ordersessionid string, orderid string, sourceid int",
        header_rows,
    ).selectExpr(
        "*",
        "'loc-1' AS locationid",
        f"date_add('2026-03-01', length({ORDER_ID_COLUMN})) AS businessdate",
        "'Cancelled' AS orderstatus",
        "timestamp(NULL) AS orderdateutc",
        "if(sourceid = 1, 'item', 'placeholder') AS itemtype",
    )
    for spec in (ORDERS, LINES):
        warehouse[spec].replace(headers_df)

    stop_before(
        ORDERS.name, lambda: remove_repeated_abandonments(spark, warehouse.folder)
    )
    assert collect_by_key(
        remove_repeated_abandonments(spark, warehouse.folder),
        ORDER_ID_COLUMN,
        "removed",
    ) == {"abort-10": 2, "abort-5": 0}
    assert (
        rows(warehouse[ORDERS].read(), ORDER_ID_COLUMN)
        == rows(warehouse[LINES].read(), ORDER_ID_COLUMN)
        == ["abort-10", "abort-5", "placed"]
    )
    assert rows(remove_repeated_abandonments(spark, warehouse.folder), "removed") == [
        0,
        0,
    ]


def test_click_backfill_uses_first_order_per_session_and_is_idempotent(
    spark, run, warehouse, stop_before
):
    click_events = [
        event("insight/tap", token=token, payload={"view": "Menu"})
        for token in ("s-a", "s-n", "no order")
    ]
    run(
        clickstream,
        device_events=[
            *click_events,
            event("insight/bare", payload={"x": 1}, device="ksk-2"),
        ],
        org_feed=[make_org_unit()],
    )
    table = warehouse[CLICKS]
    table.replace(table.read().withColumn("view_key", F.lit(None).cast("long")))
    docs = [
        order("a", ordertype="dine", kiosksource={"kioskId": "ksk-2"}),
        order("b", kiosksessionid="s-a", ordertype="x"),
    ]
    run(fact_orders, order_docs=[*docs, order("n", kiosksource=None)])

    stop_before(CLICKS.name, lambda: backfill_clicks(spark, warehouse.folder))
    assert rows(backfill_clicks(spark, warehouse.folder).drop("locationid")) == [
        ("no order", 1, None, "ksk-1", 0, 1),
        ("s-a", 2, "dine", "ksk-2", 1, 1),
        ("s-n", 1, None, None, 1, 1),
    ]
    files_before = sorted(table.read().inputFiles())
    assert set(
        rows(backfill_clicks(spark, warehouse.folder), "devices_changed + views_filled")
    ) == {0}
    assert sorted(table.read().inputFiles()) == files_before


def test_event_overhaul_repairs_deduplicates_and_rekeys_after_interruption(
    spark, make_feeds, warehouse, stop_before
):
    click_payload = {"view": "Menu", "element": "Pay", "elementId": "e", "quantity": 2}
    events = [
        event(
            "insight/tap",
            token="ksk-9",
            id="1",
            payload=click_payload,
            syscosmosticks=5,
        ),
        event(
            "insight/tap",
            token="",
            id="2",
            payload=click_payload,
            syscosmosticks=7,
            device="",
            devicename="ksk-9",
        ),
        event(
            "Session/bare",
            token=None,
            id="3",
            device=None,
            devicename="ksk-9",
            syscosmosticks=6,
        ),
        event(
            "Order/untimed",
            token="",
            id="4",
            payload={"view": "Cart"},
            device="",
            syscosmosticks=None,
        ),
        event("Other/no click", id="5", payload={"view": "Basement"}),
    ]
    history_df = make_feeds(device_events=events + events[-1:]).device_events
    warehouse[KIOSK_HISTORY].replace(
        history_df.withColumnsRenamed({"token": "eventtoken", "device": "deviceid"})
    )
    warehouse[VIEWS].replace(
        frame(spark, "viewname string, view_key long", [("Gone", 1), ("Menu", 8)])
    )

    stop_before(CLICKS.name, lambda: overhaul_events(spark, warehouse.folder))
    columns = (
        "eventtoken",
        "deviceid",
        "repaired",
        "removed",
        "click_id",
        "view_key",
        "element_key",
    )
    assert collect_by_key(overhaul_events(spark, warehouse.folder), "id", *columns) == {
        "2": ("ksk-9", "ksk-9", True, 1, 2, 2, 1),
        "3": ("6", None, True, 0, 1, None, None),
        "4": (None, "", True, 0, 3, 1, None),
        "5": ("s-a", "ksk-1", False, 1, None, None, None),
    }
    assert rows(warehouse[VIEWS].read()) == [("Cart", 1), ("Menu", 2)]
    assert rows(warehouse[ELEMENTS].read()) == [("e", "Pay", 1)]
    assert rows(
        warehouse[CLICKS].read().filter("click_id = 2"), "hour(event_time)", "quantity"
    ) == [(17, 2)]
