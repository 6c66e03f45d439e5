"""Tests for data quality reports against hand-computed results. Data defects and contact details are synthetic."""

from decimal import Decimal

from tests.builders import (
    LOAD_2,
    make_survey_response,
    customer,
    event,
    item,
    kiosk,
    make_listing,
    modifier,
    option,
    order,
    make_org_unit,
)
from tests.support import rows
from trayline.quality.coverage import partition_coverage
from trayline.quality.reports import (
    duplicate_key_report,
    orphan_report,
    reconcile_amounts,
    timing_anomalies,
)


def test_amount_reconciliation_is_exact_and_mismatches_can_cancel_out(query):
    def make_order_with_totals(order_id, location_id, total, **overrides):
        amounts = {
            "subTotal": 10,
            "discount": 2,
            "reward": 1,
            "tax": 3,
            "tip": 4,
            "serviceCharge": 5,
            "charityAmount": 6,
        }
        totals = {
            name: value and Decimal(value)
            for name, value in (amounts | {"total": total} | overrides).items()
        }
        return order(order_id, locationid=location_id, totals=totals)

    docs = [
        make_order_with_totals("right", "loc-1", "25"),
        make_order_with_totals("over", "loc-1", "25.001"),
        make_order_with_totals("under", "loc-1", "24.999"),
        make_order_with_totals("no tip", "loc-2", "25", tip=None),
        make_order_with_totals("ownerless", "loc-9", "1"),
    ]
    assert rows(
        query(
            reconcile_amounts,
            order_docs=docs * 2,
            org_feed=[make_org_unit(), make_org_unit("loc-2")],
        )
    ) == [
        ("loc-1", "org-1", 3, 30, 30, 0, 2, True),
        ("loc-2", "org-1", 1, None, 10, 1, 0, False),
    ]


def test_duplicate_key_report_uses_exact_null_safe_comparison(query):
    docs = [
        order("a"),
        order("a"),
        order("b", kiosksessionid="s-a"),
        order("c", kiosksessionid=""),
        order("d", kiosksessionid=""),
    ]
    customers = [
        customer("1", phone="555", email="a@x"),
        customer("2", phone="555", email="A@x"),
    ] * 2
    customers += [
        customer("moved", email="a@x"),
        customer("moved", LOAD_2, email=""),
        customer("blank", email=""),
    ]
    events = [event("A/B", id="7", locationid=None)] * 3
    assert rows(
        query(
            duplicate_key_report,
            order_docs=docs,
            customer_feed=customers,
            device_events=events,
        )
    ) == [
        ("customer_phone", "org-1", "555", None, 2),
        ("event", None, "7", None, 3),
        ("order_document", "loc-1", "a", None, 2),
        ("order_session", "loc-1", "ksk-1", "s-a", 2),
    ]


def test_orphan_report_ignores_null_foreign_keys_but_flags_empty_strings(query):
    lines = [
        item("1", options=[option("known"), option("lost")]),
        item("2", None),
        item("3", "itm-9"),
    ]
    orphans_df = query(
        orphan_report,
        order_docs=[
            order("a", orderitems=lines, loyaltyuser={"id": ""}),
            order("b", locationid="loc-9"),
        ]
        * 2,
        device_events=[event("A/B", locationid="loc-9")] * 2
        + [event("A/B", locationid=None)],
        survey_responses=[
            make_survey_response("fine"),
            make_survey_response("nowhere", locationid=None),
        ]
        * 2,
        org_feed=[make_org_unit()] * 2,
        kiosk_feed=[kiosk()],
        menu_feed=[make_listing("itm-1", locationid="loc-2"), make_listing(None)],
        modifier_feed=[modifier("known")],
    )
    assert rows(orphans_df) == [
        ("event_location", "loc-9", "loc-9", 2),
        ("line_item", "loc-1", "itm-9", 1),
        ("line_modifier", "loc-1", "lost", 1),
        ("order_customer", "loc-1", "", 1),
        ("order_kiosk", "loc-9", "ksk-1", 1),
        ("order_location", "loc-9", "loc-9", 1),
        ("survey_order", None, "a", 2),
    ]


def test_partition_coverage_looks_back_across_gaps_and_marks_last_two_hours_open(query):
    docs = [
        order("a", "03/02/10", syscosmosts=100),
        order("b", "03/02/10", syscosmosts=200),
    ]
    docs += [order("late", "03/02/12", syscosmosts=199), order("misfiled", "03/02/99")]
    coverage_df = query(
        partition_coverage,
        order_docs=docs * 2,
        device_events=[event("A/B", hour="03/02/13")],
    )
    assert rows(coverage_df.filter("entity = 'orders'").drop("entity")) == [
        (2026030210, "completed", 2, 100, 200, None, None),
        (2026030211, "not found", 0, None, None, 200, None),
        (2026030212, "open", 1, 199, 199, 200, Decimal("-0.02")),
        (2026030213, "open", 0, None, None, 199, None),
    ]
    assert rows(coverage_df.filter("entity = 'events'"), "hour_status") == [
        "not found",
        "not found",
        "open",
        "open",
    ]


def test_timing_anomalies_count_each_order_and_event_once(query):
    minute_by_event_type = {
        "Session/Started": 0,
        "Order/ReviewOrderClicked": 3,
        "Order/CheckoutClicked": 2,
        "Payment/Create": 5,
        "Session/Closed": 4,
    }
    events = [
        event(event_type, f"17:0{minute}:00")
        for event_type, minute in minute_by_event_type.items()
    ] + [event("Session/Started", token="s-b")]
    timestamps = ["2026-03-17T00:00:00Z", "2026-03-17T00:00:00.001Z", "soon", None]
    events += [
        event("A/B", eventinstant=timestamp, locationid="loc-2")
        for timestamp in timestamps
    ]
    anomalies_df = query(
        timing_anomalies,
        order_docs=[order(order_id) for order_id in "abc"] * 2,
        device_events=events * 2,
    )
    assert rows(anomalies_df) == [
        ("loc-1", 3, 1, 1, 1, 1, 0, 0),
        ("loc-2", 0, 0, 0, 0, 0, 1, 2),
    ]
