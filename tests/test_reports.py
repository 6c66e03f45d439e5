"""Tests for reports and their filter options, using small feeds with hand-calculated results."""

from datetime import date

from tests.builders import (
    item,
    kiosk,
    make_listing,
    order,
    make_config_doc,
    make_org_unit,
)
from tests.support import collect_by_key, frame, rows
from trayline.reports.locations import popular_items
from trayline.reports.preferences import location_preferences
from trayline.reports.sales import daily_location_report, sales_report


def test_combo_and_components_count_as_one_product(run):
    combo = {
        "comboId": "cmb-1",
        "orderItemId": "c",
        "componentSelections": [{"item": item("1")}, {"item": item("2")}],
    }
    docs = [
        order("noon", combos=[combo]),
        order("timeless", orderdate=None, orderitems=[item("1", quantity=9)]),
    ]
    ranked_df = run(location_preferences, order_docs=docs, org_feed=[make_org_unit()])
    assert rows(
        ranked_df, "daypart", "item_rank", "productid", "itemtype", "selection_count"
    ) == [
        ("All Day", 1, "cmb-1", "combo", 3),
        ("All Day", 2, "itm-1", "item", 1),
        ("Lunch", 1, "cmb-1", "combo", 3),
    ]


def test_popular_items_keep_ties_and_include_null_item_ids_in_total(spark):
    sold_item_ids = ["a", "a", "b", "b", "c", None, None, None]
    popular_df = popular_items(
        frame(
            spark,
            "locationid string, menuitemid string",
            [("l", item_id) for item_id in sold_item_ids],
        ),
        1,
    )
    assert rows(
        popular_df,
        "total_lines",
        "popular_items.menuitemid",
        "popular_items.percentage",
    ) == [(8, ["a", "b"], [25.0, 25.0])]


def test_sales_report_filters_by_reseller_and_period(run):
    parents = [
        {"organizationid": "org-1", "organizationtype": 0},
        {"organizationid": "org-2", "organizationtype": 1},
    ]
    docs = [
        order(
            "late on the last day",
            orderdate="2026-03-03T04:59:00Z",
            orderitems=[item("1", quantity=3), item("2")],
        ),
        order("the day after", orderdate="2026-03-03T05:00:00Z"),
    ]
    feeds = {
        "order_docs": docs,
        "org_feed": [make_org_unit(parents=parents)],
        "menu_feed": [make_listing("itm-1", guest=1)],
    }
    report_df = run(sales_report, organization="org-2", last_day="2026-03-02", **feeds)
    assert rows(report_df) == [("org-2", date(2026, 3, 1), 1, 10, 2, 10.0, 5.0, 2.0)]


def test_live_location_is_zero_filled_on_days_only_other_locations_have_sales(run):
    report_df = run(
        daily_location_report,
        first_day="2026-03-02",
        order_docs=[
            order("own"),
            *(order(d, locationid="loc-2", businessdate=f"2026-03-0{d}") for d in "13"),
        ],
        org_feed=[make_org_unit(), make_org_unit("org-1", owner=None)],
        kiosk_feed=[kiosk()],
        config_feed=[make_config_doc("kiosks", {"ksk-1": {"kioskMode": 1}})],
    )
    assert collect_by_key(
        report_df, "day(businessdate)", "total_transactions", "total_sales"
    ) == {2: (1, 10), 3: (0, 0)}
