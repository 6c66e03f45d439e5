"""Hand-calculated cases for the sales, loyalty and financial reports. Duplicate rows must not affect the results."""

from datetime import date
from decimal import Decimal

from tests.builders import (
    make_survey_response,
    customer,
    event,
    item,
    kiosk,
    make_listing,
    modifier,
    option,
    order,
    refund,
    make_config_doc,
    make_survey_sent_event,
    make_org_unit,
)
from tests.support import collect_by_key, rows
from trayline.reports.holidays import holiday_sales
from trayline.reports.locations import location_statistics
from trayline.reports.loyalty import customer_lifetime_spend, loyalty_summary
from trayline.reports.operations import funnel_conversion
from trayline.reports.preferences import customer_preferences
from trayline.reports.ratings import item_ratings
from trayline.reports.sales import transaction_detail
from trayline.reports.settlement import payment_settlement
from trayline.reports.trading_hours import prior_year_sales, sales_by_time
from trayline.reports.upsells import upsell_revenue, upsell_scorecard

LOYALTY_CUSTOMER_FIELDS = {"loyaltyuser": {"id": "ann"}}


def make_upsell_item(line_id, menu_item="itm-1", level="Item", price="2.5", **fields):
    source = {"upsellLevelType": level, "upsellPromptItemId": "asked"}
    return item(
        line_id,
        menu_item,
        upsellSource=source,
        unitPrice=price and Decimal(price),
        **fields,
    )


def test_upsell_scorecard_sums_upsold_lines_and_paid_modifiers(query):
    options = [
        option("a", quantity=2, price=Decimal("0.75")),
        option("b", price=Decimal(-1)),
        option("x", price=Decimal(9)),
    ]
    lines = [
        make_upsell_item("1", quantity=3, options=options),
        make_upsell_item("2", level=""),
        make_upsell_item("3", price=None),
        make_upsell_item("4", level=None),
    ]
    docs = [
        order("a", orderitems=lines, totals={"subTotal": Decimal(20)}),
        order("b"),
        order("february", businessdate="2026-02-28"),
        order("no modifiers", locationid="loc-2", orderitems=[make_upsell_item("1")]),
    ]
    menu_feeds = {
        "menu_feed": [make_listing("itm-1")],
        "modifier_feed": [modifier("a"), modifier("b")],
    }
    assert rows(
        query(
            upsell_scorecard,
            order_docs=docs * 2,
            org_feed=[make_org_unit(), make_org_unit("loc-2")],
            **menu_feeds,
        )
    ) == [
        ("loc-1", date(2026, 2, 1), "org-1", 1, 0, 0, 0, 0),
        (
            "loc-1",
            date(2026, 3, 1),
            "org-1",
            2,
            20,
            10,
            Decimal("1.5"),
            Decimal("11.5"),
        ),
    ]


def test_upsold_line_is_attributed_once_to_lowest_offer_id(query):
    selected_items = [
        {"itemId": "itm-1", "upsellLevel": "Item", "upsellGroupId": "grp"}
    ]
    prompts = [
        {
            "promptId": prompt_id,
            "offeredItems": selected_items,
            "selectedItems": selected_items,
        }
        for prompt_id in ("p2", "p1")
    ]
    lines = [
        make_upsell_item("1", quantity=2),
        make_upsell_item("2", "itm-2", level="", price=None),
        make_upsell_item("3", None),
        item("plain"),
    ]
    docs = [
        order("a", orderitems=lines, upsellinformation={"upsellPrompt": prompts})
    ] * 2
    revenue_df = query(
        upsell_revenue,
        order_docs=docs,
        config_feed=[make_config_doc("upsell_group", {"name": "Sides"}, docid="grp")],
    )
    assert collect_by_key(
        revenue_df,
        "itemid",
        "upsellpromptitemid",
        "recommendationid",
        "upsellgroupname",
        "revenue",
    ) == {
        "1": ("asked", "p1", "Sides", 5),
        "2": ("asked", None, None, None),
        "3": ("asked", None, None, Decimal("2.5")),
    }


def test_refund_settles_on_local_refund_date_under_original_payment_method(query):
    tenders = [
        {"transactionId": "card", "paymentMethod": "Card", "amount": Decimal(10)},
        {"paymentMethod": "Cash"},
    ]
    next_evening = {"orderdate": "2026-03-04T02:00:00Z"}
    docs = [
        order("a", paymentdetails=tenders),
        refund(
            "matched",
            "a",
            originaltransactionid="card",
            refundedamount=Decimal(4),
            **next_evening,
        ),
        refund("unmatched", "a", refundedamount=Decimal(1), orderdate=None),
        refund("of no order", "x", refundedamount=Decimal(99)),
    ]
    assert rows(
        query(payment_settlement, order_docs=docs * 2).drop(
            "locationid", "paymentintegrationlabel"
        )
    ) == [
        (None, None, 0, 0, 1, 1, 1, -1),
        (date(2026, 3, 2), "Card", 1, 10, 0, 0, 0, 10),
        (date(2026, 3, 2), "Cash", 1, 0, 0, 0, 0, 0),
        (date(2026, 3, 3), "Card", 0, 0, 1, 4, 0, -4),
    ]


def test_holiday_sales_are_compared_with_non_holidays_within_one_week(query):
    def make_holiday(day, name, location_id=None, is_public=None):
        return {
            "celebrated_date": day and date(2026, 3, day),
            "holiday_name": name,
            "locationid": location_id,
            "is_public": is_public,
        }

    sales_by_day = {2: "99", 3: "10", 10: "45", 11: "77", 17: "20"}
    docs = [
        order(str(day), total=total, businessdate=f"2026-03-{day:02}")
        for day, total in sales_by_day.items()
    ]
    holidays = [
        make_holiday(10, "b", is_public=False),
        make_holiday(10, "Z", "loc-1", True),
        make_holiday(10, "b", "loc-1"),
        make_holiday(11, None),
        make_holiday(24, "Closed"),
        make_holiday(25, "Too far"),
        make_holiday(3, "Elsewhere", "loc-2"),
        make_holiday(None, "Undated"),
    ]
    assert rows(
        query(holiday_sales, order_docs=docs * 2, holidays=holidays * 2).drop(
            "locationid"
        )
    ) == [
        (date(2026, 3, 10), "Z; b", True, 1, 45, 2, 2, 30, 3),
        (date(2026, 3, 11), "", False, 1, 77, 1, 1, 20, 3.85),
        (date(2026, 3, 24), "Closed", False, 0, 0, 1, 1, 20, 0),
    ]


def test_customer_preferences_count_lines_and_break_ties_by_id(query):
    docs = [
        order(
            "a",
            orderitems=[
                item("1", "itm-b", quantity=9),
                item("2", "itm-a"),
                item("3", None),
            ],
            **LOYALTY_CUSTOMER_FIELDS,
        ),
        order(
            "timeless",
            orderdate=None,
            orderitems=[item("1", "itm-b")],
            **LOYALTY_CUSTOMER_FIELDS,
        ),
        order("stranger", orderitems=[item("1")], loyaltyuser={"id": "unknown"}),
    ]
    ranked_df = query(
        customer_preferences,
        order_docs=docs * 2,
        customer_feed=[customer("ann", organizationid=None)] * 2,
    )
    assert rows(
        ranked_df,
        "daypart",
        "item_rank",
        "productid",
        "selection_count",
        "organizationid",
    ) == [
        ("All Day", 1, "itm-b", 2, None),
        ("All Day", 2, "itm-a", 1, None),
        ("Lunch", 1, "itm-a", 1, None),
        ("Lunch", 2, "itm-b", 1, None),
    ]


def test_location_statistics_average_non_null_totals_and_keep_ties(query):
    item_counts = {f"itm-{count:02}": count for count in range(1, 22)} | {"itm-tie": 2}
    lines = [
        item(f"{item_id}/{n}", item_id)
        for item_id, count in item_counts.items()
        for n in range(count)
    ]
    docs = [
        order("a", total="0.001", orderitems=lines),
        order("b", total="0"),
        order("c", totals=None),
    ]
    docs.append(order("d", total="9", locationid="loc-2"))
    locations = [
        make_org_unit(),
        make_org_unit("loc-2"),
        make_org_unit("idle", "org-2"),
        make_org_unit("ownerless", None),
    ]
    stats_df = query(
        location_statistics,
        order_docs=docs * 2,
        org_feed=locations,
        customer_feed=[customer("ann", ordercount=4)],
    )
    columns = (
        "loc_orders",
        "loc_average",
        "org_orders",
        "org_average",
        "loyalty_orders",
        "total_lines",
    )
    assert collect_by_key(
        stats_df,
        "locationid",
        *columns,
        "left(popular_items, 9)",
        "right(popular_items, 18)",
    ) == {
        "loc-1": (3, Decimal("0.001"), 4, 3, 4, 233, "itm-21:21", "itm-02:2,itm-tie:2"),
        "loc-2": (1, 9, 4, 3, 4, 0, None, None),
        "idle": (0, 0, 0, 0, 0, 0, None, None),
    }


def test_sales_by_time_counts_each_order_once_per_grain(query):
    docs = [
        order("noon"),
        order("night", total="5", orderdate="2026-03-03T03:00:00Z"),
        order("x", orderdate="?", totals=None),
    ]
    sales_df = query(sales_by_time, order_docs=docs * 2)
    assert sales_df.filter("grain = 'utc_hour'").count() == 25
    buckets = {
        "local_daypart": ("Lunch_10_13", "Late_Night_22_23"),
        "local_hour": ("12", "22"),
        "utc_daypart": ("Dinner_16_21", "Overnight_0_5"),
        "utc_hour": ("17", "03"),
    }
    expected = [
        (grain, bucket, 1, total)
        for grain, names in buckets.items()
        for bucket, total in zip(names, (10, 5))
    ]
    expected += [(grain, "unknown", 1, 0) for grain in (*buckets, "business_day")] + [
        ("business_day", "2026-03-02", 2, 15)
    ]
    assert rows(
        sales_df.filter("total_orders > 0"),
        "grain",
        "bucket",
        "total_orders",
        "total_sales",
    ) == sorted(expected)


def test_prior_year_sales_compare_same_weekday_and_hour(query):
    docs = [
        order("a"),
        order("b", totals=None),
        order("then", total="7", orderdate="2025-03-03T17:30:00Z"),
    ]
    docs.append(order("timeless", orderdate=None))
    hourly_df = query(prior_year_sales, order_docs=docs * 2).filter(
        "order_count + prior_order_count > 0"
    )
    assert rows(hourly_df.drop("weekval")) == [
        (2026030212, 2025030312, 1, "Lunch", 2, 10, 1, 7)
    ]


def test_average_loyalty_spend_uses_reported_order_count(query):
    customers = [
        customer("ann", ordercount=3),
        customer("bo", ordercount=0),
        customer("cy", organizationid="org-2", ordercount=0),
    ]
    feeds = {
        "customer_feed": [*customers, customer("stray", organizationid="org-9")] * 2,
        "org_feed": [make_org_unit("org-1", None), make_org_unit("org-2", None)],
        "order_docs": [
            order("a", total="20", **LOYALTY_CUSTOMER_FIELDS),
            order("b", totals=None, **LOYALTY_CUSTOMER_FIELDS),
            order("c", loyaltyuser={"id": "cy"}),
        ]
        * 2,
    }
    assert rows(query(loyalty_summary, **feeds).drop("organizationname")) == [
        ("org-1", 2, 1, 1, 3, 2, 20, Decimal("6.667")),
        ("org-2", 1, 0, 1, 0, 1, 10, 10),
    ]
    spend_df = query(customer_lifetime_spend, **feeds)
    assert collect_by_key(
        spend_df,
        "frequentcustomerid",
        "kiosk_orders",
        "amount_spent",
        "hour(last_order_utc)",
    ) == {
        "ann": (2, 20, 17),
        "bo": (0, 0, None),
        "cy": (1, 10, 17),
        "stray": (0, 0, None),
    }


def test_transaction_detail_totals_all_orders_and_keeps_lines_with_missing_lookups(
    query,
):
    docs = [
        order(
            "a",
            orderitems=[item("1", categoryId="cat-1"), item("2", "unknown")],
            **LOYALTY_CUSTOMER_FIELDS,
        ),
        order("no lines", total="5"),
    ]
    detail_df = query(
        transaction_detail,
        order_docs=docs * 2,
        menu_feed=[
            make_listing("itm-1", categoryname="Mains"),
            make_listing("itm-1", category="cat-2"),
        ]
        * 2,
        kiosk_feed=[
            kiosk(kioskname="Front"),
            kiosk(locationid="loc-2", kioskname="Far"),
        ],
    )
    columns = (
        "locationname",
        "kioskname",
        "categoryname",
        "menuitemname",
        "location_total",
        "location_tax",
    )
    assert collect_by_key(detail_df, "itemid", *columns) == {
        "1": (None, "Front", "Mains", "Dish", 15, None),
        "2": (None, "Front", None, None, 15, None),
    }


def test_session_with_orders_converts_once_and_is_not_abandoned(query):
    events = [
        event("Session/Started", token=token) for token in ("s-a", "left", "idle")
    ]
    events += [
        event("Payment/Create", device="ksk-2"),
        event("Order/Cancelled"),
        event("Order/Abandoned", token="left"),
    ]
    events += [event("Item/Selected", token="never started")]
    events += [
        event(
            "ABTest/Assigned", token="idle", payload={"abTestId": 1, "variantId": "B"}
        )
    ]
    docs = [order("a"), order("second", kiosksessionid="s-a")]
    conversion_df = query(
        funnel_conversion,
        device_events=events * 2,
        order_docs=docs * 2,
        kiosk_feed=[kiosk()],
    )
    assert rows(conversion_df.drop("locationid", "session_date")) == [
        (None, 2, 0, 0, 1, 1, 1, 20, 0.5),
        ("B", 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_average_item_rating_ignores_non_integer_ratings(query):
    ratings = {"a": " 5 ", "b": "4", "c": "5", "d": "4.5", "e": "great"}
    responses = [
        make_survey_response(
            order_id,
            "itm-1",
            rating,
            of=order_id,
            surveytransstatus="1" if order_id == "a" else "2",
        )
        for order_id, rating in ratings.items()
    ]
    ratings_df = query(
        item_ratings,
        survey_responses=responses * 2,
        order_docs=[order(order_id) for order_id in "abcdef"],
        device_events=[
            make_survey_sent_event(order_id, "itm-1,unknown") for order_id in "abcde"
        ]
        + [make_survey_sent_event("f", "itm-1,itm-2")],
        menu_feed=[make_listing(f"itm-{n}") for n in (1, 2, 3)],
        config_feed=[make_config_doc("survey", {}, "org-1", "srv-1")],
        org_feed=[make_org_unit()],
    )
    assert rows(ratings_df.drop("menuitemname")) == [
        ("itm-1", 6, 4, Decimal("4.67")),
        ("itm-2", 1, 0, None),
    ]
