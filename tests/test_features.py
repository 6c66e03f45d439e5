"""Tests for feature tables and their source facts against hand-computed results.

Duplicate input rows must not affect the output.
"""

import json
import uuid
from datetime import date, datetime
from decimal import Decimal

from tests.builders import (
    customer,
    impression,
    item,
    make_listing,
    modifier,
    option,
    order,
    make_order_with_prompt,
    make_org_unit,
)
from tests.support import collect_by_key, rows
from trayline.facts.modifiers import fact_modifier_impressions, fact_modifier_sessions
from trayline.features.customers import customer_profiles
from trayline.features.menu import menu_features
from trayline.features.modifiers import (
    impression_features,
    interaction_features,
    modifier_affinity,
    modifier_catalog_features,
)
from trayline.features.orders import transaction_features, upsell_features
from trayline.matching.master_items import master_items

LOCATION_FEEDS = {"org_feed": [make_org_unit(), make_org_unit("loc-2")]}
MODIFIER_RULES = [
    modifier(
        "extra",
        is_default=False,
        min_selection=0,
        max_selection=3,
        classification=4,
        price=Decimal(1),
    ),
    modifier("usual", group="grp-2", is_default=True, min_selection=1, max_selection=1),
    modifier("foreign", group="grp-3", catalogid="ctl-2"),
]
MENU_FEEDS = {
    "menu_feed": [make_listing("itm-1", item_class_type=1)] * 2,
    "modifier_feed": MODIFIER_RULES * 2,
    **LOCATION_FEEDS,
}


def make_order_with_impressions(order_id, *impressions, **fields):
    return order(
        order_id, upsellinformation={"modifierImpressions": list(impressions)}, **fields
    )


def test_order_line_joins_weather_on_business_date_even_after_midnight(query):
    def make_weather_record(day, humidity):
        report = {
            "Date": f"2025-12-{day}",
            "Hours": {"1": {"Hour": 1, "Humidity": humidity}},
        }
        return {
            "locationid": "loc-1",
            "apicalldate": date(2025, 12, day),
            "weatherinfo": json.dumps(report),
        }

    after_midnight_fields = {
        "orderdate": "2025-12-31T06:30:00Z",
        "businessdate": "2025-12-30",
        "ordertype": "t",
    }
    docs = [
        order(
            "a", orderitems=[item("1"), item("2", "unknown")], **after_midnight_fields
        ),
        order("relabels", ordertype="t", ordertypelabel="To go"),
        order("ownerless", locationid="loc-9", orderitems=[item("3")]),
    ]
    features_df = query(
        transaction_features,
        order_docs=docs * 2,
        weather_days=[make_weather_record(30, 70), make_weather_record(31, 5)],
        **MENU_FEEDS,
    )
    assert collect_by_key(
        features_df,
        "itemid",
        "item_class_type",
        "upselllevel",
        "ordertypelabel",
        "yyyy",
        "ww",
        "hh",
        "humidity",
    ) == {
        "1": (1, "", "To go", 2025, 1, 1, 70),
        "2": (None, "", "To go", 2025, 1, 1, 70),
    }


def test_category_offer_uses_class_of_selected_item(query):
    docs = [
        make_order_with_prompt("a", ["cat-1", "cat-1", "itm-9"], ["itm-1"]),
        make_order_with_prompt("b", ["cat-1", "itm-1"], [], locationid="loc-9"),
    ]
    features_df = query(upsell_features, order_docs=docs * 2, **MENU_FEEDS)
    assert rows(
        features_df,
        "transactionheaderid",
        "offereditem",
        "selecteditem",
        "item_class_type",
        "organizationid",
        "hh",
    ) == [
        ("a", "cat-1", "itm-1", 1, "org-1", 12),
        ("a", "itm-9", None, None, "org-1", 12),
        ("b", "cat-1", None, None, None, 12),
        ("b", "itm-1", None, 1, None, 12),
    ]


def test_menu_features_combine_listing_category_with_latest_item_attributes(query):
    latest_fields = {"item_modified_on": datetime(2026, 1, 1), "is_item_deleted": True}
    menu = [
        make_listing("itm-1", "Old", categoryname="Mains"),
        make_listing("itm-1", "New", locationid="loc-9", **latest_fields),
    ]
    menu += [
        make_listing("itm-1", category="cat-2"),
        make_listing(None, category="empty"),
    ]
    features_df = query(menu_features, menu_feed=menu * 2, **LOCATION_FEEDS)
    assert collect_by_key(
        features_df,
        "categoryid",
        "categoryname",
        "menuitemname",
        "is_item_deleted",
        "rating_count",
    ) == {"cat-1": ("Mains", "New", True, None), "cat-2": (None, "New", True, None)}


def test_location_includes_all_item_modifier_pairs_from_its_catalogs(query):
    links = [
        {"modifiergroupid": group, "max_selection": limit}
        for group, limit in [("grp-1", 2), ("grp-1", 9), ("grp-3", 1)]
    ]
    menu = [
        make_listing("itm-1", category=name, modifiergroups=links)
        for name in ("cat-1", "cat-2")
    ]
    menu += [
        make_listing("itm-2", locationid="loc-2"),
        make_listing("itm-3", locationid="loc-9"),
    ]
    features_df = query(
        modifier_catalog_features,
        menu_feed=menu * 2,
        modifier_feed=MODIFIER_RULES * 2,
        **LOCATION_FEEDS,
    )
    assert rows(
        features_df,
        "locationid",
        "menuitemid",
        "modifierid",
        "item_max_selection",
        "max_selection",
    ) == [("loc-1", "itm-1", "extra", 2, 3), ("loc-2", "itm-1", "extra", 2, 3)]


def test_impression_deduplication_keeps_first_and_session_counts_all(query):
    impressions = [
        impression(
            ("m", 1, True),
            ("m", 1, False),
            ("m", None, None),
            (None, 2, True),
            strategy="first",
        ),
        impression(("m", None, True), ("m", 2, False), strategy="second"),
        None,
    ]
    docs = [
        make_order_with_impressions("a", *impressions, orderid="ord-"),
        make_order_with_impressions("empty"),
        order("without"),
    ] * 2
    assert rows(
        query(fact_modifier_impressions, order_docs=docs),
        "shown_position",
        "strategy",
        "selected",
        "orderid",
    ) == [
        (None, "first", None, "ord-s-a"),
        (1, "first", True, "ord-s-a"),
        (2, "second", False, "ord-s-a"),
    ]
    sessions_df = query(fact_modifier_sessions, order_docs=docs)
    assert rows(
        sessions_df,
        "transactionheaderid",
        "hour(orderdatelocal)",
        "impression_count",
        "interaction_count",
    ) == [("a", 12, 2, 0)]


def test_impressions_without_menu_match_are_dropped(query):
    impressions = [
        impression(("extra", 1, True), ("foreign", 2, True), ("unknown", 3, True)),
        impression(("extra", 1, True), menu_item="x"),
    ]
    docs = [
        make_order_with_impressions("a", *impressions),
        make_order_with_impressions("ownerless", *impressions, locationid="loc-9"),
    ]
    features_df = query(impression_features, order_docs=docs * 2, **MENU_FEEDS)
    assert rows(
        features_df,
        "modifierid",
        "modifier_class_type",
        "modifierprice",
        "item_class_type",
        "ww",
    ) == [("extra", 4, 1, 1, 10)]


def test_purchased_modifiers_are_labelled_by_menu_rules(query):
    options = [
        option("extra", price=Decimal(2)),
        option("usual", "grp-2", quantity=0),
        option("foreign", "grp-3"),
    ]
    lines = [
        item("1", options=[*options, option("extra", "other group")]),
        item("2", "unknown", options=options),
    ]
    features_df = query(
        interaction_features,
        order_docs=[order("a", orderitems=lines)] * 2,
        **MENU_FEEDS,
    )
    assert collect_by_key(
        features_df,
        "modifiergroupid",
        "modifierprice",
        "selection_type",
        "modifier_action",
    ) == {
        "grp-1": (2, "optional", "added"),
        "grp-2": (None, "default", "removed"),
        "other group": (None, None, None),
    }


def test_affinity_percentages_round_down_and_organization_ranks_allow_gaps(query):
    def make_order_with_items(order_id, location, *menu_items):
        lines = [
            item(str(n), item_id, options=[option("m", quantity=0)])
            for n, item_id in enumerate(menu_items)
        ]
        return order(
            order_id, locationid=location, businessdate="2026-03-08", orderitems=lines
        )

    docs = [
        make_order_with_items("a", "loc-1", "itm-b", "itm-b", "itm-c", None),
        make_order_with_items("b", "loc-2", "itm-a"),
        make_order_with_items("c", "loc-9", "itm-a"),
    ]
    affinity_df = query(modifier_affinity, order_docs=docs * 2, **LOCATION_FEEDS)
    assert collect_by_key(
        affinity_df,
        "menuitemid",
        "day(week_start)",
        "loc_count",
        "loc_pct",
        "loc_rank",
        "org_pct",
        "org_rank",
    ) == {
        "itm-a": (2, 1, 100, 1, 25, 2),
        "itm-b": (2, 2, 66, 1, 50, 1),
        "itm-c": (2, 1, 33, 2, 25, 3),
    }


def test_customer_profile_is_scoped_to_customer_organization(query):
    loyalty_fields = {"loyaltyuser": {"id": "ann"}}
    docs = [
        make_order_with_prompt(
            "a",
            ["itm-1", "itm-2", "itm-9"],
            ["itm-2"],
            orderitems=[item("1", quantity=9), item("2", "itm-2")],
            **loyalty_fields,
        ),
        order(
            "b",
            locationid="loc-2",
            orderitems=[item("1", "itm-2"), item("2", "itm-9")],
            **loyalty_fields,
        ),
        order(
            "elsewhere", locationid="loc-9", orderitems=[item("1")], **loyalty_fields
        ),
    ]
    customers = [
        customer("ann", ordercount=3),
        customer("idle", ordercount=0),
        customer("stray", organizationid="org-9"),
    ]
    menu = [make_listing("itm-1"), make_listing("itm-2")]
    profiles_df = query(
        customer_profiles,
        order_docs=docs * 2,
        customer_feed=customers * 2,
        menu_feed=menu,
        **LOCATION_FEEDS,
    )
    expected_lists = (
        "itm-2:2,itm-1:1",
        "loc-1:itm-1:1,loc-1:itm-2:1,loc-2:itm-2:1",
        "itm-2:1:1,itm-1:1:0",
    )
    assert rows(profiles_df.drop("organizationid")) == [
        ("ann", 2, 20, Decimal("6.667"), *expected_lists),
        ("idle", 0, 0, 0, None, None, None),
    ]


def test_high_volume_customer_favourites_are_not_truncated(query):
    location_ids = [f"loc-{n}" for n in range(200)]
    item_ids = [f"itm-{n}" for n in range(100)]
    lines = [item(item_id, item_id) for item_id in item_ids]
    profile_df = query(
        customer_profiles,
        order_docs=[
            order(
                location,
                locationid=location,
                orderitems=lines,
                loyaltyuser={"id": "house"},
            )
            for location in location_ids
        ],
        customer_feed=[customer("house")],
        menu_feed=[make_listing(item_id) for item_id in item_ids],
        org_feed=[make_org_unit(location) for location in location_ids],
    )
    assert rows(
        profile_df,
        "size(split(favourites, ','))",
        "size(split(location_favourites, ','))",
    ) == [(100, 20_000)]


def test_items_with_same_normalized_name_and_location_share_master_id(query):
    names = {
        "itm-1": " CAFÉ Latte",
        "itm-2": "café latte",
        "spaced": "café  latte",
        "null 1": None,
        "null 2": None,
    }
    menu = [make_listing(*pair) for pair in names.items()] + [
        make_listing("far", "café latte", locationid="loc-2")
    ]
    docs = [order("a", orderitems=[item("1", quantity=5), item("2")])]
    master_id = f"mstritm-{uuid.uuid5(uuid.NAMESPACE_DNS, 'loc-1:café latte')}"
    master_items_df = query(master_items, menu_feed=menu * 2, order_docs=docs * 2)
    assert collect_by_key(
        master_items_df, "menuitemid", "masteritemid", "instance_count"
    ) == {"itm-1": (master_id, 2), "itm-2": (master_id, None)}
