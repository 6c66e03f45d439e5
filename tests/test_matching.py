"""Tests for entity matching on small feeds with hand-computed results."""

from decimal import Decimal

from tests.builders import LOAD_2, customer, make_listing, modifier, make_org_unit
from tests.support import collect_by_key, rows
from trayline.matching.identity import customer_identity_clusters
from trayline.matching.menu_names import match_modifiers_to_items

SIDES_GROUP_LINK = {"modifiergroups": [{"modifiergroupid": "grp-1"}]}


def test_modifier_matches_are_classified_and_overwritten_per_tenant(run):
    menu = [
        make_listing(
            "itm-1", "Tenders, 6 Piece", itemunitprice=Decimal(5), **SIDES_GROUP_LINK
        ),
        make_listing("itm-2", "Onion Rings"),
        make_listing("itm-3", "Garden Salad Bowl"),
        make_listing(
            "itm-4",
            "Lemonade",
            catalogid="ctl-2",
            locationid="loc-2",
            modifiergroups=[{"modifiergroupid": "grp-2"}],
        ),
    ]
    modifiers = [
        modifier("same", "6pc tenders", price=Decimal(3)),
        modifier("sized", "Large Onion Rings"),
        modifier("shorter", "Garden Salad"),
        modifier("instruction", "No Onion Rings"),
        modifier("other catalog", "Lemonade"),
        modifier("drink", "Lemonade", "grp-2", catalogid="ctl-2"),
    ]
    feeds = {
        "menu_feed": menu,
        "modifier_feed": modifiers,
        "org_feed": [make_org_unit(), make_org_unit("loc-2", "org-2")],
    }
    matches_df = run(match_modifiers_to_items, **feeds)
    assert collect_by_key(
        matches_df,
        "modifierid",
        "matched_menuitemid",
        "score",
        "tier",
        "direction",
        "price_delta",
    ) == {
        "same": ("itm-1", 100, "high", "near_equal", 2),
        "sized": ("itm-2", Decimal("78.57"), "medium", "modifier_adds_size", None),
        "shorter": ("itm-3", Decimal("82.76"), "medium", "item_extends_modifier", None),
        "drink": ("itm-4", 100, "high", "near_equal", None),
    }

    strict_matches_df = run(
        match_modifiers_to_items,
        tenant="org-1",
        min_score=80,
        **feeds | {"modifier_feed": modifiers[:-1]}
    )
    assert rows(strict_matches_df, "modifierid") == ["drink", "same", "shorter"]


def test_identities_are_clustered_transitively_within_organization(spark, make_feeds):
    # The phone numbers and email addresses are synthetic test data.
    accounts = [
        customer("a", phone="(555) 010-0123"),
        customer("b", phone="5550100123", email=" Kit@Example.com"),
        customer("c", email="kit@example.com", ordercount=5),
        customer("elsewhere", email="kit@example.com", organizationid="org-2"),
        customer("moved", email="kit@example.com"),
        customer("moved", LOAD_2, phone="555-000-0000", email=" "),
        customer("placeholder", phone="5550000000", email=" "),
    ]
    clusters_df = customer_identity_clusters(
        spark, make_feeds(customer_feed=accounts).folder
    )
    singletons = {
        customer_id: (customer_id, 1, 1)
        for customer_id in ("elsewhere", "moved", "placeholder")
    }
    actual = collect_by_key(
        clusters_df,
        "frequentcustomerid",
        "cluster_id",
        "cluster_size",
        "cluster_ordercount",
    )
    assert actual == singletons | dict.fromkeys("abc", ("a", 3, 7))
