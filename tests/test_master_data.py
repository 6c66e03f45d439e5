"""Tests for the menu, kiosk, organization and settings dimensions against hand-computed results."""

from datetime import datetime
from decimal import Decimal

from tests.builders import (
    LOAD_1,
    LOAD_2,
    LOAD_3,
    customer,
    kiosk,
    make_listing,
    modifier,
    order,
    make_config_doc,
    make_org_unit,
)
from tests.support import collect_by_key, rows
from trayline.dimensions.kiosks import dim_kiosk
from trayline.dimensions.menu import (
    dim_catalog,
    dim_category,
    dim_category_hierarchy,
    dim_menu_item,
    flatten_menu,
)
from trayline.dimensions.modifiers import dim_modifier_rules, item_modifier_bridge
from trayline.dimensions.organizations import (
    dim_location,
    dim_org_location,
    dim_organization,
)
from trayline.dimensions.settings import kiosk_details
from trayline.facts.orders import dim_order_type
from trayline.plans.dimensions import refresh_dimensions
from trayline.quality.audits import menu_change_log

OLD = datetime(2026, 1, 1)
NEW = datetime(2026, 2, 1)
AUDIT_COLUMNS = ("inserted_at", "updated_at")


def test_dim_catalog_uses_latest_row_and_treats_null_name_as_change(run):
    feed = [
        make_listing("itm-1", catalogname="Dated", mapping_modified_on=OLD),
        make_listing("itm-2", catalogname="Undated"),
        make_listing("itm-3", catalogid="ctl-2", catalogname="Lunch"),
        make_listing("itm-3", load=LOAD_2, catalogid="ctl-2"),
        make_listing("itm-4", catalogid=None),
    ]
    assert collect_by_key(
        run(dim_catalog, menu_feed=feed * 2), "catalogid", "catalogname", *AUDIT_COLUMNS
    ) == {"ctl-1": ("Dated", LOAD_1, None), "ctl-2": (None, LOAD_1, LOAD_2)}


def test_empty_categories_appear_in_dim_category_but_not_in_hierarchy(run):
    feed = [
        make_listing("itm-1", category="cat-b", categoryname="Loses the tie"),
        make_listing("itm-2", category="cat-b", categoryname="Mains"),
        make_listing(
            "itm-2", "Renamed", category="cat-b", load=LOAD_2, categoryname="Mains"
        ),
        make_listing(None, category="cat-a", load=LOAD_2, categoryname="Empty"),
    ] * 2
    assert collect_by_key(
        run(dim_category, menu_feed=feed),
        "categoryid",
        "category_key",
        "categoryname",
        *AUDIT_COLUMNS
    ) == {"cat-b": (1, "Mains", LOAD_1, None), "cat-a": (2, "Empty", LOAD_2, None)}
    assert collect_by_key(
        run(dim_category_hierarchy, menu_feed=feed),
        "menuitemid",
        "menuitemname",
        "updated_at",
    ) == {"itm-1": ("Dish", None), "itm-2": ("Renamed", LOAD_2)}


def test_dim_menu_item_ranks_by_item_timestamp_before_mapping_timestamp(run):
    feed = [
        make_listing("itm-z", "By item", item_modified_on=OLD),
        make_listing("itm-z", "By mapping", "cat-2", mapping_modified_on=NEW),
        make_listing("itm-a", "Tea", load=LOAD_2),
        make_listing("itm-a", "TEA", load=LOAD_3, locationid="loc-2"),
        make_listing("itm-a", "Tea", load=LOAD_3),
        make_listing(None),
    ]
    assert collect_by_key(
        run(dim_menu_item, menu_feed=feed * 2),
        "menuitemid",
        "item_key",
        "menuitemname",
        *AUDIT_COLUMNS
    ) == {"itm-z": (1, "By item", LOAD_1, None), "itm-a": (2, "TEA", LOAD_2, LOAD_3)}


def test_dim_kiosk_is_keyed_per_location_and_treats_default_type_as_unchanged(run):
    feed = [
        kiosk(kioskname="Front", devicecreatedon=OLD),
        kiosk(kioskname="Undated"),
        kiosk(load=LOAD_2, kioskname="Front", devicecreatedon=OLD, devicetype="kiosk"),
        kiosk(load=LOAD_2, locationid="loc-0", appversion="1"),
        kiosk(load=LOAD_3, locationid="loc-0"),
    ]
    assert collect_by_key(
        run(dim_kiosk, kiosk_feed=feed * 2),
        "locationid",
        "kiosk_key",
        "kioskname",
        "devicetype",
        *AUDIT_COLUMNS
    ) == {
        "loc-1": (1, "Front", "kiosk", LOAD_1, None),
        "loc-0": (2, None, "kiosk", LOAD_2, LOAD_3),
    }


def test_modifier_rules_inherit_group_limits_and_latest_modifier_name(run):
    feed = [
        modifier(
            "a", "Old name", "grp-1", min_selection=0, is_default=True, price=Decimal(1)
        ),
        modifier("b", "Other", "grp-1", min_selection=2, is_modifier_deleted=True),
        modifier("a", "New name", "grp-2", sysinserttime=LOAD_2, is_default=False),
    ]
    columns = (
        "modifiergroupid",
        "modifierid",
        "is_default",
        "min_selection",
        "modifiername",
        "price",
    )
    assert rows(run(dim_modifier_rules, modifier_feed=feed * 2), *columns) == [
        ("grp-1", "a", True, 2, "New name", None),
        ("grp-1", "b", None, 2, "Other", None),
        ("grp-2", "a", False, None, "New name", None),
    ]


def test_item_modifier_bridge_uses_first_group_link_within_catalog(run):
    group_links = [
        {"modifiergroupid": "grp-1", "max_selection": limit} for limit in (1, 9)
    ] + [None, {"modifiergroupid": "far"}]
    bridge_df = run(
        item_modifier_bridge,
        menu_feed=[
            make_listing("itm-1", modifiergroups=group_links),
            make_listing("itm-2"),
            make_listing("itm-3", modifiergroups=[]),
        ]
        * 2,
        modifier_feed=[
            modifier("a", is_default=True),
            modifier("b"),
            modifier("c", group="far", catalogid="ctl-2"),
        ]
        * 2,
    )
    assert rows(
        bridge_df, "menuitemid", "modifierid", "item_max_selection", "is_default"
    ) == [("itm-1", "a", 1, True), ("itm-1", "b", 1, None)]


def test_incremental_refreshes_count_each_load_once(run):
    accounts = [
        customer("a"),
        customer("b"),
        customer("a", LOAD_2, phone="1"),
        customer("b", LOAD_2),
        customer("c", LOAD_3),
    ]
    feeds = {
        "customer_feed": accounts * 2,
        "menu_feed": [make_listing(None, catalogid=None)],
    }
    assert run(refresh_dimensions, up_to=str(LOAD_1), **feeds).count() == 2
    assert rows(run(refresh_dimensions, **feeds)) == [
        ("category", LOAD_1, 1, 0, 0, 1),
        ("customer", LOAD_1, 2, 0, 0, 2),
        ("customer", LOAD_2, 0, 1, 1, 2),
        ("customer", LOAD_3, 1, 0, 0, 3),
    ]


def test_organization_flag_is_enabled_by_any_true_setting_and_not_inherited(run):
    setting_values = [
        ("ost-ecm", False),
        ("ost-ecm", True),
        ("ost-cep", None),
        ("OST-CEP", True),
    ]
    settings = [
        {"settingid": name, "booleanvalue": value} for name, value in setting_values
    ]
    org_units = [
        make_org_unit("org-1", None, settings=settings, modifiedon=OLD),
        make_org_unit("org-1", None, unitname="Undated"),
        make_org_unit(),
    ]
    charity_config = {"roundUpForCharity": True}
    configs = [
        make_config_doc("kiosk_config", charity_config, "org-1"),
        make_config_doc("kiosk_config", charity_config),
    ]
    organizations_df = run(
        dim_organization,
        org_feed=org_units * 2,
        config_feed=[*configs, make_config_doc("kiosk_config", "{", version=2)],
    )
    assert collect_by_key(
        organizations_df,
        "id",
        "unitname",
        "is_ecm_enabled",
        "is_cep_enabled",
        "roundupforcharity",
    ) == {"org-1": ("org-1", True, False, True), "loc-1": ("loc-1", False, False, None)}


def test_org_bridge_propagates_charity_flag_within_parent_and_locations_require_owner(
    run,
):
    parent_pairs = [("org-2", 1), ("org-2", 0), ("org-1", 0), (None, 0)]
    parents = [
        {"organizationid": parent_id, "organizationtype": org_type}
        for parent_id, org_type in parent_pairs
    ]
    org_units = [
        make_org_unit(parents=parents, coordinates="( 1.5, -2 )"),
        make_org_unit("loc-2", coordinates="7"),
        make_org_unit("loc-3", "org-3"),
        make_org_unit("org-1", None, unitname="Diner"),
        make_org_unit(
            "resold", parents=[{"organizationid": "org-3", "organizationtype": 1}]
        ),
    ] * 2
    bridge_df = run(
        dim_org_location,
        org_feed=org_units,
        config_feed=[make_config_doc("kiosk_config", {"roundUpForCharity": True})],
    )
    assert rows(
        bridge_df,
        "organizationid",
        "locationid",
        "organizationtype",
        "organizationname",
        "roundupforcharity",
    ) == [
        ("org-1", "loc-1", 0, "Diner", True),
        ("org-1", "loc-2", 0, "Diner", True),
        ("org-2", "loc-1", 0, None, True),
        ("org-3", "loc-3", 0, None, False),
        ("org-3", "resold", 1, None, False),
    ]
    assert collect_by_key(
        run(dim_location, org_feed=org_units),
        "locationid",
        "organizationid",
        "latitude",
        "longitude",
    ) == {
        "loc-1": ("org-1", "1.5", "-2"),
        "loc-2": ("org-1", "7", ""),
        "loc-3": ("org-3", None, None),
    }


def test_kiosk_details_uses_latest_configs_and_providers_from_all_versions(run):
    options = {
        "1": {"label": "To go"},
        "2": {"label": "Dine in"},
        "3": {"label": "To go"},
        "4": {"label": ""},
    }
    documents = [
        make_config_doc("kiosks", {"ksk-1": {}}, docid="a"),
        make_config_doc("kiosks", {"ksk-1": {}, "ksk-2": {}}, docid="b"),
        make_config_doc(
            "kiosk_config",
            {"orderTypes": {"options": options}, "tipsSettings": {"enableTips": False}},
        ),
        make_config_doc(
            "kiosk_appearance", {"textOverrides": {"strings": {"es": {}, "en": {}}}}
        ),
        *(
            make_config_doc("pos_provider", {"provider": name}, version=n)
            for n, name in enumerate(["PID-b", "pid-a", "b", "pid-"])
        ),
        make_config_doc("kiosks", "{", "loc-2"),
        make_config_doc("kiosks", {}, None),
        make_config_doc("kiosk_config", {}, "no kiosks"),
    ]
    columns = (
        "kiosk_count",
        "tips_enabled",
        "order_type_labels",
        "languages",
        "pos_providers",
        "payment_providers",
    )
    assert collect_by_key(
        run(kiosk_details, config_feed=documents * 2), "locationid", *columns
    ) == {
        "loc-1": (2, False, "Dine in,To go", "en,es", "a,b", None),
        "loc-2": (None,) * 6,
    }


def test_dim_order_type_preserves_surrogate_key_and_latest_order_label(run):
    first_batch = [
        order("a", ordertype="dine", ordertypelabel="Loses"),
        order("b", ordertype=" dine ", ordertypelabel=" Here "),
    ]
    run(dim_order_type, order_docs=first_batch * 2)
    second_batch = [
        order("old", ordertype="dine", ordertypelabel="Stale", syscosmosts=1),
        order("c", ordertype=" ", ordertypelabel="Dine"),
        order("untyped"),
        order("no kiosk", ordertype="x", kiosksource={"kioskId": ""}),
    ]
    order_types_df = run(dim_order_type, order_docs=second_batch)
    assert collect_by_key(
        order_types_df, "ordertypeid", "ordertype_key", "ordertypelabel"
    ) == {"dine": (1, "Here"), "Dine": (2, "Dine")}


def test_flatten_menu_lists_sellable_items_once_per_category_name(query):
    menu = [
        make_listing("itm-1"),
        make_listing("itm-1", locationid="loc-2"),
        make_listing("itm-1", category="cat-2", categoryname="Deals"),
        make_listing("unsure", is_item_deleted=None),
        make_listing("off", is_item_active=False),
        make_listing("odd", entitytype="item"),
        make_listing("no catalog", catalogid=None),
        make_listing("no owner", locationid="loc-9"),
    ]
    flat_menu_df = query(
        flatten_menu,
        menu_feed=menu * 2,
        org_feed=[make_org_unit(), make_org_unit("loc-2")],
    )
    assert rows(flat_menu_df, "organizationid", "categoryname", "menuitemid") == [
        ("org-1", None, "itm-1"),
        ("org-1", "Deals", "itm-1"),
    ]


def test_menu_change_log_compares_consecutive_snapshots_per_location(run):
    menu = [
        make_listing("same"),
        make_listing("priced", modified_by="ann"),
        make_listing("away", modified_by="bo"),
        make_listing("same", load=LOAD_2),
        make_listing("priced", load=LOAD_2, itemunitprice=Decimal(3)),
        make_listing("new", load=LOAD_2),
        make_listing("skips a load", locationid="loc-2"),
        make_listing(None, load=LOAD_3, locationid="loc-2"),
    ]
    columns = (
        "changed_at",
        "operation",
        "user_name",
        "old_price",
        "new_price",
        "new_name",
    )
    assert collect_by_key(
        run(menu_change_log, menu_feed=menu * 2), "menuitemid", *columns
    ) == {
        "priced": (LOAD_2, "UPDATE", "system", None, 3, "Dish"),
        "away": (LOAD_2, "DELETE", "bo", None, None, None),
        "skips a load": (LOAD_3, "DELETE", "system", None, None, None),
    }
