"""Tests for dimension tables, using small feeds with hand-computed expected results."""

import json
from datetime import date, datetime
from decimal import Decimal

from tests.builders import (
    LOAD_1,
    LOAD_2,
    LOAD_3,
    customer,
    kiosk,
    make_listing,
    modifier,
    make_config_doc,
    make_org_unit,
)
from tests.support import collect_by_key, rows
from trayline.dimensions.calendar import build_hourly_calendar, map_prior_year_hours
from trayline.dimensions.customers import CUSTOMERS, dim_customer
from trayline.dimensions.kiosks import LIVE_DEVICES, install_base
from trayline.dimensions.menu import classify_items
from trayline.dimensions.modifiers import nested_modifier_closure
from trayline.dimensions.organizations import locations
from trayline.dimensions.settings import dim_survey
from trayline.dimensions.weather import hourly_weather


def test_customer_surrogate_keys_are_stable_and_only_changes_set_updated_at(run):
    first_batch = [
        customer("m", firstname="Ann"),
        customer("z", firstname="Zoe", syscosmosts=1),
        customer("gone"),
    ]
    second_batch = [
        customer("m", LOAD_2),
        customer("z", LOAD_2, firstname="Zoe", syscosmosts=2),
        customer("a", LOAD_3),
    ]
    run(dim_customer, customer_feed=first_batch)
    customers_df = run(dim_customer, customer_feed=first_batch + second_batch)
    assert collect_by_key(
        customers_df,
        "frequentcustomerid",
        "customerkey",
        "firstname",
        "inserted_at",
        "updated_at",
    ) == {
        "gone": (1, None, LOAD_1, None),
        "m": (2, None, LOAD_1, LOAD_2),
        "z": (3, "Zoe", LOAD_1, None),
        "a": (4, None, LOAD_3, None),
    }


def test_load_backlog_is_written_once_and_rerun_is_a_noop(run, warehouse, stored_files):
    loads = [
        customer("a", datetime(2026, 3, day, 2, 30), ordercount=day // 4)
        for day in range(1, 11)
    ]
    assert rows(
        run(dim_customer, customer_feed=loads), "day(inserted_at)", "day(updated_at)"
    ) == [(1, 8)]
    assert warehouse[CUSTOMERS.table].version == 1
    files = stored_files()
    run(dim_customer, customer_feed=loads)
    assert stored_files() == files


def test_load_split_across_two_runs_matches_single_run(run, query, warehouse):
    def make_version(customer_id, name, loaded_at=LOAD_2, version=1):
        return customer(customer_id, loaded_at, firstname=name, syscosmosts=version)

    first_batch = [
        make_version("back", "Same", LOAD_1),
        make_version("back", "Other"),
        make_version("new", "Old"),
        make_version("stale", "Kept"),
    ]
    first_batch += [make_version("late", "Same", LOAD_1), make_version("late", "Same")]
    second_batch = [
        make_version("back", "Same", version=2),
        make_version("new", "New", version=2),
        make_version("late", "Other", version=2),
    ]
    second_batch.append(make_version("stale", "Older", version=None))
    run(dim_customer, customer_feed=first_batch)
    customers_df = run(dim_customer, customer_feed=first_batch + second_batch)
    assert collect_by_key(
        customers_df, "frequentcustomerid", "firstname", "updated_at"
    ) == {
        "back": ("Same", None),
        "late": ("Other", LOAD_2),
        "new": ("New", None),
        "stale": ("Kept", None),
    }
    assert rows(customers_df) == rows(
        query(dim_customer, customer_feed=first_batch + second_batch)
    )
    assert rows(
        warehouse[CUSTOMERS.load_log].read(), "inserted", "updated", "unchanged"
    ) == [(2, 0, 0), (2, 1, 1)]


def test_survey_surrogate_keys_are_stable_when_surveys_are_renamed_or_added(run):
    run(
        dim_survey,
        config_feed=[make_config_doc("survey", {"name": "Old"}, docid="srv-b")],
    )
    renamed = make_config_doc(
        "survey", {"name": "New", "modifiedOn": "2026-03-01T00:00:00Z"}, docid="srv-b"
    )
    undated = make_config_doc("survey", {"name": "Undated"}, docid="srv-b", version=9)
    surveys_df = run(
        dim_survey,
        config_feed=[renamed, undated, make_config_doc("survey", "{", docid="srv-a")],
    )
    assert collect_by_key(surveys_df, "surveyid", "surveykey", "surveyname") == {
        "srv-b": (1, "New"),
        "srv-a": (2, None),
    }


def test_only_iana_time_zones_are_valid(make_feeds):
    validity_by_zone = {
        "America/St_Johns": True,
        "UTC": True,
        "MST": True,
        "Mountain Standard Time": False,
        "PST": False,
        "+02:00": False,
        "": False,
    }
    locations_df = locations(
        make_feeds(
            org_feed=[make_org_unit(zone, timezone=zone) for zone in validity_by_zone]
        ).org_feed
    )
    assert (
        collect_by_key(locations_df, "locationid", "zone IS NOT NULL")
        == validity_by_zone
    )


def test_install_base_ignores_older_configs_when_latest_is_malformed(run, warehouse):
    kiosk_config = {
        "ksk-1": {"kioskMode": "1", "kioskHardwareId": "kiosk-hardware-7"},
        "ksk-2": 5,
        "unregistered": {},
    }
    devices_df = run(
        install_base,
        org_feed=[
            make_org_unit(),
            make_org_unit("loc-2"),
            make_org_unit("org-1", owner=None),
        ],
        kiosk_feed=[kiosk(), kiosk("ksk-2"), kiosk(locationid="loc-2")],
        config_feed=[
            make_config_doc("kiosks", kiosk_config),
            make_config_doc("kiosks", kiosk_config, "loc-2"),
            make_config_doc("kiosks", "{", "loc-2", version=2),
        ],
    )
    assert collect_by_key(
        devices_df, "kioskid", "hardware_id", "kiosk_mode", "is_live"
    ) == {"ksk-1": ("7", "Live", True), "ksk-2": (None, None, False)}
    assert rows(warehouse[LIVE_DEVICES].read(), "kioskid") == ["ksk-1"]


def test_items_are_classified_by_first_matching_rule(spark, make_feeds):
    expected_classes = {
        "SWEET BEVERAGES": "Drink",
        "Kids' Big Meal": "Meal",
        "Meal for a kid": None,
        "Salads": "Main",
        None: "Undefined",
    }
    feeds = make_feeds(
        menu_feed=[
            make_listing(f"itm-{n}", categoryname=name)
            for n, name in enumerate(expected_classes)
        ]
    )
    assert (
        collect_by_key(
            classify_items(spark, feeds.folder), "categoryname", "item_class"
        )
        == expected_classes
    )


def test_weather_is_deduplicated_by_latest_api_call_and_smallest_key(spark, make_feeds):
    def make_weather_record(day, hours):
        return {
            "locationid": "loc-1",
            "apicalldate": date(2026, 3, day),
            "weatherinfo": json.dumps({"Date": "2026-03-02", "Hours": hours}),
        }

    hours = {
        "9": {"Hour": 1, "RainMm": 9},
        "10": {"Hour": "1", "RainMm": "0.5", "IsHot": "?", "IsVeryHot": True},
        "x": {"Hour": "late"},
        "y": 7,
    }
    # The truncated JSON document is synthetic test data.
    truncated = make_weather_record(4, {}) | {
        "weatherinfo": '{"Date": "2026-03-02", "Hours": {'
    }
    feeds = make_feeds(
        weather_days=[
            make_weather_record(2, {"5": {"Hour": 5}}),
            make_weather_record(3, hours),
            truncated,
        ]
    )
    weather_df = hourly_weather(spark, feeds.folder, all_measures=True)
    assert rows(weather_df, "hh", "rain_mm", "is_hot", "is_very_hot") == [
        (1, Decimal("0.5"), None, True)
    ]


def test_nested_modifier_closure_stops_at_cycles_and_inactive_rows(spark, make_feeds):
    rules = [
        modifier("b", group="top", nested_group_id="middle"),
        modifier("a", group="top", nested_group_id="middle"),
        modifier(
            "off", group="top", nested_group_id="hidden", is_modifier_active=False
        ),
        modifier("back", group="middle", nested_group_id="top"),
        modifier("foreign", group="middle", catalogid="ctl-2"),
        modifier("unreachable", group="hidden"),
    ]
    feeds = make_feeds(
        menu_feed=[
            make_listing("itm-1", modifiergroups=[{"modifiergroupid": "top"}] * 2)
        ],
        modifier_feed=rules,
    )
    closure_df = nested_modifier_closure(spark, feeds.folder)
    assert collect_by_key(
        closure_df, "modifierid", "nesting_depth", "parent_modifier_id"
    ) == {"a": (0, None), "b": (0, None), "back": (1, "a")}


def test_prior_year_hours_match_on_week_weekday_and_hour(spark):
    mapping_df = map_prior_year_hours(
        build_hourly_calendar(spark, date(2026, 12, 31)), 2026
    )
    assert rows(
        mapping_df.filter("dateid IN (2026030802, 2026123012)"), "prior_dateid"
    ) == [2025010112, 2025030902, 2025123112]
