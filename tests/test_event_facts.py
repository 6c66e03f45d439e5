"""Tests for event, device and survey fact tables, using small feeds with hand-computed expected results."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.builders import (
    make_survey_response,
    event,
    kiosk,
    order,
    reading,
    make_config_doc,
    make_org_unit,
)
from tests.support import to_multiset, collect_by_key, rows
from trayline.facts.checkins import fact_checkins
from trayline.facts.clicks import clickstream, dim_ui_members
from trayline.facts.devices import DEVICE_STATES, device_state, device_telemetry
from trayline.facts.events import EVENTS, fact_events, first_session_event
from trayline.facts.funnel import session_funnel
from trayline.facts.incidents import (
    INCIDENTS,
    current_incidents,
    order_failure_incidents,
)
from trayline.facts.surveys import item_survey_responses, visit_surveys
from trayline.reports.operations import kiosk_reliability
from trayline.sources.bookkeeping import get_watermark

LIVE_KIOSK_FEEDS = {
    "org_feed": [make_org_unit()],
    "kiosk_feed": [kiosk(), kiosk("pc-1")],
}


def test_events_are_deduplicated_and_only_inserts_advance_watermark(run, warehouse):
    events = [
        event("A/resent", syscosmosticks=2, severity="first"),
        event("A/resent", syscosmosticks=None, syscosmosts=150),
        event("A/tokenless", token="", eventinstant=None),
        event(
            "A/anonymous", token=None, device="", devicename="ksk-9", syscosmosticks=77
        ),
        event("A/foreign", companyid="org-2"),
    ]
    run(fact_events, device_events=events, **LIVE_KIOSK_FEEDS)
    events_df = run(
        fact_events,
        device_events=[row | {"syscosmosts": 900} for row in events],
        **LIVE_KIOSK_FEEDS,
    )
    assert collect_by_key(
        events_df, "eventtype", "eventtoken", "deviceid", "dateid", "severity"
    ) == {
        "resent": ("s-a", "ksk-1", 2026030217, "first"),
        "tokenless": ("ksk-1", "ksk-1", None, "Information"),
        "anonymous": ("77", "ksk-9", 2026030217, "Information"),
    }
    assert get_watermark(warehouse, EVENTS.name) == 100


@pytest.mark.parametrize("load", [fact_events, clickstream, device_state])
def test_incremental_load_succeeds_after_empty_initial_load(run, load):
    def make_batch(hour):
        tap = event("insight/tap", hour=f"03/02/{hour}", payload={"view": "Menu"})
        return {
            "device_events": [tap],
            "device_readings": [reading("health", "Ok", f"02 {hour}:00")],
        }

    assert run(load, **make_batch(17)).isEmpty()
    assert run(load, **make_batch(18), **LIVE_KIOSK_FEEDS).count() == 1


def test_clickstream_dimension_keys_are_stable_across_loads(run):
    menu_click = event(
        "insight/first", payload={"view": " Menu ", "elementId": "z", "quantity": "2"}
    )
    run(clickstream, device_events=[menu_click], **LIVE_KIOSK_FEEDS)
    # The truncated payload is synthetic test data.
    new_events = [
        event("insight/second", payload={"view": "Cart", "element": "Pay"}),
        event("insight/cut", eventdata='{"view": "Me'),
    ]
    clicks_df = run(
        clickstream,
        device_events=[menu_click, *new_events, event("insight/bare", eventdata="")],
        **LIVE_KIOSK_FEEDS,
    )
    assert collect_by_key(
        clicks_df,
        "eventtype",
        "viewname",
        "view_key",
        "elementname",
        "element_key",
        "quantity",
    ) == {
        "first": ("Menu", 1, "None", 1, 2),
        "second": ("Cart", 2, "Pay", None, None),
        "cut": (None, None, "None", None, None),
    }


def test_late_arriving_events_complete_session_funnel(run):
    initial_df = run(
        session_funnel,
        device_events=[
            event("Session/Started", "17:00:10"),
            event("Item/Selected", "?", "junk"),
        ],
    )
    assert rows(initial_df, "eventtoken", "totalordertime") == [("s-a", 0)]
    late_events = [
        event("session/started", "17:00:00"),
        event("Session/Closed", "17:01:00.5", syscosmosts=10**6),
    ]
    assert rows(run(session_funnel, device_events=late_events), "totalordertime") == [
        Decimal("60.5")
    ]


def test_checkin_upsert_does_not_overwrite_values_with_nulls(run):
    # The customer name is synthetic test data.
    paid_request = {
        "OrderId": "ord-1",
        "Order": {"OrderIdentity": {"Name": "Kit"}},
        "Payments": [{"TotalPaid": "1250", "PreTipTotal": 1000}],
    }
    run(
        fact_checkins,
        device_events=[event("Order/UserCheckedIn", payload={"request": paid_request})],
        **LIVE_KIOSK_FEEDS,
    )
    unpaid = event(
        "Order/UserCheckedIn", "18:00:00", payload={"OrderId": "ord-1", "Payments": []}
    )
    checkins_df = run(fact_checkins, device_events=[unpaid], **LIVE_KIOSK_FEEDS)
    assert rows(
        checkins_df,
        "customername",
        "paymentstatus",
        "amountpaid",
        "ordertotal",
        "hour(orderdatelocal)",
    ) == [("Kit", "unpaid", Decimal("12.5"), None, 13)]


def test_device_state_derives_status_duration_and_watermark(run, warehouse):
    status_change = {"statuschangetime": datetime(2026, 3, 8, 1, 58, 30)}
    readings = [
        reading("health", "Ok", "08 02:30", **status_change),
        reading("health", None, "08 01:00", **status_change),
    ]
    states_df = run(
        device_state,
        device_readings=[
            *readings,
            reading("health", "Ok", "09 00:00", deviceid="ksk-unknown"),
        ],
        **LIVE_KIOSK_FEEDS,
    )
    assert collect_by_key(states_df, "device_status", "duration_minutes") == {
        "Up": Decimal("31.5"),
        "PartialUp": 0,
    }
    assert (
        get_watermark(warehouse, DEVICE_STATES.name)
        == datetime(2026, 3, 8, 2, 29, 50, tzinfo=UTC).timestamp()
    )


def test_telemetry_peaks_compare_raw_values_and_merge_late_readings(run):
    first_batch = [
        reading("cpu", "9", "02 10:00"),
        reading("cpu", "40", "02 10:01"),
        reading("cpu", "NaN", "02 10:02"),
    ]
    run(
        device_telemetry,
        device_readings=[
            *first_batch,
            reading("cpu", "0.4", "02 10:00", deviceid="pc-1"),
        ],
        **LIVE_KIOSK_FEEDS,
    )
    peaks_df = run(
        device_telemetry,
        device_readings=[
            reading("cpu", "0.9", "02 10:30"),
            reading("memory", "1", "02 10:30"),
        ],
        **LIVE_KIOSK_FEEDS,
    )
    assert collect_by_key(
        peaks_df, "deviceid", "cpuvalue", "minute(cputimestamp)", "memoryvalue"
    ) == {
        "ksk-1": (Decimal("0.4"), 1, 1),
        "pc-1": (None, 0, None),
    }


def test_outage_spanning_midnight_is_counted_once(run):
    states = {
        "02 22:00": "Ok",
        "02 23:00": "Unknown",
        "04 01:00": "Unknown",
        "04 02:00": "Ok",
        "04 03:00": "Unknown",
        "05 00:00": "Unknown",
    }
    reliability_df = run(
        kiosk_reliability,
        device_readings=[reading("health", state, ts) for ts, state in states.items()],
        **LIVE_KIOSK_FEEDS,
    )
    assert collect_by_key(reliability_df, "day(utc_date)", "outages") == {
        2: 1,
        4: 1,
        5: 0,
    }


def test_incident_joins_to_notification_from_earlier_load(run):
    details = {
        "incidentId": 7,
        "incidentCount": "3",
        "firstOccurred": "03/02/2026 05:00:00 PM",
        "lastOccurred": "soon",
    }
    event_type = "Order/OrderSubmitResponse"
    run(
        order_failure_incidents,
        device_events=[event(event_type, eventmodule="Job", payload=details)],
        **LIVE_KIOSK_FEEDS,
    )
    incidents_df = run(
        order_failure_incidents,
        device_events=[
            event(event_type, id="7", eventmodule="connector", severity="Critical")
        ],
        **LIVE_KIOSK_FEEDS,
    )
    assert rows(incidents_df, "incidentcount", "firstoccurred", "lastoccurred") == [
        (3, datetime(2026, 3, 2, 17), None)
    ]


def test_survey_invitations_keep_only_first_response(run):
    invitation = event(
        "Survey/Sent",
        payload={
            "orderId": "a",
            "surveyIds": "srv-1, srv-unknown,",
            "itemId": ["itm-1", " itm-2", "itm-3"],
        },
    )
    base_feeds = {
        "device_events": [invitation],
        "order_docs": [order("a")],
        "config_feed": [make_config_doc("survey", {}, "org-1", "srv-1")],
        **LIVE_KIOSK_FEEDS,
    }
    run(
        item_survey_responses,
        survey_responses=[make_survey_response("t1", "itm-1", "5")],
        **base_feeds,
    )
    responses_df = run(
        item_survey_responses,
        survey_responses=[
            make_survey_response("t2", "itm-1", "1"),
            make_survey_response("t2", "itm-2", "good"),
        ],
        **base_feeds,
    )
    assert collect_by_key(responses_df, "itemid", "itemrating", "is_responded") == {
        "itm-1": ("5", True),
        "itm-2": ("good", True),
        "itm-3": (None, False),
    }


def test_ui_dimension_skips_malformed_json_and_non_string_fields(run):
    # The malformed payloads are synthetic test data.
    payloads = [
        '{"view":"two"},{"x":1}',
        '{"view":"junk"}] oops',
        '{"view":{"a":1}}',
        '{"view":"[Menu]","x":[{}]}',
    ]
    members_df = run(
        dim_ui_members,
        device_events=[event("insight/tap", eventdata=payload) for payload in payloads],
    )
    assert rows(members_df, "member_name") == ["[Menu]"]


def test_redelivered_checkin_does_not_overwrite_newer_checkin(spark, run, make_feeds):
    unpaid = event(
        "Order/UserCheckedIn", "17:00:00", payload={"OrderId": "ord-1", "Payments": []}
    )
    paid = event(
        "Order/UserCheckedIn",
        "17:05:00",
        payload={"OrderId": "ord-1", "Payments": [{"TotalPaid": 1000}]},
    )
    redelivered = unpaid | {
        "bronze_folderpath": "events/raw/2026/03/05/00",
        "syscosmosts": 10**6,
    }
    run(fact_checkins, device_events=[unpaid, paid], **LIVE_KIOSK_FEEDS)
    incremental_df = run(fact_checkins, device_events=[redelivered], **LIVE_KIOSK_FEEDS)
    assert rows(incremental_df, "paymentstatus", "minute(ordertime)", "amountpaid") == [
        ("paid", 5, 10)
    ]
    full_load_df = fact_checkins(
        spark,
        make_feeds(
            device_events=[unpaid, paid, redelivered], **LIVE_KIOSK_FEEDS
        ).folder,
    )
    assert to_multiset(incremental_df.collect()) == to_multiset(full_load_df.collect())


def test_first_session_event_is_earliest_per_utc_hour(spark, make_feeds):
    event_type = "Checkout/Viewed"
    events = [
        event(event_type, "17:20:00"),
        event(event_type, "18:01:00"),
        event(event_type, "?"),
        event("checkout/viewed", "17:00:00"),
    ]
    events.append(event(event_type, eventinstant="2026-03-02T19:10:00+02:00"))
    first_events_df = first_session_event(
        spark, make_feeds(device_events=events * 2, **LIVE_KIOSK_FEEDS).folder
    )
    assert collect_by_key(first_events_df, "dateid", "minute(first_instant)") == {
        2026030217: 10,
        2026030218: 1,
    }


def test_late_notification_enriches_stored_incident_without_rewriting_it(
    run, warehouse
):
    def make_notification(
        incident_id, hour, count, event_type="Order/OrderSubmitResponse"
    ):
        return event(
            event_type,
            hour=hour,
            eventmodule="job",
            payload={"incidentId": incident_id, "incidentCount": count},
        )

    events = [
        event(
            "Order/OrderSubmitResponse",
            id=n,
            eventmodule="connector",
            severity="critical",
        )
        for n in "1234"
    ]
    events += [
        make_notification("1", "03/02/17", 1),
        make_notification("1", "03/10/00", 9),
        make_notification("2", "03/10/00", 2),
    ]
    events += [
        make_notification("3", "03/10/00", 3, "Other/Kind"),
        make_notification("no incident", "03/10/00", 5),
    ]
    expected = {"1": (1, 1), "2": (2, 2), "3": (None, None), "4": (None, None)}
    for _ in range(2):
        incidents_df = run(current_incidents, device_events=events, **LIVE_KIOSK_FEEDS)
        assert (
            collect_by_key(incidents_df, "incidentid", "incidentcount", "notice_run")
            == expected
        )
    assert rows(warehouse[INCIDENTS].read(), "incidentcount") == [None, None, None, 1]


def test_visit_responses_require_known_order_and_survey_and_skips_count_per_order(run):
    responses = [
        make_survey_response("digits", rating="1", version=1),
        make_survey_response("digits", rating="10", version=7200),
        make_survey_response(
            "padded", rating=" 5", surveycompletedtimestamp="2026-03-08T07:30:00Z"
        ),
        make_survey_response("given", surveytype=7),
        make_survey_response("no order", of="x"),
        make_survey_response("no survey", surveyid="srv-9"),
        make_survey_response("on an item", "itm-1"),
    ]
    surveys_df = run(
        visit_surveys,
        survey_responses=responses * 2,
        order_docs=[order("a"), order("b", kiosksessionid="s-a")],
        device_events=[
            event("Survey/SurveySkipped"),
            event("Survey/SurveySkipped", token="no order"),
        ],
        config_feed=[make_config_doc("survey", {}, "org-1", "srv-1")],
        **LIVE_KIOSK_FEEDS,
    )
    assert rows(
        surveys_df,
        "sourceid",
        "transactionheaderid",
        "surveytransid",
        "surveyrating",
        "surveytype",
        "dateid",
    ) == [
        (1, "a", "digits", "10", 1, 1969123121),
        (1, "a", "given", "5", 7, 1969123119),
        (1, "a", "padded", " 5", 2, 2026030803),
        (2, "a", None, None, None, 2026030212),
        (2, "b", None, None, None, 2026030212),
    ]
