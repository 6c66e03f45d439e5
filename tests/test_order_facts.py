"""Tests for order, upsell and modifier facts, using small documents with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from tests.builders import (
    event,
    item,
    kiosk,
    make_listing,
    modifier,
    option,
    order,
    make_order_with_prompt,
    refund,
    make_org_unit,
)
from tests.support import collect_by_key, rows
from trayline.facts.abandoned import abandoned_orders
from trayline.facts.lines import (
    LINE_MODIFIERS,
    LINES,
    attach_line_behaviour,
    fact_line_modifiers,
    order_lines,
)
from trayline.facts.modifiers import (
    inferred_modifier_interactions,
    recorded_modifier_interactions,
)
from trayline.facts.orders import (
    attach_experiments,
    fact_orders,
    get_orders_from_feeds,
    read_placed_orders,
)
from trayline.facts.payments import fact_payments, fact_refunds
from trayline.facts.timings import order_page_timings
from trayline.facts.upsells import fact_prompts, offer_analysis

ORDER_ID_COLUMN = "transactionheaderid"


def test_keeps_latest_valid_document_per_order(make_feeds):
    docs = [
        order("a", total="1", syscosmosts=999),
        order("a", "03/02/18", total="2", orderdate="2026-03-02T12:01:00-05:00"),
        order("a", "03/02/19", total="3", orderdate="Invalid Date"),
        order("flagged", istestorder=False),
        order("test", istestorder=True),
        order("nowhere", locationid=None),
    ]
    assert collect_by_key(
        get_orders_from_feeds(make_feeds(order_docs=docs)),
        ORDER_ID_COLUMN,
        "ordertotal",
    ) == {"a": 2, "flagged": 10}


def test_order_ids_are_repaired(make_feeds):
    cases = {
        "1": ("ord-X", "S"),
        "2": ("ord-", "S"),
        "3": ("ord-", ""),
        "4": ("X", "S"),
        "5": (None, "S"),
    }
    docs = [
        order(f"ordevt-{n}", orderid=raw_id, kiosksessionid=session_id)
        for n, (raw_id, session_id) in cases.items()
    ]
    assert rows(get_orders_from_feeds(make_feeds(order_docs=docs)), "orderid") == [
        "ord-3",
        "ord-4",
        "ord-5",
        "ord-S",
        "ord-X",
    ]


def test_local_time_handles_dst_and_default_timezone(make_feeds):
    docs = [
        order("before", orderdate="2026-03-08T09:59:00Z"),
        order(
            "after",
            orderdate="2026-03-08T10:00:00Z",
            businessdate="2026-03-07T00:00:00",
        ),
        order(
            "default",
            orderdate="2026-03-08T03:00:00Z",
            locationid="loc-unknown",
            businessdate="",
        ),
    ]
    orders_df = get_orders_from_feeds(
        make_feeds(
            order_docs=docs, org_feed=[make_org_unit(timezone="America/Los_Angeles")]
        )
    )
    assert collect_by_key(orders_df, ORDER_ID_COLUMN, "dateid", "businessdate") == {
        "before": (2026030801, date(2026, 3, 8)),
        "after": (2026030803, date(2026, 3, 7)),
        "default": (2026030722, date(2026, 3, 7)),
    }


def test_header_scan_pushes_down_filter_and_prunes_nested_columns(make_feeds, capsys):
    get_orders_from_feeds(make_feeds(order_docs=[order("a")])).select(
        ORDER_ID_COLUMN, "ordertotal"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doctype,order-placed)" in plan
    assert "totals:struct<total:decimal(12,3)>" in plan and "orderitems" not in plan


def test_reload_fills_order_type_but_preserves_amounts(run):
    run(fact_orders, order_docs=[order("a", total="1")])
    headers_df = run(
        fact_orders,
        order_docs=[order("a", total="2", ordertype=" ", ordertypelabel=" Dine In ")],
    )
    assert rows(headers_df, "ordertotal", "ordertypeid") == [(1, "Dine In")]


def test_builds_lines_from_items_combos_and_components(make_feeds):
    components = [
        {"item": item("1", quantity=7)},
        {"item": item("3", "itm-3")},
        {"item": item(None)},
        None,
    ]
    combos = [
        {
            "comboId": "cmb-1",
            "orderItemId": "2",
            "unitPriceCents": 1099,
            "componentSelections": components,
        },
        {"comboId": "cmb-2", "orderItemId": "hollow", "componentSelections": []},
    ]
    items = [
        item("1", upsellSource={"upsellLevelType": "AIITEM"}),
        item("1", quantity=5),
        item(None),
        None,
    ]
    orders_df = get_orders_from_feeds(
        make_feeds(
            order_docs=[
                order("a", orderitems=items, combos=combos),
                order("b", combos=combos[1:]),
            ]
        )
    )
    lines_df = order_lines(orders_df)
    assert collect_by_key(
        lines_df,
        "itemid",
        "itemtype",
        "comboid",
        "itemquantity",
        "itemunitprice",
        "upselllevel",
    ) == {
        "1": ("item", None, 1, None, "AI-Item"),
        "is": ("item", None, 1, None, None),
        "2": ("combo", "cmb-1", None, Decimal("10.99"), None),
        "3": ("combocomponent", "cmb-1", 1, None, None),
    }
    assert collect_by_key(orders_df, ORDER_ID_COLUMN, "numberofitems") == {
        "a": 3,
        "b": 1,
    }


def test_late_events_update_line_until_both_timestamps_are_set(run):
    docs = [order(order_id, orderitems=[item("1")]) for order_id in "ab"]
    selection_events = [
        event("insight/RegularItemSelected", token=token) for token in ("s-a", "s-b")
    ]
    run(
        attach_line_behaviour,
        order_docs=docs,
        device_events=[*selection_events, event("insight/AddAsIsSelected", "17:00:04")],
    )
    late_events = [
        event("insight/AddToCartClicked", "17:00:09", token) for token in ("s-a", "s-b")
    ]
    lines_df = run(
        attach_line_behaviour,
        order_docs=docs,
        device_events=selection_events + late_events,
    )
    assert collect_by_key(lines_df, ORDER_ID_COLUMN, "totaltime") == {"a": 4, "b": 9}


def test_modifier_reload_overwrites_values_and_keeps_max_version(run, warehouse):
    for version, quantity in ((200, None), (100, 0)):
        items = [item("1", options=[option("m", quantity=quantity), option(None)])]
        run(
            fact_line_modifiers,
            order_docs=[order("a", orderitems=items, syscosmosts=version)],
        )
    assert rows(
        warehouse[LINE_MODIFIERS].read(), "modifierquantity", "syscosmosts"
    ) == [(0, 200)]


def test_deduplicates_payments_with_null_id(run):
    docs = [
        order(
            "a",
            paymentdetails=[
                {"amount": Decimal(1)},
                {"amount": Decimal(2)},
                {"transactionId": "x"},
            ],
        )
    ]
    run(fact_payments, order_docs=docs)
    assert collect_by_key(
        run(fact_payments, order_docs=docs), "paymentid", "paymentamt"
    ) == {None: 1, "x": None}


def test_refunds_are_deferred_until_order_arrives_and_latest_sets_status(
    run, warehouse
):
    full_refund = refund(
        "r1", of="a", kind="FullRefund", orderdate="2026-03-03T10:00:00Z"
    )
    assert (
        rows(
            run(
                fact_refunds,
                order_docs=[
                    full_refund,
                    refund("r2", of="a"),
                    refund("r3", of="unpaid"),
                ],
            )
        )
        == []
    )
    refunds_df = run(
        fact_refunds,
        order_docs=[order("a"), order("b"), order("unpaid", paymentdetails=None)],
    )
    assert collect_by_key(refunds_df, ORDER_ID_COLUMN, "order_paymentstatus") == {
        "r1": "Fully refunded",
        "r2": "Fully refunded",
    }
    assert collect_by_key(
        read_placed_orders(warehouse), ORDER_ID_COLUMN, "paymentstatus"
    ) == {"a": "Fully refunded", "b": "paid", "unpaid": None}


def test_page_timings_use_first_and_last_events_and_may_be_negative(spark, make_feeds):
    events = [
        event("Session/Started", "14:00:00.0019"),
        event("session/started", "14:00:05"),
        event("Session/Started", "13:00:00", severity="Warning"),
        event("insight/CheckoutClicked", "14:01:00"),
        event("Order/ReviewOrderClicked", "14:01:30"),
        event("Order/Closed", "14:02:00"),
        event("Session/Closed", "17:00:00"),
    ]
    timings_df = order_page_timings(
        spark,
        make_feeds(order_docs=[order("a"), order("b")], device_events=events).folder,
    )
    assert collect_by_key(
        timings_df,
        ORDER_ID_COLUMN,
        "reviewpagetime",
        "paymentpagetime",
        "totalordertime",
    ) == {
        "a": (-30, None, Decimal("10799.999")),
        "b": (None, None, None),
    }


def test_stores_one_abandonment_per_session_even_with_placed_order(run, warehouse):
    run(fact_orders, order_docs=[order("a")])
    kiosks = [kiosk(), kiosk("ksk-test", istestkiosk=True)]
    abandonment_events = [
        event("Order/Cancelled", id="1"),
        event("insight/Exception", id="2"),
        event("Order/Cancelled", token="t", device="ksk-test"),
    ]
    run(abandoned_orders, device_events=abandonment_events, kiosk_feed=kiosks)
    abandoned_df = run(
        abandoned_orders,
        device_events=[event("Order/Cancelled", id="3")],
        kiosk_feed=kiosks,
    )
    assert rows(
        abandoned_df, ORDER_ID_COLUMN, "orderid", "orderstatus", "orderdatelocal"
    ) == [("abort-2", "ord-s-a", "Abandoned", datetime(2026, 3, 2, 12))]
    assert rows(warehouse[LINES].read(), ORDER_ID_COLUMN, "itemquantity") == [
        ("abort-2", 0)
    ]
    assert rows(read_placed_orders(warehouse), ORDER_ID_COLUMN) == ["a"]


def test_order_keeps_first_experiment_assignment(run):
    docs = [order("a"), order("b")]
    run(
        attach_experiments,
        order_docs=docs,
        device_events=[event("ABTest/Assigned", payload={"abTestId": 1})],
    )
    later_events = [
        event("ABTest/Assigned", token=token, payload={"abTestId": "2"})
        for token in ("s-a", "s-b")
    ]
    assert collect_by_key(
        run(attach_experiments, order_docs=docs, device_events=later_events),
        ORDER_ID_COLUMN,
        "abtestid",
    ) == {"a": 1, "b": 2}


def test_converted_prompt_is_not_updated(run):
    run(
        fact_prompts,
        order_docs=[
            make_order_with_prompt("won", ["itm-1"], ["itm-1"]),
            make_order_with_prompt("open", ["itm-1"], []),
        ],
    )
    prompts_df = run(
        fact_prompts,
        order_docs=[
            make_order_with_prompt(order_id, ["itm-2"], ["itm-2"], syscosmosts=200)
            for order_id in ("won", "open")
        ],
    )
    assert collect_by_key(
        prompts_df, ORDER_ID_COLUMN, "offered_items", "selected_items", "syscosmosts"
    ) == {
        "won": ("itm-1", "itm-1", 100),
        "open": ("itm-1", "itm-2", 200),
    }


def test_matches_selections_to_item_and_category_offers(run):
    docs = [
        make_order_with_prompt(
            "taken",
            ["itm-1", "itm-2", "cat-1", "cat-2", "cmb-1"],
            ["itm-1"],
            level="ai",
        ),
        make_order_with_prompt("refused", ["cat-1"], []),
    ]
    offers_df = run(offer_analysis, order_docs=docs, menu_feed=[make_listing("itm-1")])
    assert rows(
        offers_df,
        ORDER_ID_COLUMN,
        "offereditem",
        "selecteditem",
        "upselltype",
        "quantity",
    ) == [
        ("refused", "cat-1", None, "Item Level Upsells", None),
        ("taken", "cat-1", "itm-1", "Smart Order Upsells", 1),
        ("taken", "itm-1", "itm-1", "Smart Order Upsells", 1),
        ("taken", "itm-2", None, "Smart Order Upsells", None),
    ]


def test_infers_modifier_actions_only_for_orders_without_recorded_actions(run):
    action = {
        "itemId": "itm-1",
        "modifierGroupId": "grp-1",
        "modifierId": "m",
        "action": "added",
    }
    items = [item("1", options=[option("m")])]
    order_with_actions = order(
        "recorded",
        orderitems=items,
        upsellinformation={"modifierInteractions": [action, action]},
    )
    for _ in range(2):
        recorded_df = run(
            recorded_modifier_interactions, order_docs=[order_with_actions]
        )
        assert rows(recorded_df, "orderitemid", "recorded_at") == [("1", None)]

    cases = {
        "added": (False, 0, 1),
        "selected": (False, 1, 2),
        "kept": (True, 1, 1),
        "removed": (True, 1, 0),
        "none": (True, 0, 1),
    }
    modifiers = [
        modifier(
            name,
            group=name,
            is_default=is_default,
            min_selection=min_selection,
            max_selection=3,
        )
        for name, (is_default, min_selection, _) in cases.items()
    ]
    options = [
        option(name, name, quantity=quantity) for name, (*_, quantity) in cases.items()
    ]
    docs = [
        order("recorded", orderitems=items),
        order("silent", orderitems=[item("1", options=options)]),
    ]
    inferred_df = run(
        inferred_modifier_interactions, order_docs=docs, modifier_feed=modifiers
    )
    assert collect_by_key(inferred_df, "modifierid", "modifier_action") == {
        name: name for name in cases
    } | {"none": None}
