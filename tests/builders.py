"""Feed row builders with sensible defaults, so tests specify only the relevant fields. All data is synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from itertools import count

LOAD_1, LOAD_2, LOAD_3 = (datetime(2026, 3, day, 6) for day in (1, 2, 3))

_event_ids = count(1000)


def order(order_id, hour="03/02/17", total="10", **fields):
    return {
        "id": order_id,
        "locationid": "loc-1",
        "orderid": f"ord-{order_id}",
        "kiosksessionid": f"s-{order_id}",
        "doctype": "order-placed",
        "orderdate": "2026-03-02T17:00:00Z",
        "syscosmosts": 100,
        "kiosksource": {"kioskId": "ksk-1"},
        "totals": {"total": Decimal(total)},
        "paymentdetails": [{"transactionId": "pay-1", "amount": Decimal(total)}],
        "bronze_folderpath": f"orders/raw/2026/{hour}",
    } | fields


def refund(refund_id, of, kind="partial", **fields):
    return order(
        refund_id,
        doctype="order-refund-amount",
        orderid=f"ord-{of}",
        refundtype=kind,
        **fields,
    )


def item(line_id, menu_item="itm-1", **fields):
    return {
        "orderItemId": line_id,
        "itemSessionId": "is",
        "menuItemId": menu_item,
        "name": "Dish",
        "quantity": 1,
    } | fields


def option(modifier_id, group="grp-1", **fields):
    return {"modifierId": modifier_id, "modifierGroupId": group, "quantity": 1} | fields


def make_order_with_prompt(order_id, offered, selected, level="Item", **fields):
    """Build an order with one upsell prompt."""
    prompt = {
        "promptId": "p",
        "offeredItems": [
            {"itemId": item_id, "upsellLevel": level} for item_id in offered
        ],
        "selectedItems": [
            {"itemId": item_id, "quantity": "True"} for item_id in selected
        ],
    }
    return order(order_id, upsellinformation={"upsellPrompt": [prompt]}, **fields)


def event(kind, at="17:00:00", token="s-a", hour="03/02/17", payload=None, **fields):
    """Build a kiosk event. ``kind`` is 'Category/Type' and ``at`` is a UTC time on 2 March 2026."""
    category, event_type = kind.split("/")
    return {
        "id": str(next(_event_ids)),
        "application": "nge",
        "companyid": "org-1",
        "locationid": "loc-1",
        "eventmodule": "kiosk",
        "eventcategory": category,
        "eventtype": event_type,
        "severity": "Information",
        "token": token,
        "eventinstant": f"2026-03-02T{at}Z",
        "device": "ksk-1",
        "eventdata": payload and json.dumps(payload),
        "syscosmosticks": 1,
        "syscosmosts": 100,
        "bronze_folderpath": f"events/raw/2026/{hour}",
    } | fields


def reading(name, value, at, **fields):
    """Build a device reading. ``at`` is a time in March 2026, formatted as 'dd HH:mm'."""
    timestamp = datetime.fromisoformat(f"2026-03-{at}")
    return {
        "readingid": next(_event_ids),
        "locationid": "loc-1",
        "deviceid": "ksk-1",
        "readingname": name,
        "readingvalue": value,
        "readingtime": timestamp,
        "inserttime": timestamp,
    } | fields


def make_org_unit(unit_id="loc-1", owner="org-1", **fields):
    return {
        "id": unit_id,
        "unitname": unit_id,
        "unitstatus": 2,
        "active": True,
        "timezone": "America/New_York",
        "parents": owner and [{"organizationid": owner, "organizationtype": 0}],
        "sysinserttime": LOAD_1,
    } | fields


def kiosk(kiosk_id="ksk-1", load=LOAD_1, **fields):
    return {
        "kioskid": kiosk_id,
        "locationid": "loc-1",
        "istestkiosk": False,
        "devicestate": "Active",
        "sysinserttime": load,
    } | fields


def make_listing(menu_item, name="Dish", category="cat-1", load=LOAD_1, **fields):
    return {
        "locationid": "loc-1",
        "categoryid": category,
        "menuitemid": menu_item,
        "menuitemname": name,
        "catalogid": "ctl-1",
        "entitytype": "Item",
        "is_item_active": True,
        "is_item_deleted": False,
        "item_created_on": datetime(2025, 1, 1),
        "sysinserttime": load,
    } | fields


def modifier(modifier_id, name="Extra", group="grp-1", **fields):
    return {
        "modifiergroupid": group,
        "modifierid": modifier_id,
        "modifiername": name,
        "modifiergroupname": "Sides",
        "catalogid": "ctl-1",
        "is_modifier_active": True,
        "is_modifier_deleted": False,
        "sysinserttime": LOAD_1,
    } | fields


def customer(customer_id, load=LOAD_1, **fields):
    return {
        "frequentcustomerid": customer_id,
        "organizationid": "org-1",
        "ordercount": 1,
        "sysinserttime": load,
    } | fields


def make_config_doc(feed, body, owner="loc-1", docid="doc", version=1):
    body_text = body if isinstance(body, str) else json.dumps(body)
    return {
        "docid": docid,
        "ownerid": owner,
        "feed": feed,
        "body": body_text,
        "syscosmosts": version,
    }


def make_survey_response(
    transaction_id, rated_item=None, rating="5", of="a", version=100, **fields
):
    """Build a survey response for an order item, or for the visit if ``rated_item`` is None."""
    invitation = {
        "locationid": "loc-1",
        "orderid": of,
        "surveyid": "srv-1",
        "itemid": rated_item,
    }
    response = {
        "surveytransid": transaction_id,
        "rating": rating,
        "surveytransstatus": "2",
        "syscosmosts": version,
    }
    return invitation | response | fields


def make_survey_sent_event(of, items, surveys="srv-1", **fields):
    return event(
        "Survey/Sent",
        token=f"s-{of}",
        payload={"orderId": of, "surveyIds": surveys, "itemId": items},
        **fields,
    )


def impression(*recommendations, menu_item="itm-1", **fields):
    """Build a modifier recommendation impression for an item from (modifier, position, selected) tuples."""
    records = [
        dict(zip(("modifierId", "position", "selected"), values))
        for values in recommendations
    ]
    return {"itemId": menu_item, "recommendations": records} | fields
