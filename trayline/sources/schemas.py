"""Explicit schemas for the raw documents and source feeds."""

from trayline.functions.numbers import MONEY_TYPE

_TOTAL_FIELDS = (
    "total",
    "subTotal",
    "tax",
    "tip",
    "discount",
    "reward",
    "serviceCharge",
    "charityAmount",
)
_UPSELL_SOURCE_STRUCT = "struct<upsellLevelType string, upsellPromptItemId string>"
_OPTION_STRUCT = f"""struct<modifierId string, modifierGroupId string, modifierGroupName string, name string,
    quantity int, freeQuantity int, price {MONEY_TYPE}>"""
_ITEM_STRUCT = f"""struct<orderItemId string, itemSessionId string, menuItemId string, name string, categoryId string,
    categoryName string, quantity int, unitPrice {MONEY_TYPE}, totalPrice {MONEY_TYPE}, specialRequest string,
    upsellSource {_UPSELL_SOURCE_STRUCT}, options array<{_OPTION_STRUCT}>>"""
_COMBO_STRUCT = f"""struct<comboId string, orderItemId string, itemSessionId string, name string, quantity int,
    unitPriceCents bigint, totalPriceCents bigint, upsellSource {_UPSELL_SOURCE_STRUCT},
    componentSelections array<struct<componentId string, name string, item {_ITEM_STRUCT}>>>"""
_PAYMENT_STRUCT = f"""struct<transactionId string, paymentIntegrationId string, paymentIntegrationLabel string,
    paymentMethod string, paymentCardName string, status string, amount {MONEY_TYPE},
    tenderInfo struct<cardInfo struct<cardType string, lastFour string>>>"""
_OFFER_FIELDS = (
    "itemId string, upsellLevel string, upsellGroupId string, promptItemId string"
)
_PROMPT_STRUCT = f"""struct<promptId string, promptTime string, offeredItems array<struct<{_OFFER_FIELDS}>>,
    selectedItems array<struct<{_OFFER_FIELDS}, quantity string>>>"""
_IMPRESSION_STRUCT = """struct<itemId string, parentModifierId string, selectionType string, strategy string,
    nestingDepth int, recommendations array<struct<modifierId string, position int, score decimal(5,3),
    selected boolean, preSelected boolean>>>"""
_INTERACTION_STRUCT = """struct<itemId string, modifierId string, modifierGroupId string, selectionType string,
    action string, recordedAt string>"""

# Raw document fields, as (JSON key, feed column, data type).
ORDER_FIELDS = (
    ("id", "id", "string"),
    ("locationId", "locationid", "string"),
    ("orderId", "orderid", "string"),
    ("kioskSessionId", "kiosksessionid", "string"),
    ("type", "doctype", "string"),
    ("orderDate", "orderdate", "string"),
    ("businessDate", "businessdate", "string"),
    ("_ts", "syscosmosts", "bigint"),
    ("channel", "channel", "int"),
    ("isTestOrder", "istestorder", "boolean"),
    ("orderType", "ordertype", "string"),
    ("orderTypeLabel", "ordertypelabel", "string"),
    ("guestCount", "guestcount", "int"),
    (
        "kioskSource",
        "kiosksource",
        "struct<kioskId string, name string, kioskMode int>",
    ),
    ("loyaltyUser", "loyaltyuser", "struct<id string>"),
    (
        "orderIdentity",
        "orderidentity",
        "struct<name string, phone string, orderToken string>",
    ),
    (
        "totals",
        "totals",
        f"struct<{', '.join(f'{name} {MONEY_TYPE}' for name in _TOTAL_FIELDS)}>",
    ),
    (
        "totalsCents",
        "totalscents",
        f"struct<{', '.join(f'{name} bigint' for name in _TOTAL_FIELDS)}>",
    ),
    ("items", "orderitems", f"array<{_ITEM_STRUCT}>"),
    ("combos", "combos", f"array<{_COMBO_STRUCT}>"),
    ("paymentDetails", "paymentdetails", f"array<{_PAYMENT_STRUCT}>"),
    (
        "upsellInformation",
        "upsellinformation",
        f"""struct<upsellPrompt array<{_PROMPT_STRUCT}>, modifierImpressions array<{_IMPRESSION_STRUCT}>,
            modifierInteractions array<{_INTERACTION_STRUCT}>>""",
    ),
    ("originalTransactionId", "originaltransactionid", "string"),
    ("refundTransactionId", "refundtransactionid", "string"),
    ("refundType", "refundtype", "string"),
    ("refundedAmount", "refundedamount", MONEY_TYPE),
)
EVENT_FIELDS = (
    ("id", "id", "string"),
    ("application", "application", "string"),
    ("company", "companyid", "string"),
    ("location", "locationid", "string"),
    ("module", "eventmodule", "string"),
    ("category", "eventcategory", "string"),
    ("type", "eventtype", "string"),
    ("severity", "severity", "string"),
    ("token", "token", "string"),
    ("instant", "eventinstant", "string"),
    ("device", "device", "string"),
    ("deviceName", "devicename", "string"),
    ("summary", "summary", "string"),
    ("data", "eventdata", "string"),
    ("ticks", "syscosmosticks", "bigint"),
    ("_ts", "syscosmosts", "bigint"),
)


def _build_feed_schema(fields: tuple[tuple[str, str, str], ...]) -> str:
    return (
        ", ".join(f"{column} {data_type}" for _, column, data_type in fields)
        + ", bronze_folderpath string"
    )


FEED_SCHEMAS = {
    "order_docs": _build_feed_schema(ORDER_FIELDS),
    "device_events": _build_feed_schema(EVENT_FIELDS),
    "org_feed": """id string, unitname string, unitstatus int, active boolean, isdeleted boolean, timezone string,
        city string, coordinates string, parents array<struct<organizationid string, organizationtype int>>,
        settings array<struct<settingid string, booleanvalue boolean>>, cep_subscriptions string,
        modifiedon timestamp_ntz, sysinserttime timestamp_ntz""",
    "kiosk_feed": """kioskid string, locationid string, kioskname string, appversion string, istestkiosk boolean,
        devicetype string, devicestate string, devicecreatedon timestamp_ntz, devicedeletedon timestamp_ntz,
        sysinserttime timestamp_ntz""",
    "config_feed": "docid string, ownerid string, feed string, body string, syscosmosts bigint",
    "menu_feed": f"""locationid string, categoryid string, menuitemid string, catalogid string, catalogname string,
        categoryname string, menuitemname string, entitytype string, item_class_type int, guest int,
        itemunitprice {MONEY_TYPE}, calories string, is_vegetarian boolean, is_item_active boolean,
        is_item_deleted boolean,
        modifiergroups array<struct<modifiergroupid string, min_selection int, max_selection int>>,
        modified_by string, item_created_on timestamp_ntz, item_modified_on timestamp_ntz,
        mapping_modified_on timestamp_ntz, sysinserttime timestamp_ntz""",
    "modifier_feed": f"""modifiergroupid string, modifierid string, catalogid string, modifiergroupname string,
        min_selection int, max_selection int, modifiername string, price {MONEY_TYPE}, classification int,
        is_default boolean, is_modifier_active boolean, is_modifier_deleted boolean, nested_group_id string,
        modified_on timestamp_ntz, sysinserttime timestamp_ntz""",
    "customer_feed": """frequentcustomerid string, organizationid string, firstname string, lastname string,
        email string, phone string, loyaltysource string, createddate string, ordercount int, syscosmosts bigint,
        sysinserttime timestamp_ntz""",
    "device_readings": """readingid bigint, locationid string, deviceid string, readingname string,
        readingvalue string, statusmessage string, readingtime timestamp_ntz, statuschangetime timestamp_ntz,
        inserttime timestamp_ntz""",
    "survey_responses": """surveytransid string, itemid string, locationid string, orderid string, surveyid string,
        rating string, surveytype int, surveytransstatus string, surveycompletedtimestamp string,
        syscosmosts bigint""",
    "weather_days": "locationid string, apicalldate date, weatherinfo string",
    "holidays": """holidayid bigint, locationid string, holiday_name string, celebrated_date date,
        holiday_type string, is_public boolean""",
}
