"""Flatten nested order documents into one DataFrame per entity.

Each flattening function takes the documents and ``carry``, the columns to pass through to every output row.
A null or empty array produces no rows, and ``*_position`` columns preserve the array order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.functions.numbers import MONEY_TYPE, count_non_null_elements
from trayline.functions.times import parse_iso_timestamp
from trayline.operators.reshape import unnest

ORDER_KEY = ("locationid", "transactionheaderid")

IS_PLACED = "doctype = 'order-placed'"
IS_REFUND = "doctype IN ('order-refund-amount', 'order-refund-transaction')"
IS_NOT_TEST_ORDER = "(istestorder IS NULL OR NOT istestorder)"

# Maps each header amount column to its field in the document's totals struct.
ORDER_AMOUNTS = {
    "ordertotal": "total",
    "ordersubtotal": "subTotal",
    "ordertax": "tax",
    "ordertip": "tip",
    "orderdiscount": "discount",
    "orderreward": "reward",
    "orderservicecharge": "serviceCharge",
    "ordercharity": "charityAmount",
}


def with_order_identifiers(order_docs: DataFrame) -> DataFrame:
    """Rename the order and session ID columns to their warehouse names and add the parsed ``orderdateutc``."""
    renamed_df = order_docs.withColumnsRenamed(
        {"id": "transactionheaderid", "kiosksessionid": "ordersessionid"}
    )
    return renamed_df.withColumn("orderdateutc", parse_iso_timestamp("orderdate"))


def header_columns() -> dict[str, Column]:
    """Return the header columns derived from nested fields. Combos count as items only if the order has no items."""
    return {
        "kioskid": F.expr("kiosksource.kioskId"),
        "frequentcustomerid": F.expr("loyaltyuser.id"),
        "numberofitems": F.coalesce(
            F.nullifzero(count_non_null_elements("orderitems")),
            count_non_null_elements("combos"),
        ),
        "numberofpayments": count_non_null_elements("paymentdetails"),
        **{name: F.expr(f"totals.{key}") for name, key in ORDER_AMOUNTS.items()},
    }


def headers(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return one row per order, with customer and kiosk details and totals in dollars and cents."""
    columns = header_columns()
    return docs.withColumns(columns).selectExpr(
        *carry,
        "businessdate",
        "channel",
        "ordertype",
        "ordertypelabel",
        "guestcount",
        "kiosksource.name AS kioskname",
        "kiosksource.kioskMode AS kioskmode",
        "orderidentity.name AS customername",
        "orderidentity.phone AS customerphone",
        "orderidentity.orderToken AS ordertoken",
        *columns,
        *(f"totalscents.{key} AS {name}_cents" for name, key in ORDER_AMOUNTS.items()),
    )


def payments(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return one row per payment tender."""
    return unnest(docs, "paymentdetails", "payment").selectExpr(
        *carry,
        "payment_position",
        "payment.transactionId AS paymentid",
        "payment.paymentIntegrationId AS paymentintegrationid",
        "payment.paymentIntegrationLabel AS paymentintegrationlabel",
        "payment.paymentMethod AS paymentmethod",
        "payment.paymentCardName AS paymentcardtype",
        "payment.amount AS paymentamt",
        "payment.status AS tenderstatus",
        "payment.tenderInfo.cardInfo.cardType AS cardtype",
        "payment.tenderInfo.cardInfo.lastFour AS cardlastfour",
    )


def items(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return one row per item ordered outside a combo."""
    return unnest(docs, "orderitems", "item").selectExpr(
        *carry,
        "item_position",
        "item.orderItemId AS itemid",
        "item.itemSessionId AS itemsessionid",
        "item.menuItemId AS menuitemid",
        "item.name AS itemname",
        "item.categoryId AS categoryid",
        "item.categoryName AS categoryname",
        "item.quantity AS itemquantity",
        "item.unitPrice AS itemunitprice",
        "item.totalPrice AS itemtotalprice",
        "item.specialRequest AS specialrequest",
        "item.upsellSource.upsellLevelType AS upselllevel",
        "item.upsellSource.upsellPromptItemId AS upsellpromptitemid",
    )


def item_modifiers(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return one row per item modifier. Modifiers inside combos are not included."""
    return unnest(
        unnest(docs, "orderitems", "item"), "item.options", "modifier"
    ).selectExpr(
        *carry,
        "item_position",
        "modifier_position",
        "item.orderItemId AS itemid",
        "modifier.modifierGroupId AS modifiergroupid",
        "modifier.modifierId AS modifierid",
        "item.menuItemId AS menuitemid",
        "modifier.modifierGroupName AS modifiergroupname",
        "modifier.name AS modifiername",
        "modifier.quantity AS modifierquantity",
        "modifier.price AS modifierprice",
        "modifier.freeQuantity AS freequantity",
    )


def combo_components(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return one row per selected combo component, with the parent combo's columns."""
    return unnest(
        unnest(docs, "combos", "combo"), "combo.componentSelections", "component"
    ).selectExpr(
        *carry,
        "combo_position",
        "component_position",
        "combo.comboId AS comboid",
        "combo.orderItemId AS comboitemid",
        "combo.name AS comboname",
        "combo.quantity AS comboquantity",
        "combo.unitPriceCents AS combounitprice_cents",
        "combo.totalPriceCents AS combototalprice_cents",
        "component.componentId AS componentid",
        "component.name AS componentname",
        "component.item.orderItemId AS itemid",
        "component.item.menuItemId AS menuitemid",
        "component.item.name AS itemname",
        "component.item.quantity AS itemquantity",
        "component.item.unitPrice AS itemunitprice",
        "component.item.totalPrice AS itemtotalprice",
        "CAST(round(component.item.unitPrice * 100) AS bigint) AS itemunitprice_cents",
        "CAST(round(component.item.totalPrice * 100) AS bigint) AS itemtotalprice_cents",
    )


def prompts(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return one row per upsell prompt, with arrays of the ``offered`` and ``selected`` items."""
    prompts_df = unnest(docs, "upsellinformation.upsellPrompt", "prompt")
    return prompts_df.withColumn(
        "prompttime", parse_iso_timestamp("prompt.promptTime")
    ).selectExpr(
        *carry,
        "prompt_position",
        "prompt.promptId AS recommendationid",
        "prompttime",
        "array_compact(prompt.offeredItems) AS offered",
        "array_compact(prompt.selectedItems) AS selected",
    )


def modifier_sessions(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return one row per order, with its modifier impressions and interactions kept as arrays."""
    return docs.selectExpr(
        *carry,
        "upsellinformation.modifierImpressions AS impressions",
        "upsellinformation.modifierInteractions AS interactions",
    )


def impressions(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return one row per recommended modifier."""
    impressions_df = unnest(docs, "upsellinformation.modifierImpressions", "impression")
    return unnest(
        impressions_df, "impression.recommendations", "recommendation"
    ).selectExpr(
        *carry,
        "impression_position",
        "recommendation_position",
        "impression.itemId AS menuitemid",
        "recommendation.modifierId AS modifierid",
        "recommendation.position AS shown_position",
        "impression.parentModifierId AS parent_modifier_id",
        "impression.selectionType AS selection_type",
        "impression.nestingDepth AS nesting_depth",
        "impression.strategy AS strategy",
        "recommendation.score AS score",
        "recommendation.selected AS selected",
        "recommendation.preSelected AS pre_selected",
    )


def interactions(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return one row per recorded modifier interaction."""
    return unnest(
        docs, "upsellinformation.modifierInteractions", "interaction"
    ).selectExpr(
        *carry,
        "interaction_position",
        "interaction.modifierGroupId AS modifiergroupid",
        "interaction.modifierId AS modifierid",
        "interaction.action AS modifier_action",
        "interaction.recordedAt AS recorded_at",
        "interaction.itemId AS menuitemid",
        "interaction.selectionType AS selection_type",
    )


def refunds(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return one row per refund document."""
    return docs.selectExpr(
        *carry,
        "originaltransactionid AS paymentid",
        "refundtransactionid",
        "refundtype",
        "refundedamount AS refundamount",
    )


@dataclass(frozen=True)
class Entity:
    """An entity's name, table and flattening function, with SQL expressions for its amount and document filter."""

    name: str
    table: str
    flatten: Callable[[DataFrame, Sequence[str]], DataFrame]
    amount: str = f"CAST(NULL AS {MONEY_TYPE})"
    documents: str = IS_PLACED

    def rows(self, docs: DataFrame, carry: Sequence[str]) -> DataFrame:
        """Filter ``docs`` to this entity's document types and flatten them."""
        return self.flatten(docs.filter(self.documents), carry)


ORDER_ENTITIES = (
    Entity("header", "headers", headers, "ordertotal"),
    Entity("payment", "payments", payments, "paymentamt"),
    Entity("item", "order_items", items, "itemtotalprice"),
    Entity("item_modifier", "item_modifiers", item_modifiers, "modifierprice"),
    Entity("combo_component", "combo_components", combo_components, "itemtotalprice"),
    Entity("prompt", "prompts", prompts),
    Entity("modifier_session", "modifier_sessions", modifier_sessions),
    Entity("impression", "impressions", impressions),
    Entity("interaction", "interactions", interactions),
)
ENTITIES = (
    *ORDER_ENTITIES,
    Entity("refund", "refunds", refunds, "refundamount", IS_REFUND),
)
