"""Order line and line modifier facts, with guest customization behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.facts.orders import (
    CHILD_CONTEXT,
    get_orders_from_feeds,
    kept_documents,
    load_headers,
)
from trayline.facts.timings import SESSION_KEY
from trayline.functions.numbers import MONEY_TYPE
from trayline.functions.text import decode
from trayline.functions.times import epoch_to_date, parse_iso_timestamp, seconds_between
from trayline.jobs import job
from trayline.operators.merge import MergePolicy, keep, overwrite
from trayline.operators.ranking import first_per_key
from trayline.operators.reshape import unnest
from trayline.operators.skew import as_lookup
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.entities import ORDER_KEY, item_modifiers
from trayline.staging.events import kiosk_events

LINE_KEY = (*ORDER_KEY, "itemid", "itemname")
LINE_MODIFIER_KEY = (*ORDER_KEY, "itemid", "modifiergroupid", "modifierid")
LINES = TableSpec(
    "fact_order_lines", LINE_KEY, partition_by=("businessdate",), stamped=True
)
LINE_MODIFIERS = TableSpec(
    "fact_line_modifiers",
    LINE_MODIFIER_KEY,
    partition_by=("businessdate",),
    stamped=True,
)

# The ``itemtype`` of the placeholder line for an abandoned order.
PLACEHOLDER = "placeholder"

# Maps lowercase variants of the two model-driven upsell levels to their canonical names.
SMART_LEVELS = {
    "aiitem": "AI-Item",
    "ai-item": "AI-Item",
    "ai": "AI-Order",
    "aiorder": "AI-Order",
    "ai-order": "AI-Order",
}

# Event types used to derive the line behaviour columns.
CUSTOMIZE_EVENTS = (
    "ItemCustomizeClicked",
    "CustomizeItemSelected",
    "ComboCustomizeClicked",
)
UPGRADE_EVENTS = ("ComboSizeSelected",)
SELECT_EVENTS = (
    "RegularItemSelected",
    "ComboItemSelected",
    "ComboComponentItemSelected",
)
ADD_TO_CART_EVENTS = ("AddToCartClicked", "AddAsIsSelected")

BEHAVIOUR_COLUMNS = (
    "customize",
    "upgrade",
    "asis",
    "itemselectedtime",
    "addtocarttime",
    "totaltime",
)
_LINE_COLUMNS = (
    "itemid",
    "itemname",
    "itemtype",
    "menuitemid",
    "comboid",
    "categoryid",
    "itemsessionid",
    "itemquantity",
    "itemunitprice",
    "upselllevel",
)
# Header values as of order placement, denormalized onto each line so training data needs no join to the header.
_ORDER_HEADER_COLUMNS = (
    "ordertypeid",
    "paymentstatus",
    "ordertotal",
    "ordersubtotal",
    "ordertax",
    "ordertip",
)


def _build_line_struct_sql(element: str, item_type: str, **column_exprs: str) -> str:
    """Build SQL for the line struct of an array ``element``. Columns not set here or in ``column_exprs`` are null."""
    column_exprs |= {
        "itemtype": f"'{item_type}'",
        "itemname": f"{element}.name",
        "itemsessionid": f"{element}.itemSessionId",
        "itemquantity": f"{element}.quantity",
        "upselllevel": f"{element}.upsellSource.upsellLevelType",
    }
    fields = (
        f"{column_exprs.get(name, 'string(NULL)')} AS {name}" for name in _LINE_COLUMNS
    )
    return f"struct({', '.join(fields)}, {element}.upsellSource.upsellPromptItemId AS upsellpromptitemid)"


def _build_line_array_sql() -> str:
    """Build SQL for an array of an order's lines in precedence order: items, combos, then combo components."""
    item_sql = _build_line_struct_sql(
        "item",
        "item",
        itemid="coalesce(item.orderItemId, item.itemSessionId, item.menuItemId)",
        menuitemid="item.menuItemId",
        categoryid="item.categoryId",
        itemunitprice="item.unitPrice",
    )
    combo_sql = _build_line_struct_sql(
        "combo",
        "combo",
        itemid="combo.orderItemId",
        comboid="combo.comboId",
        itemunitprice=f"try_cast(combo.unitPriceCents * 0.01 AS {MONEY_TYPE})",
    )
    component_sql = _build_line_struct_sql(
        "item",
        "combocomponent",
        itemid="item.orderItemId",
        menuitemid="item.menuItemId",
        comboid="combo.comboId",
        itemunitprice="item.unitPrice",
    )
    valid_combos = "filter(coalesce(combos, array()), c -> exists(c.componentSelections, s -> s IS NOT NULL))"
    valid_components = "filter(combo.componentSelections.item, i -> i.name IS NOT NULL AND i.orderItemId IS NOT NULL)"
    return f"""concat(
        transform(array_compact(coalesce(orderitems, array())), item -> {item_sql}),
        transform({valid_combos}, combo -> {combo_sql}),
        flatten(transform({valid_combos}, combo -> transform({valid_components}, item -> {component_sql}))))"""


def order_lines(orders: DataFrame) -> DataFrame:
    """Explode orders into item, combo and combo component lines, keeping the first per order, item id and name."""
    lines = unnest(orders, _build_line_array_sql(), "line")
    lines = lines.selectExpr(
        *CHILD_CONTEXT, *_ORDER_HEADER_COLUMNS, "line.*", "line_position"
    )
    level = F.coalesce(decode(F.lower("upselllevel"), SMART_LEVELS), "upselllevel")
    return (
        first_per_key(lines, LINE_KEY, ["line_position"])
        .drop("line_position")
        .withColumn("upselllevel", level)
    )


def line_modifiers(orders: DataFrame) -> DataFrame:
    """Return each item's modifiers, keeping the first of any duplicates. A missing quantity defaults to 1."""
    modifiers = item_modifiers(orders, CHILD_CONTEXT).dropna(subset=LINE_MODIFIER_KEY)
    sort_keys = ["item_position", "modifier_position"]
    return (
        first_per_key(modifiers, LINE_MODIFIER_KEY, sort_keys)
        .drop(*sort_keys)
        .fillna({"modifierquantity": 1})
    )


def session_behaviour(events: DataFrame) -> DataFrame:
    """Aggregate the customize and upgrade flags and the latest selection and add-to-cart times per session."""
    event_type = F.col("eventtype")
    return (
        kiosk_events(
            events.filter(
                event_type.isin(
                    *CUSTOMIZE_EVENTS,
                    *UPGRADE_EVENTS,
                    *SELECT_EVENTS,
                    *ADD_TO_CART_EVENTS,
                )
            )
        )
        .filter("token <> ''")
        .withColumn("instant", parse_iso_timestamp("eventinstant"))
        .groupBy("locationid", F.col("token").alias("ordersessionid"))
        .agg(
            F.bool_or(event_type.isin(*CUSTOMIZE_EVENTS)).alias("customize"),
            F.bool_or(event_type.isin(*UPGRADE_EVENTS)).alias("upgrade"),
            F.max(F.when(event_type.isin(*SELECT_EVENTS), F.col("instant"))).alias(
                "itemselectedtime"
            ),
            F.max(F.when(event_type.isin(*ADD_TO_CART_EVENTS), F.col("instant"))).alias(
                "addtocarttime"
            ),
            epoch_to_date(F.min("syscosmosts")).alias("received_date"),
        )
    )


def with_behaviour(lines: DataFrame, sessions: DataFrame) -> DataFrame:
    """Join each line to its order's :func:`session_behaviour`. Lines without an item session get default values."""
    duration = F.abs(seconds_between("itemselectedtime", "addtocarttime"))
    session_lookup = as_lookup(sessions.drop("received_date"), SESSION_KEY).selectExpr(
        "*", "true AS is_tracked"
    )
    return (
        lines.selectExpr("*", "itemsessionid IS NOT NULL AS is_tracked")
        .join(session_lookup, [*SESSION_KEY, "is_tracked"], "left")
        .drop("is_tracked")
        .fillna({"customize": False, "upgrade": False})
        .withColumns(
            {
                "asis": F.expr("NOT customize"),
                "totaltime": F.coalesce(duration, F.lit(0)),
            }
        )
    )


def load_lines(warehouse: Warehouse, orders: DataFrame) -> None:
    """Merge the order headers before inserting new lines, so that lines are never orphaned."""
    load_headers(warehouse, orders)
    warehouse[LINES].insert_new(order_lines(orders))


def read_order_lines(warehouse: Warehouse) -> DataFrame:
    """Read the stored order lines, excluding placeholders for abandoned orders."""
    return warehouse[LINES].read().filter(f"itemtype <> '{PLACEHOLDER}'")


def backfill_line_behaviour(
    warehouse: Warehouse, lines: DataFrame, sessions: DataFrame
) -> None:
    """Backfill behaviour columns from ``sessions`` on stored ``lines`` missing a selection or add-to-cart time."""
    enriched_lines = with_behaviour(lines.drop(*BEHAVIOUR_COLUMNS), sessions)
    is_complete = "itemselectedtime IS NOT NULL AND addtocarttime IS NOT NULL"
    warehouse[LINES].update(
        enriched_lines.select(*LINE_KEY, *BEHAVIOUR_COLUMNS),
        policy=MergePolicy(frozen=is_complete),
    )


@job
def fact_order_lines(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load order headers, then load items, combos and combo components into a single order line fact table."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_lines(warehouse, get_orders_from_feeds(Feeds(spark, source_dir)))
    return read_order_lines(warehouse).selectExpr(*ORDER_KEY, *_LINE_COLUMNS)


@job
def fact_line_modifiers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the modifiers purchased with each item. A reload overwrites their names, quantities and prices."""
    table = Warehouse(spark, warehouse_dir)[LINE_MODIFIERS]
    update_columns = (
        "modifiername",
        "modifierquantity",
        "modifierprice",
        "freequantity",
    )
    policy = MergePolicy(
        keep, dict.fromkeys(update_columns, overwrite) | {"syscosmosts": F.greatest}
    )
    table.upsert(
        line_modifiers(get_orders_from_feeds(Feeds(spark, source_dir))), policy
    )
    return table.read().selectExpr(
        *LINE_MODIFIER_KEY, "menuitemid", *update_columns, "orderid", "businessdate"
    )


@job
def attach_line_behaviour(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill behaviour columns on stored lines. Late-arriving events update a line until both timestamps are set."""
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_lines(warehouse, get_orders_from_feeds(feeds))
    backfill_line_behaviour(
        warehouse, read_order_lines(warehouse), session_behaviour(feeds.device_events)
    )
    return read_order_lines(warehouse).select(*LINE_KEY, *BEHAVIOUR_COLUMNS)


@job
def line_behaviour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag lines as customized, upgraded or ordered as is, to measure usage of the customization screens."""
    feeds = Feeds(spark, source_dir)
    enriched_lines = with_behaviour(
        order_lines(kept_documents(feeds.order_docs)),
        session_behaviour(feeds.device_events),
    )
    return enriched_lines.select(*LINE_KEY, *BEHAVIOUR_COLUMNS)
