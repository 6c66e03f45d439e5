"""Fact tables for modifier recommendation impressions and guest interactions with modifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.modifiers import GROUP_MODIFIERS, MODIFIER_GROUPS, RULE_KEY
from trayline.facts.lines import line_modifiers
from trayline.facts.orders import (
    CHILD_CONTEXT,
    INFERRED_ACTIONS,
    RECORDED_ACTIONS,
    get_orders_from_feeds,
)
from trayline.functions.numbers import count_non_null_elements
from trayline.jobs import job
from trayline.operators.ranking import first_per_key
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.entities import (
    ORDER_KEY,
    impressions,
    interactions,
    modifier_sessions,
)

IMPRESSION_KEY = (*ORDER_KEY, "menuitemid", "modifierid", "shown_position")
ACTION_KEY = (*ORDER_KEY, *RULE_KEY, "modifier_action", "recorded_at")

IMPRESSIONS = TableSpec(
    "fact_modifier_impressions", IMPRESSION_KEY, partition_by=("businessdate",)
)
MODIFIER_SESSIONS = TableSpec(
    "fact_modifier_sessions", ORDER_KEY, partition_by=("businessdate",)
)
INTERACTIONS = TableSpec(
    "fact_modifier_interactions",
    (*ACTION_KEY, "orderitemid"),
    partition_by=("businessdate",),
)


def extract_modifier_impressions(orders: DataFrame) -> DataFrame:
    """Return one impression per order, item, modifier and position, keeping the first of any duplicates."""
    valid_impressions = impressions(orders, CHILD_CONTEXT).filter(
        "modifierid IS NOT NULL"
    )
    sort_columns = ["impression_position", "recommendation_position"]
    return first_per_key(valid_impressions, IMPRESSION_KEY, sort_columns).drop(
        *sort_columns
    )


def get_recommendation_sessions(orders: DataFrame) -> DataFrame:
    """Return orders that have a modifier impression, with their full impression and interaction arrays."""
    return modifier_sessions(orders, CHILD_CONTEXT).filter(
        count_non_null_elements("impressions") > 0
    )


def extract_recorded_interactions(orders: DataFrame) -> DataFrame:
    """Deduplicate recorded actions and left join them to purchased modifiers. An action can match several."""
    actions = first_per_key(
        interactions(orders, CHILD_CONTEXT), ACTION_KEY, ["interaction_position"]
    )
    join_keys = [*ORDER_KEY, "menuitemid", *RULE_KEY]
    purchased = line_modifiers(orders).selectExpr(
        *join_keys, "itemid AS orderitemid", "modifierquantity", "modifierprice"
    )
    joined = actions.drop("interaction_position").join(purchased, join_keys, "left")
    return joined.selectExpr("*", f"{RECORDED_ACTIONS} AS sourceid")


def with_inferred_action(
    purchased: DataFrame, group_modifiers: DataFrame, groups: DataFrame
) -> DataFrame:
    """Add ``selection_type`` and ``modifier_action`` to purchased modifiers based on the menu's rules.

    Each column is null where the rule is missing or inconclusive.
    """
    is_required_expr = "min_selection >= 1 AND max_selection >= 1"
    selection_type_expr = f"""CASE WHEN is_default THEN 'default'
        WHEN NOT is_default AND min_selection = 0 AND max_selection >= 0 THEN 'optional'
        WHEN NOT is_default AND {is_required_expr} THEN 'required' END"""
    action_expr = f"""CASE WHEN is_default AND {is_required_expr} AND modifierquantity >= 0
            THEN if(modifierquantity = 0, 'removed', 'kept')
        WHEN modifierquantity >= 1 THEN decode(selection_type, 'optional', 'added', 'required', 'selected') END"""
    return (
        purchased.join(
            group_modifiers.select(*RULE_KEY, "is_default"), list(RULE_KEY), "left"
        )
        .join(
            groups.select("modifiergroupid", "min_selection", "max_selection"),
            "modifiergroupid",
            "left",
        )
        .selectExpr("*", f"{selection_type_expr} AS selection_type")
        .selectExpr("*", f"{action_expr} AS modifier_action")
    )


def infer_interactions(
    orders: DataFrame, group_modifiers: DataFrame, groups: DataFrame
) -> DataFrame:
    """Apply :func:`with_inferred_action` to the purchased modifiers of orders with no recorded actions."""
    has_no_actions = (
        count_non_null_elements("upsellinformation.modifierInteractions") == 0
    )
    orders_without_actions = orders.filter(
        F.col("locationid").startswith("loc-") & has_no_actions
    )
    return with_inferred_action(
        line_modifiers(orders_without_actions), group_modifiers, groups
    ).selectExpr(
        *CHILD_CONTEXT,
        *RULE_KEY,
        "itemid AS orderitemid",
        "menuitemid",
        "modifierquantity",
        "modifierprice",
        "selection_type",
        "modifier_action",
        "string(NULL) AS recorded_at",
        f"{INFERRED_ACTIONS} AS sourceid",
    )


def load_impressions(warehouse: Warehouse, orders: DataFrame) -> None:
    """Insert new impressions and the session rows they were extracted from."""
    warehouse.insert_new(
        {
            IMPRESSIONS: extract_modifier_impressions(orders),
            MODIFIER_SESSIONS: get_recommendation_sessions(orders),
        }
    )


def load_inferred_interactions(
    warehouse: Warehouse, orders: DataFrame, modifier_feed: DataFrame
) -> None:
    """Insert inferred interactions for orders with no existing interactions, recorded or inferred."""
    group_modifiers = GROUP_MODIFIERS.current(modifier_feed)
    groups = MODIFIER_GROUPS.current(modifier_feed)
    warehouse[INTERACTIONS].insert_new(
        infer_interactions(orders, group_modifiers, groups), ORDER_KEY
    )


@job
def fact_modifier_impressions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every modifier recommendation shown during an order, with its position, score and outcome."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_impressions(warehouse, get_orders_from_feeds(Feeds(spark, source_dir)))
    impression_columns = (
        "parent_modifier_id",
        "selection_type",
        "nesting_depth",
        "strategy",
        "score",
        "selected",
        "pre_selected",
    )
    order_columns = ("orderid", "businessdate", "orderdatelocal", "frequentcustomerid")
    return (
        warehouse[IMPRESSIONS]
        .read()
        .selectExpr(*IMPRESSION_KEY, *impression_columns, *order_columns)
    )


@job
def fact_modifier_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each order's full recommendation session for replay, and return impression and interaction counts."""
    table = Warehouse(spark, warehouse_dir)[MODIFIER_SESSIONS]
    table.insert_new(
        get_recommendation_sessions(get_orders_from_feeds(Feeds(spark, source_dir)))
    )
    count_columns = [
        count_non_null_elements(f"{name}s").alias(f"{name}_count")
        for name in ("impression", "interaction")
    ]
    return table.read().select(
        *ORDER_KEY, "orderid", "businessdate", "orderdatelocal", *count_columns
    )


@job
def recorded_modifier_interactions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the modifier actions recorded by kiosks, with the final purchased quantity and price."""
    table = Warehouse(spark, warehouse_dir)[INTERACTIONS]
    table.insert_new(
        extract_recorded_interactions(get_orders_from_feeds(Feeds(spark, source_dir)))
    )
    recorded = table.read().filter(f"sourceid = {RECORDED_ACTIONS}")
    return recorded.select(
        *INTERACTIONS.keys,
        "menuitemid",
        "selection_type",
        "modifierquantity",
        "modifierprice",
        "sourceid",
    )


@job
def inferred_modifier_interactions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Infer modifier interactions for kiosks that record no actions, so that all orders can be compared."""
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_inferred_interactions(
        warehouse, get_orders_from_feeds(feeds), feeds.modifier_feed
    )
    inferred = warehouse[INTERACTIONS].read().filter(f"sourceid = {INFERRED_ACTIONS}")
    interaction_columns = (
        "menuitemid",
        "modifierquantity",
        "selection_type",
        "modifier_action",
        "sourceid",
    )
    return inferred.select(*ORDER_KEY, "orderitemid", *RULE_KEY, *interaction_columns)
