"""Modifier and modifier group dimensions, and the bridge linking them to menu items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.members import FeedDimension
from trayline.dimensions.menu import MENU_ITEMS
from trayline.jobs import job
from trayline.operators.graph import breadth_first_search
from trayline.operators.ranking import first_per_key
from trayline.operators.reshape import unnest
from trayline.operators.skew import salted_join
from trayline.session import map_concurrently, materialize, materialize_all
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse

RULE_KEY = ("modifiergroupid", "modifierid")

MODIFIER_GROUPS = FeedDimension(
    TableSpec("dim_modifier_group", ("modifiergroupid",)),
    feed="modifier_feed",
    attributes=("modifiergroupname", "min_selection", "max_selection"),
    version=("modified_on", "modifierid"),
)
MODIFIERS = FeedDimension(
    TableSpec("dim_modifier", ("modifierid",)),
    feed="modifier_feed",
    attributes=("modifiername", "price", "classification"),
    unstamped=("is_modifier_active", "is_modifier_deleted"),
    version=("modified_on", "modifiergroupid"),
)
GROUP_MODIFIERS = FeedDimension(
    TableSpec("dim_group_modifier", RULE_KEY),
    feed="modifier_feed",
    attributes=("is_default",),
    unstamped=("catalogid", "nested_group_id"),
    version=("modified_on",),
)
ITEM_MODIFIER_BRIDGE = TableSpec("dim_item_modifier", ("menuitemid", *RULE_KEY))

IS_OFFERED = "is_modifier_active AND NOT is_modifier_deleted"

_RULE_DIMENSIONS = (GROUP_MODIFIERS, MODIFIER_GROUPS, MODIFIERS)


def modifier_rules(
    bridge_df: DataFrame, groups_df: DataFrame, modifiers_df: DataFrame
) -> DataFrame:
    """Join each group-modifier pair to the group's selection limits and the modifier's name, price and status."""
    bridge_cols = ("catalogid", "is_default", "nested_group_id")
    group_cols = MODIFIER_GROUPS.attributes
    modifier_cols = (*MODIFIERS.attributes, *MODIFIERS.unstamped)
    return (
        bridge_df.select(*RULE_KEY, *bridge_cols)
        .join(groups_df.select("modifiergroupid", *group_cols), "modifiergroupid")
        .join(modifiers_df.select("modifierid", *modifier_cols), "modifierid")
        .select(*RULE_KEY, *bridge_cols, *group_cols, *modifier_cols)
    )


def get_current_rules(modifier_feed_df: DataFrame) -> DataFrame:
    """Build :func:`modifier_rules` directly from the latest feed rows."""
    return modifier_rules(
        *(dimension.current(modifier_feed_df) for dimension in _RULE_DIMENSIONS)
    )


def get_item_modifier_groups(menu_items_df: DataFrame) -> DataFrame:
    """Return one row per item and modifier group, keeping the selection limits of the first link."""
    links_df = unnest(menu_items_df, "modifiergroups", "link").selectExpr(
        "menuitemid",
        "catalogid",
        "link.modifiergroupid",
        "link.min_selection AS item_min_selection",
        "link.max_selection AS item_max_selection",
        "link_position",
    )
    return first_per_key(
        links_df, ["menuitemid", "modifiergroupid"], ["link_position"]
    ).drop("link_position")


def item_modifiers(menu_items_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """The modifiers in each item's own groups, with their rules. Groups of other catalogs do not apply."""
    return salted_join(
        get_item_modifier_groups(menu_items_df),
        rules_df,
        ["catalogid", "modifiergroupid"],
    )


def find_reachable_modifiers(
    menu_items_df: DataFrame, rules_df: DataFrame
) -> DataFrame:
    """Return every modifier reachable from each item through nested groups, with its minimum depth.

    Many items share the same groups, so the search runs on groups and is then joined back to items.
    """
    active_rules_df, roots_df = materialize_all(
        rules_df.filter(IS_OFFERED).select("catalogid", *RULE_KEY, "nested_group_id"),
        get_item_modifier_groups(menu_items_df).selectExpr(
            "menuitemid", "catalogid", "modifiergroupid AS root"
        ),
    )
    edges_df = active_rules_df.filter("nested_group_id IS NOT NULL").selectExpr(
        "catalogid",
        "modifiergroupid AS node",
        "nested_group_id AS target",
        "modifierid AS label",
    )
    reachable_groups_df = (
        roots_df.join(
            breadth_first_search(roots_df, edges_df, scope=["catalogid"]),
            ["catalogid", "root"],
        )
        .groupBy("menuitemid", "catalogid", F.col("node").alias("modifiergroupid"))
        .agg(F.expr("min(struct(depth, label)) AS path"))
    )
    return salted_join(
        materialize(reachable_groups_df),
        active_rules_df,
        ["catalogid", "modifiergroupid"],
    ).selectExpr(
        "menuitemid",
        *RULE_KEY,
        "path.depth AS nesting_depth",
        "path.label AS parent_modifier_id"
    )


@job
def dim_modifier_rules(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the modifier, group and bridge dimensions, and return the rule for each modifier in each group."""
    feed_df = Feeds(spark, source_dir).modifier_feed
    warehouse = Warehouse(spark, warehouse_dir)
    return modifier_rules(
        *map_concurrently(
            spark,
            lambda dimension: dimension.merge(warehouse, feed_df),
            _RULE_DIMENSIONS,
        )
    )


@job
def item_modifier_bridge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the item-modifier bridge table, flagging each item's default modifiers."""
    feeds = Feeds(spark, source_dir)
    bridge_df = item_modifiers(
        MENU_ITEMS.current(feeds.menu_feed), get_current_rules(feeds.modifier_feed)
    )
    stored_df = Warehouse(spark, warehouse_dir)[ITEM_MODIFIER_BRIDGE].replace(bridge_df)
    attribute_cols = (
        "catalogid",
        "item_min_selection",
        "item_max_selection",
        "is_default",
    )
    return stored_df.select(*ITEM_MODIFIER_BRIDGE.keys, *attribute_cols)


@job
def nested_modifier_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the transitive closure of each item's modifiers, handling arbitrary nesting depth and cycles."""
    feeds = Feeds(spark, source_dir)
    return find_reachable_modifiers(
        MENU_ITEMS.current(feeds.menu_feed), get_current_rules(feeds.modifier_feed)
    )
