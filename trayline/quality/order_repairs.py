"""Repairs for missing ids, missing dates and incorrect upsell levels in stored order facts."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import (
    get_current_org_units,
    is_feature_enabled,
    locations,
    with_timezone,
)
from trayline.dimensions.settings import get_upsell_groups
from trayline.facts.lines import LINE_MODIFIERS, LINES
from trayline.facts.orders import ORDERS, fill_header_fields
from trayline.facts.upsells import OFFERS, PROMPT_KEY, PROMPTS, rebuild_offers
from trayline.functions.numbers import fill_nulls_with_zero
from trayline.functions.text import decode
from trayline.jobs import job
from trayline.session import map_concurrently, materialize, run_concurrently
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import Table, TableSpec, Warehouse
from trayline.staging.entities import ORDER_KEY
from trayline.star import StarSchema

INHERITED_COLUMNS = ("orderid", "orderdatelocal", "dateid", "businessdate")

# Maps the incorrect levels kiosks recorded while smart upsells were enabled to the correct ones.
SMART_UPSELL_LEVEL_MAPPING = {
    "AI": "AI-Order",
    "AIOrder": "AI-Order",
    "Item": "AI-Item",
    "AIItem": "AI-Item",
}

_PROMPT_ARRAY_COLUMNS = ("offered", "selected")


def propagate_parent_columns(
    child_table: Table,
    parent_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Copy ``columns`` from ``parent_df`` to the child rows that differ and return ``changed_rows`` per parent."""
    struct_expr = f"struct({', '.join(columns)})"
    updates = materialize(
        child_table.read()
        .join(parent_df.selectExpr(*keys, f"{struct_expr} AS parent"), list(keys))
        .filter(f"NOT {struct_expr} <=> parent")
        .groupBy(*keys, "parent")
        .agg(F.count("*").alias("changed_rows"))
    )
    child_table.update(updates.select(*keys, "parent.*"), keys)
    return updates.drop("parent")


@job
def repair_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Backfill order ids, local times and business dates in stored headers and in their lines and modifiers.

    Valid values are preserved, so the repair is idempotent and resumable. Returns a change summary per order.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    locations_df = locations(Feeds(spark, source_dir).org_feed)
    before_df = warehouse[ORDERS].read()
    repaired_df = materialize(
        fill_header_fields(before_df, locations_df).select(
            *ORDER_KEY, *INHERITED_COLUMNS
        )
    )

    def repair_table(spec: TableSpec) -> DataFrame:
        return propagate_parent_columns(
            warehouse[spec], repaired_df, ORDER_KEY, INHERITED_COLUMNS
        )

    _, line_counts, modifier_counts = map_concurrently(
        spark, repair_table, [ORDERS, LINES, LINE_MODIFIERS]
    )
    old_values = before_df.selectExpr(
        *ORDER_KEY, "orderid AS old_orderid", "businessdate AS old_businessdate"
    )
    comparison_df = (
        warehouse[ORDERS]
        .read()
        .join(old_values, list(ORDER_KEY))
        .join(
            line_counts.withColumnRenamed("changed_rows", "lines_repaired"),
            list(ORDER_KEY),
            "left",
        )
        .join(
            modifier_counts.withColumnRenamed("changed_rows", "modifiers_repaired"),
            list(ORDER_KEY),
            "left",
        )
        .withColumns(fill_nulls_with_zero("lines_repaired", "modifiers_repaired"))
    )
    return with_timezone(comparison_df, locations_df).selectExpr(
        *ORDER_KEY,
        "old_orderid",
        *INHERITED_COLUMNS,
        "old_businessdate IS NULL AND businessdate IS NOT NULL AS businessdate_filled",
        "zone IS NULL AS default_zone_used",
        "lines_repaired",
        "modifiers_repaired",
    )


def get_smart_upsell_orders(
    star: StarSchema, first_day: str, end_day: str
) -> DataFrame:
    """Return the keys of orders in ``[first_day, end_day)`` at locations with smart upsells enabled."""
    enabled_locations = (
        get_current_org_units(star.feeds.org_feed)
        .filter(is_feature_enabled("smart_upsells"))
        .selectExpr("id AS locationid")
    )
    business_date = F.col("businessdate")
    orders = star.orders.filter(
        (business_date >= first_day) & (business_date < end_day)
    )
    return orders.join(enabled_locations, "locationid", "left_semi").select(*ORDER_KEY)


def _rewrite_in_scope(
    table: Table, scope: DataFrame, columns: Mapping[str, Column]
) -> None:
    def apply_updates(df: DataFrame) -> DataFrame:
        flagged_df = df.join(
            scope.selectExpr("*", "true AS in_scope"), list(ORDER_KEY), "left"
        )
        updates = {
            name: F.when(F.col("in_scope"), value).otherwise(F.col(name))
            for name, value in columns.items()
        }
        return flagged_df.withColumns(updates).drop("in_scope")

    table.rewrite(
        lambda df: df.join(scope, list(ORDER_KEY), "left_semi"), apply_updates
    )


def remap_upsell_levels(
    star: StarSchema, scope: DataFrame, mapping: Mapping[str, str]
) -> None:
    """Remap the upsell levels in the stored prompts and lines of the orders in ``scope``, and rebuild their offers."""
    warehouse = star.warehouse

    def remap_level(level: Column) -> Column:
        return F.coalesce(decode(level, mapping), level)

    def remap_entry(entry: Column) -> Column:
        return entry.withField("upsellLevel", remap_level(entry["upsellLevel"]))

    def relabel_prompts() -> None:
        _rewrite_in_scope(
            warehouse[PROMPTS],
            scope,
            {name: F.transform(name, remap_entry) for name in _PROMPT_ARRAY_COLUMNS},
        )
        rebuild_offers(
            warehouse, scope, star.listings, get_upsell_groups(star.feeds.config_feed)
        )

    relabel_lines = partial(
        _rewrite_in_scope,
        warehouse[LINES],
        scope,
        {"upselllevel": remap_level(F.col("upselllevel"))},
    )
    run_concurrently(star.spark, [relabel_prompts, relabel_lines])


def compare_upsell_levels(
    before_df: DataFrame, after_df: DataFrame, scope: DataFrame
) -> DataFrame:
    """Return each offered and selected item with its old and new upsell level from two prompt table snapshots."""
    old_levels = before_df.selectExpr(
        *PROMPT_KEY,
        *(f"{name}.upsellLevel AS old_{name}" for name in _PROMPT_ARRAY_COLUMNS),
    )
    stack_args = ", ".join(
        f"'{name}', {name}.itemId, old_{name}, {name}.upsellLevel"
        for name in _PROMPT_ARRAY_COLUMNS
    )
    return (
        after_df.join(old_levels, list(PROMPT_KEY))
        .join(scope.selectExpr("*", "true AS in_scope"), list(ORDER_KEY), "left")
        .selectExpr(
            "*",
            f"stack({len(_PROMPT_ARRAY_COLUMNS)}, {stack_args}) AS (list_name, items, old_levels, new_levels)",
        )
        .selectExpr("*", "posexplode(items) AS (position, itemid)")
        .selectExpr(
            *PROMPT_KEY,
            "list_name",
            "position + 1 AS list_position",
            "itemid",
            "old_levels[position] AS old_level",
            "new_levels[position] AS new_level",
            "in_scope IS TRUE AS in_scope",
        )
    )


@job
def relabel_upsells(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: str = "2026-03-01",
    end_day: str = "2026-03-11",
) -> DataFrame:
    """Reattribute offers that kiosks mislabelled in a date range to smart upsells, and return the old and new levels.

    Prompts, lines and offers that are not stored yet are loaded first.
    """
    star = StarSchema(spark, source_dir, warehouse_dir)
    warehouse = star.warehouse
    warehouse.insert_new(
        {PROMPTS: star.prompts, LINES: star.lines, OFFERS: star.offers}
    )
    scope = materialize(get_smart_upsell_orders(star, first_day, end_day))
    before_df = warehouse[PROMPTS].read()
    remap_upsell_levels(star, scope, SMART_UPSELL_LEVEL_MAPPING)
    return compare_upsell_levels(before_df, warehouse[PROMPTS].read(), scope)
