"""Fact tables for upsell prompts and offer conversions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.menu import LISTINGS
from trayline.dimensions.settings import get_upsell_groups
from trayline.facts.lines import SMART_LEVELS
from trayline.facts.orders import get_order_deliveries
from trayline.functions.text import decode
from trayline.jobs import job
from trayline.operators.merge import MergePolicy, keep, overwrite
from trayline.operators.probing import BatchKeys
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.entities import ORDER_KEY, prompts

PROMPT_KEY = (*ORDER_KEY, "recommendationid")
PROMPTS = TableSpec("fact_prompts", PROMPT_KEY, partition_by=("prompt_date",))
OFFERS = TableSpec("fact_offers", ORDER_KEY, partition_by=("prompt_date",))

UPSELL_LEVELS = {"item": "Item", "order": "Order", **SMART_LEVELS}
UPSELL_TYPES = {
    "Item": "Item Level Upsells",
    "Order": "Order Level Upsells",
    "AI-Item": "Smart Item Upsells",
    "AI-Order": "Smart Order Upsells",
}


def extract_order_prompts(order_docs: DataFrame) -> DataFrame:
    """Return one row per prompt, aggregated across all deliveries of its order.

    ``offered`` comes from the first delivery. ``selected`` comes from the first
    delivery with a selection, falling back to the last delivery.
    """
    usable_ids_expr = "transform(upsellinformation.upsellPrompt, p -> if(p.offeredItems IS NULL, NULL, p.promptId))"
    docs = get_order_deliveries(order_docs).selectExpr(
        "*", f"{usable_ids_expr} AS usable_ids"
    )
    first_converted = F.expr(
        "min_by(outcome, folder) FILTER (WHERE outcome.isconverted)"
    )
    return (
        prompts(
            docs,
            (*ORDER_KEY, "syscosmosts", "bronze_folderpath AS folder", "usable_ids"),
        )
        .filter("array_position(usable_ids, recommendationid) = prompt_position + 1")
        .selectExpr(
            "*",
            "struct(selected, (array_size(selected) > 0) IS TRUE AS isconverted, syscosmosts) AS outcome",
        )
        .groupBy(*PROMPT_KEY)
        .agg(
            F.expr("min_by(struct(prompttime, offered), folder) AS shown"),
            F.coalesce(first_converted, F.max_by("outcome", "folder")).alias("outcome"),
        )
        .selectExpr(
            *PROMPT_KEY,
            "shown.*",
            "outcome.*",
            "CAST(shown.prompttime AS date) AS prompt_date",
        )
    )


def load_prompts(warehouse: Warehouse, order_docs: DataFrame) -> None:
    """Upsert prompts. Only the outcome of an existing prompt is updated, and only until it has converted."""
    outcome_rules = dict.fromkeys(("selected", "isconverted", "syscosmosts"), overwrite)
    warehouse[PROMPTS].upsert(
        extract_order_prompts(order_docs),
        MergePolicy(keep, outcome_rules, frozen="isconverted"),
    )


def _normalize_level(column: str) -> Column:
    return F.coalesce(decode(F.lower(column), UPSELL_LEVELS), column)


def match_offers_to_selections(prompts_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Pair each ``offer`` with every matching ``selection``, or with null if there is none.

    An item offer matches that item, and a category offer matches any item listed in the category.
    An unselected category is dropped if another offer in the same prompt was selected, which
    inflates category conversion rates relative to items.
    """
    candidates_expr = """CASE WHEN startswith(offer.itemId, 'cat-') THEN selected
        ELSE filter(selected, s -> s.itemId = offer.itemId) END"""
    category_items = listings.selectExpr(
        "locationid",
        "categoryid AS offereditem",
        "menuitemid AS selecteditem",
        "true AS is_listed",
    )
    return (
        prompts_df.selectExpr("*", "posexplode(offered) AS (offer_position, offer)")
        .filter("startswith(offer.itemId, 'itm-') OR startswith(offer.itemId, 'cat-')")
        .selectExpr("*", f"explode_outer({candidates_expr}) AS selection")
        .selectExpr(
            "*", "offer.itemId AS offereditem", "selection.itemId AS selecteditem"
        )
        .join(category_items, ["locationid", "offereditem", "selecteditem"], "left")
        .filter("selection IS NULL OR startswith(offereditem, 'itm-') OR is_listed")
        .withColumns(
            {
                "offered_level": _normalize_level("offer.upsellLevel"),
                "selected_level": _normalize_level("selection.upsellLevel"),
            }
        )
    )


def build_offer_rows(
    prompts_df: DataFrame, listings: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return distinct :func:`match_offers_to_selections` rows. The selection's level and group override the offer's."""
    level = F.coalesce("selected_level", "offered_level")
    enriched = match_offers_to_selections(prompts_df, listings).withColumns(
        {
            "upselltype": F.coalesce(decode(level, UPSELL_TYPES), level),
            "upsellgroupid": F.expr(
                "coalesce(selection.upsellGroupId, offer.upsellGroupId)"
            ),
            "quantity": F.expr(
                "if(lower(selection.quantity) = 'true', 1, try_cast(selection.quantity AS int))"
            ),
        }
    )
    offer_columns = (
        *PROMPT_KEY,
        "offereditem",
        "selecteditem",
        "offered_level",
        "selected_level",
        "upselltype",
    )
    return (
        enriched.select(*offer_columns, "upsellgroupid", "quantity", "prompt_date")
        .distinct()
        .join(groups, "upsellgroupid", "left")
        .select(
            *offer_columns,
            "upsellgroupid",
            "upsellgroupname",
            "quantity",
            "prompt_date",
        )
    )


def rebuild_offers(
    warehouse: Warehouse, order_keys: DataFrame, listings: DataFrame, groups: DataFrame
) -> None:
    """Recompute the offers for ``order_keys`` from their stored prompts and replace the existing rows."""
    batch_keys = BatchKeys(order_keys, ORDER_KEY)
    stored_prompts = batch_keys.among(warehouse[PROMPTS].read())
    warehouse[OFFERS].replace_keys(
        batch_keys, build_offer_rows(stored_prompts, listings, groups)
    )


@job
def fact_prompts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the upsell prompts of each order, so that a later version cannot undo a conversion."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_prompts(warehouse, Feeds(spark, source_dir).order_docs)
    item_list_exprs = [
        f"concat_ws(',', {name}.itemId) AS {name}_items"
        for name in ("offered", "selected")
    ]
    return (
        warehouse[PROMPTS]
        .read()
        .selectExpr(
            *PROMPT_KEY, "prompttime", *item_list_exprs, "isconverted", "syscosmosts"
        )
    )


@job
def offer_analysis(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Pair every offer with what the guest selected, for orders that have not been analysed yet."""
    feeds = Feeds(spark, source_dir)
    table = Warehouse(spark, warehouse_dir)[OFFERS]
    listings = LISTINGS.current(feeds.menu_feed)
    groups = get_upsell_groups(feeds.config_feed)
    table.insert_new(
        build_offer_rows(extract_order_prompts(feeds.order_docs), listings, groups)
    )
    return table.read().drop("prompt_date")
