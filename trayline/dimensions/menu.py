"""Catalog, category and menu item dimensions.

A *listing* is an item in a category at a location. A *menu item* is the item itself, which has
the same attributes wherever it is listed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.members import FeedDimension
from trayline.dimensions.organizations import locations, filter_owned_locations
from trayline.functions.text import decode
from trayline.jobs import job
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse

LISTING_KEY = ("locationid", "categoryid", "menuitemid")

CATALOGS = FeedDimension(
    TableSpec("dim_catalog", ("catalogid",)),
    feed="menu_feed",
    attributes=("catalogname",),
    version=("mapping_modified_on", *LISTING_KEY),
)
CATEGORIES = FeedDimension(
    TableSpec("dim_category", ("locationid", "categoryid")),
    feed="menu_feed",
    attributes=("categoryname",),
    version=("mapping_modified_on", "menuitemid"),
    surrogate="category_key",
)
LISTINGS = FeedDimension(
    TableSpec("dim_category_hierarchy", LISTING_KEY),
    feed="menu_feed",
    attributes=("catalogid", "categoryname", "menuitemname"),
    version=("mapping_modified_on",),
)
MENU_ITEMS = FeedDimension(
    TableSpec("dim_menu_item", ("menuitemid",)),
    feed="menu_feed",
    attributes=(
        "catalogid",
        "menuitemname",
        "entitytype",
        "item_class_type",
        "itemunitprice",
        "calories",
        "is_item_active",
        "is_item_deleted",
    ),
    version=("item_modified_on", "mapping_modified_on", "locationid", "categoryid"),
    surrogate="item_key",
)

IS_SELLABLE = "is_item_active AND NOT is_item_deleted"

ITEM_CLASSES = {
    0: "Undefined",
    1: "Main",
    2: "Side",
    3: "Drink",
    4: "Dessert",
    5: "Meal",
    6: "Other",
}

# (item class, category name patterns) in order of precedence; * is a wildcard.
CLASS_RULES = (
    (3, ("beverage",)),
    (6, ("sauce", "extra")),
    (2, ("fixin",)),
    (4, ("sweet",)),
    (
        5,
        (
            "biscuit*meal",
            "boneless*chicken",
            "family*meal",
            "dinner",
            "tender*platter",
            "kid*meal",
        ),
    ),
    (
        1,
        (
            "limited*time*menu",
            "bo*favorites",
            "sandwich",
            "biscuits",
            "individual",
            "regional*favorites",
            "salad",
        ),
    ),
)


def get_location_catalogs(listings_df: DataFrame) -> DataFrame:
    """Return the distinct catalogs that each location lists items from."""
    return (
        listings_df.filter("catalogid IS NOT NULL")
        .select("locationid", "catalogid")
        .distinct()
    )


def get_sellable_menu(
    listings_df: DataFrame, menu_items_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Return each organisation's active items and combos, deduplicated per catalog and category name."""
    sellable_df = menu_items_df.filter(
        f"{IS_SELLABLE} AND entitytype IN ('Item', 'Combo')"
    )
    item_attrs_df = sellable_df.selectExpr(
        "catalogid", "menuitemid", "entitytype AS item_type", "menuitemname", "calories"
    )
    org_listings_df = (
        filter_owned_locations(listings_df, locations_df)
        .select("organizationid", "catalogid", "categoryname", "menuitemid")
        .distinct()
    )
    return org_listings_df.join(item_attrs_df, ["catalogid", "menuitemid"]).select(
        *org_listings_df.columns, *item_attrs_df.columns[2:]
    )


def classify_listings(
    listings_df: DataFrame, rules: Sequence[tuple[int, Sequence[str]]] = CLASS_RULES
) -> DataFrame:
    """Assign each listing the class of the first rule matching its category name, or null if none matches."""
    category_name = F.lower("categoryname")
    class_type = F.when(F.expr("coalesce(categoryname, '') = ''"), 0)
    for code, patterns in rules:
        for pattern in patterns:
            class_type = class_type.when(
                category_name.like(f"%{pattern.replace('*', '%')}%"), code
            )
    classified_df = listings_df.select(
        *LISTING_KEY, "categoryname", class_type.alias("item_class_type")
    )
    return classified_df.withColumn(
        "item_class", decode("item_class_type", ITEM_CLASSES)
    )


@job
def dim_catalog(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally merge catalogs, setting ``updated_at`` on those that were renamed."""
    return CATALOGS.refresh(Warehouse(spark, warehouse_dir), Feeds(spark, source_dir))


@job
def dim_category(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally merge each location's menu categories, including empty ones, with stable surrogate keys."""
    return CATEGORIES.refresh(Warehouse(spark, warehouse_dir), Feeds(spark, source_dir))


@job
def dim_category_hierarchy(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the listings that map items to categories and catalogs."""
    return LISTINGS.refresh(Warehouse(spark, warehouse_dir), Feeds(spark, source_dir))


@job
def dim_menu_item(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally merge menu items with stable surrogate keys, retaining discontinued items for historical orders."""
    return MENU_ITEMS.refresh(Warehouse(spark, warehouse_dir), Feeds(spark, source_dir))


@job
def flatten_menu(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each organisation's sellable items by catalog and category, deduplicating shared catalogs."""
    feeds = Feeds(spark, source_dir)
    listings_df = LISTINGS.current(feeds.menu_feed)
    menu_items_df = MENU_ITEMS.current(feeds.menu_feed)
    return get_sellable_menu(listings_df, menu_items_df, locations(feeds.org_feed))


@job
def classify_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify items as mains, sides, drinks, desserts or meals by category name, for menus without item classes."""
    return classify_listings(LISTINGS.current(Feeds(spark, source_dir).menu_feed))
