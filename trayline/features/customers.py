"""Loyalty customer features: spend, favourite items and offer response."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import filter_owned_locations
from trayline.functions.numbers import divide_money, money_sum, fill_nulls_with_zero
from trayline.functions.text import format_records
from trayline.jobs import job
from trayline.operators.skew import distinct_keys
from trayline.sources.warehouse import TableSpec
from trayline.staging.entities import ORDER_KEY
from trayline.star import StarSchema

CUSTOMER_PROFILES = TableSpec("customer_profiles", ("frequentcustomerid",))

# The profile's array columns and their struct fields. Each array is sorted by its last field, descending.
PROFILE_LISTS = {
    "favourites": ("menuitemid", "line_count"),
    "location_favourites": ("locationid", "menuitemid", "line_count"),
    "offer_history": ("offereditem", "offered", "selected"),
}

_ACCOUNT_KEY = ["frequentcustomerid", "organizationid"]
_HAS_CUSTOMER_ID = "frequentcustomerid IS NOT NULL"


def _collect_per_account(counts: DataFrame, column_name: str) -> DataFrame:
    """Collect counts into a sorted array per account. Its size is bounded by the menu, not by order volume."""
    fields = PROFILE_LISTS[column_name]
    sortable = F.struct(
        F.negative(fields[-1]).alias("order"), F.struct(*fields).alias("record")
    )
    return counts.groupBy(*_ACCOUNT_KEY).agg(
        F.sort_array(F.collect_list(sortable))["record"].alias(column_name)
    )


def _count_purchased_items(star: StarSchema) -> DataFrame:
    grouped_lines = star.lines.filter(_HAS_CUSTOMER_ID).groupBy(
        "frequentcustomerid", "locationid", "menuitemid"
    )
    counts = grouped_lines.agg(F.count("*").alias("line_count"))
    return filter_owned_locations(counts, star.sites).join(
        star.menu_items, "menuitemid", "left_semi"
    )


def _count_offered_items(star: StarSchema, orders: DataFrame) -> DataFrame:
    return (
        star.offers.join(orders.select(*ORDER_KEY, *_ACCOUNT_KEY), list(ORDER_KEY))
        .groupBy(*_ACCOUNT_KEY, "offereditem")
        .agg(F.count("*").alias("offered"), F.count("selecteditem").alias("selected"))
        .join(
            star.menu_items.selectExpr("menuitemid AS offereditem"),
            "offereditem",
            "left_semi",
        )
    )


def profile_rows(star: StarSchema) -> DataFrame:
    """Build one profile per account from its orders at owned locations, skipping organisations that own none."""
    orders = filter_owned_locations(star.orders.filter(_HAS_CUSTOMER_ID), star.sites)
    location_counts = _count_purchased_items(star)
    item_counts = location_counts.groupBy(*_ACCOUNT_KEY, "menuitemid").agg(
        F.sum("line_count").alias("line_count")
    )
    spend = orders.groupBy(*_ACCOUNT_KEY).agg(
        F.count("*").alias("lifetime_orders"),
        money_sum("ordertotal").alias("amountspent"),
    )
    return (
        star.customers.select(*_ACCOUNT_KEY, "ordercount")
        .join(distinct_keys(star.sites, ["organizationid"]), "organizationid")
        .join(spend, _ACCOUNT_KEY, "left")
        .withColumns(fill_nulls_with_zero("lifetime_orders", "amountspent"))
        .withColumn(
            "avg_amount_spent",
            divide_money(F.col("amountspent"), F.expr("greatest(ordercount, 1)")),
        )
        .join(_collect_per_account(item_counts, "favourites"), _ACCOUNT_KEY, "left")
        .join(
            _collect_per_account(location_counts, "location_favourites"),
            _ACCOUNT_KEY,
            "left",
        )
        .join(
            _collect_per_account(_count_offered_items(star, orders), "offer_history"),
            _ACCOUNT_KEY,
            "left",
        )
        .drop("ordercount")
    )


@job
def customer_profiles(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the kiosk personalisation profiles. Lists are stored as struct arrays and returned as strings."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    profiles = star.warehouse[CUSTOMER_PROFILES].replace(profile_rows(star))
    return profiles.withColumns(
        {name: format_records(name, *fields) for name, fields in PROFILE_LISTS.items()}
    )
