"""Location profiles with organisation-level metrics for comparison."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trayline.functions.numbers import (
    MONEY_TYPE,
    divide_money,
    money_sum,
    fill_nulls_with_zero,
)
from trayline.functions.text import format_records
from trayline.jobs import job
from trayline.operators.skew import as_lookup
from trayline.sources.warehouse import TableSpec
from trayline.star import StarSchema

LOCATION_STATISTICS = TableSpec("location_statistics", ("locationid",))

POPULAR_RANKS = 20


def popular_items(lines: DataFrame, max_rank: int = POPULAR_RANKS) -> DataFrame:
    """Return each location's ``total_lines`` and ``popular_items``, its top items by line count, including ties."""
    counts = lines.groupBy("locationid", "menuitemid").agg(
        F.count("*").alias("line_count")
    )
    totals = counts.groupBy("locationid").agg(F.sum("line_count").alias("total_lines"))
    # Rank null item ids last and filter them out afterwards, so that both branches reuse the same aggregation.
    rank_window = Window.partitionBy("locationid").orderBy(
        F.isnull("menuitemid"), F.desc("line_count")
    )
    ranked = counts.withColumn("item_rank", F.dense_rank().over(rank_window)).filter(
        f"item_rank <= {max_rank}"
    )
    item_struct = "struct(item_rank, menuitemid, line_count, 100 * line_count / total_lines AS percentage)"
    top_items = F.expr(
        f"sort_array(collect_list({item_struct}) FILTER (WHERE menuitemid IS NOT NULL)) AS popular_items"
    )
    return (
        ranked.join(totals, "locationid")
        .groupBy("locationid", "total_lines")
        .agg(top_items)
    )


def _average_sales(prefix: str) -> Column:
    return divide_money(F.col(f"{prefix}_sales"), F.col(f"{prefix}_priced")).cast(
        MONEY_TYPE
    )


def location_profiles(star: StarSchema) -> DataFrame:
    """Build one profile row per location that belongs to an organisation.

    Each row holds the location's sales and best sellers, and its organisation's sales and loyalty totals.
    """
    sales = star.orders.groupBy("locationid").agg(
        F.count("*").alias("loc_orders"),
        money_sum("ordertotal").alias("loc_sales"),
        F.count("ordertotal").alias("loc_priced"),
        F.min("orderdatelocal").alias("first_order"),
        F.max("orderdatelocal").alias("last_order"),
    )
    owned_sites = star.sites.filter("organizationid IS NOT NULL").select(
        "locationid", "organizationid"
    )
    site_sales = owned_sites.join(sales, "locationid", "left")
    organization_sales = site_sales.groupBy("organizationid").agg(
        F.sum("loc_orders").alias("org_orders"),
        money_sum("loc_sales").alias("org_sales"),
        F.sum("loc_priced").alias("org_priced"),
    )
    loyalty = star.customers.groupBy("organizationid").agg(
        F.count("*").alias("loyalty_customers"),
        F.sum("ordercount").alias("loyalty_orders"),
    )
    organizations = as_lookup(
        organization_sales.join(loyalty, "organizationid", "left"), ["organizationid"]
    )
    location_columns = ("loc_orders", "loc_sales", "loc_average")
    organization_columns = (
        "org_orders",
        "org_sales",
        "org_average",
        "loyalty_customers",
        "loyalty_orders",
    )
    return (
        site_sales.join(popular_items(star.lines), "locationid", "left")
        .join(
            star.settings.select("locationid", "order_type_labels"),
            "locationid",
            "left",
        )
        .join(organizations, "organizationid")
        .withColumns(
            {"loc_average": _average_sales("loc"), "org_average": _average_sales("org")}
        )
        .withColumns(
            fill_nulls_with_zero(
                *location_columns, *organization_columns, "total_lines"
            )
        )
        .select(
            "locationid",
            "organizationid",
            *location_columns,
            "first_order",
            "last_order",
            *organization_columns,
            "total_lines",
            "order_type_labels",
            "popular_items",
        )
    )


@job
def location_statistics(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the location profiles. Best sellers are stored as structs and returned formatted as 'item:count'."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    profiles = star.warehouse[LOCATION_STATISTICS].replace(location_profiles(star))
    return profiles.withColumn(
        "popular_items", format_records("popular_items", "menuitemid", "line_count")
    )
