"""Menu features: listing attributes and each item's weekly share of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.menu import LISTING_KEY
from trayline.dimensions.organizations import filter_owned_locations
from trayline.functions.numbers import fill_nulls_with_zero
from trayline.functions.times import week_start
from trayline.jobs import job
from trayline.operators.skew import as_lookup
from trayline.reports.ratings import aggregate_survey_ratings
from trayline.session import materialize
from trayline.sources.warehouse import TableSpec
from trayline.star import StarSchema

MENU_FEATURES = TableSpec("menu_features", LISTING_KEY)
WEEKLY_ITEM_SHARE = TableSpec(
    "weekly_item_share",
    ("locationid", "week_start", "menuitemid"),
    partition_by=("week_start",),
)


def build_menu_rows(star: StarSchema) -> DataFrame:
    """Return listings at owned locations, enriched with item attributes and survey ratings."""
    item_cols = (
        "catalogid",
        "menuitemname",
        "entitytype",
        "item_class_type",
        "itemunitprice",
        "calories",
        "is_vegetarian",
        "is_item_active",
        "is_item_deleted",
    )
    items = star.menu_items.select("menuitemid", *item_cols).join(
        aggregate_survey_ratings(star.item_surveys), "menuitemid", "left"
    )
    return (
        star.listings.select(*LISTING_KEY, "categoryname")
        .join(star.sites.filter("organizationid IS NOT NULL"), "locationid")
        .join(as_lookup(items, ["menuitemid"]), "menuitemid")
        .select(
            *LISTING_KEY,
            "organizationid",
            "locationname",
            "categoryname",
            *item_cols,
            "average_rating",
            "rating_count",
        )
    )


def compute_item_shares(star: StarSchema, lines: DataFrame) -> DataFrame:
    """Compute each listed item's weekly share of ``lines`` by location and by organisation.

    Items are included, with or without sales, only from the week they were created, to avoid data leakage.
    """
    weekly_sales = (
        lines.filter("businessdate IS NOT NULL")
        .join(star.categories, ["locationid", "categoryid"], "left_semi")
        .groupBy(
            "locationid", week_start("businessdate").alias("week_start"), "menuitemid"
        )
        .agg(F.count("*").alias("loc_count"))
    )
    counts = materialize(filter_owned_locations(weekly_sales, star.sites))
    org_week_key = ["organizationid", "week_start"]

    def sum_counts(output_col: str, *group_cols: str) -> DataFrame:
        keys = [*org_week_key, *group_cols]
        return as_lookup(
            counts.groupBy(*keys).agg(F.sum("loc_count").alias(output_col)), keys
        )

    totals = sum_counts("loc_total", "locationid").join(
        sum_counts("org_total"), org_week_key
    )
    listed_items = star.listings.select("locationid", "menuitemid").distinct()
    return (
        listed_items.join(
            star.menu_items.select("menuitemid", "item_created_on"), "menuitemid"
        )
        .join(totals, "locationid")
        .filter("CAST(item_created_on AS date) < date_add(week_start, 7)")
        .join(counts.drop("organizationid"), list(WEEKLY_ITEM_SHARE.keys), "left")
        .join(
            sum_counts("org_count", "menuitemid"), [*org_week_key, "menuitemid"], "left"
        )
        .withColumns(fill_nulls_with_zero("loc_count", "org_count"))
        .selectExpr(
            *WEEKLY_ITEM_SHARE.keys,
            "organizationid",
            "loc_count",
            "loc_total",
            "100 * loc_count / loc_total AS loc_pct",
            "org_count",
            "org_total",
            "100 * org_count / org_total AS org_pct",
        )
    )


@job
def menu_features(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of recommendation candidates, with price, nutrition, status and rating."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    return star.warehouse[MENU_FEATURES].replace(build_menu_rows(star))


@job
def weekly_item_share(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    week_of: str | None = None,
) -> DataFrame:
    """Rebuild the weekly item shares for all weeks, or only for the week containing the date ``week_of``."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    table = star.warehouse[WEEKLY_ITEM_SHARE]
    if week_of is None:
        return table.replace(compute_item_shares(star, star.lines))
    monday = week_start(F.lit(week_of).cast("date"))
    lines = star.lines.filter(
        F.col("businessdate").between(monday, F.date_add(monday, 6))
    )
    table.replace_where(F.col("week_start") == monday, compute_item_shares(star, lines))
    return table.read()
