"""Upsell revenue and offer conversion reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import with_organization_id
from trayline.facts.lines import LINE_KEY
from trayline.features.modifiers import join_known_menu
from trayline.functions.numbers import MONEY_TOTAL_TYPE, money_sum, fill_nulls_with_zero
from trayline.functions.times import in_date_range
from trayline.jobs import job
from trayline.operators.ranking import first_per_key
from trayline.staging.entities import ORDER_KEY
from trayline.star import StarSchema


def build_monthly_scorecard(
    orders: DataFrame, lines: DataFrame, menu_modifiers: DataFrame
) -> DataFrame:
    """Compute monthly gross, upsell and paid-modifier revenue for the locations in ``menu_modifiers``."""
    join_key = ["locationid", "period_start"]
    month = F.trunc("businessdate", "month").alias("period_start")
    sales = (
        orders.filter("businessdate IS NOT NULL")
        .groupBy("locationid", month)
        .agg(
            F.count("*").alias("total_transactions"),
            money_sum("ordersubtotal").alias("gross_sales"),
        )
    )
    upsell_totals = (
        lines.filter("upselllevel IS NOT NULL")
        .groupBy("locationid", month)
        .agg(money_sum(F.expr("itemquantity * itemunitprice")).alias("upsell_total"))
    )
    premiums = menu_modifiers.groupBy("locationid", "organizationid", month).agg(
        money_sum(
            F.expr("if(modifierprice > 0, modifierquantity * modifierprice, NULL)")
        ).alias("premium")
    )
    # Build a small month-to-premium map per location, so one modifier scan both filters locations and supplies totals.
    entries = F.expr(
        "collect_list(struct(period_start, premium)) FILTER (WHERE period_start IS NOT NULL)"
    )
    premium_lookup = premiums.groupBy("locationid", "organizationid").agg(
        F.map_from_entries(entries).alias("premiums")
    )
    amount_cols = ("gross_sales", "upsell_total", "premium_modifier_total")
    return (
        sales.join(upsell_totals, join_key, "left")
        .join(premium_lookup, "locationid")
        .withColumn(
            "premium_modifier_total", F.try_element_at("premiums", "period_start")
        )
        .withColumns(fill_nulls_with_zero(*amount_cols))
        .select(*join_key, "organizationid", "total_transactions", *amount_cols)
        .withColumn(
            "total_upsell_plus_premium",
            F.expr("upsell_total + premium_modifier_total").cast(MONEY_TOTAL_TYPE),
        )
    )


def count_offer_outcomes(offers: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Count offers and selections for each item or category, and compute the conversion rate."""
    counts = offers.groupBy("offereditem").agg(
        F.count("*").alias("times_offered"),
        F.count("selecteditem").alias("times_selected"),
        F.sum("quantity").alias("quantity_selected"),
    )
    names = menu_items.selectExpr("menuitemid AS offereditem", "menuitemname")
    return names.join(counts, "offereditem", "right").selectExpr(
        "*", "times_selected / times_offered AS conversion"
    )


@job
def upsell_scorecard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Report how much upsells and paid modifiers add to monthly sales at each location that sells modifiers."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    period = in_date_range("businessdate", first_day, last_day)
    menu_modifiers = join_known_menu(star.line_modifiers.filter(period), star)
    return build_monthly_scorecard(
        star.orders.filter(period), star.lines.filter(period), menu_modifiers
    )


@job
def offer_conversion(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the conversion rate of each offered item or category, to help decide which offers to keep."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    return count_offer_outcomes(star.offers, star.menu_items)


def get_upsold_lines(
    lines: DataFrame, offers: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return lines with an upsell level, left-joined to the first accepted offer for the same order and item."""
    sort_cols = ("recommendationid", "offereditem", "upselltype", "upsellgroupid")
    join_key = [*ORDER_KEY, "menuitemid"]
    accepted_offers = offers.filter("selecteditem IS NOT NULL").withColumnRenamed(
        "selecteditem", "menuitemid"
    )
    first_offers = first_per_key(
        accepted_offers, join_key, [F.asc_nulls_last(name) for name in sort_cols]
    )
    attributed_lines = lines.filter("upselllevel IS NOT NULL").join(
        first_offers, join_key, "left"
    )
    return with_organization_id(attributed_lines, sites).selectExpr(
        *LINE_KEY,
        "organizationid",
        "businessdate",
        "menuitemid",
        "upselllevel",
        "upsellpromptitemid",
        *sort_cols,
        "upsellgroupname",
        f"CAST(itemquantity * itemunitprice AS {MONEY_TOTAL_TYPE}) AS revenue",
    )


@job
def upsell_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Attribute each upsold line's revenue to its prompt, offer and upsell group, without double counting."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    return get_upsold_lines(star.lines, star.offers, star.sites)
