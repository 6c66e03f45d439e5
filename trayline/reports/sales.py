"""Sales reports by organisation and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.kiosks import KIOSK_KEY, get_installed_kiosks
from trayline.facts.lines import LINE_KEY
from trayline.functions.numbers import money_average, money_sum, fill_nulls_with_zero
from trayline.functions.times import in_date_range
from trayline.jobs import job
from trayline.operators.reshape import union_all
from trayline.operators.skew import as_lookup
from trayline.star import StarSchema

_LOCATION_DAY_KEY = ["locationid", "businessdate"]


def compute_monthly_sales(
    orders: DataFrame, lines: DataFrame, menu_items: DataFrame, links: DataFrame
) -> DataFrame:
    """Aggregate orders, sales and guests by local month for each parent organisation of a location.

    Each order line counts as one guest if its menu item is flagged as a single-person meal.
    """
    month = F.expr("trunc(CAST(orderdatelocal AS date), 'month') AS period_start")
    sales = orders.groupBy("locationid", month).agg(
        F.count("*").alias("orders"), F.sum("ordertotal").alias("sales")
    )
    meal_lines = lines.join(menu_items.filter("guest = 1"), "menuitemid", "left_semi")
    guest_counts = meal_lines.groupBy("locationid", month).agg(
        F.count("*").alias("guests")
    )
    return (
        union_all([sales, guest_counts])
        .filter("period_start IS NOT NULL")
        .join(links, "locationid")
        .groupBy("organizationid", "period_start")
        .agg(
            F.sum("orders").alias("transactioncount"),
            money_sum("sales").alias("salestotal"),
            F.sum("guests").alias("guests"),
        )
        .withColumns(fill_nulls_with_zero("salestotal", "guests"))
        .selectExpr(
            "*",
            "double(salestotal) / transactioncount AS avgtransaction",
            "coalesce(try_divide(double(salestotal), guests), 0) AS avgguest",
            "guests / transactioncount AS avgguesttransaction",
        )
    )


def compute_location_totals(orders: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate sales for every location with orders, including locations missing from ``sites``."""
    totals = orders.groupBy("locationid").agg(
        F.count("*").alias("order_count"),
        F.count_distinct("businessdate").alias("trading_days"),
        money_sum("ordertotal").alias("sales_total"),
        money_average("ordertotal").alias("average_ticket"),
        F.min("orderdatelocal").alias("first_order"),
        F.max("orderdatelocal").alias("last_order"),
    )
    return sites.select("locationid", "locationname", "organizationid").join(
        totals, "locationid", "right"
    )


def _compute_daily_order_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*_LOCATION_DAY_KEY).agg(
        F.count("*").alias("total_transactions"),
        F.sum("numberofitems").alias("total_items"),
        F.sum("numberofpayments").alias("total_payments"),
        money_sum("ordersubtotal").alias("total_subtotal"),
        money_sum("ordertotal").alias("total_sales"),
        money_sum("ordertax").alias("total_tax"),
        money_sum("ordertip").alias("total_tip"),
    )


def _compute_daily_line_totals(lines: DataFrame) -> DataFrame:
    upsell_level = F.expr("coalesce(lower(trim(upselllevel)), '')")
    return lines.groupBy(*_LOCATION_DAY_KEY).agg(
        F.sum("itemquantity").alias("total_itemquantity"),
        money_sum(F.expr("itemquantity * itemunitprice")).alias("total_itemprice"),
        F.count_if(upsell_level == "item").alias("upsell_item_count"),
        F.count_if(upsell_level == "order").alias("upsell_order_count"),
        F.count_if(upsell_level == "").alias("upsell_blank_count"),
    )


def compute_daily_totals(
    orders: DataFrame, lines: DataFrame, installed_kiosks: DataFrame
) -> DataFrame:
    """Compute daily totals for each location with a live kiosk, for every day on which any location had orders."""
    live_kiosks = installed_kiosks.filter(
        "is_live AND NOT is_kiosk_deleted AND NOT is_test_kiosk"
    )
    # This array stays small: it grows with the number of dates, not with data volume.
    trading_days = orders.agg(F.collect_set("businessdate")).scalar()
    spine = (
        live_kiosks.select("locationid", "organizationid")
        .distinct()
        .withColumn("days", trading_days)
        .select("locationid", F.explode("days").alias("businessdate"), "organizationid")
    )
    report = spine.join(_compute_daily_order_totals(orders), _LOCATION_DAY_KEY, "left")
    report = report.join(_compute_daily_line_totals(lines), _LOCATION_DAY_KEY, "left")
    return report.withColumns(
        fill_nulls_with_zero(
            *(name for name in report.columns if name not in spine.columns)
        )
    )


def enrich_order_lines(star: StarSchema) -> DataFrame:
    """Enrich each order line with dimension attributes and its location's totals."""
    location_totals = star.orders.groupBy("locationid").agg(
        money_sum("ordertotal").alias("location_total"),
        money_sum("ordertax").alias("location_tax"),
        money_sum("ordertip").alias("location_tip"),
    )
    location_lookup = as_lookup(
        location_totals.join(star.sites, "locationid", "left"), ["locationid"]
    )
    customers = star.customers.selectExpr(
        "frequentcustomerid", "ordercount AS customer_ordercount"
    )
    return (
        star.lines.join(location_lookup, "locationid", "left")
        .join(star.kiosks.select(*KIOSK_KEY, "kioskname"), list(KIOSK_KEY), "left")
        .join(star.categories, ["locationid", "categoryid"], "left")
        .join(
            star.menu_items.select("menuitemid", "menuitemname"), "menuitemid", "left"
        )
        .join(customers, "frequentcustomerid", "left")
        .select(
            *LINE_KEY,
            "orderid",
            "businessdate",
            "ordertotal",
            "locationname",
            "kioskname",
            "categoryname",
            "menuitemname",
            "customer_ordercount",
            "location_total",
            "location_tax",
            "location_tip",
        )
    )


@job
def sales_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    organization: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Report monthly orders, sales, average ticket and guests for owners, resellers and locations."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    period = in_date_range("orderdatelocal", first_day, last_day)
    links = star.tenant_links
    if organization:
        links = links.filter(F.col("organizationid") == organization)
    return compute_monthly_sales(
        star.orders.filter(period), star.lines.filter(period), star.menu_items, links
    )


@job
def location_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each location's sales totals and first and last order times, to identify inactive locations."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    return compute_location_totals(star.orders, star.sites)


@job
def daily_location_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Report sales and upsell counts per live location and trading day. An all-zero row signals a problem."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    period = in_date_range("businessdate", first_day, last_day)
    installed_kiosks = get_installed_kiosks(star.settings, star.kiosks, star.sites)
    return compute_daily_totals(
        star.orders.filter(period), star.lines.filter(period), installed_kiosks
    )


@job
def transaction_detail(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a denormalized table of order lines that analysts can query without joins."""
    return enrich_order_lines(StarSchema(spark, source_dir, warehouse_dir))
