"""Loyalty programme membership and spend reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.numbers import divide_money, money_sum, fill_nulls_with_zero
from trayline.jobs import job
from trayline.star import StarSchema


def compute_lifetime_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each account's kiosk order count and spend across all locations."""
    spend = orders.groupBy("frequentcustomerid").agg(
        F.count("*").alias("kiosk_orders"),
        money_sum("ordertotal").alias("amount_spent"),
        F.max("orderdateutc").alias("last_order_utc"),
    )
    accounts = customers.select("frequentcustomerid", "organizationid", "ordercount")
    return accounts.join(spend, "frequentcustomerid", "left").withColumns(
        fill_nulls_with_zero("kiosk_orders", "amount_spent")
    )


@job
def customer_lifetime_spend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each account's kiosk orders and spend alongside the order count from its loyalty system."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    return compute_lifetime_spend(star.customers, star.orders)


@job
def loyalty_summary(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise each organisation's loyalty programme: active and inactive members, orders and spend."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    totals = (
        compute_lifetime_spend(star.customers, star.orders)
        .groupBy("organizationid")
        .agg(
            F.count("*").alias("total_customers"),
            F.expr("count_if(ordercount > 0) AS active_customers"),
            F.expr("count_if(ordercount = 0) AS inactive_customers"),
            F.sum("ordercount").alias("reported_orders"),
            F.sum("kiosk_orders").alias("kiosk_orders"),
            money_sum("amount_spent").alias("amount_spent"),
        )
    )
    organization_names = star.sites.selectExpr(
        "locationid AS organizationid", "locationname AS organizationname"
    )
    average_spend = divide_money(
        F.col("amount_spent"), F.expr("greatest(reported_orders, 1)")
    )
    return organization_names.join(totals, "organizationid").withColumn(
        "average_spent", average_spend
    )
