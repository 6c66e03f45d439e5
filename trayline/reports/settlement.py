"""Daily settlement of payments and refunds by payment provider."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import with_timezone
from trayline.functions.numbers import MONEY_TOTAL_TYPE, money_sum, fill_nulls_with_zero
from trayline.functions.times import to_local_time
from trayline.jobs import job
from trayline.operators.ranking import first_per_key
from trayline.operators.reshape import union_all
from trayline.operators.skew import as_lookup
from trayline.star import StarSchema

_TENDER_COLUMNS = ("paymentintegrationlabel", "paymentmethod")
_REFUND_JOIN_KEY = ["locationid", "orderid", "paymentid"]


def compute_daily_settlement(
    payments: DataFrame, refunds: DataFrame, sites: DataFrame
) -> DataFrame:
    """Sum payments and refunds by local date and tender. Refunds use their own date and their payment's tender."""
    tenders = first_per_key(payments, _REFUND_JOIN_KEY, ["transactionheaderid"])
    tenders = as_lookup(
        tenders.selectExpr(*_REFUND_JOIN_KEY, *_TENDER_COLUMNS, "true AS is_matched"),
        _REFUND_JOIN_KEY,
    )
    inflows = payments.selectExpr(
        "locationid",
        *_TENDER_COLUMNS,
        "orderdateutc AS moved_at",
        "paymentamt",
        "false AS is_refund",
    )
    outflows = refunds.join(tenders, _REFUND_JOIN_KEY, "left").selectExpr(
        "locationid",
        *_TENDER_COLUMNS,
        "refunded_at AS moved_at",
        "refundamount",
        "true AS is_refund",
        "is_matched",
    )
    return (
        with_timezone(union_all([inflows, outflows]), sites)
        .groupBy(
            "locationid",
            to_local_time("moved_at").cast("date").alias("settlement_date"),
            *_TENDER_COLUMNS,
        )
        .agg(
            F.expr("count_if(NOT is_refund) AS payment_count"),
            money_sum("paymentamt").alias("paid_amount"),
            F.count_if("is_refund").alias("refund_count"),
            money_sum("refundamount").alias("refunded_amount"),
            F.expr("count_if(is_refund AND is_matched IS NULL) AS unmatched_refunds"),
        )
        .withColumns(fill_nulls_with_zero("paid_amount", "refunded_amount"))
        .selectExpr(
            "*",
            f"CAST(paid_amount - refunded_amount AS {MONEY_TOTAL_TYPE}) AS net_amount",
        )
    )


@job
def payment_settlement(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report paid, refunded and net amounts by location, local date, provider and method, to reconcile payouts."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    return compute_daily_settlement(star.payments, star.refunds, star.sites)
