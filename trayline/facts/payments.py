"""Payments, refunds, and the order payment status derived from them."""

from pyspark.sql import DataFrame, SparkSession

from trayline.facts.orders import (
    CHILD_CONTEXT,
    ORDERS,
    PAID_STATUS_EXPR,
    get_orders_from_feeds,
    load_headers,
)
from trayline.jobs import job
from trayline.operators.probing import BatchKeys, concerning
from trayline.operators.ranking import first_per_key, latest_per_key
from trayline.operators.skew import as_lookup, distinct_keys
from trayline.session import materialize
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.entities import (
    IS_REFUND,
    ORDER_KEY,
    with_order_identifiers,
    payments,
    refunds,
)

PAYMENTS = TableSpec(
    "fact_payments",
    (*ORDER_KEY, "paymentid"),
    partition_by=("businessdate",),
    stamped=True,
)
REFUNDS = TableSpec("fact_refunds", ORDER_KEY, stamped=True)
REFUND_DELIVERIES = TableSpec("refund_deliveries", (*ORDER_KEY, "bronze_folderpath"))

_REFUND_JOIN_KEY = ["locationid", "orderid"]


def extract_order_payments(orders: DataFrame) -> DataFrame:
    """Return each order's payments regardless of status, keeping the first row per payment id."""
    return first_per_key(
        payments(orders, CHILD_CONTEXT), PAYMENTS.keys, ["payment_position"]
    ).drop("payment_position")


def refund_deliveries(order_docs: DataFrame) -> DataFrame:
    """Return the distinct deliveries of refund documents."""
    context_columns = (
        *REFUND_DELIVERIES.keys,
        "orderid",
        "orderdateutc AS refunded_at",
        "syscosmosts",
    )
    return refunds(
        with_order_identifiers(order_docs.filter(IS_REFUND)), context_columns
    ).distinct()


def get_paid_order_refunds(deliveries: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the latest version of each refund, if its order id matches a paid order."""
    latest = latest_per_key(deliveries, ORDER_KEY, ["syscosmosts", "bronze_folderpath"])
    paid_order_keys = distinct_keys(
        headers.filter("numberofpayments > 0"), _REFUND_JOIN_KEY
    )
    return latest.join(paid_order_keys, _REFUND_JOIN_KEY, "left_semi")


def derive_refund_statuses(valid_refunds: DataFrame) -> DataFrame:
    """Derive ``order_paymentstatus`` for each refunded order id from its latest refund."""
    latest = latest_per_key(
        valid_refunds, _REFUND_JOIN_KEY, ["refunded_at", "transactionheaderid"]
    )
    return as_lookup(latest, _REFUND_JOIN_KEY).selectExpr(
        *_REFUND_JOIN_KEY,
        "if(lower(refundtype) = 'fullrefund', 'Fully refunded', 'Partially refunded') AS order_paymentstatus",
    )


def find_status_changes(headers: DataFrame, valid_refunds: DataFrame) -> DataFrame:
    """Return the key and corrected ``paymentstatus`` of headers whose status is inconsistent with their refunds."""
    status_expr = f"coalesce(order_paymentstatus, {PAID_STATUS_EXPR})"
    joined = headers.join(
        derive_refund_statuses(valid_refunds), _REFUND_JOIN_KEY, "left"
    )
    return joined.filter(f"NOT paymentstatus <=> {status_expr}").selectExpr(
        *ORDER_KEY, f"{status_expr} AS paymentstatus"
    )


def load_refunds(
    warehouse: Warehouse, order_docs: DataFrame, loaded_headers: DataFrame
) -> DataFrame:
    """Insert new refunds for stored orders, update those orders' statuses, and return the matched refunds.

    Every delivery is stored, so a refund that arrives before its order is applied once the order arrives. Only
    order ids in ``loaded_headers`` or referenced by any version of an incoming refund are evaluated.
    """
    table = warehouse[REFUND_DELIVERIES]
    incoming = refund_deliveries(order_docs)
    table.insert_new(incoming)
    referenced_ids = concerning(table.read(), incoming, ORDER_KEY).select(
        *_REFUND_JOIN_KEY
    )
    order_ids = BatchKeys(
        referenced_ids.union(loaded_headers.select(*_REFUND_JOIN_KEY)), _REFUND_JOIN_KEY
    )
    deliveries = concerning(table.read(), order_ids.among(table.read()), ORDER_KEY)
    required_columns = dict.fromkeys(
        [*ORDER_KEY, *_REFUND_JOIN_KEY, "numberofpayments", "paymentstatus"]
    )
    headers = order_ids.among(warehouse[ORDERS].read().select(*required_columns))
    valid_refunds = materialize(get_paid_order_refunds(deliveries, headers))
    warehouse[REFUNDS].insert_new(valid_refunds)
    warehouse[ORDERS].update(find_status_changes(headers, valid_refunds))
    return valid_refunds


@job
def fact_payments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new payments for placed orders. A split payment produces one row per tender."""
    table = Warehouse(spark, warehouse_dir)[PAYMENTS]
    table.insert_new(
        extract_order_payments(get_orders_from_feeds(Feeds(spark, source_dir)))
    )
    payment_columns = (
        "paymentintegrationid",
        "paymentintegrationlabel",
        "paymentmethod",
        "paymentcardtype",
        "paymentamt",
    )
    return table.read().selectExpr(
        *PAYMENTS.keys, *payment_columns, "orderid", "kioskid", "orderdateutc"
    )


@job
def fact_refunds(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the refunds of paid orders, and mark those orders as fully or partially refunded."""
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_headers(warehouse, get_orders_from_feeds(feeds))
    load_refunds(warehouse, feeds.order_docs, warehouse[ORDERS].read())
    stored_refunds = warehouse[REFUNDS].read()
    refund_columns = (
        "paymentid",
        "refundtransactionid",
        "refundtype",
        "refundamount",
        "refunded_at",
    )
    refunds_with_status = stored_refunds.join(
        derive_refund_statuses(stored_refunds), _REFUND_JOIN_KEY
    )
    return refunds_with_status.select(
        *ORDER_KEY, "orderid", *refund_columns, "order_paymentstatus"
    )
