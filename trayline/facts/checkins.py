"""Fact table for guest order check-ins at kiosks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import locations
from trayline.functions.numbers import from_cents
from trayline.functions.payloads import extract_field, with_parsed_payload
from trayline.functions.text import null_if_empty
from trayline.functions.times import epoch_to_date, parse_iso_timestamp, to_local_time
from trayline.jobs import job
from trayline.operators.merge import MergePolicy
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.events import EVENT_VERSION, kiosk_events

CHECKINS = TableSpec(
    "fact_checkins",
    ("locationid", "orderid"),
    partition_by=("received_date",),
    stamped=True,
)

_REPORT_SUFFIX = "_report"
_REQUEST_FIELDS = """OrderId string, Order struct<OrderIdentity struct<Name string, Phone string>>,
    Payments array<struct<TotalPaid string, PreTipTotal string, TipAmount string, PaymentIntegrationLabel string,
        TenderInfo struct<CardInfo struct<CardType string>>>>"""


def aggregate_checkins(events_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Return one row per order at an owned location, with each column's latest non-null value as (recency, value).

    These structs sort by recency, so merging check-ins gives the same result regardless of order or batching.
    """
    checkin_events_df = kiosk_events(
        events_df,
        "lower(eventtype) = 'usercheckedin' AND lower(severity) = 'information'",
    )
    requests_df = (
        with_parsed_payload(
            checkin_events_df,
            "eventdata",
            f"struct<{_REQUEST_FIELDS}, request struct<{_REQUEST_FIELDS}>>",
        )
        .withColumn(
            "request",
            F.coalesce("payload.request", F.col("payload").dropFields("request")),
        )
        .filter("request.OrderId IS NOT NULL")
        .withColumn("payment", F.get(F.array_compact("request.Payments"), 0))
    )
    total_paid, pre_tip_total, tip = (
        extract_field(f"payment.{key}", "decimal(21,3)")
        for key in ("TotalPaid", "PreTipTotal", "TipAmount")
    )
    column_exprs = {
        "kioskid": F.expr("device"),
        "ordersessionid": null_if_empty("token"),
        "ordertime": F.col("ordertime"),
        "orderdatelocal": to_local_time("ordertime"),
        "customername": F.expr("request.Order.OrderIdentity.Name"),
        "customerphone": F.expr("request.Order.OrderIdentity.Phone"),
        "paymentstatus": F.expr(
            "if(request.Payments IS NOT NULL AND payment IS NULL, 'unpaid', 'paid')"
        ),
        "amountpaid": from_cents(total_paid),
        "ordertotal": from_cents(pre_tip_total + tip),
        "paymentmethod": F.expr("payment.PaymentIntegrationLabel"),
        "paymentcardtype": F.expr("payment.TenderInfo.CardInfo.CardType"),
    }
    recency_expr = f"struct(ordertime, {', '.join(EVENT_VERSION)}) AS recency"
    latest_value_aggs = [
        F.expr(
            f"max(struct({recency_expr}, {name} AS value)) FILTER (WHERE {name} IS NOT NULL) AS {name}{_REPORT_SUFFIX}"
        )
        for name in column_exprs
    ]
    return (
        requests_df.join(
            locations_df.filter("organizationid IS NOT NULL").select(
                "locationid", "zone"
            ),
            "locationid",
        )
        .withColumn("ordertime", parse_iso_timestamp("eventinstant"))
        .withColumns(column_exprs)
        .groupBy("locationid", F.col("request.OrderId").alias("orderid"))
        .agg(*latest_value_aggs, F.max("syscosmosts").alias("syscosmosts"))
    )


def _with_reported_values(rows: DataFrame) -> DataFrame:
    column_exprs = {
        name.removesuffix(_REPORT_SUFFIX): F.col(name)["value"]
        for name in rows.columns
        if name.endswith(_REPORT_SUFFIX)
    }
    return rows.withColumns(
        column_exprs | {"received_date": epoch_to_date("syscosmosts")}
    )


def load_checkins(
    warehouse: Warehouse, events_df: DataFrame, locations_df: DataFrame
) -> None:
    """Upsert check-ins. Nulls and older check-ins never overwrite a stored value."""
    warehouse[CHECKINS].upsert(
        aggregate_checkins(events_df, locations_df),
        MergePolicy(F.greatest),
        derive=_with_reported_values,
    )


@job
def fact_checkins(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge check-in events into one row per order, with guest and payment details."""
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_checkins(warehouse, feeds.device_events, locations(feeds.org_feed))
    visit_cols = (
        "kioskid",
        "ordersessionid",
        "ordertime",
        "orderdatelocal",
        "customername",
        "customerphone",
    )
    payment_cols = (
        "paymentstatus",
        "amountpaid",
        "ordertotal",
        "paymentmethod",
        "paymentcardtype",
    )
    return (
        warehouse[CHECKINS]
        .read()
        .selectExpr(*CHECKINS.keys, *visit_cols, *payment_cols)
    )
