"""Order headers (one cleaned row per placed order), order types and A/B test assignments.

Child facts are extracted from the same document row as their header. They therefore inherit its context
without a join, and deduplicating them reuses the shuffle that selected the latest document.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.members import upsert_members
from trayline.dimensions.organizations import locations, with_timezone
from trayline.functions.payloads import extract_field, with_parsed_payload
from trayline.functions.text import null_if_blank
from trayline.functions.times import (
    dateid,
    epoch_to_date,
    parse_iso_date,
    to_local_time,
)
from trayline.jobs import job
from trayline.operators.merge import MergePolicy, fill, keep, latest_version_policy
from trayline.operators.probing import BatchKeys, concerning
from trayline.operators.ranking import latest_per_key
from trayline.operators.skew import as_lookup
from trayline.session import cached
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import Table, TableSpec, Warehouse
from trayline.staging.entities import (
    IS_PLACED,
    IS_NOT_TEST_ORDER,
    ORDER_AMOUNTS,
    ORDER_KEY,
    header_columns,
    with_order_identifiers,
)
from trayline.staging.events import EVENT_VERSION, kiosk_events

ORDERS = TableSpec(
    "fact_orders", ORDER_KEY, partition_by=("businessdate",), stamped=True
)
ORDER_TYPES = TableSpec("dim_order_type", ("locationid", "kioskid", "ordertypeid"))

# Values of ``sourceid``: what a fact row was derived from.
FROM_DOCUMENTS = 1
FROM_EVENTS = 2
RECORDED_ACTIONS = 5
INFERRED_ACTIONS = 6

# Sort columns for the deliveries of an order; deduplication keeps the latest.
DOCUMENT_VERSION = ("orderdateutc", "syscosmosts", "bronze_folderpath")

PAID_STATUS_EXPR = "if(numberofpayments > 0, 'paid', NULL)"

ORDER_CONTEXT = (
    *ORDER_KEY,
    "orderid",
    "ordersessionid",
    "kioskid",
    "frequentcustomerid",
    "orderdateutc",
    "orderdatelocal",
    "dateid",
    "businessdate",
)
CHILD_CONTEXT = (*ORDER_CONTEXT, "syscosmosts")
_ATTRIBUTE_COLUMNS = (
    "channel",
    "ordertypeid",
    "numberofitems",
    "numberofpayments",
    "paymentstatus",
)
_METADATA_COLUMNS = (
    "ordertypelabel",
    "guestcount",
    "sourceid",
    "syscosmosts",
    "bronze_folderpath",
)


def with_order_key(children: TableSpec) -> TableSpec:
    """Key a child table by order. Child rows share their header's date, so lookups scan only that date."""
    return replace(children, keys=ORDER_KEY, key_dates=("businessdate",))


def get_order_deliveries(order_docs: DataFrame) -> DataFrame:
    """Return all documents, including redeliveries, of placed non-test orders that have a location."""
    return with_order_identifiers(
        order_docs.filter(
            f"{IS_PLACED} AND {IS_NOT_TEST_ORDER} AND locationid IS NOT NULL"
        )
    )


def kept_documents(order_docs: DataFrame) -> DataFrame:
    """Return the latest document per order, with its arrays and the header columns that need no lookup."""
    enriched = get_order_deliveries(order_docs).withColumns(
        {
            **header_columns(),
            "businessdate": parse_iso_date(F.substring("businessdate", 1, 10)),
            "channel": F.expr(
                "CASE channel WHEN 0 THEN 'Kiosk' WHEN 1 THEN 'OnlineOrdering' ELSE 'External' END"
            ),
            "ordertypeid": F.coalesce(
                null_if_blank("ordertype"), null_if_blank("ordertypelabel")
            ),
            "ordertypelabel": F.coalesce(
                null_if_blank("ordertypelabel"), null_if_blank("ordertype")
            ),
        }
    )
    return latest_per_key(enriched, ORDER_KEY, DOCUMENT_VERSION).selectExpr(
        "*",
        f"{PAID_STATUS_EXPR} AS paymentstatus",
        f"{FROM_DOCUMENTS} AS sourceid",
        "CAST(NULL AS timestamp_ntz) AS orderdatelocal",
        "CAST(NULL AS int) AS dateid",
    )


def track_latest_documents(table: Table, order_docs: DataFrame) -> DataFrame:
    """Upsert each order's latest document version, and return the stored rows for the orders in ``order_docs``."""
    latest_versions = kept_documents(order_docs).select(
        *ORDER_KEY,
        "ordersessionid",
        F.struct(*DOCUMENT_VERSION).alias("version"),
        epoch_to_date("syscosmosts").alias("received_date"),
    )
    with cached(latest_versions):
        table.upsert(latest_versions, latest_version_policy("version"))
        return concerning(table.read(), latest_versions, ORDER_KEY)


def fill_header_fields(orders: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Repair invalid order ids and fill missing local times, hour keys and business dates, preserving valid values."""
    order_id_expr = """CASE WHEN startswith(orderid, 'ord-') AND orderid <> 'ord-' THEN orderid
        WHEN orderid = 'ord-' AND ordersessionid <> '' THEN concat('ord-', ordersessionid)
        ELSE concat('ord-', substring(transactionheaderid, 8)) END"""
    return (
        with_timezone(orders, locations_df)
        .withColumn("orderid", F.expr(order_id_expr))
        .withColumn(
            "orderdatelocal",
            F.coalesce("orderdatelocal", to_local_time("orderdateutc")),
        )
        .withColumn("dateid", F.coalesce("dateid", dateid("orderdatelocal")))
        .withColumn(
            "businessdate",
            F.expr("coalesce(businessdate, CAST(orderdatelocal AS date))"),
        )
        .drop("zone")
    )


def build_placed_orders(order_docs: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Return one row per placed order, with its complete header and the source arrays for child facts."""
    return fill_header_fields(kept_documents(order_docs), locations_df)


def get_orders_from_feeds(feeds: Feeds) -> DataFrame:
    """Apply :func:`build_placed_orders` to all order documents in the feeds."""
    return build_placed_orders(feeds.order_docs, locations(feeds.org_feed))


def order_headers(orders: DataFrame) -> DataFrame:
    """Select the header table's columns from the output of :func:`build_placed_orders`."""
    customer_name_expr = "orderidentity.name AS customername"
    return orders.selectExpr(
        *ORDER_CONTEXT,
        *_ATTRIBUTE_COLUMNS,
        customer_name_expr,
        *ORDER_AMOUNTS,
        *_METADATA_COLUMNS,
    )


def load_headers(warehouse: Warehouse, orders: DataFrame) -> None:
    """Upsert order headers. Existing orders are updated only to fill a missing order type."""
    warehouse[ORDERS].upsert(
        order_headers(orders),
        MergePolicy(keep, {"ordertypeid": fill, "ordertypelabel": fill}),
    )


def read_placed_orders(warehouse: Warehouse) -> DataFrame:
    """Read placed orders from the header table, excluding abandoned ones."""
    return warehouse[ORDERS].read().filter(f"sourceid = {FROM_DOCUMENTS}")


def read_orders_for_folders(warehouse: Warehouse, order_docs: DataFrame) -> DataFrame:
    """Return the :func:`read_placed_orders` rows that any run loaded from the hourly folders of ``order_docs``."""
    return (
        warehouse[ORDERS]
        .lookup(BatchKeys(order_docs, ["bronze_folderpath"]))
        .filter(f"sourceid = {FROM_DOCUMENTS}")
    )


def order_types(orders: DataFrame) -> DataFrame:
    """Return each kiosk's order types with the label from the latest order, which ``labelled_by`` identifies."""
    typed_orders = orders.filter("kioskid <> '' AND ordertypeid IS NOT NULL")
    typed_orders = typed_orders.withColumn(
        "labelled_by", F.struct("syscosmosts", "transactionheaderid")
    )
    latest = latest_per_key(typed_orders, ORDER_TYPES.keys, ["labelled_by"])
    return as_lookup(
        latest.select(*ORDER_TYPES.keys, "ordertypelabel", "labelled_by"),
        ORDER_TYPES.keys,
    )


def extend_order_types(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Assign surrogate keys to new order types, update labels from newer orders, and return the full dimension."""
    members = upsert_members(
        warehouse[ORDER_TYPES],
        order_types(orders),
        "ordertype_key",
        latest_version_policy("labelled_by"),
    )
    return members.drop("labelled_by")


def get_experiment_assignments(events: DataFrame) -> DataFrame:
    """Return the latest A/B test assignment per ``ordersessionid``, with its event version in ``assigned_by``."""
    assignment_events = kiosk_events(
        events, "eventcategory = 'ABTest' AND eventtype = 'Assigned' AND token <> ''"
    )
    parsed = with_parsed_payload(
        assignment_events,
        "eventdata",
        "struct<abTestId string, experimentId string, variantId string>",
    )
    valid = parsed.withColumn(
        "abtestid", extract_field("payload.abTestId", "bigint")
    ).filter("abtestid IS NOT NULL")
    return as_lookup(
        latest_per_key(valid, ["token"], EVENT_VERSION), ["token"]
    ).selectExpr(
        "token AS ordersessionid",
        "abtestid",
        "payload.experimentId AS experimentid",
        "payload.variantId AS variantid",
        f"struct({', '.join(EVENT_VERSION)}) AS assigned_by",
    )


def backfill_experiments(orders: Table, assignments: DataFrame) -> None:
    """Backfill stored orders that have no A/B test with their session's assignment."""
    orders.update(
        assignments.drop("assigned_by"),
        ["ordersessionid"],
        MergePolicy(frozen="abtestid IS NOT NULL"),
    )


@job
def fact_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one header per placed order with its local time, excluding duplicate deliveries and test orders."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_headers(warehouse, get_orders_from_feeds(Feeds(spark, source_dir)))
    amount_columns = ("ordertotal", "ordersubtotal", "ordertax", "ordertip")
    return read_placed_orders(warehouse).selectExpr(
        *ORDER_CONTEXT, *_ATTRIBUTE_COLUMNS, *amount_columns
    )


@job
def dim_order_type(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive each kiosk's order types from its orders, as no feed lists them, and assign stable surrogate keys."""
    return extend_order_types(
        Warehouse(spark, warehouse_dir),
        kept_documents(Feeds(spark, source_dir).order_docs),
    )


@job
def attach_experiments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add each session's A/B test to its stored orders, so that variants can be compared on sales.

    Existing assignments are not overwritten.
    """
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_headers(warehouse, get_orders_from_feeds(feeds))
    backfill_experiments(
        warehouse[ORDERS], get_experiment_assignments(feeds.device_events)
    )
    experiment_columns = ("abtestid", "experimentid", "variantid")
    return read_placed_orders(warehouse).select(
        *ORDER_KEY, "ordersessionid", *experiment_columns, "ordertotal"
    )
