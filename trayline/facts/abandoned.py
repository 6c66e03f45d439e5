"""Sessions that ended without a sale, stored as zero-value orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.kiosks import KIOSKS
from trayline.dimensions.organizations import locations
from trayline.facts.lines import LINES, PLACEHOLDER
from trayline.facts.orders import (
    CHILD_CONTEXT,
    FROM_EVENTS,
    ORDERS,
    with_order_key,
    fill_header_fields,
)
from trayline.facts.timings import SESSION_KEY, session_pages, with_page_timings
from trayline.functions.numbers import MONEY_TYPE
from trayline.functions.payloads import parse_payload
from trayline.functions.times import parse_iso_timestamp
from trayline.jobs import job
from trayline.operators.probing import concerning
from trayline.operators.ranking import latest_per_key
from trayline.operators.skew import distinct_keys
from trayline.session import cached
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import Warehouse
from trayline.staging.events import EVENT_VERSION, kiosk_events

_LOCAL_TIME_COLUMNS = ("orderdatelocal", "dateid", "businessdate")
_ABANDONMENT_SCHEMA = "struct<order struct<sessionId string>, channel string>"
_IS_ABANDONMENT = """token <> '' AND eventcategory IN ('Order', 'insight')
    AND eventtype IN ('Cancelled', 'OrderCancelled', 'Abandoned', 'Exception')"""


def get_abandonment_events(events_df: DataFrame, kiosks_df: DataFrame) -> DataFrame:
    """Return cancellation and abandonment events from non-test kiosks, including duplicate deliveries."""
    non_test_devices_df = distinct_keys(
        kiosks_df.filter("NOT istestkiosk"), ["kioskid"]
    ).toDF("device")
    return kiosk_events(events_df, _IS_ABANDONMENT).join(
        non_test_devices_df, "device", "left_semi"
    )


def build_headers_from_events(abandonment_events_df: DataFrame) -> DataFrame:
    """Build a zero-value order header per event. The order id is just 'ord-' if the payload has no session id."""
    return (
        abandonment_events_df.withColumn(
            "payload", parse_payload("eventdata", _ABANDONMENT_SCHEMA)
        )
        .withColumn("orderdateutc", parse_iso_timestamp("eventinstant"))
        .selectExpr(
            "locationid",
            "token AS ordersessionid",
            "concat('abort-', id) AS transactionheaderid",
            "device AS kioskid",
            "string(NULL) AS frequentcustomerid",
            "concat('ord-', coalesce(payload.order.sessionId, '')) AS orderid",
            "if(eventtype IN ('Abandoned', 'Exception'), 'Abandoned', 'Cancelled') AS orderstatus",
            "decode(try_cast(payload.channel AS int), 1, 'OnlineOrdering', 2, 'External', 'Kiosk') AS channel",
            "orderdateutc",
            f"CAST(0 AS {MONEY_TYPE}) AS ordertotal",
            f"{FROM_EVENTS} AS sourceid",
            "syscosmosts",
            "bronze_folderpath",
        )
        .withColumns(dict.fromkeys(_LOCAL_TIME_COLUMNS, F.lit(None)))
    )


def get_abandoned_sessions(events_df: DataFrame, kiosks_df: DataFrame) -> DataFrame:
    """Return an order header for the latest abandonment event in each session."""
    return build_headers_from_events(
        latest_per_key(
            get_abandonment_events(events_df, kiosks_df),
            ["locationid", "token"],
            EVENT_VERSION,
        )
    )


def enrich_abandoned_headers(
    headers_df: DataFrame, sessions_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Enrich headers from :func:`get_abandoned_sessions` with repaired ids, local times and session page timings."""
    return fill_header_fields(with_page_timings(headers_df, sessions_df), locations_df)


def read_abandoned_orders(warehouse: Warehouse) -> DataFrame:
    """Read abandoned orders from the order header table."""
    return warehouse[ORDERS].read().filter(f"sourceid = {FROM_EVENTS}")


def build_placeholder_lines(headers_df: DataFrame) -> DataFrame:
    """Build a zero-quantity line per abandoned header, so reports that join headers to lines do not drop it."""
    return headers_df.selectExpr(
        *CHILD_CONTEXT,
        "ordertotal",
        "transactionheaderid AS itemid",
        "orderstatus AS itemname",
        f"'{PLACEHOLDER}' AS itemtype",
        "0 AS itemquantity",
        "ordertotal AS itemunitprice",
    )


def load_abandoned(warehouse: Warehouse, headers_df: DataFrame) -> None:
    """Insert one header per newly abandoned session, then any missing placeholder lines for the batch's sessions."""
    with cached(headers_df):
        warehouse[ORDERS].insert_new(headers_df, (*SESSION_KEY, "sourceid"))
        stored_headers_df = concerning(
            read_abandoned_orders(warehouse), headers_df, SESSION_KEY
        )
    warehouse[with_order_key(LINES)].insert_new(
        build_placeholder_lines(stored_headers_df)
    )


@job
def abandoned_orders(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load cancelled and abandoned sessions into the order tables, so that lost sales can be counted."""
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    events_df = feeds.device_events
    kiosks_df = KIOSKS.current(feeds.kiosk_feed)
    locations_df = locations(feeds.org_feed)
    load_abandoned(
        warehouse,
        enrich_abandoned_headers(
            get_abandoned_sessions(events_df, kiosks_df),
            session_pages(events_df),
            locations_df,
        ),
    )
    return read_abandoned_orders(warehouse).selectExpr(
        *SESSION_KEY,
        "transactionheaderid",
        "kioskid",
        "orderid",
        "orderstatus",
        "channel",
        "orderdateutc",
        "orderdatelocal",
        "ordertotal",
        "orderstarttime",
        "checkouttime",
        "sessionendtime",
        "totalordertime",
    )
