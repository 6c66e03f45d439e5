"""Kiosk event fact table, deduplicated to one row per event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import tenant_links
from trayline.functions.text import null_if_empty
from trayline.functions.times import dateid, parse_iso_timestamp
from trayline.jobs import job
from trayline.operators.ranking import desc_nulls_last, latest_per_key
from trayline.sources.bookkeeping import FolderRegistry, advance_watermarks
from trayline.sources.bucketed import BucketedSpec
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import Warehouse
from trayline.staging.events import ORDERING_APPLICATION, kiosk_events

EVENT_KEY = ("locationid", "eventtoken", "eventcategory", "eventtype", "eventinstant")
# The same key with its highest-cardinality columns first, which nearly halves sort time.
EVENT_SORT_KEY = (
    "eventtoken",
    "eventinstant",
    "eventtype",
    "eventcategory",
    "locationid",
)

# Event month and date are derived from the key. Data is partitioned by month and sorted by date, because
# each task holds rows for all dates and daily partitions would produce many small files.
EVENT_DATES = ("event_month", "event_date")
EVENTS = BucketedSpec("fact_events", EVENT_KEY, "event_month", EVENT_DATES)

# Deduplication keeps the record with the highest values in these columns, compared in order.
_PRECEDENCE_COLUMNS = ("syscosmosticks", "syscosmosts", "id", "bronze_folderpath")
_ATTRIBUTE_COLUMNS = (
    "companyid",
    "application",
    "eventmodule",
    "severity",
    "deviceid",
    "dateid",
)


def with_event_identity(events: DataFrame) -> DataFrame:
    """Add ``eventtoken`` and ``deviceid``, with fallbacks for a missing session token or device."""
    device_sql = "if(coalesce(device, '') = '' AND startswith(devicename, 'ksk-'), devicename, device)"
    token = F.coalesce(
        null_if_empty("token"),
        null_if_empty("device"),
        F.expr("string(syscosmosticks)"),
    )
    return events.withColumns({"eventtoken": token, "deviceid": F.expr(device_sql)})


def with_event_dates(events: DataFrame) -> DataFrame:
    """Add the UTC ``event_time`` and its hour, date and month; all are null if ``eventinstant`` cannot be parsed."""
    parsed = events.withColumn("event_time", parse_iso_timestamp("eventinstant"))
    day = F.expr("CAST(event_time AS date)")
    return parsed.withColumns(
        {
            "dateid": dateid("event_time"),
            "event_date": day,
            "event_month": F.trunc(day, "month"),
        }
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep one event per key, by highest ticks and then latest source timestamp, and add the date columns."""
    return with_event_dates(latest_per_key(events, EVENT_SORT_KEY, _PRECEDENCE_COLUMNS))


def filter_known_tenants(events: DataFrame, links: DataFrame) -> DataFrame:
    """Keep events whose company is a parent of their location."""
    tenants = links.selectExpr("locationid", "organizationid AS companyid")
    return events.join(tenants, ["locationid", "companyid"], "left_semi")


def get_tenant_events(events: DataFrame, links: DataFrame) -> DataFrame:
    """Return kiosk events for known tenants, including duplicates, with ``eventtoken`` and ``deviceid`` added."""
    return with_event_identity(filter_known_tenants(kiosk_events(events), links))


def store_events(warehouse: Warehouse, events: DataFrame, links: DataFrame) -> None:
    """Deduplicate and append new events for known tenants, including their payloads."""
    tenant_events = with_event_dates(get_tenant_events(events, links))
    records = tenant_events.select(
        *EVENT_KEY,
        *_ATTRIBUTE_COLUMNS,
        *_PRECEDENCE_COLUMNS,
        "eventdata",
        "event_time",
        *EVENT_DATES
    )
    warehouse[EVENTS].insert_first(records, desc_nulls_last(*_PRECEDENCE_COLUMNS))


def load_event_facts(warehouse: Warehouse, feeds: Feeds) -> None:
    """Append new events from the pending folders, then advance the table's watermark."""

    def load_batch(events: DataFrame) -> None:
        store_events(warehouse, events, tenant_links(feeds.org_feed))
        advance_watermarks(warehouse, [EVENTS])

    FolderRegistry(warehouse, EVENTS.name).load_pending(
        load_batch, feeds.deliveries("device_events")
    )


def get_first_occurrences(
    events: DataFrame, application: str, module: str, category: str, event_type: str
) -> DataFrame:
    """Return the time of the first event that exactly matches the filters, per session, device and UTC hour."""
    filters = {
        "application": application,
        "eventmodule": module,
        "eventcategory": category,
        "eventtype": event_type,
    }
    for name, value in filters.items():
        events = events.filter(F.col(name) == value)
    hourly_groups = events.groupBy(
        "companyid", "locationid", "eventtoken", "deviceid", "dateid"
    )
    return hourly_groups.agg(F.min("event_time").alias("first_instant")).filter(
        "first_instant IS NOT NULL"
    )


@job
def fact_events(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Append new kiosk events for known tenants from folders that have not been loaded yet.

    ``since`` (``yyyy/MM/dd/HH``) skips earlier hours when scanning for pending folders.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_event_facts(warehouse, Feeds(spark, source_dir, since=since))
    return (
        warehouse[EVENTS]
        .read()
        .select(*EVENT_KEY, *_ATTRIBUTE_COLUMNS, "syscosmosticks", "syscosmosts")
    )


@job
def first_session_event(
    spark: SparkSession,
    source_dir: str,
    application: str = ORDERING_APPLICATION,
    module: str = "kiosk",
    category: str = "Checkout",
    event_type: str = "Viewed",
) -> DataFrame:
    """Find the first occurrence of a given event in each session, by default the checkout page view."""
    feeds = Feeds(spark, source_dir)
    events = deduplicate_events(
        get_tenant_events(feeds.device_events, tenant_links(feeds.org_feed))
    )
    return get_first_occurrences(events, application, module, category, event_type)
