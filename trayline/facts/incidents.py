"""Incident facts for failed order submissions to the restaurant's point-of-sale system."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import tenant_links
from trayline.facts.events import filter_known_tenants
from trayline.functions.payloads import extract_field, with_parsed_payload
from trayline.functions.times import parse_iso_timestamp, parse_twelve_hour_timestamp
from trayline.jobs import job
from trayline.operators.probing import concerning
from trayline.operators.ranking import latest_per_key
from trayline.session import cached
from trayline.sources.feeds import Feeds
from trayline.sources.runs import STORED_AT
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.events import EVENT_VERSION, IS_INCIDENT

INCIDENT_KEY = ("incidentid", "eventtoken")
NOTICES = TableSpec("fact_failure_notices", INCIDENT_KEY)
INCIDENTS = TableSpec("fact_incidents", INCIDENT_KEY, stamped=True)

_EVENT_TYPE_COLUMNS = ("eventcategory", "eventtype")
_FAILURE_KEY = (*INCIDENT_KEY, *_EVENT_TYPE_COLUMNS)
_CONTEXT_COLUMNS = ("locationid", "organizationid", "deviceid", "occurred_at")
_IS_NOTICE = "lower(eventmodule) = 'job'"
_NOTICE_SCHEMA = """struct<incidentId string, incidentType string, incidentCount string,
    firstOccurred string, lastOccurred string>"""


def _parse_notice_time(field_path: str) -> Column:
    return F.coalesce(
        parse_twelve_hour_timestamp(F.col(field_path)), parse_iso_timestamp(field_path)
    )


def get_latest_notices(events: DataFrame) -> DataFrame:
    """Return the retry job's latest notice for each incident."""
    notices = with_parsed_payload(
        events.filter(_IS_NOTICE), "eventdata", _NOTICE_SCHEMA
    )
    keyed_notices = notices.selectExpr(
        "*", "payload.incidentId AS incidentid", "token AS eventtoken"
    )
    return latest_per_key(
        keyed_notices.filter("incidentid IS NOT NULL"), INCIDENT_KEY, EVENT_VERSION
    ).select(
        *_FAILURE_KEY,
        F.col("payload.incidentType").alias("incidenttype"),
        extract_field("payload.incidentCount", "int").alias("incidentcount"),
        _parse_notice_time("payload.firstOccurred").alias("firstoccurred"),
        _parse_notice_time("payload.lastOccurred").alias("lastoccurred"),
    )


def get_failed_submissions(events: DataFrame, links: DataFrame) -> DataFrame:
    """Return the latest record of each failed submission for known tenants."""
    latest_events = latest_per_key(
        filter_known_tenants(events.filter(IS_INCIDENT), links),
        ["id", "token"],
        EVENT_VERSION,
    )
    return latest_events.withColumn(
        "occurred_at", parse_iso_timestamp("eventinstant")
    ).selectExpr(
        "id AS incidentid",
        "token AS eventtoken",
        "eventcategory",
        "eventtype",
        "locationid",
        "companyid AS organizationid",
        "device AS deviceid",
        "occurred_at",
        "syscosmosts",
    )


def load_notices(
    warehouse: Warehouse, events: DataFrame, run_number: int | None = None
) -> DataFrame:
    """Append new notices tagged with ``run_number`` and return all stored notices."""
    warehouse[NOTICES].insert_new(
        get_latest_notices(events).withColumn(
            "notice_run", F.lit(run_number).cast("int")
        )
    )
    return warehouse[NOTICES].read()


def load_incidents(
    warehouse: Warehouse,
    events: DataFrame,
    links: DataFrame,
    run_number: int | None = None,
) -> None:
    """Append new notices, then append new incidents enriched with the notice details available at load time."""
    notices = load_notices(warehouse, events, run_number).drop("notice_run")
    with cached(get_failed_submissions(events, links)) as incidents:
        enriched_incidents = incidents.join(
            concerning(notices, incidents, INCIDENT_KEY), list(_FAILURE_KEY), "left"
        )
        warehouse[INCIDENTS].insert_new(enriched_incidents)


def read_enriched_incidents(warehouse: Warehouse) -> DataFrame:
    """Read the stored incidents joined to their notice details, regardless of which was loaded first."""
    incidents = warehouse[INCIDENTS].read().select(*_FAILURE_KEY, *_CONTEXT_COLUMNS)
    return incidents.join(warehouse[NOTICES].read(), list(_FAILURE_KEY), "left").drop(
        *_EVENT_TYPE_COLUMNS
    )


@job
def failure_notices(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new failure notices, including those with no matching incident event."""
    return load_notices(
        Warehouse(spark, warehouse_dir), Feeds(spark, source_dir).device_events
    ).drop("notice_run")


@job
def order_failure_incidents(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load failed order submissions with their cause and retry count, for support teams."""
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_incidents(warehouse, feeds.device_events, tenant_links(feeds.org_feed))
    return (
        warehouse[INCIDENTS].read().drop("syscosmosts", STORED_AT, *_EVENT_TYPE_COLUMNS)
    )


@job
def current_incidents(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    notices_before: str = "2026/03/09/00",
) -> DataFrame:
    """Load all incidents and the notices before ``notices_before``, then the remaining notices, and join them.

    Late-arriving notices are joined at read time, so incident rows are never rewritten.
    """
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    initial_notices = Feeds(
        spark, source_dir, before=notices_before
    ).device_events.filter(_IS_NOTICE)
    load_incidents(
        warehouse,
        feeds.device_events.filter(IS_INCIDENT).union(initial_notices),
        tenant_links(feeds.org_feed),
        1,
    )
    load_notices(warehouse, feeds.arrived_since(notices_before).device_events, 2)
    return read_enriched_incidents(warehouse)
