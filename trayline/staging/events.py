"""Route device events to the kiosk event and order-failure incident staging tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trayline.jobs import job
from trayline.operators.ranking import first_per_key
from trayline.operators.reshape import union_all
from trayline.sources.bookkeeping import FolderRegistry
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse

# Sort columns that order the versions of an event from oldest to newest.
EVENT_VERSION = ("syscosmosts", "syscosmosticks", "id", "bronze_folderpath")

ORDERING_APPLICATION = "nge"
_IS_FROM_ORDERING_APP = (
    f"lower(application) = '{ORDERING_APPLICATION}' AND locationid IS NOT NULL"
)
IS_KIOSK_EVENT = f"{_IS_FROM_ORDERING_APP} AND lower(eventmodule) = 'kiosk'"
IS_INCIDENT = f"""{_IS_FROM_ORDERING_APP} AND lower(eventmodule) = 'connector' AND lower(severity) = 'critical'
    AND lower(eventcategory) = 'order' AND lower(eventtype) = 'ordersubmitresponse'"""

EVENT_STAGING = "event_staging"
KIOSK_EVENTS = TableSpec("stg_kiosk_events", ("id", "locationid"))
INCIDENT_EVENTS = TableSpec("stg_incident_events", ("id", "locationid"))
ROUTES = {
    "kiosk": (IS_KIOSK_EVENT, KIOSK_EVENTS),
    "incident": (IS_INCIDENT, INCIDENT_EVENTS),
}


def kiosk_events(events: DataFrame, condition: str = "true") -> DataFrame:
    """Return events from the ordering application's kiosk module that match the SQL ``condition``."""
    return events.filter(f"({condition}) AND {IS_KIOSK_EVENT}")


def stage_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Insert each event's first delivery, with all columns, into its route's table. Unrouted events are dropped."""
    events_by_table = {
        table: events.filter(condition) for condition, table in ROUTES.values()
    }
    deduplicated = {
        table: first_per_key(df, table.keys, ["bronze_folderpath"])
        for table, df in events_by_table.items()
    }
    warehouse.insert_new(deduplicated)


@job
def route_device_events(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Stage one hourly event folder, or all pending folders, and return the staged events with their routes."""
    events = Feeds(spark, source_dir).deliveries("device_events")
    warehouse = Warehouse(spark, warehouse_dir)
    FolderRegistry(warehouse, EVENT_STAGING).load_pending(
        partial(stage_events, warehouse), events.only(folder)
    )
    output_columns = (
        "eventcategory",
        "eventtype",
        "token",
        "eventinstant",
        "syscosmosts",
        "bronze_folderpath",
    )
    return union_all(
        warehouse[table]
        .read()
        .selectExpr(f"'{route}' AS route", *table.keys, *output_columns)
        for route, (_, table) in ROUTES.items()
    )
