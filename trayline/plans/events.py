"""Incremental load of events and device readings into eight fact tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.kiosks import KIOSKS, get_live_kiosks
from trayline.dimensions.organizations import locations, tenant_links
from trayline.facts.abandoned import (
    enrich_abandoned_headers,
    get_abandoned_sessions,
    load_abandoned,
    read_abandoned_orders,
)
from trayline.facts.checkins import CHECKINS, load_checkins
from trayline.facts.clicks import CLICKS, prepare_clicks
from trayline.facts.devices import (
    DEVICE_STATES,
    TELEMETRY,
    device_states,
    load_telemetry,
    get_reading_deliveries,
)
from trayline.facts.events import EVENTS, store_events
from trayline.facts.funnel import FUNNELS, load_funnels
from trayline.facts.incidents import INCIDENTS, load_incidents
from trayline.facts.orders import ORDERS
from trayline.facts.timings import load_session_pages, session_pages, stored_pages
from trayline.jobs import job
from trayline.operators.reshape import union_labelled
from trayline.session import materialize_all, run_concurrently
from trayline.sources.bookkeeping import FolderRegistry, advance_watermarks
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import Warehouse
from trayline.staging.events import stage_events
from trayline.star import EVENT_LOAD

# Facts with a dedicated table. Abandoned orders share the order header table.
_TABLE_SPECS = {
    "fact_events": EVENTS,
    "clickstream": CLICKS,
    "session_funnel": FUNNELS,
    "fact_checkins": CHECKINS,
    "order_failure_incidents": INCIDENTS,
    "device_state": DEVICE_STATES,
    "device_telemetry": TELEMETRY,
}


def _load_facts(
    warehouse: Warehouse,
    feeds: Feeds,
    run_number: int,
    events: DataFrame,
    readings: DataFrame,
) -> None:
    """Load facts from all deliveries, since staging keeps only the first and a redelivery may be a newer version."""
    org_units = feeds.org_feed
    sites, links, kiosks = materialize_all(
        locations(org_units), tenant_links(org_units), KIOSKS.current(feeds.kiosk_feed)
    )
    live_kiosks = get_live_kiosks(kiosks, sites)
    preparation_tasks = [
        lambda: stage_events(warehouse, events),
        lambda: prepare_clicks(warehouse, feeds, events, sites),
    ]
    _, clicks = run_concurrently(warehouse.spark, preparation_tasks)

    def load_abandoned_orders() -> None:
        load_session_pages(warehouse, session_pages(events))
        abandoned = get_abandoned_sessions(events, kiosks)
        load_abandoned(
            warehouse,
            enrich_abandoned_headers(
                abandoned, stored_pages(warehouse, abandoned), sites
            ),
        )

    load_tasks = [
        load_abandoned_orders,
        lambda: warehouse[CLICKS].append(clicks),
        lambda: store_events(warehouse, events, links),
        lambda: load_funnels(warehouse, events),
        lambda: load_checkins(warehouse, events, sites),
        lambda: load_incidents(warehouse, events, links, run_number),
        lambda: warehouse[DEVICE_STATES].insert_new(
            device_states(readings, live_kiosks)
        ),
        lambda: load_telemetry(warehouse, readings, live_kiosks),
    ]
    run_concurrently(warehouse.spark, load_tasks)
    advance_watermarks(warehouse, [*_TABLE_SPECS.values(), ORDERS])


def read_stored_facts(warehouse: Warehouse) -> DataFrame:
    """Return the ``table_name`` and ``locationid`` of every fact row written by the event load."""
    facts = {
        name: warehouse[spec].read().select("locationid")
        for name, spec in _TABLE_SPECS.items()
    }
    facts["abandoned_orders"] = read_abandoned_orders(warehouse).select("locationid")
    return union_labelled(facts, "table_name")


@job
def load_events(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    before: str | None = None,
    since: str | None = None,
) -> None:
    """Load all pending events and readings, or only those that arrived before a given hour (``yyyy/MM/dd/HH``).

    Each table is deduplicated by key, late-arriving rows update funnels, check-ins and peak values, and
    folders are registered last, so an interrupted run can be resumed by rerunning the job.
    ``since`` skips earlier hours when searching for pending folders.
    """
    feeds = Feeds(spark, source_dir, before, since)
    warehouse = Warehouse(spark, warehouse_dir)
    registry = FolderRegistry(warehouse, EVENT_LOAD)
    load_batch = partial(_load_facts, warehouse, feeds, registry.run_number)
    registry.load_pending(
        load_batch, feeds.deliveries("device_events"), get_reading_deliveries(feeds)
    )


@job
def load_event_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    split_at: str = "2026/03/09/00",
) -> DataFrame:
    """Backfill event facts up to the hour ``split_at``, load the remainder, and return row counts after each run."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_events(spark, source_dir, warehouse.folder, before=split_at)
    first_run_facts = read_stored_facts(warehouse).selectExpr("*", "false AS is_final")
    load_events(spark, source_dir, warehouse.folder)
    final_facts = read_stored_facts(warehouse).selectExpr("*", "true AS is_final")
    return (
        first_run_facts.union(final_facts)
        .groupBy("table_name", "locationid")
        .agg(
            F.expr("count_if(NOT is_final) AS first_run_rows"),
            F.count_if("is_final").alias("row_count"),
        )
    )
