"""Incremental click load that looks up order types from stored orders without waiting for late-arriving ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import locations
from trayline.facts.clicks import (
    CLICK_SESSION_KEY,
    CLICKS,
    discover_actions,
    get_first_order_per_session,
    resolve_clicks,
)
from trayline.facts.events import EVENT_KEY
from trayline.facts.orders import (
    ORDERS,
    order_headers,
    read_orders_for_folders,
    build_placed_orders,
    read_placed_orders,
)
from trayline.facts.session_orders import index_orders
from trayline.jobs import job
from trayline.quality.click_backfill import backfill_clicks
from trayline.session import run_concurrently
from trayline.sources.bookkeeping import FolderRegistry
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import Warehouse

CLICK_LOAD = "click_warehouse"


@job
def load_clicks(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    before: str | None = None,
    since: str | None = None,
) -> None:
    """Insert new orders, then new clicks, from all pending folders or only those before a given hour.

    Each click gets its order type from the orders stored at load time, recorded as ``ordertypeid_at_load``.
    Existing clicks are never updated here; ``backfill_clicks`` sets the type on those that arrived before their order.
    Folders are registered last, so an interrupted run can be resumed by rerunning the job.
    """
    feeds = Feeds(spark, source_dir, before, since)
    warehouse = Warehouse(spark, warehouse_dir)
    registry = FolderRegistry(warehouse, CLICK_LOAD)
    sites = locations(feeds.org_feed)
    audit_columns = {"loaded_in_run": F.lit(registry.run_number)}

    def store_orders(docs: DataFrame) -> None:
        warehouse[ORDERS].insert_new(
            order_headers(build_placed_orders(docs, sites)).withColumns(audit_columns)
        )
        # Read back by folder to include headers already written by an interrupted run or by the order load.
        index_orders(warehouse, read_orders_for_folders(warehouse, docs))

    def load_batch(docs: DataFrame, events: DataFrame) -> None:
        tasks = [
            partial(discover_actions, warehouse, events),
            partial(store_orders, docs),
        ]
        clicks = resolve_clicks(warehouse, run_concurrently(spark, tasks)[0], sites)
        warehouse[CLICKS].append(
            clicks.withColumns(
                audit_columns | {"ordertypeid_at_load": F.col("ordertypeid")}
            )
        )

    registry.load_pending(
        load_batch, feeds.deliveries("order_docs"), feeds.deliveries("device_events")
    )


@job
def load_events_late_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    split_at: str = "2026/03/09/00",
) -> DataFrame:
    """Load clicks in two runs split at ``split_at``, backfill, and return each click's initial and final order type."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_clicks(spark, source_dir, warehouse.folder, before=split_at)
    load_clicks(spark, source_dir, warehouse.folder)
    backfill_clicks(spark, warehouse.folder)
    orders = get_first_order_per_session(read_placed_orders(warehouse)).selectExpr(
        *CLICK_SESSION_KEY, "loaded_in_run AS order_loaded_in_run"
    )
    return (
        warehouse[CLICKS]
        .read()
        .join(orders, CLICK_SESSION_KEY, "left")
        .select(
            *EVENT_KEY,
            "loaded_in_run",
            "order_loaded_in_run",
            "ordertypeid_at_load",
            "ordertypeid",
            "deviceid"
        )
    )
