"""Lookup table from kiosk sessions to orders, so that click loads need not rescan historical order documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trayline.facts.orders import DOCUMENT_VERSION, kept_documents
from trayline.functions.times import epoch_to_date
from trayline.operators.merge import latest_version_policy
from trayline.operators.probing import BatchKeys
from trayline.sources.bookkeeping import FolderRegistry
from trayline.sources.feeds import Feeds, extract_folder_hour
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.entities import ORDER_KEY

SESSION_ORDERS = TableSpec("session_orders", ORDER_KEY, partition_by=("received_date",))


def index_orders(warehouse: Warehouse, headers: DataFrame) -> None:
    """Upsert each order's session and type. A later version of an order can move it to another session."""
    entries = headers.select(
        *ORDER_KEY,
        "ordersessionid",
        "ordertypeid",
        F.xxhash64("locationid", "ordersessionid").alias("session_hash"),
        F.struct(*DOCUMENT_VERSION).alias("version"),
        epoch_to_date("syscosmosts").alias("received_date"),
    )
    warehouse[SESSION_ORDERS].upsert(entries, latest_version_policy("version"))


def index_pending_orders(warehouse: Warehouse, feeds: Feeds) -> None:
    """Index unprocessed order folders. ``feeds.since`` never excludes folders after the latest indexed one."""
    registry = FolderRegistry(warehouse, SESSION_ORDERS.name)
    since = (
        min(feeds.since, extract_folder_hour(max(registry.entries)))
        if feeds.since and registry.entries
        else None
    )
    documents = feeds.arrived_since(since).deliveries("order_docs")
    registry.load_pending(
        lambda docs: index_orders(warehouse, kept_documents(docs)), documents
    )


def lookup_session_orders(warehouse: Warehouse, sessions: DataFrame) -> DataFrame:
    """Return lookup rows of any age for ``sessions`` (location, token). Hash collisions may add extra rows.

    The full table scan reads only ``session_hash``, to find the date partitions with a matching order.
    Dynamic partition pruning then reads the remaining columns from those partitions only.
    """
    lookup = warehouse[SESSION_ORDERS].read()
    session_hashes = BatchKeys(
        sessions.select(F.xxhash64(*sessions.columns).alias("session_hash")),
        ["session_hash"],
    )
    partition_dates = (
        session_hashes.among(lookup.select("session_hash", "received_date"))
        .select("received_date")
        .distinct()
    )
    # Dynamic partition pruning requires a filter on this side of the join, so add an always-true predicate.
    partition_dates = F.broadcast(
        partition_dates.filter("unix_date(received_date) > -2147483648")
    )
    return session_hashes.among(
        lookup.join(partition_dates, "received_date", "left_semi")
    )
