"""Page timings: how long guests spend on each page of the ordering flow."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trayline.facts.milestones import (
    Milestone,
    build_milestone_merge_policy,
    aggregate_session_milestones,
)
from trayline.facts.orders import kept_documents
from trayline.functions.times import seconds_between
from trayline.jobs import job
from trayline.operators.merge import MergePolicy, fill
from trayline.operators.probing import concerning
from trayline.operators.skew import as_lookup
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import Table, TableSpec, Warehouse
from trayline.staging.entities import ORDER_KEY
from trayline.staging.events import kiosk_events

SESSION_KEY = ("locationid", "ordersessionid")
SESSION_PAGES = TableSpec("session_pages", SESSION_KEY, partition_by=("received_date",))

PAGE_MILESTONES = {
    "orderstarttime": Milestone(("session",), "started"),
    "reviewordertime": Milestone(("order", "insight"), "revieworderclicked"),
    "checkouttime": Milestone(("order", "insight"), "checkoutclicked"),
    "paystarttime": Milestone(("payment",), "create"),
    "sessionendtime": Milestone(("session", "order"), "closed", latest=True),
}
PAGE_DURATIONS = {
    "precheckouttime": ("orderstarttime", "checkouttime"),
    "postcheckouttime": ("checkouttime", "sessionendtime"),
    "menupagetime": ("orderstarttime", "reviewordertime"),
    "reviewpagetime": ("reviewordertime", "checkouttime"),
    "paymentpagetime": ("paystarttime", "sessionendtime"),
    "totalordertime": ("orderstarttime", "sessionendtime"),
}


def get_page_events(events: DataFrame) -> DataFrame:
    """Filter to page milestone events and select their session key, category, type and timestamps."""
    event_types = ", ".join(
        f"'{milestone.event_type}'" for milestone in PAGE_MILESTONES.values()
    )
    page_events = kiosk_events(
        events,
        f"lower(eventtype) IN ({event_types}) AND token <> '' AND lower(severity) = 'information'",
    )
    event_columns = ("eventcategory", "eventtype", "eventinstant", "syscosmosts")
    return page_events.selectExpr(
        "locationid", "token AS ordersessionid", *event_columns
    )


def aggregate_page_milestones(page_events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the output of :func:`get_page_events` into page milestones, grouped by ``keys``."""
    return aggregate_session_milestones(page_events, keys, PAGE_MILESTONES)


def session_pages(events: DataFrame) -> DataFrame:
    """Return the page milestones for each session."""
    return aggregate_page_milestones(get_page_events(events), SESSION_KEY)


def load_session_pages(warehouse: Warehouse, sessions: DataFrame) -> None:
    """Upsert the milestones in ``sessions``, so that no event has to be read twice."""
    warehouse[SESSION_PAGES].upsert(
        sessions, build_milestone_merge_policy(PAGE_MILESTONES)
    )


def stored_pages(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Read the stored page milestones for the sessions in ``orders``."""
    return concerning(warehouse[SESSION_PAGES].read(), orders, SESSION_KEY)


def with_durations(rows: DataFrame) -> DataFrame:
    """Add the page durations in seconds. They are null where a milestone is missing, and may be negative."""
    return rows.withColumns(
        {name: seconds_between(*bounds) for name, bounds in PAGE_DURATIONS.items()}
    )


def with_page_timings(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the milestones and durations of each order's session."""
    milestones = as_lookup(sessions.select(*SESSION_KEY, *PAGE_MILESTONES), SESSION_KEY)
    return with_durations(orders.join(milestones, list(SESSION_KEY), "left"))


def backfill_page_timings(orders: Table, sessions: DataFrame) -> None:
    """Backfill missing milestones on stored orders from late-arriving events, preserving existing timestamps."""
    orders.update(
        sessions.select(*SESSION_KEY, *PAGE_MILESTONES),
        SESSION_KEY,
        MergePolicy(fill),
        derive=with_durations,
    )


@job
def order_page_timings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the time spent on the menu, review and payment pages per order, to show where guests stall."""
    feeds = Feeds(spark, source_dir)
    orders_with_timings = with_page_timings(
        kept_documents(feeds.order_docs), session_pages(feeds.device_events)
    )
    return orders_with_timings.selectExpr(*ORDER_KEY, *PAGE_MILESTONES, *PAGE_DURATIONS)
