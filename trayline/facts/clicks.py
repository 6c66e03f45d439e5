"""Clickstream fact table and the view and element dimensions derived from click events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.members import append_members
from trayline.dimensions.organizations import locations
from trayline.facts.events import (
    EVENT_DATES,
    EVENT_KEY,
    deduplicate_events,
    with_event_dates,
    with_event_identity,
)
from trayline.facts.session_orders import (
    SESSION_ORDERS,
    index_pending_orders,
    lookup_session_orders,
)
from trayline.functions.payloads import extract_field, with_parsed_payload
from trayline.functions.text import null_if_blank, null_if_empty
from trayline.jobs import job
from trayline.operators.merge import unseen
from trayline.operators.probing import BatchKeys, hashed_lookup
from trayline.operators.ranking import first_per_key
from trayline.operators.skew import as_lookup, repartition_if_small
from trayline.session import cached, materialize, run_concurrently
from trayline.sources.bookkeeping import FolderRegistry
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.events import EVENT_VERSION, kiosk_events

CLICKS = TableSpec(
    "fact_clicks",
    EVENT_KEY,
    ("event_month",),
    EVENT_DATES,
    sort_by=("event_date",),
    stamped=True,
)
VIEWS = TableSpec("dim_view", ("viewname",))
ELEMENTS = TableSpec("dim_element", ("sourceelementid", "elementname"))

CLICK_SESSION_KEY = ["locationid", "eventtoken"]
MISSING_NAME_PLACEHOLDER = "None"

IN_SCREEN_CATEGORY = (
    "eventcategory IN ('insight', 'Order', 'StoreTiming', 'BusinessHours', 'Session')"
)

_ACTION_SCHEMA = "struct<view string, element string, elementId string, quantity string, itemSessionId string>"
_ACTION_COLUMNS = (
    "viewname",
    "elementname",
    "sourceelementid",
    "itemsessionid",
    "quantity",
)
_OUTPUT_COLUMNS = (
    *EVENT_KEY,
    "deviceid",
    "dateid",
    *_ACTION_COLUMNS,
    "ordertypeid",
    "view_key",
    "element_key",
)
CLICK_COLUMNS = (*_OUTPUT_COLUMNS, "syscosmosts", "event_time", *EVENT_DATES)


def get_screen_actions(events: DataFrame) -> DataFrame:
    """Return all screen events, including duplicates, parsed with :func:`parse_actions`."""
    screen_events = kiosk_events(
        events, f"eventmodule = 'kiosk' AND {IN_SCREEN_CATEGORY}"
    )
    return parse_actions(
        with_event_identity(repartition_if_small(screen_events, "token"))
    )


def parse_actions(screen_events: DataFrame) -> DataFrame:
    """Parse each payload once into action columns and drop it. Requires ``eventtoken`` and ``deviceid``.

    ``has_element`` distinguishes a real element id from the placeholder for a missing one.
    """
    element_id = null_if_blank("payload.elementId")
    action_columns = {
        "viewname": null_if_blank("payload.view"),
        "elementname": F.coalesce(
            null_if_blank("payload.element"), F.lit(MISSING_NAME_PLACEHOLDER)
        ),
        "sourceelementid": F.coalesce(element_id, F.lit(MISSING_NAME_PLACEHOLDER)),
        "itemsessionid": null_if_blank("payload.itemSessionId"),
        "quantity": extract_field("payload.quantity", "int"),
        "has_element": element_id.isNotNull(),
        "has_payload": F.expr("(eventdata <> '') IS TRUE"),
    }
    parsed = with_parsed_payload(
        screen_events, null_if_empty("eventdata"), _ACTION_SCHEMA
    ).withColumns(action_columns)
    return parsed.selectExpr(*EVENT_KEY, *EVENT_VERSION, "deviceid", *action_columns)


def extend_ui_dimensions(warehouse: Warehouse, actions: DataFrame) -> list[DataFrame]:
    """Append new views and elements from ``actions`` and return both dimensions in full."""
    with cached(
        actions.select(*VIEWS.keys, *ELEMENTS.keys, "has_element").distinct()
    ) as distinct_members:
        views = (
            distinct_members.filter("viewname IS NOT NULL")
            .select(*VIEWS.keys)
            .distinct()
        )
        elements = (
            distinct_members.filter("has_element").select(*ELEMENTS.keys).distinct()
        )
        append_tasks = [
            partial(append_members, warehouse[VIEWS], views, "view_key"),
            partial(append_members, warehouse[ELEMENTS], elements, "element_key"),
        ]
        return run_concurrently(warehouse.spark, append_tasks)


def clicks(actions: DataFrame, known_locations: DataFrame) -> DataFrame:
    """Deduplicate screen events, then keep those with a payload and a known location."""
    return (
        deduplicate_events(actions)
        .filter("has_payload")
        .join(known_locations, "locationid", "left_semi")
    )


def get_first_order_per_session(orders: DataFrame) -> DataFrame:
    """Return the order with the lowest id in each session, as a lookup keyed by :data:`CLICK_SESSION_KEY`."""
    session_orders = orders.filter("ordersessionid IS NOT NULL").withColumnRenamed(
        "ordersessionid", "eventtoken"
    )
    return as_lookup(
        first_per_key(session_orders, CLICK_SESSION_KEY, ["transactionheaderid"]),
        CLICK_SESSION_KEY,
    )


def discover_actions(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Materialize :func:`get_screen_actions`, add new views and elements to the dimensions, and return the actions."""
    actions = materialize(get_screen_actions(events))
    extend_ui_dimensions(warehouse, actions)
    return actions


def _filter_new_actions(warehouse: Warehouse, actions: DataFrame) -> DataFrame:
    """Return ``actions`` not yet stored. History is filtered by session, as there are far fewer sessions than clicks."""
    if not warehouse[CLICKS].exists:
        return actions
    session_keys = BatchKeys(with_event_dates(actions), CLICK_SESSION_KEY, EVENT_DATES)
    existing_clicks = session_keys.among(
        warehouse[CLICKS].read().select(*EVENT_KEY, *EVENT_DATES)
    )
    return unseen(actions, hashed_lookup(existing_clicks.select(*EVENT_KEY)), EVENT_KEY)


def _get_session_order_types(warehouse: Warehouse, actions: DataFrame) -> DataFrame:
    is_first_load = not warehouse[CLICKS].exists
    sessions = actions.select(*CLICK_SESSION_KEY)
    orders = (
        warehouse[SESSION_ORDERS].read()
        if is_first_load
        else lookup_session_orders(warehouse, sessions)
    )
    return hashed_lookup(
        get_first_order_per_session(orders).select(*CLICK_SESSION_KEY, "ordertypeid"),
        broadcast=False,
    )


def resolve_clicks(
    warehouse: Warehouse, actions: DataFrame, known_locations: DataFrame
) -> DataFrame:
    """Return new :func:`clicks` with their view and element keys and the type of their session's first order.

    Orders are joined last, using a shuffle join. This co-locates duplicate clicks, so deduplication needs
    one sort and no extra shuffle, unless adaptive query execution has split a skewed session.
    """
    dimensions = (
        known_locations.select("locationid"),
        warehouse[VIEWS].read(),
        warehouse[ELEMENTS].read(),
    )
    lookup_tasks = [
        partial(_filter_new_actions, warehouse, actions),
        partial(_get_session_order_types, warehouse, actions),
        *(partial(hashed_lookup, dimension) for dimension in dimensions),
    ]
    new_actions, order_types, location_lookup, views, elements = run_concurrently(
        warehouse.spark, lookup_tasks
    )
    enriched_actions = (
        new_actions.join(views, list(VIEWS.keys), "left")
        .join(elements, list(ELEMENTS.keys), "left")
        .join(order_types, CLICK_SESSION_KEY, "left")
    )
    return clicks(enriched_actions, location_lookup).select(*CLICK_COLUMNS)


def prepare_clicks(
    warehouse: Warehouse, feeds: Feeds, events: DataFrame, known_locations: DataFrame
) -> DataFrame:
    """Update the UI dimensions and the order lookup, then build click rows with :func:`resolve_clicks`."""
    tasks = [
        partial(discover_actions, warehouse, events),
        partial(index_pending_orders, warehouse, feeds),
    ]
    return resolve_clicks(
        warehouse, run_concurrently(warehouse.spark, tasks)[0], known_locations
    )


def load_click_facts(warehouse: Warehouse, feeds: Feeds) -> None:
    """Append new clicks from the pending folders."""

    def load_batch(events: DataFrame) -> None:
        warehouse[CLICKS].append(
            prepare_clicks(warehouse, feeds, events, locations(feeds.org_feed))
        )

    FolderRegistry(warehouse, CLICKS.name).load_pending(
        load_batch, feeds.deliveries("device_events")
    )


@job
def dim_ui_members(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive views and elements from event payloads, as no feed lists them, and assign stable surrogate keys."""
    actions = get_screen_actions(Feeds(spark, source_dir).device_events)
    views, elements = extend_ui_dimensions(Warehouse(spark, warehouse_dir), actions)
    views = views.selectExpr(
        "'view' AS kind",
        "viewname AS member_name",
        "'' AS sourceelementid",
        "view_key AS member_key",
    )
    return views.union(
        elements.selectExpr(
            "'element'", "elementname", "sourceelementid", "element_key"
        )
    )


@job
def clickstream(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Append new screen actions, enriched with view, element and order type, for navigation analysis.

    ``since`` (``yyyy/MM/dd/HH``) skips earlier hours when scanning for pending folders.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_click_facts(warehouse, Feeds(spark, source_dir, since=since))
    return warehouse[CLICKS].read().select(*_OUTPUT_COLUMNS)
