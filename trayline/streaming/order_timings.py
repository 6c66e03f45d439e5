"""Enrich streamed orders with the page timings of their sessions.

Orders are stored on arrival. A stream-stream join matches them to events that arrive within a time bound,
and the matches are appended as partial aggregates without scanning historical data. Events outside the bound
are reconciled through the tables: every few batches, and when the stream stops, all sessions seen since the
last merge are merged into the stored sessions and orders.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.facts import timings
from trayline.facts.milestones import build_milestone_merge_policy
from trayline.facts.orders import get_order_deliveries
from trayline.facts.timings import PAGE_MILESTONES, SESSION_KEY
from trayline.functions.times import epoch_to_date
from trayline.jobs import job
from trayline.operators.merge import update
from trayline.operators.ranking import first_per_key
from trayline.operators.reshape import union_all
from trayline.session import materialize, run_concurrently
from trayline.sources import accumulated
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.entities import ORDER_KEY
from trayline.streaming.runner import (
    STATE_SECONDS,
    run_stream,
    read_inbox,
    with_arrival_period,
)

ORDER_TIMINGS = TableSpec("order_timings", ORDER_KEY, partition_by=("received_date",))
# Partial milestone aggregates awaiting merge: per session (null order id), or per order matched by the join.
TIMING_PARTS = TableSpec("order_timings_parts")

_SESSION_ORDER_KEY = (*SESSION_KEY, "transactionheaderid")
_MILESTONE_MERGE_POLICY = build_milestone_merge_policy(PAGE_MILESTONES)


def _join_events_to_orders(
    orders: DataFrame, events: DataFrame, window_seconds: int
) -> DataFrame:
    """Join events to orders on the session key where both arrived in the same or adjacent windows."""
    order_keys = with_arrival_period(
        orders.select(*_SESSION_ORDER_KEY), window_seconds
    ).alias("placed")
    session_condition = " AND ".join(
        f"placed.{key} = seen.{key}" for key in SESSION_KEY
    )
    time_bound = f"INTERVAL {window_seconds} SECONDS"
    time_condition = f"seen.arrival >= placed.arrival - {time_bound} AND seen.arrival <= placed.arrival + {time_bound}"
    joined_df = order_keys.join(
        with_arrival_period(events, window_seconds).alias("seen"),
        F.expr(f"{session_condition} AND {time_condition}"),
    )
    return joined_df.select(
        "placed.transactionheaderid", *(f"seen.{name}" for name in events.columns)
    )


def _store_batch(warehouse: Warehouse, batch: DataFrame, number: int) -> None:
    batch = materialize(batch)
    documents = batch.filter("document IS NOT NULL").select("document.*")
    null_milestones = dict.fromkeys(PAGE_MILESTONES, F.lit(None).cast("timestamp_ntz"))
    orders = timings.with_durations(
        first_per_key(documents, ORDER_KEY, ["bronze_folderpath"]).withColumns(
            null_milestones
        )
    )
    milestones = timings.aggregate_page_milestones(
        batch.select("event.*"), _SESSION_ORDER_KEY
    )
    writes = [
        partial(
            warehouse[TIMING_PARTS].append,
            union_all([milestones, documents.select(*_SESSION_ORDER_KEY)]),
        ),
        partial(
            warehouse[ORDER_TIMINGS].insert_new,
            orders.withColumn("received_date", epoch_to_date("syscosmosts")),
        ),
    ]
    run_concurrently(warehouse.spark, writes)
    if (number + 1) % accumulated.BATCHES_PER_FOLD == 0:
        merge_timing_parts(warehouse)


def merge_timing_parts(warehouse: Warehouse) -> None:
    """Merge partial aggregates into the stored sessions, then update their orders with the merged milestones."""
    partial_aggregates = warehouse[TIMING_PARTS].read()
    if partial_aggregates.inputFiles():
        sessions = partial_aggregates.filter("transactionheaderid IS NULL").drop(
            "transactionheaderid"
        )
        timings.load_session_pages(
            warehouse,
            accumulated.aggregate_by_policy(
                sessions, SESSION_KEY, _MILESTONE_MERGE_POLICY
            ),
        )
        session_milestones = timings.stored_pages(warehouse, partial_aggregates).select(
            *SESSION_KEY, *PAGE_MILESTONES
        )
        warehouse[ORDER_TIMINGS].update(
            session_milestones,
            SESSION_KEY,
            _MILESTONE_MERGE_POLICY,
            derive=timings.with_durations,
        )
        warehouse[TIMING_PARTS].replace(partial_aggregates.limit(0))


def read_order_timings(warehouse: Warehouse) -> DataFrame:
    """Return streamed orders, combining their stored milestones with unmerged ones from the stream-stream join."""
    partial_aggregates = (
        warehouse[TIMING_PARTS].read().filter("transactionheaderid IS NOT NULL")
    )
    pending_milestones = accumulated.aggregate_by_policy(
        partial_aggregates.select(*_SESSION_ORDER_KEY, *PAGE_MILESTONES),
        _SESSION_ORDER_KEY,
        _MILESTONE_MERGE_POLICY,
    )
    timed_orders = timings.with_durations(
        update(
            warehouse[ORDER_TIMINGS].read(),
            pending_milestones,
            _SESSION_ORDER_KEY,
            _MILESTONE_MERGE_POLICY,
        )
    )
    return timed_orders.select(
        *ORDER_KEY, "ordersessionid", "ordertotal", *PAGE_MILESTONES, "totalordertime"
    )


@job
def follow_order_timings(
    spark: SparkSession,
    orders_dir: str,
    events_dir: str,
    warehouse_dir: str,
    interval: str | None = None,
    state_seconds: int = STATE_SECONDS,
) -> DataFrame:
    """Store each order on arrival and enrich it with page timings from events, regardless of which stream lags.

    Events arriving within ``state_seconds`` of their order apply immediately; the rest apply at the next merge.
    Both streams feed one query, so the table has a single writer and a single checkpoint.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    orders = get_order_deliveries(
        read_inbox(spark, "order_docs", orders_dir)
    ).selectExpr(
        *ORDER_KEY,
        "ordersessionid",
        "totals.total AS ordertotal",
        "syscosmosts",
        "bronze_folderpath",
    )
    events = timings.get_page_events(read_inbox(spark, "device_events", events_dir))
    events = union_all([events, _join_events_to_orders(orders, events, state_seconds)])
    combined_stream = union_all(
        [
            orders.selectExpr("struct(*) AS document"),
            events.selectExpr("struct(*) AS event"),
        ]
    )
    run_stream(combined_stream, warehouse, ORDER_TIMINGS, _store_batch, interval)
    merge_timing_parts(warehouse)
    return read_order_timings(warehouse)
