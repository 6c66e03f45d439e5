"""Incremental load of order documents and events into the order fact tables.

Events are aggregated to one row per session in three tables: page timings, line behaviour and A/B test assignments.
These are used first to backfill existing orders, then as lookups to enrich new ones. Stored tables are
filtered by the batch's keys, so a load shuffles only the batch and its matching rows, not the full history.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import locations
from trayline.facts import lines, orders, timings
from trayline.facts.lines import (
    BEHAVIOUR_COLUMNS,
    LINE_KEY,
    LINE_MODIFIERS,
    LINES,
    read_order_lines,
)
from trayline.facts.orders import (
    ORDER_TYPES,
    ORDERS,
    build_placed_orders,
    read_placed_orders,
)
from trayline.facts.payments import (
    PAYMENTS,
    REFUNDS,
    load_refunds,
    extract_order_payments,
)
from trayline.facts.timings import SESSION_KEY
from trayline.functions.numbers import fill_nulls_with_zero
from trayline.functions.times import epoch_to_date
from trayline.jobs import job
from trayline.operators.merge import MergePolicy, latest_version_policy, unseen
from trayline.operators.probing import (
    BatchKeys,
    concerning,
    build_date_filter,
    hashed_lookup,
)
from trayline.operators.reshape import union_all
from trayline.quality.validation import require_parents, require_unique
from trayline.session import materialize, materialize_all, run_concurrently
from trayline.sources.bookkeeping import FolderRegistry, advance_watermarks
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.entities import ORDER_KEY
from trayline.star import ORDER_LOAD

SESSION_BEHAVIOUR = TableSpec(
    "session_behaviour", SESSION_KEY, partition_by=("received_date",)
)
SESSION_EXPERIMENTS = TableSpec(
    "session_experiments", ("ordersessionid",), partition_by=("received_date",)
)

_CHILD_TABLES = (LINES, LINE_MODIFIERS, PAYMENTS)
_DELIVERY_KEY = [*ORDER_KEY, "bronze_folderpath"]


def _backfill_headers(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert session page timings and experiment assignments, and backfill missing values on existing headers."""
    pages, experiments = materialize_all(
        timings.session_pages(events), orders.get_experiment_assignments(events)
    )
    dated_experiments = experiments.withColumn(
        "received_date", epoch_to_date("assigned_by.syscosmosts")
    )

    def backfill_existing_headers() -> None:
        if warehouse[ORDERS].exists:
            timings.backfill_page_timings(warehouse[ORDERS], pages)
            orders.backfill_experiments(warehouse[ORDERS], experiments)

    merge_tasks = [
        backfill_existing_headers,
        partial(timings.load_session_pages, warehouse, pages),
        partial(
            warehouse[SESSION_EXPERIMENTS].upsert,
            dated_experiments,
            latest_version_policy("assigned_by"),
        ),
    ]
    run_concurrently(warehouse.spark, merge_tasks)


def _backfill_lines(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert session behaviour and update those sessions' existing order lines from the merged result."""
    table = warehouse[SESSION_BEHAVIOUR]
    batch_behaviour = materialize(lines.session_behaviour(events))
    table.upsert(batch_behaviour, MergePolicy(F.greatest, {"received_date": F.least}))
    # Before the first order load, the lines table can contain only placeholder rows.
    if warehouse[LINES].exists and "itemsessionid" in warehouse[LINES].read().columns:
        session_keys = BatchKeys(batch_behaviour, SESSION_KEY)
        line_keys = read_order_lines(warehouse).select(
            *dict.fromkeys([*LINE_KEY, *SESSION_KEY, "itemsessionid"])
        )
        lines.backfill_line_behaviour(
            warehouse, session_keys.among(line_keys), session_keys.among(table.read())
        )


def _find_new_headers(
    warehouse: Warehouse, docs: DataFrame, sites: DataFrame, run_number: int
) -> DataFrame:
    """Return headers that are not stored yet. Safe to run concurrently with the backfills, which never change keys."""
    table = warehouse[ORDERS]
    headers = orders.order_headers(build_placed_orders(docs, sites))
    if table.exists:
        existing_keys = concerning(
            table.read().select(*ORDER_KEY),
            orders.get_order_deliveries(docs),
            ORDER_KEY,
        )
        headers = unseen(headers, existing_keys, ORDER_KEY)
    return materialize(headers.withColumn("loaded_in_run", F.lit(run_number)))


def _load_headers(warehouse: Warehouse, headers: DataFrame) -> None:
    """Append new ``headers``, enriched with page timings, experiment assignments and order type keys."""
    lookup_tasks = [
        partial(timings.stored_pages, warehouse, headers),
        partial(
            concerning,
            warehouse[SESSION_EXPERIMENTS].read(),
            headers,
            SESSION_EXPERIMENTS.keys,
        ),
        partial(orders.extend_order_types, warehouse, headers),
    ]
    pages, experiments, order_types = run_concurrently(warehouse.spark, lookup_tasks)
    warehouse[ORDERS].append(
        timings.with_page_timings(headers, pages)
        .join(
            experiments.drop("assigned_by", "received_date"), "ordersessionid", "left"
        )
        .join(order_types.drop("ordertypelabel"), list(ORDER_TYPES.keys), "left")
    )


def _load_children(
    warehouse: Warehouse, docs: DataFrame, headers: DataFrame, sites: DataFrame
) -> None:
    """Load child rows from the same deliveries as ``headers``, including headers written by an interrupted run.

    Other deliveries are excluded by key. There are usually few, so they can be filtered out as documents are read.
    """
    unmatched_deliveries = (
        orders.get_order_deliveries(docs)
        .select(_DELIVERY_KEY)
        .join(headers, _DELIVERY_KEY, "left_anti")
        .distinct()
    )
    lookup_tasks = [
        partial(
            hashed_lookup,
            unmatched_deliveries.withColumnRenamed("transactionheaderid", "id"),
        ),
        partial(hashed_lookup, sites.select("locationid", "zone")),
        partial(concerning, warehouse[SESSION_BEHAVIOUR].read(), headers, SESSION_KEY),
    ]
    excluded_keys, time_zones, behaviour = run_concurrently(
        warehouse.spark, lookup_tasks
    )
    placed_orders = build_placed_orders(
        unseen(docs, excluded_keys, excluded_keys.columns), time_zones
    )
    child_tables = {
        LINES: lines.with_behaviour(lines.order_lines(placed_orders), behaviour),
        LINE_MODIFIERS: lines.line_modifiers(placed_orders),
        PAYMENTS: extract_order_payments(placed_orders),
    }
    has_history = any(warehouse[spec].exists for spec in child_tables)
    warehouse.insert_new(
        child_tables,
        BatchKeys(placed_orders, ORDER_KEY, ["businessdate"]) if has_history else None,
    )


def _load_and_validate_refunds(
    warehouse: Warehouse, docs: DataFrame, headers: DataFrame
) -> None:
    processed_refunds = load_refunds(warehouse, docs, headers)
    require_unique(
        concerning(warehouse[REFUNDS].read(), processed_refunds, ORDER_KEY),
        ORDER_KEY,
        REFUNDS.name,
    )


def validate_orders(warehouse: Warehouse, loaded_headers: DataFrame) -> None:
    """Raise if there are duplicate keys or orphaned child rows on the business dates in ``loaded_headers``."""
    date_filter = build_date_filter(loaded_headers, ["businessdate"])
    facts = {
        spec: warehouse[spec].read().filter(date_filter)
        for spec in (ORDERS, *_CHILD_TABLES)
    }
    checks = [
        partial(require_unique, df, spec.keys, spec.name) for spec, df in facts.items()
    ]
    checks += [
        partial(require_parents, facts[spec], facts[ORDERS], ORDER_KEY, spec.name)
        for spec in _CHILD_TABLES
    ]
    run_concurrently(warehouse.spark, checks)


def load_order_facts(warehouse: Warehouse, feeds: Feeds) -> None:
    """Load the pending order and event folders from ``feeds``."""
    registry = FolderRegistry(warehouse, ORDER_LOAD)
    sites = locations(feeds.org_feed)

    def load_batch(docs: DataFrame, events: DataFrame) -> None:
        backfill_tasks = (
            partial(backfill, warehouse, events)
            for backfill in (_backfill_headers, _backfill_lines)
        )
        preparation_tasks = [
            partial(_find_new_headers, warehouse, docs, sites, registry.run_number),
            *backfill_tasks,
        ]
        _load_headers(
            warehouse, run_concurrently(warehouse.spark, preparation_tasks)[0]
        )
        stored_headers = orders.read_orders_for_folders(warehouse, docs)
        loaded_headers = materialize(
            stored_headers.select(
                *_DELIVERY_KEY, "orderid", "ordersessionid", "businessdate"
            )
        )
        downstream_tasks = [
            partial(_load_children, warehouse, docs, loaded_headers, sites),
            partial(_load_and_validate_refunds, warehouse, docs, loaded_headers),
        ]
        run_concurrently(warehouse.spark, downstream_tasks)
        validate_orders(warehouse, loaded_headers)
        advance_watermarks(warehouse, [ORDERS, *_CHILD_TABLES, REFUNDS])

    registry.load_pending(
        load_batch, feeds.deliveries("order_docs"), feeds.deliveries("device_events")
    )


def order_summary(warehouse: Warehouse) -> DataFrame:
    """Return each stored order with the run that loaded it and its line, modifier and payment counts."""
    count_specs = {
        "line_count": LINES,
        "modifier_count": LINE_MODIFIERS,
        "payment_count": PAYMENTS,
    }
    child_dfs = [
        warehouse[spec].read().selectExpr(*ORDER_KEY, f"1 AS {name}")
        for name, spec in count_specs.items()
    ]
    counts = (
        union_all(child_dfs)
        .groupBy(*ORDER_KEY)
        .agg(*(F.count(name).alias(name) for name in count_specs))
    )
    header_columns = (
        "loaded_in_run",
        "dateid",
        "ordertotal",
        "paymentstatus",
        "orderstarttime",
        "sessionendtime",
    )
    headers = read_placed_orders(warehouse).select(*ORDER_KEY, *header_columns)
    return headers.join(counts, list(ORDER_KEY), "left").withColumns(
        fill_nulls_with_zero(*count_specs)
    )


@job
def load_orders(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    before: str | None = None,
    since: str | None = None,
) -> None:
    """Load all pending order and event folders, or only those before a given hour (``yyyy/MM/dd/HH``).

    Existing orders keep their amounts and child rows; late-arriving events and refunds only enrich them.
    Every step is idempotent and folders are registered last, so an interrupted run can be
    resumed by rerunning the job.
    ``since`` skips earlier hours when searching for pending folders.
    """
    load_order_facts(
        Warehouse(spark, warehouse_dir), Feeds(spark, source_dir, before, since)
    )


def _load_in_two_runs(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, split_at: str
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    load_orders(spark, source_dir, warehouse.folder, before=split_at)
    load_orders(spark, source_dir, warehouse.folder)
    return warehouse


@job
def load_order_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    split_at: str = "2026/03/09/00",
) -> DataFrame:
    """Backfill order facts up to the hour ``split_at``, load the remainder, and return a summary of each order."""
    return order_summary(_load_in_two_runs(spark, source_dir, warehouse_dir, split_at))


@job
def complete_order_facts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    split_at: str = "2026/03/09/00",
) -> DataFrame:
    """Load as in ``load_order_warehouse`` and return order lines with behaviour, A/B test, customer and order type."""
    warehouse = _load_in_two_runs(spark, source_dir, warehouse_dir, split_at)
    header_columns = ("abtestid", "customername", "ordertype_key")
    headers = read_placed_orders(warehouse).select(
        *ORDER_KEY, "loaded_in_run", *header_columns
    )
    order_types = (
        warehouse[ORDER_TYPES].read().select("ordertype_key", "ordertypelabel")
    )
    return (
        read_order_lines(warehouse)
        .join(headers.join(order_types, "ordertype_key", "left"), list(ORDER_KEY))
        .select(
            *LINE_KEY,
            "loaded_in_run",
            *BEHAVIOUR_COLUMNS,
            "upsellpromptitemid",
            *header_columns,
            "ordertypelabel",
        )
    )
