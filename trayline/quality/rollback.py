"""Roll back a bad load from the order and event fact tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.facts.checkins import CHECKINS
from trayline.facts.clicks import CLICKS
from trayline.facts.devices import DEVICE_STATES, TELEMETRY
from trayline.facts.events import EVENTS
from trayline.facts.funnel import FUNNELS, RUNNING_FUNNELS
from trayline.facts.incidents import INCIDENTS
from trayline.facts.lines import LINE_MODIFIERS, LINES
from trayline.facts.orders import ORDERS
from trayline.facts.payments import PAYMENTS, REFUNDS
from trayline.jobs import job
from trayline.operators.probing import BatchKeys
from trayline.operators.reshape import union_all, union_labelled
from trayline.session import map_concurrently
from trayline.sources.runs import STORED_AT, instant, parse_utc_time
from trayline.sources.warehouse import Table, Warehouse
from trayline.staging.entities import ORDER_KEY

# Fact table name -> (table spec, column summed for the control total).
REVERSIBLE_FACTS = {
    "fact_orders": (ORDERS, "ordertotal"),
    "fact_order_lines": (LINES, "itemunitprice"),
    "fact_line_modifiers": (LINE_MODIFIERS, "modifierprice"),
    "fact_payments": (PAYMENTS, "paymentamt"),
    "fact_refunds": (REFUNDS, "refundamount"),
    "fact_events": (EVENTS, None),
    "clickstream": (CLICKS, None),
    "session_funnel": (FUNNELS, "totalordertime"),
    "fact_checkins": (CHECKINS, "amountpaid"),
    "order_failure_incidents": (INCIDENTS, None),
    "device_state": (DEVICE_STATES, None),
    "device_telemetry": (TELEMETRY, None),
}
_CHILD_TABLES = (LINES, LINE_MODIFIERS, PAYMENTS)


def _delete_children(
    table: Table, is_recent: Column, recent_order_keys: BatchKeys
) -> None:
    """Delete recent child rows and cascade the deletion of recent orders.

    The few older child rows that were loaded before their order header are matched by order key.
    """
    is_older = ~is_recent.eqNullSafe(True)
    early_child_keys = BatchKeys(
        recent_order_keys.among(table.read().filter(is_older).select(*ORDER_KEY)),
        ORDER_KEY,
    )
    table.rewrite(
        lambda df: df.filter(is_recent).unionByName(early_child_keys.among(df)),
        lambda df: early_child_keys.outside(df.filter(is_older)),
    )


def _compute_remaining_totals(table: Table, amount_column: str | None) -> DataFrame:
    total_expr = (
        f"sum(CAST({amount_column} AS decimal(16,3)))"
        if amount_column
        else "CAST(NULL AS decimal(26,3))"
    )
    return (
        table.read()
        .groupBy("locationid")
        .agg(F.count("*").alias("kept"), F.expr(total_expr).alias("total"))
    )


@job
def roll_back(
    spark: SparkSession,
    warehouse_dir: str,
    since: str,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Delete rows inserted at or after ``since`` (UTC) from all order and event facts, or from the given ``tables``.

    Rows are selected by insertion time, not event time. Older rows retain any later updates, and dimensions,
    registries and load watermarks are unchanged. Child rows are deleted before their order headers, and each
    table is updated atomically, so an interrupted run loses no retained rows and a rerun completes the rollback.
    Returns the deleted and retained row counts and the remaining control total, by table and location.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    is_recent = F.col(STORED_AT) >= instant(parse_utc_time(since))
    targets = {name: REVERSIBLE_FACTS[name] for name in tables or REVERSIBLE_FACTS}
    if ORDERS.name in targets:
        targets |= {spec.name: REVERSIBLE_FACTS[spec.name] for spec in _CHILD_TABLES}
    facts = {
        name: warehouse[spec]
        for name, (spec, _) in targets.items()
        if warehouse[spec].exists
    }
    if not facts:
        raise FileNotFoundError(
            f"{warehouse.folder} holds none of {', '.join(targets)}."
        )
    RUNNING_FUNNELS.fold(warehouse)
    counts_before = {
        name: table.read().groupBy("locationid").count()
        for name, table in facts.items()
    }

    child_tables = [
        table
        for table in facts.values()
        if table.spec in _CHILD_TABLES and ORDERS.name in facts
    ]
    if child_tables:
        recent_order_keys = BatchKeys(
            warehouse[ORDERS].read().filter(is_recent), ORDER_KEY
        )
        map_concurrently(
            spark,
            lambda table: _delete_children(table, is_recent, recent_order_keys),
            child_tables,
        )
    other_tables = [table for table in facts.values() if table not in child_tables]
    map_concurrently(spark, lambda table: table.delete_where(is_recent), other_tables)

    totals_after = {
        name: _compute_remaining_totals(table, targets[name][1])
        for name, table in facts.items()
    }
    totals = union_all(
        [union_labelled(stats, "table_name") for stats in (counts_before, totals_after)]
    )
    return totals.groupBy("table_name", "locationid").agg(
        F.expr("coalesce(sum(count), 0) - coalesce(sum(kept), 0) AS rows_deleted"),
        F.expr("coalesce(sum(kept), 0) AS rows_kept"),
        F.max("total").alias("kept_total"),
    )
