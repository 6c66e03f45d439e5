"""Backfill of stored clicks whose order or screen was unknown at load time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.facts.clicks import (
    CLICK_SESSION_KEY,
    CLICKS,
    VIEWS,
    get_first_order_per_session,
)
from trayline.facts.orders import read_placed_orders
from trayline.jobs import job
from trayline.operators.merge import left_join
from trayline.session import materialize
from trayline.sources.warehouse import Warehouse

# SQL expression for each backfilled column. A matched order's values take precedence, even when null.
_BACKFILL_EXPRESSIONS = {
    "ordertypeid": "if(placed IS NULL, ordertypeid, placed.ordertypeid)",
    "deviceid": "if(placed IS NULL, deviceid, placed.kioskid)",
    "view_key": "coalesce(known_view, view_key)",
}


@job
def backfill_clicks(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Backfill stored clicks with their view key and the order type and kiosk of their session's first order.

    Only folders with changes are rewritten, in a single atomic write. Returns one row per session from
    the updated table, with the number of clicks whose device changed or whose view key was filled.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse[CLICKS]
    views = warehouse[VIEWS].read().withColumnRenamed("view_key", "known_view")
    orders = get_first_order_per_session(read_placed_orders(warehouse))
    orders = materialize(
        orders.selectExpr(*CLICK_SESSION_KEY, "struct(ordertypeid, kioskid) AS placed")
    )

    def join_lookups(clicks: DataFrame) -> DataFrame:
        return clicks.join(views, "viewname", "left").join(
            orders, CLICK_SESSION_KEY, "left"
        )

    def find_stale_clicks(clicks: DataFrame) -> DataFrame:
        return join_lookups(clicks).filter(
            " OR ".join(
                f"NOT {name} <=> {expr}" for name, expr in _BACKFILL_EXPRESSIONS.items()
            )
        )

    def apply_backfill(clicks: DataFrame) -> DataFrame:
        return join_lookups(clicks).selectExpr(
            *(
                f"{_BACKFILL_EXPRESSIONS.get(name, name)} AS {name}"
                for name in clicks.columns
            )
        )

    change_counts = (
        join_lookups(table.read())
        .groupBy(*CLICK_SESSION_KEY)
        .agg(
            F.expr(
                f"count_if(NOT deviceid <=> {_BACKFILL_EXPRESSIONS['deviceid']}) AS devices_changed"
            ),
            F.expr(
                "count_if(view_key IS NULL AND known_view IS NOT NULL) AS views_filled"
            ),
        )
    )
    table.rewrite(find_stale_clicks, apply_backfill)
    sessions = (
        table.read()
        .groupBy(*CLICK_SESSION_KEY)
        .agg(
            F.count("*").alias("clicks"),
            F.min("ordertypeid").alias("ordertypeid"),
            F.min("deviceid").alias("deviceid"),
        )
    )
    return left_join(sessions, change_counts, CLICK_SESSION_KEY)
