"""Refresh job for all dimensions that mirror a source feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.customers import CUSTOMERS
from trayline.dimensions.kiosks import KIOSKS
from trayline.dimensions.members import FeedDimension
from trayline.dimensions.menu import CATALOGS, CATEGORIES, LISTINGS, MENU_ITEMS
from trayline.dimensions.modifiers import GROUP_MODIFIERS, MODIFIER_GROUPS, MODIFIERS
from trayline.jobs import job
from trayline.operators.reshape import union_labelled
from trayline.session import map_concurrently
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import Warehouse

DIMENSIONS = {
    "catalog": CATALOGS,
    "category": CATEGORIES,
    "category_hierarchy": LISTINGS,
    "menu_item": MENU_ITEMS,
    "modifier_group": MODIFIER_GROUPS,
    "modifier": MODIFIERS,
    "group_modifier": GROUP_MODIFIERS,
    "kiosk": KIOSKS,
    "customer": CUSTOMERS,
}


@job
def refresh_dimensions(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    up_to: str | None = None,
) -> DataFrame:
    """Merge pending loads into the nine dimensions and return per-load metrics to help detect anomalies.

    ``up_to`` (``yyyy-MM-dd HH:mm:ss``) is an inclusive upper bound on the load timestamp.
    """
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    cutoff_filter = (
        F.col("sysinserttime") <= F.to_timestamp_ntz(F.lit(up_to))
        if up_to
        else F.lit(True)
    )

    def refresh_dimension(dimension: FeedDimension) -> DataFrame:
        dimension.merge(warehouse, feeds.read(dimension.feed).filter(cutoff_filter))
        return warehouse[dimension.load_log].read().drop("offered")

    load_logs = dict(
        zip(DIMENSIONS, map_concurrently(spark, refresh_dimension, DIMENSIONS.values()))
    )
    member_count_expr = (
        "sum(inserted) OVER (PARTITION BY dimension ORDER BY sysinserttime) AS members"
    )
    return union_labelled(load_logs, "dimension").selectExpr("*", member_count_expr)
