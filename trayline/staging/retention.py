"""Purge expired rows from the staging tables after a load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.operators.reshape import union_all
from trayline.session import map_concurrently
from trayline.sources.warehouse import Warehouse
from trayline.staging.entities import IS_NOT_TEST_ORDER
from trayline.staging.events import KIOSK_EVENTS, route_device_events
from trayline.staging.orders import STAGING_TABLES, distribute_order_entities

RETENTION_SECONDS = 600

_ORDER_TABLES = {
    name: STAGING_TABLES[name] for name in ("header", "item", "combo_component")
}
_TABLES = {**_ORDER_TABLES, "kiosk_event": KIOSK_EVENTS}


def _is_expired(df: DataFrame, retention_seconds: int) -> Column:
    high_watermark = df.agg(F.max("syscosmosts")).first()[0]
    return (
        F.lit(False)
        if high_watermark is None
        else F.col("syscosmosts") < high_watermark - retention_seconds
    )


def _purge_expired_rows(
    warehouse: Warehouse, entity: str, purge_condition: Column
) -> DataFrame:
    table = warehouse[_TABLES[entity]]
    deleted_df = table.read().filter(purge_condition).select("locationid")
    table.delete_where(purge_condition)
    retained_df = table.read().selectExpr("locationid", "syscosmosts AS kept_version")
    return union_all([deleted_df, retained_df]).withColumn("entity", F.lit(entity))


def purge_staging(
    warehouse: Warehouse, retention_seconds: int = RETENTION_SECONDS
) -> DataFrame:
    """Delete test orders and rows more than ``retention_seconds`` older than the latest non-test order or event.

    The retention window lets a session that spans an hour boundary join to its order in the next load. Returns
    retained and deleted row counts per entity and location.
    """
    non_test_orders = (
        warehouse[STAGING_TABLES["header"]].read().filter(IS_NOT_TEST_ORDER)
    )
    purge_conditions = dict.fromkeys(
        _ORDER_TABLES,
        _is_expired(non_test_orders, retention_seconds) | ~F.expr(IS_NOT_TEST_ORDER),
    )
    purge_conditions["kiosk_event"] = _is_expired(
        warehouse[KIOSK_EVENTS].read(), retention_seconds
    )
    purge_results = map_concurrently(
        warehouse.spark,
        lambda entity: _purge_expired_rows(warehouse, entity, purge_conditions[entity]),
        _TABLES,
    )
    return (
        union_all(purge_results)
        .groupBy("entity", "locationid")
        .agg(
            F.count("kept_version").alias("rows_kept"),
            F.count_if(F.isnull("kept_version")).alias("rows_deleted"),
            F.min("kept_version").alias("oldest_kept"),
        )
    )


@job
def expire_staging(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage pending orders and events, then purge rows outside the ten-minute retention window."""
    warehouse = Warehouse(spark, warehouse_dir)
    staging_jobs = (distribute_order_entities, route_device_events)
    map_concurrently(
        spark,
        lambda staging_job: staging_job(spark, source_dir, warehouse.folder),
        staging_jobs,
    )
    return purge_staging(warehouse)
