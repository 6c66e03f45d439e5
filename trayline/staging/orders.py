"""Flatten order documents into the ten staging tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.numbers import money_sum
from trayline.jobs import job
from trayline.operators.merge import left_join
from trayline.operators.probing import concerning
from trayline.operators.ranking import first_per_key
from trayline.operators.reshape import union_all
from trayline.session import cached, map_concurrently
from trayline.sources.bookkeeping import FolderRegistry
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import Table, TableSpec, Warehouse
from trayline.staging.entities import (
    ENTITIES,
    ORDER_KEY,
    Entity,
    with_order_identifiers,
)

LINEAGE_COLUMNS = (
    *ORDER_KEY,
    "orderid",
    "ordersessionid",
    "orderdateutc",
    "istestorder",
    "syscosmosts",
    "bronze_folderpath",
)

ORDER_STAGING = "order_staging"
STAGING_TABLES = {
    entity.name: TableSpec(f"stg_{entity.table}", ORDER_KEY) for entity in ENTITIES
}
DOCUMENT_CLAIMS = TableSpec("stg_document_claims", ORDER_KEY)


def stage_documents(warehouse: Warehouse, order_docs: DataFrame) -> None:
    """Stage each document once, from its first delivery, regardless of how deliveries are batched.

    The delivery is recorded in the claims table before any rows are staged. Later deliveries are ignored, even
    for tables where the first produced no rows, while a retry of the recorded delivery completes any missed writes.
    """
    claims = warehouse[DOCUMENT_CLAIMS]
    docs = first_per_key(
        with_order_identifiers(order_docs), ORDER_KEY, ["bronze_folderpath"]
    )
    if claims.exists:
        docs_with_claims = left_join(
            docs,
            concerning(claims.read(), with_order_identifiers(order_docs), ORDER_KEY),
            ORDER_KEY,
        )
        docs = docs_with_claims.filter(
            "claimed_by IS NULL OR claimed_by = bronze_folderpath"
        )
    with cached(docs):
        # An unclaimed document cannot be in any table yet, so only retries need to check for existing keys.
        is_retry = claims.exists and not docs.filter("claimed_by IS NOT NULL").isEmpty()
        write = Table.insert_new if is_retry else Table.append

        def stage_entity(entity: Entity) -> None:
            write(
                warehouse[STAGING_TABLES[entity.name]],
                entity.rows(docs, LINEAGE_COLUMNS),
            )

        write(claims, docs.selectExpr(*ORDER_KEY, "bronze_folderpath AS claimed_by"))
        map_concurrently(warehouse.spark, stage_entity, ENTITIES)


def staged_rows(warehouse: Warehouse) -> DataFrame:
    """Return the order key, source folder, ``entity`` and ``amount`` of every staged row."""
    return union_all(
        warehouse[STAGING_TABLES[entity.name]]
        .read()
        .selectExpr(
            *ORDER_KEY,
            "bronze_folderpath",
            f"'{entity.name}' AS entity",
            f"{entity.amount} AS amount",
        )
        for entity in ENTITIES
    )


def summarize_staged_documents(warehouse: Warehouse) -> DataFrame:
    """Return each staged document's row count per table and its order total or refund amount."""
    counts = [
        F.expr(f"count_if(entity = '{entity.name}') AS {entity.table}")
        for entity in ENTITIES
    ]
    amount = F.expr("max(if(entity IN ('header', 'refund'), amount, NULL)) AS amount")
    return (
        staged_rows(warehouse)
        .groupBy(*ORDER_KEY, "bronze_folderpath")
        .agg(*counts, amount)
    )


@job
def distribute_order_entities(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Stage one hourly order folder, or all pending folders, and return control totals by folder and entity."""
    order_docs = Feeds(spark, source_dir).deliveries("order_docs")
    warehouse = Warehouse(spark, warehouse_dir)
    FolderRegistry(warehouse, ORDER_STAGING).load_pending(
        partial(stage_documents, warehouse), order_docs.only(folder)
    )
    totals = (F.count("*").alias("row_count"), money_sum("amount").alias("amount"))
    return staged_rows(warehouse).groupBy("bronze_folderpath", "entity").agg(*totals)
