"""End-to-end pipeline from raw files to fact tables: compact, ingest, stage and load.

Each step tracks progress in its own registry, so it can resume independently after an interruption.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.facts.events import EVENTS, load_event_facts
from trayline.facts.lines import LINE_MODIFIERS, LINES
from trayline.facts.orders import ORDERS, read_placed_orders
from trayline.facts.payments import PAYMENTS, REFUNDS
from trayline.functions.numbers import money_sum
from trayline.jobs import job
from trayline.operators.reshape import union_all, union_labelled
from trayline.plans.orders import load_order_facts
from trayline.session import cached, map_concurrently, run_concurrently
from trayline.sources.bookkeeping import FolderRegistry
from trayline.sources.feeds import Feeds
from trayline.sources.landing import RAW_ENTITIES, LandingZone, parse_documents
from trayline.sources.schemas import EVENT_FIELDS, ORDER_FIELDS
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.compaction import (
    compact,
    compaction_ledger_columns,
    read_compacted,
)
from trayline.staging.entities import ORDER_KEY
from trayline.staging.events import EVENT_STAGING, stage_events
from trayline.staging.ingest import (
    EVENT_INTAKE,
    FILE_KEY,
    ORDER_INTAKE,
    select_bad_records,
    select_valid_records,
)
from trayline.staging.orders import ORDER_STAGING, stage_documents

BAD_LINES = {
    entity: TableSpec(f"bad_lines_of_{entity}", FILE_KEY) for entity in RAW_ENTITIES
}

_INTAKES = {
    "orders": (ORDER_INTAKE, ORDER_FIELDS),
    "events": (EVENT_INTAKE, EVENT_FIELDS),
}
_CHILD_AMOUNT_COLUMNS = {
    LINES: "itemunitprice",
    LINE_MODIFIERS: "modifierprice",
    PAYMENTS: "paymentamt",
}
_LINEAGE_COLUMNS = ("bronze_folderpath", "locationid")


def _ingest_compacted(
    landing: LandingZone,
    warehouse: Warehouse,
    hours: Sequence[str] | None,
    again: bool,
    entity: str,
) -> None:
    """Compact and ingest pending files. Compacted files are immutable, so each is ingested once in full, keyed by path."""
    intake_spec, fields = _INTAKES[entity]
    registry = FolderRegistry(warehouse, f"landed_{entity}")

    def ingest_batch(files: DataFrame, folders: Sequence[str]) -> None:
        compact(landing, registry, files, folders)
        with cached(
            parse_documents(read_compacted(landing, folders), fields)
        ) as records:
            warehouse.insert_new(
                {
                    intake_spec: select_valid_records(records),
                    BAD_LINES[entity]: select_bad_records(records),
                }
            )

    landing.take_pending(
        entity, registry, ingest_batch, hours, again, compaction_ledger_columns()
    )


def build_hourly_reconciliation(warehouse: Warehouse) -> DataFrame:
    """Return each fact table's row count and total amount by raw folder and location, plus bad record counts by folder."""
    headers = read_placed_orders(warehouse)
    order_lineage = headers.select(*ORDER_KEY, "bronze_folderpath")
    child_tables = {
        spec.name: warehouse[spec]
        .read()
        .join(order_lineage, list(ORDER_KEY))
        .selectExpr(*_LINEAGE_COLUMNS, f"{amount_column} AS amount")
        for spec, amount_column in _CHILD_AMOUNT_COLUMNS.items()
    }
    tables = {
        ORDERS.name: headers.selectExpr(*_LINEAGE_COLUMNS, "ordertotal AS amount"),
        **child_tables,
        REFUNDS.name: warehouse[REFUNDS]
        .read()
        .selectExpr(*_LINEAGE_COLUMNS, "refundamount AS amount"),
        EVENTS.name: warehouse[EVENTS].read().select(*_LINEAGE_COLUMNS),
        "bad_lines": union_all(
            warehouse[spec].read().select("bronze_folderpath")
            for spec in BAD_LINES.values()
        ),
    }
    aggregates = F.count("*").alias("row_count"), money_sum("amount").alias("amount")
    return (
        union_labelled(tables, "table_name")
        .groupBy("table_name", *_LINEAGE_COLUMNS)
        .agg(*aggregates)
    )


@job
def load_landing(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str,
    warehouse_dir: str | None = None,
    hours: Sequence[str] | None = None,
    again: bool = False,
) -> DataFrame:
    """Load pending hours of raw order and event files into the fact tables and return an hourly reconciliation.

    Each raw file is read once for compaction; downstream steps use the compacted records. The most recent
    hours stay open, and a late-arriving file reopens its hour regardless of age. ``hours`` limits the search,
    and ``again`` reprocesses those hours' raw files. ``source_dir`` contains the other feeds.
    """
    landing = LandingZone(spark, landing_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    map_concurrently(
        spark,
        partial(_ingest_compacted, landing, warehouse, hours, again),
        RAW_ENTITIES,
    )
    feeds = Feeds(spark, source_dir, intake=warehouse)
    order_registry, event_registry = (
        FolderRegistry(warehouse, name) for name in (ORDER_STAGING, EVENT_STAGING)
    )
    tasks = [
        partial(
            order_registry.load_pending,
            partial(stage_documents, warehouse),
            feeds.deliveries("order_docs"),
        ),
        partial(
            event_registry.load_pending,
            partial(stage_events, warehouse),
            feeds.deliveries("device_events"),
        ),
        partial(load_order_facts, warehouse, feeds),
        partial(load_event_facts, warehouse, feeds),
    ]
    run_concurrently(spark, tasks)
    return build_hourly_reconciliation(warehouse)
