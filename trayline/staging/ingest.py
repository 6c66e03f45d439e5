"""Ingest raw order and event files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.operators.reshape import union_all
from trayline.session import cached
from trayline.sources.bookkeeping import FolderRegistry
from trayline.sources.landing import (
    HOURLY_PARTITIONING,
    LandingZone,
    parse_documents,
    with_folder_hour,
)
from trayline.sources.schemas import EVENT_FIELDS, ORDER_FIELDS
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.entities import (
    IS_PLACED,
    IS_NOT_TEST_ORDER,
    ORDER_ENTITIES,
    with_order_identifiers,
)
from trayline.staging.orders import LINEAGE_COLUMNS

FILE_KEY = ("file_path",)

SILVER_TABLES = {
    entity.table: TableSpec(
        f"silver_{entity.table}",
        FILE_KEY,
        partition_by=("date", "hour"),
        key_dates=("date",),
    )
    for entity in ORDER_ENTITIES
}
ORDER_FILES = TableSpec("order_files", FILE_KEY, **HOURLY_PARTITIONING)
BAD_ORDER_FILES = TableSpec("bad_order_files", FILE_KEY)
BAD_EVENT_FILES = TableSpec("bad_event_files", FILE_KEY)

# Full documents partitioned by arrival hour. The tables are named after the feeds so loads can read them as feeds.
ORDER_INTAKE = TableSpec("order_docs", FILE_KEY, **HOURLY_PARTITIONING)
EVENT_INTAKE = TableSpec("device_events", FILE_KEY, **HOURLY_PARTITIONING)


def select_bad_records(parsed_df: DataFrame) -> DataFrame:
    """Return the files or lines flagged as bad during parsing, with their raw text."""
    return parsed_df.filter("is_bad").select("file_path", "bronze_folderpath", "body")


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid parsed files or lines as intake table rows."""
    return with_folder_hour(parsed_df.filter("NOT is_bad")).drop(
        "body", "is_bad", "read_failed"
    )


def _write_orders(warehouse: Warehouse, parsed_df: DataFrame) -> None:
    outcome_expr = f"CASE WHEN is_bad THEN 'bad' WHEN {IS_PLACED} AND {IS_NOT_TEST_ORDER} THEN 'written' ELSE 'skipped' END"
    classified_df = with_order_identifiers(parsed_df).selectExpr(
        "*",
        f"{outcome_expr} AS outcome",
        "CAST(orderdateutc AS date) AS date",
        "hour(orderdateutc) AS hour",
    )
    report_columns = (
        "file_path",
        "outcome",
        "transactionheaderid",
        "locationid",
        "folder_hour",
    )
    warehouse[ORDER_FILES].upsert(
        with_folder_hour(classified_df).select(*report_columns)
    )
    orders = classified_df.filter("outcome = 'written'")
    passthrough_columns = (*LINEAGE_COLUMNS, "file_path", "date", "hour")
    flattened = {
        SILVER_TABLES[entity.table]: entity.rows(orders, passthrough_columns)
        for entity in ORDER_ENTITIES
    }
    warehouse.insert_new(
        {
            ORDER_INTAKE: select_valid_records(parsed_df),
            **flattened,
            BAD_ORDER_FILES: select_bad_records(parsed_df),
        }
    )


@job
def ingest_orders(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    hours: Sequence[str] | None = None,
    again: bool = False,
) -> DataFrame:
    """Flatten pending order files into nine tables partitioned by order date and hour.

    Valid documents are also stored in full for downstream loads, and bad files are quarantined with their
    raw text. Writes are idempotent per file, but a document redelivered in another file is written
    again. Hours are selected as in ``ingest_events``. Returns one row per file.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def ingest_batch(files: DataFrame, _: Sequence[str]) -> None:
        with cached(parse_documents(files, ORDER_FIELDS)) as parsed_df:
            _write_orders(warehouse, parsed_df)

    LandingZone(spark, landing_dir).take_pending(
        "orders", FolderRegistry(warehouse, "order_files"), ingest_batch, hours, again
    )
    return build_order_file_report(warehouse)


def build_order_file_report(warehouse: Warehouse) -> DataFrame:
    """Return each order file's ingestion outcome and its row counts in the silver tables."""
    silver_rows = union_all(
        warehouse[spec]
        .read()
        .selectExpr("file_path", "date", "hour", f"'{table}' AS entity")
        for table, spec in SILVER_TABLES.items()
    )
    files = warehouse[ORDER_FILES].read().drop("folder_hour")
    tables_to_count = [
        table
        for table in SILVER_TABLES
        if table not in ("headers", "modifier_sessions")
    ]
    return (
        files.join(silver_rows, "file_path", "left")
        .groupBy(
            *files.columns,
            F.col("date").alias("silver_date"),
            F.col("hour").alias("silver_hour"),
        )
        .agg(
            *(
                F.expr(f"count_if(entity = '{table}') AS {table}")
                for table in tables_to_count
            )
        )
    )


@job
def ingest_events(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    hours: Sequence[str] | None = None,
    again: bool = False,
) -> DataFrame:
    """Load pending event files into the intake table, leaving payloads as strings.

    Without ``hours``, every hour from the first folder to the last is expected. Hours without files are
    marked 'not found', and the latest hours stay 'open'; both are listed again on the next run, as are
    completed hours with late-arriving files. ``again`` reprocesses all files. Returns one row per file.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def ingest_batch(files: DataFrame, _: Sequence[str]) -> None:
        with cached(parse_documents(files, EVENT_FIELDS)) as parsed_df:
            warehouse.insert_new(
                {
                    EVENT_INTAKE: select_valid_records(parsed_df),
                    BAD_EVENT_FILES: select_bad_records(parsed_df),
                }
            )

    LandingZone(spark, landing_dir).take_pending(
        "events", FolderRegistry(warehouse, "event_files"), ingest_batch, hours, again
    )
    return build_event_file_report(warehouse)


def build_event_file_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per ingested event file, with event fields for valid files and only the path for bad ones."""
    valid_files = warehouse[EVENT_INTAKE].read().selectExpr("*", "false AS is_bad")
    # A file that was initially unreadable may have been ingested by a later run.
    bad_files = (
        warehouse[BAD_EVENT_FILES]
        .read()
        .join(valid_files, "file_path", "left_anti")
        .selectExpr("*", "true AS is_bad")
    )
    return union_all([valid_files, bad_files]).selectExpr(
        "file_path",
        "bronze_folderpath",
        "is_bad",
        "id",
        "application",
        "locationid",
        "eventmodule",
        "eventcategory",
        "eventtype",
        "token",
        "eventinstant",
        "eventdata",
        "syscosmosticks",
        "syscosmosts",
    )
