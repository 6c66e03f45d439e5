"""Stream raw JSON files from the landing zone into the staging tables.

Each micro-batch lists the hourly folders with new files and reads the files with no recorded outcome. It persists
the outcomes first, which pins each document to one source file, and then writes the staging tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.numbers import fill_nulls_with_zero
from trayline.jobs import job
from trayline.operators.merge import left_join
from trayline.operators.probing import concerning, build_date_filter
from trayline.operators.ranking import first_per_key
from trayline.operators.reshape import union_all
from trayline.operators.skew import as_lookup
from trayline.session import materialize, materialize_all, materialize_with_metrics
from trayline.sources.landing import (
    HOURLY_PARTITIONING,
    LandingZone,
    parse_documents,
    with_folder_hour,
)
from trayline.sources.schemas import EVENT_FIELDS, ORDER_FIELDS
from trayline.sources.warehouse import Table, TableSpec, Warehouse
from trayline.staging.entities import (
    ENTITIES,
    IS_PLACED,
    IS_REFUND,
    ORDER_KEY,
    with_order_identifiers,
)
from trayline.staging.events import ROUTES
from trayline.staging.ingest import (
    BAD_EVENT_FILES,
    BAD_ORDER_FILES,
    FILE_KEY,
    select_bad_records,
)
from trayline.staging.orders import DOCUMENT_CLAIMS, LINEAGE_COLUMNS, STAGING_TABLES
from trayline.streaming.runner import run_stream

FILE_OUTCOMES = TableSpec("landed_file_outcomes", FILE_KEY, **HOURLY_PARTITIONING)

_DOCUMENT_KEY = ("target", "docid", "locationid")
_ORDER_TARGETS = {"order": IS_PLACED, "refund": IS_REFUND}
_EVENT_TARGETS = {route: condition for route, (condition, _) in ROUTES.items()}


def _read_new_files(
    landing_zone: LandingZone, outcomes_table: Table, listing: DataFrame, number: int
) -> DataFrame:
    """Read the listed files that no earlier batch read successfully. A retried batch rereads its own files."""
    listing = materialize(with_folder_hour(listing))
    if outcomes_table.exists:
        processed_files = outcomes_table.read().filter(
            build_date_filter(listing, ["folder_hour"])
        )
        listing = listing.join(
            processed_files.filter(f"batch_number < {number} AND NOT read_failed"),
            "file_path",
            "left_anti",
        )
    pending_files, metrics = materialize_with_metrics(listing, files=F.count("*"))
    return landing_zone.read_files(pending_files, metrics["files"]).drop("size")


def _extract_file_metadata(
    parsed_df: DataFrame, target_conditions: dict[str, str]
) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{target}'"
        for target, condition in target_conditions.items()
    )
    key_exprs = f"CASE {when_clauses} END AS target", "id AS docid", "locationid"
    return with_folder_hour(parsed_df).selectExpr(
        "file_path", "folder_hour", "is_bad", "read_failed", *key_exprs
    )


def _with_outcome(files: DataFrame, outcomes_table: Table) -> DataFrame:
    """Add each file's ``outcome``. A document is staged from its first file; the lowest path breaks ties in a batch."""
    claims = files.filter("target IS NOT NULL").selectExpr(
        *_DOCUMENT_KEY, "file_path", "true AS is_new"
    )
    if outcomes_table.exists:
        existing_claims = (
            outcomes_table.read()
            .filter("outcome = 'staged'")
            .selectExpr(*_DOCUMENT_KEY, "file_path", "false AS is_new")
        )
        claims = claims.union(concerning(existing_claims, claims, _DOCUMENT_KEY))
    first_files = claims.groupBy(*_DOCUMENT_KEY).agg(
        F.expr("min(struct(is_new, file_path)).file_path AS first_file")
    )
    outcome_expr = """CASE WHEN is_bad THEN 'bad' WHEN target IS NULL THEN 'ignored'
        WHEN file_path = first_file THEN 'staged' ELSE 'duplicate' END"""
    classified_df = left_join(
        files, as_lookup(first_files, _DOCUMENT_KEY), _DOCUMENT_KEY
    ).withColumn("outcome", F.expr(outcome_expr))
    return classified_df.drop("is_bad", "first_file")


def _stage_batch(
    landing_dir: str, warehouse: Warehouse, listing: DataFrame, number: int
) -> None:
    outcomes_table = warehouse[FILE_OUTCOMES]
    files = _read_new_files(
        LandingZone(warehouse.spark, landing_dir), outcomes_table, listing, number
    )
    if number and files.isEmpty():
        return
    orders, events = materialize_all(
        parse_documents(files.filter("startswith(file_path, 'orders/')"), ORDER_FIELDS),
        parse_documents(files.filter("startswith(file_path, 'events/')"), EVENT_FIELDS),
    )
    classified_df = _with_outcome(
        _extract_file_metadata(orders, _ORDER_TARGETS).union(
            _extract_file_metadata(events, _EVENT_TARGETS)
        ),
        outcomes_table,
    )
    classified_df = materialize(
        classified_df.withColumn("batch_number", F.lit(number).cast("long"))
    )
    outcomes_table.upsert(classified_df)

    files_to_stage = classified_df.filter("outcome = 'staged'")
    documents = with_order_identifiers(
        orders.join(files_to_stage, "file_path", "left_semi")
    )
    events_to_stage = events.join(files_to_stage, "file_path", "left_semi").drop(
        "body", "read_failed", "is_bad"
    )
    claims = first_per_key(documents, ORDER_KEY, ["file_path"])
    warehouse[DOCUMENT_CLAIMS].insert_new(
        claims.selectExpr(*ORDER_KEY, "bronze_folderpath AS claimed_by")
    )
    warehouse.insert_new(
        {
            **{
                STAGING_TABLES[entity.name]: entity.rows(
                    documents, (*LINEAGE_COLUMNS, "file_path")
                )
                for entity in ENTITIES
            },
            **{
                table: events_to_stage.filter(condition)
                for condition, table in ROUTES.values()
            },
            BAD_ORDER_FILES: select_bad_records(orders),
            BAD_EVENT_FILES: select_bad_records(events),
        }
    )


def build_file_outcome_report(warehouse: Warehouse) -> DataFrame:
    """Return each streamed file's outcome and its total row count across the staging tables."""
    tables = (*STAGING_TABLES.values(), *(table for _, table in ROUTES.values()))
    staged_rows = union_all(
        warehouse[spec].read().select("file_path") for spec in tables
    )
    counts = staged_rows.groupBy("file_path").agg(F.count("*").alias("staged_rows"))
    files = (
        warehouse[FILE_OUTCOMES].read().select("file_path", "outcome", *_DOCUMENT_KEY)
    )
    return files.join(counts, "file_path", "left").withColumns(
        fill_nulls_with_zero("staged_rows")
    )


@job
def follow_landed_files(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    interval: str | None = None,
    sweep_seconds: int = 3600,
) -> DataFrame:
    """Stream raw order and event files into the twelve staging tables, deduplicating by document.

    Bad files are quarantined and never fail the stream. Files must be written atomically. The latest hours are
    scanned on every trigger; older hours are scanned for late files at startup and every ``sweep_seconds``. Returns
    one row per file: 'staged', 'duplicate' (document already staged), 'ignored' (no matching target) or 'bad'.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    listings = LandingZone(spark, landing_dir).stream_files(sweep_seconds)
    run_stream(
        listings, warehouse, FILE_OUTCOMES, partial(_stage_batch, landing_dir), interval
    )
    return build_file_outcome_report(warehouse)
