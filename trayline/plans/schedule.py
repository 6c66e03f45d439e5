"""Scheduled load that finds pending work in an hourly control table instead of scanning the feeds."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import locations, tenant_links
from trayline.facts.events import EVENTS, store_events
from trayline.facts.orders import ORDERS, order_headers, build_placed_orders
from trayline.functions.numbers import fill_nulls_with_zero
from trayline.functions.times import dateid
from trayline.jobs import job
from trayline.operators.reshape import union_all
from trayline.session import run_concurrently
from trayline.sources.bookkeeping import (
    advance_watermarks,
    in_folders,
    with_arrival_folder,
)
from trayline.sources.feeds import Feeds
from trayline.sources.runs import instant, parse_utc_time
from trayline.sources.warehouse import TableSpec, Warehouse

HOUR_REGISTRY = TableSpec("hour_registry", ("entity", "dateid"))

# Wait this long after an hour ends before loading it, to allow for late-arriving files.
GRACE_PERIOD = timedelta(hours=1)

# Source feed and target fact table for each entity.
_ENTITIES = {"orders": ("order_docs", ORDERS), "events": ("device_events", EVENTS)}
_OUTCOME_COLUMNS = {"run_number": "int", "file_count": "long", "facts_inserted": "long"}
_TIMESTAMP_COLUMNS = {"started_at": "timestamp_ntz", "completed_at": "timestamp_ntz"}


@job
def seed_hours(
    spark: SparkSession, warehouse_dir: str, first_day: str, last_day: str
) -> None:
    """Register each UTC hour in the inclusive date range (``yyyy-MM-dd``) as pending. Existing hours keep their status."""
    start_time = parse_utc_time(first_day)
    hour_offsets = spark.range(
        24 * ((parse_utc_time(last_day) - start_time).days + 1), numPartitions=1
    )
    hours = hour_offsets.select(
        F.timestamp_add("HOUR", "id", instant(start_time)).alias("hour_start")
    )
    null_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in (_OUTCOME_COLUMNS | _TIMESTAMP_COLUMNS).items()
    }
    hours = hours.withColumns(
        {
            "dateid": dateid("hour_start"),
            "hour_status": F.lit("pending"),
            **null_columns,
        }
    )
    entries = (
        with_arrival_folder(
            hours.withColumn("entity", F.lit(name)), name, F.col("hour_start")
        )
        for name in _ENTITIES
    )
    Warehouse(spark, warehouse_dir)[HOUR_REGISTRY].insert_new(union_all(entries))


def _count_by_folder(
    warehouse: Warehouse, feeds: Feeds, folders: Mapping[str, list[str]]
) -> DataFrame:
    """Count the distinct source documents and stored fact rows for each folder."""
    dfs = []
    for entity, (feed, fact_spec) in _ENTITIES.items():
        documents = (
            feeds.read(feed)
            .filter(in_folders(folders[entity]))
            .select("bronze_folderpath", "id")
            .distinct()
        )
        stored_facts = warehouse[fact_spec].read().filter(in_folders(folders[entity]))
        dfs += [
            documents,
            stored_facts.selectExpr("bronze_folderpath", "true AS is_fact"),
        ]
    by_folder = union_all(dfs).groupBy("bronze_folderpath")
    return by_folder.agg(
        F.count("id").alias("file_count"), F.count("is_fact").alias("facts_inserted")
    )


def _load_pending_hours(warehouse: Warehouse, feeds: Feeds) -> None:
    """Load all in-progress hours in one batch, updating their status only after the load succeeds."""
    registry = warehouse[HOUR_REGISTRY]
    is_in_progress = F.expr("hour_status = 'pending' AND started_at IS NOT NULL")
    entries = registry.read()
    in_progress = (
        entries.filter(is_in_progress).select("entity", "bronze_folderpath").collect()
    )
    if not in_progress:
        return
    folders = {
        entity: [
            folder for folder_entity, folder in in_progress if folder_entity == entity
        ]
        for entity in _ENTITIES
    }
    docs, events = (
        feeds.read(feed).filter(in_folders(folders[entity]))
        for entity, (feed, _) in _ENTITIES.items()
    )
    insert_tasks = [
        partial(
            warehouse[ORDERS].insert_new,
            order_headers(build_placed_orders(docs, locations(feeds.org_feed))),
        ),
        partial(store_events, warehouse, events, tenant_links(feeds.org_feed)),
    ]
    run_concurrently(warehouse.spark, insert_tasks)
    advance_watermarks(warehouse, [ORDERS, EVENTS])
    count_columns = ("file_count", "facts_inserted")
    processed_entries = (
        entries.filter(is_in_progress)
        .drop(*count_columns)
        .join(_count_by_folder(warehouse, feeds, folders), "bronze_folderpath", "left")
        .withColumns(fill_nulls_with_zero(*count_columns))
        .withColumn(
            "hour_status", F.expr("if(file_count > 0, 'completed', 'not found')")
        )
        .withColumn(
            "completed_at", instant(max(parse_utc_time(), warehouse.run.started_at))
        )
    )
    registry.replace(
        entries.filter(~is_in_progress).unionByName(processed_entries).hint("rebalance")
    )


@job
def load_due_hours(
    spark: SparkSession, source_dir: str, warehouse_dir: str, run_at: str | None = None
) -> None:
    """Insert new orders and events for all pending hours that ended at least an hour before ``run_at`` (UTC).

    Existing facts are never updated, and duplicates are detected regardless of their date. Each run marks its
    hours as started before loading them. If it is interrupted, the next run finishes exactly those hours first,
    so deduplication keeps the same deliveries as an uninterrupted run. ``run_at`` defaults to the current time.
    """
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir, parse_utc_time(run_at))
    _load_pending_hours(warehouse, feeds)
    entries = warehouse[HOUR_REGISTRY].read()
    now = warehouse.run.started_at
    is_closed = F.col("hour_start") <= instant(now - GRACE_PERIOD - timedelta(hours=1))
    is_due = F.expr("hour_status = 'pending'") & is_closed
    last_run, any_due = entries.agg(F.max("run_number"), F.bool_or(is_due)).first()
    if any_due:
        run_metadata = {
            "run_number": F.lit((last_run or 0) + 1),
            "started_at": instant(now),
        }
        updates = {
            name: F.when(is_due, value).otherwise(F.col(name))
            for name, value in run_metadata.items()
        }
        warehouse[HOUR_REGISTRY].replace(entries.withColumns(updates))
        _load_pending_hours(warehouse, feeds)


@job
def load_pending_hours(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: str = "2026-02-01",
    last_day: str = "2026-03-31",
    run_times: Sequence[str] = (
        "2026-03-09T01:30",
        "2026-03-09T02:30",
        "2026-04-01T00:30",
    ),
) -> DataFrame:
    """Seed the hour registry, run the scheduled load for each timestamp in ``run_times``, and return the registry."""
    warehouse = Warehouse(spark, warehouse_dir)
    seed_hours(spark, warehouse.folder, first_day, last_day)
    for run_at in run_times:
        load_due_hours(spark, source_dir, warehouse.folder, run_at)
    return (
        warehouse[HOUR_REGISTRY]
        .read()
        .select(*HOUR_REGISTRY.keys, "hour_status", *_OUTCOME_COLUMNS)
    )
