"""Audit trails for table copies and menu changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.operators.changes import build_change_log
from trayline.operators.ranking import latest_per_key
from trayline.operators.reshape import union_labelled
from trayline.session import map_concurrently
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse

COPY_AUDITS = TableSpec("copy_audits")
MENU_CHANGES = TableSpec("menu_changes", ("locationid", "menuitemid", "changed_at"))

COPIED_FEEDS = ("order_docs", "device_events", "survey_responses")

# Menu columns tracked for changes, keyed by their name in the change log.
_AUDITED_COLUMNS = {
    "name": "menuitemname",
    "price": "itemunitprice",
    "calories": "calories",
    "deleted": "is_item_deleted",
}


def copy_spec(feed_name: str) -> TableSpec:
    """Return the table spec for the warehouse copy of a feed."""
    return TableSpec(f"copy_{feed_name}")


def _sync_copy(warehouse: Warehouse, feed_name: str, source_df: DataFrame) -> DataFrame:
    table = warehouse[copy_spec(feed_name)]
    before_df = table.read_or(source_df)
    watermark = before_df.agg(F.max("syscosmosts")).first()[0]
    table.append(
        source_df
        if watermark is None
        else source_df.filter(F.col("syscosmosts") > watermark)
    )
    metrics = (
        F.count("*").alias("record_count"),
        F.max("syscosmosts").alias("max_version"),
        F.max(F.col(source_df.columns[0]).cast("string")).alias("max_id"),
    )
    stages = {"source": source_df, "before": before_df, "after": table.read()}
    return union_labelled(
        {stage: df.agg(*metrics) for stage, df in stages.items()}, "audit_stage"
    )


def sync_copies(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Append source rows newer than each copy's watermark, then store and return the audit metrics for each stage."""
    audits = map_concurrently(
        warehouse.spark,
        lambda name: _sync_copy(warehouse, name, sources[name]),
        sources,
    )
    metrics = F.struct("record_count", "max_version", "max_id")
    source_metrics = F.max(F.when(F.expr("audit_stage = 'source'"), metrics)).over(
        Window.partitionBy("table_name")
    )
    audit_df = union_labelled(dict(zip(sources, audits)), "table_name")
    reconciled_df = audit_df.withColumns(
        {
            "matches_source": metrics == source_metrics,
            "audited_at": F.current_timestamp(),
        }
    )
    return warehouse[COPY_AUDITS].append(reconciled_df).drop("audited_at")


@job
def sync_feed_copies(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Sync the warehouse copies of the large feeds and reconcile row counts and watermarks against the sources."""
    feeds = Feeds(spark, source_dir)
    return sync_copies(
        Warehouse(spark, warehouse_dir),
        {name: feeds.read(name) for name in COPIED_FEEDS},
    )


def menu_changes(menu_feed: DataFrame) -> DataFrame:
    """Return the menu items updated or deleted between consecutive snapshots of each location."""
    feed = menu_feed.withColumnRenamed("sysinserttime", "loaded_at")
    snapshots = latest_per_key(
        feed.filter("menuitemid IS NOT NULL"),
        ["locationid", "menuitemid", "loaded_at"],
        ["item_modified_on", "mapping_modified_on", "categoryid"],
    )
    snapshot_times = feed.select("locationid", "loaded_at").distinct()
    return build_change_log(
        snapshots,
        snapshot_times,
        "locationid",
        ["menuitemid"],
        list(_AUDITED_COLUMNS.values()),
    ).selectExpr(
        *MENU_CHANGES.keys,
        "operation",
        "coalesce(coalesce(new, old).modified_by, 'system') AS user_name",
        *(
            f"{row}.{column} AS {row}_{name}"
            for name, column in _AUDITED_COLUMNS.items()
            for row in ("old", "new")
        ),
        *(
            f"to_json({row}, map('ignoreNullFields', 'false')) AS {row}_row"
            for row in ("old", "new")
        ),
    )


@job
def menu_change_log(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log who renamed, repriced or removed each menu item. The table also stores the full old and new rows as JSON."""
    table = Warehouse(spark, warehouse_dir)[MENU_CHANGES]
    table.insert_new(menu_changes(Feeds(spark, source_dir).menu_feed))
    return table.read().drop("old_row", "new_row")
