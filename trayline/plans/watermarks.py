"""Watermark-based incremental loads. These are cheap, but miss late data outside the overlap window."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.operators.merge import unseen
from trayline.operators.ranking import first_per_key
from trayline.operators.reshape import union_all
from trayline.session import materialize, run_concurrently
from trayline.sources.bookkeeping import upsert_watermarks, get_watermark
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse

OVERLAP_SECONDS = 600

_DOCUMENT_KEY = ("locationid", "id")


def delta_spec(entity: str) -> TableSpec:
    """Return the target table spec for an entity's documents."""
    return TableSpec(f"delta_{entity}", _DOCUMENT_KEY)


def _append_delta(
    warehouse: Warehouse, entity: str, arrived: DataFrame, overlap: int
) -> DataFrame:
    table = warehouse[delta_spec(entity)]
    watermark = get_watermark(warehouse, table.spec.name)
    predicate = "true" if watermark is None else f"syscosmosts > {watermark - overlap}"
    inserted = table.insert_new(
        first_per_key(arrived.filter(predicate), _DOCUMENT_KEY, ["bronze_folderpath"])
    )
    skipped_keys = (
        arrived.filter(f"NOT ({predicate})").select(*_DOCUMENT_KEY).distinct()
    )
    metric_inputs = [
        arrived.selectExpr(
            "1 AS seen", f"if({predicate}, syscosmosts, NULL) AS selected_version"
        ),
        inserted.selectExpr("1 AS inserted"),
        unseen(skipped_keys, table.read(), _DOCUMENT_KEY).selectExpr("1 AS missed"),
    ]
    previous_watermark = F.lit(watermark).cast("bigint")
    return union_all(metric_inputs).agg(
        F.lit(entity).alias("entity"),
        previous_watermark.alias("mark_before"),
        F.greatest(previous_watermark, F.max("selected_version")).alias("mark_after"),
        F.count("seen").alias("rows_seen"),
        F.count("selected_version").alias("rows_selected"),
        F.count("inserted").alias("keys_inserted"),
        F.count("missed").alias("keys_missed"),
        F.lit(table.spec.name).alias("table_name"),
    )


def load_deltas(
    warehouse: Warehouse,
    batches: Mapping[str, DataFrame],
    overlap: int = OVERLAP_SECONDS,
) -> DataFrame:
    """Append each entity's rows that have a new key and are newer than its watermark minus ``overlap``.

    Watermarks advance only after all appends succeed. Returns one row per entity with its watermarks
    and counts, including the number of missed keys.
    """
    tasks = [
        partial(_append_delta, warehouse, entity, df, overlap)
        for entity, df in batches.items()
    ]
    metrics = materialize(union_all(run_concurrently(warehouse.spark, tasks)))
    upsert_watermarks(warehouse, metrics.selectExpr("table_name", "mark_after AS mark"))
    return metrics.drop("table_name")


@job
def watermark_delta_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    split_at: Sequence[str] = ("2026/03/02/00", "2026/03/09/00"),
    overlap: int = OVERLAP_SECONDS,
) -> DataFrame:
    """Load orders and events by watermark, in runs split at the given hours, to measure what an overlap misses."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_metrics = []
    for run_number, (since, before) in enumerate(pairwise([None, *split_at, None]), 1):
        feeds = Feeds(spark, source_dir, before, since)
        metrics = load_deltas(
            warehouse,
            {"orders": feeds.order_docs, "events": feeds.device_events},
            overlap,
        )
        run_metrics.append(
            metrics.selectExpr(
                "entity", f"{run_number} AS run_number", "* EXCEPT (entity)"
            )
        )
    return union_all(run_metrics)
