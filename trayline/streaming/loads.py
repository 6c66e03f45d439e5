"""Streaming loads of orders, events and readings. Each returns a snapshot of its table when it stops.

``state_seconds`` sets how long a key stays in the state store. It affects performance only, never results.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.facts.devices import (
    HOURLY_PEAKS,
    RUNNING_PEAKS,
    aggregate_hourly_peaks,
    read_hourly_peaks,
)
from trayline.facts.events import (
    EVENT_DATES,
    EVENT_KEY,
    with_event_dates,
    with_event_identity,
)
from trayline.facts.funnel import (
    FUNNEL_KEY,
    FUNNEL_MILESTONES,
    FUNNELS,
    RUNNING_FUNNELS,
    aggregate_funnel_milestones,
)
from trayline.jobs import job
from trayline.operators.reshape import union_all
from trayline.operators.skew import broadcast_if_few
from trayline.session import materialize, materialize_with_metrics
from trayline.sources.bucketed import KEY_DIGEST, BucketedSpec
from trayline.sources.warehouse import Warehouse
from trayline.staging.events import kiosk_events
from trayline.staging.orders import (
    DOCUMENT_CLAIMS,
    stage_documents,
    summarize_staged_documents,
)
from trayline.streaming.runner import (
    STATE_SECONDS,
    run_stream,
    read_inbox,
    with_arrival_period,
)

DISTINCT_EVENTS = BucketedSpec("distinct_events", EVENT_KEY, "event_month", EVENT_DATES)

# At Spark's default of 10,000 rows per Arrow batch, a task buffers 16 MB of digests at a time.
_BATCHES_PER_DEDUPLICATION = 100


def _deduplicate_within_partitions(digests: DataFrame) -> DataFrame:
    """Deduplicate map-side. Streaming deduplication has no such step and would shuffle every row of a hot key."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.Table.from_batches, batched(batches, _BATCHES_PER_DEDUPLICATION)
        ):
            yield from chunk.group_by(chunk.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return digests.mapInArrow(deduplicate_batches, digests.schema.toNullable())


def with_first_occurrences(events: DataFrame, state_seconds: int) -> DataFrame:
    """Return all event deliveries plus an ``is_sighting`` marker row for each key not already in the state store.

    Only digests pass through the state store: it keeps an arbitrary duplicate from a batch, but we need the earliest.
    """
    deliveries = DISTINCT_EVENTS.with_digest(
        with_event_dates(with_event_identity(events))
    )
    digests = with_arrival_period(
        _deduplicate_within_partitions(deliveries.select(*KEY_DIGEST)), state_seconds
    )
    new_digests = digests.dropDuplicatesWithinWatermark(list(KEY_DIGEST))
    return union_all(
        [deliveries, new_digests.selectExpr(*KEY_DIGEST, "true AS is_sighting")]
    )


def append_distinct_events(
    warehouse: Warehouse, batch: DataFrame, _number: int
) -> None:
    """Append the first delivery of each event marked as new, unless it already exists in the table.

    Nearly all keys in a batch are new. The few duplicates are identified by digest and removed with an anti-join
    as the deliveries are read, so full rows are shuffled only once, into the table's buckets.
    """
    marker_count = F.count("is_sighting")
    batch, metrics = materialize_with_metrics(batch, sightings=marker_count)
    if metrics.get("sightings") or not warehouse[DISTINCT_EVENTS].exists:
        markers_per_key = batch.groupBy(*KEY_DIGEST).agg(
            marker_count.alias("sightings")
        )
        duplicate_keys = broadcast_if_few(
            materialize(markers_per_key.filter("sightings = 0").select(*KEY_DIGEST))
        )
        new_events = batch.filter("is_sighting IS NULL").join(
            duplicate_keys, list(KEY_DIGEST), "left_anti"
        )
        warehouse[DISTINCT_EVENTS].insert_first(
            new_events.drop("is_sighting", *KEY_DIGEST), ["bronze_folderpath", "id"]
        )


@job
def follow_order_entities(
    spark: SparkSession,
    orders_dir: str,
    warehouse_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate incoming order documents and flatten them into the ten staging tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    documents = read_inbox(spark, "order_docs", orders_dir)
    run_stream(
        documents,
        warehouse,
        DOCUMENT_CLAIMS,
        lambda target, batch, _: stage_documents(target, batch),
        interval,
    )
    return summarize_staged_documents(warehouse)


@job
def follow_distinct_events(
    spark: SparkSession,
    events_dir: str,
    warehouse_dir: str,
    interval: str | None = None,
    state_seconds: int = STATE_SECONDS,
) -> DataFrame:
    """Deduplicate incoming kiosk events, including duplicates resent arbitrarily late or with a different id."""
    warehouse = Warehouse(spark, warehouse_dir)
    events = with_first_occurrences(
        kiosk_events(read_inbox(spark, "device_events", events_dir)), state_seconds
    )
    run_stream(events, warehouse, DISTINCT_EVENTS, append_distinct_events, interval)
    return (
        warehouse[DISTINCT_EVENTS]
        .read()
        .selectExpr(*EVENT_KEY, "bronze_folderpath AS first_folder", "id")
    )


@job
def follow_hourly_peaks(
    spark: SparkSession,
    readings_dir: str,
    warehouse_dir: str,
    interval: str | None = None,
    state_seconds: int = STATE_SECONDS,
) -> DataFrame:
    """Incrementally update each device's hourly CPU and memory peaks. Readings may arrive out of order."""
    warehouse = Warehouse(spark, warehouse_dir)
    readings = with_arrival_period(
        read_inbox(spark, "device_readings", readings_dir), state_seconds
    )
    peaks = aggregate_hourly_peaks(readings, "arrival").drop("arrival")
    run_stream(peaks, warehouse, HOURLY_PEAKS, RUNNING_PEAKS.add, interval, "update")
    return read_hourly_peaks(warehouse)


@job
def follow_session_funnel(
    spark: SparkSession,
    events_dir: str,
    warehouse_dir: str,
    interval: str | None = None,
    state_seconds: int = STATE_SECONDS,
) -> DataFrame:
    """Incrementally update each session's funnel milestones. Events may arrive out of order."""
    warehouse = Warehouse(spark, warehouse_dir)
    events = with_arrival_period(
        read_inbox(spark, "device_events", events_dir), state_seconds
    )
    sessions = aggregate_funnel_milestones(events, "arrival").drop("arrival")
    run_stream(sessions, warehouse, FUNNELS, RUNNING_FUNNELS.add, interval, "update")
    duration_columns = ("starttocheckout", "checkouttoend", "totalordertime")
    return RUNNING_FUNNELS.read(warehouse).select(
        *FUNNEL_KEY, *FUNNEL_MILESTONES, *duration_columns
    )
