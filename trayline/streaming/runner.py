"""Run streaming queries that merge each micro-batch into the warehouse.

Kiosks resend events days late and their clocks are unreliable, so an event-time watermark would drop valid
rows. State therefore uses processing time, where no row is ever late, and serves only to reduce work on the
stored tables. Every batch is an idempotent merge into those tables, which also makes retries safe.
"""

from collections.abc import Callable
from contextlib import ExitStack
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trayline.operators.reshape import create_empty_df
from trayline.session import is_local, scoped_scratch
from trayline.sources.bucketed import BucketedSpec, BucketedTable
from trayline.sources.files import FileStore
from trayline.sources.schemas import FEED_SCHEMAS
from trayline.sources.warehouse import TableSpec, Warehouse

MAX_BATCH_BYTES = 256 * 1024**3
STATE_SECONDS = 3600
COMPACTION_SPANS = (16, 256, 4096)

_QUERY_START_LOCK = Lock()


def read_inbox(
    spark: SparkSession,
    feed: str,
    input_dir: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a feed's Parquet files from ``input_dir`` and its subdirectories, oldest first."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    ).parquet(input_dir)


def with_arrival_period(stream: DataFrame, window_seconds: int) -> DataFrame:
    """Add a watermarked ``arrival`` column with the processing-time window start. State lasts about two windows."""
    window_start = F.expr(
        f"timestamp_seconds(unix_seconds(current_timestamp()) DIV {window_seconds} * {window_seconds})"
    )
    return stream.withColumn("arrival", window_start).withWatermark(
        "arrival", f"{window_seconds} seconds"
    )


def get_checkpoint_folder(
    warehouse: Warehouse, target: TableSpec | BucketedSpec
) -> str:
    """Return the checkpoint location of the stream that writes to ``target``."""
    return f"{warehouse.folder}/_progress/{target.name}"


def _compact_small_batches(warehouse: Warehouse) -> None:
    """Periodically compact each written table so that small files do not accumulate with every batch."""
    for name, writes in list(warehouse.run.writes.items()):
        table, version = warehouse.find(name), writes[-1].after + 1
        if isinstance(table, BucketedTable):
            if table.is_fragmented:
                table.compact()
        elif due_spans := [span for span in COMPACTION_SPANS if version % span == 0]:
            table.compact_after(version - max(due_spans))


def _has_unfinished_batch(checkpoint: FileStore) -> bool:
    batch_ids = [
        int(path.rpartition("/")[2]) for path in checkpoint.glob("offsets/[0-9]*")
    ]
    return bool(batch_ids) and not checkpoint.exists(f"commits/{max(batch_ids)}")


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with temporary session config overrides, which it copies at startup."""
    # No output depends on the watermark advancing, and expired state can be evicted by the next batch with data.
    conf_overrides = {"spark.sql.streaming.noDataMicroBatches.enabled": False}
    if is_local(spark):
        # Every batch commits each partition's state store, however small it is.
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        conf_overrides["spark.sql.shuffle.partitions"] = min(
            shuffle_partitions, spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK, ExitStack() as stack:
        for name, value in conf_overrides.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        return writer.start()


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    target: TableSpec | BucketedSpec,
    merge_batch: Callable[[Warehouse, DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Merge each micro-batch into the warehouse, resuming from the checkpoint for ``target``.

    With a trigger ``interval`` such as '1 minute', run until stopped. Otherwise, process the available data and
    return, creating an empty table if no data has ever arrived. Scratch files are cleaned up after each batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scoped_scratch(batch.sparkSession):
            merge_batch(
                batch_warehouse := Warehouse(batch.sparkSession, warehouse.folder),
                batch,
                batch_id,
            )
            _compact_small_batches(batch_warehouse)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    checkpoint = FileStore(warehouse.spark, get_checkpoint_folder(warehouse, target))
    # An availableNow run over a Python source ends after one batch, even if it only replays an uncommitted one.
    for _ in range(2 if not interval and _has_unfinished_batch(checkpoint) else 1):
        query = _start_query(
            stream.sparkSession, writer.option("checkpointLocation", checkpoint.root)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    if not warehouse[target].exists:
        merge_batch(warehouse, create_empty_df(warehouse.spark, stream.schema), 0)
