"""Table inspection and maintenance jobs."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trayline.jobs import job
from trayline.sources.bookkeeping import FolderRegistry
from trayline.sources.bucketed import BucketedTable
from trayline.sources.feeds import extract_folder_hour
from trayline.sources.warehouse import Warehouse


@job
def read_table(
    spark: SparkSession, warehouse_dir: str, table: str, where: str = "true"
) -> DataFrame:
    """Return the current rows of a stored table that match a SQL predicate."""
    return Warehouse(spark, warehouse_dir).find(table).read().filter(where)


@job
def compact_table(
    spark: SparkSession, warehouse_dir: str, table: str, where: str = "true"
) -> None:
    """Compact the small batches containing rows that match a SQL predicate, such as a date filter, into large files.

    A bucketed table is rebuilt in full, without a shuffle unless the session configures a different bucket count.
    """
    target_table = Warehouse(spark, warehouse_dir).find(table)
    if isinstance(target_table, BucketedTable):
        target_table.compact()
    else:
        target_table.rewrite(
            lambda df: df.filter(where), lambda df: df.hint("rebalance")
        )


@job
def superseded_folders(
    spark: SparkSession, warehouse_dir: str, table: str
) -> DataFrame:
    """List the folders a table no longer references. They can be deleted once the jobs reading them have finished."""
    folders = Warehouse(spark, warehouse_dir).find(table).superseded()
    return spark.createDataFrame(pa.table({"folder": pa.array(folders, pa.string())}))


@job
def reopen_folders(
    spark: SparkSession, warehouse_dir: str, load: str, since: str
) -> None:
    """Reset a load's folders to pending from the hour ``since`` (``yyyy/MM/dd/HH``) onward, e.g. after a rollback.

    ``load`` identifies the ``registry_<load>`` table, such as ``order_warehouse`` or ``event_warehouse``.
    """
    registry = FolderRegistry(Warehouse(spark, warehouse_dir), load)
    if registry.is_new:
        raise FileNotFoundError(f"No load called {load} has run in {warehouse_dir}.")
    entries_to_reset = {
        folder: entry
        for folder, entry in registry.entries.items()
        if extract_folder_hour(folder) >= since
    }
    registry.enter(
        {
            folder: entry._replace(status="pending")
            for folder, entry in entries_to_reset.items()
        }
    )
