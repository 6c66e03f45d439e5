"""Control tables for incremental loads: processed hourly folders and per-table watermarks.

They have one row per hour or per table regardless of data volume, so they are held in memory and rewritten in full.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.session import map_concurrently, observe_metrics, run_concurrently
from trayline.sources.bucketed import BucketedSpec
from trayline.sources.warehouse import Table, TableSpec, Warehouse

LOAD_WATERMARKS = TableSpec("load_marks", ("table_name",))

# Files keep arriving in a folder for this many hours.
OPEN_HOURS = 2

# A frequent-items sketch is exact until it reaches capacity. This one fits a century of hourly folders.
_FOLDER_COUNTS_EXPR = (
    "to_json(map_from_entries(approx_top_k(bronze_folderpath, 1000000, 1000000)))"
)
_REGISTRY_TYPES = ("string", "int64", "string", "int32", "int64")
_WATERMARK_TYPES = ("string", "int64", "int32", "int64")
# Concurrent loads share the watermark table.
_WATERMARK_LOCK = Lock()


def in_folders(folders: Iterable[str]) -> Column:
    """Build a predicate for the given hourly folders. It is pushed down to the scan, which skips other files."""
    quoted_folders = ", ".join(
        "'" + folder.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for folder in folders
    )
    return F.expr(
        f"bronze_folderpath IN ({quoted_folders})" if quoted_folders else "false"
    )


@dataclass(frozen=True)
class Deliveries:
    """A feed's ``rows`` and, if registered during ingestion, the file count of each hourly folder."""

    rows: DataFrame
    registered: Mapping[str, int] | None = None

    def file_counts(self) -> Mapping[str, int]:
        """Return the registered file count per hourly folder, or count rows if the feed has no registry."""
        if self.registered is not None:
            return self.registered
        return dict(self.rows.groupBy("bronze_folderpath").count().collect())

    def only(self, folder: str | None) -> "Deliveries":
        """Filter the deliveries to ``folder``, or return all of them if no folder is given."""
        if not folder:
            return self
        file_counts = self.registered and {
            path: count for path, count in self.registered.items() if path == folder
        }
        return Deliveries(self.rows.filter(in_folders([folder])), file_counts)


class FolderEntry(NamedTuple):
    """The load state of an hourly folder. ``files_read`` exceeds ``file_count`` if files were reprocessed."""

    file_count: int = 0
    status: str = "pending"
    run_number: int = 0
    files_read: int = 0


def _read_entries(warehouse: Warehouse, spec: TableSpec, entry_cls: type) -> dict:
    rows = (
        [row.asDict() for row in warehouse[spec].read().collect()]
        if warehouse[spec].exists
        else []
    )
    return {row.pop(spec.keys[0]): entry_cls(**row) for row in rows}


def _write_entries(
    table: Table,
    entry_cls: type,
    column_types: Sequence[str],
    entries: Mapping[str, tuple],
) -> None:
    schema = pa.schema(zip((*table.spec.keys, *entry_cls._fields), column_types))
    records = [
        dict(zip(schema.names, (key, *values)))
        for key, values in sorted(entries.items())
    ]
    table.replace_entries(pa.Table.from_pylist(records, schema))


class FolderRegistry:
    """Tracks the hourly folders a load has processed. A folder is recorded only after all its rows are written."""

    def __init__(self, warehouse: Warehouse, load: str):
        self.warehouse, self.load = warehouse, load
        self.is_new = not warehouse[registry_spec(load)].exists
        self.entries: dict[str, FolderEntry] = _read_entries(
            warehouse, registry_spec(load), FolderEntry
        )
        self.run_number = 1 + max(
            (entry.run_number for entry in self.entries.values()), default=0
        )

    @property
    def completed(self) -> dict[str, int]:
        """The file count of each completed folder."""
        return {
            folder: entry.file_count
            for folder, entry in self.entries.items()
            if entry.status == "completed"
        }

    def pending(self, deliveries: Deliveries) -> dict[str, int]:
        """Return file counts for the folders in ``deliveries`` that are not completed or whose count has changed."""
        return dict(sorted(deliveries.file_counts().items() - self.completed.items()))

    def enter(self, entries: Mapping[str, FolderEntry]) -> None:
        """Upsert ``entries`` and persist the registry."""
        self.entries |= entries
        _write_entries(
            self.warehouse[registry_spec(self.load)],
            FolderEntry,
            _REGISTRY_TYPES,
            self.entries,
        )
        self.is_new = False

    def record(self, *counts_per_feed: Mapping[str, int]) -> None:
        """Mark folders as completed with the given file counts."""
        counts = {
            path: count
            for feed_counts in counts_per_feed
            for path, count in feed_counts.items()
        }
        self.enter(
            {
                path: FolderEntry(count, "completed", self.run_number, count)
                for path, count in counts.items()
            }
        )

    def load_pending(self, load: Callable[..., object], *feeds: Deliveries) -> None:
        """Call ``load`` with the pending rows of each feed, then mark their folders as completed.

        Writes nothing if no folders are pending. The first run is a full load, so it counts folders concurrently.
        """
        spark = self.warehouse.spark
        if self.is_new:
            actions = [
                partial(load, *(feed.rows for feed in feeds)),
                *(feed.file_counts for feed in feeds),
            ]
            self.record(*run_concurrently(spark, actions)[1:])
        elif any(pending := map_concurrently(spark, self.pending, feeds)):
            load(
                *(
                    feed.rows.filter(in_folders(folders))
                    for folders, feed in zip(pending, feeds)
                )
            )
            self.record(*pending)

    def load_in_one_pass(
        self, write: Callable[[DataFrame], object], feed: Deliveries
    ) -> None:
        """Like :meth:`load_pending` for a single ``write``, but the first run observes folder counts as it writes.

        A retried task can double count, and an empty plan produces no counts. At worst, a folder's count
        is wrong and it stays pending for the next run.
        """
        if not self.is_new:
            self.load_pending(write, feed)
            return
        observed_df, get_metrics = observe_metrics(
            feed.rows, folders=F.expr(_FOLDER_COUNTS_EXPR)
        )
        write(observed_df)
        self.record(json.loads(get_metrics().get("folders", "{}")))


def with_arrival_folder(df: DataFrame, entity: str, arrival_time: Column) -> DataFrame:
    """Derive ``bronze_folderpath`` from the hour of ``arrival_time``, for feeds without hourly folders."""
    hour = F.translate(F.substring(arrival_time.cast("string"), 1, 13), "- ", "//")
    return df.withColumn(
        "bronze_folderpath",
        F.concat(F.lit(f"{entity}/raw/"), F.coalesce(hour, F.lit("undated"))),
    )


def registry_spec(load: str) -> TableSpec:
    """Return the registry table spec for the load named ``load``."""
    return TableSpec(f"registry_{load}", ("bronze_folderpath",))


class _Mark(NamedTuple):
    mark: int | None = None
    table_version: int = 0
    rows_written: int = 0

    def raised(self, mark: int | None, **updates: int) -> "_Mark":
        return self._replace(
            mark=max({self.mark, mark} - {None}, default=None), **updates
        )


def get_watermark(warehouse: Warehouse, table_name: str) -> int | None:
    """Return a table's watermark in epoch seconds, or None before its first load."""
    return (
        _read_entries(warehouse, LOAD_WATERMARKS, _Mark).get(table_name, _Mark()).mark
    )


def _update_watermarks(
    warehouse: Warehouse, updaters: Mapping[str, Callable[[_Mark], _Mark]]
) -> None:
    with _WATERMARK_LOCK:
        watermarks = _read_entries(warehouse, LOAD_WATERMARKS, _Mark)
        watermarks |= {
            name: update(watermarks.get(name, _Mark()))
            for name, update in updaters.items()
        }
        _write_entries(warehouse[LOAD_WATERMARKS], _Mark, _WATERMARK_TYPES, watermarks)


def upsert_watermarks(warehouse: Warehouse, df: DataFrame) -> None:
    """Upsert watermarks from one (``table_name``, ``mark``) row per table. A watermark never decreases."""
    _update_watermarks(
        warehouse,
        {row.table_name: partial(_Mark.raised, mark=row.mark) for row in df.collect()},
    )


def advance_watermarks(
    warehouse: Warehouse, specs: Sequence[TableSpec | BucketedSpec]
) -> None:
    """Advance each table's watermark to its highest stored row version, and record how many rows this job wrote.

    Both come from write metrics. The table is scanned only if an earlier job stopped before saving its watermarks.
    """

    def advance_entry(spec: TableSpec | BucketedSpec, entry: _Mark) -> _Mark:
        table = warehouse[spec]
        writes = warehouse.run.writes[spec.name]
        for write in writes:
            if write.before == entry.table_version:
                entry = entry.raised(write.mark, table_version=write.after)
        if entry.table_version != (version := table.version):
            catchup_df = (
                table.read(entry.table_version or 0)
                if isinstance(spec, TableSpec)
                else table.read()
            )
            entry = entry.raised(
                catchup_df.selectExpr(f"max({spec.mark})").first()[0],
                table_version=version,
            )
        return entry._replace(rows_written=sum(write.row_count for write in writes))

    _update_watermarks(
        warehouse, {spec.name: partial(advance_entry, spec) for spec in specs}
    )
