"""Read landing zone files: one JSON document per file in ``<entity>/raw/yyyy/MM/dd/HH`` folders, and rating CSVs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.payloads import STRICT_JSON_OPTIONS, wrap_in_json_array
from trayline.operators.reshape import create_literal_df, create_empty_df
from trayline.session import materialize
from trayline.sources.bookkeeping import (
    OPEN_HOURS,
    FolderEntry,
    FolderRegistry,
    in_folders,
)
from trayline.sources.feeds import HOUR_FORMAT, extract_folder_hour
from trayline.sources.files import FileStore
from trayline.sources.listing import (
    LISTING_SCHEMA,
    FILE_CONTENT_SCHEMA,
    ChangedHoursDataSource,
    list_changed,
    open_listed,
)
from trayline.sources.warehouse import TableSpec

RAW_ENTITIES = ("orders", "events")
RATING_COLUMNS = (
    "menuitemid",
    "menuitemname",
    "average_rating",
    "rating_count",
    "rating_stddev",
)

HOURLY_PARTITIONING = {"partition_by": ("folder_hour",), "key_dates": ("folder_hour",)}

# Write and register a backlog in batches of about this many files, so an interrupted run loses little work.
MAX_FILES_PER_BATCH = 5_000_000
# Files are distributed across all cores, subject to these per-task limits.
FEWEST_FILES_PER_TASK = 1_000
MOST_FILES_PER_TASK = 20_000

_HOUR_GLOB = "/".join("[0-9]" * digits for digits in (4, 2, 2, 2))


def ledger_spec(load: str) -> TableSpec:
    """Return the spec of the ledger table that records each file processed by ``load`` and its size at the time."""
    return TableSpec(f"ledger_{load}", ("file_path", "size"), **HOURLY_PARTITIONING)


def with_folder_hour(files: DataFrame) -> DataFrame:
    """Add the ``folder_hour`` (``yyyyMMddHH``) partition column used by file-level tables."""
    return files.withColumn(
        "folder_hour", F.expr("int(replace(right(bronze_folderpath, 13), '/'))")
    )


def read_ledger_entries(
    registry: FolderRegistry, folders: Sequence[str]
) -> DataFrame | None:
    """Read a load's ledger entries for the hourly ``folders``. Return None if there are no folders or no ledger yet."""
    ledger = registry.warehouse[ledger_spec(registry.load)]
    if not (folders and ledger.exists):
        return None
    hours = ", ".join(
        extract_folder_hour(folder).replace("/", "") for folder in folders
    )
    entries_df = ledger.read().filter(f"folder_hour IN ({hours})")
    return entries_df.withColumn(
        "bronze_folderpath", F.regexp_replace("file_path", "/[^/]*$", "")
    )


def batch_folders(file_counts: Mapping[str, int]) -> Iterator[list[str]]:
    """Batch folders by file count. An oversized folder gets its own batch, and empty input yields one empty batch."""
    batch, batch_file_count = [], 0
    for folder, count in file_counts.items():
        if batch and batch_file_count + count > MAX_FILES_PER_BATCH:
            yield batch
            batch, batch_file_count = [], 0
        batch.append(folder)
        batch_file_count += count
    yield batch


def _hour_folder(entity: str, hour: datetime) -> str:
    return f"{entity}/raw/{hour:{HOUR_FORMAT}}"


class LandingZone:
    """The directory where raw files arrive. Input and output paths are relative to it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.files = FileStore(spark, folder)

    def expected_folders(self, entity: str) -> list[str]:
        """Return a path for every hour from the entity's first folder to its last, including missing hours."""
        existing_folders = self.files.glob(f"{entity}/raw/{_HOUR_GLOB}")
        if not existing_folders:
            return []
        start, end = (
            datetime.strptime(folder, f"{entity}/raw/{HOUR_FORMAT}")
            for folder in (existing_folders[0], existing_folders[-1])
        )
        span_hours = (end - start) // timedelta(hours=1)
        return [
            _hour_folder(entity, start + timedelta(hours=offset))
            for offset in range(span_hours + 1)
        ]

    def take_pending(
        self,
        entity: str,
        registry: FolderRegistry,
        process_batch: Callable[[DataFrame, Sequence[str]], object],
        hours: Sequence[str] | None = None,
        again: bool = False,
        metadata_columns: Sequence[Column] = (),
    ) -> None:
        """Call ``process_batch`` with each batch of unprocessed files (see :meth:`read_files`) and their folders.

        A ledger ensures each file is read once, unless its size changes or the read fails. The latest hours
        and those with failed reads stay open. Completed hours are only counted, and are listed again when a
        late-arriving file changes the count. ``hours`` (``yyyy/MM/dd/HH``) limits the folders considered, and
        ``again`` reprocesses every file. ``metadata_columns`` are extra per-file values saved in the ledger to
        avoid rereading files. Processing is at-least-once: a file may be passed again after an interruption.
        """
        candidate_folders, ledger = (
            self.expected_folders(entity),
            registry.warehouse[ledger_spec(registry.load)],
        )
        first_open_folder = min(candidate_folders[-OPEN_HOURS:], default="")
        if hours is not None:
            candidate_folders = sorted(
                {
                    _hour_folder(entity, datetime.strptime(hour, HOUR_FORMAT))
                    for hour in hours
                }
            )
        known_counts = {} if again else registry.completed
        listing_df = self.list_files(
            {folder: known_counts.get(folder) for folder in candidate_folders}
        )
        listed_counts = dict(listing_df.groupBy("bronze_folderpath").count().collect())
        pending_counts = {
            folder: listed_counts.get(folder, 0)
            for folder in candidate_folders
            if folder in listed_counts or folder not in known_counts
        }

        def build_entry(
            folder: str, files_read: int = 0, has_failed: bool = False
        ) -> FolderEntry:
            status = (
                "open" if has_failed or folder >= first_open_folder else "completed"
            )
            previous = registry.entries.get(folder, FolderEntry())
            updated = previous._replace(
                file_count=pending_counts[folder],
                status=status if pending_counts[folder] else "not found",
            )
            updated = updated._replace(files_read=previous.files_read + files_read)
            return (
                previous
                if updated == previous
                else updated._replace(run_number=registry.run_number)
            )

        for folders in batch_folders(pending_counts):
            pending_df = listing_df.filter(in_folders(folders))
            if (
                not again
                and (processed_df := read_ledger_entries(registry, folders)) is not None
            ):
                pending_df = pending_df.join(
                    processed_df, list(ledger.spec.keys), "left_anti"
                )
            files_df = self.read_files(
                pending_df, sum(pending_counts[folder] for folder in folders)
            )
            stats_rows = (
                files_df.groupBy("bronze_folderpath")
                .agg(F.count("*"), F.bool_or("read_failed"))
                .collect()
            )
            read_stats = {folder: stats for folder, *stats in stats_rows}
            entries = {
                folder: build_entry(folder, *read_stats.get(folder, ()))
                for folder in folders
            }
            if read_stats or registry.is_new:
                process_batch(files_df.drop("size"), sorted(read_stats))
            # Downstream loads find new rows through the registry, so update it before the ledger marks files processed.
            if entries.items() - registry.entries.items() or registry.is_new:
                registry.enter(entries)
            if read_stats:
                succeeded_df = with_folder_hour(files_df.filter("NOT read_failed"))
                ledger.append(
                    succeeded_df.select(
                        *ledger.spec.keys, "folder_hour", *metadata_columns
                    )
                )

    def list_files(self, known_counts: Mapping[str, int | None]) -> DataFrame:
        """List the ``file_path`` and ``size`` of files in hourly folders whose file count is unknown or has changed."""
        folders_df = create_literal_df(
            self.spark, "folder string, known_count long", known_counts.items()
        )
        return materialize(
            folders_df.mapInArrow(
                partial(list_changed, self.files.root), LISTING_SCHEMA
            )
        )

    def stream_files(self, sweep_seconds: float) -> DataFrame:
        """Return a stream that relists an hourly folder whenever new files arrive, even if that hour is long closed."""
        self.spark.dataSource.register(ChangedHoursDataSource)
        options = {
            "entities": ",".join(RAW_ENTITIES),
            "open_hours": OPEN_HOURS,
            "sweep_seconds": sweep_seconds,
        }
        return self.spark.readStream.format(ChangedHoursDataSource.name()).load(
            root=self.files.root, **options
        )

    def read_files(self, listing_df: DataFrame, file_count: int) -> DataFrame:
        """Add ``body`` and ``read_failed`` to a listing of at most ``file_count`` files, balancing reads across tasks.

        ``body`` is null if the read fails or the file is not valid UTF-8. File contents are never shuffled.
        """
        num_tasks = min(
            ceil(file_count / FEWEST_FILES_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        num_tasks = max(num_tasks, ceil(file_count / MOST_FILES_PER_TASK), 1)
        paths_df = listing_df.select("bronze_folderpath", "file_path", "size")
        contents_df = paths_df.repartition(num_tasks, "file_path").mapInArrow(
            partial(open_listed, self.files.root), FILE_CONTENT_SCHEMA
        )
        content_exprs = (
            "try_validate_utf8(string(content)) AS body",
            "content IS NULL AS read_failed",
        )
        return materialize(contents_df.selectExpr(*paths_df.columns, *content_exprs))

    def read_ratings(self) -> DataFrame:
        """Read ``ratings/*.csv`` as string columns. ``malformed`` holds records without exactly five fields."""
        schema = ", ".join(f"{name} string" for name in (*RATING_COLUMNS, "malformed"))
        if not self.files.exists("ratings"):
            return create_empty_df(self.spark, f"{schema}, file_path string")
        ratings_df = self.spark.read.csv(
            f"{self.files.root}/ratings",
            schema=schema,
            header=True,
            escape='"',
            multiLine=True,
            columnNameOfCorruptRecord="malformed",
            recursiveFileLookup=True,
        )
        return ratings_df.select("*", "_metadata.file_path")


def parse_documents(
    files: DataFrame, fields: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Parse each ``body`` into the given (JSON key, column, type) ``fields``, ignoring unknown keys.

    ``is_bad`` flags any body that is not a single JSON object with an id and matching field types.
    All parsed fields are null for those rows.
    """
    schema = (
        ", ".join(f"{key} {data_type}" for key, _, data_type in fields)
        + ", _unfit string"
    )
    parsed = F.from_json(
        "body", schema, STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_unfit"}
    )
    is_single_document = F.json_array_length(wrap_in_json_array("body")) == 1
    is_valid = (
        F.expr("_document._unfit IS NULL AND _document.id IS NOT NULL")
        & is_single_document
    )
    field_exprs = [
        f"if(is_bad, NULL, _document.{key}) AS {column}" for key, column, _ in fields
    ]
    return (
        files.withColumn("_document", parsed)
        .withColumn("is_bad", ~is_valid.eqNullSafe(True))
        .selectExpr(*files.columns, "is_bad", *field_exprs)
    )
