"""Store the largest tables as plain Spark tables, bucketed and sorted by key.

A composite key of nullable strings cannot be used for bucketing, because a null-safe join would shuffle it again.
Rows are bucketed by a hash digest of the key instead. The single shuffle needed for deduplication then also
aligns incoming rows with the existing buckets and the output files, so existing rows are never shuffled.

Each table is an append-only Parquet directory. Its definition is stored next to the data so that a session without
a metastore can register it. A rebuild writes to a new directory and is committed by writing the definition file.
"""

import json
import random
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.operators.probing import build_date_filter
from trayline.operators.ranking import first_per_key
from trayline.session import materialize_with_metrics, with_settings
from trayline.sources.files import FileStore
from trayline.sources.runs import Run, max_watermark, observe_write_metrics

KEY_DIGEST = ("key_hash", "key_check")
# Bucket count for a new or rebuilt table. Defaults to the session's number of shuffle partitions.
BUCKETS_SETTING = "spark.trayline.buckets"
# Opening a file costs about as much as reading this many bytes.
SMALL_FILE_BYTES = 1 << 20
MOST_SMALL_FILES_PER_BUCKET = 16

_DEFINITION_FILE = "_table.json"


def _list_definition_files(files: FileStore, name: str) -> list[str]:
    return files.glob(f"{name}/build-*/{_DEFINITION_FILE}")


@dataclass(frozen=True)
class BucketedSpec:
    """Name, key and partitioning of a bucketed table. ``key_dates`` derive from the key; the last prefixes its hash."""

    name: str
    keys: tuple[str, ...]
    partition_by: str
    key_dates: tuple[str, ...] = ()
    mark: str = "syscosmosts"

    @classmethod
    def stored(cls, files: FileStore, name: str) -> "BucketedSpec | None":
        """Load the saved spec of table ``name``, or return None if it is not a bucketed table."""
        definition_paths = _list_definition_files(files, name)
        return (
            cls(**json.loads(files.read_text(definition_paths[-1]))["spec"])
            if definition_paths
            else None
        )

    def with_digest(self, rows: DataFrame) -> DataFrame:
        """Add two hash columns that identify the key. The first is prefixed with the date, so files sort by date.

        That leaves 112 hash bits per day: at ten billion keys a day, expect one collision every 10^14 days.
        """
        hash_inputs = [*self.keys, *map(F.isnull, self.keys)]
        epoch_day = (
            F.coalesce(F.unix_date(self.key_dates[-1]), F.lit(0))
            if self.key_dates
            else F.lit(0)
        )
        key_hash = F.shiftleft(epoch_day.cast("long"), 48).bitwiseOR(
            F.shiftrightunsigned(F.xxhash64(*hash_inputs), 16)
        )
        return rows.withColumns(
            dict(zip(KEY_DIGEST, (key_hash, F.xxhash64(*reversed(hash_inputs)))))
        )


@dataclass(frozen=True)
class _TableBuild:
    folder: str
    columns: str
    buckets: int


class BucketedTable:
    """A bucketed Parquet table. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, files: FileStore, spec: BucketedSpec, run: Run
    ):
        self._spark = spark
        self._files = files
        self._run = run
        self.spec = spec

    @property
    def exists(self) -> bool:
        """Whether the table has been written."""
        return bool(_list_definition_files(self._files, self.spec.name))

    @property
    def version(self) -> int:
        """The file count of the current build, used to detect writes to the table."""
        return self._files.file_count(self._current().folder) if self.exists else 0

    @property
    def is_fragmented(self) -> bool:
        """Whether buckets are split across many small files that cost more to open than to read."""
        build, file_count = self._current(), self.version
        total_buckets = build.buckets * max(
            len(self._files.glob(f"{build.folder}/*=*")), 1
        )
        has_too_many_files = file_count > MOST_SMALL_FILES_PER_BUCKET * total_buckets
        return (
            has_too_many_files
            and self._files.byte_count(build.folder) < SMALL_FILE_BYTES * file_count
        )

    def read(self) -> DataFrame:
        """Read a snapshot that is unaffected by later writes, using regular input splits instead of buckets."""
        build = self._current()
        return (
            self._spark.read.schema(build.columns)
            .parquet(f"{self._files.root}/{build.folder}")
            .drop(*KEY_DIGEST)
        )

    def register(self, name: str) -> None:
        """Register the table in the session catalog as an external table."""
        self._register(name, self._current())

    @contextmanager
    def by_bucket(self) -> Iterator[DataFrame]:
        """Yield the rows with their key digest. Within the context, joining or grouping on it needs no shuffle."""
        with self._in_catalog(self._current()) as name:
            yield self._spark.table(name)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Atomically overwrite the table with ``rows`` and return the stored result."""
        self.rebuild(self.spec.with_digest(rows).repartition(*KEY_DIGEST))
        return self.read()

    def rebuild(self, partitioned_df: DataFrame, buckets: int | None = None) -> None:
        """Like :meth:`replace`, for rows that are already partitioned by key digest and need no further shuffle."""
        df = self._run.stamped(partitioned_df)
        build = _TableBuild(
            folder=self._next_folder(),
            columns=df.schema.toNullable().toDDL(),
            buckets=buckets
            or self._chosen_buckets()
            or int(self._spark.conf.get("spark.sql.shuffle.partitions")),
        )
        with self._in_catalog(build) as name:
            metrics = self._append(df, name, build)
        self._publish(build, metrics)

    def insert_first(self, source_df: DataFrame, order: Sequence[Column | str]) -> None:
        """Insert the first row, by ``order``, for each key not yet in the table. Retries are idempotent."""
        deduped_df = self._run.stamped(
            first_per_key(self.spec.with_digest(source_df), KEY_DIGEST, order)
        )
        if not self.exists:
            self.rebuild(deduped_df)
            return
        build = self._current()
        previous_version = self.version
        with self._in_catalog(build) as name:
            existing_df = (
                self._spark.table(name)
                .filter(build_date_filter(source_df, self.spec.key_dates))
                .select(*KEY_DIGEST)
            )
            # An anti join would be pushed below the ranking window, shuffling every duplicate of a hot key.
            joined_df = deduped_df.join(
                existing_df.withColumn("_stored", F.lit(True)).hint("merge"),
                list(KEY_DIGEST),
                "left",
            )
            metrics = self._append(
                joined_df.filter("_stored IS NULL").drop("_stored"), name, build
            )
        self._run.note(self.spec.name, previous_version, self.version, metrics)

    def delete_where(self, condition: Column) -> None:
        """Delete rows matching ``condition`` by rebuilding the table. Does nothing if no rows match."""
        if self.read().filter(condition).isEmpty():
            return
        keep_condition = ~condition.eqNullSafe(True)
        if not (self._files.is_mounted and self._rebuild_from_files(keep_condition)):
            with self.by_bucket() as df:
                self.rebuild(df.filter(keep_condition), self._current().buckets)

    def compact(self) -> None:
        """Rebuild the table with one file per bucket and partition. Shuffles only if the bucket count changes."""
        buckets = self._current().buckets
        if self._chosen_buckets() not in (None, buckets):
            self.replace(self.read())
            return
        with self.by_bucket() as df:
            self.rebuild(df, buckets)

    def superseded(self) -> list[str]:
        """Return the directories of earlier builds."""
        current_folder = self._current().folder
        return [
            f"{self._files.root}/{folder}"
            for folder in self._files.glob(f"{self.spec.name}/build-*")
            if folder < current_folder
        ]

    def _rebuild_from_files(self, keep_condition: Column) -> bool:
        """Rebuild by copying the files with retained rows. Return False instead if any also has rows to delete.

        Each load writes its own files, so until compaction it can be rolled back without re-encoding any rows.
        """
        df = self.read()
        file_stats_df = df.groupBy(F.col("_metadata.file_path").alias("path")).agg(
            F.count_if(keep_condition).alias("kept"),
            F.count_if(~keep_condition).alias("dropped"),
            max_watermark(df, self.spec.mark).alias("mark"),
        )
        metric_exprs = {
            "dropped": F.sum("dropped"),
            "row_count": F.expr("coalesce(sum(kept), 0)"),
            "mark": F.max("mark"),
        }
        retained_files_df, metrics = materialize_with_metrics(
            file_stats_df.filter("kept > 0"), **metric_exprs
        )
        if metrics.pop("dropped"):
            return False
        build = replace(self._current(), folder=self._next_folder())
        num_tasks = min(build.buckets, self._spark.sparkContext.defaultParallelism)
        self._files.copy_in_tasks(
            retained_files_df.select("path").repartition(num_tasks), build.folder
        )
        self._publish(build, metrics)
        return True

    def _next_folder(self) -> str:
        build_number = (
            int(self._current().folder.split("-")[-2]) + 1 if self.exists else 1
        )
        return f"{self.spec.name}/build-{build_number:06d}-{uuid.uuid4().hex[:12]}"

    def _publish(self, build: _TableBuild, metrics: dict) -> None:
        previous_version = self.version
        definition = json.dumps({"spec": asdict(self.spec), "build": asdict(build)})
        self._files.publish_text(f"{build.folder}/{_DEFINITION_FILE}", definition)
        self._run.note(self.spec.name, previous_version, self.version, metrics)

    def _chosen_buckets(self) -> int | None:
        configured_buckets = self._spark.conf.get(BUCKETS_SETTING, None)
        return int(configured_buckets) if configured_buckets else None

    def _current(self) -> _TableBuild:
        definition_paths = _list_definition_files(self._files, self.spec.name)
        if not definition_paths:
            raise FileNotFoundError(
                f"Table {self._files.root}/{self.spec.name} has not been loaded yet."
            )
        return _TableBuild(
            **json.loads(self._files.read_text(definition_paths[-1]))["build"]
        )

    def _register(self, name: str, build: _TableBuild) -> None:
        bucket_columns = ", ".join(KEY_DIGEST)
        location = f"{self._files.root}/{build.folder}".replace("'", r"\'")
        self._spark.sql(
            f"""CREATE TABLE {name} ({build.columns}) USING parquet PARTITIONED BY ({self.spec.partition_by})
            CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {build.buckets} BUCKETS LOCATION '{location}'"""
        )
        if self._files.exists(f"{build.folder}/{_DEFINITION_FILE}"):
            self._spark.catalog.recoverPartitions(name)

    @contextmanager
    def _in_catalog(self, build: _TableBuild) -> Iterator[str]:
        name = f"{self.spec.name}_{uuid.uuid4().hex}"
        self._register(name, build)
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE {name}")

    def _append(self, rows: DataFrame, name: str, build: _TableBuild) -> dict:
        settings = {
            # With one shuffle partition per bucket, partitioning by key digest already aligns rows with their buckets.
            "spark.sql.shuffle.partitions": build.buckets,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.sources.bucketing.autoBucketedScan.enabled": False,
            # Use a unique staging directory to avoid committing files left behind by a killed write.
            "mapreduce.job.application.attempt.id": random.SystemRandom().getrandbits(
                31
            ),
        }
        rows, get_metrics = observe_write_metrics(
            with_settings(rows, settings), self.spec.mark
        )
        writer = (
            rows.write.partitionBy(self.spec.partition_by)
            .bucketBy(build.buckets, *KEY_DIGEST)
            .sortBy(*KEY_DIGEST)
        )
        writer.saveAsTable(name, format="parquet", mode="append")
        return get_metrics()
