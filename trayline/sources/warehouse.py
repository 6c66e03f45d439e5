"""Versioned Parquet tables with atomic, copy-on-write merges.

Plain Parquet has no MERGE, and overwriting a folder that is being read loses data if the job
fails midway. Each write therefore goes to a new ``batch=...`` folder and is committed by a small version
file listing the table's folders. A failure before the commit leaves the table unchanged, a merge
rewrites only the affected folders, and files are never deleted. A table supports one writer at a time.
"""

import io
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import count
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from trayline.operators import merge
from trayline.operators.probing import BatchKeys
from trayline.operators.reshape import create_empty_df, union_all
from trayline.operators.skew import (
    BROADCAST_BYTES,
    estimate_broadcast_bytes,
    broadcast_if_few,
)
from trayline.session import (
    cached,
    materialize,
    materialize_with_metrics,
    run_concurrently,
    create_scratch_folder,
    apply_session_defaults,
)
from trayline.sources.bucketed import BucketedSpec, BucketedTable
from trayline.sources.files import FileStore
from trayline.sources.runs import STORED_AT, Run, observe_write_metrics

Transform = Callable[[DataFrame], DataFrame]

_POSITION_COLUMNS = ["_file", "_row_index"]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _split_by_position(
    rows: DataFrame, positions: DataFrame, position_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those at ``positions`` and the rest, avoiding a shuffle where possible.

    If the positions are too large to broadcast, they are packed into one bitmask per block of 64 rows.
    Large merges mostly match rows that were written together, so there are far fewer masks than positions.
    If the masks are also too large to broadcast, the rows are shuffled.
    """
    if position_bytes <= BROADCAST_BYTES:
        lookup_df = F.broadcast(positions)
        join_on = _POSITION_COLUMNS
    else:
        block_expr = "shiftright(_row_index, 6)"
        bit_expr = "shiftleft(1L, int(_row_index & 63))"
        masks_df = (
            positions.groupBy("_file", F.expr(block_expr))
            .agg(F.expr(f"bit_or({bit_expr})"))
            .toDF("_of_file", "_run", "_mask")
        )
        lookup_df = broadcast_if_few(materialize(masks_df), BROADCAST_BYTES)
        join_on = F.expr(
            f"_file = _of_file AND {block_expr} = _run AND (_mask & {bit_expr}) <> 0"
        )
    return rows.join(lookup_df, join_on, "left_semi"), rows.join(
        lookup_df, join_on, "left_anti"
    )


@dataclass(frozen=True)
class TableSpec:
    """Name, key columns and storage layout of a table.

    ``key_dates`` are date columns determined by the key, so key lookups read only rows with
    matching dates. ``mark`` is the SQL expression for a row's version, in epoch seconds. Set
    ``sort_by`` for tables too large to shuffle just for layout: each task sorts and writes its own rows.
    If ``stamped`` is true, each row records when it was first inserted.
    """

    name: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    key_dates: tuple[str, ...] = ()
    mark: str = "syscosmosts"
    sort_by: tuple[str, ...] = ()
    stamped: bool = False


@dataclass(frozen=True)
class _Version:
    number: int
    schema: StructType
    folders: dict[str, int]

    def without(self, folders: Collection[str]) -> "_Version":
        return replace(
            self,
            folders={
                name: write_version
                for name, write_version in self.folders.items()
                if name not in folders
            },
        )


def _new_batch_folder(base: _Version) -> str:
    return f"batch=v{base.number + 1}-{uuid.uuid4().hex[:12]}"


def _version_file_path(table_name: str, version: int) -> str:
    return f"{table_name}/_versions/{version:010d}.json"


def _read_latest_version_file(files: FileStore, table_name: str) -> dict | None:
    """Return the parsed latest version file, or None if there is none.

    Version numbers are contiguous, so an exponential search finds the latest without a directory listing.
    """

    def is_missing(version: int) -> bool:
        return not files.exists(_version_file_path(table_name, version))

    upper_bound = next(filter(is_missing, (16**power for power in count())))
    latest = bisect_left(range(1, upper_bound), True, key=is_missing)
    return (
        json.loads(files.read_text(_version_file_path(table_name, latest)))
        if latest
        else None
    )


class Table:
    """A versioned Parquet table. Write methods return the written rows, read back from storage."""

    def __init__(
        self, spark: SparkSession, files: FileStore, spec: TableSpec, run: Run
    ):
        self._spark = spark
        self._run = run
        self._files = files
        self.spec = spec
        self.path = f"{files.root}/{spec.name}"

    @property
    def version(self) -> int:
        """The current version number, equal to the number of committed writes."""
        return self._current().number

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self.version > 0

    def read(self, after_version: int = 0) -> DataFrame:
        """Read a snapshot unaffected by later writes, optionally only the rows written after ``after_version``."""
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"Table {self.path} has not been loaded yet.")
        folders = [
            folder
            for folder, write_version in current.folders.items()
            if write_version > after_version
        ]
        return self._scan(current.schema, folders)

    def read_or(self, template: DataFrame) -> DataFrame:
        """Read the table if it exists, otherwise return an empty DataFrame with the schema of ``template``."""
        return self.read() if self.exists else template.limit(0)

    def lookup(self, wanted: BatchKeys) -> DataFrame:
        """Return the rows whose key is in ``wanted``. Only key columns are read from folders with no match."""
        _, matched_df, _ = self._search(self._current(), wanted)
        return matched_df.drop("_folder", *_POSITION_COLUMNS)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``."""
        return self._write(
            self._stamped(rows), _Version(self.version, StructType(), {})
        )

    def replace_entries(self, entries: pa.Table) -> None:
        """Overwrite a small control table like :meth:`replace`, without the overhead of a Spark job."""
        base = _Version(self.version, StructType(), {})
        buffer = io.BytesIO()
        batch_folder = _new_batch_folder(base)
        pq.write_table(entries, buffer)
        self._files.create(
            f"{self.spec.name}/{batch_folder}/entries.parquet", buffer.getvalue()
        )
        self._commit(base, from_arrow_schema(entries.schema), [batch_folder])

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` with schema evolution: new columns are added and missing columns read as null."""
        return self._write(self._stamped(rows), self._current())

    def insert_new(
        self, rows: DataFrame, keys: Sequence[str] = (), wanted: BatchKeys | None = None
    ) -> DataFrame:
        """Insert the rows whose ``keys`` (by default the table's keys) are not in the table yet.

        Passing ``wanted`` avoids caching ``rows`` to extract their keys. It must cover every input row.
        """
        if not self.exists:
            return self.append(rows)
        if wanted:
            return self.append(wanted.unstored(rows, self.read()))
        with cached(rows):
            return self.append(
                BatchKeys(rows, keys or self.spec.keys, self.spec.key_dates).unstored(
                    rows, self.read()
                )
            )

    def upsert(
        self,
        rows: DataFrame,
        policy: merge.MergePolicy = merge.OVERWRITE,
        derive: Transform = _identity,
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, then recompute derived columns with ``derive``."""
        if not self.exists:
            return self.append(derive(rows))
        policy = replace(policy, rules={**policy.rules, STORED_AT: merge.keep})
        with cached(rows):
            return self._swap(
                BatchKeys(rows, self.spec.keys, self.spec.key_dates),
                lambda target_df: derive(
                    merge.upsert(target_df, self._stamped(rows), self.spec.keys, policy)
                ),
            )

    def update(
        self,
        updates: DataFrame,
        keys: Sequence[str] = (),
        policy: merge.MergePolicy = merge.OVERWRITE,
        derive: Transform = _identity,
    ) -> DataFrame:
        """Apply the columns of ``updates`` to existing rows matched on ``keys``, skipping no-op updates."""
        keys = keys or self.spec.keys
        with cached(updates):
            return self._swap(
                BatchKeys(updates, keys),
                lambda target_df: derive(
                    merge.update(target_df, updates, keys, policy)
                ),
                only=lambda target_df: merge.find_rows_to_update(
                    target_df, updates, keys, policy
                ),
            )

    def replace_keys(self, wanted: BatchKeys, rows: DataFrame) -> DataFrame:
        """Replace the existing rows whose key is in ``wanted`` with ``rows``."""
        if not self.exists:
            return self.append(rows)
        return self._swap(wanted, lambda _: self._stamped(rows))

    def replace_where(self, condition: Column, rows: DataFrame) -> DataFrame:
        """Delete the existing rows matching ``condition`` and insert the ``rows`` that match it, if any."""
        replacement_df = rows.where(condition)
        if not self.exists:
            return self.append(replacement_df)
        return self.rewrite(
            lambda target_df: target_df.where(condition),
            lambda target_df: target_df.where(~condition.eqNullSafe(True)).unionByName(
                replacement_df, allowMissingColumns=True
            ),
        )

    def delete_where(self, condition: Column) -> DataFrame:
        """Commit a new version without the rows matching ``condition``."""
        return self.rewrite(
            lambda target_df: target_df.where(condition),
            lambda target_df: target_df.where(~condition.eqNullSafe(True)),
        )

    def rewrite(self, row_filter: Transform, transform: Transform) -> DataFrame:
        """Rewrite the folders containing a row selected by ``row_filter``, applying ``transform`` to all their rows."""
        current = self._current()
        affected_folders = {
            unquote(row[0])
            for row in row_filter(self._located(current))
            .select("_folder")
            .distinct()
            .collect()
        }
        return self._write(
            transform(self._scan(current.schema, affected_folders)),
            current.without(affected_folders),
        )

    def compact_after(self, version: int) -> None:
        """Compact the folders written after ``version`` into large files."""
        current = self._current()
        recent_folders = {
            folder
            for folder, write_version in current.folders.items()
            if write_version > version
        }
        self._write(
            self._scan(current.schema, recent_folders).hint("rebalance"),
            current.without(recent_folders),
        )

    def _swap(
        self, wanted: BatchKeys, transform: Transform, only: Transform | None = None
    ) -> DataFrame:
        """Rewrite the rows whose key is in ``wanted``, optionally filtered by ``only``, using ``transform``.

        The search scans only the key columns of the existing data. Full rows are read from folders
        containing a match, and their unmatched rows are copied unchanged.
        """
        current = self._current()
        base, matched_df, unmatched_df = self._search(current, wanted)
        if only:
            base, matched_df, unmatched_df = self._take_out(current, only(matched_df))
        return self._write(
            transform(matched_df.select(current.schema.names)),
            base,
            unmatched_df.select(current.schema.names),
        )

    def _search(
        self, version: _Version, wanted: BatchKeys
    ) -> tuple[_Version, DataFrame, DataFrame]:
        keys_df = self._located(version).select(
            *wanted.columns, "_folder", *_POSITION_COLUMNS
        )
        return self._take_out(version, wanted.among(keys_df))

    def _take_out(
        self, version: _Version, matches: DataFrame
    ) -> tuple[_Version, DataFrame, DataFrame]:
        """Return ``version`` without the folders containing ``matches``, plus their matched and unmatched rows."""
        matches, size_expr = matches.select(
            "_folder", *_POSITION_COLUMNS
        ), estimate_broadcast_bytes(matches.select(*_POSITION_COLUMNS))
        matches, metrics = materialize_with_metrics(
            matches, folders=F.collect_set("_folder"), size=size_expr
        )
        base = version.without(set(map(unquote, metrics["folders"])))
        affected_df = self._located(version.without(base.folders))
        return base, *_split_by_position(
            affected_df, matches.select(*_POSITION_COLUMNS), metrics["size"]
        )

    def superseded(self) -> list[str]:
        """List the folders superseded by later writes or orphaned by failed ones, excluding any write in progress."""
        all_folders = self._data_folders("batch=*")
        current = self._current()
        in_progress_prefix = f"batch=v{current.number + 1}-"
        unreferenced = [
            folder for folder in all_folders if folder not in current.folders
        ]
        return [
            f"{self.path}/{folder}"
            for folder in unreferenced
            if not folder.startswith(in_progress_prefix)
        ]

    def _data_folders(self, batch_pattern: str) -> list[str]:
        folders = self._files.glob(
            f"{self.spec.name}/{batch_pattern}" + "/*=*" * len(self.spec.partition_by)
        )
        return [folder.removeprefix(f"{self.spec.name}/") for folder in folders]

    def _located(self, version: _Version) -> DataFrame:
        """Read ``version`` with the ``_folder`` and row position columns added."""
        if not version.folders:
            rows = create_empty_df(self._spark, version.schema)
            return rows.selectExpr(
                "*", "'' AS _folder", *(f"0L AS {name}" for name in _POSITION_COLUMNS)
            )
        depth = 1 + len(self.spec.partition_by)
        folder_expr = f"substring_index(substring_index(_metadata.file_path, '/', {-depth - 1}), '/', {depth}) AS _folder"
        position_exprs = (
            "xxhash64(_metadata.file_path) AS _file",
            "_metadata.row_index AS _row_index",
        )
        return self._scan(version.schema, version.folders, folder_expr, *position_exprs)

    def _scan(
        self, schema: StructType, folders: Collection[str], *extra_exprs: str
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{name}" for name in sorted(folders))
        ).selectExpr(*schema.names, *extra_exprs)

    def _current(self) -> _Version:
        manifest = _read_latest_version_file(self._files, self.spec.name)
        if manifest is None:
            return _Version(0, StructType(), {})
        return _Version(
            manifest["number"],
            StructType.fromJson(manifest["schema"]),
            manifest["folders"],
        )

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return self._run.stamped(rows) if self.spec.stamped else rows

    def _write(
        self, rows: DataFrame, base: _Version, unchanged_rows: DataFrame | None = None
    ) -> DataFrame:
        partition_by = self.spec.partition_by
        batch_folder = _new_batch_folder(base)
        if partition_by and not self.spec.sort_by:
            # Rebalance to write few files per partition while still splitting oversized partitions.
            rows = rows.hint("rebalance", *partition_by)
        rows, get_metrics = observe_write_metrics(
            rows if unchanged_rows is None else union_all([unchanged_rows, rows]),
            self.spec.mark,
        )
        if self.spec.sort_by:
            rows = rows.sortWithinPartitions(*partition_by, *self.spec.sort_by)
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/{batch_folder}")

        # An empty unpartitioned write still creates a file. Exclude it so the table does not accumulate empty files.
        new_folders = (
            self._data_folders(batch_folder) if get_metrics()["row_count"] else []
        )
        schema = self._commit(base, rows.schema, new_folders)
        self._run.note(self.spec.name, base.number, base.number + 1, get_metrics())
        return self._scan(schema, [batch_folder] if new_folders else [])

    def _commit(
        self, base: _Version, write_schema: StructType, new_folders: Sequence[str]
    ) -> StructType:
        schema = StructType(
            base.schema.fields
            + [field for field in write_schema if field.name not in base.schema.names]
        )
        manifest = {
            "number": base.number + 1,
            "partition_by": self.spec.partition_by,
            "schema": schema.jsonValue(),
        }
        manifest["folders"] = base.folders | dict.fromkeys(new_folders, base.number + 1)
        self._files.publish_text(
            _version_file_path(self.spec.name, base.number + 1), json.dumps(manifest)
        )
        return schema


class Warehouse:
    """A job's access to the tables under ``folder``, which defaults to a scratch folder for this application.

    ``run_at`` is the UTC load timestamp for fact rows and defaults to the current time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        run_at: datetime | None = None,
    ):
        self.spark = apply_session_defaults(spark)
        self.run = Run(run_at)
        self._files = FileStore(
            spark, folder or create_scratch_folder(spark, "warehouse")
        )
        self.folder = self._files.root

    def __getitem__(self, spec: TableSpec | BucketedSpec) -> Table | BucketedTable:
        table_cls = BucketedTable if isinstance(spec, BucketedSpec) else Table
        return table_cls(self.spark, self._files, spec, self.run)

    def find(self, table_name: str) -> Table | BucketedTable:
        """Look up an existing table by name, for reads and maintenance."""
        manifest = _read_latest_version_file(self._files, table_name) or {}
        unbucketed_spec = TableSpec(
            table_name, partition_by=tuple(manifest.get("partition_by", ()))
        )
        return self[BucketedSpec.stored(self._files, table_name) or unbucketed_spec]

    def insert_new(
        self,
        rows_by_table: Mapping[TableSpec, DataFrame],
        wanted: BatchKeys | None = None,
    ) -> None:
        """Run :meth:`Table.insert_new` on several tables concurrently."""
        inserts = (
            partial(self[spec].insert_new, rows, wanted=wanted)
            for spec, rows in rows_by_table.items()
        )
        run_concurrently(self.spark, inserts)
