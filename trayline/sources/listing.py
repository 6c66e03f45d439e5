"""List and read raw files on the executors.

Spark's file sources keep every scanned path in driver memory and skip empty files. One hour can contain millions
of files and each must be accounted for, so this module treats paths as rows: executors list them, and they are
filtered and repartitioned before any file is opened. Storage is accessed through PyArrow file systems.
"""

import os
import sys
import time
from collections.abc import Iterable, Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "bronze_folderpath string, file_path string, size long"
FILE_CONTENT_SCHEMA = f"{LISTING_SCHEMA}, content binary"

_LISTING_ARROW_SCHEMA = pa.schema(
    {"bronze_folderpath": pa.string(), "file_path": pa.string(), "size": pa.int64()}
)
# Map Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_HIDDEN_PREFIXES = (".", "_")
_PATHS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 << 20


class RawFolders:
    """Reader for the hourly folders under ``root``, a fully qualified Hadoop path."""

    def __init__(self, root: str):
        scheme, _, path = root.partition(":")
        self._is_local = scheme == "file"
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"
        self._system, self._base = (
            (fs.LocalFileSystem(), path)
            if self._is_local
            else fs.FileSystem.from_uri(uri)
        )

    def _children(self, folder: str) -> list[fs.FileInfo]:
        return self._system.get_file_info(
            fs.FileSelector(f"{self._base}/{folder}", allow_not_found=True)
        )

    def hours(self, entity: str) -> list[str]:
        """Return the entity's ``yyyy/MM/dd/HH`` folders in chronological order."""
        folders = [f"{entity}/raw"]
        for digits in (4, 2, 2, 2):
            children = (
                (folder, child.base_name)
                for folder in folders
                for child in self._children(folder)
            )
            folders = [
                f"{folder}/{name}"
                for folder, name in children
                if len(name) == digits and name.isdigit()
            ]
        return sorted(folders)

    def files(self, folder: str) -> Iterator[tuple[str, int]]:
        """Iterate over the name and size of each non-hidden file in a folder. Local folders are scanned lazily."""
        path = f"{self._base}/{folder}"
        if self._is_local and os.path.isdir(path):
            entries = (
                entry
                for entry in os.scandir(path)
                if not (entry.is_dir() or entry.name.startswith(_HIDDEN_PREFIXES))
            )
            return (
                (entry.name, entry.stat(follow_symlinks=False).st_size)
                for entry in entries
            )
        visible_files = (
            info
            for info in self._children(folder)
            if info.is_file and not info.base_name.startswith(_HIDDEN_PREFIXES)
        )
        return ((info.base_name, info.size) for info in visible_files)

    def count(self, folder: str) -> int:
        """Count the non-hidden files in a folder. Return 0 if it does not exist."""
        return sum(1 for _ in self.files(folder))

    def listed(self, folder: str) -> Iterator[pa.RecordBatch]:
        """Yield a folder's file listing as Arrow record batches."""
        for batch in batched(self.files(folder), _PATHS_PER_BATCH):
            names, sizes = zip(*batch)
            yield pa.record_batch(
                [
                    [folder] * len(batch),
                    [f"{folder}/{name}" for name in names],
                    list(sizes),
                ],
                _LISTING_ARROW_SCHEMA,
            )

    def _content(self, path: str) -> bytes | None:
        try:
            with self._system.open_input_stream(
                f"{self._base}/{path}", compression=None
            ) as file:
                return file.readall()
        except OSError:
            return None

    def opened(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Read the listed files and yield batches with an added ``content`` column, which is null for failed reads."""
        contents, buffered_bytes = [], 0
        for files_read, path in enumerate(batch["file_path"].to_pylist(), 1):
            contents.append(self._content(path))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or files_read == len(batch):
                yield batch[files_read - len(contents) : files_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def list_changed(
    root: str, hours: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List files for each (folder, known_count) row in ``hours`` whose file count is unknown or has changed."""
    raw_folders = RawFolders(root)
    for hour in (row for batch in hours for row in batch.to_pylist()):
        if hour["known_count"] is None or hour["known_count"] != raw_folders.count(
            hour["folder"]
        ):
            yield from raw_folders.listed(hour["folder"])


def open_listed(
    root: str, listing: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the files in ``listing`` and yield record batches that include their content."""
    raw_folders = RawFolders(root)
    for batch in listing:
        yield from raw_folders.opened(batch)


class ChangedHoursDataSource(DataSource):
    """Streaming source that emits the file listing of each hourly folder with new files.

    Options are ``root``, ``entities`` (comma-separated), ``open_hours`` and ``sweep_seconds``. Files in the latest
    ``open_hours`` folders are counted on every trigger, and all others at startup and then every ``sweep_seconds``.
    """

    @classmethod
    def name(cls) -> str:
        return "changed_hours"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ChangedHoursReader(dict(self.options))


class _ChangedHoursReader(DataSourceStreamReader):
    """Stream reader whose offsets are per-hour file counts, so checkpoint size scales with hours rather than files."""

    def __init__(self, options: dict[str, str]):
        self._options = options
        self._counts = {}
        self._next_sweep = 0.0

    def initialOffset(self) -> dict:
        return {"counts": {}}

    def latestOffset(self) -> dict:
        raw_folders = RawFolders(self._options["root"])
        if time.time() >= self._next_sweep:
            self._counts, self._next_sweep = {}, time.time() + float(
                self._options["sweep_seconds"]
            )
        for hours in map(raw_folders.hours, self._options["entities"].split(",")):
            uncounted_hours = [hour for hour in hours if hour not in self._counts]
            recent_hours = hours[
                -len(uncounted_hours) - int(self._options["open_hours"]) :
            ]
            self._counts |= {
                hour: raw_folders.count(hour)
                for hour in {*uncounted_hours, *recent_hours}
            }
        return {"counts": dict(sorted(self._counts.items()))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(hour)
            for hour, _ in sorted(end["counts"].items() - start["counts"].items())
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return RawFolders(self._options["root"]).listed(partition.value)
