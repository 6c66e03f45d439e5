"""File system operations that the DataFrame API lacks, using the session's Hadoop connectors."""

import posixpath
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, Row, SparkSession

_MOUNTED = "file:"
_SEPARATOR = "\0"


def _java_array_to_strings(jvm, java_array) -> list[str]:
    """Convert a Java array to strings, fetching it in one Py4J call instead of several per element."""
    joined = (
        getattr(jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(java_array)
        .mkString(_SEPARATOR)
    )
    return joined.split(_SEPARATOR) if joined else []


class FileStore:
    """Wrapper around the Hadoop file system that Spark uses for ``root``, with paths relative to that root."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._path_class(str(root))
        self._system = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._system.makeQualified(root_path).toString()

    @property
    def is_mounted(self) -> bool:
        """Whether the root is on a mounted file system, which tasks can access without a connector."""
        return self.root.startswith(_MOUNTED)

    def _path(self, relative_path: str):
        return self._path_class(f"{self.root}/{relative_path}")

    def exists(self, relative_path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(relative_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to the root."""
        statuses = self._system.globStatus(self._path(pattern))
        if statuses is None:
            return []
        paths = _java_array_to_strings(
            self._jvm,
            getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses),
        )
        return sorted(path[len(self.root) + 1 :] for path in paths)

    def file_count(self, relative_path: str) -> int:
        """Count the files under a directory recursively. Return 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path(relative_path)).getFileCount()
            if self.exists(relative_path)
            else 0
        )

    def byte_count(self, relative_path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(relative_path)).getLength()

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, relative_path: str, content: bytes) -> None:
        """Write a small new file."""
        stream = self._system.create(self._path(relative_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        staging_path = posixpath.join(
            posixpath.dirname(relative_path), f".draft-{uuid.uuid4().hex}"
        )
        self.create(staging_path, text.encode())
        self._rename(self._path(staging_path), self._path(relative_path))

    def publish(self, staging_path: str, relative_path: str) -> None:
        """Move a staged file or directory to its final path, which must not already exist.

        If ``staging_path`` is missing, an empty directory is published.
        """
        source = self._path(staging_path)
        target = self._path(relative_path)
        if not self._system.exists(source):
            self._system.mkdirs(source)
        self._system.mkdirs(target.getParent())
        self._rename(source, target)

    def copy_in_tasks(self, paths_df: DataFrame, relative_path: str) -> None:
        """Copy the file URIs in ``paths_df`` to a mounted directory on the executors, keeping parent folder names."""
        target_root = f"{self.root.removeprefix(_MOUNTED)}/{relative_path}"

        def copy_file(row: Row) -> None:
            source = Path(unquote(urlparse(row[0]).path))
            target_dir = Path(target_root, source.parent.name)
            target_dir.mkdir(parents=True, exist_ok=True)
            checksum_file = source.with_name(f".{source.name}.crc")
            for file in (
                (source, checksum_file) if checksum_file.exists() else (source,)
            ):
                # Copy to a temporary file and rename atomically, so task retries are safe.
                shutil.copyfile(
                    file, target_dir / f".draft-{uuid.uuid4().hex}"
                ).replace(target_dir / file.name)

        paths_df.foreach(copy_file)

    def _rename(self, source, target) -> None:
        if self._system.exists(target) or not self._system.rename(source, target):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def make_temporary_folder(self, name: str) -> str:
        """Create a directory that is deleted when the application exits, and return its path."""
        folder = self._path(name)
        if self._system.exists(folder):
            raise FileExistsError(f"{self.root}/{name}")
        self._system.mkdirs(folder)
        self._system.deleteOnExit(folder)
        return folder.toString()

    @contextmanager
    def temporary_folder(self, name: str) -> Iterator[str]:
        """Like :meth:`make_temporary_folder`, but delete the directory when the context exits."""
        folder = self.make_temporary_folder(name)
        try:
            yield folder
        finally:
            self._system.delete(self._path(name), True)
            self._system.cancelDeleteOnExit(self._path(name))
