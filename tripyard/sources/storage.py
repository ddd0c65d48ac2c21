"""Utilities for listing and moving files on any file system Spark supports (HDFS, S3A, local)."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import datetime, timezone

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_PARALLEL_MOVES = 16
_MOUNTED_PATH = re.compile(r"(?:file:(?://)?)?(/(?!/).*)", re.DOTALL)


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Storage:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials.

    Absolute paths on a locally mounted disk use OS calls directly, because a JVM round trip costs
    far more than listing or renaming a file.
    """

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())
        if is_instance_of(
            sc._gateway, self._fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        ):
            # The local file system's checksum layer cannot move a file with a colon in its name.
            self._fs = self._fs.getRawFileSystem()
        self._is_mounted = self._fs.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        if local_path := self.mounted(path):
            return os.path.exists(local_path)
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        return sorted(name for name, _ in self._entries(folder))

    def last_name(self, folder: str, pattern: str = "*") -> str | None:
        """Return the last name in sort order matching a glob. Other matches stay in the JVM."""
        matches = self._fs.globStatus(self._path(f"{folder}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def walk(self, folder: str) -> Iterator[str]:
        """Recursively yield the relative paths of all files under a directory."""
        for name, is_dir in self._entries(folder):
            if is_dir:
                yield from (
                    f"{name}/{subpath}" for subpath in self.walk(f"{folder}/{name}")
                )
            else:
                yield name

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. An existing target is never overwritten."""
        self.make_folder(posixpath.dirname(target))
        self._rename(source, target)

    def move_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Move each source to its target, in parallel to hide object store latency."""
        targets = dict(moves)
        for folder in set(map(posixpath.dirname, targets.values())):
            self.make_folder(folder)
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(self._rename, targets, targets.values()))

    def swap_in(self, staging_dir: str, target: str, backup_dir: str) -> None:
        """Promote ``staging_dir`` to ``target``, moving any existing target to ``backup_dir``."""
        if self.exists(target):
            self.move(target, backup_dir)
        self.move(staging_dir, target)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = f"{posixpath.dirname(path)}/.draft-{generate_unique_name()}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def temporary_folder(self, parent: str, prefix: str) -> "TemporaryFolder":
        """Create a directory under ``parent`` that is deleted on application exit at the latest."""
        path = f"{parent}/{prefix}-{generate_unique_name()}"
        hadoop_path = self._path(path)
        self._fs.mkdirs(hadoop_path)
        self._fs.deleteOnExit(hadoop_path)
        return TemporaryFolder(path, self._fs, hadoop_path)

    def mounted(self, path: str) -> str | None:
        """Return the OS path for an absolute path on a locally mounted disk, otherwise None."""
        match = self._is_mounted and _MOUNTED_PATH.fullmatch(path)
        return posixpath.normpath(match[1]) if match else None

    def _rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        if all(local_paths := (self.mounted(source), self.mounted(target))):
            # os.rename fails across devices; fall back to Hadoop, which copies instead.
            with suppress(OSError):
                return os.rename(*local_paths)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def _entries(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_dir)`` for each entry. Listings are paginated on HDFS and S3A."""
        if (local_path := self.mounted(folder)) and os.path.isdir(local_path):
            with os.scandir(local_path) as entries:
                for entry in entries:
                    if entry.is_file() or entry.is_dir():
                        yield entry.name, entry.is_dir()
        elif self.exists(folder):
            entries = self._fs.listStatusIterator(self._path(folder))
            while entries.hasNext():
                entry = entries.next()
                yield entry.getPath().getName(), entry.isDirectory()


class TemporaryFolder:
    """A directory created by this run. The library never deletes any other kind of path."""

    def __init__(self, path: str, file_system, hadoop_path):
        self.path = path
        self._fs = file_system
        self._location = hadoop_path

    def remove(self) -> None:
        """Delete the directory now instead of on application exit."""
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)
