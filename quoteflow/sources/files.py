"""Hadoop file system utilities for managing a table's data and metadata files."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

_RENAMING_THREADS = 16
_RENAMES_PER_THREAD = 4


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri.rstrip("/")

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def absolute_uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def new_folder(self) -> OwnedFolder:
        """Return a unique subfolder location without creating it."""
        return OwnedFolder(self)

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically write ``content`` to a new JSON file."""
        temp_file = Location(
            self.spark, f"{self.uri.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def move_files_into(self, target: Location) -> list[str]:
        """Move this folder's data files into ``target``, preserving the partition layout.

        Returns the new paths. Renames are I/O-bound, so they run concurrently.
        """
        moves = list(self._moves_into(target))

        def move_batch(start: int) -> None:
            for source, destination in moves[start : start + _RENAMES_PER_THREAD]:
                source.rename(destination)

        with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
            list(pool.map(move_batch, range(0, len(moves), _RENAMES_PER_THREAD)))
        return [destination.uri for _, destination in moves]

    def _moves_into(self, target: Location) -> Iterator[tuple[Location, Location]]:
        target.make_folder()
        for name in self.names():
            if "=" in name:
                yield from (self / name)._moves_into(target / name)
            else:
                yield self / name, target / name

    def rename(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.uri} to {target.uri}")


class OwnedFolder(Location):
    """A UUID-named folder owned by this process. Only these locations can be deleted."""

    def __init__(self, parent: Location):
        self.name = uuid.uuid4().hex
        super().__init__(parent.spark, f"{parent.uri}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class Journal:
    """A commit log of numbered JSON records, where the highest version is current."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._number = max(
            (int(name.removesuffix(".json")) for name in folder.names()), default=0
        )

    def latest(self) -> tuple[int, Any]:
        """Return the latest ``(version, record)``, or ``(0, None)`` if the log is empty."""
        while self._file(self._number + 1).exists():
            self._number += 1
        return self._number, (
            self._file(self._number).read_json() if self._number else None
        )

    def add(self, version: int, record: Any) -> None:
        """Commit ``record`` as ``version``. Raises ``FileExistsError`` on a write conflict."""
        self._file(version).create_json(record)

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"
