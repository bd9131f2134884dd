"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

import json
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path with basic file system operations."""

    spark: SparkSession
    path: str
    # Child paths reuse the parent's cached JVM lookups.
    _parent: "Location | None" = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _path_class(self):
        if self._parent:
            return self._parent._path_class
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def hadoop_path(self):
        return self._path_class(self.path)

    @cached_property
    def file_system(self):
        if self._parent:
            return self._parent.file_system
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> "Location":
        """Return the fully qualified location: an absolute path with its URI scheme."""
        return Location(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def children(self) -> list["Location"]:
        """List directory entries sorted by name, excluding hidden ones (`_` or `.` prefix)."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, which must not exist yet."""
        with closing(self.file_system.create(self.hadoop_path, False)) as stream:
            stream.write(content)

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    def read_json(self) -> Any:
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))


def move_all(moves: Iterable[tuple[Location, Location]]) -> None:
    """Move each source to its target in parallel, since object store renames copy the data."""
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda move: Location.move_to(*move), moves))
