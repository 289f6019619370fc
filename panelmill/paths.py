"""Paths on any file system that Spark can access: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from functools import cached_property
from os import PathLike
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

type Location = str | PathLike | SharedPath


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified path to a PyArrow file system and path for use on executors."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", qualified_path), safe="/:@")
    )


class SharedPath:
    """A Hadoop path for listings and small marker files. It never reads or writes table data."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @property
    def qualified(self) -> str:
        """The absolute path including its scheme, as it appears in Spark's file listings."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def parent(self) -> SharedPath:
        return SharedPath(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def literal_glob(self) -> str:
        """This path with glob characters escaped, so that Spark's readers match it literally."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._location)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def subfolders(self) -> list[SharedPath]:
        dir_entries = [
            entry for entry in self._fs.listStatus(self._path) if entry.isDirectory()
        ]
        return [self / entry.getPath().getName() for entry in dir_entries]

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f".{uuid.uuid4().hex}"
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target.parent._path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")


class ScratchFolder(SharedPath):
    """A temporary folder with a random name, and the only path type that supports deletion."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
