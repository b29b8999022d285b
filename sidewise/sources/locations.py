"""Path operations for any Hadoop-compatible file system accessible to Spark."""

import hashlib
import json
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from sidewise.session import new_scratch_path


@dataclass(frozen=True)
class Location:
    """A file or directory path, which may not exist yet."""

    spark: SparkSession
    path: str

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, prefix: str) -> Iterator["Location"]:
        """Create a temporary directory in shared storage and delete it after the ``with`` block."""
        temp_dir = cls(spark, new_scratch_path(spark, prefix))
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            temp_dir._file_system.delete(temp_dir._hadoop_path, True)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, name))

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._file_system.isDirectory(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def fingerprint(self) -> str:
        """Hash the name, size and modification time of every file at or under this path."""

        def collect_metadata(status: JavaObject) -> list:
            name = status.getPath().getName()
            if status.isFile():
                return [name, status.getLen(), status.getModificationTime()]
            return [
                name,
                *sorted(
                    map(
                        collect_metadata, self._file_system.listStatus(status.getPath())
                    )
                ),
            ]

        metadata = collect_metadata(self._file_system.getFileStatus(self._hadoop_path))
        return hashlib.sha256(json.dumps(metadata).encode()).hexdigest()[:32]

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def touch(self) -> None:
        """Create an empty file at this path if it does not exist."""
        self._file_system.createNewFile(self._hadoop_path)

    def rename_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self.path} to {target.path}")
