"""Atomic writes backed by a commit log.

Each write goes to a new directory and is committed by an empty marker file in ``_commits``.
Readers only see committed directories, so an interrupted write is never visible and the previous
state stays intact. This needs no rename and works on object stores. Assumes a single writer.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sidewise.session import map_concurrently
from sidewise.sources.locations import Location


class Commit(NamedTuple):
    """A committed write."""

    label: str
    folder: Location


class CommitLog:
    """An ordered log of the committed writes under a directory."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._markers = folder / "_commits"

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [
            Commit(unquote(name.split("_", 2)[2]), self._folder / name)
            for name in self._markers.names()
        ]

    @contextmanager
    def commit(self, label: str) -> Iterator[Location]:
        """Yield a new output directory and commit it only if the ``with`` block succeeds."""
        name = f"{len(self._markers.names()):09d}_{uuid.uuid4().hex[:8]}_{quote(label, safe='')}"
        yield self._folder / name
        (self._markers / name).touch()


class StoredTable:
    """A Parquet table with atomic overwrites and exactly-once appends.

    If ``schema`` is given, a table that was never written reads as empty instead of raising.
    """

    def __init__(self, folder: Location, schema: StructType | str | None = None):
        self._folder = folder
        self._schema = schema
        self._log = CommitLog(folder)

    def replace(self, rows: DataFrame, start: int = 0) -> None:
        """Overwrite the segments from index ``start`` onward (by default, the whole table)."""
        self._write(rows, f"from-{start}")

    def append(self, rows: DataFrame, batch_id: int | str) -> None:
        """Append a batch idempotently, skipping it if ``batch_id`` is already committed."""
        if not self.has_batch(batch_id):
            self._write(rows, f"batch-{batch_id}")

    def has_batch(self, batch_id: int | str) -> bool:
        """Return whether ``batch_id`` has been committed."""
        return any(
            commit.label == f"batch-{batch_id}" for commit in self._log.commits()
        )

    def segments(self) -> list[Location]:
        """Return the directories of the table's active segments, oldest first."""
        folders: list[Location] = []
        for label, folder in self._log.commits():
            if label.startswith("from-"):
                del folders[int(label.removeprefix("from-")) :]
            folders.append(folder)
        return folders

    def read(self, start: int = 0) -> DataFrame:
        """Read a snapshot of the segments from ``start`` onward, unaffected by later writes."""
        return self.read_segments(self.segments()[start:])

    def read_segments(self, segments: list[Location]) -> DataFrame:
        """Read the given ``segments`` into a DataFrame."""
        reader = self._folder.spark.read
        paths = [segment.path for segment in segments]
        if self._schema is not None:
            return reader.schema(self._schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"No table has been written to {self._folder.path}")
        return reader.parquet(*paths)

    def _write(self, rows: DataFrame, label: str) -> None:
        with self._log.commit(label) as folder:
            rows.write.parquet(folder.path)


def store_tables(
    folder: Location, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite several tables under ``folder`` concurrently and read them back."""

    def write_and_reload(name: str) -> DataFrame:
        table = StoredTable(folder / name, tables[name].schema)
        table.replace(tables[name])
        return table.read()

    return dict(zip(tables, map_concurrently(folder.spark, write_and_reload, tables)))
