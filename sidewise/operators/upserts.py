"""A stored table with upserts that resolve each key to its latest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from sidewise.operators.groups import top_n_per_group
from sidewise.sources.stored import StoredTable

MAX_SEGMENTS = 64


class UpsertTable:
    """A merge-on-read table whose upsert cost scales with batch size rather than table size.

    Keys are hashes, so with copy-on-write every batch would rewrite every file. Instead, batches
    are appended as segments, merged on read, and compacted once there are more than
    ``max_segments``. The row with the highest version takes precedence regardless of arrival order.
    """

    def __init__(
        self,
        table: StoredTable,
        key: Sequence[str],
        version_columns: Sequence[str],
        max_segments: int = MAX_SEGMENTS,
    ):
        self.table = table
        self._key = key
        self._version = version_columns
        self._max_segments = max_segments

    def upsert(self, batch_df: DataFrame, batch_id: int | str) -> None:
        """Upsert a batch of rows idempotently: replaying a batch has no effect."""
        self.table.append(self._newest(batch_df), batch_id)
        if len(self.table.segments()) > self._max_segments:
            self.compact()

    def compact(self) -> None:
        """Compact the newer segments into one, dropping superseded rows.

        A segment larger than all later segments combined is skipped, so the bulk of the table
        is rewritten only after an equal amount of new data has been appended.
        """
        sizes = [segment.size() for segment in self.table.segments()]
        for start, size in enumerate(sizes):
            if size <= sum(sizes[start + 1 :]):
                self.table.replace(self._newest(self.table.read(start)), start)
                return

    def read(self, *columns: Column | str) -> DataFrame:
        """Return the latest row for each key.

        If ``columns`` are given, only those and the key and version columns are shuffled and
        returned. Segments are already deduplicated by key, so a single segment needs no shuffle.
        """
        segments = self.table.segments()
        df = self.table.read_segments(segments)
        if columns:
            df = df.select(*self._key, *self._version, *columns)
        return self._newest(df) if len(segments) > 1 else df

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_n_per_group(df, self._key, [desc(name) for name in self._version])
