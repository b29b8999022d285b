"""Jobs that pair a streaming query with the output table it maintains."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sidewise.session import estimate_core_count, overridden
from sidewise.sources.locations import Location
from sidewise.sources.stored import StoredTable

# Each state partition writes files in every batch. The partition count is fixed on first start.
STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SMALL_STATE_PARTITIONS = 4
_KEYS_PER_STATE_PARTITION = 1_000_000
_MIN_KEYS_PER_CORE = 5_000


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job, ready to start. ``read`` returns its current output.

    ``settings`` holds Spark configuration overrides that apply only to this job.
    """

    writer: DataStreamWriter
    folder: Location
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the job, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
        with overridden(self.folder.spark, self.settings):
            return writer.start(checkpointLocation=(self.folder / "checkpoint").path)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def rocksdb_state_settings(num_partitions: int) -> dict[str, str]:
    """Return Spark settings that keep unbounded state in RocksDB rather than on the executor heap.

    A job's partition count is fixed when it first starts.
    """
    provider_class = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    return {
        "spark.sql.streaming.stateStore.providerClass": provider_class,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        STATE_PARTITIONS_KEY: str(num_partitions),
    }


def estimate_state_partitions(spark: SparkSession, num_keys: int) -> int:
    """Estimate the partition count for a state store that will grow to ``num_keys`` keys.

    Each partition is one task per batch, so large state uses a multiple of the core count.
    """
    cores = min(estimate_core_count(spark), math.ceil(num_keys / _MIN_KEYS_PER_CORE))
    parallelism = max(_SMALL_STATE_PARTITIONS, cores)
    return parallelism * max(
        1, math.ceil(num_keys / _KEYS_PER_STATE_PARTITION / parallelism)
    )


def create_append_job(df: DataFrame, folder: Location) -> StreamJob:
    """Build a job that appends each row of a stream to a Parquet table exactly once."""
    path = (folder / "table").path
    writer = df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        writer, folder, lambda: folder.spark.read.schema(df.schema).parquet(path)
    )


def create_snapshot_job(aggregate_df: DataFrame, folder: Location) -> StreamJob:
    """Build a job that overwrites a table with a small aggregate's full result after each batch."""
    table = StoredTable(folder / "table", aggregate_df.schema)
    writer = aggregate_df.writeStream.foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    settings = {STATE_PARTITIONS_KEY: str(_SMALL_STATE_PARTITIONS)}
    return StreamJob(writer.outputMode("complete"), folder, table.read, settings)
