"""Replay a static table as a stream, for backfills and testing."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from sidewise.sources.locations import Location


def replay_as_stream(
    df: DataFrame, folder: Location, num_batches: int = 3
) -> DataFrame:
    """Write rows round-robin to files in a new directory and stream them back in micro-batches.

    Each scan task writes its own files, so the batches preserve the input's parallelism.
    """
    batched_df = df.withColumn("hand", monotonically_increasing_id() % num_batches)
    batched_df.write.partitionBy("hand").parquet(folder.path)

    options = {"format": "parquet", "schema": df.schema, "recursiveFileLookup": True}
    num_files = len(folder.spark.read.load(folder.path, **options).inputFiles())
    files_per_batch = max(1, math.ceil(num_files / num_batches))
    return folder.spark.readStream.load(
        folder.path, maxFilesPerTrigger=files_per_batch, **options
    )
