"""Streaming jobs that keep training inputs up to date."""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json
from pyspark.sql.streaming.state import GroupState

from sidewise.operators.cells import (
    compute_moments,
    attach_position_names,
    unpivot_numeric_columns,
    numeric_columns,
)
from sidewise.operators.sides import difference_columns
from sidewise.operators.splits import exclude_mode, with_label
from sidewise.plans.merging import MatchStore
from sidewise.schema import MATCH_KEY, OUTCOME_COLUMN
from sidewise.sources.locations import Location
from sidewise.streaming.jobs import (
    StreamJob,
    create_append_job,
    rocksdb_state_settings,
    create_snapshot_job,
)

_JOIN_INPUT_SCHEMA = f"{MATCH_KEY} string, row string, label int"
_JOIN_COLUMNS = pd.Index([MATCH_KEY, "row", "label"])


def match_feature_stream(lines: DataFrame, folder: Location) -> StreamJob:
    """Build a job that upserts each match's side-difference features from raw lines.

    Conflicting versions of a match are resolved in the stored table. The stream is stateless and
    needs no watermark, so corrections are applied no matter how late they arrive.
    """

    def get_feature_columns(matches: DataFrame) -> list[Column | str]:
        return ["game_mode", *difference_columns(matches)]

    store = MatchStore(folder, get_feature_columns)
    return StreamJob(
        lines.writeStream.foreachBatch(store.merge), folder, store.matches.read
    )


def labelled_row_stream(
    matches: DataFrame,
    targets: DataFrame,
    folder: Location,
    state_partitions: int,
    statistics: Sequence[str] | None = None,
) -> StreamJob:
    """Build a job that joins each match to its outcome and emits a training row once both arrive.

    Either side may be arbitrarily late, so there is no watermark. The state store holds one entry
    per key across ``state_partitions`` partitions. It buffers whichever side arrives first and
    keeps only a flag once the row is emitted. Each task deduplicates its outcomes before the
    shuffle, so a heavily duplicated outcome does not cause skew.
    """
    features_df = exclude_mode(matches).select(
        MATCH_KEY,
        struct("game_time", *difference_columns(matches, statistics)).alias("row"),
    )
    labels_df = with_label(targets.select(MATCH_KEY, OUTCOME_COLUMN).dropna())
    labels_df = labels_df.mapInArrow(_deduplicate_per_batch, labels_df.schema)
    # Each column is converted to pandas once per key, so both join sides share a single column.
    # JSON encoding preserves integers and nulls through the conversion.
    halves = features_df.select(MATCH_KEY, to_json("row").alias("half")).union(
        labels_df.select(MATCH_KEY, col("label").cast("string"))
    )
    joined_df = halves.groupBy(MATCH_KEY).applyInPandasWithState(
        _join_match_with_label,
        _JOIN_INPUT_SCHEMA,
        "is_done boolean, row string, label int",
        "append",
        "NoTimeout",
    )
    parsed_df = joined_df.withColumn(
        "row", from_json("row", features_df.schema["row"].dataType)
    )
    job = create_append_job(parsed_df.select(MATCH_KEY, "row.*", "label"), folder)
    return replace(job, settings=rocksdb_state_settings(state_partitions))


def scaler_statistics_stream(matches: DataFrame, folder: Location) -> StreamJob:
    """Build a job that maintains each numeric column's imputation ``mean`` and scaling divisor.

    The state holds one set of running moments per column, so each row is read only once.
    """
    columns = numeric_columns(matches)
    moments_df = compute_moments(
        unpivot_numeric_columns(exclude_mode(matches), columns)
    )
    job = create_snapshot_job(
        moments_df.select("position", "n", "missing", "mean", "scale"), folder
    )

    def read_statistics() -> DataFrame:
        return (
            attach_position_names(job.read(), columns)
            .drop("position")
            .fillna(0, ["n", "missing"])
        )

    return replace(job, read=read_statistics)


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def _join_match_with_label(
    key: tuple, halves: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    is_done, row, label = state.getOption or (False, None, None)
    for pdf in halves:
        for _, payload in pdf.to_numpy():
            row, label = (
                (payload, label) if payload.startswith("{") else (row, int(payload))
            )
    if is_done:
        return
    if row is None or label is None:
        state.update((False, row, label))
    else:
        state.update((True, None, None))
        # A single object array and a prebuilt column index avoid pandas type inference per row.
        data = np.array([[*key, row, label]], object)
        yield pd.DataFrame(data, columns=_JOIN_COLUMNS, dtype=object)
