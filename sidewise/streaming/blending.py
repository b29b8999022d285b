"""Incremental blending of streaming model predictions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when, zip_with

from sidewise.functions.arrays import constant_array
from sidewise.operators.blending import (
    BLEND_MODELS,
    average_values_by_key,
    valid_probability,
)
from sidewise.operators.upserts import UpsertTable
from sidewise.schema import MATCH_KEY, PROBABILITY_COLUMN
from sidewise.session import materialize
from sidewise.sources.locations import Location
from sidewise.sources.stored import StoredTable
from sidewise.sources.submissions import tag_runs
from sidewise.sources.tables import create_local_dataframe
from sidewise.streaming.jobs import StreamJob, rocksdb_state_settings

_RUNS_SCHEMA = "position int, file_name string, batch_id bigint"
_BLEND_SCHEMA = (
    f"{MATCH_KEY} string, says array<struct<file_name: string, value: double>>, "
    f"{PROBABILITY_COLUMN} double, models_used int, batch_id bigint"
)


def blend_stream(
    predictions: DataFrame,
    folder: Location,
    state_partitions: int,
    models: Sequence[str] = BLEND_MODELS,
) -> StreamJob:
    """Build a job that averages the models' latest runs. A file may span any number of batches.

    The state store holds one entry per key across ``state_partitions`` partitions. A key's run is
    replaced as soon as a newer run contains that key. A batch reads and writes only its own keys.
    """
    blend = StreamingBlend(folder, models)
    writer = get_latest_predictions(predictions, models).writeStream.outputMode(
        "update"
    )
    settings = rocksdb_state_settings(state_partitions)
    return StreamJob(writer.foreachBatch(blend.absorb), folder, blend.read, settings)


def get_latest_predictions(
    predictions: DataFrame, models: Sequence[str] = BLEND_MODELS
) -> DataFrame:
    """Return each model's latest run and prediction as ``says``, per key (including the null key).

    Relies on each model's run file names sorting chronologically.
    """
    model_predictions = []
    for model in models:
        latest_max, latest_negated_min = (
            F.max(
                when(col("model") == model, struct("file_name", value.alias("value")))
            )
            for value in (valid_probability(), -valid_probability())
        )
        value = when(latest_max.value == -latest_negated_min.value, latest_max.value)
        model_predictions.append(
            struct(latest_max.file_name.alias("file_name"), value.alias("value"))
        )
    tagged_df = tag_runs(predictions).filter(col("model").isin(*models))
    return tagged_df.groupBy(MATCH_KEY).agg(array(*model_predictions).alias("says"))


class StreamingBlend:
    """Stores the blended predictions and tracks which run of each model they use."""

    def __init__(self, folder: Location, models: Sequence[str] = BLEND_MODELS):
        self._spark = folder.spark
        self._positions = range(len(models))
        self._runs = StoredTable(folder / "runs", _RUNS_SCHEMA)
        self._blend = UpsertTable(
            StoredTable(folder / "blend", _BLEND_SCHEMA), [MATCH_KEY], ["batch_id"]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch from ``get_latest_predictions``. Safe to retry after any failure.

        While the latest runs are unchanged, the batch's keys are appended without reading the
        blend. The first rows of a newer run supersede the entire old run and recompute every key.
        """
        batch_df = materialize(batch_df)
        latest_files, has_new_run = self._note_runs(batch_df, batch_id)
        changed_df = batch_df.filter(col(MATCH_KEY).isNotNull())
        if has_new_run:
            unchanged_df = (
                self._blend.read("says")
                .drop("batch_id")
                .join(changed_df, MATCH_KEY, "anti")
            )
            self._blend.table.replace(
                _compute_blend(changed_df.union(unchanged_df), latest_files, batch_id)
            )
        else:
            self._blend.upsert(
                _compute_blend(changed_df, latest_files, batch_id), batch_id
            )

    def read(self) -> DataFrame:
        """Return the blend for keys that have a prediction in at least one of the latest runs."""
        blend_df = self._blend.read(PROBABILITY_COLUMN, "models_used")
        return blend_df.filter(col("models_used") > 0).drop("batch_id")

    def _note_runs(self, batch_df: DataFrame, batch_id: int) -> tuple[list[str], bool]:
        """Record the latest runs. Return their file names and whether this batch introduced any."""
        latest_runs = dict.fromkeys(self._positions, ("", -1))
        latest_runs |= {
            position: (name, first_batch_id)
            for position, name, first_batch_id in self._runs.read().collect()
        }
        batch_files_df = batch_df.select(
            *(F.max(col("says")[i].file_name) for i in self._positions)
        )
        new_runs = {
            position: (name, batch_id)
            for position, name in enumerate(batch_files_df.first())
            if name and name > latest_runs[position][0]
        }
        if new_runs:
            latest_runs |= new_runs
            rows = [(position, *run) for position, run in latest_runs.items()]
            self._runs.replace(create_local_dataframe(self._spark, rows, _RUNS_SCHEMA))
        latest_files, batch_ids = zip(*latest_runs.values())
        return list(latest_files), batch_id in batch_ids


def _compute_blend(
    df: DataFrame, latest_files: Sequence[str], batch_id: int
) -> DataFrame:
    files_col = constant_array(latest_files, "string")
    values = zip_with(
        "says", files_col, lambda pred, name: when(pred.file_name == name, pred.value)
    )
    blend_df = average_values_by_key(df.withColumn("values", values), keep=["says"])
    return blend_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
